"""Compounded views of monthly rate series: rebased index, 12-month and annual inflation.

Products are taken in calendar order (windows ordered by month, or a sorted list of at
most twelve months), so the same inputs always give the same doubles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deflator.functions.money import month_index


def monthly_factors(latest: DataFrame) -> DataFrame:
    """Rates dated on the first of a month, with ``factor = 1 + rate / 100`` and ``mi``."""
    return latest.where(F.dayofmonth("period") == 1).select(
        "rate_code", "period", "rate",
        (F.lit(1.0) + F.col("rate") / F.lit(100.0)).alias("factor"),
        month_index("period").alias("mi"),
    )


def price_index_rebased(latest: DataFrame, anchor: dt.date) -> DataFrame:
    """Index of each rate series equal to 100 in the anchor month.

    After the anchor: 100 times the product of factors of the months after it up to the
    period. Before it: 100 divided by the product of factors of the months after the period
    up to the anchor, multiplied from the anchor backwards. NULL when a needed month has no
    rate.
    """
    f = monthly_factors(latest)
    a = F.lit(anchor)
    a_mi = month_index(a)
    forward = Window.partitionBy("rate_code").orderBy("mi").rowsBetween(Window.unboundedPreceding, 0)
    backward = Window.partitionBy("rate_code").orderBy(F.col("mi").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)

    after = f.where(F.col("period") > a).select(
        "rate_code", "period",
        F.when(F.count(F.lit(1)).over(forward) == F.col("mi") - a_mi,
               F.lit(100.0) * F.product("factor").over(forward)).alias("index_value"))
    upto = f.where(F.col("period") <= a)
    before = upto.select(
        "rate_code", "period",
        F.when(F.col("period") == a, F.lit(100.0))
         .when(F.count(F.lit(1)).over(backward) == a_mi - F.col("mi"),
               F.lit(100.0) / F.product("factor").over(backward)).alias("index_value"))
    return after.unionByName(before)


def inflation_12m(latest: DataFrame) -> DataFrame:
    """Compounded inflation, in percent, over the twelve months ending in each month."""
    f = monthly_factors(latest)
    last12 = Window.partitionBy("rate_code").orderBy("mi").rangeBetween(-11, 0)
    months = F.count(F.lit(1)).over(last12)
    return f.select(
        "rate_code", "period", months.alias("months"),
        F.when(months == 12, (F.product("factor").over(last12) - F.lit(1.0)) * F.lit(100.0)).alias("acc_12m"),
    )


def inflation_annual(latest: DataFrame) -> DataFrame:
    """Compounded inflation per calendar year, with the number of months and completeness."""
    f = monthly_factors(latest).withColumn("year", F.year("period"))
    ordered = F.array_sort(F.collect_list(F.struct("period", "factor")))
    product = F.aggregate(ordered, F.lit(1.0), lambda acc, x: acc * x["factor"])
    return f.groupBy("rate_code", "year").agg(
        F.count(F.lit(1)).alias("months"), product.alias("p")
    ).select(
        "rate_code", "year", "months",
        ((F.col("p") - F.lit(1.0)) * F.lit(100.0)).alias("annual_pct"),
        (F.col("months") == 12).alias("complete"),
    )
