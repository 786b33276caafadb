"""Comparisons of series with each other and with their own past.

Inputs have one row per series and month, so windows over a series or an indicator are bounded by the
calendar. Products of monthly ratios are sums of logarithms, which are added up before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deflator.functions.money import month_index
from deflator.operators.analytics import by_month
from deflator.operators.restate import DEFAULT_ANCHOR


def indicator_price_index(consensus: DataFrame, series: DataFrame, anchor: dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """Monthly price index of each indicator, 100 in the anchor month.

    Months are linked by the geometric mean change of the series priced in both. The index is NULL
    where a link between its month and the anchor month is missing.
    """
    prices = consensus.where("price > 0").join(series.select("series_id", "tipo_cmdty"), "series_id")
    follows = F.lag("period").over(by_month()) == F.add_months("period", -1)
    change = F.when(follows, F.log(F.col("price") / F.lag("price").over(by_month())))
    links = prices.withColumn("change", change).groupBy("tipo_cmdty", "period").agg(
        F.count("change").alias("series"), F.avg("change").alias("link"))
    whole = Window.partitionBy("tipo_cmdty")
    so_far = whole.orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_anchor = F.when(F.col("period") <= F.lit(anchor), F.col("link"))
    level = F.coalesce(F.sum("link").over(so_far), F.lit(0.0)) - F.coalesce(F.sum(to_anchor).over(whole), F.lit(0.0))
    linked = F.count("link").over(so_far) - F.count(to_anchor).over(whole)
    months = month_index("period") - month_index(F.lit(anchor))
    return links.select("tipo_cmdty", "period", "series", F.when(linked == months, 100 * F.exp(level)).alias("index_value"))


def terms_of_trade(consensus: DataFrame, series: DataFrame, reference: int) -> DataFrame:
    """How many units of every other commodity one unit of the ``reference`` series buys each month,
    and relative to the geometric mean of all its months. Only series in the same currency count."""
    currency = series.select("series_id", "currency")
    prices = consensus.where("price > 0").join(currency, "series_id").select("series_id", "period", "price", "currency")
    own = prices.where(F.col("series_id") == reference).select(
        "period", "currency", F.col("price").alias("reference_price"))
    units = prices.where(F.col("series_id") != reference).join(own, ["period", "currency"]) \
        .withColumn("units", F.col("reference_price") / F.col("price"))
    usual = F.exp(F.avg(F.log("units")).over(Window.partitionBy("series_id")))
    return units.withColumn("usual_units", usual).select(
        "series_id", "period", "units", "usual_units", (F.col("units") / F.col("usual_units")).alias("relative"))


def real_price_position(real_prices: DataFrame) -> DataFrame:
    """Where each series' latest real price stands among all its months.

    ``real_prices`` has one row per series and month (``series_id``, ``period``, ``real_price``); months
    without a price don't count. Of equal extremes the earliest month is named.
    """
    known = real_prices.where("real_price is not null")
    last = F.max_by("real_price", "period").over(Window.partitionBy("series_id"))
    months = month_index("period")
    return known.withColumn("last", last).groupBy("series_id").agg(
        F.max("period").alias("period"), F.first("last").alias("real_price"), F.count(F.lit(1)).alias("months"),
        (F.count_if(F.col("real_price") < F.col("last")) / F.count(F.lit(1))).alias("share_below"),
        F.max("real_price").alias("highest_price"),
        F.max_by("period", F.struct("real_price", -months)).alias("highest_period"),
        F.min("real_price").alias("lowest_price"),
        F.min_by("period", F.struct("real_price", months)).alias("lowest_period"))
