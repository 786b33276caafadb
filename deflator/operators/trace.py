"""Why restated prices are what they are: their sources, losses and changes between runs.

All steps follow the sheet order of a workbook and reuse the partitioning of its cleaning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deflator.functions.money import restate_additive, round_cents
from deflator.functions.text import parse_grouped_price
from deflator.operators.rates import latest_rates
from deflator.operators.restate import (
    DEFAULT_ANCHOR,
    restate,
    with_anchor,
    with_cumulative_rates,
)
from deflator.operators.sheet import clean_sheet, so_far
from deflator.storage import cut_lineage


def explain_real_prices(rows: DataFrame, series: DataFrame, latest: DataFrame, anchor: dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """Each restated price with the rows its price text and month come from, the fetch that gave
    its rate, and all ``causes`` that keep it missing (an empty list where it is not)."""
    df = restate(rows, series, latest, anchor)

    def source(found: str) -> Column:
        return F.last(F.when(F.col(found).isNotNull(), F.col("row_idx")), ignorenulls=True).over(so_far())

    fetches = latest.select("rate_code", "period", "fetch_id")
    df = df.withColumns({"price_row_idx": source("price_raw"), "period_row_idx": source("parsed")}) \
        .join(fetches, ["rate_code", "period"], "left")
    no = {name: F.col(name).isNull() for name in ("price_filled", "price", "period", "rate_code", "rate", "anchor_cum_rate")}
    causes = {
        "no_price": no["price_filled"],
        "bad_price": ~no["price_filled"] & no["price"],
        "no_period": no["period"],
        "no_rate_code": no["rate_code"],
        "no_rate": ~no["period"] & ~no["rate_code"] & no["rate"],
        "no_anchor_row": F.col("anchor_rows") == 0,
        "no_anchor_rate": (F.col("anchor_rows") > 0) & ~no["rate_code"] & no["anchor_cum_rate"],
    }
    return df.select("workbook_id", "row_idx", "real_price", "price_row_idx", "period_row_idx", "fetch_id",
                     F.array_compact(F.array(*(F.when(found, name) for name, found in causes.items()))).alias("causes"))


def recover_lost_prices(rows: DataFrame, series: DataFrame, latest: DataFrame, anchor: dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """Prices that cleaning cannot read for their thousands separators, read and restated."""
    lost = restate(rows, series, latest, anchor).where("price is null") \
        .withColumn("price", parse_grouped_price("price_filled")).where("price is not null")
    return lost.select("workbook_id", "row_idx", "price",
                       round_cents(restate_additive("price", "cum_rate", "anchor_cum_rate")).alias("real_price"))


def republish_changes(rows: DataFrame, workbooks: DataFrame, series: DataFrame, observations: DataFrame,
                      since: dt.datetime, anchor: dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """Restated prices that are new or differ from those of a run at the time ``since``.

    ``observations`` are all typed rate records with their receive times, so the rates known at that
    time can be told from today's. Only workbooks loaded since, and those of series whose code has a
    changed rate, are restated, once with both rates in the same pass over their rows.

    What rows need from the catalogs is first gathered by workbook. However large the catalogs are, the
    rows are then dealt only once, by workbook, as their cleaning needs them anyway.
    """
    now = latest_rates(observations).select("rate_code", "period", "rate")
    then = latest_rates(observations.where(F.col("received_at").isNull() | (F.col("received_at") <= F.lit(since)))).select(
        "rate_code", "period", F.col("rate").alias("old_rate"))
    # Written, so that Spark knows how small it is: one row for each code and month.
    both = cut_lineage(now.join(then, ["rate_code", "period"], "left"), "old-and-new-rates")
    changed = both.where(~F.col("rate").eqNullSafe(F.col("old_rate"))).select("rate_code").distinct()
    codes = series.select("series_id", "rate_code").join(changed.withColumn("touched", F.lit(True)), "rate_code", "left")
    fresh = workbooks.where(F.col("loaded_at") > F.lit(since)).select("workbook_id", F.lit(True).alias("fresh"))
    affected = rows.select("workbook_id", "series_id").distinct().join(codes, "series_id", "left") \
        .join(fresh, "workbook_id", "left").where("fresh or touched") \
        .groupBy("workbook_id", "fresh").agg(F.collect_list(F.struct("series_id", "rate_code")).alias("codes"))
    own = F.filter("codes", lambda c: c["series_id"].eqNullSafe(F.col("series_id")))
    coded = rows.join(cut_lineage(affected, "affected-workbooks"), "workbook_id") \
        .withColumn("code", F.explode(own)).withColumn("rate_code", F.col("code.rate_code")).drop("codes", "code")

    df = clean_sheet(coded).join(both, ["rate_code", "period"], "left")
    real = round_cents(restate_additive("price", "cum_rate", "anchor_cum_rate"))
    df = with_anchor(with_cumulative_rates(df), anchor).withColumn("real_price", real)
    df = with_anchor(with_cumulative_rates(df.withColumn("rate", F.col("old_rate"))), anchor)
    old = F.when(F.col("fresh").isNull(), real)
    return df.withColumn("old_real_price", old).where(
        F.col("fresh").isNotNull() | ~F.col("real_price").eqNullSafe(F.col("old_real_price"))).select(
        "workbook_id", "row_idx", "old_real_price", "real_price",
        F.when(F.col("fresh").isNotNull(), "new").otherwise("changed").alias("change"))
