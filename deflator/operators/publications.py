"""Workbook publications: which one is current, the consensus price and its revisions.

A series is published many times with overlapping months; the newest publication wins.
"Newest" is decided by aggregates (``max_by``) with partial aggregation before the shuffle,
so the flagship series, with thousands of workbooks, is combined map-side instead of being
ranked in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deflator.functions.order import micros
from deflator.operators.sheet import by_workbook, clean_sheet
from deflator.storage import cut_lineage


def _newest_publication_key() -> Column:
    # Greatest published_at, then earliest loaded_at, then smallest workbook_id.
    return F.struct(F.col("published_at"), -micros("loaded_at"), -F.col("workbook_id"))


def latest_workbook_per_series(workbooks: DataFrame) -> DataFrame:
    """Each series' most recently published workbook and its number of workbooks."""
    best = F.max_by(F.struct("workbook_id", "published_at"), _newest_publication_key())
    return workbooks.groupBy("series_id").agg(best.alias("b"), F.count(F.lit(1)).alias("workbooks")).select(
        "series_id", F.col("b.workbook_id").alias("workbook_id"),
        F.col("b.published_at").alias("published_at"), "workbooks")


def price_candidates(rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """One cleaned price per (workbook, month): the last row of that month in the sheet,
    with the workbook's publication and load times.

    The reduction is keyed by ``workbook_id`` first, so it reuses the cleaning window's
    partitioning; only the small workbook table is shuffled for the join.
    """
    cleaned = clean_sheet(by_workbook(rows)).where(F.col("period").isNotNull())
    # Rows without a price are passed over here, because a filter on it would read each price twice.
    priced_row = F.when(F.col("price").isNotNull(), F.col("row_idx"))
    per_month = cleaned.groupBy("workbook_id", "series_id", "period").agg(
        F.max_by("price", priced_row).alias("price")).where(F.col("price").isNotNull())
    meta = workbooks.select("workbook_id", "published_at", "loaded_at")
    return per_month.join(meta, "workbook_id", "left")


def series_consensus_price(candidates: DataFrame, tasks: int) -> DataFrame:
    """One current price per (series, month): the candidate of the newest publication.

    Candidates are dealt to ``tasks`` tasks by series and month. Tasks that clean workbooks hold few
    publications of the same month, so combining them there first would sort all candidates twice.
    """
    best = F.max(F.struct(_newest_publication_key().alias("key"), "price", "workbook_id"))
    return candidates.repartition(tasks, "series_id", "period").groupBy("series_id", "period").agg(
        best.alias("b"), F.count(F.lit(1)).alias("publications")
    ).select("series_id", "period", F.col("b.price").alias("price"),
             F.col("b.workbook_id").alias("workbook_id"), "publications")


def price_revisions(candidates: DataFrame) -> DataFrame:
    """Every change of a (series, month) price from one publication to the next.

    A window group holds the publications of one month of a series, one slim row for each workbook.
    """
    order = Window.partitionBy("series_id", "period").orderBy("published_at", "loaded_at", "workbook_id")
    return candidates.select(
        "series_id", "period", "workbook_id", "published_at", F.lag("price").over(order).alias("old_price"),
        F.col("price").alias("new_price"),
    ).where("series_id is not null and published_at is not null and old_price != new_price")


def price_versions(candidates: DataFrame) -> DataFrame:
    """Every price a (series, month) had, with the time span in which it was the current one.

    At any time the newest publication among the workbooks loaded by then counts. Candidates are
    shuffled once, by series and month, which all steps share.
    """
    keys = ["series_id", "period"]
    # Loads at the same time take effect together.
    best = F.struct(_newest_publication_key().alias("key"), "price")
    loads = candidates.repartition(*keys).groupBy(*keys, "loaded_at").agg(F.max(best).alias("best"))
    order = Window.partitionBy(keys).orderBy("loaded_at")
    known = loads.select(*keys, "loaded_at", F.max("best").over(order)["price"].alias("price"))
    changed = known.withColumn("previous", F.lag("price").over(order)) \
        .where("series_id is not null and loaded_at is not null and (previous is null or price != previous)")
    return changed.select(*keys, "price", F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(order).alias("valid_to"))


def duplicate_workbook_loads(workbooks: DataFrame, rows: DataFrame) -> DataFrame:
    """Published files loaded more than once, the load to keep, and whether all loads hold
    the same rows.

    Loads are identical when every distinct (row_idx, period_raw, price_raw) of the group is
    held by every load. Only rows of repeated files are read, through a semi-join.
    """
    groups = workbooks.groupBy("file_path", "published_at").agg(
        F.count(F.lit(1)).alias("loads"),
        F.min_by("workbook_id", F.struct("loaded_at", "workbook_id")).alias("kept_workbook_id"),
    ).where(F.col("loads") >= 2)
    members = workbooks.join(groups.select("file_path", "published_at", "loads"),
                             ["file_path", "published_at"], "left_semi") \
        .select("workbook_id", "file_path", "published_at")
    # Written first: Spark then knows how few they are, and drops the rows of all other workbooks before any shuffle.
    members = cut_lineage(members, "repeated-loads")
    member_rows = rows.join(members.select("workbook_id"), "workbook_id", "left_semi").join(members, "workbook_id", "inner")
    holders = member_rows.groupBy("file_path", "published_at", "row_idx", "period_raw", "price_raw").agg(
        F.count_distinct("workbook_id").alias("holders"))
    coverage = holders.groupBy("file_path", "published_at").agg(F.min("holders").alias("min_holders"))
    out = groups.join(coverage, ["file_path", "published_at"], "left")
    identical = F.coalesce(F.col("min_holders") == F.col("loads"), F.lit(True))
    return out.select("file_path", "published_at", "loads", "kept_workbook_id", identical.alias("identical"))


def late_workbook_loads(workbooks: DataFrame, allowed: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Workbooks loaded more than ``allowed`` after publication, flagging repeat loads."""
    allowed_us = int(allowed.total_seconds() * 1_000_000)
    same_file = Window.partitionBy("file_path", "published_at")
    first_load = F.min(F.struct("loaded_at", "workbook_id")).over(same_file)
    delay = F.timestamp_diff("MICROSECOND", F.col("published_at"), F.col("loaded_at"))
    flagged = workbooks.withColumn("repeat_load", F.struct("loaded_at", "workbook_id") > first_load)
    return flagged.where(delay > F.lit(allowed_us)).select(
        "workbook_id", "series_id", "published_at", "loaded_at",
        F.timestamp_diff("SECOND", F.col("published_at"), F.col("loaded_at")).alias("delay_seconds"),
        "repeat_load")
