"""Cleaning of workbook rows: months, prices and per-workbook profiles.

Every ordered step works per workbook in sheet order (``row_idx``). A workbook is one sheet of
one file, and a spreadsheet sheet holds at most 1,048,576 rows, so each window group has a
hard size bound however large the tables grow; the whole chain needs a single hash exchange
on ``workbook_id`` and every window below reuses its sort. A series with thousands of
workbooks is spread over many tasks, unlike a window keyed by ``series_id``. Running sums
stay sequential within a workbook, so they add one value at a time in sheet order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deflator.functions.text import month_text_is_valid, parse_month, parse_price, price_text_is_valid

#: Workbook rows put in order by one task.
ROWS_PER_TASK = 250_000


def row_tasks(rows: DataFrame) -> int:
    """The number of tasks that put ``rows`` in order: more tasks the more rows there are.

    A task sorts its rows in memory. With the session's fixed number of shuffle partitions, that memory
    would grow with the table. Counting the rows of a stored table only reads the footers of its files.
    """
    return rows.count() // ROWS_PER_TASK + 1


def by_workbook(rows: DataFrame) -> DataFrame:
    """Rows dealt by workbook to as many tasks as :func:`row_tasks` tells."""
    return rows.repartition(row_tasks(rows), "workbook_id")


def in_sheet_order():
    """Rows of each workbook in sheet order."""
    return Window.partitionBy("workbook_id").orderBy("row_idx")


def so_far():
    """Each workbook's rows from its first row through the current one."""
    return in_sheet_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole_workbook():
    """All rows of each workbook."""
    return Window.partitionBy("workbook_id")


def with_months(rows: DataFrame) -> DataFrame:
    """Add ``parsed``, ``period`` and ``imputed`` to workbook rows.

    ``period`` is the parsed month, else the nearest earlier parsed month plus the number of
    rows since it. This is the closed form of repeating "previous month plus one" until
    nothing changes; rows before a workbook's first readable month stay NULL.
    """
    step = F.row_number().over(in_sheet_order())
    df = rows.withColumn("parsed", parse_month("period_raw")).withColumn("_step", step)
    last_month = F.last("parsed", ignorenulls=True).over(so_far())
    last_step = F.last(F.when(F.col("parsed").isNotNull(), F.col("_step")), ignorenulls=True).over(so_far())
    df = df.withColumn(
        "period",
        F.coalesce(F.col("parsed"), F.add_months(last_month, (F.col("_step") - last_step).cast("int"))),
    )
    return df.withColumn("imputed", F.col("parsed").isNull() & F.col("period").isNotNull()).drop("_step")


def with_prices(rows: DataFrame) -> DataFrame:
    """Add ``price_filled`` (last non-NULL price text so far) and ``price`` (its number).

    The fill runs on text before parsing, so junk such as ``-`` is carried forward and then
    reads as NULL, as a missing price does.
    """
    filled = F.last("price_raw", ignorenulls=True).over(so_far())
    return rows.withColumn("price_filled", filled).withColumn("price", parse_price("price_filled"))


def clean_sheet(rows: DataFrame) -> DataFrame:
    """Months and prices of workbook rows in one pass over the sheet order."""
    return with_prices(with_months(rows))


def parse_sheet_months(rows: DataFrame) -> DataFrame:
    """Each row's month text read as the first of the month, NULL when unreadable."""
    return rows.select("workbook_id", "row_idx", "period_raw", parse_month("period_raw").alias("parsed"))


def impute_periods(rows: DataFrame) -> DataFrame:
    """Missing months filled as the previous row's month plus one, per workbook."""
    return with_months(rows).select("workbook_id", "series_id", "row_idx", "period", "imputed")


def forward_fill_prices(rows: DataFrame) -> DataFrame:
    """Last non-missing price text carried forward over missing ones, per workbook."""
    filled = F.last("price_raw", ignorenulls=True).over(so_far())
    return rows.select("workbook_id", "row_idx", filled.alias("price_filled"))


def clean_prices(rows: DataFrame) -> DataFrame:
    """Filled decimal-comma price text as numbers; unreadable text gives NULL."""
    return with_prices(rows).select("workbook_id", "row_idx", "price")


def any_missing_periods(rows: DataFrame) -> DataFrame:
    """Per workbook: rows, unreadable months, whether any, and how many lead the sheet.

    Leading rows are exactly those imputation leaves NULL, so they are counted from the
    imputed table; the aggregate reuses the window's partitioning and adds no shuffle.
    """
    months = with_months(rows)
    return months.groupBy("workbook_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("parsed").isNull()).alias("missing"),
        F.count_if(F.col("period").isNull()).alias("leading_missing"),
    ).select(
        "workbook_id", "rows", "missing", (F.col("missing") > 0).alias("any_missing"),
        "leading_missing",
    )


def previous_row(rows: DataFrame) -> DataFrame:
    """Each row with the row index and raw texts of the row before it in the sheet."""
    return rows.select(
        "workbook_id", "row_idx",
        F.lag("row_idx").over(in_sheet_order()).alias("prev_row_idx"),
        F.lag("period_raw").over(in_sheet_order()).alias("prev_period_raw"),
        F.lag("price_raw").over(in_sheet_order()).alias("prev_price_raw"),
    )


def _problems(rows: DataFrame) -> DataFrame:
    bad_period = F.col("period_raw").isNotNull() & ~month_text_is_valid("period_raw")
    bad_price = F.col("price_raw").isNotNull() & ~price_text_is_valid("price_raw")
    problem = (F.when(bad_period & bad_price, "both")
               .when(bad_period, "period")
               .when(bad_price, "price"))
    return rows.withColumn("problem", problem)


def validate_sheet_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (quarantined, passed): a row is quarantined when its month or price
    text is present but unreadable. NULL texts are missing, not invalid."""
    checked = _problems(rows)
    quarantined = checked.where(F.col("problem").isNotNull()).select(
        "workbook_id", "row_idx", "period_raw", "price_raw", "problem")
    passed = checked.where(F.col("problem").isNull()).drop("problem")
    return quarantined, passed


def workbook_quality(rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Profile of every loaded workbook: rows, missing and unreadable cells, unfilled prices,
    the month span after imputation and gaps in the row numbers."""
    cleaned = clean_sheet(rows)
    bad_period = F.col("period_raw").isNotNull() & ~month_text_is_valid("period_raw")
    bad_price = F.col("price_raw").isNotNull() & ~price_text_is_valid("price_raw")
    per_wb = cleaned.groupBy("workbook_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("period_raw").isNull()).alias("null_periods"),
        F.count_if(bad_period).alias("bad_periods"),
        F.count_if(F.col("price_raw").isNull()).alias("null_prices"),
        F.count_if(bad_price).alias("bad_prices"),
        F.count_if(F.col("price").isNull()).alias("unfilled_prices"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        (F.max("row_idx") - F.min("row_idx") + 1 - F.count(F.lit(1))).alias("row_gaps"),
    )
    counts = ["rows", "null_periods", "bad_periods", "null_prices", "bad_prices", "unfilled_prices"]
    return workbooks.select("workbook_id").join(per_wb, "workbook_id", "left").select(
        "workbook_id",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in counts],
        "first_period", "last_period", "row_gaps",
    )


def imputed_month_collisions(rows: DataFrame) -> DataFrame:
    """Months of a workbook held by two or more rows after imputation."""
    months = with_months(by_workbook(rows)).where(F.col("period").isNotNull())
    return months.groupBy("workbook_id", "period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("imputed").alias("imputed_rows"),
        F.min("row_idx").alias("first_row_idx"),
    ).where(F.col("rows") >= 2)
