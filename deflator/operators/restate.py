"""Restating cleaned workbook prices in anchor-month money and comparing with history.

Plan shape: Spark broadcasts the series catalog and the current rate table while they are small in
bytes, and else splits the hot series of a shuffled join; the large workbook-row table is shuffled once on ``workbook_id`` for all ordered steps. Only the
comparison with stored history, keyed by (series, month), needs a second exchange; adaptive
execution splits skewed partitions of that join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deflator.functions.money import change_ratio, month_index, restate_additive, round_cents
from deflator.operators.inflation import monthly_factors
from deflator.operators.sheet import clean_sheet, so_far, whole_workbook, with_months

DEFAULT_ANCHOR = dt.date(2025, 3, 1)


def with_rate_codes(rows: DataFrame, series: DataFrame) -> DataFrame:
    """Add each row's inflation ``rate_code`` from the series catalog (NULL if absent)."""
    codes = series.select("series_id", "rate_code")
    return rows.join(codes, "series_id", "left")


def attach_rates(rows: DataFrame, latest: DataFrame) -> DataFrame:
    """Add ``rate``: the current rate of the row's code for exactly its month."""
    rates = latest.select("rate_code", "period", "rate")
    return rows.join(rates, ["rate_code", "period"], "left")


def with_cumulative_rates(rows: DataFrame) -> DataFrame:
    """Add ``cum_rate``: non-NULL rates summed down the sheet, NULL where the rate is."""
    return rows.withColumn("cum_rate", F.when(F.col("rate").isNotNull(), F.sum("rate").over(so_far())))


def with_anchor(rows: DataFrame, anchor: dt.date) -> DataFrame:
    """Add the workbook's anchor statistics: rows in the anchor month, the first of them and
    its cumulative rate. A workbook without the anchor gets NULLs and stops nothing else."""
    in_anchor = F.col("period") == F.lit(anchor)
    key = F.when(in_anchor, F.col("row_idx"))
    return rows.withColumns({
        "anchor_rows": F.count_if(in_anchor).over(whole_workbook()),
        "anchor_row_idx": F.min(key).over(whole_workbook()),
        "anchor_cum_rate": F.min_by("cum_rate", key).over(whole_workbook()),
    })


def restate(rows: DataFrame, series: DataFrame, latest: DataFrame, anchor: dt.date = DEFAULT_ANCHOR,
            on_missing: str = "null") -> DataFrame:
    """Every workbook row cleaned, joined to its rate and restated (before the history join).

    Adds ``rate_code``, ``parsed``, ``period``, ``imputed``, ``price_filled``, ``price``,
    ``rate``, ``cum_rate``, anchor columns and ``real_price``. A workbook without a row in the
    anchor month gets NULL real prices (``on_missing="null"``, so it never stops the others)
    or fails the job with its id (``on_missing="raise"``).
    """
    if on_missing not in ("null", "raise"):
        raise ValueError("on_missing must be 'null' or 'raise'")
    df = clean_sheet(with_rate_codes(rows, series))
    df = with_anchor(with_cumulative_rates(attach_rates(df, latest)), anchor)
    real = round_cents(restate_additive("price", "cum_rate", "anchor_cum_rate"))
    if on_missing == "raise":
        message = F.format_string("workbook %d has no row in the anchor month %s",
                                  F.col("workbook_id"), F.lit(anchor.isoformat()))
        real = F.when(F.col("anchor_rows") == 0, F.raise_error(message).cast("double")).otherwise(real)
    return df.withColumn("real_price", real)


def join_rates(rows: DataFrame, series: DataFrame, latest: DataFrame) -> DataFrame:
    """Each workbook row with its month, rate code and the rate for exactly that month."""
    df = attach_rates(with_months(with_rate_codes(rows, series)), latest)
    return df.select("workbook_id", "row_idx", "series_id", "period", "rate_code", "rate")


def cumulative_rates(rows: DataFrame, series: DataFrame, latest: DataFrame) -> DataFrame:
    """Each workbook row's joined rate and the additive running total down the sheet."""
    df = with_cumulative_rates(attach_rates(with_months(with_rate_codes(rows, series)), latest))
    return df.select("workbook_id", "row_idx", "rate", "cum_rate")


def anchor_values(rows: DataFrame, series: DataFrame, latest: DataFrame,
                  anchor: dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """Per workbook: rows in the anchor month, the first one and its cumulative rate."""
    df = with_cumulative_rates(attach_rates(with_months(with_rate_codes(rows, series)), latest))
    in_anchor = F.col("period") == F.lit(anchor)
    key = F.when(in_anchor, F.col("row_idx"))
    return df.groupBy("workbook_id").agg(
        F.count_if(in_anchor).alias("anchor_rows"),
        F.min(key).alias("anchor_row_idx"),
        F.min_by("cum_rate", key).alias("anchor_cum_rate"),
    )


def restate_prices(rows: DataFrame, series: DataFrame, latest: DataFrame,
                   anchor: dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """Each cleaned price restated in anchor-month money, rounded to cents."""
    return restate(rows, series, latest, anchor).select(
        "workbook_id", "row_idx", "price", "cum_rate", "anchor_cum_rate", "real_price")


def stored_prices(history: DataFrame) -> DataFrame:
    """History keyed for the month join: every stored row, repeats included."""
    return history.select(
        "series_id", F.col("dt_cmdty").alias("period"),
        F.col("cmdty_vl_rs_um").alias("stored_price"),
        F.col("cmdty_var_mes_perc").alias("stored_change"), "dt_etl")


def join_stored(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Each workbook row with every stored row of the same series and month (or NULLs)."""
    months = with_months(rows)
    return months.join(stored_prices(history), ["series_id", "period"], "left").select(
        "workbook_id", "row_idx", "series_id", "period", "stored_price", "stored_change", "dt_etl")


def real_price_series(rows: DataFrame, series: DataFrame, latest: DataFrame, history: DataFrame,
                      anchor: dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """Cleaned, restated workbook rows compared with the stored price of the same month.

    One row per workbook row and matching stored row (one with NULL stored columns when
    none match), with ``change_vs_stored = (real - stored) / stored``.
    """
    restated = restate(rows, series, latest, anchor)
    stored = stored_prices(history).select("series_id", "period", "stored_price")
    joined = restated.join(stored, ["series_id", "period"], "left")
    return joined.select(
        "workbook_id", "series_id", "row_idx", "period", "price", "rate", "cum_rate", "real_price",
        "stored_price", change_ratio("real_price", "stored_price").alias("change_vs_stored"))


def anchor_factors(latest: DataFrame, anchor: dt.date) -> DataFrame:
    """Compounding factor from each month to the anchor, per rate code.

    For a month p before the anchor, ``to_anchor`` is the product of ``1 + r/100`` over the
    months after p up to and including the anchor, multiplied from the anchor backwards; for
    p after it, ``from_anchor`` is the product over the months after the anchor up to p. A
    factor is NULL when one of its months has no rate. Months are laid out densely per code
    (bounded by the calendar span of the code's rates), so a month without its own rate can
    still be restated.
    """
    f = monthly_factors(latest)
    a_mi = month_index(F.lit(anchor))
    bounds = f.groupBy("rate_code").agg(F.min("mi").alias("lo"), F.max("mi").alias("hi"))
    calendar = bounds.select(
        "rate_code",
        F.explode(F.sequence(F.col("lo") - 1, F.greatest(F.col("hi"), a_mi))).alias("mi"))
    dense = calendar.join(f.select("rate_code", "mi", "factor"), ["rate_code", "mi"], "left")
    forward = Window.partitionBy("rate_code").orderBy("mi").rowsBetween(Window.unboundedPreceding, 0)
    backward = Window.partitionBy("rate_code").orderBy(F.col("mi").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    after = dense.where(F.col("mi") > a_mi).select(
        "rate_code", "mi",
        F.when(F.count("factor").over(forward) == F.col("mi") - a_mi,
               F.product("factor").over(forward)).alias("from_anchor"),
        F.lit(None).cast("double").alias("to_anchor"))
    upto = dense.where(F.col("mi") <= a_mi).select(
        "rate_code", "mi",
        F.lit(None).cast("double").alias("from_anchor"),
        F.when(F.col("mi") == a_mi, F.lit(1.0))
         .when(F.count("factor").over(backward) == a_mi - F.col("mi"),
               F.product("factor").over(backward)).alias("to_anchor"))
    both = after.unionByName(upto)
    return both.withColumn(
        "period", F.make_date((F.col("mi") / 12).cast("int"), (F.col("mi") % 12 + 1).cast("int"), F.lit(1)))


def with_compound(rows: DataFrame, latest: DataFrame, anchor: dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """Add ``real_price_compound`` to cleaned rows carrying ``rate_code``, ``period`` and
    ``price``: the price restated by compounding monthly rates (not rounded).

    The factor table has one row per rate code and calendar month, so it is broadcast after
    a size check.
    """
    factors = anchor_factors(latest, anchor).select("rate_code", "period", "from_anchor", "to_anchor")
    df = rows.join(factors, ["rate_code", "period"], "left")
    a = F.lit(anchor)
    real = (F.when(F.col("rate_code").isNull(), F.lit(None).cast("double"))
            .when(F.col("period") < a, F.col("price") * F.col("to_anchor"))
            .when(F.col("period") > a, F.col("price") / F.col("from_anchor"))
            .when(F.col("period") == a, F.col("price")))
    return df.withColumn("real_price_compound", real).drop("from_anchor", "to_anchor")


def compound_real_price(rows: DataFrame, series: DataFrame, latest: DataFrame,
                        anchor: dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """Each cleaned price restated by compounding monthly rates (not rounded)."""
    df = with_compound(clean_sheet(with_rate_codes(rows, series)), latest, anchor)
    return df.select("workbook_id", "row_idx", "period", "price", "real_price_compound")


def restatement_method_gap(rows: DataFrame, series: DataFrame, latest: DataFrame,
                           anchor: dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """Per series, the relative gap between the additive restatement (the published one) and
    the compounded one over the same workbook rows: rows compared, mean and largest
    ``|additive - compounded| / compounded``, both before rounding to cents.

    Both restatements come from one pass over the sheet order; the per-series summary is a
    plain aggregate, combined partially before its shuffle.
    """
    df = with_compound(restate(rows, series, latest, anchor), latest, anchor)
    additive = restate_additive("price", "cum_rate", "anchor_cum_rate")
    gap = F.abs(F.try_divide(additive - F.col("real_price_compound"), F.col("real_price_compound")))
    return df.select("series_id", gap.alias("gap")).where(F.col("gap").isNotNull()).groupBy("series_id").agg(
        F.count(F.lit(1)).alias("rows_compared"),
        F.avg("gap").alias("mean_abs_gap"),
        F.max("gap").alias("max_abs_gap"))
