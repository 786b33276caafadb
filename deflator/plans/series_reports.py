"""Jobs over publications and the consensus price of each series and month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deflator.catalog import Tables
from deflator.operators import analytics, history, market, publications
from deflator.operators.restate import DEFAULT_ANCHOR
from deflator.operators.sheet import row_tasks
from deflator.plans.history_reports import restated_latest
from deflator.plans.inputs import consensus_prices
from deflator.storage import cut_lineage


def latest_workbook_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' most recently published workbook."""
    return publications.latest_workbook_per_series(Tables(spark, tables_dir).workbooks)


def series_consensus_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current price per series and month, the newest publication winning."""
    return consensus_prices(Tables(spark, tables_dir))


def price_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a monthly price from one publication to the next."""
    t = Tables(spark, tables_dir)
    return publications.price_revisions(publications.price_candidates(t.sheet_rows, t.workbooks))


def duplicate_workbook_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published files loaded more than once, and whether the loads are identical."""
    t = Tables(spark, tables_dir)
    return publications.duplicate_workbook_loads(t.workbooks, t.sheet_rows)


def late_workbook_loads(spark: SparkSession, tables_dir: str,
                        allowed: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Workbooks loaded long after publication."""
    return publications.late_workbook_loads(Tables(spark, tables_dir).workbooks, allowed)


def monthly_price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each series' consensus price from the previous calendar month."""
    return analytics.monthly_price_change(consensus_prices(Tables(spark, tables_dir)))


def rolling_price_12m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve-month moving average of consensus prices."""
    return analytics.rolling_price_12m(consensus_prices(Tables(spark, tables_dir)))


def price_volatility_12m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing twelve-month volatility of monthly log price changes."""
    return analytics.price_volatility_12m(consensus_prices(Tables(spark, tables_dir)))


def seasonal_price_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical price of each calendar month relative to the yearly mean."""
    return analytics.seasonal_price_profile(consensus_prices(Tables(spark, tables_dir)))


def series_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span, coverage and price range of each series."""
    return analytics.series_summary(consensus_prices(Tables(spark, tables_dir)))


def top_monthly_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' five largest month-over-month moves."""
    changes = analytics.monthly_price_change(consensus_prices(Tables(spark, tables_dir)))
    return analytics.top_monthly_moves(changes, 5)


def annual_average_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average consensus price per series and calendar year."""
    return analytics.annual_average_price(consensus_prices(Tables(spark, tables_dir)))


def correlation_to_series(spark: SparkSession, tables_dir: str, reference_series: int | None = None) -> DataFrame:
    """Correlation of every series' monthly changes with a reference series'.

    By default the reference is the series with the most workbooks. Its changes are
    computed from its own workbooks only (a pushed-down filter), then broadcast: they hold
    at most one row per calendar month.
    """
    t = Tables(spark, tables_dir)
    if reference_series is None:
        reference_series = analytics.most_published_series(t.workbooks).first()["series_id"]
    own = F.col("series_id") == F.lit(reference_series)
    rows = t.sheet_rows.where(own)
    reference = analytics.monthly_price_change(publications.series_consensus_price(
        publications.price_candidates(rows, t.workbooks.where(own)), row_tasks(rows)))
    changes = analytics.monthly_price_change(consensus_prices(t)).where(~own)
    return analytics.correlation_to_series(changes, reference)


def price_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of each series' prices."""
    return analytics.price_quantiles_approx(consensus_prices(Tables(spark, tables_dir)))


def forecast_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-month consensus price forecast per series from its recent trend."""
    return analytics.forecast_price(consensus_prices(Tables(spark, tables_dir)))


def price_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each monthly price with the time span it was current."""
    t = Tables(spark, tables_dir)
    return publications.price_versions(publications.price_candidates(t.sheet_rows, t.workbooks))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far forecasts of past months would have missed, against repeating the last price."""
    return analytics.forecast_backtest(consensus_prices(Tables(spark, tables_dir)))


def indicator_price_index(spark: SparkSession, tables_dir: str, anchor: dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """Monthly price index of each indicator over its regional series."""
    t = Tables(spark, tables_dir)
    return market.indicator_price_index(consensus_prices(t), t.commodity_series, anchor)


def terms_of_trade(spark: SparkSession, tables_dir: str, reference_series: int | None = None) -> DataFrame:
    """What one unit of a reference commodity buys of every other one; by default the reference is the
    series with the most workbooks."""
    t = Tables(spark, tables_dir)
    if reference_series is None:
        most = analytics.most_published_series(t.workbooks).first()
        reference_series = most["series_id"] if most else -1
    # Read twice, for the reference and for the others, so cleaned once.
    return market.terms_of_trade(cut_lineage(consensus_prices(t), "consensus"), t.commodity_series, reference_series)


def real_price_position(spark: SparkSession, tables_dir: str, anchor: dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """How high each series' latest price stands within its own inflation-adjusted history."""
    return market.real_price_position(history.latest_month_prices(restated_latest(Tables(spark, tables_dir), anchor)))
