"""Jobs over the rate-service fetch log: routing, records, current rates and indices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from deflator import storage
from deflator.catalog import Tables
from deflator.operators import inflation, rates, restate
from deflator.operators.restate import DEFAULT_ANCHOR
from deflator.plans.inputs import current_rates


def route_failed_fetches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the log into successful responses and an error table of failed requests.

    Writes ``successful`` and ``errors`` under ``out_dir``; returns the error table.
    """
    out_dir = out_dir or storage.fresh_dir(spark, "route_failed_fetches")
    ok, failed = rates.route_failed_fetches(Tables(spark, tables_dir).rate_fetches)
    ok.write.mode("overwrite").parquet(f"{out_dir}/successful")
    failed.write.mode("overwrite").parquet(f"{out_dir}/errors")
    return spark.read.parquet(f"{out_dir}/errors")


def quarantine_rate_bodies(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status-200 responses whose bodies cannot be read, written to their own table."""
    out_dir = out_dir or storage.fresh_dir(spark, "quarantine_rate_bodies")
    rates.quarantine_rate_bodies(Tables(spark, tables_dir).rate_fetches) \
        .write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine")


def rate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw text row per element of each usable response."""
    return rates.rate_records(Tables(spark, tables_dir).rate_fetches)


def latest_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rate per (rate_code, period), the most recently received response winning."""
    return current_rates(Tables(spark, tables_dir))


def rate_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months whose rate changed between fetches."""
    return rates.rate_revisions(rates.rate_observations(Tables(spark, tables_dir).rate_fetches))


def rate_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months missing inside each usable response's span."""
    return rates.rate_coverage_gaps(rates.rate_observations(Tables(spark, tables_dir).rate_fetches))


def fetch_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per series code and status, timeouts included."""
    return rates.fetch_failure_summary(Tables(spark, tables_dir).rate_fetches)


def price_index_rebased(spark: SparkSession, tables_dir: str, anchor: dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """Each rate series chained into an index equal to 100 in the anchor month."""
    return inflation.price_index_rebased(current_rates(Tables(spark, tables_dir)), anchor)


def inflation_12m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compounded inflation over the twelve months ending in each month."""
    return inflation.inflation_12m(current_rates(Tables(spark, tables_dir)))


def inflation_annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compounded inflation per calendar year."""
    return inflation.inflation_annual(current_rates(Tables(spark, tables_dir)))


def rate_series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months for which a catalogued rate series has no current rate."""
    t = Tables(spark, tables_dir)
    return rates.rate_series_coverage(t.rate_series, current_rates(t))


def plan_rate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that would fetch every rate the loaded workbooks still lack."""
    t = Tables(spark, tables_dir)
    return rates.plan_rate_requests(restate.join_rates(t.sheet_rows, t.commodity_series, current_rates(t)), t.rate_series)
