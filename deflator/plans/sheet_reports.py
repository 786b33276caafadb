"""Jobs over workbook rows: parsing, imputation, filling, validation and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deflator import storage
from deflator.catalog import Tables
from deflator.operators import analytics, sheet


def parse_sheet_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each workbook row's month text as the first day of the month (NULL if unreadable)."""
    return sheet.parse_sheet_months(Tables(spark, tables_dir).sheet_rows)


def impute_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing months filled as previous month plus one, per workbook in sheet order."""
    return sheet.impute_periods(Tables(spark, tables_dir).sheet_rows)


def forward_fill_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last non-missing price text carried forward, per workbook in sheet order."""
    return sheet.forward_fill_prices(Tables(spark, tables_dir).sheet_rows)


def clean_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled price text read as numbers; unreadable text gives NULL."""
    return sheet.clean_prices(Tables(spark, tables_dir).sheet_rows)


def any_missing_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workbook: whether and how many months are missing, and how many lead."""
    return sheet.any_missing_periods(Tables(spark, tables_dir).sheet_rows)


def previous_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each workbook row with the raw texts of the row before it."""
    return sheet.previous_row(Tables(spark, tables_dir).sheet_rows)


def validate_sheet_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine rows with unreadable month or price text; pass the others on.

    Both tables are written under ``out_dir`` (``quarantine`` and ``passed``); the
    quarantine table is returned.
    """
    out_dir = out_dir or storage.fresh_dir(spark, "validate_sheet_rows")
    quarantined, passed = sheet.validate_sheet_rows(Tables(spark, tables_dir).sheet_rows)
    quarantined.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    passed.write.mode("overwrite").parquet(f"{out_dir}/passed")
    return spark.read.parquet(f"{out_dir}/quarantine")


def workbook_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every loaded workbook."""
    t = Tables(spark, tables_dir)
    return sheet.workbook_quality(t.sheet_rows, t.workbooks)


def imputed_month_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook months held by more than one row after imputation."""
    return sheet.imputed_month_collisions(Tables(spark, tables_dir).sheet_rows)


def monthly_series_count_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct series with a workbook row in each month."""
    months = sheet.impute_periods(Tables(spark, tables_dir).sheet_rows)
    return analytics.monthly_series_count_approx(months)
