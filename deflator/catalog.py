"""Declared schemas of the input tables and a loader that applies them.

Inputs are read with their declared schema rather than inferred, so a job fails early on a
drifted file instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATE_SERIES = T.StructType([
    T.StructField("rate_code", T.LongType()),
    T.StructField("rate_name", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("periodicity", T.StringType()),
    T.StructField("first_period", T.DateType()),
])

COMMODITY_SERIES = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("nome_cmdty", T.StringType()),
    T.StructField("tipo_cmdty", T.StringType()),
    T.StructField("cmdty_um", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("rate_code", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

WORKBOOKS = T.StructType([
    T.StructField("workbook_id", T.LongType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("sheet_title", T.StringType()),
    T.StructField("header_cells", T.ArrayType(T.StringType())),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

SHEET_ROWS = T.StructType([
    T.StructField("workbook_id", T.LongType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("row_idx", T.LongType()),
    T.StructField("period_raw", T.StringType()),
    T.StructField("price_raw", T.StringType()),
])

RATE_FETCHES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("rate_code", T.LongType()),
    T.StructField("date_from", T.StringType()),
    T.StructField("date_to", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

PRICE_HISTORY = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("dt_cmdty", T.DateType()),
    T.StructField("nome_cmdty", T.StringType()),
    T.StructField("tipo_cmdty", T.StringType()),
    T.StructField("cmdty_um", T.StringType()),
    T.StructField("cmdty_vl_rs_um", T.DoubleType()),
    T.StructField("cmdty_var_mes_perc", T.DoubleType()),
    T.StructField("dt_etl", T.DateType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "rate_series": RATE_SERIES,
    "commodity_series": COMMODITY_SERIES,
    "workbooks": WORKBOOKS,
    "sheet_rows": SHEET_ROWS,
    "rate_fetches": RATE_FETCHES,
    "price_history": PRICE_HISTORY,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the input tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)
