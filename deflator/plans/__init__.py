"""Jobs: each public function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
input tables as ``<name>.parquet``, and returns the job's result as a DataFrame.

* :mod:`~deflator.plans.sheet_reports` – workbook-row cleaning and profiles.
* :mod:`~deflator.plans.rate_reports` – fetch-log routing, current rates, inflation.
* :mod:`~deflator.plans.restatement` – restated prices and comparison with history.
* :mod:`~deflator.plans.series_reports` – publications and consensus-price analytics.
* :mod:`~deflator.plans.history_reports` – stored-history quality and upserts.
* :mod:`~deflator.plans.ingest` – rate ingestion with archives and error tables.
* :mod:`~deflator.plans.etl` – the whole publish run, restartable.
* :mod:`~deflator.plans.incremental` – streaming and exactly-once incremental jobs.

Expected-result SQL (DuckDB dialect, over views named after the input tables) for jobs whose
result can be stated in SQL lives beside them in :mod:`~deflator.plans.expected_sql`.
"""

from __future__ import annotations

from deflator.plans.expected_sql import EXPECTED_SQL


def expected_sql(name: str) -> str:
    """The expected-result SQL text of job ``name``."""
    return EXPECTED_SQL[name]


def expected_sql_names() -> list[str]:
    """Names of the jobs that have expected-result SQL."""
    return sorted(EXPECTED_SQL)
