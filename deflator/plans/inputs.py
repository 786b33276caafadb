"""Derived inputs shared by several jobs: current rates, consensus prices, run time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deflator import storage
from deflator.catalog import Tables
from deflator.operators import publications, rates
from deflator.operators.sheet import row_tasks


def current_rates(t: Tables) -> DataFrame:
    """One rate per (rate_code, period), from the newest usable response.

    The table is small (one row per code and month) but costly to derive from the raw
    responses, and jobs both size-check it and join it; it is checkpointed once so neither
    use parses the responses again.
    """
    return storage.cut_lineage(rates.latest_rates(rates.rate_observations(t.rate_fetches)))


def consensus_prices(t: Tables) -> DataFrame:
    """One current price per (series, month) from overlapping publications."""
    return publications.series_consensus_price(publications.price_candidates(t.sheet_rows, t.workbooks), row_tasks(t.sheet_rows))


def default_run_time(t: Tables) -> dt.datetime:
    """The as-of time of a run when none is given: the newest workbook load.

    Using the data's own time instead of the clock makes reruns reproducible.
    """
    return t.workbooks.agg(F.max("loaded_at")).first()[0]


def run_stamp(run_time: dt.datetime) -> str:
    """Folder-safe stamp of a run time, ``yyyyMMdd'T'HHmmss`` (no ``:``)."""
    return run_time.strftime("%Y%m%dT%H%M%S")
