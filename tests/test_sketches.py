"""Sketch-based jobs stay within their stated error bounds against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from deflator.catalog import Tables
from deflator.operators import sheet
from deflator.plans import series_reports, sheet_reports


def test_monthly_series_count_is_within_five_percent_and_exact_when_small(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    approx = {r.period: r.series_approx for r in sheet_reports.monthly_series_count_approx(spark, tables).collect()}
    months = sheet.impute_periods(Tables(spark, tables).sheet_rows).where(F.col("period").isNotNull())
    exact = {r.period: r.n for r in months.groupBy("period").agg(F.count_distinct("series_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for period, n in exact.items():
        if n < 100:
            assert approx[period] == n
        else:
            assert abs(approx[period] - n) <= round(0.05 * n)


def test_price_quantiles_are_observed_prices_near_the_exact_rank(spark, small_tables):
    quantiles = {r.series_id: r for r in series_reports.price_quantiles_approx(spark, small_tables).collect()}
    consensus = series_reports.series_consensus_price(spark, small_tables)
    prices = {r.series_id: sorted(r.p) for r in consensus.groupBy("series_id")
              .agg(F.collect_list("price").alias("p")).collect()}
    assert quantiles.keys() == prices.keys()
    for sid, values in prices.items():
        n = len(values)
        row = quantiles[sid]
        assert row.n == n and row.p10 <= row.p50 <= row.p90
        for q, got in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1
