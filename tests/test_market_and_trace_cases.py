"""Hand-computed cases of the reports on sources, changes and comparisons of prices.

All tables are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from deflator.catalog import COMMODITY_SERIES, RATE_SERIES, WORKBOOKS
from deflator.operators import  market, publications, rates, trace

D, T = dt.date, dt.datetime
ROWS = "workbook_id long, series_id long, row_idx long, period_raw string, price_raw string"
RATES = "rate_code long, period date, rate double, fetch_id long"
PRICES = "series_id long, period date, price double"
OLD, NEW = T(2025, 12, 1), T(2026, 2, 1)


def m(month, year=2025):
    return D(year, month, 1)


@pytest.fixture
def series(spark):
    return spark.createDataFrame([
        (1, "Boi SP", "Boi", "R$/@", "R$", 433, OLD), (2, "Boi MS", "Boi", "R$/@", "R$", 433, OLD),
        (3, "Café", "Café", "R$/saca", "R$", None, OLD), (4, "Soja", "Soja", "US$/t", "US$", 189, OLD)], COMMODITY_SERIES)


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_every_cause_of_a_missing_price_is_named(spark, series):
    rows = spark.createDataFrame([
        (1, 1, 5, None, None), (1, 1, 6, "02/2025", "s/c"), (1, 1, 7, None, "10,00"), (1, 1, 8, "04/2025", None),
        (2, 3, 5, "03/2025", "10,00"), (3, 4, 5, "03/2025", "10,00"), (4, 4, 5, "02/2025", "10,00")], ROWS)
    latest = spark.createDataFrame([(433, m(2), 1.0, 70), (433, m(3), 2.0, 71)], RATES)
    found = trace.explain_real_prices(rows, series, latest)
    assert rows_of(found, "workbook_id", "row_idx", "real_price", "price_row_idx", "period_row_idx", "fetch_id", "causes") == [
        (1, 5, None, None, None, None, ["no_price", "no_period"]),
        (1, 6, None, 6, 6, 70, ["bad_price"]),
        (1, 7, 10.0, 7, 6, 71, []),
        (1, 8, None, 7, 8, None, ["no_rate"]),
        (2, 5, None, 5, 5, None, ["no_rate_code"]),
        (3, 5, None, 5, 5, None, ["no_rate", "no_anchor_rate"]),
        (4, 5, None, 5, 5, None, ["no_rate", "no_anchor_row"])]


def test_prices_with_thousands_separators(spark, series):
    texts = {"1.234,56": 1234.56, " 1.234.56 ": 1234.56, "5.400.00": 5400.0, "1.234.567": 1234567.0, "-1.000,50": -1000.5,
             "1.234": None, "1,234.56": None, "-": None, "12.34,5": None, "1.2345.678": None, "1234.567,00": None}
    rows = spark.createDataFrame([(i, 1, 5, "03/2025", text) for i, text in enumerate(texts)], ROWS)
    latest = spark.createDataFrame([(433, m(3), 2.0, 1)], RATES)
    found = trace.recover_lost_prices(rows, series, latest)
    want = [(i, 5, price, price) for i, price in enumerate(texts.values()) if price is not None]
    assert sorted(map(tuple, found.collect())) == want


def test_republished_prices_are_new_or_changed(spark, series):
    rows = spark.createDataFrame([
        (1, 1, 5, "02/2025", "100,00"), (1, 1, 6, "03/2025", "100,00"), (2, 4, 5, "03/2025", "5,00"),
        (3, 4, 5, "03/2025", "6,00"), (4, 3, 5, "03/2025", "7,00")], ROWS)
    books = spark.createDataFrame([(i, s, f"{i}.xlsx", "t", None, OLD, loaded) for i, s, loaded in
                                   [(1, 1, OLD), (2, 4, OLD), (3, 4, NEW), (4, 3, NEW)]], WORKBOOKS)
    observations = spark.createDataFrame([
        (1, 433, OLD, 0, m(2), 1.0), (1, 433, OLD, 1, m(3), 2.0), (2, 433, NEW, 0, m(3), 3.0), (3, 189, None, 0, m(3), 1.0)],
        "fetch_id long, rate_code long, received_at timestamp_ntz, pos int, period date, rate double")
    found = trace.republish_changes(rows, books, series, observations, T(2026, 1, 1))
    assert rows_of(found, "workbook_id", "row_idx", "old_real_price", "real_price", "change") == [
        (1, 5, 102.0, 103.0, "changed"), (3, 5, None, 6.0, "new"), (4, 5, None, None, "new")]
    assert trace.republish_changes(rows, books, series, observations, T(2027, 1, 1)).isEmpty()


def test_rows_are_dealt_once_for_republished_prices_beside_large_catalogs(spark, series, capsys):
    rows = spark.createDataFrame([(1, 1, 5, "03/2025", "100,00")], ROWS)
    books = spark.createDataFrame([(1, 1, "1.xlsx", "t", None, OLD, NEW)], WORKBOOKS)
    observations = spark.createDataFrame(
        [(1, 433, OLD, 0, m(3), 2.0)], "fetch_id long, rate_code long, received_at timestamp_ntz, pos int, period date, rate double")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        trace.republish_changes(rows, books, series, observations, T(2026, 1, 1)).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "hashpartitioning(workbook_id" in plan and "hashpartitioning(series_id" not in plan


def test_price_versions(spark):
    books = [  # workbook, published, loaded, price
        (1, 1, 1, 10.0), (2, 3, 3, 11.0), (3, 3, 4, 99.0), (4, 2, 5, 50.0), (5, 6, 6, 11.0), (6, 7, 7, 10.0), (7, 8, 7, 12.0)]
    candidates = spark.createDataFrame(
        [(i, 1, m(1), price, T(2025, 3, published), T(2025, 3, loaded)) for i, published, loaded, price in books],
        "workbook_id long, series_id long, period date, price double, published_at timestamp_ntz, loaded_at timestamp_ntz")
    assert rows_of(publications.price_versions(candidates), "valid_from", "valid_to", "price") == [
        (T(2025, 3, 1), T(2025, 3, 3), 10.0), (T(2025, 3, 3), T(2025, 3, 7), 11.0), (T(2025, 3, 7), None, 12.0)]
    revisions = publications.price_revisions(candidates)
    assert rows_of(revisions, "workbook_id", "old_price", "new_price") == [
        (2, 50.0, 11.0), (3, 11.0, 99.0), (4, 10.0, 50.0), (5, 99.0, 11.0), (6, 11.0, 10.0), (7, 10.0, 12.0)]


def test_indicator_index_breaks_where_a_link_is_missing(spark, series):
    prices = spark.createDataFrame([
        (1, m(12, 2024), 5.0), (1, m(2), 10.0), (1, m(3), 20.0), (2, m(2), 30.0), (2, m(3), 240.0), (1, m(4), 10.0), (2, m(4), 0.0),
        (1, m(6), 1.0), (9, m(3), 1.0)], PRICES)
    found = {r.period: (r.series, r.index_value) for r in market.indicator_price_index(prices, series).collect()}
    assert found == {m(12, 2024): (0, None), m(2): (0, pytest.approx(25.0)), m(3): (2, 100.0), m(4): (1, pytest.approx(50.0)), m(6): (0, None)}


def test_terms_of_trade(spark, series):
    prices = spark.createDataFrame([(1, m(1), 10.0), (2, m(1), 5.0), (1, m(2), 40.0), (2, m(2), 5.0), (4, m(1), 1.0), (2, m(3), 1.0)], PRICES)
    assert rows_of(market.terms_of_trade(prices, series, 1), "series_id", "period", "units", "usual_units", "relative") == [
        (2, m(1), 2.0, pytest.approx(4.0), pytest.approx(0.5)), (2, m(2), 8.0, pytest.approx(4.0), pytest.approx(2.0))]
    assert market.terms_of_trade(prices, series, 77).isEmpty()


def test_real_price_position(spark):
    prices = spark.createDataFrame([(1, m(1), 5.0), (1, m(2), 9.0), (1, m(3), 9.0), (1, m(4), 5.0), (1, m(5), 7.0), (1, m(6), None)],
                                   "series_id long, period date, real_price double")
    assert list(map(tuple, market.real_price_position(prices).collect())) == [(1, m(5), 7.0, 5, 0.4, 9.0, m(2), 5.0, m(1))]


def test_missing_rates_and_the_requests_for_them(spark):
    catalog = spark.createDataFrame([(433, "a", "%", "M", D(2024, 11, 15)), (189, "b", "%", "M", m(2)), (7, "c", "%", "M", m(9))], RATE_SERIES)
    latest = spark.createDataFrame([(433, m(11, 2024), 1.0, 1), (433, m(1), 1.0, 1), (999, m(3), 1.0, 1), (189, D(2025, 2, 2), 1.0, 1)], RATES)
    assert rows_of(rates.rate_series_coverage(catalog, latest), "rate_code", "period") == [
        (189, m(2)), (189, m(3)), (433, m(12, 2024)), (433, m(2)), (433, m(3))]
    assert rates.rate_series_coverage(catalog, latest.limit(0)).isEmpty()
    joined = spark.createDataFrame([
        (433, m(10, 2024), None), (433, m(12, 2024), None), (433, m(12, 2024), None), (433, m(1), None), (433, m(2), 1.0), (433, m(3), None),
        (5, m(1, 1990), None), (None, m(1), None), (433, None, None)], "rate_code long, period date, rate double")
    assert rows_of(rates.plan_rate_requests(joined, catalog), "rate_code", "date_from", "date_to", "months", "rows") == [
        (433, "01/03/2025", "31/03/2025", 1, 1), (433, "01/12/2024", "31/01/2025", 2, 3), (5, "01/01/1990", "31/01/1990", 1, 1)]
