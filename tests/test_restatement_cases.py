"""Hand-checkable cases of cleaning, restating and comparing one workbook's prices.

All inputs are made up for the tests. Expected values follow the rules: months imputed as
previous month plus one, prices filled forward as text, rates summed (not compounded),
restated as p + p * ((a - c) / 100) and rounded half to even on cents.
"""

from __future__ import annotations

import datetime as dt

import pytest

from deflator.functions import change_ratio, parse_month, parse_price, round_cents
from deflator.operators import restate, sheet

D = dt.date
ANCHOR = D(2025, 3, 1)
ROWS = "workbook_id bigint, series_id bigint, row_idx bigint, period_raw string, price_raw string"
SERIES = "series_id bigint, rate_code bigint"
RATES = "rate_code bigint, period date, rate double, fetch_id bigint"
HISTORY = ("series_id bigint, dt_cmdty date, nome_cmdty string, tipo_cmdty string, cmdty_um string, "
           "cmdty_vl_rs_um double, cmdty_var_mes_perc double, dt_etl date")


def rows_df(spark, cells, workbook_id=1, series_id=10):
    return spark.createDataFrame(
        [(workbook_id, series_id, i + 1, m, p) for i, (m, p) in enumerate(cells)], ROWS)


@pytest.fixture
def golden(spark):
    rows = rows_df(spark, [("11/2024", "100,00"), (None, "110,00"), ("n/d", None),
                           ("02/2025", None), ("03/2025", "120,50"), (None, "130,00")])
    series = spark.createDataFrame([(10, 433)], SERIES)
    rates = spark.createDataFrame([
        (433, D(2024, 10, 1), 9.0, 1), (433, D(2024, 11, 1), 0.5, 1), (433, D(2024, 12, 1), 1.0, 1),
        (433, D(2025, 2, 1), -0.25, 1), (433, D(2025, 3, 1), 0.75, 1), (433, D(2025, 4, 1), 0.5, 1)], RATES)
    stored = spark.createDataFrame([
        (10, D(2024, 10, 1), "Boi", "Indicador", "R$/arroba", 90.0, 0.0, D(2024, 10, 2)),
        (10, D(2024, 11, 1), "Boi", "Indicador", "R$/arroba", 100.0, 0.1, D(2024, 11, 2)),
        (10, D(2025, 1, 1), "Boi", "Indicador", "R$/arroba", 105.0, 0.05, D(2025, 1, 2)),
        (10, D(2025, 3, 1), "Boi", "Indicador", "R$/arroba", 120.5, 0.1, D(2025, 3, 2)),
        (10, D(2025, 4, 1), "Boi", "Indicador", "R$/arroba", 0.0, -1.0, D(2025, 4, 2))], HISTORY)
    return rows, series, rates, stored


def test_golden_case(golden):
    rows, series, rates, stored = golden
    out = restate.real_price_series(rows, series, rates, stored, ANCHOR).orderBy("row_idx").collect()
    got = [(r.period, r.price, r.cum_rate, r.real_price, r.change_vs_stored) for r in out]
    assert got == [
        (D(2024, 11, 1), 100.0, 0.5, 101.5, pytest.approx(0.015)),
        (D(2024, 12, 1), 110.0, 1.5, 110.55, None),
        (D(2025, 1, 1), 110.0, None, None, None),
        (D(2025, 2, 1), 110.0, 1.25, 110.82, None),
        (D(2025, 3, 1), 120.5, 2.0, 120.5, 0.0),
        (D(2025, 4, 1), 130.0, 2.5, 129.35, None),
    ]


def test_workbook_without_anchor_gets_null_and_others_are_unaffected(spark, golden):
    _, series, rates, stored = golden
    with_anchor = rows_df(spark, [("02/2025", "10,00"), ("03/2025", "11,00")], workbook_id=1)
    without = rows_df(spark, [("02/2025", "10,00"), ("04/2025", "11,00")], workbook_id=2)
    out = restate.restate(with_anchor.unionByName(without), series, rates, ANCHOR).collect()
    real = {(r.workbook_id, r.row_idx): r.real_price for r in out}
    assert real[(2, 1)] is None and real[(2, 2)] is None
    assert real[(1, 2)] == 11.0 and real[(1, 1)] is not None


def test_rates_are_added_not_compounded(spark):
    rows = rows_df(spark, [("01/2025", "100,00"), ("02/2025", None), ("03/2025", None)])
    series = spark.createDataFrame([(10, 1)], SERIES)
    rates = spark.createDataFrame([(1, D(2025, 1, 1), 0.0, 1), (1, D(2025, 2, 1), 10.0, 1),
                                   (1, D(2025, 3, 1), 10.0, 1)], RATES)
    first = restate.restate(rows, series, rates, ANCHOR).where("row_idx = 1").first()
    assert first.real_price == 120.0


def test_rate_of_a_month_missing_from_the_sheet_is_not_summed(spark):
    rows = rows_df(spark, [("01/2025", "100,00"), ("03/2025", "100,00")])
    series = spark.createDataFrame([(10, 1)], SERIES)
    rates = spark.createDataFrame([(1, D(2025, 1, 1), 1.0, 1), (1, D(2025, 2, 1), 50.0, 1),
                                   (1, D(2025, 3, 1), 2.0, 1)], RATES)
    out = restate.restate(rows, series, rates, ANCHOR).orderBy("row_idx").collect()
    assert [r.cum_rate for r in out] == [1.0, 3.0]


@pytest.mark.parametrize("cells, expected", [
    ([None, "01/2024"], [None, D(2024, 1, 1)]),
    (["01/2024", None, "02/2024", "06/2024"], [D(2024, 1, 1), D(2024, 2, 1), D(2024, 2, 1), D(2024, 6, 1)]),
    (["11/2024", None, None, None], [D(2024, 11, 1), D(2024, 12, 1), D(2025, 1, 1), D(2025, 2, 1)]),
    (["n/d", "nota", None], [None, None, None]),
])
def test_impute_periods(spark, cells, expected):
    rows = rows_df(spark, [(c, None) for c in cells])
    out = sheet.impute_periods(rows).orderBy("row_idx").collect()
    assert [r.period for r in out] == expected


def test_imputation_ignores_gaps_in_row_numbers(spark):
    rows = spark.createDataFrame([(1, 10, 5, "01/2024", None), (1, 10, 9, None, None)], ROWS)
    assert [r.period for r in sheet.impute_periods(rows).orderBy("row_idx").collect()] == \
        [D(2024, 1, 1), D(2024, 2, 1)]


def test_forward_fill_carries_text_and_is_idempotent(spark):
    rows = rows_df(spark, [(None, None), (None, "1,0"), (None, "-"), (None, None)])
    once = sheet.forward_fill_prices(rows).orderBy("row_idx")
    assert [r.price_filled for r in once.collect()] == [None, "1,0", "-", "-"]
    again = rows.join(once, ["workbook_id", "row_idx"]).drop("price_raw") \
        .withColumnRenamed("price_filled", "price_raw")
    assert [r.price_filled for r in sheet.forward_fill_prices(again).orderBy("row_idx").collect()] == \
        [None, "1,0", "-", "-"]


@pytest.mark.parametrize("text, expected", [
    ("120,50", 120.5), ("120.5", 120.5), (" 98,10 ", 98.1), ("-3,5", -3.5), ("7", 7.0),
    ("1.234,56", None), ("5.400.00", None), ("-", None), ("s/c", None), ("1d", None), ("", None), (None, None),
])
def test_parse_price(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_price("t").alias("p")).first().p
    assert got == expected


@pytest.mark.parametrize("text, expected", [
    ("03/2023", D(2023, 3, 1)), ("3/2023", D(2023, 3, 1)), ("12/1995", D(1995, 12, 1)),
    (" 03/2023", None), ("03/23", None), ("13/2023", None), ("00/2023", None), ("n/d", None),
    ("03/2023\n", None), (None, None),
])
def test_parse_month(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_month("t").alias("m")).first().m
    assert got == expected


@pytest.mark.parametrize("value, expected", [(0.125, 0.12), (0.545, 0.55), (1.015, 1.01), (110.825, 110.82)])
def test_round_cents_half_to_even_on_scaled_double(spark, value, expected):
    got = spark.createDataFrame([(value,)], "v double").select(round_cents("v").alias("r")).first().r
    assert got == expected


def test_change_ratio_with_zero_or_missing_divisor_is_null(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (3.0, 2.0)], "n double, o double")
    assert [r.c for r in df.select(change_ratio("n", "o").alias("c")).collect()] == [None, None, 0.5]


def test_validate_sheet_rows_splits_problem_rows(spark):
    rows = rows_df(spark, [("01/2024", "1,00"), ("n/d", "1,00"), ("02/2024", "s/c"), ("x", "-"), (None, None)])
    quarantined, passed = sheet.validate_sheet_rows(rows)
    assert sorted((r.row_idx, r.problem) for r in quarantined.collect()) == [(2, "period"), (3, "price"), (4, "both")]
    assert sorted(r.row_idx for r in passed.collect()) == [1, 5]


def test_missing_anchor_can_be_made_an_error(spark, golden):
    _, series, rates, _ = golden
    rows = rows_df(spark, [("02/2025", "10,00"), ("04/2025", "11,00")], workbook_id=7)
    with pytest.raises(Exception, match="workbook 7 has no row in the anchor month 2025-03-01"):
        restate.restate(rows, series, rates, ANCHOR, on_missing="raise").collect()
