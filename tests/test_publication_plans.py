"""How reports over publications spread their work. Prices are made up for the tests."""

from __future__ import annotations

import datetime as dt

from deflator.operators import publications, sheet

CANDIDATES = ("workbook_id bigint, series_id bigint, period date, price double, published_at timestamp_ntz, "
              "loaded_at timestamp_ntz")
MONTH = dt.date(2025, 1, 1)


def day(number: int) -> dt.datetime:
    return dt.datetime(2025, 2, number)


def candidates(spark):
    """Workbooks 3 and 4 are loaded in the other order than published."""
    return spark.createDataFrame([(1, 7, MONTH, 1.0, day(1), day(1)), (2, 7, MONTH, 1.0, day(2), day(2)), (3, 7, MONTH, 3.0, day(3), day(5)),
                                  (4, 7, MONTH, 4.0, day(4), day(4)), (5, 7, MONTH, 5.0, day(6), day(6))], CANDIDATES)


def test_workbook_rows_are_spread_over_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(sheet, "ROWS_PER_TASK", 10)
    rows = spark.range(200).selectExpr("id div 2 as workbook_id", "id as series_id", "id as row_idx", "'01/2025' as period_raw",
                                       "'1,5' as price_raw")
    assert sheet.by_workbook(rows).rdd.getNumPartitions() == 21
    assert sheet.imputed_month_collisions(rows).count() == 100


def test_price_revisions_shuffle_candidates_once(spark, capsys):
    found = publications.price_revisions(candidates(spark))
    found.explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
    assert sorted((r.workbook_id, r.old_price, r.new_price) for r in found.collect()) == [(3, 1.0, 3.0), (4, 3.0, 4.0), (5, 4.0, 5.0)]


def test_price_versions_shuffle_candidates_once(spark, capsys):
    found = publications.price_versions(candidates(spark))
    assert sorted((r.valid_from, r.price, r.valid_to) for r in found.where("valid_to is not null").collect()) == [
        (day(1), 1.0, day(4)), (day(4), 4.0, day(6))]
    assert [(r.valid_from, r.price) for r in found.where("valid_to is null").collect()] == [(day(6), 5.0)]
    found.explain()
    assert capsys.readouterr().out.count("Exchange ") == 1


def test_consensus_prices_are_spread_over_the_given_tasks(spark):
    found = publications.series_consensus_price(candidates(spark), 7)
    assert found.rdd.getNumPartitions() == 7
    assert [tuple(r) for r in found.collect()] == [(7, MONTH, 5.0, 5, 5)]


def test_cleaned_prices_are_read_once(spark, capsys):
    rows = spark.createDataFrame([(1, 7, 5, "01/2025", "1,5"), (1, 7, 6, "01/2025", "s/c"), (1, 7, 7, "02/2025", "-"), (1, 7, 8, "13/2025", None)],
                                 "workbook_id long, series_id long, row_idx long, period_raw string, price_raw string")
    books = spark.createDataFrame([(1, day(1), day(1))], "workbook_id long, published_at timestamp_ntz, loaded_at timestamp_ntz")
    found = publications.price_candidates(rows, books)
    assert [(r.period, r.price) for r in found.collect()] == [(MONTH, 1.5)]
    found.explain()
    filters = [line for line in capsys.readouterr().out.splitlines() if "Filter" in line]
    assert not any("replace(" in line for line in filters)


def test_rows_of_files_loaded_once_are_dropped_before_the_shuffle(spark, capsys):
    books = spark.createDataFrame([(i, "a" if i < 2 else f"b{i}", day(1), day(2)) for i in range(9)],
                                  "workbook_id long, file_path string, published_at timestamp_ntz, loaded_at timestamp_ntz")
    rows = spark.range(9).selectExpr("id as workbook_id", "5L as row_idx", "'01/2025' as period_raw", "'1,5' as price_raw")
    found = publications.duplicate_workbook_loads(books, rows)
    assert [tuple(r) for r in found.collect()] == [("a", day(1), 2, 0, True)]
    found.explain()
    assert "LeftSemi, BuildRight" in capsys.readouterr().out
