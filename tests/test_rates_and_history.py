"""Rate responses (usable, quarantined, failed), current-rate selection, archives and
stored-history helpers. Response bodies and labels are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
from deflator.functions import name_key, repair_latin1_utf8
from deflator.operators import rates

D = dt.date
T = dt.datetime
FETCHES = ("fetch_id bigint, run_id string, rate_code bigint, date_from string, date_to string, "
           "requested_at timestamp_ntz, received_at timestamp_ntz, status int, body string")

GOOD = '[{"data": "01/01/2025", "valor": "0.50"}, {"data": "01/02/2025", "valor": "-0.25"}]'
INDENTED = '[\n  {\n    "data": "1/3/2025",\n    "valor": "0.75"\n  }\n]'


def fetch_log(spark, rows):
    base = T(2025, 4, 1, 12, 0)
    full = [(fid, run, code, "01/01/2025", "31/03/2025", base, received, status, body)
            for fid, run, code, received, status, body in rows]
    return spark.createDataFrame(full, FETCHES)


def test_usable_quarantined_and_failed_fetches(spark):
    log = fetch_log(spark, [
        (1, "r1", 433, T(2025, 4, 1, 12, 1), 200, GOOD),
        (1, "r1", 433, T(2025, 4, 1, 12, 1), 200, GOOD),  # delivered twice
        (2, "r1", 433, T(2025, 4, 1, 12, 2), 200, INDENTED),
        (3, "r1", 433, T(2025, 4, 1, 12, 3), 200, GOOD[:30]),  # truncated
        (4, "r2", 433, T(2025, 4, 1, 12, 4), 200, '{"data": "01/01/2025", "valor": "0.5"}'),
        (5, "r2", 433, T(2025, 4, 1, 12, 5), 200, "[]"),
        (6, "r2", 433, T(2025, 4, 1, 12, 6), 200, '[{"data": "01/01/2025", "valor": 0.5}]'),
        (7, "r2", 433, T(2025, 4, 1, 12, 7), 200, '[{"data": "31/02/2025", "valor": "0.5"}]'),
        (8, "r2", 433, T(2025, 4, 1, 12, 8), 200, '[{"data": "01/01/2025"}]'),
        (9, "r2", 433, T(2025, 4, 1, 12, 9), 500, "<html>erro</html>"),
        (10, "r2", 433, None, None, None),
        (11, "r2", 433, T(2025, 4, 1, 12, 9), 200, None),
    ])
    records = rates.rate_records(log).orderBy("fetch_id", "pos").collect()
    assert [(r.fetch_id, r.pos, r.data, r.valor) for r in records] == [
        (1, 0, "01/01/2025", "0.50"), (1, 1, "01/02/2025", "-0.25"), (2, 0, "1/3/2025", "0.75")]
    quarantined = sorted(r.fetch_id for r in rates.quarantine_rate_bodies(log).collect())
    assert quarantined == [3, 4, 6, 7, 8, 11]
    ok, failed = rates.route_failed_fetches(log)
    assert sorted(r.fetch_id for r in failed.collect()) == [9, 10]
    assert ok.where("status <> 200").count() == 0
    typed = rates.ingest_rates(log).orderBy("fetch_id", "pos").collect()
    assert [(r.period, r.rate) for r in typed] == [(D(2025, 1, 1), 0.5), (D(2025, 2, 1), -0.25), (D(2025, 3, 1), 0.75)]


def test_latest_rate_is_from_the_newest_received_fetch(spark):
    newer = '[{"data": "01/01/2025", "valor": "0.60"}, {"data": "01/01/2025", "valor": "0.70"}]'
    log = fetch_log(spark, [
        (1, "r1", 433, T(2025, 4, 1), 200, '[{"data": "01/01/2025", "valor": "0.50"}]'),
        (2, "r1", 433, T(2025, 4, 2), 200, newer),
        (3, "r1", 433, None, 200, '[{"data": "01/01/2025", "valor": "0.90"}]'),
    ])
    latest = rates.latest_rates(rates.rate_observations(log)).collect()
    assert [(r.rate, r.fetch_id) for r in latest] == [(0.7, 2)]
    # A fetch received earlier than all others never changes the winner.
    earlier = fetch_log(spark, [(0, "r0", 433, T(2025, 3, 1), 200, '[{"data": "01/01/2025", "valor": "9.99"}]')])
    again = rates.latest_rates(rates.rate_observations(log.unionByName(earlier))).collect()
    assert [(r.rate, r.fetch_id) for r in again] == [(0.7, 2)]


def test_repair_unit_labels(spark):
    # Made-up labels: double-encoded, correct, plain ASCII and outside Latin-1.
    df = spark.createDataFrame([("R$/cabeÃ§a",), ("R$/cabeça",), ("R$/kg",), ("R$/m€",), ("dÃºzias",)], "u string")
    got = [r.r for r in df.select(repair_latin1_utf8("u").alias("r")).collect()]
    assert got == ["R$/cabeça", "R$/cabeça", "R$/kg", "R$/m€", "dúzias"]


def test_name_key_ignores_case_and_spacing_but_not_accents(spark):
    df = spark.createDataFrame([("  BOI  Gordo\tSP ",), ("boi gordo sp",), ("Café SP",), ("cafe sp",)], "n string")
    assert [r.k for r in df.select(name_key("n").alias("k")).collect()] == \
        ["boi gordo sp", "boi gordo sp", "café sp", "cafe sp"]


def test_coverage_gaps_are_found_within_each_response_without_a_join(spark, capsys):
    seen = [(1, 433, D(2025, 1, 1)), (1, 433, D(2025, 3, 15)), (1, 433, D(2025, 3, 20)), (1, 433, D(2025, 6, 1)),
            (2, 433, D(2025, 1, 1)), (2, 433, D(2025, 2, 1)), (3, 433, None)]
    gaps = rates.rate_coverage_gaps(spark.createDataFrame(seen, "fetch_id bigint, rate_code bigint, period date"))
    assert sorted(map(tuple, gaps.collect())) == [(1, 433, D(2025, 2, 1)), (1, 433, D(2025, 4, 1)), (1, 433, D(2025, 5, 1))]
    gaps.explain()
    assert "Join" not in capsys.readouterr().out
