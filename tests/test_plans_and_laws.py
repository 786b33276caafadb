"""Physical-plan shape of the restatement, laws of the cleaning steps, and restarts of the
publish run."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st

from compare import diff_rows
from deflator.catalog import Tables
from deflator.operators import restate, sheet
from deflator.plans.inputs import current_rates

ROWS = "workbook_id bigint, series_id bigint, row_idx bigint, period_raw string, price_raw string"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_restatement_plan_shuffles_rows_once_and_stays_in_the_jvm(spark, small_tables):
    t = Tables(spark, small_tables)
    plan = _plan(restate.restate(t.sheet_rows, t.commodity_series, current_rates(t)))
    assert plan.count("Exchange hashpartitioning(workbook_id") == 1
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


def test_sheet_scan_reads_only_needed_columns(spark, small_tables):
    t = Tables(spark, small_tables)
    plan = _plan(sheet.forward_fill_prices(t.sheet_rows))
    assert "ReadSchema: struct<workbook_id:bigint,row_idx:bigint,price_raw:string>" in plan


def _impute_by_steps(cells: list[str | None]) -> list[dt.date | None]:
    """Row-by-row model: fill a missing month with the previous month plus one, repeated
    one row step at a time until nothing changes."""
    def parse(text):
        if text is None:
            return None
        m, y = text.split("/")
        return dt.date(int(y), int(m), 1)

    periods = [parse(c) for c in cells]
    changed = True
    while changed:
        changed = False
        nxt = list(periods)
        for i in range(1, len(periods)):
            if periods[i] is None and periods[i - 1] is not None and cells[i] is None:
                p = periods[i - 1]
                nxt[i] = dt.date(p.year + (p.month // 12), p.month % 12 + 1, 1)
                changed = True
        if nxt == periods:
            break
        periods = nxt
    return periods


month_text = st.one_of(st.none(), st.builds(lambda m, y: f"{m:02d}/{y}", st.integers(1, 12),
                                            st.integers(1995, 2026)))


@settings(max_examples=25, deadline=None)
@given(cells=st.lists(month_text, min_size=1, max_size=15))
def test_impute_periods_equals_the_repeated_one_step_fill(spark, cells):
    rows = spark.createDataFrame([(1, 1, 5 + 2 * i, c, None) for i, c in enumerate(cells)], ROWS)
    got = [r.period for r in sheet.impute_periods(rows).orderBy("row_idx").collect()]
    assert got == _impute_by_steps(cells)


def test_results_do_not_depend_on_other_workbooks(spark, small_tables):
    t = Tables(spark, small_tables)
    latest = current_rates(t)
    one = t.sheet_rows.select("workbook_id").distinct().orderBy("workbook_id").first().workbook_id
    alone = restate.restate(t.sheet_rows.where(f"workbook_id = {one}"), t.commodity_series, latest)
    together = restate.restate(t.sheet_rows, t.commodity_series, latest).where(f"workbook_id = {one}")
    cols = ["row_idx", "period", "price", "cum_rate", "real_price"]
    assert not diff_rows([tuple(r[c] for c in cols) for r in alone.collect()],
                         [tuple(r[c] for c in cols) for r in together.collect()], rel=0.0)
