r"""Expected-result SQL (DuckDB dialect) stating what the jobs return, for testing them.

Each constant is one standalone query over views named after the input tables
(``sheet_rows``, ``workbooks``, ``commodity_series``, ``rate_fetches``, ``price_history``).
They are written independently of the Spark code: straightforward window and join SQL, with
sums and products folded left to right (``list_reduce``) so floating-point results are the
same as a row-by-row computation. Jobs that write files are stated by what reading their
output back must give. Defaults match the jobs' defaults: anchor month 2025-03-01, and the
run time of a publish or upsert is the newest workbook load.
"""

from __future__ import annotations

ANCHOR = "DATE '2025-03-01'"
ANCHOR_MONTH_INDEX = "(2025 * 12 + 3 - 1)"
WS = r"[ \t\n\v\f\r]"

# ---------------------------------------------------------------------------------------
# Shared common table expressions
# ---------------------------------------------------------------------------------------

# Workbook rows with the parsed month, the imputed month, the filled price text and price.
SHEET_CTES = rf"""
parsed AS (
  SELECT s.*,
         CASE WHEN regexp_full_match(period_raw, '[0-9]{{1,2}}/[0-9]{{4}}')
                   AND TRY_CAST(split_part(period_raw, '/', 1) AS INTEGER) BETWEEN 1 AND 12
              THEN make_date(TRY_CAST(split_part(period_raw, '/', 2) AS INTEGER),
                             TRY_CAST(split_part(period_raw, '/', 1) AS INTEGER), 1)
         END AS parsed,
         row_number() OVER (PARTITION BY workbook_id ORDER BY row_idx) AS step
  FROM sheet_rows s
),
filled AS (
  SELECT *,
         COALESCE(parsed, CAST(
           last_value(parsed IGNORE NULLS) OVER so_far
           + to_months(CAST(step - last_value(CASE WHEN parsed IS NOT NULL THEN step END IGNORE NULLS)
                                   OVER so_far AS INTEGER)) AS DATE)) AS period,
         last_value(price_raw IGNORE NULLS) OVER so_far AS price_filled
  FROM parsed
  WINDOW so_far AS (PARTITION BY workbook_id ORDER BY row_idx
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
cleaned AS (
  SELECT *, parsed IS NULL AND period IS NOT NULL AS imputed,
         TRY_CAST(NULLIF(regexp_extract(replace(price_filled, ',', '.'),
                  '^{WS}*(-?[0-9]+(?:\.[0-9]+)?){WS}*$', 1), '') AS DOUBLE) AS price
  FROM filled
)"""

# Usable rate-service responses flattened to records, typed observations and current rates.
RATE_CTES = r"""
fetches AS (
  SELECT * FROM rate_fetches
  QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY fetch_id) = 1
),
bodies AS (
  SELECT fetch_id, run_id, rate_code, received_at, from_json(body, '["json"]') AS elems
  FROM fetches
  WHERE status = 200 AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'
),
elements AS (
  SELECT fetch_id, run_id, rate_code, received_at,
         CAST(generate_subscripts(elems, 1) - 1 AS INTEGER) AS pos, unnest(elems) AS e
  FROM bodies
),
checked AS (
  SELECT *,
         COALESCE(json_type(e) = 'OBJECT'
                  AND json_type(e, '$.data') = 'VARCHAR'
                  AND json_type(e, '$.valor') = 'VARCHAR'
                  AND regexp_full_match(e ->> '$.data', '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                  AND try_strptime(e ->> '$.data', '%d/%m/%Y') IS NOT NULL
                  AND regexp_full_match(e ->> '$.valor', '[+-]?[0-9]+(\.[0-9]+)?'), FALSE) AS ok
  FROM elements
),
usable AS (
  SELECT fetch_id FROM fetches
  WHERE status = 200 AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'
    AND fetch_id NOT IN (SELECT fetch_id FROM checked WHERE NOT ok)
),
records AS (
  SELECT fetch_id, run_id, rate_code, received_at, pos, e ->> '$.data' AS data, e ->> '$.valor' AS valor
  FROM checked WHERE fetch_id IN (SELECT fetch_id FROM usable)
),
observations AS (
  SELECT *, CAST(strptime(data, '%d/%m/%Y') AS DATE) AS period, CAST(valor AS DOUBLE) AS rate
  FROM records
),
latest AS (
  SELECT rate_code, period, rate, fetch_id FROM observations
  QUALIFY row_number() OVER (PARTITION BY rate_code, period
                             ORDER BY received_at DESC NULLS LAST, fetch_id DESC, pos DESC) = 1
)"""

# Workbook rows joined to their series' rate, cumulated, anchored and restated.
RESTATE_CTES = rf"""
with_rates AS (
  SELECT c.*, cs.rate_code, l.rate
  FROM cleaned c
  LEFT JOIN commodity_series cs ON cs.series_id = c.series_id
  LEFT JOIN latest l ON l.rate_code = cs.rate_code AND l.period = c.period
),
cumulated AS (
  SELECT *,
         CASE WHEN rate IS NOT NULL THEN list_reduce(list(COALESCE(rate, 0.0)) OVER so_far,
                                                     lambda x, y: x + y) END AS cum_rate
  FROM with_rates
  WINDOW so_far AS (PARTITION BY workbook_id ORDER BY row_idx
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
anchors AS (
  SELECT workbook_id,
         CAST(count_if(period = {ANCHOR}) AS BIGINT) AS anchor_rows,
         min(row_idx) FILTER (WHERE period = {ANCHOR}) AS anchor_row_idx
  FROM cumulated GROUP BY workbook_id
),
anchored AS (
  SELECT c.*, a.anchor_rows, a.anchor_row_idx, f.cum_rate AS anchor_cum_rate
  FROM cumulated c
  JOIN anchors a USING (workbook_id)
  LEFT JOIN cumulated f ON f.workbook_id = a.workbook_id AND f.row_idx = a.anchor_row_idx
),
restated AS (
  SELECT *,
         round_even((price + price * ((anchor_cum_rate - cum_rate) / 100.0)) * 100.0, 0) / 100.0 AS real_price
  FROM anchored
),
real_prices AS (
  SELECT r.workbook_id, r.series_id, r.row_idx, r.period, r.price, r.rate, r.cum_rate, r.real_price,
         h.cmdty_vl_rs_um AS stored_price,
         (r.real_price - h.cmdty_vl_rs_um) / NULLIF(h.cmdty_vl_rs_um, 0) AS change_vs_stored
  FROM restated r
  LEFT JOIN price_history h ON h.series_id = r.series_id AND h.dt_cmdty = r.period
)"""

# One current price per series and month from overlapping publications.
CONSENSUS_CTES = r"""
candidates AS (
  SELECT c.workbook_id, c.series_id, c.period, c.price, w.published_at, w.loaded_at
  FROM cleaned c JOIN workbooks w USING (workbook_id)
  WHERE c.period IS NOT NULL AND c.price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.workbook_id, c.period ORDER BY c.row_idx DESC) = 1
),
consensus AS (
  SELECT series_id, period, price, workbook_id,
         count(*) OVER (PARTITION BY series_id, period) AS publications
  FROM candidates
  QUALIFY row_number() OVER (PARTITION BY series_id, period
                             ORDER BY published_at DESC, loaded_at ASC, workbook_id ASC) = 1
),
changes AS (
  SELECT c.series_id, c.period, c.price, p.price AS prev_price,
         (c.price - p.price) / NULLIF(p.price, 0) AS change
  FROM consensus c
  LEFT JOIN consensus p ON p.series_id = c.series_id AND p.period = CAST(c.period - INTERVAL 1 MONTH AS DATE)
)"""

# Stored history reduced to one row per series and month, with the row-over-row change.
HISTORY_CTES = r"""
reduced AS (
  SELECT * FROM price_history
  QUALIFY row_number() OVER (PARTITION BY series_id, dt_cmdty
                             ORDER BY dt_etl DESC NULLS LAST, cmdty_vl_rs_um DESC NULLS LAST,
                                      cmdty_var_mes_perc DESC NULLS LAST, nome_cmdty DESC NULLS LAST,
                                      tipo_cmdty DESC NULLS LAST, cmdty_um DESC NULLS LAST) = 1
),
changed AS (
  SELECT *,
         CASE WHEN row_number() OVER w = 1 THEN 0.0
              ELSE (cmdty_vl_rs_um - lag(cmdty_vl_rs_um) OVER w) / NULLIF(lag(cmdty_vl_rs_um) OVER w, 0)
         END AS change
  FROM reduced
  WINDOW w AS (PARTITION BY series_id ORDER BY dt_cmdty)
)"""

RUN_DATE = "(SELECT CAST(max(loaded_at) AS DATE) FROM workbooks)"

# Incoming history rows: each series' latest workbook, restated, one row per month.
INCOMING_CTES = rf"""
latest_workbook AS (
  SELECT series_id, workbook_id FROM workbooks
  QUALIFY row_number() OVER (PARTITION BY series_id
                             ORDER BY published_at DESC, loaded_at ASC, workbook_id ASC) = 1
),
incoming AS (
  SELECT r.series_id, r.period AS dt_cmdty, cs.nome_cmdty, cs.tipo_cmdty, cs.cmdty_um,
         r.real_price AS cmdty_vl_rs_um,
         (r.real_price - s.cmdty_vl_rs_um) / NULLIF(s.cmdty_vl_rs_um, 0) AS cmdty_var_mes_perc,
         {RUN_DATE} AS dt_etl
  FROM restated r
  JOIN latest_workbook lw ON lw.workbook_id = r.workbook_id
  LEFT JOIN commodity_series cs ON cs.series_id = r.series_id
  LEFT JOIN reduced s ON s.series_id = r.series_id AND s.dt_cmdty = r.period
  WHERE r.period IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.series_id, r.period ORDER BY r.row_idx DESC) = 1
),
upserted AS (
  SELECT series_id, dt_cmdty, nome_cmdty, tipo_cmdty, cmdty_um, cmdty_vl_rs_um, cmdty_var_mes_perc, dt_etl
  FROM incoming
  UNION ALL
  SELECT h.series_id, h.dt_cmdty, h.nome_cmdty, h.tipo_cmdty, h.cmdty_um, h.cmdty_vl_rs_um,
         h.cmdty_var_mes_perc, h.dt_etl
  FROM price_history h
  WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.series_id = h.series_id AND i.dt_cmdty = h.dt_cmdty)
)"""


def _with(*blocks: str) -> str:
    return "WITH " + ",".join(b.strip("\n") for b in blocks) + "\n"


# ---------------------------------------------------------------------------------------
# Workbook rows
# ---------------------------------------------------------------------------------------

PARSE_SHEET_MONTHS_SQL = _with(SHEET_CTES) + """
SELECT workbook_id, row_idx, period_raw, parsed FROM cleaned"""

IMPUTE_PERIODS_SQL = _with(SHEET_CTES) + """
SELECT workbook_id, series_id, row_idx, period, imputed FROM cleaned"""

FORWARD_FILL_PRICES_SQL = _with(SHEET_CTES) + """
SELECT workbook_id, row_idx, price_filled FROM cleaned"""

CLEAN_PRICES_SQL = _with(SHEET_CTES) + """
SELECT workbook_id, row_idx, price FROM cleaned"""

ANY_MISSING_PERIODS_SQL = _with(SHEET_CTES) + """
SELECT workbook_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(parsed IS NULL) AS BIGINT) AS missing,
       count_if(parsed IS NULL) > 0 AS any_missing,
       CAST(count_if(period IS NULL) AS BIGINT) AS leading_missing
FROM cleaned GROUP BY workbook_id"""

PREVIOUS_ROW_SQL = """
SELECT workbook_id, row_idx,
       lag(row_idx) OVER w AS prev_row_idx,
       lag(period_raw) OVER w AS prev_period_raw,
       lag(price_raw) OVER w AS prev_price_raw
FROM sheet_rows
WINDOW w AS (PARTITION BY workbook_id ORDER BY row_idx)"""

_TEXT_PROBLEMS = rf"""
checked AS (
  SELECT *,
         period_raw IS NOT NULL AND NOT COALESCE(
           regexp_full_match(period_raw, '[0-9]{{1,2}}/[0-9]{{4}}')
           AND TRY_CAST(split_part(period_raw, '/', 1) AS INTEGER) BETWEEN 1 AND 12, FALSE) AS bad_period,
         price_raw IS NOT NULL AND NOT regexp_full_match(
           replace(price_raw, ',', '.'), '{WS}*-?[0-9]+(\.[0-9]+)?{WS}*') AS bad_price
  FROM sheet_rows
)"""

VALIDATE_SHEET_ROWS_SQL = _with(_TEXT_PROBLEMS) + """
SELECT workbook_id, row_idx, period_raw, price_raw,
       CASE WHEN bad_period AND bad_price THEN 'both' WHEN bad_period THEN 'period' ELSE 'price' END AS problem
FROM checked WHERE bad_period OR bad_price"""

WORKBOOK_QUALITY_SQL = _with(SHEET_CTES, _TEXT_PROBLEMS) + """
, per_workbook AS (
  SELECT c.workbook_id, count(*) AS rows,
         count_if(c.period_raw IS NULL) AS null_periods, count_if(k.bad_period) AS bad_periods,
         count_if(c.price_raw IS NULL) AS null_prices, count_if(k.bad_price) AS bad_prices,
         count_if(c.price IS NULL) AS unfilled_prices,
         min(c.period) AS first_period, max(c.period) AS last_period,
         max(c.row_idx) - min(c.row_idx) + 1 - count(*) AS row_gaps
  FROM cleaned c JOIN checked k USING (workbook_id, row_idx)
  GROUP BY c.workbook_id
)
SELECT w.workbook_id,
       CAST(COALESCE(p.rows, 0) AS BIGINT) AS rows,
       CAST(COALESCE(p.null_periods, 0) AS BIGINT) AS null_periods,
       CAST(COALESCE(p.bad_periods, 0) AS BIGINT) AS bad_periods,
       CAST(COALESCE(p.null_prices, 0) AS BIGINT) AS null_prices,
       CAST(COALESCE(p.bad_prices, 0) AS BIGINT) AS bad_prices,
       CAST(COALESCE(p.unfilled_prices, 0) AS BIGINT) AS unfilled_prices,
       p.first_period, p.last_period, CAST(p.row_gaps AS BIGINT) AS row_gaps
FROM workbooks w LEFT JOIN per_workbook p USING (workbook_id)"""

IMPUTED_MONTH_COLLISIONS_SQL = _with(SHEET_CTES) + """
SELECT workbook_id, period, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(imputed) AS BIGINT) AS imputed_rows, min(row_idx) AS first_row_idx
FROM cleaned WHERE period IS NOT NULL
GROUP BY workbook_id, period HAVING count(*) >= 2"""

# ---------------------------------------------------------------------------------------
# Rate fetch log
# ---------------------------------------------------------------------------------------

ROUTE_FAILED_FETCHES_SQL = """
SELECT fetch_id, run_id, rate_code, date_from, date_to, requested_at, status, body
FROM rate_fetches WHERE status IS DISTINCT FROM 200
QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY fetch_id) = 1"""

QUARANTINE_RATE_BODIES_SQL = _with(RATE_CTES) + """
SELECT fetch_id, run_id, rate_code, body FROM fetches
WHERE status = 200 AND fetch_id NOT IN (SELECT fetch_id FROM usable)"""

RATE_RECORDS_SQL = _with(RATE_CTES) + """
SELECT fetch_id, rate_code, pos, data, valor FROM records"""

INGEST_RATES_SQL = _with(RATE_CTES) + """
SELECT fetch_id, run_id, rate_code, pos, period, rate FROM observations"""

ARCHIVE_RAW_RATES_SQL = _with(RATE_CTES) + """
SELECT run_id, fetch_id, pos, data, valor FROM records"""

RATES_CSV_SNAPSHOT_SQL = _with(RATE_CTES) + """
SELECT run_id, fetch_id, period, rate FROM observations"""

LATEST_RATES_SQL = _with(RATE_CTES) + """
SELECT rate_code, period, rate, fetch_id FROM latest"""

RATE_REVISIONS_SQL = _with(RATE_CTES) + """
, firsts AS (
  SELECT rate_code, period, rate AS first_rate FROM observations
  QUALIFY row_number() OVER (PARTITION BY rate_code, period
                             ORDER BY received_at ASC NULLS FIRST, fetch_id ASC, pos DESC) = 1
)
SELECT o.rate_code, o.period, CAST(count(DISTINCT o.rate) AS BIGINT) AS distinct_values,
       CAST(count(DISTINCT o.fetch_id) AS BIGINT) AS fetches,
       any_value(f.first_rate) AS first_rate, any_value(l.rate) AS latest_rate
FROM observations o
JOIN firsts f USING (rate_code, period)
JOIN latest l USING (rate_code, period)
GROUP BY o.rate_code, o.period HAVING count(DISTINCT o.rate) > 1"""

RATE_COVERAGE_GAPS_SQL = _with(RATE_CTES) + """
, months AS (
  SELECT DISTINCT fetch_id, rate_code, CAST(date_trunc('month', period) AS DATE) AS period FROM observations
),
spans AS (
  SELECT fetch_id, rate_code, min(period) AS first, max(period) AS last FROM months GROUP BY 1, 2
),
inner_months AS (
  SELECT fetch_id, rate_code,
         CAST(unnest(generate_series(first + INTERVAL 1 MONTH, last - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE)
           AS period
  FROM spans WHERE last > first + INTERVAL 1 MONTH
)
SELECT i.fetch_id, i.rate_code, i.period FROM inner_months i
WHERE NOT EXISTS (SELECT 1 FROM months m WHERE m.fetch_id = i.fetch_id AND m.period = i.period)"""

FETCH_FAILURE_SUMMARY_SQL = """
WITH fetches AS (
  SELECT * FROM rate_fetches QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY fetch_id) = 1
)
SELECT rate_code, status, CAST(count(*) AS BIGINT) AS fetches, CAST(count(DISTINCT run_id) AS BIGINT) AS runs,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM fetches GROUP BY rate_code, status"""

_FACTORS = r"""
factors AS (
  SELECT rate_code, period, 1.0 + rate / 100.0 AS factor, year(period) * 12 + month(period) - 1 AS mi
  FROM latest WHERE day(period) = 1
)"""

PRICE_INDEX_REBASED_SQL = _with(RATE_CTES, _FACTORS) + f"""
, after_anchor AS (
  SELECT rate_code, period,
         CASE WHEN count(*) OVER fw = mi - {ANCHOR_MONTH_INDEX}
              THEN 100.0 * list_reduce(list(factor) OVER fw, lambda x, y: x * y) END AS index_value
  FROM factors WHERE period > {ANCHOR}
  WINDOW fw AS (PARTITION BY rate_code ORDER BY mi ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
up_to_anchor AS (
  SELECT rate_code, period,
         CASE WHEN period = {ANCHOR} THEN 100.0
              WHEN count(*) OVER bw = {ANCHOR_MONTH_INDEX} - mi
              THEN 100.0 / list_reduce(list(factor) OVER bw, lambda x, y: x * y, 1.0) END AS index_value
  FROM factors WHERE period <= {ANCHOR}
  WINDOW bw AS (PARTITION BY rate_code ORDER BY mi DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT * FROM after_anchor UNION ALL SELECT * FROM up_to_anchor"""

INFLATION_12M_SQL = _with(RATE_CTES, _FACTORS) + """
SELECT rate_code, period, CAST(count(*) OVER w AS BIGINT) AS months,
       CASE WHEN count(*) OVER w = 12
            THEN (list_reduce(list(factor) OVER w, lambda x, y: x * y) - 1.0) * 100.0 END AS acc_12m
FROM factors
WINDOW w AS (PARTITION BY rate_code ORDER BY mi RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)"""

INFLATION_ANNUAL_SQL = _with(RATE_CTES, _FACTORS) + """
SELECT rate_code, CAST(year(period) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS months,
       (list_reduce(list(factor ORDER BY period), lambda x, y: x * y, 1.0) - 1.0) * 100.0 AS annual_pct,
       count(*) = 12 AS complete
FROM factors GROUP BY rate_code, year(period)"""

# ---------------------------------------------------------------------------------------
# Restatement
# ---------------------------------------------------------------------------------------

JOIN_RATES_SQL = _with(SHEET_CTES, RATE_CTES, RESTATE_CTES) + """
SELECT workbook_id, row_idx, series_id, period, rate_code, rate FROM with_rates"""

CUMULATIVE_RATES_SQL = _with(SHEET_CTES, RATE_CTES, RESTATE_CTES) + """
SELECT workbook_id, row_idx, rate, cum_rate FROM cumulated"""

ANCHOR_VALUES_SQL = _with(SHEET_CTES, RATE_CTES, RESTATE_CTES) + """
SELECT DISTINCT workbook_id, anchor_rows, anchor_row_idx, anchor_cum_rate FROM anchored"""

RESTATE_PRICES_SQL = _with(SHEET_CTES, RATE_CTES, RESTATE_CTES) + """
SELECT workbook_id, row_idx, price, cum_rate, anchor_cum_rate, real_price FROM restated"""

JOIN_STORED_SQL = _with(SHEET_CTES) + """
SELECT c.workbook_id, c.row_idx, c.series_id, c.period, h.cmdty_vl_rs_um AS stored_price,
       h.cmdty_var_mes_perc AS stored_change, h.dt_etl
FROM cleaned c LEFT JOIN price_history h ON h.series_id = c.series_id AND h.dt_cmdty = c.period"""

REAL_PRICE_SERIES_SQL = _with(SHEET_CTES, RATE_CTES, RESTATE_CTES) + """
SELECT * FROM real_prices"""

STORED_DRIFT_SUMMARY_SQL = _with(SHEET_CTES, RATE_CTES, RESTATE_CTES) + """
SELECT series_id, CAST(count(*) AS BIGINT) AS compared, avg(abs(change_vs_stored)) AS mean_abs_change,
       max(abs(change_vs_stored)) AS max_abs_change
FROM real_prices WHERE change_vs_stored IS NOT NULL GROUP BY series_id"""

# Cleaned rows restated by compounding the monthly rates between their month and the anchor.
COMPOUND_CTES = f"""
bounds AS (SELECT rate_code, min(mi) AS lo, max(mi) AS hi FROM factors GROUP BY rate_code),
calendar AS (
  SELECT rate_code, unnest(range(lo - 1, greatest(hi, {ANCHOR_MONTH_INDEX}) + 1)) AS mi FROM bounds
),
dense AS (SELECT c.rate_code, c.mi, f.factor FROM calendar c LEFT JOIN factors f USING (rate_code, mi)),
from_anchor AS (
  SELECT rate_code, mi,
         CASE WHEN count(factor) OVER fw = mi - {ANCHOR_MONTH_INDEX}
              THEN list_reduce(list(factor) OVER fw, lambda x, y: x * y) END AS growth
  FROM dense WHERE mi > {ANCHOR_MONTH_INDEX}
  WINDOW fw AS (PARTITION BY rate_code ORDER BY mi ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
to_anchor AS (
  SELECT rate_code, mi,
         CASE WHEN mi = {ANCHOR_MONTH_INDEX} THEN 1.0
              WHEN count(factor) OVER bw = {ANCHOR_MONTH_INDEX} - mi
              THEN list_reduce(list(factor) OVER bw, lambda x, y: x * y, 1.0) END AS growth
  FROM dense WHERE mi <= {ANCHOR_MONTH_INDEX}
  WINDOW bw AS (PARTITION BY rate_code ORDER BY mi DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
rows_with_codes AS (
  SELECT c.*, cs.rate_code, year(c.period) * 12 + month(c.period) - 1 AS mi
  FROM cleaned c LEFT JOIN commodity_series cs ON cs.series_id = c.series_id
),
compounded AS (
  SELECT r.workbook_id, r.row_idx, r.period, r.price,
         CASE WHEN r.rate_code IS NULL THEN NULL
              WHEN r.period < {ANCHOR} THEN r.price * t.growth
              WHEN r.period > {ANCHOR} THEN r.price / f.growth
              WHEN r.period = {ANCHOR} THEN r.price END AS real_price_compound
  FROM rows_with_codes r
  LEFT JOIN to_anchor t ON t.rate_code = r.rate_code AND t.mi = r.mi
  LEFT JOIN from_anchor f ON f.rate_code = r.rate_code AND f.mi = r.mi
)"""

COMPOUND_REAL_PRICE_SQL = _with(SHEET_CTES, RATE_CTES, _FACTORS, COMPOUND_CTES) + """
SELECT workbook_id, row_idx, period, price, real_price_compound FROM compounded"""

RESTATEMENT_METHOD_GAP_SQL = _with(SHEET_CTES, RATE_CTES, RESTATE_CTES, _FACTORS, COMPOUND_CTES) + """
, gaps AS (
  SELECT r.series_id,
         abs((r.price + r.price * ((r.anchor_cum_rate - r.cum_rate) / 100.0) - c.real_price_compound)
             / NULLIF(c.real_price_compound, 0)) AS gap
  FROM restated r JOIN compounded c USING (workbook_id, row_idx)
)
SELECT series_id, CAST(count(*) AS BIGINT) AS rows_compared, avg(gap) AS mean_abs_gap, max(gap) AS max_abs_gap
FROM gaps WHERE gap IS NOT NULL GROUP BY series_id"""

# ---------------------------------------------------------------------------------------
# Publications and consensus prices
# ---------------------------------------------------------------------------------------

LATEST_WORKBOOK_PER_SERIES_SQL = """
SELECT series_id, workbook_id, published_at, count(*) OVER (PARTITION BY series_id) AS workbooks
FROM workbooks
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY published_at DESC, loaded_at ASC, workbook_id ASC) = 1"""

SERIES_CONSENSUS_PRICE_SQL = _with(SHEET_CTES, CONSENSUS_CTES) + """
SELECT series_id, period, price, workbook_id, CAST(publications AS BIGINT) AS publications FROM consensus"""

PRICE_REVISIONS_SQL = _with(SHEET_CTES, CONSENSUS_CTES) + """
, ordered AS (
  SELECT series_id, period, workbook_id, published_at, price AS new_price,
         lag(price) OVER (PARTITION BY series_id, period ORDER BY published_at, loaded_at, workbook_id) AS old_price
  FROM candidates
)
SELECT series_id, period, workbook_id, published_at, old_price, new_price
FROM ordered WHERE old_price IS NOT NULL AND old_price <> new_price"""

DUPLICATE_WORKBOOK_LOADS_SQL = """
WITH groups AS (
  SELECT file_path, published_at, count(*) AS loads,
         arg_min(workbook_id, (loaded_at, workbook_id)) AS kept_workbook_id
  FROM workbooks GROUP BY file_path, published_at HAVING count(*) >= 2
),
members AS (
  SELECT w.workbook_id, w.file_path, w.published_at FROM workbooks w JOIN groups g USING (file_path, published_at)
),
tuples AS (
  SELECT m.file_path, m.published_at, m.workbook_id, (s.row_idx, s.period_raw, s.price_raw) AS t
  FROM members m JOIN sheet_rows s USING (workbook_id)
),
union_size AS (
  SELECT file_path, published_at, count(DISTINCT t) AS n FROM tuples GROUP BY 1, 2
),
own_size AS (
  SELECT m.file_path, m.published_at, m.workbook_id, count(DISTINCT t.t) AS n
  FROM members m LEFT JOIN tuples t USING (file_path, published_at, workbook_id)
  GROUP BY 1, 2, 3
)
SELECT g.file_path, g.published_at, CAST(g.loads AS BIGINT) AS loads, g.kept_workbook_id,
       bool_and(o.n = COALESCE(u.n, 0)) AS identical
FROM groups g
JOIN own_size o USING (file_path, published_at)
LEFT JOIN union_size u USING (file_path, published_at)
GROUP BY g.file_path, g.published_at, g.loads, g.kept_workbook_id"""

LATE_WORKBOOK_LOADS_SQL = """
SELECT w.workbook_id, w.series_id, w.published_at, w.loaded_at,
       (epoch_us(w.loaded_at) - epoch_us(w.published_at)) // 1000000 AS delay_seconds,
       EXISTS (SELECT 1 FROM workbooks o
               WHERE o.file_path = w.file_path AND o.published_at = w.published_at
                 AND (o.loaded_at < w.loaded_at OR (o.loaded_at = w.loaded_at AND o.workbook_id < w.workbook_id)))
         AS repeat_load
FROM workbooks w
WHERE w.loaded_at > w.published_at + INTERVAL 1 DAY"""

MONTHLY_PRICE_CHANGE_SQL = _with(SHEET_CTES, CONSENSUS_CTES) + """
SELECT series_id, period, price, prev_price, change FROM changes"""

ROLLING_PRICE_12M_SQL = _with(SHEET_CTES, CONSENSUS_CTES) + """
SELECT series_id, period, CAST(count(*) OVER w AS BIGINT) AS months_used,
       list_reduce(list(price) OVER w, lambda x, y: x + y, 0.0) / count(*) OVER w AS avg_12m
FROM (SELECT *, year(period) * 12 + month(period) - 1 AS mi FROM consensus)
WINDOW w AS (PARTITION BY series_id ORDER BY mi RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)"""

PRICE_VOLATILITY_12M_SQL = _with(SHEET_CTES, CONSENSUS_CTES) + """
, returns AS (
  SELECT series_id, period, year(period) * 12 + month(period) - 1 AS mi,
         CASE WHEN price > 0 AND prev_price > 0 THEN ln(price / prev_price) END AS r
  FROM changes
),
windows AS (
  SELECT series_id, period, list_filter(list(r) OVER w, lambda x: x IS NOT NULL) AS xs FROM returns
  WINDOW w AS (PARTITION BY series_id ORDER BY mi RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
),
moments AS (
  SELECT series_id, period, xs, len(xs) AS n,
         list_reduce(xs, lambda a, b: a + b, 0.0) / len(xs) AS mean
  FROM windows
)
SELECT series_id, period, CAST(n AS BIGINT) AS returns_used,
       CASE WHEN n >= 2 THEN sqrt(list_reduce(list_transform(xs, lambda x: (x - mean) * (x - mean)),
                                             lambda a, b: a + b, 0.0) / (n - 1)) END AS vol_12m
FROM moments"""

SEASONAL_PRICE_PROFILE_SQL = _with(SHEET_CTES, CONSENSUS_CTES) + """
, positive AS (SELECT *, year(period) AS year FROM consensus WHERE price > 0),
year_means AS (
  SELECT series_id, year, list_reduce(list(price ORDER BY period), lambda a, b: a + b, 0.0) / count(*) AS m
  FROM positive GROUP BY series_id, year
),
ratios AS (
  SELECT p.series_id, CAST(month(p.period) AS INTEGER) AS month, p.year, p.price / y.m AS ratio
  FROM positive p JOIN year_means y USING (series_id, year)
)
SELECT series_id, month, CAST(count(*) AS BIGINT) AS years,
       list_reduce(list(ratio ORDER BY year), lambda a, b: a + b, 0.0) / count(*) AS mean_ratio
FROM ratios GROUP BY series_id, month"""

SERIES_SUMMARY_SQL = _with(SHEET_CTES, CONSENSUS_CTES) + """
SELECT series_id, min(period) AS first_period, max(period) AS last_period, CAST(count(*) AS BIGINT) AS months,
       min(price) AS min_price, max(price) AS max_price,
       list_reduce(list(price ORDER BY period), lambda a, b: a + b, 0.0) / count(*) AS avg_price
FROM consensus GROUP BY series_id"""

TOP_MONTHLY_MOVES_SQL = _with(SHEET_CTES, CONSENSUS_CTES) + """
SELECT series_id, CAST(rank AS INTEGER) AS rank, period, change FROM (
  SELECT series_id, period, change,
         row_number() OVER (PARTITION BY series_id ORDER BY abs(change) DESC, period ASC) AS rank
  FROM changes WHERE change IS NOT NULL
) WHERE rank <= 5"""

ANNUAL_AVERAGE_PRICE_SQL = _with(SHEET_CTES, CONSENSUS_CTES) + """
SELECT series_id, CAST(year(period) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS months,
       list_reduce(list(price ORDER BY period), lambda a, b: a + b, 0.0) / count(*) AS avg_price
FROM consensus GROUP BY series_id, year(period)"""

CORRELATION_TO_SERIES_SQL = _with(SHEET_CTES, CONSENSUS_CTES) + """
, reference AS (
  SELECT series_id FROM workbooks GROUP BY series_id ORDER BY count(*) DESC, series_id ASC LIMIT 1
),
valid AS (SELECT series_id, period, change FROM changes WHERE change IS NOT NULL),
ref AS (SELECT period, change AS ref_change FROM valid WHERE series_id = (SELECT series_id FROM reference)),
pairs AS (
  SELECT v.series_id, list((v.period, v.change, r.ref_change) ORDER BY v.period)
           FILTER (WHERE r.ref_change IS NOT NULL) AS p
  FROM valid v LEFT JOIN ref r USING (period)
  WHERE v.series_id <> (SELECT series_id FROM reference)
  GROUP BY v.series_id
),
stats AS (
  SELECT series_id, COALESCE(len(p), 0) AS n,
         list_transform(p, lambda s: s[2]) AS xs, list_transform(p, lambda s: s[3]) AS ys
  FROM pairs
),
means AS (
  SELECT *, list_reduce(xs, lambda a, b: a + b, 0.0) / n AS mx, list_reduce(ys, lambda a, b: a + b, 0.0) / n AS my
  FROM stats
)
SELECT series_id, CAST(n AS BIGINT) AS months,
       CASE WHEN n >= 12 AND list_min(xs) <> list_max(xs) AND list_min(ys) <> list_max(ys)
            THEN list_reduce(list_transform(list_zip(xs, ys), lambda z: (z[1] - mx) * (z[2] - my)), lambda a, b: a + b, 0.0)
                 / sqrt(list_reduce(list_transform(xs, lambda x: (x - mx) * (x - mx)), lambda a, b: a + b, 0.0)
                        * list_reduce(list_transform(ys, lambda y: (y - my) * (y - my)), lambda a, b: a + b, 0.0))
       END AS correlation
FROM means"""

# ---------------------------------------------------------------------------------------
# Stored history
# ---------------------------------------------------------------------------------------

PERIOD_CHANGE_SQL = _with(HISTORY_CTES) + """
SELECT series_id, dt_cmdty, cmdty_vl_rs_um AS price, change FROM changed"""

HISTORY_GAPS_SQL = """
WITH spans AS (
  SELECT series_id, min(dt_cmdty) AS first, max(dt_cmdty) AS last FROM price_history GROUP BY series_id
),
months AS (
  SELECT series_id,
         CAST(unnest(generate_series(first + INTERVAL 1 MONTH, last - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE)
           AS period
  FROM spans WHERE last > first + INTERVAL 1 MONTH
)
SELECT m.series_id, m.period FROM months m
WHERE NOT EXISTS (SELECT 1 FROM price_history h WHERE h.series_id = m.series_id AND h.dt_cmdty = m.period)"""

HISTORY_DUPLICATES_SQL = """
SELECT series_id, dt_cmdty, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (nome_cmdty, tipo_cmdty, cmdty_um, cmdty_vl_rs_um, cmdty_var_mes_perc, dt_etl))
            AS BIGINT) AS distinct_rows,
       CAST(count(DISTINCT cmdty_vl_rs_um) AS BIGINT) AS distinct_prices,
       count(DISTINCT cmdty_vl_rs_um) > 1 AS conflicting
FROM price_history GROUP BY series_id, dt_cmdty HAVING count(*) > 1"""

HISTORY_QUALITY_SQL = """
SELECT series_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT dt_cmdty) AS BIGINT) AS months,
       min(dt_cmdty) AS first_month, max(dt_cmdty) AS last_month,
       CAST((year(max(dt_cmdty)) - year(min(dt_cmdty))) * 12 + month(max(dt_cmdty)) - month(min(dt_cmdty)) + 1
            - count(DISTINCT dt_cmdty) AS BIGINT) AS gap_months,
       CAST(count_if(cmdty_vl_rs_um IS NULL) AS BIGINT) AS null_prices,
       CAST(count_if(cmdty_vl_rs_um = 0) AS BIGINT) AS zero_prices,
       CAST(count_if(dt_etl - dt_cmdty > 31) AS BIGINT) AS late_loads
FROM price_history GROUP BY series_id"""

SERIES_NAME_GROUPS_SQL = r"""
WITH keyed AS (
  SELECT lower(regexp_replace(regexp_replace(nome_cmdty, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g'),
                              '[ \t\n\v\f\r]+', ' ', 'g')) AS name_key, series_id
  FROM commodity_series
)
SELECT name_key, CAST(count(*) AS BIGINT) AS series, list(series_id ORDER BY series_id) AS series_ids
FROM keyed GROUP BY name_key"""

UPSERT_HISTORY_SQL = _with(SHEET_CTES, RATE_CTES, RESTATE_CTES, HISTORY_CTES, INCOMING_CTES) + """
SELECT * FROM upserted"""

UPSERT_PREVIEW_SQL = _with(SHEET_CTES, RATE_CTES, RESTATE_CTES, HISTORY_CTES, INCOMING_CTES) + """
SELECT COALESCE(s.series_id, i.series_id) AS series_id, COALESCE(s.dt_cmdty, i.dt_cmdty) AS dt_cmdty,
       s.cmdty_vl_rs_um AS stored_price, i.cmdty_vl_rs_um AS incoming_price,
       CASE WHEN s.series_id IS NULL THEN 'insert'
            WHEN i.series_id IS NULL THEN 'keep'
            WHEN s.cmdty_vl_rs_um IS NOT DISTINCT FROM i.cmdty_vl_rs_um THEN 'same'
            ELSE 'update' END AS action
FROM reduced s FULL JOIN incoming i ON s.series_id = i.series_id AND s.dt_cmdty = i.dt_cmdty"""

REFRESH_HISTORY_CHANGES_SQL = _with(SHEET_CTES, RATE_CTES, RESTATE_CTES, HISTORY_CTES, INCOMING_CTES) + """
, refreshed AS (
  SELECT * FROM upserted
  QUALIFY row_number() OVER (PARTITION BY series_id, dt_cmdty
                             ORDER BY dt_etl DESC NULLS LAST, cmdty_vl_rs_um DESC NULLS LAST,
                                      cmdty_var_mes_perc DESC NULLS LAST, nome_cmdty DESC NULLS LAST,
                                      tipo_cmdty DESC NULLS LAST, cmdty_um DESC NULLS LAST) = 1
)
SELECT series_id, dt_cmdty, nome_cmdty, tipo_cmdty, cmdty_um, cmdty_vl_rs_um,
       CASE WHEN row_number() OVER w = 1 THEN 0.0
            ELSE (cmdty_vl_rs_um - lag(cmdty_vl_rs_um) OVER w) / NULLIF(lag(cmdty_vl_rs_um) OVER w, 0)
       END AS cmdty_var_mes_perc,
       dt_etl
FROM refreshed
WINDOW w AS (PARTITION BY series_id ORDER BY dt_cmdty)"""

# ---------------------------------------------------------------------------------------
# Whole runs and incremental jobs (stated by their final result)
# ---------------------------------------------------------------------------------------

PRICE_ETL_RUN_SQL = _with(SHEET_CTES, RATE_CTES, RESTATE_CTES) + """
SELECT r.series_id, r.workbook_id, r.row_idx, CAST(r.period AS TIMESTAMP) AS dt_cmdty,
       cs.nome_cmdty, cs.tipo_cmdty, cs.cmdty_um, r.real_price AS cmdty_vl_rs_um,
       r.change_vs_stored AS cmdty_var_mes_perc,
       (SELECT strftime(max(loaded_at), '%Y-%m-%d') FROM workbooks) AS dt_elt
FROM real_prices r LEFT JOIN commodity_series cs USING (series_id)"""

STREAM_FETCH_FAILURES_SQL = """
WITH fetches AS (
  SELECT * FROM rate_fetches QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY fetch_id) = 1
)
SELECT rate_code, date_trunc('hour', requested_at) AS window_start, CAST(count(*) AS BIGINT) AS requests,
       CAST(count_if(status IS DISTINCT FROM 200) AS BIGINT) AS failures
FROM fetches GROUP BY rate_code, date_trunc('hour', requested_at)"""


# ---------------------------------------------------------------------------------------
# Sources and changes of restated prices, market comparisons and planning
# ---------------------------------------------------------------------------------------

EXPLAIN_REAL_PRICES_SQL = _with(SHEET_CTES, RATE_CTES, RESTATE_CTES) + """
SELECT r.workbook_id, r.row_idx, r.real_price,
       last_value(CASE WHEN r.price_raw IS NOT NULL THEN r.row_idx END IGNORE NULLS) OVER so_far AS price_row_idx,
       last_value(CASE WHEN r.parsed IS NOT NULL THEN r.row_idx END IGNORE NULLS) OVER so_far AS period_row_idx,
       l.fetch_id,
       list_filter([
         CASE WHEN r.price_filled IS NULL THEN 'no_price' END,
         CASE WHEN r.price_filled IS NOT NULL AND r.price IS NULL THEN 'bad_price' END,
         CASE WHEN r.period IS NULL THEN 'no_period' END,
         CASE WHEN r.rate_code IS NULL THEN 'no_rate_code' END,
         CASE WHEN r.period IS NOT NULL AND r.rate_code IS NOT NULL AND r.rate IS NULL THEN 'no_rate' END,
         CASE WHEN r.anchor_rows = 0 THEN 'no_anchor_row' END,
         CASE WHEN r.anchor_rows > 0 AND r.rate_code IS NOT NULL AND r.anchor_cum_rate IS NULL THEN 'no_anchor_rate' END
       ], lambda x: x IS NOT NULL) AS causes
FROM restated r LEFT JOIN latest l ON l.rate_code = r.rate_code AND l.period = r.period
WINDOW so_far AS (PARTITION BY r.workbook_id ORDER BY r.row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

RECOVER_LOST_PRICES_SQL = _with(SHEET_CTES, RATE_CTES, RESTATE_CTES) + rf"""
, texts AS (
  SELECT *, regexp_replace(regexp_replace(price_filled, '^{WS}+', ''), '{WS}+$', '') AS t FROM restated WHERE price IS NULL
),
numbers AS (
  SELECT *, CASE WHEN regexp_full_match(t, '-?[0-9]{{1,3}}(\.[0-9]{{3}})+[.,][0-9]{{2}}')
                 THEN CAST(replace(left(t, length(t) - 3), '.', '') || '.' || right(t, 2) AS DOUBLE)
                 ELSE CAST(replace(t, '.', '') AS DOUBLE) END AS read
  FROM texts WHERE regexp_full_match(t, '-?[0-9]{{1,3}}(\.[0-9]{{3}})+([.,][0-9]{{2}})?')
)
SELECT workbook_id, row_idx, read AS price,
       round_even((read + read * ((anchor_cum_rate - cum_rate) / 100.0)) * 100.0, 0) / 100.0 AS real_price
FROM numbers"""

_NOW = _with(SHEET_CTES, RATE_CTES, RESTATE_CTES)
# The same over the tables as they were: what came later is hidden from the shared expressions.
_THEN = """WITH workbooks AS (SELECT * FROM main.workbooks WHERE loaded_at <= TIMESTAMP '2026-01-01'),
sheet_rows AS (
  SELECT * FROM main.sheet_rows
  WHERE workbook_id NOT IN (SELECT workbook_id FROM main.workbooks WHERE loaded_at > TIMESTAMP '2026-01-01')
),
rate_fetches AS (
  SELECT * FROM main.rate_fetches WHERE received_at IS NULL OR received_at <= TIMESTAMP '2026-01-01'
),""" + _NOW.removeprefix("WITH ")
REPUBLISH_CHANGES_SQL = f"""
WITH now AS ({_NOW} SELECT workbook_id, row_idx, real_price FROM restated),
earlier AS ({_THEN} SELECT workbook_id, row_idx, real_price FROM restated)
SELECT n.workbook_id, n.row_idx, e.real_price AS old_real_price, n.real_price,
       CASE WHEN e.workbook_id IS NULL THEN 'new' ELSE 'changed' END AS change
FROM now n LEFT JOIN earlier e ON e.workbook_id = n.workbook_id AND e.row_idx = n.row_idx
WHERE e.workbook_id IS NULL OR n.real_price IS DISTINCT FROM e.real_price"""

INDICATOR_PRICE_INDEX_SQL = _with(SHEET_CTES, CONSENSUS_CTES) + f"""
, prices AS (
  SELECT cs.tipo_cmdty, c.series_id, c.period, c.price
  FROM consensus c JOIN commodity_series cs USING (series_id) WHERE c.price > 0
),
links AS (
  SELECT p.tipo_cmdty, p.period, CAST(count(q.price) AS BIGINT) AS series, avg(ln(p.price / q.price)) AS link
  FROM prices p
  LEFT JOIN prices q ON q.series_id = p.series_id AND q.period = CAST(p.period - INTERVAL 1 MONTH AS DATE)
  GROUP BY p.tipo_cmdty, p.period
)
SELECT l.tipo_cmdty, l.period, l.series,
       CASE WHEN l.period = {ANCHOR} THEN 100.0
            WHEN count(m.link) = abs(datediff('month', l.period, {ANCHOR}))
            THEN 100 * exp(sum(m.link) * CASE WHEN l.period > {ANCHOR} THEN 1 ELSE -1 END) END AS index_value
FROM links l
LEFT JOIN links m ON m.tipo_cmdty = l.tipo_cmdty
  AND m.period > least(l.period, {ANCHOR}) AND m.period <= greatest(l.period, {ANCHOR})
GROUP BY l.tipo_cmdty, l.period, l.series"""

TERMS_OF_TRADE_SQL = _with(SHEET_CTES, CONSENSUS_CTES) + """
, reference AS (SELECT series_id FROM workbooks GROUP BY series_id ORDER BY count(*) DESC, series_id LIMIT 1),
prices AS (
  SELECT c.series_id, c.period, c.price, cs.currency
  FROM consensus c JOIN commodity_series cs USING (series_id) WHERE c.price > 0
),
bought AS (
  SELECT p.series_id, p.period, r.price / p.price AS units
  FROM prices p JOIN prices r ON r.period = p.period AND r.currency = p.currency
  WHERE r.series_id = (SELECT series_id FROM reference) AND p.series_id <> r.series_id
)
SELECT series_id, period, units, exp(avg(ln(units)) OVER s) AS usual_units, units / exp(avg(ln(units)) OVER s) AS relative
FROM bought WINDOW s AS (PARTITION BY series_id)"""

REAL_PRICE_POSITION_SQL = _with(SHEET_CTES, RATE_CTES, RESTATE_CTES, HISTORY_CTES, INCOMING_CTES) + """
, known AS (SELECT series_id, dt_cmdty AS period, cmdty_vl_rs_um AS p FROM incoming WHERE cmdty_vl_rs_um IS NOT NULL),
newest AS (SELECT * FROM known QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY period DESC) = 1)
SELECT n.series_id, n.period, n.p AS real_price, CAST(count(*) AS BIGINT) AS months,
       count_if(k.p < n.p) / count(*) AS share_below,
       max(k.p) AS highest_price, first(k.period ORDER BY k.p DESC, k.period) AS highest_period,
       min(k.p) AS lowest_price, first(k.period ORDER BY k.p, k.period) AS lowest_period
FROM newest n JOIN known k USING (series_id) GROUP BY n.series_id, n.period, n.p"""

PRICE_VERSIONS_SQL = _with(SHEET_CTES, CONSENSUS_CTES) + """
, times AS (SELECT DISTINCT series_id, period, loaded_at AS t FROM candidates),
current_at AS (
  SELECT t.series_id, t.period, t.t, c.price
  FROM times t JOIN candidates c ON c.series_id = t.series_id AND c.period = t.period AND c.loaded_at <= t.t
  QUALIFY row_number() OVER (PARTITION BY t.series_id, t.period, t.t
                             ORDER BY c.published_at DESC, c.loaded_at, c.workbook_id) = 1
),
starts AS (
  SELECT * FROM current_at
  QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY series_id, period ORDER BY t)
)
SELECT series_id, period, price, t AS valid_from,
       lead(t) OVER (PARTITION BY series_id, period ORDER BY t) AS valid_to
FROM starts"""

FORECAST_BACKTEST_SQL = _with(SHEET_CTES, CONSENSUS_CTES) + """
, prices AS (SELECT series_id, period, price, year(period) * 12 + month(period) AS mi FROM consensus WHERE price > 0),
tested AS (
  SELECT p.series_id, p.price, q.price AS last,
         (SELECT CASE WHEN count(*) >= 3 THEN regr_intercept(h.price, h.mi - p.mi) END FROM prices h
          WHERE h.series_id = p.series_id AND h.mi BETWEEN p.mi - 12 AND p.mi - 1) AS trend
  FROM prices p JOIN prices q ON q.series_id = p.series_id AND q.mi = p.mi - 1
)
SELECT series_id, CAST(count(*) AS BIGINT) AS months, avg(abs(last - price) / price) AS naive_error,
       avg(abs(COALESCE(trend, last) - price) / price) AS forecast_error
FROM tested GROUP BY series_id"""

SERIES_LABEL_MISMATCHES_SQL = r"""
WITH spelled AS (
  SELECT h.series_id, unnest([
    {'label': 'nome_cmdty', 'stored': h.nome_cmdty, 'catalog': c.nome_cmdty},
    {'label': 'tipo_cmdty', 'stored': h.tipo_cmdty, 'catalog': c.tipo_cmdty},
    {'label': 'cmdty_um', 'stored': h.cmdty_um, 'catalog': c.cmdty_um}]) AS s
  FROM price_history h JOIN commodity_series c USING (series_id)
),
keyed AS (
  SELECT series_id, s.label AS label, s.stored AS stored_value, s.catalog AS catalog_value,
         [lower(strip_accents(trim(regexp_replace(replace(x, '_', ' '), '[ \t\n\v\f\r]+', ' ', 'g'))))
          for x in [s.stored, s.catalog]] AS names,
         TRY(decode(CAST(array_to_string([
           CASE WHEN unicode(ch) BETWEEN 32 AND 126 AND ch <> '\' THEN ch ELSE printf('\x%02X', unicode(ch)) END
           for ch in string_split(s.stored, '')], '') AS BLOB))) AS repaired
  FROM spelled
)
SELECT series_id, label, stored_value, catalog_value, CAST(count(*) AS BIGINT) AS rows
FROM keyed
WHERE NOT COALESCE(CASE label WHEN 'nome_cmdty' THEN names[1] = names[2] WHEN 'tipo_cmdty' THEN stored_value = catalog_value
                   ELSE COALESCE(repaired, stored_value) = catalog_value END, FALSE)
GROUP BY ALL"""

REANCHOR_HISTORY_SQL = _with(RATE_CTES, HISTORY_CTES) + f"""
, sums AS (
  SELECT *, list_reduce(list(rate) OVER (PARTITION BY rate_code ORDER BY period), lambda x, y: x + y) AS total FROM latest
),
moved AS (
  SELECT r.* EXCLUDE (cmdty_vl_rs_um, cmdty_var_mes_perc),
         r.cmdty_vl_rs_um * (1 + (b.total - d.total) / 100) / NULLIF(1 + (a.total - d.total) / 100, 0) AS cmdty_vl_rs_um
  FROM reduced r LEFT JOIN commodity_series cs USING (series_id)
  LEFT JOIN sums d ON d.rate_code = cs.rate_code AND d.period = r.dt_cmdty
  LEFT JOIN sums a ON a.rate_code = cs.rate_code AND a.period = {ANCHOR}
  LEFT JOIN sums b ON b.rate_code = cs.rate_code AND b.period = DATE '2025-05-01'
)
SELECT *, CASE WHEN row_number() OVER w = 1 THEN 0.0
               ELSE (cmdty_vl_rs_um - lag(cmdty_vl_rs_um) OVER w) / NULLIF(lag(cmdty_vl_rs_um) OVER w, 0)
          END AS cmdty_var_mes_perc
FROM moved WINDOW w AS (PARTITION BY series_id ORDER BY dt_cmdty)"""

RATE_SERIES_COVERAGE_SQL = _with(RATE_CTES) + """
, known AS (SELECT rate_code, period FROM latest WHERE day(period) = 1),
calendar AS (
  SELECT rate_code, CAST(unnest(generate_series(date_trunc('month', first_period), (SELECT max(period) FROM known),
                                                INTERVAL 1 MONTH)) AS DATE) AS period
  FROM rate_series
)
SELECT * FROM calendar c
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.rate_code = c.rate_code AND k.period = c.period)"""

PLAN_RATE_REQUESTS_SQL = _with(SHEET_CTES, RATE_CTES, RESTATE_CTES) + """
, missing AS (
  SELECT rate_code, period, count(*) AS n FROM with_rates w
  WHERE period IS NOT NULL AND rate_code IS NOT NULL AND rate IS NULL
    AND NOT EXISTS (SELECT 1 FROM rate_series s WHERE s.rate_code = w.rate_code
                    AND w.period < date_trunc('month', s.first_period))
  GROUP BY rate_code, period
),
runs AS (
  SELECT *, datediff('month', DATE '1900-01-01', period) - row_number() OVER (PARTITION BY rate_code ORDER BY period) AS run
  FROM missing
)
SELECT rate_code, strftime(min(period), '%d/%m/%Y') AS date_from, strftime(last_day(max(period)), '%d/%m/%Y') AS date_to,
       CAST(count(*) AS BIGINT) AS months, CAST(sum(n) AS BIGINT) AS rows
FROM runs GROUP BY rate_code, run"""


EXPECTED_SQL: dict[str, str] = {
    "parse_sheet_months": PARSE_SHEET_MONTHS_SQL,
    "impute_periods": IMPUTE_PERIODS_SQL,
    "forward_fill_prices": FORWARD_FILL_PRICES_SQL,
    "clean_prices": CLEAN_PRICES_SQL,
    "any_missing_periods": ANY_MISSING_PERIODS_SQL,
    "previous_row": PREVIOUS_ROW_SQL,
    "validate_sheet_rows": VALIDATE_SHEET_ROWS_SQL,
    "workbook_quality": WORKBOOK_QUALITY_SQL,
    "imputed_month_collisions": IMPUTED_MONTH_COLLISIONS_SQL,
    "route_failed_fetches": ROUTE_FAILED_FETCHES_SQL,
    "quarantine_rate_bodies": QUARANTINE_RATE_BODIES_SQL,
    "rate_records": RATE_RECORDS_SQL,
    "latest_rates": LATEST_RATES_SQL,
    "rate_revisions": RATE_REVISIONS_SQL,
    "rate_coverage_gaps": RATE_COVERAGE_GAPS_SQL,
    "fetch_failure_summary": FETCH_FAILURE_SUMMARY_SQL,
    "price_index_rebased": PRICE_INDEX_REBASED_SQL,
    "inflation_12m": INFLATION_12M_SQL,
    "inflation_annual": INFLATION_ANNUAL_SQL,
    "latest_workbook_per_series": LATEST_WORKBOOK_PER_SERIES_SQL,
    "series_consensus_price": SERIES_CONSENSUS_PRICE_SQL,
    "price_revisions": PRICE_REVISIONS_SQL,
    "duplicate_workbook_loads": DUPLICATE_WORKBOOK_LOADS_SQL,
    "late_workbook_loads": LATE_WORKBOOK_LOADS_SQL,
    "monthly_price_change": MONTHLY_PRICE_CHANGE_SQL,
    "rolling_price_12m": ROLLING_PRICE_12M_SQL,
    "price_volatility_12m": PRICE_VOLATILITY_12M_SQL,
    "seasonal_price_profile": SEASONAL_PRICE_PROFILE_SQL,
    "series_summary": SERIES_SUMMARY_SQL,
    "top_monthly_moves": TOP_MONTHLY_MOVES_SQL,
    "annual_average_price": ANNUAL_AVERAGE_PRICE_SQL,
    "correlation_to_series": CORRELATION_TO_SERIES_SQL,
    "rate_series_coverage": RATE_SERIES_COVERAGE_SQL,
    "plan_rate_requests": PLAN_RATE_REQUESTS_SQL,
    "price_versions": PRICE_VERSIONS_SQL,
    "forecast_backtest": FORECAST_BACKTEST_SQL,
    "indicator_price_index": INDICATOR_PRICE_INDEX_SQL,
    "terms_of_trade": TERMS_OF_TRADE_SQL,
    "real_price_position": REAL_PRICE_POSITION_SQL,
}
