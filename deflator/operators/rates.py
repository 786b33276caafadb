"""Rate-service responses: validation, flattening, typing and selection of current rates.

The fetch log is small next to the price tables (one row per request), so its JSON is
parsed with built-in ``from_json`` and higher-order functions; nothing leaves the JVM.
A fetch is *usable* when its status is 200 and its body is a JSON array whose elements
are all objects with a text ``data`` (a valid day-first date) and a text ``valor`` (a
decimal number with a point). Rows repeating a ``fetch_id`` are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deflator.functions.text import day_first_is_valid, parse_day_first, rate_value_is_valid

RECORD_SCHEMA = "struct<data:string,valor:string>"

def unique_fetches(fetches: DataFrame) -> DataFrame:
    """One row per ``fetch_id``; repeated deliveries are identical copies."""
    return fetches.dropDuplicates(["fetch_id"])


def _body_elements() -> Column:
    # Raw JSON text of each element of a status-200 body that is one JSON array; NULL otherwise.
    # Put before another element, a body that holds anything more or less than one value shows.
    # Texts lose their quotes here, so a text that looks like an array or object is told by its type.
    around = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit(',"end"]')), "array<string>")
    kind = F.schema_of_variant(F.try_parse_json("body"))
    is_array = (F.size(around) == 2) & (around[1] == "end") & (kind.startswith("ARRAY<OBJECT<") | (kind == "ARRAY<VOID>"))
    return F.when((F.col("status") == 200) & is_array, F.from_json(around[0], "array<string>"))


def _element_is_record(element: Column, data: Column, valor: Column) -> Column:
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(element), "$.valor", "variant"))
    return (
        element.startswith("{")
        & (kind == "STRING")
        & day_first_is_valid(data)
        & rate_value_is_valid(valor)
    )


def checked_elements(fetches: DataFrame) -> DataFrame:
    """One row per element of every unique fetch (one row with NULL ``pos`` for a fetch
    without elements), with the element's raw ``data`` and ``valor`` and ``usable``, the
    fetch-level decision. The body itself is not repeated on element rows.

    Each body is parsed once and each element once. The decision is a window over
    ``fetch_id``, which reuses the hash partitioning of the de-duplication, so it adds no
    shuffle; a filter on it cannot be pushed below the window, so the parse is never
    repeated inside a filter.
    """
    arrays = unique_fetches(fetches).withColumn("elements", _body_elements())
    exploded = arrays.select(
        "fetch_id", "run_id", "rate_code", "received_at", "status",
        F.col("elements").isNotNull().alias("is_array"),
        F.posexplode_outer("elements").alias("pos", "element"))
    rec = F.from_json("element", RECORD_SCHEMA)
    items = exploded.select(
        "fetch_id", "run_id", "rate_code", "received_at", "status", "is_array",
        F.col("pos").cast("int").alias("pos"), "element",
        rec["data"].alias("data"), rec["valor"].alias("valor"))
    element_ok = F.col("pos").isNull() | F.coalesce(
        _element_is_record(F.col("element"), F.col("data"), F.col("valor")), F.lit(False))
    whole_fetch = Window.partitionBy("fetch_id")
    usable = F.col("is_array") & F.min(element_ok).over(whole_fetch)
    return items.withColumn("usable", F.coalesce(usable, F.lit(False)))


def route_failed_fetches(fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the log into (successful, failed): failed are non-200 replies and timeouts."""
    unique = unique_fetches(fetches)
    ok = F.col("status").eqNullSafe(200)
    failed = unique.where(~ok).select(
        "fetch_id", "run_id", "rate_code", "date_from", "date_to", "requested_at", "status", "body")
    return unique.where(ok), failed


def quarantined_fetches(checked: DataFrame, fetches: DataFrame) -> DataFrame:
    """Status-200 fetches whose body cannot be read, from :func:`checked_elements` of
    ``fetches``; the body is joined back only for these fetches."""
    first_row = F.col("pos").isNull() | (F.col("pos") == 0)
    flagged = checked.where((F.col("status") == 200) & ~F.col("usable") & first_row).select("fetch_id")
    bodies = unique_fetches(fetches).select("fetch_id", "run_id", "rate_code", "body")
    return bodies.join(flagged, "fetch_id", "left_semi")


def usable_records(checked: DataFrame) -> DataFrame:
    """From :func:`checked_elements`: one row per element of each usable fetch."""
    return checked.where(F.col("usable") & F.col("pos").isNotNull()).select(
        "fetch_id", "run_id", "rate_code", "received_at", "pos", "data", "valor")


def quarantine_rate_bodies(fetches: DataFrame) -> DataFrame:
    """Status-200 fetches whose body cannot be read as rate records."""
    return quarantined_fetches(checked_elements(fetches), fetches)


def record_rows(fetches: DataFrame) -> DataFrame:
    """One row per element of each usable fetch, raw texts plus the fetch's metadata."""
    return usable_records(checked_elements(fetches))


def rate_records(fetches: DataFrame) -> DataFrame:
    """Raw text records of usable responses: one row per array element."""
    return record_rows(fetches).select("fetch_id", "rate_code", "pos", "data", "valor")


def typed_rates(records: DataFrame) -> DataFrame:
    """Records typed: ``period`` as a date and ``rate`` as a double (percent per month)."""
    return records.withColumn("period", parse_day_first("data")) \
        .withColumn("rate", F.col("valor").try_cast("double"))


def rate_observations(fetches: DataFrame) -> DataFrame:
    """Typed records with the fetch's receive time, the input of rate selection."""
    return typed_rates(record_rows(fetches)).select(
        "fetch_id", "run_id", "rate_code", "received_at", "pos", "period", "rate")


def ingest_rates(fetches: DataFrame) -> DataFrame:
    """Typed monthly rates of every usable fetch, as given (nothing de-duplicated)."""
    return rate_observations(fetches).select("fetch_id", "run_id", "rate_code", "pos", "period", "rate")


def _newest_key() -> Column:
    # Latest receive time wins (NULL counts as earliest), then the larger fetch_id, then
    # the later element of that fetch.
    return F.struct(F.col("received_at").isNotNull(), F.col("received_at"), F.col("fetch_id"), F.col("pos"))


def _oldest_key() -> Column:
    return F.struct(F.col("received_at").isNotNull(), F.col("received_at"), F.col("fetch_id"), -F.col("pos"))


def latest_observations(observations: DataFrame) -> DataFrame:
    """The winning observation per (rate_code, period), keeping its receive time and position
    so that tables reduced this way can be reduced again together with newer observations."""
    best = F.max_by(F.struct("rate", "fetch_id", "received_at", "pos"), _newest_key())
    return observations.groupBy("rate_code", "period").agg(best.alias("b")).select(
        "rate_code", "period", "b.rate", "b.fetch_id", "b.received_at", "b.pos")


def latest_rates(observations: DataFrame) -> DataFrame:
    """One rate per (rate_code, period), from the most recently received usable fetch.

    An aggregate with ``max_by`` rather than a ranking window: partial aggregation runs
    before the shuffle, so a code fetched many times does not gather in one task.
    """
    return latest_observations(observations).select("rate_code", "period", "rate", "fetch_id")


def rate_revisions(observations: DataFrame) -> DataFrame:
    """Months whose rate changed between fetches, with the first and latest value seen."""
    agg = observations.groupBy("rate_code", "period").agg(
        F.count_distinct("rate").alias("distinct_values"),
        F.count_distinct("fetch_id").alias("fetches"),
        F.min_by("rate", _oldest_key()).alias("first_rate"),
        F.max_by("rate", _newest_key()).alias("latest_rate"),
    )
    return agg.where(F.col("distinct_values") > 1)


def rate_coverage_gaps(observations: DataFrame) -> DataFrame:
    """Months missing strictly inside each fetch's returned span of months.

    A fetch's distinct months, at most one per calendar month, are gathered in an array and taken from
    its span there, so responses are read once and no table of all months is joined.
    """
    months = observations.select("fetch_id", "rate_code", F.trunc("period", "month").alias("period")) \
        .groupBy("fetch_id", "rate_code").agg(F.collect_set("period").alias("months"))
    span = F.sequence(F.array_min("months"), F.array_max("months"), F.expr("INTERVAL 1 MONTH"))
    return months.select("fetch_id", "rate_code", F.explode(F.array_except(span, "months")).alias("period"))


def fetch_failure_summary(fetches: DataFrame) -> DataFrame:
    """Requests per (rate_code, status), timeouts (NULL status) as their own group."""
    return unique_fetches(fetches).groupBy("rate_code", "status").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("run_id").alias("runs"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )


def rate_series_coverage(catalog: DataFrame, latest: DataFrame) -> DataFrame:
    """Months without a current rate, for every catalogued code, from its first month up to the last
    month that any code has a rate for."""
    known = latest.where(F.col("rate").isNotNull() & (F.col("period") == F.trunc("period", "month"))).select("rate_code", "period")
    last = F.lit(known.agg(F.max("period")).first()[0]).cast("date")
    calendar = catalog.select("rate_code", F.trunc("first_period", "month").alias("first")).where(F.col("first") <= last).select(
        "rate_code", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("period"))
    return calendar.distinct().join(known, ["rate_code", "period"], "left_anti")


def plan_rate_requests(joined: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requests for the rates that workbook rows need but no response has given.

    ``joined`` has a row per workbook row with its ``rate_code``, ``period`` and ``rate``. Consecutive
    missing months of a code become one request. Months before the code's first one are not asked for.
    """
    missing = joined.where("rate_code is not null and period is not null and rate is null") \
        .groupBy("rate_code", "period").agg(F.count(F.lit(1)).alias("rows"))
    missing = missing.join(catalog.select("rate_code", "first_period"), "rate_code", "left") \
        .where(F.coalesce(F.col("period") >= F.trunc("first_period", "month"), F.lit(True)))
    # The month less its number among the missing ones stays the same within a run.
    run = F.add_months("period", -F.row_number().over(Window.partitionBy("rate_code").orderBy("period")))
    return missing.withColumn("run", run).groupBy("rate_code", "run").agg(
        F.min("period").alias("first"), F.max("period").alias("last"), F.count(F.lit(1)).alias("months"),
        F.sum("rows").alias("rows")).select(
        "rate_code", F.date_format("first", "dd/MM/yyyy").alias("date_from"),
        F.date_format(F.last_day("last"), "dd/MM/yyyy").alias("date_to"), "months", "rows")
