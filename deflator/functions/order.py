"""Ordering keys for ``max_by`` / ``min_by``, which pick a row per group without a sort.

Picking "the newest" with an aggregate instead of a ranking window lets Spark combine
partial results before the shuffle, so a group holding a large share of the rows never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts) -> Column:
    """Microseconds since 1970 of a timestamp without time zone."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _col(ts))


def null_last_key(c) -> list[Column]:
    """Key parts under which NULL sorts below every value (for ``max_by``)."""
    c = _col(c)
    return [c.isNotNull(), c]


def latest_first_key(*parts) -> Column:
    """A struct key for ``max_by`` that ranks NULL parts lowest, part by part."""
    fields = []
    for p in parts:
        fields.extend(null_last_key(p))
    return F.struct(*fields)
