"""Price arithmetic: restatement, rounding to cents and relative changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def restate_additive(price, cum_rate, anchor_cum_rate) -> Column:
    """Price in anchor-month money by the additive rule ``p + p * ((a - c) / 100)``.

    Monthly percent rates are summed rather than compounded, so this is an approximation
    of the compounded adjustment; the operations keep this order so that results are the
    same double values everywhere.
    """
    p, c, a = _col(price), _col(cum_rate), _col(anchor_cum_rate)
    return p + p * ((a - c) / F.lit(100.0))


def round_cents(c) -> Column:
    """Round to cents with exact halves going to the even cent, on the scaled double.

    ``rint(x * 100) / 100``: 11082.5 cents gives 110.82 and 0.125 gives 0.12.
    """
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0)


def change_ratio(new, old) -> Column:
    """Relative change ``(new - old) / old``; NULL when either is NULL or ``old`` is 0."""
    n, o = _col(new), _col(old)
    return F.try_divide(n - o, o)


def month_index(c) -> Column:
    """Months since year 0, so calendar months can be used in range windows."""
    c = _col(c)
    return (F.year(c) * F.lit(12) + F.month(c) - F.lit(1)).cast("long")
