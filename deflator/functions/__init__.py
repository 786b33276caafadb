"""Column expressions used across the operators; all run inside the JVM (no Python UDFs)."""

from deflator.functions.text import (
    MONTH_TEXT_PATTERN,
    PRICE_TEXT_PATTERN,
    name_key,
    parse_day_first,
    parse_month,
    parse_price,
    price_text_is_valid,
    repair_latin1_utf8,
    month_text_is_valid,
)
from deflator.functions.money import (
    change_ratio,
    month_index,
    restate_additive,
    round_cents,
)
from deflator.functions.order import latest_first_key, null_last_key

__all__ = [
    "MONTH_TEXT_PATTERN",
    "PRICE_TEXT_PATTERN",
    "change_ratio",
    "latest_first_key",
    "month_index",
    "month_text_is_valid",
    "name_key",
    "null_last_key",
    "parse_day_first",
    "parse_month",
    "parse_price",
    "price_text_is_valid",
    "repair_latin1_utf8",
    "restate_additive",
    "round_cents",
]
