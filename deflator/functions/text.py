"""Parsing of the text cells found in workbooks, rate responses and catalogs.

All parsers are lenient: text that does not have the expected shape gives NULL instead of an
error, so one bad cell never stops a job. Patterns end in ``\\z`` because Java's ``$`` also
matches before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month cell of a workbook: one or two digits for the month, a slash, four digits for the year.
MONTH_TEXT_PATTERN = r"^([0-9]{1,2})/([0-9]{4})\z"

# Price cell after the decimal comma became a point: optional minus, digits, optional fraction,
# with white space around it ignored.
PRICE_TEXT_PATTERN = r"^\s*(-?[0-9]+(?:\.[0-9]+)?)\s*\z"

# Price cell with points between thousands, and a comma or point before two digits for cents.
GROUPED_PRICE_PATTERN = r"^\s*(-?[0-9]{1,3}(?:\.[0-9]{3})+)(?:[.,]([0-9]{2}))?\s*\z"

# Day-first date of a rate record, such as 01/03/2025 or 1/3/2025.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

# Number of a rate record: optional sign, digits, optional point and digits.
RATE_VALUE_PATTERN = r"^[+-]?[0-9]+(?:\.[0-9]+)?\z"

# White space as ASCII characters; Unicode spaces are kept as they are.
_WS = r"[ \t\n\x0B\f\r]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_text_is_valid(c) -> Column:
    """True when the text is a readable month (``M/yyyy`` or ``MM/yyyy``, month 1 to 12)."""
    c = _col(c)
    month = F.regexp_extract(c, MONTH_TEXT_PATTERN, 1)
    return c.rlike(MONTH_TEXT_PATTERN) & month.try_cast("int").between(1, 12)


def parse_month(c) -> Column:
    """Month text to the first day of that month; NULL for anything unreadable."""
    c = _col(c)
    # Text of another shape gives empty parts, which are no numbers.
    month = F.regexp_extract(c, MONTH_TEXT_PATTERN, 1).try_cast("int")
    year = F.regexp_extract(c, MONTH_TEXT_PATTERN, 2).try_cast("int")
    return F.when(month.between(1, 12), F.make_date(year, month, F.lit(1)))


def _point_text(c) -> Column:
    return F.replace(_col(c), F.lit(","), F.lit("."))


def price_text_is_valid(c) -> Column:
    """True when decimal-comma price text reads as a number once commas become points."""
    return _point_text(c).rlike(PRICE_TEXT_PATTERN)


def parse_price(c) -> Column:
    """Decimal-comma price text to a double; ``1.234,56``, ``-`` or ``s/c`` give NULL.

    Every comma is replaced by a point first, so a thousands separator makes the text
    unreadable rather than silently wrong by a factor of a thousand.
    """
    return F.regexp_extract(_point_text(c), PRICE_TEXT_PATTERN, 1).try_cast("double")


def parse_grouped_price(c) -> Column:
    """Price text with points between groups of three digits to a double: ``1.234,56`` and
    ``1.234.56`` give 1234.56, ``1.234.567`` gives 1234567. Other text gives NULL."""
    whole, cents = (F.regexp_extract(_col(c), GROUPED_PRICE_PATTERN, part) for part in (1, 2))
    return F.when(_col(c).rlike(GROUPED_PRICE_PATTERN),
                  F.concat(F.replace(whole, F.lit("."), F.lit("")), F.lit("."), cents, F.lit("0")).try_cast("double"))


def day_first_is_valid(c) -> Column:
    """True when the text is a real calendar date written day first (``d/M/yyyy``)."""
    c = _col(c)
    return c.rlike(DAY_FIRST_PATTERN) & F.try_to_date(c, "d/M/yyyy").isNotNull()


def parse_day_first(c) -> Column:
    """Day-first date text to a date; NULL when it is not a valid date."""
    c = _col(c)
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def rate_value_is_valid(c) -> Column:
    """True when the text is a decimal number with a point, as the rate service writes it."""
    return _col(c).rlike(RATE_VALUE_PATTERN)


def repair_latin1_utf8(c) -> Column:
    """Undo UTF-8 text that was read as Latin-1 (``cabeÃ§a`` becomes ``cabeça``).

    The text is repaired only when every character fits in Latin-1 and the resulting bytes
    are valid UTF-8; otherwise it is returned unchanged, so correct text stays correct.
    """
    c = _col(c)
    latin1 = F.encode(c, "ISO-8859-1")
    fits = c.rlike(r"^[\x00-\xFF]*\z")
    repairable = fits & F.is_valid_utf8(latin1.cast("string"))
    return F.when(repairable, F.decode(latin1, "UTF-8")).otherwise(c)


def label_key(c) -> Column:
    """Name under which stored and catalog spellings are equal: underscores as spaces, white space as in
    :func:`name_key`, and compared without case and accents."""
    return F.collate(name_key(F.replace(_col(c), F.lit("_"), F.lit(" "))), "UNICODE_CI_AI")


def name_key(c) -> Column:
    """Name with outer white space removed, inner runs made one space, in lower case."""
    c = _col(c)
    trimmed = F.regexp_replace(c, rf"^{_WS}+|{_WS}+\z", "")
    return F.lower(F.regexp_replace(trimmed, rf"{_WS}+", " "))
