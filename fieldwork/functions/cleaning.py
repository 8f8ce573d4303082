"""Column functions that repair dirty text and numbers.

All are plain Spark SQL expressions, so they run inside whole-stage code
generation and push nothing through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, abbreviated and full, by month number.
MONTHS = {
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
    "january": 1, "february": 2, "march": 3, "april": 4, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11, "december": 12,
}

# Whole-value recodes of the food tallies: misspelt and synonym names, and number words.
FOOD_NAME_RECODES = {"Applle": "Apple", "Aubergine": "Eggplant"}
NUMBER_WORD_RECODES = {"eighty": "80", "five": "5"}

DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` removes only spaces)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values pass."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def missing(c: Column | str) -> Column:
    """True for null or NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | F.isnan(c)


def recode_values(c: Column | str, mapping: dict[str, str]) -> Column:
    """Replace whole values found in ``mapping``; everything else, null included, passes."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for old, new in mapping.items():
        expr = (F.when(c == F.lit(old), F.lit(new)) if expr is None else expr.when(c == F.lit(old), F.lit(new)))
    return c if expr is None else expr.otherwise(c)


def coerce_numeric(c: Column | str) -> Column:
    """Text to double: trimmed, sign, decimal point and exponent allowed; anything else null."""
    c = F.col(c) if isinstance(c, str) else c
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def _ymd_date(y: Column, m: Column, d: Column) -> Column:
    text = F.format_string("%04d-%02d-%02d", y.cast("int"), m.cast("int"), d.cast("int"))
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_mixed_dates(c: Column | str) -> Column:
    """Dates written in mixed formats, tried in order; impossible or other text gives null.

    Formats: ``yyyy-MM-dd``; English month name (short or full, any case), day,
    comma, year; ``MM.dd.yyyy``; ``dd.MM.yyyy``. So ``03.02.2024`` is 2 March
    and ``13.02.2024`` is 13 February.
    """
    c = F.col(c) if isinstance(c, str) else c
    t = strip_ws(c)
    iso = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
    named = r"^([A-Za-z]+)\s+([0-9]{1,2}),\s*([0-9]{4})$"
    dotted = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$"
    month_map = F.create_map(*[x for k, v in MONTHS.items() for x in (F.lit(k), F.lit(v))])
    month_no = month_map[F.lower(F.regexp_extract(t, named, 1))]
    iso_date = F.when(
        t.rlike(iso),
        _ymd_date(F.regexp_extract(t, iso, 1), F.regexp_extract(t, iso, 2), F.regexp_extract(t, iso, 3)),
    )
    named_date = F.when(
        t.rlike(named) & month_no.isNotNull(),
        _ymd_date(F.regexp_extract(t, named, 3), month_no, F.regexp_extract(t, named, 2)),
    )
    a = F.regexp_extract(t, dotted, 1)
    b = F.regexp_extract(t, dotted, 2)
    y = F.regexp_extract(t, dotted, 3)
    month_first = F.when(t.rlike(dotted), _ymd_date(y, a, b))
    day_first = F.when(t.rlike(dotted), _ymd_date(y, b, a))
    return F.coalesce(iso_date, named_date, month_first, day_first)


def is_alphabetic(c: Column | str) -> Column:
    """True when the value is non-empty and every character is a Unicode letter."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike(r"\A\p{L}+\z"), F.lit(False))
