"""Column expressions for the text rules of workbook cells.

Everything here returns a ``Column`` built from built-in functions, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes by default (str.isspace): ASCII white space,
# the information separators 0x1C-0x1F, NEL, no-break space and the Unicode space separators.
WHITESPACE = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Cell texts that mean "no value" after trimming, compared in lower case.
NULL_WORDS = ("", "nan", "none", "null")

# Lower-case flag texts read as true; anything else (including null) is false.
TRUE_WORDS = ("1", "true", "t", "y", "yes")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim leading and trailing white space, Unicode spaces included."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_text(c: Column | str) -> Column:
    """Trimmed text, or null when the trimmed text is empty or a null word (any case)."""
    trimmed = strip_ws(c)
    return F.when(F.lower(trimmed).isin(*NULL_WORDS), F.lit(None).cast("string")).otherwise(trimmed)


def flag_value(c: Column | str) -> Column:
    """True exactly when the trimmed, lower-cased text is one of TRUE_WORDS; null is false."""
    return F.coalesce(F.lower(strip_ws(c)).isin(*TRUE_WORDS), F.lit(False))


# Digits with an optional sign, point and exponent; no type suffixes or hexadecimal forms.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def truncated_int(c: Column | str) -> Column:
    """Text read as a number and truncated toward zero; null when unreadable, NaN, infinite or too large."""
    plain = strip_ws(c)
    number = F.when(plain.rlike(DECIMAL_NUMBER), plain.try_cast("double"))
    finite = number.isNotNull() & ~F.isnan(number) & (F.abs(number) < F.lit(2147483648.0))
    return F.when(finite, number.try_cast("int"))


def snake_case(c: Column | str) -> Column:
    """Runs of characters other than ASCII letters and digits become one '_', ends stripped, lower case."""
    replaced = F.regexp_replace(strip_ws(c), r"[^0-9a-zA-Z]+", "_")
    return F.lower(F.regexp_replace(replaced, r"^_+|_+$", ""))


# A cell text "looks like data" (not a header word) when it is a plain number, an ISO date or
# date-time, or a short upper-case code followed by digits. Digits are any Unicode decimal digits.
DATA_LIKE_PATTERNS = (
    r"^\p{Nd}+(\.\p{Nd}+)?$",
    r"^\p{Nd}{4}-\p{Nd}{2}(-\p{Nd}{2})?( \p{Nd}{2}:\p{Nd}{2}:\p{Nd}{2})?$",
    r"^[A-Z]{1,6}[-_]?\p{Nd}{2,}$",
)


def data_like(c: Column | str) -> Column:
    """True when the trimmed text matches one of DATA_LIKE_PATTERNS as a whole."""
    trimmed = strip_ws(c)
    matched = F.lit(False)
    for pattern in DATA_LIKE_PATTERNS:
        matched = matched | trimmed.rlike(pattern)
    return F.coalesce(matched, F.lit(False))
