"""Text predicates as native Spark expressions (no Python UDFs).

All patterns are Java regular expressions evaluated by ``rlike`` /
``regexp_replace``; ``\\A`` and ``\\z`` anchor to the whole value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property), as str.strip() understands it.
WS = r"\p{IsWhite_Space}"

# Plain decimal number with optional sign, fraction and exponent: 4, -0, 13.0, .5, 1e3.
NUMBER_RE = r"\A[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Whole number: optional sign then digits.
INTEGER_RE = r"\A[+-]?[0-9]+\z"
# Fraction: optional sign, digits with optional point and digits, or point and digits.
FRACTION_RE = r"\A[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)\z"
BOOLEAN_RE = r"(?i)\A(true|false)\z"
# Date with optional 'T' or space and clock time with optional fraction.
TIMESTAMP_RE = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?)?\z"
# Strict ISO event time used by the order feed: YYYY-MM-DDTHH:MM:SS.
ISO_SECONDS_RE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(c, rf"\A{WS}+|{WS}+\z", "")


def is_blank(c: Column) -> Column:
    return F.regexp_replace(c, rf"{WS}+", "") == F.lit("")


def is_number_text(c: Column) -> Column:
    """Trimmed text is a plain number (sign, digits, optional fraction and exponent)."""
    return strip_ws(c).rlike(NUMBER_RE)


def is_timestamp_text(c: Column) -> Column:
    """YYYY-MM-DD, optionally 'T'/space and HH:MM:SS[.fff], naming a real date and time."""
    date_part = F.regexp_extract(c, TIMESTAMP_RE, 1)
    time_part = F.regexp_extract(c, TIMESTAMP_RE, 3)
    clock = F.when(time_part == "", F.lit("00:00:00")).otherwise(time_part)
    parsed = F.try_to_timestamp(F.concat(date_part, F.lit(" "), clock), F.lit("yyyy-MM-dd HH:mm:ss"))
    return c.rlike(TIMESTAMP_RE) & parsed.isNotNull()


def parse_iso_seconds(c: Column) -> Column:
    """Parse 'YYYY-MM-DDTHH:MM:SS' to timestamp_ntz; anything else gives null."""
    return F.when(
        c.rlike(ISO_SECONDS_RE),
        c.try_cast("timestamp_ntz"),
    )


def like_to_regex(pattern: str) -> str:
    """Translate a SQL LIKE pattern to an anchored Java regex.

    '%' is any run of characters, '_' exactly one; every other character is
    literal (backslash included) and matching is case-sensitive.
    """
    out = []
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch.isascii() and ch.isalnum():
            out.append(ch)
        else:
            out.append("\\x{%x}" % ord(ch))
    return "(?s)\\A" + "".join(out) + "\\z"
