"""Column expressions for raw text cells: blanks, placeholders and plain decimal numbers.

The regular expressions are written so that Spark (Java) and RE2-based engines read them alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() defines it (tab, U+00A0, the U+2000 block and the like).
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
BLANK_PATTERN = "^" + WHITESPACE_CLASS + "*$"
# The same characters as text.
WHITESPACE = ("\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B)))
              + "\u2028\u2029\u202f\u205f\u3000")
# An optional sign, digits with an optional fraction (or a fraction alone), an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
PLACEHOLDER = "--"


def is_blank(c: Column) -> Column:
    """True for null, empty or white-space-only text; never null."""
    return F.coalesce(c.rlike(BLANK_PATTERN), F.lit(True))


def has_value(c: Column) -> Column:
    """True when the cell holds something other than blank text; never null."""
    return ~is_blank(c)


def blank_to_null(c: Column) -> Column:
    """Null for empty or white-space-only text; any other value unchanged (not trimmed)."""
    return F.when(~c.rlike(BLANK_PATTERN), c)


def strip_whitespace(c: Column) -> Column:
    """Remove surrounding Unicode white space."""
    return F.btrim(c, F.lit(WHITESPACE))


def parse_decimal(c: Column) -> Column:
    """Parse text as a plain decimal number; anything else, and non-finite results, give null."""
    trimmed = strip_whitespace(c)
    parsed = F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))
    return F.nullif(F.nullif(parsed, F.lit(float("inf"))), F.lit(float("-inf")))


def nan_to_null(c: Column) -> Column:
    """Treat NaN as missing."""
    return F.when(~F.isnan(c), c)
