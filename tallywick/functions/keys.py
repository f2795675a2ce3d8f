"""Key normalization: outer whitespace stripped, then Unicode lower case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.strip() treats as whitespace:
# U+0009..U+000D, U+001C..U+001F, space, U+0085, U+00A0, U+1680,
# U+2000..U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
OUTER_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_outer_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing ``OUTER_WHITESPACE`` characters; inner ones stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(OUTER_WHITESPACE))


def normalize_key(col: Column | str) -> Column:
    """Strip outer whitespace, then apply Unicode full lower-case mapping.

    Null stays null.  Accents, apostrophes and inner whitespace are kept and
    no Unicode normalization is applied, so the result is idempotent.
    """
    return F.lower(strip_outer_whitespace(col))
