"""The gun-status pattern: does a packed ``gun_stolen`` list hold a Stolen or Unknown entry?

``gun_stolen`` packs one entry per gun, such as ``0::Stolen||1::Unknown``.  The
match is anchored at the start, case-sensitive and looks at the first line only;
the status must be followed by ``||``, by the end of the text, or by a single
newline that ends the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex.  (?d) makes \n the only line terminator, so '.' stops at the
# first \n but not at \r, and '$' matches at the end or before a final \n.
STOLEN_OR_UNKNOWN = r"(?d)\A.*::(?:Unknown|Stolen)(?:\|\||$)"


def gun_status_matches(col: Column | str = "gun_stolen") -> Column:
    """True when the packed list has a Stolen or Unknown entry; False for null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(STOLEN_OR_UNKNOWN), F.lit(False))


def gun_status_present(col: Column | str = "gun_stolen") -> Column:
    """True when the value is present.  Decoding has already turned a bare NaN into null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull()
