"""Column expressions shared by batch and streaming jobs."""

from tallywick.functions.batches import batch_date, batch_end, batch_hour, batch_text, parse_batch_text
from tallywick.functions.keys import OUTER_WHITESPACE, normalize_key
from tallywick.functions.patterns import STOLEN_OR_UNKNOWN, gun_status_matches, gun_status_present

__all__ = [
    "OUTER_WHITESPACE",
    "STOLEN_OR_UNKNOWN",
    "batch_date",
    "batch_end",
    "batch_hour",
    "batch_text",
    "gun_status_matches",
    "gun_status_present",
    "normalize_key",
    "parse_batch_text",
]
