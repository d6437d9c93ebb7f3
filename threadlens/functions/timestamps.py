"""Typed publication times from the stored ``publishedAt`` strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted forms: date, 'T' or a space, hh:mm:ss, an optional fraction, then
# 'Z' or '+00:00'; the space form may also carry no suffix (read as UTC).
_ISO_ZONED = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)\z"
_SPACE_PLAIN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"


def parse_published_at(col: Column) -> Column:
    """The UTC instant an ISO-8601 ``publishedAt`` names, or null.

    The string is validated against the accepted forms first, then cast with
    an explicit zone, so the result does not depend on the session time zone
    and anything else (dates alone, free text, impossible dates) is null.
    """
    zoned = (F.when(col.rlike(_ISO_ZONED), col)
             .when(col.rlike(_SPACE_PLAIN), F.concat(col, F.lit("Z"))))
    return zoned.try_cast("timestamp")
