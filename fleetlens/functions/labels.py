"""Device naming helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def device_label(device_id: str | Column = "device_id") -> Column:
    """``device-`` plus the id in decimal, zero-padded to at least 3 digits and never cut.

    ``lpad`` would shorten 1234 to 123, so the padding is done with a format string.
    """
    c = F.col(device_id) if isinstance(device_id, str) else device_id
    return F.format_string("device-%03d", c.cast("long"))
