"""Numeric helpers shared by the reports: error test, rounding, percentages, clamping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_error(code: str | Column = "error_code") -> Column:
    """True when an error code is neither NULL nor 0. Never NULL; the status text is ignored."""
    c = _col(code)
    return c.isNotNull() & (c != F.lit(0))


def round_numeric(x: str | Column, scale: int = 2) -> Column:
    """Round a DOUBLE the way a cast to NUMERIC and ``ROUND(n, scale)`` would.

    The double is first reduced to 15 significant digits (what the cast keeps) and
    then rounded half away from zero in exact decimals, so 40.005 becomes 40.01
    although its binary value lies just below the tie. Where the reduced value is
    too large for an exact decimal it has no fraction left, so rounding keeps it.
    NaN and infinities stay as they are.
    """
    reduced = F.format_string("%.15g", _col(x))
    return F.coalesce(F.round(reduced.try_cast("decimal(38,18)"), scale).cast("double"), reduced.try_cast("double"))


def safe_percent(part: str | Column, total: str | Column) -> Column:
    """``100 * part / total`` rounded half up to 2 places in exact arithmetic; NULL when total is 0.

    The rounding is done on integers, ``(20000 * part + total) div (2 * total)``
    hundredths, so no intermediate decimal scale can round a value onto a tie
    (23 of 160 gives 14.38, where dividing as doubles first would give 14.37).
    """
    p = _col(part).cast("long")
    t = _col(total).cast("long")
    hundredths = F.call_function("div", F.lit(20000) * p + t, F.lit(2) * t)
    return F.when(t == F.lit(0), F.lit(None).cast("double")).otherwise(
        hundredths.cast("double") / F.lit(100.0)
    )


def clamp(x: str | Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Hold a value within ``[lo, hi]``; NULL and NaN pass through unchanged.

    Spark orders NaN above every number, so NaN is tested before the bounds.
    """
    v = _col(x)
    out = F.when(v.isNull() | F.isnan(v), v)
    if lo is not None:
        out = out.when(v < F.lit(lo), F.lit(float(lo)))
    if hi is not None:
        out = out.when(v > F.lit(hi), F.lit(float(hi)))
    return out.otherwise(v)
