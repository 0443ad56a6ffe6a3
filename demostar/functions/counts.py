"""Count expressions: NaN handling, the not-available marker and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demostar.specs import INT32_MAX, INT32_MIN, NOT_AVAILABLE


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value is kept."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def round_half_away(c: str | Column) -> Column:
    """Round to a whole number, halves away from zero (as a double)."""
    return F.round(_col(c), 0)


def round_to_int(c: str | Column, to: str = "int") -> Column:
    """Round half away from zero, then cast; a bare cast would truncate."""
    return round_half_away(c).cast(to)


def fits_int32(c: str | Column) -> Column:
    """True when a value, rounded half away from zero, fits a 32-bit int.

    NULL stays NULL so that missing values are never counted as violations.
    """
    r = round_half_away(c)
    return (r >= F.lit(float(INT32_MIN))) & (r <= F.lit(float(INT32_MAX)))


def null_marker(c: str | Column, marker: int = NOT_AVAILABLE) -> Column:
    """Read the not-available marker back as NULL."""
    x = _col(c)
    return F.when(x != F.lit(marker), x)
