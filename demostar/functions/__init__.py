"""Column expressions shared by the operators."""

from demostar.functions.counts import (
    fits_int32,
    nan_to_null,
    null_marker,
    round_half_away,
    round_to_int,
)
from demostar.functions.dates import date_parts, year_bounds, year_of, year_to_date
from demostar.functions.labels import canonical_label

__all__ = [
    "canonical_label", "date_parts", "fits_int32", "nan_to_null", "null_marker",
    "round_half_away", "round_to_int", "year_bounds", "year_of", "year_to_date",
]
