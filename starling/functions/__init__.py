"""Column -> Column building blocks. All are native Spark expressions, so they stay
inside whole-stage code generation and are safe under ANSI mode (no raising casts)."""

from starling.functions.missing import (
    NULL_TOKENS, is_missing, is_missing_loose, null_if_token, nan_to_null,
)
from starling.functions.numbers import to_int, to_long, to_double, round_half_up, round_half_even
from starling.functions.text import title_case, upper_case
from starling.functions.geo import signed_coordinate, split_coordinates
from starling.functions.dates import (
    EPOCH, epoch_days_to_date, parse_date, calendar_parts, date_to_epoch_days,
)

__all__ = [
    "NULL_TOKENS", "is_missing", "is_missing_loose", "null_if_token", "nan_to_null",
    "to_int", "to_long", "to_double", "round_half_up", "round_half_even",
    "title_case", "upper_case", "signed_coordinate", "split_coordinates",
    "EPOCH", "epoch_days_to_date", "parse_date", "calendar_parts", "date_to_epoch_days",
]
