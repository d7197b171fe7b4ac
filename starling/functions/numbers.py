"""Safe numeric conversions.

Numbers reach the warehouse as doubles (binary extracts) or as text such as ``20545.0``
(text extracts). Integer targets truncate toward zero; NaN, unparseable text and values
outside the target range become NULL instead of failing the job. Text goes through a
wide decimal so 64-bit ids keep every digit.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DataType, StringType

_WIDE_DECIMAL = "decimal(38,10)"


def _numeric_source(col: Column, dtype: DataType | None) -> Column:
    if isinstance(dtype, StringType):
        return col.try_cast(_WIDE_DECIMAL)
    return col


def to_int(col: Column, dtype: DataType | None = None) -> Column:
    """32-bit integer, truncating any fraction; NULL for NaN, junk or overflow."""
    return _numeric_source(col, dtype).try_cast("int")


def to_long(col: Column, dtype: DataType | None = None) -> Column:
    """64-bit integer, truncating any fraction; NULL for NaN, junk or overflow."""
    return _numeric_source(col, dtype).try_cast("bigint")


def to_double(col: Column, dtype: DataType | None = None) -> Column:
    """Double; NaN becomes NULL."""
    value = col.try_cast("double")
    return F.when(~F.isnan(value), value)


def round_half_up(col: Column, scale: int = 2) -> Column:
    """Round half away from zero (Spark's ``round``)."""
    return F.round(col, scale)


def round_half_even(col: Column, scale: int = 2) -> Column:
    """Round half to even (banker's rounding)."""
    return F.bround(col, scale)
