"""What counts as missing.

Two notions are used by the cleaners:

* strict - NULL, or NaN in a floating-point column;
* loose  - strict, plus (text columns only) the empty string or any text that contains
  ``None`` or ``NULL`` (case-sensitive substring, so ``Nonesuch`` counts, ``none`` does not).

Text extracts also spell missing values as tokens; :data:`NULL_TOKENS` lists them.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

# Text tokens read as missing in text extracts (the common CSV-reader default list),
# matched exactly: case matters and nothing is trimmed.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def _is_float(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def is_missing(col: Column, dtype: DataType) -> Column:
    """Strict missing test: NULL, or NaN for float columns (``isnan`` is never applied
    to other types, where ANSI mode would reject it)."""
    if _is_float(dtype):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def is_missing_loose(col: Column, dtype: DataType) -> Column:
    """Loose missing test: strict, plus empty text and text containing None/NULL."""
    test = is_missing(col, dtype)
    if isinstance(dtype, StringType):
        test = test | (col == F.lit("")) | col.contains("None") | col.contains("NULL")
    return test


def null_if_token(col: Column, tokens=NULL_TOKENS) -> Column:
    """NULL when the text equals one of ``tokens`` exactly, else the text."""
    return F.when(~col.isin(*tokens), col)


def nan_to_null(col: Column) -> Column:
    """Float NaN becomes NULL, so aggregates skip gaps instead of turning NaN."""
    return F.when(~F.isnan(col), col)
