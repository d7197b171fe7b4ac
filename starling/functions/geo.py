"""Coordinates."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def signed_coordinate(col: Column) -> Column:
    """Number from text with a hemisphere suffix, such as ``18.71S`` -> -18.71.

    Takes the first ``digits.digits`` in the text and negates it when the last character
    is ``S`` or ``W`` (upper case only). A leading minus is ignored; text without such a
    number (``18S``) gives NULL.
    """
    number = F.regexp_extract(col, r"([0-9]+\.[0-9]+)", 1).try_cast("double")
    southern_or_western = F.substring(col, -1, 1).isin("S", "W")
    return F.when(southern_or_western, -number).otherwise(number)


def split_coordinates(col: Column) -> tuple[Column, Column]:
    """Split ``"longitude, latitude"`` at the first comma into two numbers.

    Each side is trimmed and read as a double; a side that does not parse, or a NULL
    input, gives NULL.
    """
    parts = F.split(col, ",", 2)
    longitude = F.trim(F.get(parts, 0)).try_cast("double")
    latitude = F.trim(F.get(parts, 1)).try_cast("double")
    return longitude, latitude
