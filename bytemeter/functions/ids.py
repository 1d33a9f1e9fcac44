"""Whose rows are whose: ids and emails as people and devices spell them."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bytemeter import schemas


def folded(text: Column) -> Column:
    """``text`` with A to Z in lower case."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def belongs_to(ids: DataFrame, columns: list[str]) -> Column:
    """True for rows that tell only of users in ``ids`` (erased_id, in lower case).

    Messages and user totals do. A table of totals with a ``type`` also holds those
    of antennas and apps, which many users share.
    """
    theirs = folded(F.col("id")) == ids["erased_id"]
    return theirs & (F.col("type") == schemas.USER_TOTAL) if "type" in columns else theirs
