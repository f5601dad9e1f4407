"""Dividing rows into parts that stay the same in every run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_part(id_col: str, parts: int, part: int) -> Column:
    """Whether a row's id falls into one of ``parts`` parts; a null id falls into none."""
    id_text = F.col(id_col).cast("string").cast("binary")
    return F.coalesce(F.crc32(id_text) % parts == part, F.lit(False))
