"""Text and Parquet sinks for counts and indexes.

Text sinks write ordered part files (a range-partitioned sort, so part
``i`` holds keys before part ``i+1``); ``single_file=True`` writes one file
in the same order. Parquet sinks keep typed columns for later jobs. No sink
replaces what is already at its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslex.operators import index as ix


def _write_text(rows: DataFrame, order: list[Column], value: Column, path: str, single_file: bool) -> None:
    ordered = rows.repartition(1).sortWithinPartitions(*order) if single_file else rows.orderBy(*order)
    ordered.select(value.alias("value")).write.text(path)


def write_ranked(counts: DataFrame, path: str, single_file: bool = False) -> None:
    """Lines ``freq TAB term``, most frequent first, ties by term."""
    _write_text(counts, [F.col("freq").desc(), F.col("term").asc()],
                F.concat_ws("\t", F.col("freq").cast("string"), "term"), path, single_file)


def write_counts(counts: DataFrame, path: str, single_file: bool = False) -> None:
    """Lines ``term TAB freq`` in term order."""
    _write_text(counts, [F.col("term").asc()], F.concat_ws("\t", "term", F.col("freq").cast("string")), path, single_file)


def write_index(flat: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Lines ``term TAB file@url@n;...`` in term order from flat postings.

    Returns the postings that are not written, because the text form can't hold
    them, so that the caller can report or store them.
    """
    _write_text(ix.index_lines(flat), [F.col("term").asc()], F.col("value"), path, single_file)
    return flat.select(*ix.FLAT_COLUMNS).where(~ix.fits_text())


def save_counts(counts: DataFrame, path: str) -> None:
    """Typed ``term, freq`` table for ranking later without re-reading text."""
    counts.select("term", F.col("freq").cast("bigint")).write.parquet(path)


def load_counts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
