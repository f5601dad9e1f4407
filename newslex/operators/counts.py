"""Counting, thresholds, orderings and word-list exclusions over token tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def drop_terms(tokens: DataFrame, terms: DataFrame, column: str = "term") -> DataFrame:
    """Remove tokens whose ``column`` equals a term of ``terms`` (exact match)."""
    side = terms.select(F.col("term").alias(column)).where(F.col(column).isNotNull()).distinct()
    return tokens.join(side, on=column, how="left_anti")


def term_counts(tokens: DataFrame, keys=()) -> DataFrame:
    """Occurrences per term (and per ``keys``); partial aggregation runs map-side."""
    return tokens.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("freq"))


def more_than(counts: DataFrame, k: int = 0) -> DataFrame:
    """Keep totals strictly above ``k``; apply only to final sums."""
    return counts.where(F.col("freq") > F.lit(k))


def by_frequency(counts: DataFrame) -> DataFrame:
    """Global order: most frequent first, ties by term in byte order."""
    return counts.orderBy(F.col("freq").desc(), F.col("term").asc())


def freq_first(counts: DataFrame) -> DataFrame:
    """The ranked ``(freq, term)`` column order."""
    return counts.select(F.col("freq").cast("bigint").alias("freq"), "term")


def by_term(df: DataFrame) -> DataFrame:
    """Ascending byte order of ``term``."""
    return df.orderBy(F.col("term").asc())


def ranked_counts(tokens: DataFrame, k: int | None = None) -> DataFrame:
    """``freq, term`` of a token table, above ``k`` if given, most frequent first."""
    counts = term_counts(tokens)
    if k is not None:
        counts = more_than(counts, k)
    return by_frequency(freq_first(counts))
