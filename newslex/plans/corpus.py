"""Corpus-level jobs that take prepared DataFrames instead of a data folder.

They let any table of texts (web page titles turned into news records,
document lines, a derived Han corpus) run through the same segmentation,
stop-word exclusion, counting and indexing as the feed jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslex.functions.text import HAN_RUN
from newslex.operators import index as ix
from newslex.operators.counts import by_frequency, by_term, drop_terms, freq_first, more_than, term_counts
from newslex.operators.tokens import segment_best, segment_overlap


def ranked_words(texts: DataFrame, text_col: str, stops: DataFrame | None = None,
                 words: DataFrame | None = None, k: int | None = None) -> DataFrame:
    """``freq, term`` of the maximum-matching tokens of ``text_col``, stop words removed,
    above ``k`` when given, most frequent first. With no ``words`` each Han
    character is a token."""
    tokens = segment_best(texts, text_col, (), words)
    if stops is not None:
        tokens = drop_terms(tokens, stops)
    counts = term_counts(tokens)
    if k is not None:
        counts = more_than(counts, k)
    return by_frequency(freq_first(counts))


def word_index_of(news: DataFrame, stops: DataFrame | None = None,
                  words: DataFrame | None = None, text_col: str = "title") -> DataFrame:
    """Word-keyed inverted index of ``news`` rows with ``file``, ``url`` and a title column."""
    tokens = segment_best(news, text_col, ("file", "url"), words)
    if stops is not None:
        tokens = drop_terms(tokens, stops)
    return ix.posting_lists(ix.postings(tokens))


def han_word_counts(texts: DataFrame, text_col: str, words: DataFrame,
                    overlapping: bool = False) -> DataFrame:
    """Counts of tokens that come from Han runs: ``term, freq``.

    Maximum matching by default, most frequent first; with ``overlapping``
    every word occurrence plus uncovered characters, in term order. Texts are
    cut into their Han runs first, so that workers get short rows however long
    the texts are.
    """
    runs = texts.select(F.explode(F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(HAN_RUN), 0)).alias("run"))
    if overlapping:
        tokens = segment_overlap(runs, "run", (), words=words)
    else:
        tokens = segment_best(runs, "run", (), words)
    counts = term_counts(tokens).select("term", "freq")
    return by_term(counts) if overlapping else by_frequency(counts)
