"""Tokenizers: one text row in, one row per token out.

* ``phrases``          - whitespace pieces, case and punctuation kept.
* ``segment_best``     - lower-cased script runs; Han runs cut by forward
                         maximum matching against a word list.
* ``segment_overlap``  - every dictionary word occurrence inside Han runs
                         (overlaps included) plus uncovered characters, with
                         mixed Latin+Han words and number+unit amounts whole.

Run splitting, lower-casing and the explode are JVM expressions. Only Han
runs are handed to Python, in Arrow batches, together with a broadcast word
list whose size is checked before it is collected. Tokens are handed back in
pieces, so a worker's memory doesn't grow with the texts of a batch. Longer lists are joined.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslex.functions import segment
from newslex.functions.text import is_han_run, phrases as phrase_split, script_runs

#: Largest word list that is broadcast. Longer lists are joined with the text
#: instead, which gives the same tokens.
MAX_BROADCAST_WORDS = 2_000_000


#: Tokens that a worker holds before it hands them on, and texts that it reads at once.
MAX_TOKENS = 100_000
MAX_TEXTS = 100


class WordListTooLarge(ValueError):
    pass


def collect_terms(terms: DataFrame, column: str = "term") -> list[str]:
    """Distinct terms of a word list as it is now, sorted.

    Raises WordListTooLarge if the list has more than MAX_BROADCAST_WORDS terms.
    """
    rows = (terms.select(column).where(F.col(column).isNotNull()).distinct()
            .limit(MAX_BROADCAST_WORDS + 1).collect())
    if len(rows) > MAX_BROADCAST_WORDS:
        raise WordListTooLarge(f"the word list has more than {MAX_BROADCAST_WORDS} terms")
    return sorted(r[0] for r in rows)


def broadcast_terms(spark, terms: list[str]):
    """A broadcast variable holding ``(token, terms)``.

    Executors cache structures built from the list under the unique token.
    """
    return spark.sparkContext.broadcast((uuid.uuid4().hex, terms))


def han_words(words: DataFrame) -> DataFrame:
    """The entries of a word table that can match inside a Han run."""
    return words.where(is_han_run(F.col("term")))


def _keep_columns(keep) -> list[Column]:
    return [F.col(c) for c in keep]


def once(function, result_type):
    """A Pandas UDF that reads each text only once.

    From the explosion of a result Spark derives a filter on that result, and
    would run the function a second time for it. It doesn't move functions that
    it takes to be nondeterministic.
    """
    return F.pandas_udf(function, result_type).asNondeterministic()


def _in_pieces(batches: Iterable[pa.Array], cut: Callable[[object], list], column: Callable[[list], pa.Array]) -> Iterator[pa.Array]:
    """The list that ``cut`` makes of each value; ``column`` turns the items of many lists into an array."""
    ends, items = [0], []
    for batch in batches:
        for start in range(0, len(batch), MAX_TEXTS):
            for value in batch.slice(start, MAX_TEXTS).to_pylist():
                items.extend(() if value is None else cut(value))
                ends.append(len(items))
                if len(items) >= MAX_TOKENS:
                    yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), column(items))
                    ends, items = [0], []
        if len(ends) > 1:
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), column(items))
            ends, items = [0], []


def phrases(df: DataFrame, text_col: str, keep=()) -> DataFrame:
    """One row per whitespace-separated piece of ``text_col``: keep + term."""
    return df.select(*_keep_columns(keep), F.explode(phrase_split(F.col(text_col))).alias("term"))


def _fmm_udf(words_bc, drop_bc):
    def segment_runs(runs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, longest = segment.cached_table(words_bc)
        dropped = segment.cached_set(drop_bc)
        yield from _in_pieces(runs, lambda rs: [t for t in segment.split_runs(rs, table, longest) if t not in dropped],
                              lambda terms: pa.array(terms, pa.string()))
    return F.arrow_udf(segment_runs, T.ArrayType(T.StringType())).asNondeterministic()


def token_arrays(df: DataFrame, text_col: str, keep=(), words: DataFrame | None = None,
                 drop: DataFrame | None = None) -> DataFrame:
    """Maximum-matching tokens of ``text_col`` as one ordered array per row: keep + tokens.

    ``words`` is a table with a ``term`` column (the 'word' role of a
    lexicon); without it each Han character is its own token. Terms of
    ``drop`` are left out. Null or empty text has no tokens. Per-row work
    (distinct terms, adjacent pairs) then runs on the array, without
    regrouping tokens by row through a shuffle.
    """
    lowered = F.lower(F.col(text_col))
    if words is None and drop is None:
        return df.select(*_keep_columns(keep), F.coalesce(script_runs(lowered, single_han=True),
                                                          F.array().cast("array<string>")).alias("tokens"))
    try:
        terms = collect_terms(han_words(words)) if words is not None else []
        dropped = collect_terms(drop) if drop is not None else []
    except WordListTooLarge:
        return arrays_by_join(df, text_col, keep, words, drop)
    spark = df.sparkSession
    tokens = _fmm_udf(broadcast_terms(spark, terms), broadcast_terms(spark, dropped))
    return df.select(*_keep_columns(keep), tokens(script_runs(lowered)).alias("tokens"))


def segment_best(df: DataFrame, text_col: str, keep=(), words: DataFrame | None = None) -> DataFrame:
    """Forward-maximum-matching tokens of ``text_col``: keep + pos (1-based) + term.

    Null or empty text yields no rows; repeated tokens are kept.
    """
    exploded = (token_arrays(df, text_col, keep, words)
                .select(*_keep_columns(keep), F.posexplode("tokens").alias("_at", "term")))
    return exploded.select(*_keep_columns(keep), (F.col("_at") + 1).cast("int").alias("pos"), "term")


def two_way_cuts(lowered: Column, spark, words: DataFrame) -> Column:
    """Passages of Han runs that matching from the left and from the right cuts differently."""
    forward = broadcast_terms(spark, collect_terms(han_words(words)))
    backward = broadcast_terms(spark, [w[::-1] for w in forward.value[1]])

    def cut(runs: pd.Series) -> pd.Series:
        tables = segment.cached_table(forward), segment.cached_table(backward)
        return runs.map(lambda rs: [c for r in (() if rs is None else rs) for c in segment.conflicts(r, *tables)])

    cuts = once(cut, "array<struct<piece: string, forward: array<string>, backward: array<string>>>")
    return cuts(F.regexp_extract_all(lowered, F.lit(r"\p{IsHan}+"), F.lit(0)))


_OVERLAP_TYPE = T.ArrayType(T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("term", T.StringType())]))


def _overlap_udf(words_bc, pattern: str, cut_han: bool = True):
    def columns(tokens: list) -> pa.Array:
        return pa.StructArray.from_arrays(
            [pa.array([s for s, _ in tokens], pa.int32()), pa.array([t for _, t in tokens], pa.string())], ["start", "term"])

    def segment_text(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, longest = segment.cached_table(words_bc)
        scan = segment.scanner(pattern)
        yield from _in_pieces(texts, lambda text: segment.overlapping_tokens(text, scan, table, longest, cut_han), columns)
    return F.arrow_udf(segment_text, _OVERLAP_TYPE).asNondeterministic()


def segment_overlap(df: DataFrame, text_col: str, keep=(), words: DataFrame | None = None,
                    mixed: DataFrame | None = None, units: DataFrame | None = None) -> DataFrame:
    """Every dictionary word occurrence of ``text_col``: keep + start + term.

    ``start`` is the 0-based code-point position in the lower-cased text.
    ``mixed`` and ``units`` are optional one-column term tables.
    """
    spark = df.sparkSession
    lowered = F.lower(F.col(text_col))
    # Both lists become one pattern, so they must be short enough for the driver.
    pattern = segment.amount_pattern(collect_terms(mixed) if mixed is not None else [],
                                     collect_terms(units) if units is not None else [])
    try:
        word_list = collect_terms(han_words(words)) if words is not None else []
    except WordListTooLarge:
        whole = _overlap_udf(broadcast_terms(spark, []), pattern, cut_han=False)(lowered)
        return overlaps_by_join(df, whole, keep, han_words(words))
    tokens = _overlap_udf(broadcast_terms(spark, word_list), pattern)(lowered)
    return (df.select(*_keep_columns(keep), F.explode(tokens).alias("_token"))
            .select(*_keep_columns(keep), "_token.start", "_token.term"))


def _numbered(df: DataFrame, keep, pieces: Column) -> DataFrame:
    """Rows with a fixed id ``_row``, written once so that every branch sees the same ids."""
    from newslex.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.select(*_keep_columns(keep), pieces.alias("_pieces"),
                     F.monotonically_increasing_id().alias("_row")).checkpoint()


def _word_hits(runs: DataFrame, words: DataFrame) -> DataFrame:
    """Where words of the list stand in Han runs: _row, _piece, p (from 1) and w (length).

    Every substring that could be a word is joined with the list.
    """
    longest = words.agg(F.max(F.char_length("term"))).first()[0] or 1
    n = F.char_length("run")
    starts = runs.where(is_han_run(F.col("run"))).select(
        "_row", "_piece", "run", F.explode(F.sequence(F.lit(1), n)).alias("p"))
    room = F.least(F.lit(longest), n - F.col("p") + 1)
    candidates = starts.select("_row", "_piece", "run", "p", F.explode(F.sequence(F.lit(1), room)).alias("w"))
    return (candidates.withColumn("term", F.expr("substring(run, p, w)"))
            .join(words.select("term").distinct(), "term").select("_row", "_piece", "p", "w"))


def arrays_by_join(df: DataFrame, text_col: str, keep=(), words: DataFrame | None = None,
                   drop: DataFrame | None = None) -> DataFrame:
    """``token_arrays`` for word lists of any size.

    The longest word at each position of a run is gathered (a run is bounded
    by its text), and the run is walked from left to right.
    """
    rows = _numbered(df, keep, script_runs(F.lower(F.col(text_col)), single_han=words is None))
    runs = rows.select("_row", F.posexplode("_pieces").alias("_piece", "run"))
    cuts = F.array(F.col("run"))
    if words is not None:
        hits = (_word_hits(runs, han_words(words)).groupBy("_row", "_piece", "p").agg(F.max("w").alias("w"))
                .groupBy("_row", "_piece").agg(F.map_from_entries(F.collect_list(F.struct("p", "w"))).alias("hits")))
        runs = runs.join(hits, ["_row", "_piece"], "left")

        def step(done: Column, p: Column) -> Column:
            width = F.coalesce(F.try_element_at("hits", p), F.lit(1))
            return F.when(p == done["upto"], F.struct(
                (p + width).alias("upto"), F.array_append(done["cuts"], F.substring("run", p, width)).alias("cuts"))
            ).otherwise(done)

        start = F.struct(F.lit(1).alias("upto"), F.array().cast("array<string>").alias("cuts"))
        cuts = F.when(is_han_run(F.col("run")), F.aggregate(
            F.sequence(F.lit(1), F.char_length("run")), start, step, lambda done: done["cuts"])).otherwise(cuts)
    tokens = runs.select("_row", "_piece", F.posexplode(cuts).alias("_cut", "term"))
    if drop is not None:
        tokens = tokens.join(drop.select("term").distinct(), "term", "left_anti")
    arrays = tokens.groupBy("_row").agg(
        F.array_sort(F.collect_list(F.struct("_piece", "_cut", "term"))).alias("_tokens"))
    found = F.coalesce(F.transform("_tokens", lambda t: t["term"]), F.array().cast("array<string>"))
    return rows.join(arrays, "_row", "left").select(*_keep_columns(keep), found.alias("tokens"))


def overlaps_by_join(df: DataFrame, pieces: Column, keep, words: DataFrame) -> DataFrame:
    """``segment_overlap`` for word lists of any size; ``pieces`` holds each Han run whole."""
    rows = _numbered(df, keep, pieces)
    runs = rows.select("_row", F.posexplode("_pieces").alias("_piece", "piece")).select(
        "_row", "_piece", "piece.start", F.col("piece.term").alias("run"))
    hits = _word_hits(runs, words).groupBy("_row", "_piece").agg(F.collect_list(F.struct("p", "w")).alias("hits"))
    places = F.sequence(F.lit(1), F.char_length("run"))
    alone = F.filter(places, lambda p: ~F.exists(
        F.coalesce("hits", F.array().cast("array<struct<p:int,w:int>>")),
        lambda h: (h["p"] <= p) & (p < h["p"] + h["w"])))
    spans = F.concat(F.coalesce("hits", F.array().cast("array<struct<p:int,w:int>>")),
                     F.transform(alone, lambda p: F.struct(p.alias("p"), F.lit(1).alias("w"))))
    whole = F.array(F.struct(F.lit(1).alias("p"), F.char_length("run").alias("w")))
    tokens = (runs.join(hits, ["_row", "_piece"], "left")
              .select("_row", "start", "run", F.explode(F.when(is_han_run(F.col("run")), spans).otherwise(whole)).alias("s"))
              .select("_row", (F.col("start") + F.col("s.p") - 1).alias("start"), F.expr("substring(run, s.p, s.w)").alias("term")))
    return rows.drop("_pieces").join(tokens, "_row").select(*_keep_columns(keep), "start", "term")
