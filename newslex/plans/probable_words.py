"""Headlines cut into their most probable words, with probabilities learned from the headlines."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslex.functions.word_model import best_cut, expected_counts, pieces, word_table
from newslex.operators.tokens import collect_terms, han_words
from newslex.plans import common
from newslex.session import ensure_checkpoint_dir

START = 0.0001
ROUNDS = 10
#: Keeps a character that is next to never a word by itself from having no cut at all.
LEAST = 1e-300


def run_pieces(runs: DataFrame, probabilities: dict[str, float]) -> DataFrame:
    """The distinct pieces of all runs that no word reaches across, with their frequencies: run, freq."""
    shared = runs.sparkSession.sparkContext.broadcast(probabilities)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(shared.value)
        for batch in batches:
            total = Counter()
            for run, freq in zip(batch["run"].to_pylist(), batch["freq"].to_pylist(), strict=True):
                for piece in pieces(run, table):
                    total[piece] += freq
            yield pa.record_batch({"run": pa.array(total.keys(), pa.string()), "freq": pa.array(total.values(), pa.int64())})

    return runs.mapInArrow(cut, "run string, freq bigint").groupBy("run").agg(F.sum("freq").alias("freq"))


def learn_words(runs: DataFrame, words: list[str], rounds: int = ROUNDS) -> dict[str, float]:
    """Probabilities of words by expectation maximisation over ``runs`` (run, freq).

    In each round every task adds up how often it expects each word, over all
    cuts of its runs. Only these sums, one number for each word in use, come
    to the driver. Runs are first cut into pieces that no word reaches across.
    Many runs share them, and each is looked at once in a round.
    """
    ensure_checkpoint_dir(runs.sparkSession)
    characters = runs.select(F.explode(F.split("run", "")).alias("term")).where(F.col("term") != "").distinct()
    probabilities = dict.fromkeys([*words, *collect_terms(characters)], START)
    # Later rounds only lose words, so the pieces stay independent. They are few bytes but much work: every core gets some.
    runs = run_pieces(runs, probabilities).repartition(runs.sparkSession.sparkContext.defaultParallelism).checkpoint()
    for _ in range(rounds):
        shared = runs.sparkSession.sparkContext.broadcast(probabilities)

        def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table, total = word_table(shared.value), Counter()
            for batch in batches:
                for run, freq in zip(batch["run"].to_pylist(), batch["freq"].to_pylist(), strict=True):
                    for word, expected in expected_counts(run, table).items():
                        total[word] += freq * expected
            yield pa.record_batch({"term": pa.array(total.keys(), pa.string()), "n": pa.array(total.values(), pa.float64())})

        counts = runs.mapInArrow(count, "term string, n double").groupBy("term").agg(F.sum("n").alias("n")).collect()
        shared.unpersist()
        whole = sum(r.n for r in counts)
        probabilities = {r.term: max(r.n / whole, LEAST) for r in counts if r.n > 0 or len(r.term) == 1}
    return probabilities


def cut_runs(runs: DataFrame, probabilities: dict[str, float]) -> DataFrame:
    """The most probable cut of each run: run, tokens, logprob, freq."""
    shared = runs.sparkSession.sparkContext.broadcast(probabilities)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(shared.value)
        for batch in batches:
            cuts = [best_cut(run, table) for run in batch["run"].to_pylist()]
            yield pa.record_batch({"run": batch["run"], "tokens": pa.array([t for t, _ in cuts], pa.list_(pa.string())),
                                   "logprob": pa.array([p for _, p in cuts], pa.float64()), "freq": batch["freq"]})

    return runs.mapInArrow(cut, "run string, tokens array<string>, logprob double, freq bigint")


def title_probable_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Han run of the headlines with its most probable words: run, tokens, logprob, freq.

    The longest match errs where a long word hides two others. Here each word
    has a probability, learned from all headlines, and the best product wins.
    """
    ensure_checkpoint_dir(spark)
    found = F.regexp_extract_all(F.lower("title"), F.lit(r"\p{IsHan}+"), F.lit(0))
    runs = (common.news6(spark, data_dir).select(F.explode(found).alias("run"))
            .groupBy("run").agg(F.count(F.lit(1)).alias("freq")).checkpoint())
    return cut_runs(runs, learn_words(runs, collect_terms(han_words(common.words(spark, data_dir)))))
