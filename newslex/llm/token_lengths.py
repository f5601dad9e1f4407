"""Exact token counts of a corpus for every context limit.

Documents are counted by encoded length. The histogram has one row per length
that occurs, however many documents there are, and its running sums answer how
many tokens the corpus holds, what lengths its quantiles have and how many
tokens remain when texts are cut at a limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslex.llm.batches import map_texts
from newslex.llm.byte_bpe import default_tokenizer, load_bpe
from newslex.sources.tables import read_table


def length_histogram(docs: DataFrame, tokenizer_file: str | None = None,
                     text_col: str = "text") -> DataFrame:
    """Number of rows per encoded length: ``n_tokens``, ``n_docs``.

    Null and empty texts have length 0, and repeated rows count each time. An
    empty table gives an empty histogram.
    """
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def make():
        encode = load_bpe(definition.value).encode
        return lambda texts: {"n_tokens": [len(encode(t)) // 4 for t in texts]}

    return (map_texts(docs, [], text_col, make, "n_tokens bigint")
            .groupBy("n_tokens").agg(F.count("*").alias("n_docs")))


def with_limits(histogram: DataFrame) -> DataFrame:
    """What each length means as a context limit.

    Adds to every row: ``docs_at_least`` and ``tokens_at_least`` (rows of that
    length or more, and their tokens), ``tokens_within_limit`` (tokens left
    when every text is cut at this length), ``corpus_tokens`` and ``quantile``
    (share of rows that are no longer than this). For a limit c between two
    lengths, the row of the next greater length gives the total after cutting:
    corpus_tokens - tokens_at_least + c * docs_at_least.
    """
    # The histogram is bounded by the longest text, so one task can sum it.
    onwards = Window.orderBy(F.desc("n_tokens"))
    overall = Window.partitionBy()
    tokens = F.col("n_tokens") * F.col("n_docs")
    return (histogram
            .withColumn("docs_at_least", F.sum("n_docs").over(onwards))
            .withColumn("tokens_at_least", F.sum(tokens).over(onwards))
            .withColumn("corpus_tokens", F.sum(tokens).over(overall))
            .withColumn("tokens_within_limit",
                        F.col("corpus_tokens") - F.col("tokens_at_least")
                        + F.col("n_tokens") * F.col("docs_at_least"))
            .withColumn("quantile", 1 - (F.col("docs_at_least") - F.col("n_docs"))
                        / F.sum("n_docs").over(overall)))


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length histogram of the whole document table with its sums for every limit.

    It shows how much text a context window keeps before training starts.
    """
    return with_limits(length_histogram(read_table(spark, data_dir, "documents")))


#: Reference sums over a table ``lengths`` with one row per document.
LENGTH_LIMITS_SQL = """
SELECT l.n_tokens, count(*) AS n_docs,
       (SELECT count(*) FROM lengths m WHERE m.n_tokens >= l.n_tokens) AS docs_at_least,
       (SELECT sum(m.n_tokens) FROM lengths m WHERE m.n_tokens >= l.n_tokens) AS tokens_at_least,
       (SELECT sum(m.n_tokens) FROM lengths m) AS corpus_tokens,
       (SELECT sum(least(m.n_tokens, l.n_tokens)) FROM lengths m) AS tokens_within_limit,
       (SELECT avg((m.n_tokens <= l.n_tokens)::INT) FROM lengths m) AS quantile
FROM lengths l GROUP BY l.n_tokens
"""
