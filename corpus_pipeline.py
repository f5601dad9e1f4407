"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept and returns a
DataFrame. ``run`` writes every result as Parquet into the folder that
``spark.checkpoint.dir`` names and reads it again, so a stage is computed once
and lost executors cost no more than their own tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslex.llm.benchmark_overlap import find_overlaps
from newslex.llm.byte_bpe import encode_and_decode
from newslex.llm.dart_minhash import duplicate_classes
from newslex.llm.language_gru import UNKNOWN, detect_languages
from newslex.llm.secret_owners import find_secrets, redacted
from newslex.session import ensure_checkpoint_dir
from newslex.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no language, and fill in the languages that are not given.

    The network learns from the documents whose language is known. Texts
    without a letter go, and so do rows without an id, which no later stage
    could trace. If no language is known at all, the others stay without one.
    """
    found = detect_languages(docs, docs, carry=docs.columns)
    unjudged = (F.col("score") == 0) & F.col("text").rlike(r"\p{L}")
    return (found.where(((F.col("lang_pred") != UNKNOWN) | unjudged) & F.col("doc_id").isNotNull())
            .withColumn("lang", F.coalesce("lang", F.nullif("lang_pred", F.lit(UNKNOWN)))).select(docs.columns))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each class of near copies, keep the document with the smallest id."""
    copies = duplicate_classes(docs).where(F.col("doc_id") != F.col("class_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"]).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a passage of the benchmark."""
    found = find_overlaps(docs, read_table(spark, data_dir, "benchmark"))
    hit = found.where(F.size("spans") > 0).select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti").select(docs.columns)


def remove_live_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the values of secrets that look live; examples that many owners share stay."""
    found = (find_secrets(docs).where(F.exists("spans", lambda s: s["live"]))
             .select("doc_id", F.col("spans").alias("_secrets")).dropDuplicates(["doc_id"]))
    hit = F.col("_secrets").isNotNull()
    text = F.when(hit, redacted("text", "_secrets")).otherwise(F.col("text"))
    return (docs.join(found, "doc_id", "left").withColumn("text", text)
            .withColumn("n_chars", F.when(hit, F.char_length("text").cast("bigint")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    coded = encode_and_decode(docs, ["doc_id", "lang", "source"])
    return coded.select("doc_id", "lang", "source", F.col("decoded").alias("text"),
                        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("benchmark", drop_benchmark_copies),
    ("secrets", remove_live_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table of documents; returns the tokens of what is kept."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
