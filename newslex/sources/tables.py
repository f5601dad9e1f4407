"""Reading the raw line tables a job works on.

A data folder holds one Parquet table per input, named ``<table>.parquet``.
Line tables carry the raw text exactly as a line-oriented reader yields it,
with the file path, the byte offset and (for feeds) the file modification
time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load ``<data_dir>/<name>.parquet`` lazily; Catalyst prunes its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_text_lines(spark: SparkSession, root: str, **options) -> DataFrame:
    """One row per line of the text files in the folder tree ``root``: path, offset, line, modified.

    ``path`` is the file's path below ``root``, with a leading slash, and
    ``offset`` the number of bytes before the line. Only LF ends a line; every
    other character stays in it. A large file is read in blocks by several
    tasks: a line's offset is the length of the blocks before its own, plus
    that of the lines before it in the block.
    """
    file = F.col("_metadata.file_path")
    lines = (spark.read.options(lineSep="\n", recursiveFileLookup=True, **options).text(root)
             .select(file.alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.col("_metadata.file_modification_time").alias("modified"),
                     F.col("value").alias("line"), (F.octet_length("value") + 1).cast("bigint").alias("size"),
                     F.monotonically_increasing_id().alias("turn")))
    blocks = lines.groupBy("file", "block").agg(F.sum("size").alias("length"))
    before = F.sum("length").over(Window.partitionBy("file").orderBy("block")) - F.col("length")
    inside = F.sum("size").over(Window.partitionBy("file", "block").orderBy("turn")) - F.col("size")
    # The file system gives paths percent-encoded, with "+" standing for itself.
    decoded = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    top = root.rstrip("/").split(":", 1)[-1].lstrip("/")
    start = F.instr(decoded, top) + len(top)
    return (lines.withColumn("inside", inside)
            .join(blocks.select("file", "block", before.alias("before")), ["file", "block"])
            .select(F.substring(decoded, start, F.char_length(decoded)).alias("path"),
                    (F.col("before") + F.col("inside")).alias("offset"), "line", "modified"))
