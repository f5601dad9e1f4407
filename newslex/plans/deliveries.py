"""Title word counts that follow the delivery of feed files.

Counts are stored with the list of files behind them, so that each run cuts only
the titles of files that it hasn't counted yet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslex.functions.text import base_name
from newslex.operators.counts import term_counts
from newslex.plans import common
from newslex.session import work_dir
from newslex.sources.news import parse_news
from newslex.sources.store import TableStore

MIDYEAR = "2024-07-01 00:00:00"


def _instant(text: str):
    return F.to_timestamp(F.lit(text + " +0000"), "yyyy-MM-dd HH:mm:ss Z")


def _file_counts(spark: SparkSession, data_dir: str, lines: DataFrame, keep=()) -> DataFrame:
    tokens = common.content_tokens_of(parse_news(lines, "six"), common.dict_lines(spark, data_dir), keep)
    return term_counts(tokens, keep)


def title_count_incremental(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                            cutoff: str = MIDYEAR) -> DataFrame:
    """Stored title word counts brought up to date with newly arrived files.

    The store keeps the counts and the list of counted files. Files modified
    before ``cutoff`` form the stored state when the store is empty; every
    file not yet listed is then counted and added. Returns the counts before
    the update, the added counts and the new totals, per term.
    """
    store = TableStore(spark, store_dir or work_dir(spark, "title-counts-incremental"))
    lines = common.lines(spark, data_dir, "news6_lines")
    if store.current() is None:
        older = lines.where(F.col("modified") < _instant(cutoff))
        store.commit({"report": _report(None, _file_counts(spark, data_dir, older)), "files": older.select("path").distinct()})
    counted = store.read("files")
    fresh = lines.join(counted, "path", "left_anti")
    version = store.commit({"report": _report(store.read("report"), _file_counts(spark, data_dir, fresh)),
                            "files": counted.unionByName(fresh.select("path").distinct())})
    return store.read("report", version)


def _report(before: DataFrame | None, added: DataFrame) -> DataFrame:
    """Counts after an update, with those of the last report and the added ones: term, freq_before, freq_added, freq."""
    parts = added.select("term", F.lit(0).cast("bigint").alias("freq_before"), F.col("freq").alias("freq_added"))
    if before is not None:
        parts = parts.unionByName(before.select(
            "term", F.col("freq").alias("freq_before"), F.lit(0).cast("bigint").alias("freq_added")))
    return (parts.groupBy("term").agg(F.sum("freq_before").alias("freq_before"), F.sum("freq_added").alias("freq_added"))
            .withColumn("freq", F.col("freq_before") + F.col("freq_added")))


DELIVERY = "path string, file string, delivered timestamp, counted_in int, stands boolean"


def update_standing_counts(spark: SparkSession, data_dir: str, store: TableStore, until: str | None = None) -> DataFrame:
    """Bring the stored counts up to date with the deliveries modified before ``until``: term, freq, withdrawn.

    Every delivery is counted once, when it arrives, and its counts are stored
    by run. A delivery replaces the earlier ones of its
    file: their counts are read again and move from ``freq`` to ``withdrawn``.
    """
    lines = common.lines(spark, data_dir, "news6_lines")
    if until is not None:
        lines = lines.where(F.col("modified") < _instant(until))
    known = store.read("deliveries")
    if known is None:
        known = spark.createDataFrame([], DELIVERY)
    fresh = lines.join(known.select("path"), "path", "left_anti")
    counts = TableStore(spark, f"{store.root}/counts")
    counted_in = counts.commit({"counts": _file_counts(spark, data_dir, fresh, ("path",))})
    arrived = (fresh.groupBy("path").agg(F.max("modified").alias("delivered"))
               .select("path", base_name(F.col("path")).alias("file"), "delivered", F.lit(counted_in).alias("counted_in"),
                       F.lit(None).cast("boolean").alias("stood")))
    latest = Window.partitionBy("file").orderBy(F.col("delivered").desc(), F.col("path").desc())
    deliveries = (known.withColumnRenamed("stands", "stood").unionByName(arrived)
                  .withColumn("stands", F.row_number().over(latest) == 1).checkpoint())
    moved = [counts.read("counts", counted_in).join(deliveries.where(F.col("stood").isNull()), "path").select(
        "term", F.when(F.col("stands"), F.col("freq")).otherwise(0).alias("freq"),
        F.when(F.col("stands"), 0).otherwise(F.col("freq")).alias("withdrawn"))]
    # Of the earlier counts, only the versions that hold replaced deliveries are read again.
    replaced = deliveries.where(F.col("stood") & ~F.col("stands"))
    for version in [r[0] for r in replaced.select("counted_in").distinct().collect()]:
        moved.append(counts.read("counts", version).join(replaced, "path").select(
            "term", (-F.col("freq")).alias("freq"), F.col("freq").alias("withdrawn")))
    before = store.read("totals")
    totals = reduce(DataFrame.unionByName, moved if before is None else [before, *moved])
    version = store.commit({"deliveries": deliveries.drop("stood"), "totals": totals.groupBy("term").agg(
        F.sum("freq").alias("freq"), F.sum("withdrawn").alias("withdrawn"))})
    return store.read("totals", version)


def title_count_redelivery(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Title word counts in which each file counts as last delivered: term, freq, withdrawn.

    With a new store, the deliveries of the first half-year are stored first
    and the others follow as an update.
    """
    store = TableStore(spark, store_dir or work_dir(spark, "title-deliveries"))
    if store.current() is None:
        update_standing_counts(spark, data_dir, store, until=MIDYEAR)
    return update_standing_counts(spark, data_dir, store)
