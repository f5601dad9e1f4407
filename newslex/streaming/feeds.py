"""Structured Streaming jobs over feed files as they arrive.

Input is a landing folder where each delivered feed file appears as one
Parquet file of its raw lines (``path, offset, line, modified``). Files are
taken oldest first, up to ``files_per_batch`` in a micro-batch, because a batch
costs seconds however little it holds; lexicons are static tables joined to the
stream. Every job keeps its progress and state in a
checkpoint folder, so a stopped run restarts without counting a file twice
or skipping one, and every job can run continuously or, with
``available_now=True``, process what has landed and stop.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslex.functions.text import hour_start, valid_event_time
from newslex.operators import index as ix
from newslex.operators.counts import by_frequency, drop_terms, freq_first, more_than, term_counts
from newslex.operators.tokens import segment_best
from newslex.sources import lexicon as lex
from newslex.sources.news import parse_news, quarantine
from newslex.sources.store import TableStore

LINE_SCHEMA = "path string, offset bigint, line string, modified timestamp"
FILES_PER_BATCH = 1000
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def feed_stream(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Raw feed lines from the landing folder, up to ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.schema(LINE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def _start(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _lexicons(dict_lines: DataFrame):
    words = lex.vocabulary(dict_lines, role="word")
    stops = lex.stop_list(dict_lines, [p for p, r in lex.CONF_ROLES.items() if r == "stop"])
    return words, stops


def _run(queries, available_now: bool):
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries


def title_word_count(spark: SparkSession, landing: str, dict_lines: DataFrame, work: str,
                     k: int = 2, available_now: bool = True) -> DataFrame:
    """Ranked headline word count kept current as files arrive.

    Running counts live in the streaming state (complete output mode); each
    micro-batch rewrites the ranked table ``<work>/ranked`` (freq > k). Short
    lines are appended to ``<work>/quarantine`` by a second query.
    """
    words, stops = _lexicons(dict_lines)
    lines = feed_stream(spark, landing)
    news = parse_news(lines, "six", "drop")
    counts = term_counts(drop_terms(segment_best(news, "title", (), words), stops))
    ranked_path = os.path.join(work, "ranked")

    def publish(batch: DataFrame, batch_id: int) -> None:
        ranked = by_frequency(freq_first(more_than(batch, k)))
        ranked.write.mode("overwrite").parquet(ranked_path)

    q1 = _start(counts.writeStream.outputMode("complete").foreachBatch(publish),
                os.path.join(work, "checkpoint-counts"), available_now)
    q2 = _start(quarantine(lines, "six", "news6_lines").writeStream.format("parquet")
                .option("path", os.path.join(work, "quarantine")).outputMode("append"),
                os.path.join(work, "checkpoint-quarantine"), available_now)
    _run([q1, q2], available_now)
    return spark.read.parquet(ranked_path).orderBy(F.col("freq").desc(), F.col("term"))


def word_index(spark: SparkSession, landing: str, dict_lines: DataFrame, work: str,
               available_now: bool = True) -> DataFrame:
    """Flat word index (term, file, url, tf), kept current by adding each batch's postings.

    A batch writes its own postings to ``<work>/index/batch_id=n`` and touches
    nothing else; replayed after a restart, it replaces just that part. Reading
    the index sums the parts.
    """
    words, stops = _lexicons(dict_lines)
    news = parse_news(feed_stream(spark, landing), "five", "drop")
    index = os.path.join(work, "index")

    def add(batch: DataFrame, batch_id: int) -> None:
        tokens = drop_terms(segment_best(batch, "title", ("file", "url"), words), stops)
        ix.postings(tokens).write.mode("overwrite").parquet(os.path.join(index, f"batch_id={batch_id}"))

    _run([_start(news.writeStream.foreachBatch(add), os.path.join(work, "checkpoint"), available_now)], available_now)
    return ix.merge(spark.read.parquet(index))


def _timed_rows(spark: SparkSession, landing: str) -> DataFrame:
    news = parse_news(feed_stream(spark, landing), "six", "drop", ("modified",))
    return (news.withColumn("event_time", valid_event_time(F.col("date"), F.col("time")))
            .where(F.col("event_time").isNotNull()))


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def _hourly_windows(spark: SparkSession, landing: str, work: str, lateness_hours: float,
                    count, total, available_now: bool) -> DataFrame:
    """Hourly windows with a watermark that moves from file to file.

    The watermark is the largest event time of earlier files (by ``modified``,
    then ``path``) minus ``lateness_hours``; rows whose window ends at or before
    it are dropped and counted. ``count`` turns the rows of a batch into partial counts with a
    ``window_start``, and ``total`` adds such counts up. A batch writes

    * ``<work>/deltas/batch_id=n``: its partial counts,
    * ``<work>/final/batch_id=n``: the windows that its watermark completes,
    * ``<work>/meta/batch_id=n``: its largest event time and dropped rows.

    Replayed after a restart, it replaces just these parts, so nothing counts
    twice. Returns the final windows with those still open at the end of the
    input, each once.
    """
    deltas, final, meta = (os.path.join(work, name) for name in ("deltas", "final", "meta"))
    lateness = dt.timedelta(hours=lateness_hours)

    def ended(newest_event: dt.datetime) -> Column:
        """Windows that end at or before the watermark; Parquet skips parts by this form."""
        return F.col("window_start") <= F.lit(newest_event - lateness - dt.timedelta(hours=1))

    def newest(batches: int) -> dt.datetime | None:
        """Largest event time of the first ``batches`` batches."""
        if not _exists(spark, meta):
            return None
        return spark.read.parquet(meta).where(F.col("batch_id") < batches).agg(F.max("max_event")).first()[0]

    def apply(batch: DataFrame, batch_id: int) -> None:
        before = newest(batch_id)
        # One row for each file of the batch.
        earlier = Window.partitionBy(F.lit(0)).orderBy("modified", "path").rowsBetween(Window.unboundedPreceding, -1)
        files = (batch.groupBy("modified", "path").agg(F.max("event_time").alias("max_event"))
                 .select(F.col("modified").alias("_modified"), F.col("path").alias("_path"),
                         F.greatest(F.max("max_event").over(earlier), F.lit(before).cast("timestamp")).alias("_newest")))
        rows = batch.join(F.broadcast(files), F.col("modified").eqNullSafe(F.col("_modified"))
                          & F.col("path").eqNullSafe(F.col("_path")))
        window_end = hour_start(F.col("event_time")) + F.expr("INTERVAL 1 HOUR")
        in_time = F.coalesce(window_end > F.col("_newest") - F.lit(lateness), F.lit(True))
        part = f"batch_id={batch_id}"
        count(rows.where(in_time)).write.mode("overwrite").parquet(os.path.join(deltas, part))
        rows.agg(F.max("event_time").alias("max_event"), F.count_if(~in_time).alias("dropped")).write.mode(
            "overwrite").parquet(os.path.join(meta, part))
        after = newest(batch_id + 1)
        done = F.lit(False) if after is None else ended(after)
        if before is not None:
            done = done & ~ended(before)
        total(spark.read.parquet(deltas).where((F.col("batch_id") <= batch_id) & done)).write.mode(
            "overwrite").parquet(os.path.join(final, part))

    _run([_start(_timed_rows(spark, landing).writeStream.foreachBatch(apply),
                 os.path.join(work, "checkpoint"), available_now)], available_now)
    last = newest(1 << 62)
    still_open = F.lit(True) if last is None else ~ended(last)
    return spark.read.parquet(final).drop("batch_id").unionByName(total(spark.read.parquet(deltas).where(still_open)))


def hourly_term_counts(spark: SparkSession, landing: str, dict_lines: DataFrame, work: str,
                       lateness_hours: float = 24.0, available_now: bool = True) -> DataFrame:
    """Content words per event-time hour; rows more than ``lateness_hours`` behind are dropped."""
    words, stops = _lexicons(dict_lines)

    def count(rows: DataFrame) -> DataFrame:
        tokens = drop_terms(segment_best(rows, "title", ("event_time",), words), stops)
        return (tokens.groupBy(hour_start(F.col("event_time")).alias("window_start"), "term")
                .agg(F.count(F.lit(1)).alias("freq")))

    def total(counts: DataFrame) -> DataFrame:
        return counts.groupBy("window_start", "term").agg(F.sum("freq").alias("freq"))

    return _hourly_windows(spark, landing, work, lateness_hours, count, total, available_now)


def stock_hourly_volume(spark: SparkSession, landing: str, work: str, lateness_hours: float = 24.0,
                        available_now: bool = True) -> DataFrame:
    """Headlines and distinct URLs per stock code and event-time hour, same lateness rule."""
    def count(rows: DataFrame) -> DataFrame:
        return (rows.groupBy(hour_start(F.col("event_time")).alias("window_start"), "code", "url")
                .agg(F.count(F.lit(1)).alias("lines")))

    def total(counts: DataFrame) -> DataFrame:
        return counts.groupBy("window_start", "code").agg(
            F.sum("lines").alias("lines"), F.count_distinct("url").alias("urls"))

    return _hourly_windows(spark, landing, work, lateness_hours, count, total, available_now)


FIRST_SCHEMA = "url string, path string, offset bigint, code string, title string"


def news_dedup(spark: SparkSession, landing: str, work: str, available_now: bool = True) -> DataFrame:
    """Headlines passed on only at the first arrival of their URL.

    Checkpointed state holds the first arrival of each URL with the start time
    of the batch that brought it, which tells new URLs from those seen before.
    The state lies on disk, so it may outgrow memory. A batch writes its first
    arrivals to ``<work>/first/batch_id=n``; replayed after a restart, it
    replaces just that part.
    """
    news = parse_news(feed_stream(spark, landing), "six", "drop", ("modified",)).withColumn("batch", F.current_timestamp())
    arrival = F.struct("batch", "modified", "path", "offset", "code", "title")
    seen = news.groupBy("url").agg(F.min(arrival).alias("first"), F.max("batch").alias("last"))
    out = os.path.join(work, "first")

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.where(F.col("first.batch") == F.col("last"))
         .select("url", "first.path", "first.offset", "first.code", "first.title")
         .write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}")))

    store = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = _start(seen.writeStream.outputMode("update").foreachBatch(publish),
                       os.path.join(work, "checkpoint"), available_now)
    finally:
        spark.conf.set(STATE_STORE, store)
    _run([query], available_now)
    if not _exists(spark, out):
        return spark.createDataFrame([], FIRST_SCHEMA)
    return spark.read.schema(FIRST_SCHEMA).parquet(out).drop("batch_id")
