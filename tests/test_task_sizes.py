"""No task gets more text than it can group, however a table is stored. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from newslex.plans import common, corpus, feeds, indexes

MODIFIED = dt.datetime(2024, 1, 2, 12, tzinfo=dt.timezone.utc)


def _write(spark, folder, table, lines):
    rows = [(f"/feed/{i % 3}.txt", i, line, MODIFIED) for i, line in enumerate(lines)]
    (spark.createDataFrame(rows, "path string, offset bigint, line string, modified timestamp").coalesce(1)
     .write.parquet(f"{folder}/{table}.parquet"))


def test_workers_get_han_runs_and_not_whole_texts(spark):
    texts = spark.createDataFrame([("甲乙丙, 甲乙 x丙",), (None,)], "text string")
    words = spark.createDataFrame([("甲乙",)], "term string")
    counts = corpus.han_word_counts(texts, "text", words)
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" in plan[plan.index("ArrowEvalPython"):]
    assert [tuple(r) for r in counts.collect()] == [("丙", 2), ("甲乙", 2)]


def test_one_large_file_is_dealt_out_by_its_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(common, "MAX_LINES", 50)
    _write(spark, tmp_path, "news6_lines", ["a b"] * 5_000)
    held = common.lines(spark, str(tmp_path), "news6_lines").groupBy(F.spark_partition_id()).count()
    assert held.agg(F.max("count")).first()[0] < 120


def test_file_stats_keep_one_row_for_each_line(spark, tmp_path):
    news = "c n 2024-01-02 10:00 title http://x.example/1"
    _write(spark, tmp_path, "news6_lines", [news, "", "a b", news, "", "a b", news + " more", "a", "a c"])
    stats = feeds.file_stats(spark, str(tmp_path))
    assert "Expand" not in stats._jdf.queryExecution().optimizedPlan().toString()
    got = {r["path"]: tuple(r)[1:7] for r in stats.collect()}
    assert got == {"/feed/0.txt": (3, 3, 0, 0, 1, 1), "/feed/1.txt": (3, 0, 2, 1, 1, 0), "/feed/2.txt": (3, 0, 0, 3, 1, 0)}


def test_postings_are_grouped_in_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(common, "MAX_TEXT", 1_000)
    _write(spark, tmp_path, "news5_lines", [f"c{i} 2024-01-02 10:00 word,w{i} http://x.example/{i}" for i in range(900)])
    _write(spark, tmp_path, "postings_lines", [f"word\t0.txt@http://x.example/{i}@2" for i in range(0, 900, 3)])
    spark.createDataFrame([("conf/stopwords.dic", 1, "the")], "path string, lineno int, line string").write.parquet(
        f"{tmp_path}/dict_lines.parquet")
    merged = indexes.merged_postings(spark, str(tmp_path))
    held = merged.groupBy(F.spark_partition_id()).agg(F.count("*").alias("rows"), F.sum("tf").alias("tf")).collect()
    assert sum(r["rows"] for r in held) == 1_800 and sum(r["tf"] for r in held) == 1_800 + 600
    assert max(r["rows"] for r in held) < 100
