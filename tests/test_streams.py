"""Streams that stop and start again give the rows of one uninterrupted run. Feeds are made up for the test."""

import datetime as dt

from newslex.streaming import feeds

DICTS = [("conf/ext_words.dic", 1, "白酒"), ("conf/ext_words.dic", 2, "增长"), ("conf/stopwords.dic", 1, "的")]


def land(spark, folder, name, hours, fields=6):
    """One feed file whose lines have the given event hours of January 2024."""
    company = "甲 " if fields == 6 else ""
    lines = [(f"/f/{name}.txt", i, f"sz1 {company}{(dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)):%Y-%m-%d %H:%M} "
              f"白酒的增长 http://n.example/{name}{i}", dt.datetime(2024, 1, 2)) for i, h in enumerate(hours)]
    spark.createDataFrame(lines, feeds.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))


def words(spark):
    return spark.createDataFrame(DICTS, "path string, lineno int, line string")


def test_windows_are_final_once(spark, tmp_path):
    landing, work = tmp_path / "in", str(tmp_path / "work")
    land(spark, landing, "a", [0, 1, 1])
    feeds.hourly_term_counts(spark, str(landing), words(spark), work).collect()
    land(spark, landing, "b", [1, 30])
    feeds.hourly_term_counts(spark, str(landing), words(spark), work).collect()
    land(spark, landing, "c", [1, 5, 6, 31])  # hours 1 and 5 end by the watermark of hour 6
    got = feeds.hourly_term_counts(spark, str(landing), words(spark), work).where("term = '白酒'").collect()
    hours = {int((r.window_start - dt.datetime(2024, 1, 1)).total_seconds() // 3600): r.freq for r in got}
    assert len(got) == len(hours) and hours == {0: 1, 1: 3, 6: 1, 30: 1, 31: 1}
    # The last event, at hour 31, moves the watermark to hour 7, where the window of hour 6 ends.
    final = spark.read.parquet(f"{work}/final").where("term = '白酒'")
    assert sorted((r.window_start.day, r.window_start.hour, r.freq) for r in final.collect()) == [
        (1, 0, 1), (1, 1, 3), (1, 6, 1)]
    assert spark.read.parquet(f"{work}/meta").selectExpr("sum(dropped)").first()[0] == 2


def test_index_grows_by_batches(spark, tmp_path):
    landing, work = tmp_path / "in", str(tmp_path / "work")
    land(spark, landing, "a", [0, 1], fields=5)
    first = feeds.word_index(spark, str(landing), words(spark), work)
    assert first.count() == 4
    land(spark, landing, "b", [2], fields=5)
    got = feeds.word_index(spark, str(landing), words(spark), work)
    assert sorted((r.term, r.file, r.tf) for r in got.collect()) == sorted(
        (t, f, 1) for t in ("白酒", "增长") for f in ("a.txt", "a.txt", "b.txt"))


def test_files_of_one_batch_keep_their_own_watermarks(spark, tmp_path):
    landing, work = tmp_path / "in", str(tmp_path / "work")
    for name, hours in {"a": [0, 1, 1], "b": [1, 30], "c": [1, 5, 6, 31]}.items():
        land(spark, landing, name, hours)
    got = feeds.stock_hourly_volume(spark, str(landing), work).collect()
    hours = {int((r.window_start - dt.datetime(2024, 1, 1)).total_seconds() // 3600): r.lines for r in got}
    assert len(got) == len(hours) and hours == {0: 1, 1: 3, 6: 1, 30: 1, 31: 1}
    meta = spark.read.parquet(f"{work}/meta")
    assert [(r.batch_id, r.dropped) for r in meta.collect()] == [(0, 2)]


def test_urls_seen_in_earlier_batches_are_not_new(spark, tmp_path):
    landing, work = tmp_path / "in", str(tmp_path / "work")
    land(spark, landing, "b", [0, 1])
    land(spark, landing, "c", [2])
    assert feeds.news_dedup(spark, str(landing), work).count() == 3
    again = spark.read.parquet(str(landing)).withColumn("path", feeds.F.lit("/f/a.txt"))
    again.coalesce(1).write.mode("append").parquet(str(landing))
    land(spark, landing, "d", [3])
    got = feeds.news_dedup(spark, str(landing), work).collect()
    assert sorted((r.path, r.offset) for r in got) == [("/f/b.txt", 0), ("/f/b.txt", 1), ("/f/c.txt", 0), ("/f/d.txt", 0)]
    assert spark.read.parquet(f"{work}/first").select("batch_id").distinct().count() == 2
