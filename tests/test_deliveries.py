"""Stored title counts against fresh counts. All feeds are made up for the test."""

from collections import Counter

from pyspark.sql import functions as F

from newslex.plans import deliveries, headlines
from newslex.plans.common import content_tokens
from newslex.sources.store import TableStore


def standing_files(lines):
    """For each file name the path of its latest delivery."""
    times = {}
    for r in lines:
        times[r.path] = max(times.get(r.path, r.modified), r.modified)
    latest = {}
    for path, time in sorted(times.items(), key=lambda x: (x[1], x[0].encode())):
        latest[path.rsplit("/", 1)[-1]] = path
    return set(latest.values()), set(times)


def test_redelivered_files_replace_earlier_ones(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/news6_lines.parquet").select("path", "modified").distinct().collect()
    standing, every = standing_files(lines)
    assert len(standing) < len(every)
    freq, withdrawn = Counter(), Counter()
    for r in content_tokens(spark, sf0001, ("path",)).collect():
        (freq if r.path in standing else withdrawn)[r.term] += 1
    want = {(t, freq[t], withdrawn[t]) for t in freq | withdrawn}
    store = str(tmp_path / "store")
    assert {tuple(r) for r in deliveries.title_count_redelivery(spark, sf0001, store).collect()} == want
    assert {tuple(r) for r in deliveries.title_count_redelivery(spark, sf0001, store).collect()} == want
    # The second run had nothing to count.
    assert TableStore(spark, f"{store}/counts").read("counts").count() == 0


def test_updates_in_any_steps_give_the_same_counts(spark, sf0001, tmp_path):
    once = TableStore(spark, str(tmp_path / "once"))
    whole = deliveries.update_standing_counts(spark, sf0001, once)
    steps = TableStore(spark, str(tmp_path / "steps"))
    for until in ("2024-03-01 00:00:00", "2024-09-01 00:00:00", None):
        stepped = deliveries.update_standing_counts(spark, sf0001, steps, until)
    assert {tuple(r) for r in whole.collect()} == {tuple(r) for r in stepped.collect()}


def test_incremental_counts_equal_a_recount(spark, sf0001, tmp_path):
    total = {r.term: r.freq for r in headlines.title_term_totals(spark, sf0001).collect()}
    store = str(tmp_path / "store")
    first = deliveries.title_count_incremental(spark, sf0001, store).collect()
    assert {r.term: r.freq for r in first} == total
    assert any(r.freq_before for r in first) and any(r.freq_added for r in first)
    again = deliveries.title_count_incremental(spark, sf0001, store)
    assert {r.term: r.freq for r in again.collect()} == total
    assert again.agg(F.sum("freq_added")).first()[0] == 0
