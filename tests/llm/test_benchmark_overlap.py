"""Winnowing finds exactly the windows that a comparison of all windows finds."""

import random
import re

import pytest
from pyspark.sql import functions as F

from newslex.llm.benchmark_overlap import WINDOW, covered_words, find_overlaps

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(text, items):
    found, ids, own = set(), set(), words(text)
    for item_id, item in items:
        item = words(item)
        size = min(WINDOW, len(item))
        runs = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in runs:
                found.update(range(i, i + size))
                ids.add(item_id)
    return len(own), len(found), sorted(str(i) for i in ids if i is not None)


def check(spark, make_docs, docs, items):
    table = spark.createDataFrame(items, "item_id bigint, text string")
    found = find_overlaps(make_docs(docs), table).select(
        "doc_id", "n_words", covered_words("spans").alias("n_hit"), "item_ids").collect()
    got = sorted((r["doc_id"] or -1, r["n_words"], r["n_hit"], r["item_ids"]) for r in found)
    assert got == sorted((d or -1, *expected(t, items)) for d, t in docs)


def test_equals_comparison_of_all_windows(spark, make_docs):
    rng = random.Random(3)
    few = ["The", "of", "a", "É1", "x"]
    items = [(i, " ".join(rng.choice(few) for _ in range(rng.choice([10, 11, 14, 30])))) for i in range(12)]
    docs = []
    for i in range(60):
        text = [rng.choice(few) for _ in range(rng.randint(0, 40))]
        if i % 2:
            text += rng.choice(items)[1].upper().split()[rng.randint(0, 3):]
        docs.append((i, "; ".join(text)))
    check(spark, make_docs, docs, items)


def test_short_repeated_and_null_items(spark, make_docs):
    items = [(1, "one two three"), (2, "One, two three!"), (3, None), (4, ""), (None, "lonely"), (5, "a b c d e"),
             (6, "1 2 3 4 5 6 7 8 9 10 11"), (6, "one two three")]
    docs = [(1, "zero one two three four"), (2, None), (3, ""), (4, "lonely words"), (5, "a b c d e a b c d e"),
            (5, "one two"), (None, "1 2 3 4 5 6 7 8 9 10"), (6, "1 2 3 4 5 6 7 8 9 11")]
    check(spark, make_docs, docs, items)


@pytest.mark.parametrize("items", [[], [(1, None)]])
def test_nothing_to_find(spark, make_docs, items):
    check(spark, make_docs, [(1, "some words")], items)
    assert find_overlaps(make_docs([]), spark.createDataFrame(items, "item_id bigint, text string")).count() == 0


def test_shuffled_benchmark_gives_the_same(spark, make_docs, monkeypatch):
    monkeypatch.setattr("newslex.llm.benchmark_overlap.BROADCAST_WORDS", 0)
    text = " ".join(f"w{i}" for i in range(25))
    check(spark, make_docs, [(i, text[i:]) for i in range(20)], [(1, text), (2, "w3 w4")])


def test_long_text(spark, make_docs):
    passage = " ".join(f"p{i}" for i in range(12))
    text = " ".join(f"w{i}" for i in range(40_000)) + " " + passage
    row = find_overlaps(make_docs([(1, text)]), spark.createDataFrame([(9, passage)], "item_id bigint, text string")
                        ).select("n_words", covered_words(F.col("spans")).alias("n_hit")).first()
    assert tuple(row) == (40_012, 12)


def test_very_long_item(spark, make_docs):
    item = " ".join(f"w{i}" for i in range(1_000_000))
    docs = [(1, "before " + " ".join(f"w{i}" for i in range(700_000, 700_030))), (2, "w1 w3")]
    found = find_overlaps(make_docs(docs), spark.createDataFrame([(9, item)], "item_id bigint, text string"))
    got = found.select("doc_id", covered_words("spans").alias("n_hit")).collect()
    assert sorted(map(tuple, got)) == [(1, 30), (2, 0)]
