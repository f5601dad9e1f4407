"""Overlapping words of articles, their noise lists and word lengths. All text and words are made up for the test."""

import pytest
from newslex.sources import lexicon as lex
from newslex.sources import sinks


@pytest.fixture
def folder(spark, tmp_path):
    lists = {"dic/a.dic": ["白酒", "酒业", "白酒业", "涨"], "dic/x-noise-char.dic": ["的"], "dic/x-noise-word.dic": ["涨"],
             "dic/x-unit.dic": ["元", "万元"], "dic/x-mixed.dic": ["a股"], "conf/stopwords.dic": ["了"],
             "skip/run_01.txt": ["白酒业"], "skip/run_02.txt": [], "conf/ext_words.dic": []}
    spark.createDataFrame([(p, i, w) for p, words in lists.items() for i, w in enumerate(words, 1)],
                          "path string, lineno int, line string").write.parquet(f"{tmp_path}/dict_lines.parquet")
    lines = ["白酒业的A股涨了", "3.5万元 涨 白酒业", "12元", ""]
    spark.createDataFrame([("/a/1", i, line, None) for i, line in enumerate(lines)],
                          "path string, offset bigint, line string, modified timestamp").write.parquet(f"{tmp_path}/article_lines.parquet")
    return str(tmp_path)


def test_word_length_limit_keeps_special_lists(spark, folder):
    words = lex.load_lexicon_tree(spark.read.parquet(f"{folder}/dict_lines.parquet"))
    kept = {r.term for r in lex.limit_word_length(words, 1).collect()}
    assert kept == {"涨", "的", "元", "万元", "a股"} and lex.limit_word_length(words, 0).count() == words.count()


def test_single_files_are_in_order_and_counts_come_back(spark, tmp_path):
    counts = spark.range(3000).selectExpr("concat('t', id) term", "id % 7 freq").repartition(6)
    sinks.write_ranked(counts, f"{tmp_path}/ranked", single_file=True)
    (file,) = (tmp_path / "ranked").glob("part-*")
    want = sorted(((-r.freq, r.term) for r in counts.collect()))
    assert file.read_text().splitlines() == [f"{-minus}\t{term}" for minus, term in want]
    sinks.save_counts(counts, f"{tmp_path}/stored")
    assert sinks.load_counts(spark, f"{tmp_path}/stored").count() == 3000


def test_written_and_reported_postings_are_all(spark, tmp_path):
    rows = [("t", "f", "http://a", 1), ("t", "f", "12;http://a", 2), ("t", "f\nx", "u", 1), ("a\tb", "f", "u", 1), ("t", "f@", "u", 1),
            (None, "f", "u", 1), ("t", "g", None, 1)]
    flat = spark.createDataFrame(rows, "term string, file string, url string, tf bigint")
    reported = {tuple(r) for r in sinks.write_index(flat, f"{tmp_path}/index").collect()}
    assert reported == set(rows[1:]) and [r.value for r in spark.read.text(f"{tmp_path}/index").collect()] == ["t\tf@http://a@1"]
