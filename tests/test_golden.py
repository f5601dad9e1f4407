"""Small hand-written inputs with exact expected outputs.

All rows below are made up for the tests: invented stock codes, titles and
URLs under the reserved example.* domains.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from newslex.operators import index as ix
from newslex.plans import feeds, headlines, indexes, lexicons

MOD = dt.datetime(2024, 1, 2, 12, 0, 0)


def write_tables(spark, folder, news6=(), news5=(), dict_files=None):
    schema = "path string, offset bigint, line string, modified timestamp"
    spark.createDataFrame([(p, i, line, MOD) for p, i, line in news6], schema) \
        .write.parquet(f"{folder}/news6_lines.parquet")
    spark.createDataFrame([(p, i, line, MOD) for p, i, line in news5], schema) \
        .write.parquet(f"{folder}/news5_lines.parquet")
    rows = []
    for path, lines in (dict_files or {}).items():
        rows += [(path, n + 1, line) for n, line in enumerate(lines)]
    spark.createDataFrame(rows, "path string, lineno int, line string") \
        .write.parquet(f"{folder}/dict_lines.parquet")
    return str(folder)


WORDS = "白酒 板块 净利 净利润 利润 同比 增长 下降 业绩 研究 研究生 生命 北京 北京市 市场".split()
STOPS = "的 在 了 the of and to in".split()
DICTS = {"conf/ext_words.dic": WORDS, "conf/stopwords.dic": STOPS}

NEWS6 = [
    ("/feed/a.txt", 0, "sz900001 甲酒业 2024-01-02 09:30 白酒板块的净利润同比增长 http://n.example/1"),
    ("/feed/a.txt", 90, "sz900001 甲酒业 2024-01-03 10:00 白酒业绩增长，白酒板块增长 http://n.example/2"),
    ("/feed/a.txt", 180, "sh900002 乙科技 2024-01-03 11:15 净利润同比下降 http://n.example/3"),
    ("/feed/a.txt", 260, "sh900002 乙科技 2024-01-04 14:00 ETF在增长 http://n.example/4"),
]


@pytest.fixture(scope="module")
def news_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("news"), NEWS6, dict_files=DICTS)


@pytest.mark.parametrize("k, expected", [
    (0, [(4, "增长"), (3, "白酒"), (2, "净利润"), (2, "同比"), (2, "板块"), (1, "etf"), (1, "下降"),
         (1, "业绩")]),
    (1, [(4, "增长"), (3, "白酒"), (2, "净利润"), (2, "同比"), (2, "板块")]),
    (2, [(4, "增长"), (3, "白酒")]),
    (4, []),
])
def test_title_word_count(spark, news_dir, k, expected):
    got = [tuple(r) for r in headlines.title_word_count(spark, news_dir, k=k).collect()]
    assert got == expected


def test_empty_feed_keeps_schema(spark, tmp_path):
    folder = write_tables(spark, tmp_path, dict_files=DICTS)
    df = headlines.title_word_count(spark, folder)
    assert df.collect() == []
    assert df.columns == ["freq", "term"]


A = [("/in/a.txt", 0, "sz900001 2024-01-02 09:30 业绩增长 http://n.example/1"),
     ("/in/a.txt", 60, "sz900001 2024-01-03 09:30 业绩增长 http://n.example/2"),
     ("/in/a.txt", 120, "sz900001 2024-01-03 09:30 业绩增长 http://n.example/2")]
B = [("/in/b.txt", 0, "sh900002 2024-01-03 11:15 业绩增长 http://n.example/3"),
     ("/in/b.txt", 60, "sh900002 2024-01-04 14:00 业绩下降 http://n.example/4")]


@pytest.fixture(scope="module")
def index_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("index"), news5=A + B, dict_files=DICTS)


def _text(df):
    return [r.value for r in ix.index_lines(ix.flatten(df)).collect()]


def test_phrase_index_url_grain(spark, index_dir):
    assert _text(indexes.title_index(spark, index_dir)) == [
        "业绩下降\tb.txt@http://n.example/4@1",
        "业绩增长\ta.txt@http://n.example/1@1;a.txt@http://n.example/2@2;b.txt@http://n.example/3@1"]


def test_phrase_index_file_grain(spark, index_dir):
    assert _text(indexes.title_index_file_grain(spark, index_dir)) == [
        "业绩下降\tb.txt@http://n.example/4@1",
        "业绩增长\ta.txt@http://n.example/2@3;b.txt@http://n.example/3@1"]


def test_word_index(spark, index_dir):
    assert _text(indexes.word_index(spark, index_dir)) == [
        "下降\tb.txt@http://n.example/4@1",
        "业绩\ta.txt@http://n.example/1@1;a.txt@http://n.example/2@2;b.txt@http://n.example/3@1;"
        "b.txt@http://n.example/4@1",
        "增长\ta.txt@http://n.example/1@1;a.txt@http://n.example/2@2;b.txt@http://n.example/3@1"]


def test_index_text_round_trip(spark):
    flat = spark.createDataFrame(
        [("业绩", "a.txt", "http://u@n.example/x;y", 3), ("业绩", "b.txt", "http://n.example/2", 1),
         ("增长", "新闻 a+b.txt", "", 7)], "term string, file string, url string, tf bigint")
    lines = ix.index_lines(flat).select(F.lit("p").alias("path"),
                                        F.monotonically_increasing_id().alias("offset"),
                                        F.col("value").alias("line"))
    rows, rejected = ix.parse_index_lines(lines)
    assert rejected.count() == 0
    back = sorted(tuple(r) for r in rows.select("term", "file", "url", "tf").collect())
    assert back == sorted(tuple(r) for r in flat.collect())


def test_bad_index_lines_are_rejected_whole(spark):
    # Made-up broken export lines.
    lines = spark.createDataFrame([
        ("p", 0, "词\ta.txt@http://n.example/1@2;b.txt@http://n.example/2@x"),
        ("p", 1, "词 a.txt@http://n.example/1@2"),
        ("p", 2, "词\t"),
        ("p", 3, "词\ta.txt@http://n.example/1@2;\r"),
        ("p", 4, "词\ta.txt@http://n.example/1@99999999999999999999"),
    ], "path string, offset bigint, line string")
    rows, rejected = ix.parse_index_lines(lines)
    assert sorted(r.offset for r in rejected.collect()) == [0, 1, 2, 4]
    assert [(r.idx, r.file, r.url, r.tf) for r in rows.collect()] == [
        (1, "a.txt", "http://n.example/1", 2)]


def test_field_splitting_edge_cases(spark, tmp_path):
    # Made-up lines exercising separators, short lines and shifted fields.
    lines = [
        ("/f/新闻 a+b.txt", 0, "  sz1\t甲　2024-01-02  09:30 白酒 增长 http://n.example/1"),
        ("/f/新闻 a+b.txt", 10, ""),
        ("/f/新闻 a+b.txt", 20, "   "),
        ("/f/新闻 a+b.txt", 30, "c n d t 业绩 增长 http://n.example/5"),
        ("/f/新闻 a+b.txt", 40, "sz1 2024-01-02 09:30 业绩 http://n.example/6"),
    ]
    folder = write_tables(spark, tmp_path, news6=lines, news5=lines, dict_files=DICTS)
    parsed = {r.offset: r for r in headlines.news6_parse(spark, folder).collect()}
    assert sorted(parsed) == [0, 30]
    assert parsed[0].title == "白酒 增长" and parsed[0].file == "新闻 a+b.txt"
    assert (parsed[30].title, parsed[30].url) == ("业绩", "增长")
    bad = {(r.source_table, r.offset): r.reason for r in feeds.news_line_quarantine(spark, folder).collect()}
    assert bad == {("news6_lines", 10): "blank", ("news6_lines", 20): "blank",
                   ("news6_lines", 40): "short", ("news5_lines", 10): "blank",
                   ("news5_lines", 20): "blank"}
    with pytest.raises(Exception):
        headlines.news6_parse(spark, folder, mode="fail").collect()


def test_dirty_word_lists(spark, tmp_path):
    # Made-up word-list files with a BOM, CRLF endings, padding, comments and a trailer.
    dicts = {"dic/a.dic": ["\ufeff白酒\r", "  白酒　", "", "#note", "-2", "白酒"],
             "conf/stopwords.dic": ["#", "-", "A", "a"]}
    folder = write_tables(spark, tmp_path, dict_files=dicts)
    tree = [tuple(r) for r in lexicons.lexicon_tree_load(spark, folder).collect()]
    assert tree == [("白酒", "word", "dic/a.dic")]
    stops = sorted(r.term for r in lexicons.lexicon_load(spark, folder).collect())
    assert stops == ["#", "-", "a"]
    reasons = sorted((r.lineno, r.reason) for r in lexicons.lexicon_quarantine(spark, folder).collect()
                     if r.path == "dic/a.dic")
    assert reasons == [(2, "duplicate"), (3, "blank"), (4, "comment"), (5, "trailer"), (6, "duplicate")]


def test_text_sinks_keep_order(spark, news_dir, tmp_path):
    from newslex.sources import sinks
    counts = headlines.title_word_count(spark, news_dir, k=0)
    sinks.write_ranked(counts, str(tmp_path / "ranked"), single_file=True)
    parts = sorted((tmp_path / "ranked").glob("part-*"))
    assert len(parts) == 1
    assert parts[0].read_text(encoding="utf-8").splitlines() == [
        "4\t增长", "3\t白酒", "2\t净利润", "2\t同比", "2\t板块", "1\tetf", "1\t下降", "1\t业绩"]
    sinks.write_counts(counts, str(tmp_path / "counts"))
    text = "".join(p.read_text(encoding="utf-8") for p in sorted((tmp_path / "counts").glob("part-*")))
    assert text.splitlines()[0] == "etf\t1"
