"""Jobs with different word lists in one session must never share segmentation tables."""

from newslex.operators.tokens import segment_best, segment_overlap


def test_alternating_word_lists(spark):
    texts = spark.createDataFrame([(i, "研究生命") for i in range(64)], "id int, t string")
    first = spark.createDataFrame([("研究生",)], "term string")
    second = spark.createDataFrame([("研究",), ("生命",)], "term string")
    for _ in range(3):
        a = {tuple(r.term for r in segment_best(texts.where(f"id = {i}"), "t", ("id",), first)
                   .orderBy("pos").collect()) for i in (0, 1)}
        b = {r.term for r in segment_best(texts, "t", (), second).collect()}
        assert a == {("研究生", "命")}
        assert b == {"研究", "生命"}
        c = sorted({(r.start, r.term) for r in segment_overlap(texts, "t", (), words=first).collect()})
        assert c == [(0, "研究生"), (3, "命")]


def test_large_word_lists_fall_back_to_joins(spark, monkeypatch):
    from newslex.operators import tokens as tk
    # Made-up titles mixing words, unknown characters and Latin runs.
    texts = spark.createDataFrame([(1, "净利润的增长ETF北京市场"), (2, "研究生命 v1.2.3 白酒"), (3, None), (4, "")],
                                  "id int, t string")
    words = spark.createDataFrame([(w,) for w in ["净利", "净利润", "利润", "增长", "北京", "北京市", "市场",
                                                  "研究", "研究生", "生命", "白酒"]], "term string")
    broadcast = sorted(map(tuple, tk.segment_best(texts, "t", ("id",), words).collect()))
    monkeypatch.setattr(tk, "MAX_BROADCAST_WORDS", 3)
    joined = sorted(map(tuple, tk.segment_best(texts, "t", ("id",), words).collect()))
    assert joined == broadcast
    assert (1, 1, "净利润") in joined and (2, 4, "1.2") not in joined


def test_overlaps_and_arrays_of_large_lists_equal_broadcast_ones(spark, monkeypatch):
    from newslex.operators import tokens as tk
    # Made-up lines with overlapping words, amounts and a mixed word.
    texts = spark.createDataFrame([(1, "净利润增长3.5%亿元 T恤市场"), (2, "研究生命研究生命 3亿元"), (3, None), (4, "")],
                                  "id int, t string")
    words = spark.createDataFrame([(w,) for w in ["净利", "净利润", "利润", "增长", "研究", "研究生", "生命"]], "term string")
    lists = [spark.createDataFrame([(w,)], "term string") for w in ("t恤", "亿元", "增长")]

    def results():
        yield sorted(map(tuple, tk.segment_overlap(texts, "t", ("id",), words, *lists[:2]).collect()))
        yield sorted(map(tuple, tk.token_arrays(texts, "t", ("id",), words, drop=lists[2]).collect()))

    broadcast = list(results())
    monkeypatch.setattr(tk, "MAX_BROADCAST_WORDS", 5)
    assert list(results()) == broadcast
    assert (1, 0, "净利") in broadcast[0] and broadcast[1][2:] == [(3, []), (4, [])]


def test_rewritten_word_list_is_read_again(spark, tmp_path):
    texts = spark.createDataFrame([("研究生命",)], "t string")
    for word, cut in (("研究生", ["研究生", "命"]), ("生命", ["研", "究", "生命"])):
        spark.createDataFrame([(word,)], "term string").write.mode("overwrite").parquet(f"{tmp_path}/words")
        words = spark.read.parquet(f"{tmp_path}/words")
        assert [r.term for r in segment_best(texts, "t", (), words).orderBy("pos").collect()] == cut
