"""Per-text segmentation rules, checked without Spark."""

from hypothesis import given, strategies as st

from newslex.functions import segment

WORDS = ["白酒", "板块", "净利", "净利润", "利润", "同比", "增长", "下降", "业绩", "研究", "研究生",
         "生命", "北京", "北京市", "市场"]
TABLE, LONGEST = segment.prefix_table(WORDS)


def test_nested_words_take_the_longest():
    assert segment.max_match("净利润的增长", TABLE, LONGEST) == ["净利润", "的", "增长"]


def test_crossing_words():
    assert segment.max_match("北京市场", TABLE, LONGEST) == ["北京市", "场"]


def test_known_maximum_matching_error():
    assert segment.max_match("研究生命", TABLE, LONGEST) == ["研究生", "命"]


def test_overlapping_matches_and_uncovered_characters():
    found = sorted(segment.all_matches("净利润的增长", TABLE, LONGEST))
    assert found == [(0, "净利"), (0, "净利润"), (1, "利润"), (3, "的"), (4, "增长")]
    assert sorted(t for _, t in segment.all_matches("北京市场", TABLE, LONGEST)) == [
        "北京", "北京市", "市场"]


def test_amounts_and_mixed_words_stay_whole():
    pattern = segment.scanner(segment.amount_pattern(["a股", "b股"], ["年", "元", "万元", "亿元"]))
    tokens = [t for _, t in segment.overlapping_tokens("a股2024年净利3.5亿元", pattern, TABLE, LONGEST)]
    assert tokens == ["a股", "2024年", "净利", "3.5亿元"]
    tokens = [t for _, t in segment.overlapping_tokens("etf增长2.5%, été", pattern, TABLE, LONGEST)]
    assert tokens == ["etf", "增长", "2.5", "été"]


def test_runs_other_than_han_are_single_tokens():
    assert segment.split_runs(["etf", "增长", "2.5"], TABLE, LONGEST) == ["etf", "增长", "2.5"]


han = st.text(alphabet="白酒板块净利润同比增长下降业绩研究生命北京市场的", min_size=0, max_size=40)


@given(han)
def test_best_tokens_concatenate_back(run):
    assert "".join(segment.max_match(run, TABLE, LONGEST)) == run


@given(han)
def test_multi_character_best_tokens_are_overlap_tokens(run):
    best = [t for t in segment.max_match(run, TABLE, LONGEST) if len(t) > 1]
    every = {t for _, t in segment.all_matches(run, TABLE, LONGEST)}
    assert set(best) <= every


@given(han)
def test_every_position_is_covered_in_overlap_mode(run):
    covered = set()
    for start, term in segment.all_matches(run, TABLE, LONGEST):
        covered.update(range(start, start + len(term)))
    assert covered == set(range(len(run)))
