"""What word lists do to headline counts, and names in articles. All texts are made up for the test."""

from newslex.plans import headlines
from test_golden import write_tables

TITLES = ["研究生命研究", "北京市场", "白酒 北京"]
LISTS = {"dic/main.dic": ["研究", "生命", "北京", "市场"], "conf/ext_words.dic": ["研究生", "北京市"],
         "conf/stopwords.dic": ["的"]}


def feed(titles):
    return [("/f/a.txt", i, f"sz{i} *ST甲{'乙' * i} 2024-01-02 09:30 {t} http://n.example/{i}") for i, t in enumerate(titles)]


def test_counts_before_and_after_user_words(spark, tmp_path):
    folder = write_tables(spark, tmp_path, feed(["研究生命研究", "北京市场"]), dict_files=LISTS)
    got = {r.term: (r.freq_before, r.freq_after) for r in headlines.lexicon_change_impact(spark, folder).collect()}
    assert got == {"研究": (2, 1), "研究生": (0, 1), "生命": (1, 0), "命": (0, 1), "北京": (1, 0), "北京市": (0, 1),
                   "市场": (1, 0), "场": (0, 1)}


def test_conflicting_cuts(spark, tmp_path):
    folder = write_tables(spark, tmp_path, feed(["研究生命研究", "白研究生命", "北京"]), dict_files=LISTS)
    got = [tuple(r) for r in headlines.segmentation_conflicts(spark, folder).collect()]
    assert got == [("研究生命", ["研究生", "命"], ["研究", "生命"], 2)]
