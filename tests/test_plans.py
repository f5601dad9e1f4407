"""Plans of the jobs that cut texts into words."""

import pytest

from newslex.plans import feeds, headlines, indexes


@pytest.mark.parametrize("job", [
    headlines.title_word_count, headlines.stock_term_counts, headlines.term_pair_cooccurrence,
    headlines.title_bigram_counts, indexes.word_index])
def test_each_text_is_cut_once(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_each_line_is_split_once(spark, sf0001):
    plan = feeds.late_news_report(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(line") == 1
