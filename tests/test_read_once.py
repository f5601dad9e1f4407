"""Jobs that use their tokens or titles several times write them once, and don't read the feed again for each use."""

from newslex.plans import headlines


def reads_feed(df, capsys) -> bool:
    df.explain()
    return "news6_lines" in capsys.readouterr().out


def test_title_tfidf_cuts_titles_once(spark, sf0001, capsys):
    assert reads_feed(headlines.title_tokens(spark, sf0001), capsys)
    assert not reads_feed(headlines.title_tfidf(spark, sf0001), capsys)


def test_trending_terms_cut_titles_once(spark, sf0001, capsys):
    assert not reads_feed(headlines.trending_terms(spark, sf0001), capsys)
