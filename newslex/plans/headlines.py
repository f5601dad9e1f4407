"""Jobs over the six-field headline feed: parsing, tokens and ranked word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslex.functions.text import escape_regex, valid_date, valid_event_time
from newslex.operators.tokens import collect_terms, segment_best, token_arrays, two_way_cuts

from newslex.operators.counts import (by_frequency, drop_terms, freq_first,
                                      more_than, term_counts)
from newslex.plans import common, sql_parts
from newslex.sources.lexicon import role_terms
from newslex.sources.news import NEWS_COLUMNS
from newslex.session import ensure_checkpoint_dir, work_dir
from newslex.sources.store import TableStore


def news6_parse(spark: SparkSession, data_dir: str, mode: str = "drop") -> DataFrame:
    """Six-field headline lines as typed rows with their file name; short lines skipped."""
    return common.news6(spark, data_dir, mode).select(*NEWS_COLUMNS)


def news5_parse(spark: SparkSession, data_dir: str, mode: str = "drop") -> DataFrame:
    """Five-field index-feed lines as typed rows, positionally; short lines skipped."""
    return common.news5(spark, data_dir, mode).select(*NEWS_COLUMNS)


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every headline title cut into dictionary words: path, offset, pos, term."""
    return common.title_tokens(spark, data_dir)


def title_term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, freq) over all titles after stop removal, before any threshold."""
    return term_counts(common.content_tokens(spark, data_dir, keep=()))


def title_word_count(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Headline words, stop words removed, occurring more than ``k`` times, most frequent first."""
    return by_frequency(freq_first(more_than(title_term_totals(spark, data_dir), k)))


def stock_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content words per stock code: code, term, freq."""
    tokens = common.content_tokens(spark, data_dir, keep=("code",))
    return term_counts(tokens, keys=("code",)).select("code", "term", "freq")


def daily_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content words per date field (verbatim): date, term, freq."""
    tokens = common.content_tokens(spark, data_dir, keep=("date",))
    return term_counts(tokens, keys=("date",)).select("date", "term", "freq")


def stop_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many title tokens each stop word removes (0 when it never occurs)."""
    stops = common.stop_terms(spark, data_dir)
    tokens = common.title_tokens(spark, data_dir, keep=())
    hits = tokens.join(stops, "term", "left_semi").groupBy("term").agg(
        F.count(F.lit(1)).alias("hits"))
    out = stops.join(hits, "term", "left").select("term", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"))
    return out.orderBy(F.col("hits").desc(), F.col("term"))


def lexicon_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline words whose counts change once the user words are added: term, freq_before, freq_after."""
    news = common.news6(spark, data_dir)
    tree_words = role_terms(common.tree_lexicon(spark, data_dir), "word")
    before = term_counts(segment_best(news, "title", (), tree_words)).withColumnRenamed("freq", "before")
    after = term_counts(segment_best(news, "title", (), common.words(spark, data_dir))).withColumnRenamed("freq", "after")
    both = before.join(after, "term", "full").select(
        "term", F.coalesce("before", F.lit(0)).cast("bigint").alias("freq_before"),
        F.coalesce("after", F.lit(0)).cast("bigint").alias("freq_after"))
    change = F.abs(F.col("freq_after") - F.col("freq_before"))
    return both.where(change > 0).orderBy(change.desc(), "term")


def segmentation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline passages that are cut differently from the left and from the right, most frequent first."""
    cuts = two_way_cuts(F.lower("title"), spark, common.words(spark, data_dir))
    found = common.news6(spark, data_dir).select(F.explode(cuts).alias("c")).select("c.*")
    return (found.groupBy("piece", "forward", "backward").agg(F.count(F.lit(1)).alias("freq"))
            .orderBy(F.col("freq").desc(), "piece"))


TITLE_WORD_COUNT_SQL = f"""{sql_parts.CONTENT_TOKENS}
SELECT CAST(count(*) AS BIGINT) AS freq, term FROM content
GROUP BY term HAVING count(*) > 2
ORDER BY freq DESC, term"""


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per content word: distinct URLs and rows whose title yields it, and total occurrences."""
    rows = common.content_arrays(spark, data_dir, keep=("url",))
    per_row = rows.select("url", F.explode(F.transform(
        F.array_distinct("tokens"),
        lambda t: F.struct(t.alias("term"),
                           F.size(F.filter("tokens", lambda x: x == t)).alias("n")))).alias("x"))
    return per_row.groupBy(F.col("x.term").alias("term")).agg(
        F.count_distinct("url").alias("urls"), F.count(F.lit(1)).alias("lines"),
        F.sum("x.n").cast("bigint").alias("freq"))


def title_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """tf-idf of content words per URL; a URL's text is its set of distinct titles."""
    news = common.news6(spark, data_dir)
    ensure_checkpoint_dir(spark)
    # Written once, as urls, terms and documents of a term are counted from it.
    docs = token_arrays(news.select("url", "title").distinct(), "title", ("url",), common.words(spark, data_dir),
                        drop=common.stop_terms(spark, data_dir)).checkpoint()
    n_docs = docs.agg(F.count_distinct("url").alias("n_docs"))
    tf = docs.select("url", F.explode("tokens").alias("term")).groupBy("url", "term").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return (tf.join(df, "term").join(F.broadcast(n_docs))  # one row
            .select("url", "term", "tf", "df",
                    (F.col("tf") * F.log(F.col("n_docs") / F.col("df"))).alias("tfidf")))


def _top_k(counts: DataFrame, key: str, k: int) -> DataFrame:
    order = Window.partitionBy(key).orderBy(F.col("freq").desc(), F.col("term").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(key, F.col("rank").cast("int"), "term", "freq")


def top_terms_per_stock(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent content words of every stock code."""
    return _top_k(stock_term_counts(spark, data_dir), "code", k)


def top_terms_per_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent content words of every date field."""
    return _top_k(daily_term_counts(spark, data_dir), "date", k)


def trending_terms(spark: SparkSession, data_dir: str, min_freq: int = 5,
                   min_ratio: float = 3.0) -> DataFrame:
    """Content words whose daily count jumps against the previous calendar day."""
    ensure_checkpoint_dir(spark)
    # Written once, as each day is compared with the one before.
    daily = (daily_term_counts(spark, data_dir)
             .select(valid_date(F.col("date")).alias("day"), "term", "freq")
             .where(F.col("day").isNotNull()).checkpoint())
    prev = daily.select(F.date_add("day", 1).alias("day"), "term", F.col("freq").alias("prev"))
    joined = daily.join(prev, ["day", "term"], "left").select(
        F.col("day").alias("date"), "term", "freq",
        F.coalesce("prev", F.lit(0)).cast("bigint").alias("prev"))
    ratio = (F.col("freq") + 1) / (F.col("prev") + 1)
    return (joined.withColumn("ratio", ratio.cast("double"))
            .where((F.col("freq") >= min_freq) & (F.col("ratio") >= min_ratio)))


def term_pair_cooccurrence(spark: SparkSession, data_dir: str, m: int = 3) -> DataFrame:
    """Pairs of distinct content words sharing a title, counted once per row, kept if >= ``m``."""
    return pair_counts(common.content_arrays(spark, data_dir, keep=()), m)


def pair_counts(arrays: DataFrame, m: int) -> DataFrame:
    """Pairs of distinct terms that share a row, with the number of rows, if at least ``m``."""
    # Two explodes keep the sorted terms out of nested lambdas, where they would be sorted again for each term.
    terms = arrays.select(F.array_sort(F.array_distinct("tokens")).alias("terms"))
    first = terms.select("terms", F.posexplode("terms").alias("at", "term_a"))
    pairs = first.select("term_a", F.explode(F.slice("terms", F.col("at") + 2, F.size("terms"))).alias("term_b"))
    counted = pairs.groupBy("term_a", "term_b").agg(F.count(F.lit(1)).alias("lines"))
    return counted.where(F.col("lines") >= m)


def title_bigram_counts(spark: SparkSession, data_dir: str, m: int = 3) -> DataFrame:
    """Adjacent token pairs of titles, neither a stop word, occurring at least ``m`` times."""
    tokens = common.title_arrays(spark, data_dir, keep=())
    first = tokens.select("tokens", F.posexplode("tokens").alias("at", "first"))
    pairs = first.select("first", F.get("tokens", F.col("at") + 1).alias("second")).where(F.col("second").isNotNull())
    stops = common.stop_terms(spark, data_dir)
    kept = drop_terms(drop_terms(pairs, stops, "first"), stops, "second")
    counted = kept.groupBy("first", "second").agg(F.count(F.lit(1)).alias("freq"))
    return counted.where(F.col("freq") >= m)


def term_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each content word first appeared (valid event times only), and where."""
    rows = common.content_arrays(spark, data_dir, keep=("date", "time", "url"))
    timed = rows.withColumn("event", valid_event_time(F.col("date"), F.col("time")))
    timed = timed.where(F.col("event").isNotNull())
    per_row = timed.select("event", "url", F.explode(F.array_distinct("tokens")).alias("term"))
    first = F.min(F.struct("event", "url"))
    out = per_row.groupBy("term").agg(first.alias("first"), F.count(F.lit(1)).alias("lines"))
    return out.select("term", F.col("first.event").alias("first_seen"),
                      F.col("first.url").alias("first_url"), "lines")


def new_word_candidates(spark: SparkSession, data_dir: str, m: int = 20) -> DataFrame:
    """Frequent 2-4 character Han sequences of titles missing from the dictionary."""
    news = common.news6(spark, data_dir)
    runs = news.select(F.explode(F.regexp_extract_all(F.lower("title"), F.lit(r"\p{IsHan}+"), 0))
                       .alias("run"))
    length = F.char_length("run")
    grams = F.flatten(F.transform(F.array(F.lit(2), F.lit(3), F.lit(4)), lambda n: F.when(
        length >= n, F.transform(F.sequence(F.lit(1), length - n + 1),
                                 lambda i: F.substring(F.col("run"), i, n)))
        .otherwise(F.array().cast("array<string>"))))
    ngrams = runs.select(F.explode(grams).alias("ngram"))
    stop_chars = [t for t in collect_terms(common.stop_terms(spark, data_dir)) if len(t) == 1]
    if stop_chars:
        ngrams = ngrams.where(~F.col("ngram").rlike(
            "[" + "".join(escape_regex(c) for c in stop_chars) + "]"))
    counted = ngrams.groupBy("ngram").agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= m)
    known = common.words(spark, data_dir).select(F.col("term").alias("ngram"))
    out = counted.join(known, "ngram", "left_anti")
    return out.select("ngram", F.char_length("ngram").cast("int").alias("n"), "freq").orderBy(
        F.col("freq").desc(), F.col("ngram"))


def approx_distinct_terms_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct content words per date field (1% standard error)."""
    tokens = common.content_tokens(spark, data_dir, keep=("date",))
    return tokens.groupBy("date").agg(
        F.approx_count_distinct("term", rsd).cast("double").alias("approx_terms"))


TITLE_TOKENS_SQL = f"""{sql_parts.TITLE_TOKENS}
SELECT x.path, x."offset", CAST(row_number() OVER (PARTITION BY t.tk ORDER BY t.ri, t.p) AS INTEGER) AS pos,
       t.term
FROM tokens AS t JOIN texts AS x USING (tk)"""

STOCK_TERM_COUNTS_SQL = f"""{sql_parts.CONTENT_TOKENS}
SELECT code, term, count(*) AS freq FROM content GROUP BY code, term"""

DAILY_TERM_COUNTS_SQL = f"""{sql_parts.CONTENT_TOKENS}
SELECT date, term, count(*) AS freq FROM content GROUP BY date, term"""

TERM_DOCUMENT_FREQUENCY_SQL = f"""{sql_parts.CONTENT_TOKENS}
SELECT term, count(DISTINCT url) AS urls, count(DISTINCT tk) AS lines, count(*) AS freq
FROM content GROUP BY term"""

TOP_TERMS_PER_STOCK_SQL = f"""{sql_parts.CONTENT_TOKENS},
c AS (SELECT code, term, count(*) AS freq FROM content GROUP BY code, term)
SELECT code, CAST(rank AS INTEGER) AS rank, term, freq FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY freq DESC, term) AS rank FROM c)
WHERE rank <= 5"""

TOP_TERMS_PER_DAY_SQL = f"""{sql_parts.CONTENT_TOKENS},
c AS (SELECT date, term, count(*) AS freq FROM content GROUP BY date, term)
SELECT date, CAST(rank AS INTEGER) AS rank, term, freq FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY freq DESC, term) AS rank FROM c)
WHERE rank <= 10"""

TRENDING_TERMS_SQL = f"""{sql_parts.CONTENT_TOKENS},
c AS (SELECT try_strptime(date, '%Y-%m-%d')::DATE AS day, term, count(*) AS freq FROM content
      WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') GROUP BY date, term)
SELECT a.day AS date, a.term, a.freq, coalesce(b.freq, 0) AS prev,
       (a.freq + 1) / (coalesce(b.freq, 0) + 1) AS ratio
FROM c AS a LEFT JOIN c AS b ON b.term = a.term AND b.day = a.day - INTERVAL 1 DAY
WHERE a.day IS NOT NULL AND a.freq >= 5 AND (a.freq + 1) / (coalesce(b.freq, 0) + 1) >= 3"""

TERM_PAIR_COOCCURRENCE_SQL = f"""{sql_parts.CONTENT_TOKENS},
d AS (SELECT DISTINCT tk, term FROM content)
SELECT a.term AS term_a, b.term AS term_b, count(*) AS lines
FROM d AS a JOIN d AS b ON a.tk = b.tk AND a.term < b.term
GROUP BY a.term, b.term HAVING count(*) >= 3"""

TITLE_BIGRAM_COUNTS_SQL = f"""{sql_parts.TITLE_TOKENS},
o AS (SELECT tk, term, row_number() OVER (PARTITION BY tk ORDER BY ri, p) AS pos FROM tokens)
SELECT a.term AS first, b.term AS second, count(*) AS freq
FROM o AS a JOIN o AS b ON a.tk = b.tk AND b.pos = a.pos + 1
WHERE a.term NOT IN (SELECT term FROM stops) AND b.term NOT IN (SELECT term FROM stops)
GROUP BY a.term, b.term HAVING count(*) >= 3"""

TERM_FIRST_SEEN_SQL = f"""{sql_parts.CONTENT_TOKENS},
v AS (SELECT tk, term, url, CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            AND regexp_full_match(time, '[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?')
       THEN try_strptime(date || ' ' || CASE WHEN length(time) = 5 THEN time || ':00' ELSE time END,
                         '%Y-%m-%d %H:%M:%S') END AS ev FROM content)
SELECT term, min(ev) AS first_seen, arg_min(url, (ev, url)) AS first_url, count(DISTINCT tk) AS lines
FROM v WHERE ev IS NOT NULL GROUP BY term"""

STOP_WORD_HITS_SQL = f"""{sql_parts.TITLE_TOKENS}
SELECT s.term, count(t.term) AS hits FROM stops AS s LEFT JOIN tokens AS t ON t.term = s.term
GROUP BY s.term ORDER BY hits DESC, s.term"""

NEW_WORD_CANDIDATES_SQL = f"""WITH {sql_parts.NEWS6},
{sql_parts.LEXICONS},
runs AS (SELECT unnest(regexp_extract_all(lower(title), '\\p{{Han}}+')) AS run FROM news6),
g AS (SELECT substring(run, i, n) AS ngram, n
      FROM (SELECT run, n, unnest(generate_series(1, length(run) - n + 1)) AS i
            FROM runs, (VALUES (2), (3), (4)) AS s(n) WHERE length(run) >= n)),
sc AS (SELECT term FROM stops WHERE length(term) = 1)
SELECT ngram, CAST(n AS INTEGER) AS n, count(*) AS freq FROM g
WHERE ngram NOT IN (SELECT term FROM words)
  AND NOT EXISTS (SELECT 1 FROM sc WHERE contains(g.ngram, sc.term))
GROUP BY ngram, n HAVING count(*) >= 20"""


def counts_checkpoint_resume(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                             k: int = 2) -> DataFrame:
    """The ranked title word count in two stages with a stored, typed counts table.

    Stage one (skipped when ``store_dir`` already holds committed counts)
    writes ``(term, freq)`` before any threshold; stage two reads only that
    table, applies ``freq > k`` and ranks.
    """
    store = TableStore(spark, store_dir or work_dir(spark, "title-counts"))
    if store.current() is None:
        store.commit({"counts": title_term_totals(spark, data_dir)})
    return by_frequency(freq_first(more_than(store.read("counts"), k)))


def approx_heavy_terms(spark: SparkSession, data_dir: str, phi: float = 0.001,
                       eps: float = 0.0002) -> DataFrame:
    """Heavy-hitter content words (share >= ``phi``) from bounded Misra-Gries summaries.

    Each partition folds its tokens, one Arrow batch at a time, into a summary
    of at most ``ceil(1/eps)`` counters; summaries are merged by summing.
    Estimates undercount by at most ``eps * N``, so reporting estimates
    ``>= (phi - eps) * N`` keeps every true heavy hitter and nothing below
    ``(phi - eps) * N``.
    """
    import math

    from newslex.operators.sketches import misra_gries

    tokens = common.content_tokens(spark, data_dir, keep=())
    capacity = math.ceil(1.0 / eps)
    ensure_checkpoint_dir(spark)
    summary = misra_gries(tokens, "term", capacity).checkpoint()
    merged = summary.groupBy("term").agg(F.sum("count").cast("bigint").alias("est_freq"))
    total = summary.where(F.col("term").isNull()).agg(F.sum("total")).first()[0] or 0
    return merged.where(F.col("term").isNotNull() & (F.col("est_freq") >= (phi - eps) * total))
