"""Inverted-index jobs over the five-field feed and an earlier index export."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslex.operators import index as ix
from newslex.operators.tokens import (broadcast_terms, collect_terms, once, phrases, token_arrays)
from newslex.session import work_dir
from newslex.sources.store import TableStore
from newslex.plans import common, sql_parts
from newslex.sources import lexicon as lex


def phrase_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace pieces of every five-field title, with file and url."""
    return phrases(common.news5(spark, data_dir), "title", ("file", "url"))


def title_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title phrases -> every (file, url) holding them with counts, in term order."""
    return ix.posting_lists(ix.postings(phrase_tokens(spark, data_dir)))


def title_index_file_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title phrases -> one posting per file with the summed count and the greatest url."""
    return ix.posting_lists(ix.file_grain(phrase_tokens(spark, data_dir)))


def word_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat word-index postings (term, file, url, tf): the stored form of the word index."""
    titles = token_arrays(common.news5(spark, data_dir), "title", ("file", "url"), common.words(spark, data_dir),
                          drop=common.stop_terms(spark, data_dir))
    # Titles are dealt out before they become many rows; those of one file and URL meet in a task.
    dealt = titles.repartition(common.grouping_tasks(spark, data_dir, "news5_lines"), "file", "url")
    return ix.postings(dealt.select("file", "url", F.explode("tokens").alias("term")))


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title words -> every (file, url) where segmentation yields them, with counts."""
    return ix.posting_lists(word_postings(spark, data_dir))


def previous_postings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Rows and rejected lines of the earlier index export."""
    return ix.parse_index_lines(common.lines(spark, data_dir, "postings_lines"))


def postings_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed posting rows decoded from the earlier index text; bad lines are set aside."""
    return previous_postings(spark, data_dir)[0]


def postings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index text lines that cannot be decoded losslessly: path, offset, line."""
    return previous_postings(spark, data_dir)[1]


def merged_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier index plus current word postings, tf summed per exact (term, file, url)."""
    return ix.merge(postings_read(spark, data_dir), word_postings(spark, data_dir),
                    tasks=common.grouping_tasks(spark, data_dir, "postings_lines", "news5_lines"))


def _stored(spark: SparkSession, index: DataFrame, store_dir: str | None) -> DataFrame:
    """The index as the new current version of a store; readers see the old one until it is complete."""
    store = TableStore(spark, store_dir or work_dir(spark, "index"))
    return store.read("index", store.commit({"index": index}))


def index_merge(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The merged index, stored as a typed table in ``store_dir``."""
    return _stored(spark, merged_postings(spark, data_dir), store_dir)


def index_upsert_files(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Earlier index with the postings of every file of the current feed replaced, stored in ``store_dir``.

    The earlier index is the store's current one, or the exported text if the
    store is new. A run that stops midway leaves the old index in place, and a
    rerun gives the same table.
    """
    store_dir = store_dir or work_dir(spark, "index")
    earlier = TableStore(spark, store_dir).read("index")
    files = common.news5(spark, data_dir).select("file")
    tasks = common.grouping_tasks(spark, data_dir, "postings_lines", "news5_lines")
    if earlier is not None:
        tasks = max(tasks, -(-earlier.count() // common.MAX_LINES))
    updated = ix.upsert_files(postings_read(spark, data_dir) if earlier is None else earlier,
                              word_postings(spark, data_dir), files, tasks)
    return _stored(spark, updated, store_dir)


def index_encode_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged postings that the text index format cannot hold, with the reason."""
    return ix.encode_problems(merged_postings(spark, data_dir))


def index_text_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The merged index as text lines, with the postings that text cannot hold stored beside it.

    Writes ``lines`` (text, in term order) and ``rejected`` (Parquet: term,
    file, url, tf) into ``out_dir``. Returns one row per term: its line, or
    null, and its numbers of written and rejected postings.
    """
    out_dir = out_dir or work_dir(spark, "index-text")
    merged_postings(spark, data_dir).withColumn("fits", ix.fits_text()).write.parquet(f"{out_dir}/postings")
    flat = spark.read.parquet(f"{out_dir}/postings")
    flat.where(~F.col("fits")).drop("fits").write.parquet(f"{out_dir}/rejected")
    posting = F.when(F.col("fits"), F.struct("file", "url", "tf"))
    lists = flat.groupBy("term").agg(F.array_sort(F.collect_list(posting)).alias("postings"),
                                     F.count_if(~F.col("fits")).alias("rejected"))
    text = F.array_join(F.transform("postings", lambda p: F.concat_ws("@", p["file"], p["url"], p["tf"])), ";")
    size = F.size("postings")
    terms = lists.orderBy("term").select(
        "term", F.when(size > 0, F.concat("term", F.lit("\t"), text)).alias("line"),
        size.cast("bigint").alias("written"), "rejected")
    terms.where(F.col("line").isNotNull()).select("line").write.text(f"{out_dir}/lines")
    return terms


def index_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per indexed word: files, urls, postings, total and largest tf; hot terms first."""
    files = Window.partitionBy("term", "url").orderBy("file")
    # A URL counts with the first of its files.
    flat = (word_postings(spark, data_dir).repartition(common.grouping_tasks(spark, data_dir, "news5_lines"), "term", "url")
            .withColumn("is_first", F.row_number().over(files) == 1))
    per_file = flat.groupBy("term", "file").agg(
        F.count_if("is_first").alias("urls"), F.count(F.lit(1)).alias("postings"), F.sum("tf").alias("tf"), F.max("tf").alias("max_tf"))
    out = per_file.groupBy("term").agg(
        F.count(F.lit(1)).alias("files"), F.sum("urls").alias("urls"), F.sum("postings").alias("postings"),
        F.sum("tf").cast("bigint").alias("total_tf"), F.max("max_tf").cast("bigint").alias("max_tf"))
    return out.orderBy(F.col("postings").desc(), F.col("term"))


def user_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned user word list (role 'word' of the flat lists)."""
    return lex.role_terms(common.conf_lexicon(spark, data_dir), "word")


def ext_word_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings of each user word in the word index; words never found get one empty row."""
    query = user_words(spark, data_dir)
    found = word_postings(spark, data_dir).join(query, "term", "inner")
    missing = query.join(found.select("term").distinct(), "term", "left_anti").select(
        "term", F.lit(None).cast("string").alias("file"), F.lit(None).cast("string").alias("url"),
        F.lit(0).cast("bigint").alias("tf"))
    return found.select(*ix.FLAT_COLUMNS).unionByName(missing)


_MATCH_TYPE = T.ArrayType(T.StructType([
    T.StructField("term", T.StringType()), T.StructField("hits", T.IntegerType())]))


def _substring_hits(bc):
    def hits(texts: pd.Series) -> pd.Series:
        from newslex.functions.matching import literal_hits
        return texts.map(lambda t: literal_hits(t, bc))
    return once(hits, _MATCH_TYPE)


def ext_word_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headlines whose lower-cased title contains a user word, with hit counts and whether
    segmentation also yields the word as a token."""
    words = collect_terms(user_words(spark, data_dir))
    news = common.news5(spark, data_dir).select("path", "offset", "url", "title")
    arrays = token_arrays(news, "title", ("path", "offset", "url", "title"),
                          common.words(spark, data_dir))
    found = arrays.select(
        "path", "offset", "url", "tokens",
        F.explode(_substring_hits(broadcast_terms(spark, words))(F.lower("title"))).alias("m"))
    return found.select(F.col("m.term").alias("term"), "path", "offset", "url",
                        F.col("m.hits").alias("hits"),
                        F.array_contains("tokens", F.col("m.term")).alias("as_token"))


_NEWS5_TOKENS = f"""WITH RECURSIVE
{sql_parts.NEWS5},
{sql_parts.LEXICONS},
texts AS (SELECT row_number() OVER () AS tk, path, "offset", file, url, title AS text FROM news5),
{sql_parts.fmm()},
flat AS (
  SELECT t.term, x.file, x.url, count(*) AS tf FROM tokens AS t JOIN texts AS x USING (tk)
  WHERE t.term NOT IN (SELECT term FROM stops) GROUP BY t.term, x.file, x.url
)"""

_PHRASES = f"""WITH {sql_parts.NEWS5},
ph AS (SELECT unnest(regexp_extract_all(title, '[^ \\t\\n\\r\\f]+')) AS term, file, url FROM news5)"""

TITLE_INDEX_SQL = f"""{_PHRASES}
SELECT term, list_sort(list({{'file': file, 'url': url, 'tf': tf}})) AS postings
FROM (SELECT term, file, url, count(*) AS tf FROM ph GROUP BY term, file, url) GROUP BY term"""

TITLE_INDEX_FILE_GRAIN_SQL = f"""{_PHRASES}
SELECT term, list_sort(list({{'file': file, 'url': url, 'tf': tf}})) AS postings
FROM (SELECT term, file, max(url) AS url, count(*) AS tf FROM ph GROUP BY term, file) GROUP BY term"""

WORD_INDEX_SQL = f"""{_NEWS5_TOKENS}
SELECT term, list_sort(list({{'file': file, 'url': url, 'tf': tf}})) AS postings
FROM flat GROUP BY term"""

INDEX_STATS_SQL = f"""{_NEWS5_TOKENS}
SELECT term, count(DISTINCT file) AS files, count(DISTINCT url) AS urls, count(*) AS postings,
       CAST(sum(tf) AS BIGINT) AS total_tf, max(tf) AS max_tf
FROM flat GROUP BY term ORDER BY postings DESC, term"""

EXT_WORD_POSTINGS_SQL = f"""{_NEWS5_TOKENS},
q AS (SELECT DISTINCT term FROM conf_lex WHERE role = 'word')
SELECT q.term, f.file, f.url, coalesce(f.tf, 0) AS tf FROM q LEFT JOIN flat AS f USING (term)"""
