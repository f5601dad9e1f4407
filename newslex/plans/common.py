"""Shared inputs of the jobs: parsed feeds, lexicons and token tables.

Every function takes the SparkSession and the folder that holds the input
tables and returns a lazy DataFrame, so jobs compose them and Catalyst sees
one plan end to end (pruned scans, one aggregation per key, no re-reads).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslex.operators.counts import drop_terms
from newslex.operators.tokens import segment_best, token_arrays
from newslex.sources import lexicon as lex
from newslex.sources.news import parse_news
from newslex.sources.tables import read_table


#: Lines that one task of a scan may hold before a table is dealt out anew.
MAX_LINES = 250_000
#: Bytes of text whose lines or words one task may group.
MAX_TEXT = 16_000_000


def lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A raw line table, dealt out so that every core has work and no task has much more than ``MAX_LINES`` lines.

    A scan can't split the row groups of a file: some of its tasks may hold
    millions of lines while others have none. How many each has is read from the
    files' footers. A small table in a single row group would keep one core busy.
    """
    scan = read_table(spark, data_dir, table)
    cores = spark.sparkContext.defaultParallelism
    held = scan.groupBy(F.spark_partition_id()).count().agg(F.max("count").alias("most"), F.sum("count").alias("rows")).first()
    tasks = -(-(held["rows"] or 0) // MAX_LINES)
    if tasks > cores and held["most"] > MAX_LINES:
        return scan.repartition(tasks, "path", "offset")
    if scan.rdd.getNumPartitions() < cores or (held["most"] or 0) > MAX_LINES:
        return scan.repartition(cores, "path", "offset")
    return scan


def grouping_tasks(spark: SparkSession, data_dir: str, *tables: str) -> int:
    """Tasks for grouping the lines of ``tables``, or their words, so that none has much more than ``MAX_TEXT`` bytes of text."""
    sizes = [read_table(spark, data_dir, t).agg(F.sum(F.octet_length("line"))).first()[0] or 0 for t in tables]
    return max(spark.sparkContext.defaultParallelism, -(-sum(sizes) // MAX_TEXT))


def news6(spark: SparkSession, data_dir: str, mode: str = "drop") -> DataFrame:
    """Six-field headline rows (path, offset, file, code, name, date, time, title, url, modified)."""
    return parse_news(lines(spark, data_dir, "news6_lines"), "six", mode, ("modified",))


def news5(spark: SparkSession, data_dir: str, mode: str = "drop") -> DataFrame:
    """Five-field index-feed rows; ``name`` is null; ``modified`` carried along."""
    return parse_news(lines(spark, data_dir, "news5_lines"), "five", mode, ("modified",))


def dict_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dict_lines")


def conf_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop lists and the user word list (roles 'stop' and 'word')."""
    return lex.load_lexicon(dict_lines(spark, data_dir))


def tree_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary tree with roles from file names."""
    return lex.load_lexicon_tree(dict_lines(spark, data_dir))


def full_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree lexicon extended with user words and stop lists: what segmentation uses."""
    return lex.extend_lexicon(tree_lexicon(spark, data_dir), conf_lexicon(spark, data_dir))


def words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmentation vocabulary: 'word' terms of the extended lexicon."""
    return lex.vocabulary(dict_lines(spark, data_dir), role="word")


def stop_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """'stop' terms of the flat stop lists."""
    return lex.stop_list(dict_lines(spark, data_dir),
                         [p for p, r in lex.CONF_ROLES.items() if r == "stop"])


def title_tokens(spark: SparkSession, data_dir: str, keep=("path", "offset")) -> DataFrame:
    """Maximum-matching tokens of every headline title: keep + pos + term."""
    return segment_best(news6(spark, data_dir), "title", keep, words(spark, data_dir))


def content_tokens(spark: SparkSession, data_dir: str, keep=("path", "offset")) -> DataFrame:
    """Title tokens minus stop terms."""
    return drop_terms(title_tokens(spark, data_dir, keep), stop_terms(spark, data_dir))


def content_tokens_of(news: DataFrame, dict_lines: DataFrame, keep=("path", "offset")) -> DataFrame:
    """Title tokens of the given news rows, minus stop terms."""
    tokens = segment_best(news, "title", keep, lex.vocabulary(dict_lines, role="word"))
    return drop_terms(tokens, lex.stop_list(dict_lines, [p for p, r in lex.CONF_ROLES.items() if r == "stop"]))


def article_tokens(spark: SparkSession, data_dir: str, keep=("path", "offset")) -> DataFrame:
    """Maximum-matching tokens of whole article lines, before stop removal."""
    return segment_best(lines(spark, data_dir, "article_lines"), "line", keep,
                        words(spark, data_dir))


def title_arrays(spark: SparkSession, data_dir: str, keep=("path", "offset")) -> DataFrame:
    """Each headline row with its ordered title tokens as an array: keep + tokens."""
    return token_arrays(news6(spark, data_dir), "title", keep,
                        words(spark, data_dir))


def content_arrays(spark: SparkSession, data_dir: str, keep=("path", "offset")) -> DataFrame:
    """Each headline row with its title tokens minus stop terms, as an array."""
    return token_arrays(news6(spark, data_dir), "title", keep, words(spark, data_dir),
                        drop=stop_terms(spark, data_dir))
