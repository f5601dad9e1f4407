"""The news archive: one current row for each news item of both feeds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslex.functions.text import fields, valid_event_time
from newslex.plans import common
from newslex.session import work_dir
from newslex.sources.news import LAYOUT_OF_TABLE
from newslex.sources.store import TableStore


def _is_url(field: Column) -> Column:
    return field.startswith("http://") | field.startswith("https://")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _news_item(parts: Column) -> Column:
    """The news item that the fields of a line hold, or null."""
    def moment(i: int) -> Column:
        return valid_event_time(F.get(parts, F.lit(i)), F.get(parts, F.lit(i + 1)))

    def item(times: Column) -> Column:
        named = times["short"].isNull()
        rest = F.slice(parts, F.when(named, 5).otherwise(4), F.size(parts))
        # The first URL ends the title, which has at least one field.
        return _let(rest, lambda rest: _let(F.array_position(F.transform(rest, _is_url), True).cast("int"), lambda url: F.when(
            (url > 1) & F.coalesce(times["short"], times["named"]).isNotNull(), F.struct(
                F.get(parts, F.lit(0)).alias("code"), F.when(named, F.get(parts, F.lit(1))).alias("name"),
                F.coalesce(times["short"], times["named"]).alias("published"),
                F.array_join(F.slice(rest, F.lit(1), url - 1), " ").alias("title"), F.get(rest, url - 1).alias("url")))))

    return _let(F.struct(moment(1).alias("short"), moment(2).alias("named")), item)


def read_any_layout(lines: DataFrame) -> DataFrame:
    """Lines of either layout as news rows: path, offset, line, modified, valid, code, name, published, title, url.

    The layout shows from where the date and time stand: after the code, or
    after a name. What follows up to the first URL is the title; its parts are
    joined by spaces. Lines that don't fit are not ``valid``, and their fields
    are null. Fields after the URL are ignored.
    """
    item = F.col("item")
    return lines.withColumn("item", _let(fields(F.col("line")), _news_item)).select(
        "path", "offset", "line", "modified", item.isNotNull().alias("valid"), "item.*")


def current_items(news: DataFrame) -> DataFrame:
    """One row for each URL: its latest line, its number of lines and of different titles."""
    latest = F.max(F.struct("modified", "path", "offset", "line", "code", "name", "published", "title")).alias("latest")
    return (news.groupBy("url", "title").agg(latest, F.count(F.lit(1)).alias("lines"))
            .groupBy("url").agg(F.max("latest").alias("latest"), F.count(F.lit(1)).alias("titles"),
                                F.sum("lines").alias("lines"))
            .select("url", "latest.code", "latest.name", "latest.published", "latest.title", "titles", "lines"))


def news_archive(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Both feeds as one typed table with one current row for each URL.

    The store in ``store_dir`` gets the table ``archive``, and the lines that
    hold no news item as ``rejected``: source_table, path, offset, line.
    """
    store = TableStore(spark, store_dir or work_dir(spark, "news-archive"))
    feeds = [read_any_layout(common.lines(spark, data_dir, table)).withColumn("source_table", F.lit(table))
             for table in LAYOUT_OF_TABLE]
    rows = feeds[0].unionByName(feeds[1])
    version = store.commit({"archive": current_items(rows.where("valid")),
                            "rejected": rows.where(~F.col("valid")).select("source_table", "path", "offset", "line")})
    return store.read("archive", version)
