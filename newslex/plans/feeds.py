"""Ingestion jobs over the raw feeds: parsing audits, duplicates and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslex.functions.text import epoch_seconds, valid_event_time
from newslex.operators.ordering import running
from newslex.plans import common, sql_parts
from newslex.sources import news as news_src


def news_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line too short for its layout, with the reason, from both feeds."""
    parts = [news_src.quarantine(common.lines(spark, data_dir, table), layout, table)
             for table, layout in news_src.LAYOUT_OF_TABLE.items()]
    return parts[0].unionByName(parts[1])


def _layout_counts(lines: DataFrame, table: str) -> DataFrame:
    df = news_src.with_fields(lines)
    n = F.col("n_fields")

    def is_url(i: int):
        field = F.get(F.col("fields"), i)
        return F.coalesce(field.startswith("http://") | field.startswith("https://"), F.lit(False))

    counted = df.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(n == 0).alias("blank"),
        F.count_if(n == 5).alias("f5"),
        F.count_if(n == 6).alias("f6"),
        F.count_if((n != 0) & (n != 5) & (n != 6)).alias("other"),
        F.count_if(is_url(4)).alias("url5"),
        F.count_if(is_url(5)).alias("url6"))
    layout = (F.when(F.col("url5") > F.col("url6"), "five")
              .when(F.col("url6") > F.col("url5"), "six").otherwise("unknown"))
    own = news_src.LAYOUT_OF_TABLE[table]
    return counted.select(F.lit(table).alias("source_table"), "path", "lines", "blank", "f5",
                          "f6", "other", "url5", "url6", layout.alias("layout"),
                          (layout != F.lit(own)).alias("mismatch"))


def news_file_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: lines by field count, the layout its URLs point to, and mismatches."""
    parts = [_layout_counts(common.lines(spark, data_dir, t), t) for t in news_src.LAYOUT_OF_TABLE]
    return parts[0].unionByName(parts[1])


RECORD = ["code", "name", "date", "time", "title", "url"]


def news_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct news record, with its copy count and earliest arrival."""
    rows = common.news6(spark, data_dir)
    first = F.min(F.struct("modified", "path", "offset"))
    out = rows.groupBy(*RECORD).agg(F.count(F.lit(1)).alias("copies"), first.alias("first"))
    return out.select(*RECORD, "copies", F.col("first.path").alias("first_path"),
                      F.col("first.offset").alias("first_offset"))


def url_title_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs published with two or more distinct titles."""
    rows = common.news6(spark, data_dir)
    out = rows.groupBy("url").agg(F.array_sort(F.collect_set("title")).alias("titles"),
                                  F.count(F.lit(1)).alias("lines"))
    return out.where(F.size("titles") >= 2)


def stock_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes reported under two or more names, with the most used name."""
    rows = common.news6(spark, data_dir)
    per_name = rows.groupBy("code", "name").agg(F.count(F.lit(1)).alias("n"))
    out = per_name.groupBy("code").agg(
        F.array_sort(F.collect_list("name")).alias("names"),
        F.sum("n").alias("lines"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("name"))).alias("top"))
    return (out.where(F.size("names") >= 2)
            .select("code", "names", "lines", F.col("top.name").alias("top_name")))


def stock_daily_news_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """News items (distinct URLs) and lines per stock and date field."""
    rows = common.news6(spark, data_dir)
    return rows.groupBy("code", "date").agg(F.count_distinct("url").alias("news"),
                                            F.count(F.lit(1)).alias("lines"))


def late_news_report(spark: SparkSession, data_dir: str, late_hours: float = 2.0) -> DataFrame:
    """Per file: headlines stamped more than ``late_hours`` before, or after, the file time."""
    rows = common.news6(spark, data_dir)
    timed = rows.withColumn("event", valid_event_time(F.col("date"), F.col("time")))
    timed = timed.where(F.col("event").isNotNull())
    lag = (epoch_seconds(F.col("modified")) - epoch_seconds(F.col("event"))) / 3600.0
    is_late = lag > F.lit(late_hours)
    return timed.groupBy("path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_late).alias("late"),
        F.count_if(F.col("event") > F.col("modified")).alias("ahead"),
        F.max(F.when(is_late, lag)).alias("max_lag_hours"))


def file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per headline file: line counts by quality, distinct URLs and date range."""
    n = F.col("n_fields")
    parsed = n >= 6
    # Lines with the same URL, and copies of other lines, meet in one of many tasks, which counts them whole.
    rows = (news_src.with_fields(common.lines(spark, data_dir, "news6_lines"))
            .select("path", "line", "modified", "n_fields", F.when(parsed, F.get("fields", F.lit(2))).alias("date"),
                    F.when(parsed, F.get("fields", F.lit(5))).otherwise(F.col("line")).alias("item"))
            .repartition(common.grouping_tasks(spark, data_dir, "news6_lines"), "path", "item"))
    each = rows.groupBy("path", "item", "line", "n_fields", "date").agg(
        F.count(F.lit(1)).alias("copies"), F.max("modified").alias("modified"))
    items = each.groupBy("path", "item", parsed.alias("is_news")).agg(
        F.sum("copies").alias("lines"),
        F.sum(F.when(n == 0, F.col("copies")).otherwise(0)).alias("blank"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.max("modified").alias("modified"))
    news, lines, blank = F.col("is_news"), F.col("lines"), F.col("blank")
    out = items.groupBy("path").agg(
        F.sum("lines").alias("lines"),
        F.sum(F.when(news, lines).otherwise(0)).alias("parsed"),
        F.sum("blank").alias("blank"),
        F.sum(F.when(news, 0).otherwise(lines - blank)).alias("short"),
        F.sum("distinct_lines").alias("distinct_lines"),
        F.count_if(news).alias("urls"),
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
        F.max("modified").alias("modified"))
    return out.select("path", "lines", "parsed", "blank", "short",
                      (F.col("lines") - F.col("distinct_lines")).alias("repeated"),
                      "urls", "min_date", "max_date", "modified")


def feed_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feed is ahead of each other one on the news that both carry.

    A feed is the fourth part of a file's path. Columns: feed, other, shared
    (URLs that both carry), earlier (those that reached ``feed`` first) and
    median_lead, the exact median of the lead in seconds, negative if ``feed``
    is mostly later. Leads are counted before they are ranked, and ranked range
    by range, so two feeds may share any number of URLs.
    """
    folders = F.split("path", "/")
    arrivals = (common.news6(spark, data_dir).where(F.size(folders) > 4)
                .groupBy("url", F.get(folders, F.lit(3)).alias("feed")).agg(F.min(F.unix_micros("modified")).alias("at")))
    later = arrivals.select("url", F.col("feed").alias("other"), F.col("at").alias("other_at"))
    leads = (arrivals.join(later, "url").where(F.col("feed") < F.col("other"))
             .groupBy(F.struct("feed", "other").alias("pair"), (F.col("other_at") - F.col("at")).alias("lead"))
             .agg(F.count(F.lit(1)).alias("urls")))
    ranked = running(leads, [F.col("lead")], {"upto": "urls"}, by="pair")
    lead, urls, twice = F.col("lead"), F.col("urls"), 2 * F.col("upto")
    shared = ranked.groupBy("pair").agg(
        F.sum("urls").alias("shared"), F.coalesce(F.sum(F.when(lead > 0, urls)), F.lit(0)).alias("ahead"),
        F.coalesce(F.sum(F.when(lead < 0, urls)), F.lit(0)).alias("behind"))
    # Twice the median: the sum of the two middle leads, or of the middle one with itself.
    middle = ranked.join(shared, "pair").groupBy("pair", "shared", "ahead", "behind").agg(
        (F.min(F.when(twice >= F.col("shared"), lead)) + F.min(F.when(twice > F.col("shared"), lead))).alias("middle"))
    both_ways = F.array(
        F.struct(F.col("pair.feed").alias("feed"), F.col("pair.other").alias("other"), "shared",
                 F.col("ahead").alias("earlier"), (F.col("middle") / 2e6).alias("median_lead")),
        F.struct(F.col("pair.other").alias("feed"), F.col("pair.feed").alias("other"), "shared",
                 F.col("behind").alias("earlier"), ((0 - F.col("middle")) / 2e6).alias("median_lead")))
    return middle.select(F.inline(both_ways))



NEWS6_PARSE_SQL = f"""WITH {sql_parts.NEWS6}
SELECT path, "offset", file, code, name, date, time, title, url FROM news6"""

NEWS5_PARSE_SQL = f"""WITH {sql_parts.NEWS5}
SELECT path, "offset", file, code, name, date, time, title, url FROM news5"""

NEWS_LINE_QUARANTINE_SQL = f"""
SELECT source_table, path, "offset", line, n_fields,
       CASE WHEN n_fields = 0 THEN 'blank' ELSE 'short' END AS reason
FROM (
  SELECT 'news6_lines' AS source_table, path, "offset", line,
         CAST(len(regexp_extract_all(line, '{sql_parts.FIELD_RE}')) AS INTEGER) AS n_fields, 6 AS need
  FROM news6_lines
  UNION ALL
  SELECT 'news5_lines', path, "offset", line,
         CAST(len(regexp_extract_all(line, '{sql_parts.FIELD_RE}')) AS INTEGER), 5
  FROM news5_lines)
WHERE n_fields < need"""

_LAYOUT_ONE = """SELECT '{table}' AS source_table, path, count(*) AS lines,
         count(*) FILTER (WHERE len(f) = 0) AS blank,
         count(*) FILTER (WHERE len(f) = 5) AS f5,
         count(*) FILTER (WHERE len(f) = 6) AS f6,
         count(*) FILTER (WHERE len(f) NOT IN (0, 5, 6)) AS other,
         count(*) FILTER (WHERE starts_with(f[5], 'http://') OR starts_with(f[5], 'https://')) AS url5,
         count(*) FILTER (WHERE starts_with(f[6], 'http://') OR starts_with(f[6], 'https://')) AS url6,
         '{own}' AS own
  FROM (SELECT path, regexp_extract_all(line, '{field}') AS f FROM {table}) GROUP BY path"""

NEWS_FILE_LAYOUT_CHECK_SQL = f"""
SELECT source_table, path, lines, blank, f5, f6, other, url5, url6, layout, layout <> own AS mismatch
FROM (SELECT *, CASE WHEN url5 > url6 THEN 'five' WHEN url6 > url5 THEN 'six' ELSE 'unknown' END AS layout
      FROM ({_LAYOUT_ONE.format(table='news6_lines', own='six', field=sql_parts.FIELD_RE)}
            UNION ALL
            {_LAYOUT_ONE.format(table='news5_lines', own='five', field=sql_parts.FIELD_RE)}))"""

NEWS_EXACT_DEDUP_SQL = f"""WITH {sql_parts.NEWS6}
SELECT code, name, date, time, title, url, count(*) AS copies,
       arg_min(path, (modified, path, "offset")) AS first_path,
       arg_min("offset", (modified, path, "offset")) AS first_offset
FROM news6 GROUP BY code, name, date, time, title, url"""

URL_TITLE_CONFLICTS_SQL = f"""WITH {sql_parts.NEWS6}
SELECT url, list_sort(list(DISTINCT title)) AS titles, count(*) AS lines
FROM news6 GROUP BY url HAVING count(DISTINCT title) >= 2"""

STOCK_NAME_CONFLICTS_SQL = f"""WITH {sql_parts.NEWS6},
per AS (SELECT code, name, count(*) AS n FROM news6 GROUP BY code, name)
SELECT code, list_sort(list(name)) AS names, CAST(sum(n) AS BIGINT) AS lines,
       arg_min(name, (-n, name)) AS top_name
FROM per GROUP BY code HAVING count(*) >= 2"""

STOCK_DAILY_NEWS_VOLUME_SQL = f"""WITH {sql_parts.NEWS6}
SELECT code, date, count(DISTINCT url) AS news, count(*) AS lines FROM news6 GROUP BY code, date"""

EVENT_TIME_SQL = """CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND regexp_full_match(time, '[0-9]{2}:[0-9]{2}(:[0-9]{2})?')
       THEN try_strptime(date || ' ' || CASE WHEN length(time) = 5 THEN time || ':00' ELSE time END,
                         '%Y-%m-%d %H:%M:%S') END"""

LATE_NEWS_REPORT_SQL = f"""WITH {sql_parts.NEWS6},
timed AS (SELECT path, (epoch(modified) - epoch({EVENT_TIME_SQL})) / 3600.0 AS lag,
                 epoch({EVENT_TIME_SQL}) AS ev, epoch(modified) AS mo
          FROM news6)
SELECT path, count(*) AS rows, count(*) FILTER (WHERE lag > 2) AS late,
       count(*) FILTER (WHERE ev > mo) AS ahead, max(lag) FILTER (WHERE lag > 2) AS max_lag_hours
FROM timed WHERE ev IS NOT NULL GROUP BY path"""

FILE_STATS_SQL = f"""
SELECT path, count(*) AS lines, count(*) FILTER (WHERE len(f) >= 6) AS parsed,
       count(*) FILTER (WHERE len(f) = 0) AS blank,
       count(*) FILTER (WHERE len(f) BETWEEN 1 AND 5) AS short,
       count(*) - count(DISTINCT line) AS repeated,
       count(DISTINCT f[6]) FILTER (WHERE len(f) >= 6) AS urls,
       min(f[3]) FILTER (WHERE len(f) >= 6) AS min_date,
       max(f[3]) FILTER (WHERE len(f) >= 6) AS max_date,
       max(modified) AS modified
FROM (SELECT *, regexp_extract_all(line, '{sql_parts.FIELD_RE}') AS f FROM news6_lines)
GROUP BY path"""

FEED_LEAD_TIMES_SQL = f"""WITH {sql_parts.NEWS6},
arrivals AS (SELECT url, split_part(path, '/', 4) AS feed, min(epoch_us(modified)) AS at
             FROM news6 WHERE len(string_split(path, '/')) > 4 GROUP BY ALL)
SELECT a.feed, b.feed AS other, count(*) AS shared, count(*) FILTER (WHERE a.at < b.at) AS earlier,
       median((b.at - a.at) / 1e6) AS median_lead
FROM arrivals a JOIN arrivals b ON a.url = b.url AND a.feed <> b.feed GROUP BY ALL"""
