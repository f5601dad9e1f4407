"""Positional parsing of news feed lines.

Two layouts exist:

* six fields - ``code name date time title url`` (headline feed)
* five fields - ``code date time title url`` (index feed; ``name`` is null)

Fields are maximal runs of non-separator characters (see
``functions.text.FIELD_SEPARATORS``). Lines with at least as many fields as the
layout become typed rows, verbatim, extra fields ignored. Shorter lines are
either dropped (``mode='drop'``, and reported by ``quarantine``) or stop the
job (``mode='fail'``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslex.functions.text import base_name, fields

NEWS_COLUMNS = ["path", "offset", "file", "code", "name", "date", "time", "title", "url"]
LAYOUT_FIELDS = {"six": 6, "five": 5}
LAYOUT_OF_TABLE = {"news6_lines": "six", "news5_lines": "five"}


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (array of field strings) and ``n_fields`` to a line table.

    Each line is split once. Spark would otherwise split it anew for every
    field that a later filter names; it doesn't move filters below an explosion.
    """
    parts = F.explode(F.array(fields(F.col("line")))).alias("fields")
    return lines.select("*", parts).withColumn("n_fields", F.size("fields").cast("int"))


def parse_news(lines: DataFrame, layout: str = "six", mode: str = "drop",
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed news rows from raw lines.

    ``lines`` needs ``path``, ``offset`` and ``line``; ``keep`` names further
    input columns to carry along (for example ``modified``).
    """
    need = LAYOUT_FIELDS[layout]
    df = with_fields(lines)
    if mode == "fail":
        check = F.when(F.col("n_fields") < need,
                       F.raise_error(F.concat(F.lit(f"news line has fewer than {need} fields: "),
                                              F.col("path"), F.lit(":"),
                                              F.col("offset").cast("string"))))
        df = df.where(F.coalesce(check.cast("boolean"), F.lit(True)))
    elif mode == "drop":
        df = df.where(F.col("n_fields") >= need)
    else:
        raise ValueError(f"unknown mode {mode!r}; use 'drop' or 'fail'")

    def part(i: int):
        return F.get(F.col("fields"), i)

    if layout == "six":
        named = [part(0).alias("code"), part(1).alias("name"), part(2).alias("date"),
                 part(3).alias("time"), part(4).alias("title"), part(5).alias("url")]
    else:
        named = [part(0).alias("code"), F.lit(None).cast("string").alias("name"),
                 part(1).alias("date"), part(2).alias("time"), part(3).alias("title"),
                 part(4).alias("url")]
    return df.select("path", "offset", base_name(F.col("path")).alias("file"), *named,
                     *[F.col(c) for c in keep])


def quarantine(lines: DataFrame, layout: str, source_table: str) -> DataFrame:
    """Lines too short for ``layout``, with the reason ('blank' or 'short').

    Together with ``parse_news(..., mode='drop')`` this covers every input line
    exactly once.
    """
    need = LAYOUT_FIELDS[layout]
    df = with_fields(lines).where(F.col("n_fields") < need)
    return df.select(F.lit(source_table).alias("source_table"), "path", "offset", "line",
                     "n_fields",
                     F.when(F.col("n_fields") == 0, "blank").otherwise("short").alias("reason"))
