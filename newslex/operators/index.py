"""Inverted-index operators.

The stored form of an index is flat: one row per ``(term, file, url)`` with
the count ``tf``. Flat postings aggregate with partial (map-side) sums, merge
with a union and a sum, and never hold a hot term's whole list in one row.
Per-term lists (``posting_lists``) are built only for export and lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLAT_COLUMNS = ["term", "file", "url", "tf"]
POSTING = "struct<file:string,url:string,tf:bigint>"

# A ';' ends a posting only after '@' and 1 to 19 digits, so ';' inside URLs survives.
POSTING_SPLIT = r"(?<=@[0-9]{1,19});"
POSTING_PIECE = r"(?s)^([^@]*)@(.*)@([0-9]+)\z"


def postings(tokens: DataFrame) -> DataFrame:
    """Flat postings of a token table with ``file`` and ``url``: term, file, url, tf."""
    return (tokens.groupBy("term", "file", "url").agg(F.count(F.lit(1)).alias("tf"))
            .select(*FLAT_COLUMNS))


def file_grain(tokens: DataFrame) -> DataFrame:
    """One posting per (term, file): summed count and the greatest URL as representative."""
    return (tokens.groupBy("term", "file")
            .agg(F.max("url").alias("url"), F.count(F.lit(1)).alias("tf"))
            .select(*FLAT_COLUMNS))


def merge(*flats: DataFrame, tasks: int | None = None) -> DataFrame:
    """Sum ``tf`` per exact (term, file, url) over several flat indexes, in as many ``tasks`` as given."""
    combined = flats[0].select(*FLAT_COLUMNS)
    for other in flats[1:]:
        combined = combined.unionByName(other.select(*FLAT_COLUMNS))
    if tasks is not None:
        combined = combined.repartition(tasks, "term", "file", "url")
    return combined.groupBy("term", "file", "url").agg(F.sum("tf").cast("bigint").alias("tf"))


def posting_lists(flat: DataFrame) -> DataFrame:
    """One row per term with its postings sorted by file, then url (byte order)."""
    entry = F.struct("file", "url", F.col("tf").cast("bigint").alias("tf"))
    return (flat.groupBy("term").agg(F.array_sort(F.collect_list(entry)).alias("postings"))
            .orderBy("term"))


def flatten(index: DataFrame) -> DataFrame:
    """Flat postings of a list-shaped index."""
    return index.select("term", F.explode("postings").alias("p")).select(
        "term", "p.file", "p.url", "p.tf")


def encode_problems(flat: DataFrame) -> DataFrame:
    """Postings the text form ``term TAB file@url@n;...`` cannot carry unambiguously."""
    reason = (F.when(F.col("term").rlike("[\t\r\n]"), "term_tab")
              .when(F.col("file").contains("@"), "file_at")
              .when(F.col("url").rlike("@[0-9]{1,19};"), "url_split")
              .when(F.col("url").rlike("[\r\n]"), "url_break"))
    return flat.select(*FLAT_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def fits_text() -> Column:
    """Whether a posting comes back unchanged from the text ``term TAB file@url@n;...``; one with a null doesn't."""
    fits = ~(F.col("term").rlike("[\t\r\n]") | F.col("file").rlike("[@\r\n]") | F.col("url").rlike("[\r\n]")
             | F.concat(F.lit("@"), F.col("url")).rlike("@[0-9]{1,19};"))
    return F.coalesce(fits & F.col("tf").isNotNull(), F.lit(False))


def encodable(flat: DataFrame) -> DataFrame:
    """Postings the text form can carry (the complement of ``encode_problems``)."""
    return flat.where(fits_text())


def index_lines(flat: DataFrame) -> DataFrame:
    """Text lines ``term TAB file@url@n;...`` (postings by file, url), in term order."""
    lists = posting_lists(encodable(flat))
    text = F.array_join(F.transform("postings", lambda p: F.concat_ws(
        "@", p["file"], p["url"], p["tf"].cast("string"))), ";")
    return lists.select("term", F.concat_ws("\t", "term", text).alias("value"))


def parse_index_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode index text lines into flat posting rows, and the lines that cannot be decoded.

    Returns ``(rows, rejected)``: rows are path, offset, idx, term, file, url, tf;
    rejected are path, offset, line. A line is rejected whole when it has no
    TAB, no posting, or any posting that is not ``file@url@digits`` with a
    64-bit count.
    """
    text = F.regexp_replace("line", r"\r\z", "")
    has_tab = F.instr(text, "\t") > 0
    rest = F.expr("substr(_text, instr(_text, '\t') + 1)")
    df = lines.withColumn("_text", text).select(
        "path", "offset", "line",
        F.when(has_tab, F.substring_index("_text", "\t", 1)).alias("term"),
        F.when(has_tab, rest).alias("_rest"))
    pieces = F.filter(F.split(F.col("_rest"), POSTING_SPLIT, -1), lambda p: p != "")
    df = df.withColumn("_pieces", F.when(F.col("_rest").isNotNull(), pieces))

    def valid(p):
        return p.rlike(POSTING_PIECE) & F.regexp_extract(p, POSTING_PIECE, 3).try_cast("bigint").isNotNull()

    ok = F.coalesce((F.size("_pieces") > 0) & F.forall("_pieces", valid), F.lit(False))
    df = df.withColumn("_ok", ok)
    rejected = df.where(~F.col("_ok")).select("path", "offset", "line")
    rows = df.where(F.col("_ok")).select("path", "offset", "term",
                                         F.posexplode("_pieces").alias("_i", "_p"))
    rows = rows.select("path", "offset", (F.col("_i") + 1).cast("int").alias("idx"), "term",
                       F.regexp_extract("_p", POSTING_PIECE, 1).alias("file"),
                       F.regexp_extract("_p", POSTING_PIECE, 2).alias("url"),
                       F.regexp_extract("_p", POSTING_PIECE, 3).cast("bigint").alias("tf"))
    return rows, rejected


def upsert_files(old: DataFrame, new: DataFrame, files: DataFrame, tasks: int | None = None) -> DataFrame:
    """Replace the postings of re-indexed ``files`` in ``old`` by ``new``.

    Old rows of other files are kept (summed per key); all new rows are
    added. Applying the same batch twice gives the same table.
    """
    reindexed = files.select("file").distinct()
    kept = old.select(*FLAT_COLUMNS).join(reindexed, "file", "left_anti")
    return merge(kept, new, tasks=tasks)
