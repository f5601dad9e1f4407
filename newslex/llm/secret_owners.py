"""Secrets in a corpus, told apart from copied examples by who else has them.

Texts are searched for assigned passwords and keys, access keys, long
hexadecimal values and other long tokens of letters and digits. The values are
hashed and counted over the whole corpus by distinct repository and owner. A
value that many owners share is an example from some manual; one that stays
with its owner looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslex.session import ensure_checkpoint_dir
from newslex.sources.tables import read_table

#: A value found with at least this many owners counts as a widely copied example.
EXAMPLE_OWNERS = 5

#: Kinds of spans in the order in which they are listed, with their patterns,
#: the group that holds the value and its least length.
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "opaque": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}", 0, 20),
}
BASE_KINDS = ("assign", "access", "hex")

#: Texts are cut into pieces of so many characters while values are replaced in them.
PIECE = 65_536


def _matches(text: Column, kind: str) -> Column:
    """Matches of one kind in order: the characters before each, its own and its value's, and the value's hash."""
    pattern, group, _ = KINDS[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
    found = F.transform(F.arrays_zip(gaps.alias("gap"), matches.alias("match"), values.alias("value")), lambda m, i: F.struct(
        F.lit(list(KINDS).index(kind)).alias("kind"), i.alias("turn"), F.char_length(m["gap"]).alias("gap"),
        F.char_length(m["match"]).alias("size"), F.char_length(m["value"]).alias("value"), F.xxhash64(m["value"]).alias("hash")))
    none = F.from_json(F.lit("[]"), "array<struct<kind: int, turn: int, gap: int, size: int, value: int, hash: bigint>>")
    return F.when(text.rlike(pattern), found).otherwise(none)


def _spans(marked: DataFrame) -> DataFrame:
    """One row for each span: row, repo, owner, kind, start, end, value_start, hash.

    Tokens of the kind opaque that overlap another span are left out.
    """
    each = marked.select("row", "repo", "owner", F.explode("matches").alias("m")).select("row", "repo", "owner", "m.*")
    upto = Window.partitionBy("row", "kind").orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("size")).over(upto)
    least = F.get(F.array(*(F.lit(n) for _, _, n in KINDS.values())), F.col("kind"))
    placed = (each.withColumn("end", end).where(F.col("value") >= least)
              .select("row", "repo", "owner", "kind", (F.col("end") - F.col("size")).alias("start"), "end",
                      (F.col("end") - F.col("value")).alias("value_start"), "hash"))
    base, rows = F.col("kind") < len(BASE_KINDS), Window.partitionBy("row")
    before = rows.orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = rows.orderBy(F.col("start").desc(), F.col("kind").desc()).rowsBetween(Window.unboundedPreceding, -1)
    met = F.greatest(F.coalesce(F.max(F.when(base, F.col("end"))).over(before) > F.col("start"), F.lit(False)),
                     F.coalesce(F.min(F.when(base, F.col("start"))).over(after) < F.col("end"), F.lit(False)))
    return placed.withColumn("met", met).where(base | ~F.col("met")).drop("met")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "doc_id",
                 owner_col: str = "source", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Spans of secrets in each document, with the number of repositories and owners of each value.

    Returns one row per row of ``docs``: the id column and ``spans``, ordered
    by start and kind. Each span has ``start`` and ``end`` (code points, end
    exclusive), ``value_start``, ``kind``, ``n_repos``, ``n_owners`` and
    ``live`` (fewer than ``example_owners`` owners have the value). Tokens of
    the kind opaque are reported only if they are live and in no other span.

    Null and empty texts have no spans. Rows that repeat an id are judged each
    on its own text. A null repository or owner is no repository or owner, so
    a value that only such rows hold is live. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Without the texts this table is small; it is written once and read several times.
    marked = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                         F.col(repo_col).alias("repo"), F.col(owner_col).alias("owner"),
                         F.concat(*(_matches(text, kind) for kind in KINDS)).alias("matches")).checkpoint()
    each = _spans(marked)
    owners = (each.select("hash", "repo", "owner").distinct()
              .groupBy("hash").agg(F.count_distinct("repo").alias("n_repos"),
                                   F.count_distinct("owner").alias("n_owners")))
    live = F.col("n_owners") < example_owners
    names = F.array(*map(F.lit, KINDS))
    judged = (each.join(owners, "hash").where(live | (F.col("kind") < len(BASE_KINDS)))
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                  "start", "kind", "end", "value_start", "n_repos", "n_owners",
                  live.alias("live")))).alias("spans"))
              .select("row", F.transform("spans", lambda s: F.struct(
                  s["start"].alias("start"), s["end"].alias("end"), s["value_start"].alias("value_start"),
                  F.get(names, s["kind"]).alias("kind"), s["n_repos"].alias("n_repos"),
                  s["n_owners"].alias("n_owners"), s["live"].alias("live"))).alias("spans")))
    none = F.array().cast(judged.schema["spans"].dataType)
    return (marked.select("row", F.col("id").alias(id_col)).join(judged, "row", "left")
            .select(id_col, F.coalesce("spans", none).alias("spans")))


def redacted(text: str, spans: str, mark: str = "[secret]") -> Column:
    """The text with the values of all live spans replaced by ``mark``."""
    whole = F.coalesce(F.col(text), F.lit(""))
    values = F.array_sort(F.transform(F.filter(spans, lambda s: s["live"]),
                                      lambda s: F.struct(s["value_start"].alias("start"), s["end"].alias("end"))))

    def clean(live: Column, piece: Column, number: Column) -> Column:
        """One piece of the text; a value that began in an earlier piece has its mark there."""
        first = number.cast("bigint") * PIECE
        own = F.filter(live, lambda s: (s["start"] >= first) & (s["start"] < first + PIECE))
        covered = F.array_max(F.transform(F.filter(live, lambda s: s["start"] < first), lambda s: s["end"]))

        def part(start: Column, end: Column) -> Column:
            return F.substring(piece, (start - first + 1).cast("int"), F.greatest(end - start, F.lit(0)).cast("int"))

        def cut(done: Column, span: Column) -> Column:
            out = F.when(span["start"] >= done["upto"], F.concat(done["out"], part(done["upto"], span["start"]), F.lit(mark)))
            return F.struct(out.otherwise(done["out"]).alias("out"), F.greatest(done["upto"], span["end"]).alias("upto"))

        return F.aggregate(own, F.struct(F.lit("").alias("out"), F.greatest(first, covered).alias("upto")), cut,
                           lambda done: F.concat(done["out"], part(F.least(done["upto"], first + PIECE), first + PIECE)))

    pieces = F.regexp_extract_all(whole, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    # The inner function names the sorted values, which would be sorted anew for every piece.
    cleaned = F.transform(F.array(values), lambda live: F.array_join(F.transform(
        pieces, lambda piece, number: clean(live, piece, number)), ""))
    return F.when(F.exists(spans, lambda s: s["live"]), F.get(cleaned, 0)).otherwise(whole)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, so that live credentials can be removed and revoked.

    ``spans`` lists kind:start:end; counts and digest cover the kinds assign,
    access and hex.
    """
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *(F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_listed(of(*BASE_KINDS)).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("bigint").alias("n_live"))
