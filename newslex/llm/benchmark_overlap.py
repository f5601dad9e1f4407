"""Finding benchmark passages in training documents by winnowing.

Every run of ``GRAM`` words is hashed, and of each ``SPAN`` neighbouring hashes
the smallest one is kept as a fingerprint. Two texts that share WINDOW words in
a row share a whole group of hashes, so they keep the same fingerprint: no
shared window is missed, while about two in seven hashes are stored. Documents
and benchmark items are joined on fingerprints, and each hit is extended to the
windows around it by comparing the words themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslex.sources.tables import read_table

WINDOW = 10
GRAM = 5
SPAN = WINDOW - GRAM + 1
#: Benchmarks of up to this many words are broadcast; larger ones are shuffled.
BROADCAST_WORDS = 1_000_000

#: Words are what stands between these characters: ASCII other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_hashes(text: str) -> Column:
    """A 64-bit hash for each word of a text column, with A to Z in lower case; null has none.

    Words are compared by these hashes. Ten of them in a row agree by chance
    less than once in 2**600 times.
    """
    def lowered(word: Column) -> Column:
        # lower() also changes letters beyond ASCII, so words that have any are translated.
        return (F.when(F.octet_length(word) == F.char_length(word), F.lower(word))
                .otherwise(F.translate(word, UPPER, LOWER)))

    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), BETWEEN_WORDS, -1), "")
    return F.transform(words, lambda word: F.xxhash64(lowered(word)))


def _places(count: Column) -> Column:
    """The positions 1 to ``count``, or none."""
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))


def _from(column: str, place: Column, size: int) -> list[Column]:
    """The ``size`` elements of an array from a place counted from 1."""
    return [F.get(column, place + i) for i in range(-1, size - 1)]


def _grams(size: int) -> Column:
    """A hash for each run of ``size`` words; runs of different sizes hash apart."""
    return F.transform(_places(F.size("words") - (size - 1)),
                       lambda i: F.xxhash64(F.lit(size), *_from("words", i, size)))


def with_fingerprints(df: DataFrame, short_sizes: list[int]) -> DataFrame:
    """Adds ``marks``: position and hash of the fingerprints of the column ``words``.

    Items with fewer words than a window are found by a hash of all their
    words, so for each of ``short_sizes`` every run of that many words counts.
    """
    lows = F.transform(_places(F.size("grams") - (SPAN - 1)), lambda i: F.least(*_from("grams", i, SPAN)))
    # A new fingerprint starts where the minimum changes or the last one has left the group.
    moved = F.filter(_places(F.size("lows")), lambda i: (
        (i == 1) | (F.get("lows", i - 1) != F.get("lows", i - 2))
        | (F.get("grams", i - 2) == F.get("lows", i - 2))))
    marks = F.transform(moved, lambda i: F.struct(
        (i + F.array_position(F.slice("grams", i, SPAN), F.get("lows", i - 1)) - 1).cast("int").alias("at"),
        F.get("lows", i - 1).alias("hash")))
    short = [F.transform(_grams(n), lambda h, i: F.struct((i + 1).alias("at"), h.alias("hash")))
             for n in short_sizes]
    return (df.withColumn("grams", _grams(GRAM))
            .withColumn("lows", lows)
            .withColumn("marks", F.concat(marks, *short))
            .drop("grams", "lows"))


def around(mark: Column) -> list[Column]:
    """The words around a mark, which is all that a comparison needs, and how many of them stand before it."""
    return [F.least(mark["at"] - 1, F.lit(SPAN - 1)).alias("before"),
            F.slice("words", F.greatest(mark["at"] - SPAN + 1, F.lit(1)), SPAN - 1 + WINDOW).alias("near")]


def benchmark_marks(items: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, list[int]]:
    """Fingerprints of the items, one row per hash and place, and the sizes of short items.

    Items with the same words are one row with a list of ids.
    """
    distinct = (items.select(F.col(id_col).cast("string").alias("item_id"), word_hashes(text_col).alias("words"))
                .where(F.size("words") > 0)
                .groupBy("words").agg(F.collect_set("item_id").alias("item_ids")))
    size = F.size("words")
    totals = distinct.agg(F.sum(size).alias("n_words"),
                          F.sort_array(F.collect_set(F.when(size < WINDOW, size))).alias("short")).first()
    whole = F.coalesce(*(F.when(size == n, F.xxhash64(F.lit(n), *_from("words", F.lit(1), n)))
                         for n in range(1, WINDOW)))
    long_marks = with_fingerprints(distinct.where(size >= WINDOW), []).withColumn("length", F.lit(WINDOW))
    short_marks = (distinct.where(size < WINDOW)
                   .withColumn("marks", F.array(F.struct(F.lit(1).alias("at"), whole.alias("hash"))))
                   .withColumn("length", size))
    # explode() would make the optimizer add a filter on the marks below the grouping,
    # where all of them would be computed anew for every word.
    marks = (long_marks.unionByName(short_marks)
             .select("item_ids", "length", "words", F.explode_outer("marks").alias("mark"))
             .select("item_ids", "length", "mark.hash", F.struct(*around(F.col("mark"))).alias("item")))
    if (totals["n_words"] or 0) <= BROADCAST_WORDS:
        marks = F.broadcast(marks)
    return marks, totals["short"]


def find_overlaps(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark items that occur in each document, and where.

    An item occurs if any of its runs of WINDOW words, or the whole item if it
    is shorter, stands in the document. Returns one row per row of ``docs``:
    the id column, ``n_words``, ``spans`` (first word and length of every
    occurrence, ordered, counted from 1) and ``item_ids`` (distinct, as sorted
    strings). Null and empty texts have no words and hit nothing, and items
    without words never occur. An item without an id marks its words but is
    not listed. Rows that repeat an id are judged each on its own text. Other
    columns are ignored.
    """
    marks, short_sizes = benchmark_marks(items, item_id_col, item_text_col)
    read = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       word_hashes(text_col).alias("words"))
    marked = with_fingerprints(read, short_sizes)
    own_marks = F.transform("marks", lambda m: F.struct(m["at"].alias("at"), m["hash"].alias("hash"), *around(m)))
    # Every document also sends one mark that matches nothing, so that it stays in the result.
    own = F.array(F.struct(F.lit(0).alias("at"), F.xxhash64("row", F.lit("row")).alias("hash"),
                           F.lit(0).alias("before"), F.array().cast("array<bigint>").alias("near")))
    sent = (marked.select("row", "id", F.size("words").alias("n_words"), F.explode(F.concat(own_marks, own)).alias("mark"))
            .select("row", "id", "n_words", "mark.*"))
    met = (sent.join(marks, "hash", "left")
           .where(F.col("item").isNotNull() | (F.col("at") == 0)))

    def same(back: Column) -> Column:
        """Whether the windows that start ``back`` words before the mark are equal."""
        def window(before: Column, near: Column) -> Column:
            return F.slice(near, F.greatest(before + 1 - back, F.lit(1)), F.col("length"))

        inside = (F.col("before") >= back) & (F.col("item.before") >= back)
        item_words = window(F.col("item.before"), F.col("item.near"))
        return inside & (F.size(item_words) == F.col("length")) & (window(F.col("before"), F.col("near")) == item_words)

    back = F.filter(F.sequence(F.lit(0), F.lit(SPAN - 1)), same)
    found = (met.withColumn("back", F.when(F.col("item").isNotNull() & (F.col("at") > 0), back))
             .select("row", "id", "n_words",
                     F.transform("back", lambda o: F.struct((F.col("at") - o).alias("start"), F.col("length").alias("length")))
                     .alias("spans"),
                     F.when(F.size("back") > 0, F.col("item_ids")).alias("item_ids")))
    return (found.groupBy("row")
            .agg(F.first("id").alias(id_col), F.max("n_words").cast("bigint").alias("n_words"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("spans")))).alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))
            .drop("row"))


def covered_words(spans: str) -> Column:
    """Number of words inside any of the ordered spans."""
    start = F.struct(F.lit(0).alias("covered"), F.lit(1).alias("upto"))
    return F.aggregate(spans, start, lambda done, s: F.struct(
        (done["covered"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(s["start"], done["upto"])))
        .alias("covered"),
        F.greatest(done["upto"], s["start"] + s["length"]).alias("upto")), lambda done: done["covered"])


def document_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, so that tests stay fair.

    Items are given by number and by a digest of their ids.
    """
    found = find_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = covered_words("spans").cast("bigint")
    return found.select("doc_id", "n_words", hit.alias("n_hit"),
                        F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
