"""Near-duplicate documents by weighted MinHash signatures made with darts.

Darts fall at random on the plane of elements and ranks. A set owns the region
below each element's weight; of the darts that hit it, the one with the lowest
rank is kept for each signature coordinate. Two sets agree on a coordinate with
the probability of their weighted Jaccard similarity. Only about t ln t darts
are looked at for t coordinates, however many elements a set has.

Signatures are cut into bands. Texts that agree on a band are candidates; each
is first compared with two members of its bucket, chosen anew in every band,
which joins most copies at a cost in proportion to the bucket. Where a bucket
still holds several classes, all its pairs between classes are compared too,
except those that the parities of their shingles prove to differ too much.
Comparisons of shingles are exact, and linked texts form classes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslex.llm.batches import map_texts, slices
from newslex.llm.word_arrays import Words, mix, read_words, windows
from newslex.operators.components import connected_components
from newslex.session import ensure_checkpoint_dir
from newslex.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS = 30
BAND_ROWS = 5
#: 64-bit words of parities for each text. More of them rule out more pairs of long texts.
PARITY_WORDS = 32


def signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, n_sets: int,
               size: int) -> np.ndarray:
    """``size`` coordinates for each of ``n_sets`` weighted sets.

    The sets come as parallel arrays: set number, 64-bit element hash and
    positive weight. An element of a set is given once. Sets without elements
    get zeros.
    """
    cells = np.ceil(weight).astype(np.int64)
    row = np.repeat(np.arange(len(cells)), cells)
    level = np.arange(len(row)) - np.repeat(np.cumsum(cells) - cells, cells)
    cell = mix(element[row] + level.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    width = np.minimum(weight[row] - level, 1.0)
    cell_owner = owner[row]
    total = np.bincount(owner, weight, n_sets)
    out = np.zeros((n_sets, size), np.uint64)
    reach = np.divide(size * (math.log(size) + 3), total, out=np.zeros(n_sets), where=total > 0)
    open_sets = total > 0
    while open_sets.any():
        inside = open_sets[cell_owner]
        seed, who, wide = cell[inside], cell_owner[inside], width[inside]
        rank = np.zeros(len(seed))
        kept = []
        while len(seed):
            # The next dart over a cell lies an exponential step above the last one.
            seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
            rank = rank - np.log(((seed >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53)
            near = rank <= reach[who]
            seed, who, wide, rank = seed[near], who[near], wide[near], rank[near]
            place = mix(seed ^ np.uint64(0xA0761D6478BD642F))
            hit = (place >> np.uint64(32)) * 2.0**-32 < wide
            slot = who * size + ((place & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
            kept.append((rank[hit], slot[hit], seed[hit]))
        ranks, slots, values = map(np.concatenate, zip(*kept, strict=True))
        order = np.argsort(-ranks, kind="stable")
        flat = out.reshape(-1)
        flat[slots[order]] = values[order] | np.uint64(1)  # the lowest rank is written last
        open_sets &= (out == 0).any(axis=1)
        reach[open_sets] *= 2
    return out


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and number of occurrences of each text's distinct shingles.

    A text with fewer words than a shingle has one shingle of all its words.
    """
    at, hashes = windows(words, SHINGLE_WORDS)
    owner = words.owner[at]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(words.count == size)
        if len(short):
            where, all_words = windows(words, size)
            whole = words.count[words.owner[where]] == size
            owner = np.concatenate([owner, words.owner[where][whole]])
            hashes = np.concatenate([hashes, all_words[whole]])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    first = np.flatnonzero(new)
    return owner[first], hashes[first], np.diff(np.append(first, len(owner)))


def band_keys(texts: list[str]) -> pa.Array:
    """A list of one key per band for each text; texts without words have none."""
    words = read_words([t.lower() for t in texts])
    owner, hashes, counts = shingles(words)
    coordinates = signatures(owner, hashes, counts.astype(float), len(texts), BANDS * BAND_ROWS)
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(texts), 1))
    for i in range(BAND_ROWS):
        keys = mix(keys + coordinates[:, i::BAND_ROWS])
    some = words.count > 0
    offsets = np.concatenate([[0], np.cumsum(some * BANDS)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys[some].reshape(-1).view(np.int64)))


def similarity(left: list[str], right: list[str]) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts: a shingle weighs as much as it occurs."""
    owner, hashes, counts = shingles(read_words([t.lower() for t in left + right]))
    n = len(left)
    pair = owner % n
    total = np.bincount(pair, counts, n)
    order = np.lexsort((hashes, pair))
    pair, hashes, counts = pair[order], hashes[order], counts[order]
    shared = (pair[1:] == pair[:-1]) & (hashes[1:] == hashes[:-1])
    both = np.bincount(pair[1:][shared], np.minimum(counts[1:], counts[:-1])[shared], n)
    return both / np.maximum(total - both, 1)


def similar_pairs(pairs: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs (a, b) of keys whose texts are similar enough."""
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("left_text"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("right_text"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "left_text", "right_text")

    def check(batches):
        for batch in batches:
            left, right = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            for start, stop in slices([len(x) + len(y) for x, y in zip(left, right, strict=True)]):
                near = similarity(left[start:stop], right[start:stop]) >= min_similarity
                yield batch.slice(start, stop - start).select(["a", "b"]).filter(pa.array(near))

    return both.mapInArrow(check, "a bigint, b bigint")


def parities(texts: list[str]) -> dict[str, object]:
    """The number of shingles of each text, and for each slot whether an odd number of them falls in it.

    Each occurrence of a shingle has a slot of its own. So texts that repeat a
    phrase more and less often differ in about as many slots as repeats.
    """
    owner, hashes, counts = shingles(read_words([t.lower() for t in texts]))
    size = np.bincount(owner, counts, len(texts)).astype(np.int64)
    turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    owner, hashes = np.repeat(owner, counts), mix(np.repeat(hashes, counts) + turn.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    bits = np.zeros(len(texts) * PARITY_WORDS, np.uint64)
    word = (hashes >> np.uint64(6)) % np.uint64(PARITY_WORDS)
    np.bitwise_xor.at(bits, owner * PARITY_WORDS + word.astype(np.int64), np.uint64(1) << (hashes & np.uint64(63)))
    offsets = pa.array(np.arange(len(texts) + 1) * PARITY_WORDS, pa.int32())
    return {"size": size,
            "bits": pa.ListArray.from_arrays(offsets, pa.array(bits.view(np.int64)))}


def pairs_between_classes(members: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs (a, b) of different classes that share a bucket and may be similar enough.

    ``members`` has the ``key`` of each bucket of a ``node``, and ``texts`` the
    ``class_id`` and ``text`` of each node. Each slot in which the parities of
    two texts differ holds an occurrence of a shingle that the other text lacks.
    Similar texts have few of them, so no similar pair is ruled out.
    """
    marked = map_texts(texts, ["node", "class_id"], "text", lambda: parities, "size bigint, bits array<bigint>")
    rows = members.join(marked, "node").checkpoint()
    left, right = (rows.select("key", *(F.col(c).alias(f"{c}_{n}") for c in ("node", "class_id", "size", "bits")))
                   for n in "ab")
    differing = sum((F.bit_count(F.col("bits_a")[i].bitwiseXOR(F.col("bits_b")[i])) for i in range(PARITY_WORDS)),
                    F.lit(0))
    most = (F.col("size_a") + F.col("size_b")) * F.lit((1 - min_similarity) / (1 + min_similarity)) + 1e-6
    return (left.join(right, "key")
            .where((F.col("class_id_a") < F.col("class_id_b")) & (differing <= most))
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())


def duplicate_classes(docs: DataFrame, min_similarity: float = MIN_SIMILARITY,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of near copies of every document: ``doc_id``, ``class_id``.

    Texts are near copies if their runs of five lower-cased words have a
    Jaccard similarity of at least ``min_similarity``, in which a run weighs as
    much as it occurs; classes also join texts that are linked through others. A class is named by its smallest id.
    Null, empty and blank texts are each a class of their own. Rows that
    repeat an id share a class, and rows without an id come back with a null
    class. Columns other than the two named are ignored.

    A pair at the least similarity agrees on at least one of 30 bands of 5
    coordinates with probability 0.99999.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    marked = map_texts(rows.withColumn("digest", F.md5("text")), ["doc_id", "digest"], "text",
                       lambda: lambda texts: {"keys": band_keys(texts)}, "keys array<bigint>")
    # Exact copies count once from here on: the smallest id stands for them.
    marked = marked.checkpoint()
    nodes = (marked.where(F.size("keys") > 0).groupBy("digest")
             .agg(F.min("doc_id").alias("node"), F.first("keys").alias("keys"))
             .where(F.col("node").isNotNull()))
    members = nodes.select("node", F.explode("keys").alias("key"))
    turn = F.struct(F.xxhash64("node", "key").alias("turn"), "node")
    buckets = (members.groupBy("key")
               .agg(F.min(turn)["node"].alias("first"), F.max(turn)["node"].alias("last"),
                    F.count(F.lit(1)).alias("texts"))
               .where(F.col("first") != F.col("last")))
    shared = members.join(buckets, "key").checkpoint()
    pairs = (shared
             .select("node", F.explode(F.array("first", "last")).alias("other"))
             .where(F.col("node") != F.col("other"))
             .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
             .distinct().checkpoint())
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = (rows.join(wanted, "doc_id").groupBy(F.col("doc_id").alias("node"))
             .agg(F.min("text").alias("text")))
    links = similar_pairs(pairs, texts, min_similarity)
    classes = connected_components(links, "a", "b")
    # In buckets of up to three texts all pairs have been compared.
    crowded = (shared.where(F.col("texts") > 3).select("key", "node").join(classes, "node", "left")
               .select("key", "node", F.coalesce("component", "node").alias("class_id")))
    mixed = (crowded.groupBy("key").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"))
             .where(F.col("low") != F.col("high")).select("key"))
    crowded = crowded.join(mixed, "key").checkpoint()
    unsettled = crowded.select("node", "class_id").distinct()
    texts = (rows.join(unsettled, rows["doc_id"] == unsettled["node"]).groupBy("node", "class_id")
             .agg(F.min("text").alias("text")).checkpoint())
    found = similar_pairs(pairs_between_classes(crowded.select("key", "node"), texts, min_similarity),
                          texts, min_similarity)
    of_a, of_b = (texts.select(F.col("node").alias(n), F.col("class_id").alias(f"class_{n}")) for n in "ab")
    merged = (connected_components(found.join(of_a, "a").join(of_b, "b"), "class_a", "class_b")
              .select(F.col("node").alias("class_id"), F.col("component").alias("merged_id")))
    named = (nodes.select("digest", "node").join(classes, "node", "left")
             .select("digest", F.coalesce("component", "node").alias("class_id"))
             .join(merged, "class_id", "left")
             .select("digest", F.coalesce("merged_id", "class_id").alias("class_id")))
    return (marked.select("doc_id", F.when(F.size("keys") > 0, F.col("digest")).alias("digest"))
            .join(named, "digest", "left")
            .select("doc_id", F.when(F.col("doc_id").isNotNull(),
                                     F.coalesce("class_id", "doc_id")).alias("class_id")))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near copies of every document, for keeping one text of each class."""
    return duplicate_classes(read_table(spark, data_dir, "documents"))
