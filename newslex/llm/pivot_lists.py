"""Near copies among embeddings, found through lists of shared reference points.

A few vectors of the corpus serve as pivots. Every vector is described by the pivots
nearest to it, in order, and stands in the list of each of them. Two vectors that
point the same way share at least one pivot, so only vectors of one list are
compared, by their exact cosine. A pair that shares several pivots belongs to the
list of the first one alone, so that links can be counted list by list.

Equal vectors travel as one, with a count. A list that the sample shows to be long is
cut into blocks, and each task compares two blocks. Tasks return the number of
links of each vector and enough links to hold its neighbours together, never all pairs.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslex.operators.components import connected_components
from newslex.session import ensure_checkpoint_dir
from newslex.sources.tables import read_table

MIN_COSINE = 0.93
#: Pivots that describe a vector. Of pairs at the least cosine, about one in fifty shares none of them.
DESCRIBED_BY = 4
#: The number of pivots is the square root of the number of vectors, up to this bound.
MAX_PIVOTS = 16_384
#: Vectors looked at for each pivot: close ones would split a group of near copies among them.
SAMPLE_PER_PIVOT = 4
MAX_PIVOT_COSINE = 0.7
#: Vectors of a list that are compared in one piece.
BLOCK = 1024

LISTED = ("space bigint, pivot int, low int, high int, block int, hash1 bigint, hash2 bigint, node bigint, "
          "copies bigint, pivots binary, vector binary")


def directions(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def by_size(arrays: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors of a column, one matrix for each length of vector."""
    sizes = np.diff(arrays.offsets.to_numpy())
    values = arrays.values.to_numpy(zero_copy_only=False)
    starts = arrays.offsets.to_numpy()[:-1]
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, values[starts[rows, None] + np.arange(size)]


def spread_out(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` rows, taken in order, of which no two are close."""
    chosen = np.zeros((0, sample.shape[1]))
    for row in sample:
        if len(chosen) == count:
            break
        if not len(chosen) or (chosen @ row).max() < MAX_PIVOT_COSINE:
            chosen = np.vstack([chosen, row])
    return chosen


def nearest(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of the nearest pivots of each vector, nearest first."""
    width = min(vectors.shape[1], pivots.shape[1])
    count, step = min(DESCRIBED_BY, len(pivots)), max(1, 4_000_000 // len(pivots))
    out = np.zeros((len(vectors), count), np.int32)
    for start in range(0, len(vectors), step):
        near = -(vectors[start:start + step, :width] @ pivots[:, :width].T)
        few = np.argpartition(near, count - 1, axis=1)[:, :count]
        order = np.argsort(np.take_along_axis(near, few, 1), axis=1, kind="stable")
        out[start:start + step] = np.take_along_axis(few, order, 1)
    return out


def fit(vectors: DataFrame) -> tuple[np.ndarray, dict[tuple[int, int], int]]:
    """The pivots, and the number of blocks of each list that needs more than one.

    Both come from a sample of different vectors, on average SAMPLE_PER_PIVOT
    for each pivot. Lists that turn out longer than the sample shows only make
    larger tasks.
    """
    total = vectors.count()
    count = min(MAX_PIVOTS, math.isqrt(total) + 1)
    # Hashes are spread evenly, so those below a limit are a sample that copies don't crowd.
    limit = (2**64 - 1) * min(count * SAMPLE_PER_PIVOT, total) // max(total, 1) - 2**63
    drawn = (vectors.where(F.col("hash1") <= limit).groupBy("hash1", "space").agg(F.first("vector").alias("vector"))
             .collect())
    if not drawn:
        return np.ones((1, 1)), {}
    sample = np.zeros((len(drawn), max(len(r.vector) for r in drawn)))
    drawn.sort(key=lambda r: (r.hash1, r.space))
    for i, row in enumerate(drawn):
        sample[i, :len(row.vector)] = row.vector
    sample = directions(sample)
    pivots = spread_out(sample, count)
    lists = Counter((row.space, p) for row, own in zip(drawn, nearest(sample, pivots).tolist(), strict=True) for p in own)
    blocks = {key: math.ceil(n / len(drawn) * total / BLOCK) for key, n in lists.items()}
    return pivots, {key: n for key, n in blocks.items() if n > 1}


def merge_equal(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each new key starts in it."""
    order = np.lexsort(keys)
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    return order, np.flatnonzero(new)


def into_lists(vectors: DataFrame, pivots: np.ndarray, blocks: dict[tuple[int, int], int]) -> DataFrame:
    """A row for each vector and pivot near it; in a list of several blocks, one for each pair of blocks with its own."""
    fitted = vectors.sparkSession.sparkContext.broadcast((pivots, blocks))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, blocks = fitted.value
        for batch in batches:
            columns = [batch.column(i).to_numpy() for i in range(4)]
            for rows, found in by_size(batch.column(4)):
                space, hash1, hash2, node = (c[rows] for c in columns)
                order, first = merge_equal(hash2, hash1, space)
                if not len(first):
                    continue
                node, copies = np.minimum.reduceat(node[order], first), np.diff(np.append(first, len(order)))
                space, hash1, hash2, found = (x[order[first]] for x in (space, hash1, hash2, found))
                near = nearest(directions(found.astype(np.float64)), pivots)
                owner, pivot = np.repeat(np.arange(len(near)), near.shape[1]), near.reshape(-1)
                parts = np.array([blocks.get(k, 1) for k in zip(space[owner].tolist(), pivot.tolist(), strict=True)])
                entry = np.repeat(np.arange(len(owner)), parts)
                other = np.arange(len(entry)) - np.repeat(np.cumsum(parts) - parts, parts)
                owner, pivot, parts = owner[entry], pivot[entry], parts[entry]
                block = (hash1[owner].view(np.uint64) % parts.astype(np.uint64)).astype(np.int64)
                as_bytes = [pa.array([row.tobytes() for row in x], pa.binary()).take(pa.array(owner)) for x in (near, found)]
                numbers = [space[owner], pivot, np.minimum(block, other), np.maximum(block, other), block,
                           hash1[owner], hash2[owner], node[owner], copies[owner]]
                types = [pa.int64(), *[pa.int32()] * 4, *[pa.int64()] * 4]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(x.astype(t.to_pandas_dtype())) for x, t in zip(numbers, types, strict=True)), *as_bytes],
                    names=[f.split()[0] for f in LISTED.split(", ")])

    return vectors.mapInArrow(describe, LISTED)


def links_in_blocks(pivot: int, blocks: tuple[np.ndarray, np.ndarray], described: np.ndarray, vectors: np.ndarray,
                    min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs between two blocks of row numbers, or within one, that belong to the list of this pivot."""
    left, right = blocks
    step = max(1, 1_000_000 // max(len(right), 1))
    found = [np.zeros((2, 0), np.int64)]
    for start in range(0, len(left), step):
        some = left[start:start + step]
        i, j = np.nonzero(vectors[some] @ vectors[right].T >= min_cosine)
        i, j = some[i], right[j]
        if left is right:
            i, j = i[i < j], j[i < j]
        # A pair is counted here only if it shares no pivot with a lower number.
        both = (described[i][:, :, None] == described[j][:, None, :]) & (described[i] < pivot)[:, :, None]
        here = np.count_nonzero(both, axis=(1, 2)) == 0
        found.append(np.stack([i[here], j[here]]))
    return tuple(np.concatenate(found, axis=1))


def smallest_reachable(nodes: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each row, the smallest node that a chain of pairs leads to."""
    low = nodes.copy()
    while True:
        before = low.copy()
        np.minimum.at(low, i, low[j])
        np.minimum.at(low, j, low[i])
        if (low == before).all():
            return low


def compare_lists(listed: DataFrame, dtype: type, min_cosine: float) -> DataFrame:
    """For each list and each linked vector in it: ``node``, its number of ``links`` there, and a ``root`` linked to it."""

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, pivot, low, high = (k.as_py() for k in key)
        block, hash1, hash2, node, copies = (table[c].to_numpy() for c in ("block", "hash1", "hash2", "node", "copies"))
        order, first = merge_equal(hash2, hash1)
        node, copies = np.minimum.reduceat(node[order], first), np.add.reduceat(copies[order], first)
        table, block = table.select(["pivots", "vector"]).take(pa.array(order[first])), block[order[first]]
        described = np.frombuffer(b"".join(table["pivots"].to_pylist()), np.int32).reshape(len(first), -1)
        vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), dtype).reshape(len(first), -1)
        left = np.flatnonzero(block == low)
        right = left if low == high else np.flatnonzero(block == high)
        i, j = links_in_blocks(pivot, (left, right), described, directions(vectors.astype(np.float64)), min_cosine)
        links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
        linked = np.flatnonzero(links)
        return pa.table({"node": node[linked], "links": links[linked].astype(np.int64),
                         "root": smallest_reachable(node, i, j)[linked]})

    return listed.groupBy("space", "pivot", "low", "high").applyInArrow(compare, "node bigint, links bigint, root bigint")


def usable(vector: str) -> Column:
    """Whether a vector has a direction: finite numbers only, and not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_copies(df: DataFrame, min_cosine: float = MIN_COSINE, id_col: str = "vec_id", vector_col: str = "embedding",
                label_col: str = "label") -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``min_cosine``.

    Returns one row per row of ``df``: the id, ``n_links`` (other vectors that
    it is linked with), ``component_id`` (smallest id that links lead to, its
    own included) and ``kept`` (whether that is its own). Equal vectors are linked.

    Vectors that are null, empty, all zero or hold a null or a number that is
    not finite have no links, nor have vectors without a label or an id, or
    those of another length. Rows that repeat an id count as one vector with
    the links of all. Other columns are ignored.
    """
    ensure_checkpoint_dir(df.sparkSession)
    vector = F.col(vector_col)
    rows = df.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"), vector.alias("vector"))
    named = F.when(F.col("id").isNotNull() & F.col("label").isNotNull() & usable("vector"), F.lit(True))
    # Adding zero turns -0.0, which would hash apart, into 0.0.
    plain = F.transform("vector", lambda x: x + F.lit(0).cast(df.schema[vector_col].dataType.elementType))
    rows = rows.select("id", "vector", F.when(named, F.xxhash64("label", F.size("vector"))).alias("space"),
                       F.xxhash64(plain).alias("hash1"), F.xxhash64(F.lit(1), plain).alias("hash2"))
    vectors = rows.where(F.col("space").isNotNull()).select("space", "hash1", "hash2", "id", "vector")
    dtype = np.float32 if df.schema[vector_col].dataType.elementType.typeName() == "float" else np.float64
    found = compare_lists(into_lists(vectors, *fit(vectors)), dtype, min_cosine).checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    same = vectors.groupBy("space", "hash1", "hash2").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
    judged = (same.join(links, "node", "left").join(connected_components(found, "node", "root"), "node", "left")
              .select("space", "hash1", "hash2", F.coalesce("component", "node").alias("component_id"),
                      (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    component = F.coalesce("component_id", "id")
    return (rows.drop("vector").join(judged, ["space", "hash1", "hash2"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that are nearly the same within their label, so that one of each can be kept."""
    return near_copies(read_table(spark, data_dir, "embeddings"))
