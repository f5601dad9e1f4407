"""Nearest neighbours among sparse count vectors that share common terms.

Vectors are dealt into blocks of ``BLOCK``. A term then meets itself once for
each pair of blocks, not for each pair of vectors, and each pair of blocks is a
task that adds up a small matrix of dot products while it reads the terms.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslex.operators.ordering import running
from newslex.session import ensure_checkpoint_dir

BLOCK = 256
#: Takes the place of a term in the rows that carry squared norms. No term is empty.
NORM = ""


def _dense(slots: pa.ListArray, values: pa.ListArray) -> np.ndarray:
    """One row of ``BLOCK`` whole numbers for each term."""
    matrix = np.zeros((len(slots), BLOCK), np.int64)
    terms = np.repeat(np.arange(len(slots)), slots.value_lengths().to_numpy())
    matrix[terms, slots.flatten().to_numpy()] = values.flatten().to_numpy()
    return matrix


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact dot products of the columns; floating point is faster and exact below 2^53."""
    if len(left) * int(left.max(initial=0)) * int(right.max(initial=0)) < 2**53:
        return (left.T.astype(float) @ right.astype(float)).astype(np.int64)
    return left.T @ right


def _closest(dots: np.ndarray, norms: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """For each row of ``dots`` its ``k`` best columns by dot * dot / norm, ties to the first: row, column, dot."""
    about = dots.astype(float) ** 2 / np.maximum(norms, 1)
    # Rounding can't move a score by as much as this margin, so no true neighbour is left out.
    least = np.partition(about, BLOCK - k, axis=1)[:, BLOCK - k] * (1 - 1e-9)
    for row in np.flatnonzero(dots.any(axis=1)):
        near = np.flatnonzero((about[row] >= least[row]) & (dots[row] > 0))
        exact = ((-Fraction(int(dots[row, c]) ** 2, int(norms[c])), int(c)) for c in near)
        yield from ((int(row), c, int(dots[row, c])) for _, c in nsmallest(k, exact))


def _block_neighbours(k: int) -> Callable:
    def neighbours(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = (part.as_py() for part in key)
        dots = np.zeros((BLOCK, BLOCK), np.int64)
        norms = {}
        for batch in batches:
            is_norm = np.array([t == NORM for t in batch.column("term").to_pylist()])
            left, right = (_dense(batch.column(f"slots_{x}"), batch.column(f"values_{x}")) for x in "ab")
            if is_norm.any():
                norms = {"a": left[is_norm][0], "b": right[is_norm][0]}
            dots += _products(left[~is_norm], right[~is_norm])
        if a == b:
            np.fill_diagonal(dots, 0)
        found = [(a * BLOCK + i, b * BLOCK + j, dot) for i, j, dot in _closest(dots, norms["b"], k)]
        if a != b:
            found += [(b * BLOCK + j, a * BLOCK + i, dot) for j, i, dot in _closest(dots.T, norms["a"], k)]
        numbers = np.array(found, np.int64).reshape(-1, 3)
        yield pa.RecordBatch.from_arrays([pa.array(numbers[:, i]) for i in range(3)], ["number", "other", "dot"])

    return neighbours


def neighbour_candidates(counts: DataFrame, k: int) -> DataFrame:
    """Pairs of codes that hold the ``k`` nearest ones of each code by cosine: code, other, dot, norm2, other_norm2.

    ``counts`` has one row (code, term, freq) for each code and term. For each
    code come its ``k`` nearest ones in every block, ties to the smaller code,
    so the nearest of all are among them. Squared norms must fit a bigint.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    # Written once, as it is read for the norms and for the blocks.
    counts = counts.select("code", "term", "freq").checkpoint()
    norms = counts.groupBy("code").agg(F.sum(F.col("freq") * F.col("freq")).alias("norm2"))
    codes = running(norms, [F.col("code")], {"number": "*"}).withColumn("number", F.col("number") - 1)
    place = [F.floor(F.col("number") / BLOCK).alias("block"), (F.col("number") % BLOCK).cast("int").alias("slot")]
    entries = (counts.join(codes, "code").select(*place, "term", F.col("freq").alias("value"))
               .unionByName(codes.select(*place, F.lit(NORM).alias("term"), F.col("norm2").alias("value"))))
    blocks = entries.groupBy("block", "term").agg(F.collect_list(F.struct("slot", "value")).alias("entries"))
    left, right = (blocks.select("term", F.col("block").alias(f"block_{x}"), F.col("entries.slot").alias(f"slots_{x}"),
                                 F.col("entries.value").alias(f"values_{x}")) for x in "ab")
    near = (left.join(right, "term").where(F.col("block_a") <= F.col("block_b")).groupBy("block_a", "block_b")
            .applyInArrow(_block_neighbours(k), "number bigint, other bigint, dot bigint"))
    others = codes.select(F.col("number").alias("other"), F.col("code").alias("other_code"), F.col("norm2").alias("other_norm2"))
    return near.join(codes, "number").join(others, "other").select(
        "code", F.col("other_code").alias("other"), "dot", "norm2", "other_norm2")
