"""Document quality by gradient-boosted trees over text statistics.

Trees are grown on histograms: feature values are sorted into bins, and the
best split of every node of a level comes from sums per bin. All trees have
the same depth and lie in plain arrays, so a batch of documents walks down
every tree with a few indexing steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslex.llm.batches import map_texts
from newslex.llm.folds import in_part
from newslex.llm.text_statistics import COUNTS, shares, text_statistics
from newslex.session import ensure_checkpoint_dir
from newslex.sources.tables import read_table

#: The model is trained on at most this many labelled documents.
MAX_TRAINING_ROWS = 20_000


@dataclass
class Trees:
    """Boosted trees: per tree and inner node a feature and a threshold, per leaf a value."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def train(x: np.ndarray, y: np.ndarray, n_trees: int = 80, depth: int = 4, rate: float = 0.15,
          n_bins: int = 64, smoothing: float = 5.0) -> Trees:
    """Fit trees to features ``x`` and labels ``y`` of 0 and 1 by logistic loss.

    Without rows, or with one label only, the trees are flat and the score is
    the smoothed share of label 1.
    """
    n, width = x.shape
    share = (y.sum() + 1) / (n + 2)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    trees = Trees(base, np.zeros((n_trees, inner), np.int64), np.full((n_trees, inner), np.inf),
                  np.zeros((n_trees, inner + 1)))
    if n == 0 or y.min() == y.max():
        return trees
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, n_bins)[1:-1], method="lower")) for f in range(width)]
    bins = np.stack([np.searchsorted(cuts[f], x[:, f], "left") for f in range(width)], axis=1)
    offset = np.arange(width) * n_bins
    margin = np.full(n, base)
    for tree in range(n_trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = y - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, n_nodes = 2**level - 1, 2**level
            place = ((node - first)[:, None] * (width * n_bins) + offset + bins).ravel()
            sums = [np.bincount(place, np.repeat(v, width), n_nodes * width * n_bins)
                    .reshape(n_nodes, width, n_bins).cumsum(axis=2) for v in (slope, curve)]
            gain = 0
            for side in (lambda s: s, lambda s: s[:, :, -1:] - s):
                gain = gain + side(sums[0]) ** 2 / (side(sums[1]) + smoothing)
            best = gain[:, :, :-1].reshape(n_nodes, -1).argmax(axis=1)
            for i, (f, b) in enumerate(zip(*divmod(best, n_bins - 1), strict=True)):
                trees.feature[tree, first + i] = f
                if b < len(cuts[f]):
                    trees.threshold[tree, first + i] = cuts[f][b]
            node = 2 * node + 1 + (x[np.arange(n), trees.feature[tree, node]] > trees.threshold[tree, node])
        sides = [np.bincount(node - inner, v, inner + 1) for v in (slope, curve)]
        trees.leaf[tree] = rate * sides[0] / (sides[1] + smoothing)
        margin += trees.leaf[tree][node - inner]
    return trees


def _features(texts: list[str]) -> dict[str, pa.Array]:
    counts = text_statistics(texts)
    columns = [np.log1p(counts[name]) for name in COUNTS] + list(shares(counts).values())
    table = np.stack(columns, axis=1).astype(np.float32)
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(columns)
    return {"features": pa.ListArray.from_arrays(pa.array(offsets), pa.array(table.reshape(-1)))}


def _as_matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64) if len(column) else np.zeros((0, 1))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Probability that each document has label 1: the id column and ``score``.

    The trees learn from the documents that ``labels`` marks 0 or 1. If there
    are more than ``max_training_rows``, those with the smallest hashes of
    their ids are taken, which is a random choice that never changes. Every
    document is scored from its whole text. Null and empty texts are scored
    like any text, from counts of zero. Rows that repeat an id are scored each
    on its own; null labels and labels without a document are left out. Other
    columns are ignored. Without any labels all scores are 0.5.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    described = map_texts(docs, [id_col], text_col, lambda: _features, "features array<float>").checkpoint()
    known = labels.select(id_col, F.col(label_col).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    sample = (described.join(known, id_col).orderBy(F.xxhash64(F.col(id_col)), "label")
              .limit(max_training_rows).select("features", "label").collect())
    x = np.array([r["features"] for r in sample], float) if sample else np.zeros((0, 1))
    trees = train(x, np.array([r["label"] for r in sample], float))

    def score(batches):
        for batch in batches:
            scores = pa.array(trees.score(_as_matrix(batch.column("features"))))
            yield pa.RecordBatch.from_arrays([batch.column(id_col), scores], names=[id_col, "score"])

    kind = described.schema[id_col].dataType.simpleString()
    return described.mapInArrow(score, f"`{id_col}` {kind}, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones.

    The remaining third, marked ``held_out``, shows how well the scores do on
    documents whose labels were never seen.
    """
    out = in_part("doc_id", 3, 1)
    labels = read_table(spark, data_dir, "labels").where(~out)
    scored = score_quality(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
