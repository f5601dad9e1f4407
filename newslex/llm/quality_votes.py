"""Document quality from rules that vote, weighted by how reliable they prove.

Each rule looks at one property of a text and votes good or bad, or abstains.
No labels are needed: expectation maximisation estimates from the votes alone
how each rule votes on good and on bad texts. The posterior probability of
good quality then decides, so one mistaken rule does not reject a text.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslex.llm.batches import map_texts
from newslex.llm.text_statistics import shares, text_statistics
from newslex.session import ensure_checkpoint_dir
from newslex.sources.tables import read_table

GOOD, BAD, ABSTAIN = 2, 1, 0

#: For each property: the range in which a rule votes good and the range
#: outside which it votes bad. Between them it abstains.
RULES = {
    "word_length": ((3, 15), (2, 25)),
    "symbols": ((0, 0.02), (0, 0.1)),
    "dup_lines": ((0, 0.1), (0, 0.5)),
    "repeat_words": ((0, 0.1), (0, 0.3)),
    "capitals": ((0, 0.2), (0, 0.5)),
    "letters": ((0.85, 1.5), (0.7, 2)),
    "marks": ((0, 0.05), (0, 0.2)),
    "same_words": ((0, 0.05), (0, 0.2)),
    "bare_words": ((0, 0.1), (0, 0.2)),
}

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def votes(properties: dict[str, np.ndarray]) -> np.ndarray:
    """One vote per text and rule."""
    columns = []
    for name, ((low, high), (least, most)) in RULES.items():
        x = properties[name]
        good, bad = (x >= low) & (x <= high), (x < least) | (x > most)
        columns.append(np.where(good, GOOD, np.where(bad, BAD, ABSTAIN)))
    return np.stack(columns, axis=1)


def posteriors(patterns: np.ndarray, counts: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """Probability of good quality for each pattern of votes, by expectation maximisation.

    ``patterns`` has one row per distinct pattern and ``counts`` its number of
    texts. The start is that every bad vote probably tells a bad text, which
    also fixes which of the two classes is the good one; the estimates then
    show which rules deserve it. Votes are taken as independent within a class,
    and a rule that abstains says nothing.
    """
    cast = np.stack([(patterns == v) for v in (BAD, GOOD)], axis=2).astype(float)
    chance = np.where((patterns == BAD).any(axis=1), 0.1, 0.9)
    while True:
        weight = np.stack([counts * (1 - chance), counts * chance])
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        ratio = np.einsum("cp,prv->crv", weight, cast) + 1
        ratio /= ratio.sum(axis=2, keepdims=True)
        logs = np.log(prior)[:, None] + np.einsum("crv,prv->cp", np.log(ratio), cast)
        new = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))
        if np.abs(new - chance).max(initial=0) < tolerance:
            return new
        chance = new


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Quality of each document: base counts, ``base_failed``, ``quality`` and ``kept``.

    ``quality`` is the posterior probability from the votes of RULES. A text
    fails the base test with fewer than MIN_WORDS words or with more than half
    of its words in repeated runs of three; it is kept if it passes that test
    and good quality is at least as likely as bad. Null and empty texts have
    zero counts and fail. Repeated rows are judged each on its own, and
    columns other than the two named are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    places = 3 ** np.arange(len(RULES))

    def judge(texts: list[str]) -> dict[str, np.ndarray]:
        counts = text_statistics(texts)
        return {name: counts[name] for name in BASE} | {"pattern": votes(shares(counts)) @ places}

    fields = ", ".join(f"{name} bigint" for name in (*BASE, "pattern"))
    judged = map_texts(docs, [id_col], text_col, lambda: judge, fields).checkpoint()
    # At most 3 ** len(RULES) patterns exist, whatever the number of documents.
    seen = judged.groupBy("pattern").count().collect()
    pattern = np.array([r["pattern"] for r in seen], np.int64)
    chance = posteriors(pattern[:, None] // places % 3, np.array([r["count"] for r in seen], float))
    quality = docs.sparkSession.createDataFrame(
        list(zip(pattern.tolist(), chance.tolist(), strict=True)), "pattern bigint, quality double")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return (judged.join(F.broadcast(quality), "pattern")
            .select(id_col, *BASE, failed.alias("base_failed"),
                    (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents of the corpus are fit for training, with the counts behind it."""
    return judge_quality(read_table(spark, data_dir, "documents"))
