"""Language of documents by a recurrent network that reads bytes in both directions.

Two gated recurrent units run over the bytes of a text, one forwards and one
backwards. Their states give a language distribution for every byte, and the
mean over all bytes is the distribution for the document. The network is
trained here by backpropagation through time on short passages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslex.llm.batches import map_texts
from newslex.llm.folds import in_part
from newslex.sources.tables import read_table

UNKNOWN = "und"
#: Passages per language that the network is trained on, and their length.
PASSAGES = 500
PASSAGE_CHARS = 120
STATES = 8
#: Texts are read in pieces of this many bytes, many of them side by side.
PIECE = 96
SIDE_BY_SIDE = 4096
#: Shorter texts are filled up with spaces, in training as in use.
FILLER = ord(" ")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Gru:
    """A gated recurrent unit over bytes, for many sequences side by side.

    ``inputs`` has what each byte adds to the update gate, the reset gate and
    the new state; ``weights`` does the same for the previous state.
    """

    def __init__(self, rng: np.random.Generator):
        self.inputs = rng.normal(0, 0.3, (3 * STATES, 256)).astype(np.float32)
        self.weights = rng.normal(0, 0.3, (3 * STATES, STATES)).astype(np.float32)

    def run(self, data: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after every byte of ``data`` (steps, sequences)."""
        k = STATES
        state = np.zeros((k, data.shape[1]), np.float32)
        states = np.empty((len(data), *state.shape), np.float32)
        for t, step in enumerate(data):
            new = self.inputs.take(step, axis=1)
            past = self.weights @ state
            gates = _sigmoid(new[:2 * k] + past[:2 * k])
            fresh = np.tanh(new[2 * k:] + gates[k:] * past[2 * k:])
            if trace is not None:
                trace.append((state, gates, past[2 * k:], fresh))
            state = states[t] = fresh + gates[:k] * (state - fresh)
        return states

    def gradients(self, data: np.ndarray, trace: list, slope: np.ndarray) -> list[np.ndarray]:
        """Gradients of inputs and weights, given those of the states."""
        k = STATES
        back = np.zeros_like(slope[0])
        by_weights = np.zeros_like(self.weights)
        by_step = np.empty((len(data), 3 * k, data.shape[1]), np.float32)
        for t in range(len(data) - 1, -1, -1):
            state, gates, past, fresh = trace[t]
            update, reset = gates[:k], gates[k:]
            back = back + slope[t]
            by_step[t, 2 * k:] = by_fresh = back * (1 - update) * (1 - fresh**2)
            by_step[t, :k] = back * (state - fresh) * update * (1 - update)
            by_step[t, k:2 * k] = by_fresh * past * reset * (1 - reset)
            by_past = np.concatenate([by_step[t, :2 * k], by_fresh * reset])
            by_weights += by_past @ state.T
            back = back * update + self.weights.T @ by_past
        flat = data.ravel()
        by_inputs = np.stack([np.bincount(flat, by_step[:, i].ravel(), 256) for i in range(3 * k)])
        return [by_inputs.astype(np.float32), by_weights]


@dataclass
class LanguageModel:
    languages: list[str]
    forwards: Gru
    backwards: Gru
    output: np.ndarray

    def positions(self, data: np.ndarray, traces: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """States and language probabilities at every byte: (steps, values, sequences)."""
        ahead, behind = traces or (None, None)
        states = np.concatenate([self.forwards.run(data, ahead), self.backwards.run(data[::-1], behind)[::-1],
                                 np.ones((len(data), 1, data.shape[1]), np.float32)], axis=1)
        raised = np.exp(np.clip(self.output @ states, -60, 60))
        return states, raised / raised.sum(axis=1, keepdims=True)

    def documents(self, texts: list[str]) -> np.ndarray:
        """Mean language probabilities of each text over all its bytes."""
        coded = [t.lower().encode() for t in texts]
        size = np.array([len(c) for c in coded], np.int64)
        data = np.frombuffer(b"".join(coded) + bytes(PIECE), np.uint8)
        pieces = -(-size // PIECE)
        text = np.repeat(np.arange(len(texts)), pieces)
        place = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PIECE
        start = (np.cumsum(size) - size)[text] + place
        length = np.minimum(size[text] - place, PIECE)
        sums = np.zeros((len(texts), len(self.languages)))
        steps = np.arange(PIECE)[:, None]
        for i in range(0, len(text), SIDE_BY_SIDE):
            part = slice(i, i + SIDE_BY_SIDE)
            inside = steps < length[part]
            _, chances = self.positions(np.where(inside, data[start[part] + steps], FILLER))
            summed = np.einsum("tcn,tn->nc", chances, inside.astype(np.float32))
            for c in range(sums.shape[1]):
                sums[:, c] += np.bincount(text[part], summed[:, c], len(texts))
        return sums / np.maximum(size, 1)[:, None]


def train(texts: list[str], languages: list[str], steps: int = 300, batch: int = 128, rate: float = 0.03,
          seed: int = 7) -> LanguageModel:
    """Fit a model to passages and their languages by Adam.

    In each step some of the passages are cut short, so that texts of a few
    words are learned as well.
    """
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    model = LanguageModel(names, Gru(rng), Gru(rng),
                          rng.normal(0, 0.3, (len(names), 2 * STATES + 1)).astype(np.float32))
    data = np.stack([np.frombuffer(t.lower().encode()[:PIECE].ljust(PIECE, b" "), np.uint8) for t in texts], axis=1)
    truth = np.eye(len(names), dtype=np.float32)[[names.index(x) for x in languages]].T
    weights = [model.forwards.inputs, model.forwards.weights, model.backwards.inputs, model.backwards.weights,
               model.output]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        chosen = rng.integers(0, data.shape[1], batch)
        length = np.where(rng.random(batch) < 0.5, rng.integers(6, PIECE, batch), PIECE)
        inside = np.arange(PIECE)[:, None] < length
        x, traces = np.where(inside, data[:, chosen], FILLER), ([], [])
        states, chances = model.positions(x, traces)
        slope = (chances - truth[:, chosen]) * (inside / length / batch)[:, None].astype(np.float32)
        by_states = np.einsum("cs,tcn->tsn", model.output, slope)
        gradients = [*model.forwards.gradients(x, traces[0], by_states[:, :STATES]),
                     *model.backwards.gradients(x[::-1], traces[1], by_states[::-1, STATES:2 * STATES]),
                     np.einsum("tcn,tsn->cs", slope, states)]
        for weight, gradient, (mean, square) in zip(weights, gradients, moments, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            weight -= (rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step))
                       / (np.sqrt(square / (1 - 0.99**step)) + 1e-8))
    return model


def training_passages(docs: DataFrame, id_col: str, text_col: str, language_col: str) -> list:
    """Up to PASSAGES passages of each language, each from another document.

    The choice depends on hashes of the ids only. It first thins out every
    language to about three times as many rows, so that a common language
    gathers no more rows in a task than a rare one.
    """
    turn = F.xxhash64(F.col(id_col))
    room = F.greatest(F.char_length(text_col) - PASSAGE_CHARS, F.lit(0)) + 1
    usable = (docs.select(id_col, text_col, F.col(language_col).alias("language"))
              .where(F.col("language").isNotNull() & F.col(text_col).rlike(r"\p{L}")))
    rows = usable.groupBy("language").agg(F.count(F.lit(1)).alias("rows"))
    share = F.pmod(turn, F.lit(1 << 20)) / (1 << 20)
    passages = (usable.join(F.broadcast(rows), "language")  # one row per language
                .where(share * F.col("rows") < 3 * PASSAGES)
                .select("language", turn.alias("turn"),
                        F.substring(F.col(text_col), (F.pmod(turn, room) + 1).cast("int"), F.lit(PASSAGE_CHARS))
                        .alias("passage")))
    first = Window.partitionBy("language").orderBy("turn", "passage")
    return (passages.withColumn("place", F.row_number().over(first)).where(F.col("place") <= PASSAGES)
            .orderBy("language", "place").select("passage", "language").collect())


def detect_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     language_col: str = "lang", carry: list[str] | None = None) -> DataFrame:
    """Language of each document: the id column, ``lang_pred`` and ``score``.

    The network learns from ``labelled``, documents whose language is known.
    ``score`` is the language's mean probability over the bytes of the whole
    text. Null texts and texts without a letter get ``und`` and score 0, as do
    all texts if nothing is labelled. Rows that repeat an id are judged each on
    its own. Other columns are dropped, unless ``carry`` lists the columns to
    return instead of the id column.
    """
    passages = training_passages(labelled, id_col, text_col, language_col)
    model = train([p["passage"] for p in passages], [p["language"] for p in passages]) if passages else None

    def detect(texts: list[str]) -> dict[str, list]:
        readable = [model is not None and any(map(str.isalpha, t)) for t in texts]
        if not any(readable):
            return {"lang_pred": [UNKNOWN] * len(texts), "score": [0.0] * len(texts)}
        chances = model.documents(texts)
        best = chances.argmax(axis=1)
        return {"lang_pred": [model.languages[b] if r else UNKNOWN for b, r in zip(best, readable, strict=True)],
                "score": np.where(readable, np.clip(chances.max(axis=1), 0, 1), 0.0)}

    return map_texts(docs, carry or [id_col], text_col, lambda: detect, "lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them.

    The remaining quarter, marked ``held_out``, measures the accuracy on
    documents that the network has not seen.
    """
    docs = read_table(spark, data_dir, "documents")
    out = in_part("doc_id", 4, 2)
    return detect_languages(docs, docs.where(~out)).select(
        "doc_id", out.alias("held_out"), "lang_pred", "score")
