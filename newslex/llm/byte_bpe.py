"""Byte-level BPE: texts to token ids and back.

A tokenizer file lists merges of token pairs in order of priority. A text is
split into short words; each word starts as single bytes, and the adjacent
pair with the lowest rank is merged until no pair has one. The word's parts
and the ranks of its neighbouring pairs lie in two short lists: finding the
lowest rank is one scan, and a merge deletes one entry and refreshes two.
Words repeat, so each task keeps the ids of the words it has met.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from array import array
from functools import lru_cache

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslex.llm.batches import map_texts
from newslex.sources.tables import read_table

NO_RANK = 1 << 62
ID_MASK = (1 << 32) - 1
SHORT_WORD = 200
KEPT_WORDS = 400_000


def default_tokenizer() -> str:
    """Path of the byte-level BPE vocabulary in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordIds(dict):
    """Ids of words as little-endian 32-bit integers, encoded when first asked for."""

    def __init__(self, bpe: ByteBpe):
        self.bpe = bpe

    def __missing__(self, word: str) -> bytes:
        data = word.encode()
        if len(data) > SHORT_WORD:
            return self.bpe.merge_long(data)
        if len(self) >= KEPT_WORDS:
            self.clear()
        ids = self[word] = self.bpe.merge_short(data)
        return ids


class ByteBpe:
    """A byte-level BPE vocabulary read from the JSON text of a tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, letters = spec["model"], byte_letters()
        if spec["normalizer"] or model["type"] != "BPE" or any(
                t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("only plain byte-level BPE files are supported")
        vocab = model["vocab"]
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        #: For a pair of ids, the merge's rank above the merged token's id.
        self.merges = {vocab[a] << 32 | vocab[b]: rank << 32 | vocab[a + b]
                       for rank, (a, b) in enumerate(pairs)}
        self.token_bytes = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes |= {i: token.encode() for token, i in self.added.items()}
        self.added_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")"
        ) if self.added else None
        self.newer = newer_letters(definition)
        self.beyond_latin = re.compile("[^\0-\u024f]").search
        self.latin_words = re.compile(word_pattern(LATIN_LETTERS, LATIN_NUMBERS, LATIN_SPACE)).findall
        anywhere = regex.compile(word_pattern())
        self.all_words, self.all_words_in = anywhere.findall, anywhere.finditer
        self.ids = WordIds(self)

    def merge_short(self, data: bytes) -> bytes:
        merge_of = self.merges.get
        parts = [self.byte_ids[b] for b in data]
        ranks = [merge_of(a << 32 | b, NO_RANK) for a, b in zip(parts, parts[1:], strict=False)]
        while ranks and (lowest := min(ranks)) != NO_RANK:
            i = ranks.index(lowest)
            parts[i] = lowest & ID_MASK
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = merge_of(parts[i] << 32 | parts[i + 1], NO_RANK)
            if i:
                ranks[i - 1] = merge_of(parts[i - 1] << 32 | parts[i], NO_RANK)
        return array("I", parts).tobytes()

    def merge_long(self, data: bytes) -> bytes:
        """The same merges for a long word, where scanning all ranks would be slow.

        Candidate pairs wait in a heap; entries whose parts have changed are
        skipped when they come up.
        """
        merges = self.merges
        parts: list[int | None] = [self.byte_ids[b] for b in data]
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        waiting: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                pair = parts[i] << 32 | parts[after[i]]
                if (found := merges.get(pair)) is not None:
                    heapq.heappush(waiting, (found, i, pair))

        for i in range(len(parts)):
            offer(i)
        while waiting:
            merge, i, pair = heapq.heappop(waiting)
            j = after[i]
            if parts[i] is None or j >= len(parts) or parts[i] << 32 | parts[j] != pair:
                continue
            parts[i], parts[j] = merge & ID_MASK, None
            after[i] = after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return array("I", [p for p in parts if p is not None]).tobytes()

    def words(self, text: str) -> list[str]:
        if not self.beyond_latin(text):
            return self.latin_words(text)
        # Newer characters become punctuation for the split; positions stay the same.
        if found := self.newer.intersection(text):
            plain = text.translate(dict.fromkeys(map(ord, found), "."))
            return [text[m.start():m.end()] for m in self.all_words_in(plain)]
        return self.all_words(text)

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        ids = self.ids
        if self.added_pattern is None or not self.added_pattern.search(text):
            return b"".join([ids[w] for w in self.words(text)])
        out = []
        for piece in self.added_pattern.split(text):
            if piece in self.added:
                out.append(array("I", [self.added[piece]]).tobytes())
            else:
                out += [ids[w] for w in self.words(piece)]
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are no valid UTF-8 become U+FFFD."""
        token_bytes = self.token_bytes
        return b"".join([token_bytes[i] for i in array("I", ids)]).decode("utf-8", "replace")


#: Letters, numbers and white space up to U+024F, for which the faster standard patterns do.
LATIN_LETTERS = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
LATIN_NUMBERS = "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
LATIN_SPACE = r"\t-\r \u0085\u00a0"


def word_pattern(letters: str = r"\p{L}", numbers: str = r"\p{N}", space: str = r"\s") -> str:
    """The pattern that splits a text into words before merging."""
    return (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+"
            rf"| ?[^{space}{letters}{numbers}]+|[{space}]+(?![^{space}])|[{space}]+")


def newer_letters(definition: str) -> set[str]:
    """Letters and numbers younger than the tokenizer library's Unicode tables.

    The library splits words at them as at punctuation. Only characters that
    Python's tables do not know can be among them, so those are asked for.
    """
    from tokenizers import Tokenizer

    split = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
    everything = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    return {c for c in regex.findall(r"[\p{L}\p{N}]", everything)
            if unicodedata.category(c) == "Cn" and len(split("." + c)) == 1}


@lru_cache(maxsize=2)
def load_bpe(definition: str) -> ByteBpe:
    return ByteBpe(definition)


def encode_and_decode(docs: DataFrame, keys: list[str], tokenizer_file: str | None = None,
                      text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text that those ids give back.

    Returns the ``keys`` columns, ``token_ids`` (binary: little-endian
    unsigned 32-bit integers) and ``decoded``. A null or empty text has no
    tokens and decodes to an empty text. Repeated rows are encoded each on
    its own. The tokenizer file is read once on the driver and broadcast; its
    size does not depend on the data.
    """
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def make():
        bpe = load_bpe(definition.value)

        def run(texts: list[str]) -> dict[str, list]:
            ids = [bpe.encode(t) for t in texts]
            return {"token_ids": ids, "decoded": [bpe.decode(i) for i in ids]}

        return run

    return map_texts(docs, keys, text_col, make, "token_ids binary, decoded string")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the decoded text.

    Equal digests in two corpora, or before and after a change of tokenizer
    code, show that texts encode alike without storing the tokens.
    """
    coded = encode_and_decode(read_table(spark, data_dir, "documents"), ["doc_id"])
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
