"""Mending the structure of conversations with the fewest changes.

A whole conversation is an optional system turn followed by pairs of a user's and
an assistant's turn. To mend one, turns are kept, given to another speaker, deleted
or inserted, each at a whole-number cost. The ways to do so are paths through a
lattice of the turns and the speaker that is due.

The cheapest path is found by the auction algorithm for shortest paths. Every node
has a price, at first no more than its distance to the end. A path starts at a node
and grows by the cheapest next step as long as the price allows that step; where it
does not, the price rises to the cheapest step and the path gives up its last node.
When a path arrives, the prices along it are exact. Steps whose cost equals the fall
in price are tight, and every cheapest path consists of tight steps only. Of these,
the one whose letters come first is followed.

Turns are read in order, so that the texts of a long conversation are never held
together: a few bytes for each turn decide on the edits, and then the texts pass by.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newslex.llm.batches import MAX_CHARS

#: Costs of edits. A turn whose text breaks off costs one more unless it is deleted.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: What a conversation needs next: START (nothing so far), a user, an assistant, or a user if it goes on.
START, USER, ASSISTANT, MORE = range(4)
#: Who speaks, from what is needed to what is needed then. A system turn can only be kept.
NEXT = {"s": {START: USER}, "u": {START: ASSISTANT, USER: ASSISTANT, MORE: ASSISTANT}, "a": {ASSISTANT: MORE}}
DUE = ("user", "user", "assistant", "user")
AFTER = (ASSISTANT, ASSISTANT, MORE, ASSISTANT)
#: Distance to the end after the last turn: what is missing is inserted.
CLOSING = (0, 2 * INSERT, INSERT, 0)
#: Turns that are settled together, from the last ones to the first.
BLOCK = 16

WHOLE, CUT_OFF, USELESS = range(3)


def _steps(initial: str, state: int) -> list[list[tuple[str, int, int, int]]]:
    """For a speaker and a need: the steps (letter, cost, turns passed, next need) by condition of the turn."""
    insert, delete = ("I", INSERT, 0, AFTER[state]), ("D", DELETE, 1, state)
    out = []
    for extra in (0, TRUNCATED):
        keep = [("K", extra, 1, NEXT[initial][state])] if state in NEXT.get(initial, {}) else []
        out.append([delete, insert, *keep, ("R", REROLE + extra, 1, AFTER[state])])
    return [*out, [delete, insert]]


STEPS = {initial: [_steps(initial, state) for state in range(4)] for initial in ("s", "u", "a", "")}


class Lattice:
    """Prices of the nodes (turn, need) of one conversation, given (initial, condition) for every turn."""

    def __init__(self, turns: list[tuple[str, int]]):
        self.turns = turns
        self.price = [[0] * 4 for _ in turns] + [list(CLOSING)]
        self.settled = [[False] * 4 for _ in turns] + [[True] * 4]

    def steps(self, at: int, state: int) -> list[tuple[str, int, int, int]]:
        initial, condition = self.turns[at]
        return STEPS[initial][state][condition]

    def auction(self, at: int, state: int) -> None:
        """Raise prices until a path from this node arrives at a settled one; all of its nodes are settled then."""
        path = [(at, state)]
        while True:
            at, state = path[-1]
            if self.settled[at][state]:
                break
            offers = [(cost + self.price[at + passed][need], at + passed, need)
                      for _, cost, passed, need in self.steps(at, state)]
            best = min(offers)
            if self.price[at][state] < best[0]:
                self.price[at][state] = best[0]
                if len(path) > 1:
                    path.pop()
            else:
                path.append(best[1:])
        for at, state in path:
            self.settled[at][state] = True

    def settle(self) -> None:
        """Exact prices for the needs at the first turn, block by block from the end."""
        for start in range((len(self.turns) - 1) // BLOCK * BLOCK, -1, -BLOCK):
            stop = min(start + BLOCK, len(self.turns))
            least = min(self.price[stop])
            for at in range(start, stop):
                self.price[at] = [least] * 4
            for state in range(4):
                self.auction(start, state)

    def edits(self) -> tuple[int, str]:
        """Least cost, and the first in ASCII order of the cheapest sequences of edits."""
        self.settle()
        at, state, letters = 0, START, []
        while at < len(self.turns):
            for letter, cost, passed, need in self.steps(at, state):
                after = at + passed
                # A price that is not exact yet may only seem to make the step tight.
                if cost + self.price[after][need] == self.price[at][state]:
                    self.auction(after, need)
                    if cost + self.price[after][need] == self.price[at][state]:
                        break
            letters.append(letter)
            at, state = after, need
        return self.price[0][START], "".join(letters) + "I" * (CLOSING[state] // INSERT)


class Conversation:
    """Facts about the turns of one conversation, added in order."""

    def __init__(self):
        self.turns: list[tuple[str, int]] = []
        self.seen: set[str] = set()
        self.numbers: list[int] = []  # first, last and how many different
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.last = ""

    def add(self, turn: int | None, initial: str, content: str, digest: str) -> None:
        if turn is not None:
            first, last, different = self.numbers or (turn, None, 0)
            self.numbers = [first, turn, different + (turn != last)]
        if self.turns and self.last + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.last = initial
        fault = "blank" if content == "blank" else "duplicate" if digest in self.seen else content
        self.seen.add(digest)
        if fault:
            self.counts[fault] += 1
        condition = WHOLE if not fault else CUT_OFF if fault == "truncated" else USELESS
        self.turns.append((initial if initial in STEPS else "", condition))

    def gaps(self) -> int:
        return self.numbers[1] - self.numbers[0] + 1 - self.numbers[2] if self.numbers else 0


def repaired(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The turns (role, text) that the edits leave."""
    state = START
    for letter in edits:
        if letter == "I":
            yield DUE[state], ""
            state = AFTER[state]
            continue
        role, text = next(turns)
        if letter == "R":
            yield DUE[state], text
            state = AFTER[state]
        elif letter == "K":
            yield role, text
            state = NEXT[role[0]][state]


def in_order(turns: DataFrame) -> DataFrame:
    """Every conversation twice, in the order of its turns: first the facts about them, then their texts."""
    text, role, missing = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit("")), F.lit(None).cast("string")
    ending = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    content = F.when(ending == "", "blank").when(~ending.isin(".", "!", "?"), "truncated").otherwise("")
    rows = (turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                         F.coalesce(F.col("turn").cast("string"), "role", "text").isNotNull().alias("there"),
                         role.alias("role"), text.alias("text"))
            .withColumn("digest", F.md5(F.concat(F.char_length("role"), F.lit(":"), "role", "text").cast("binary")))
            .withColumn("is_text", F.explode(F.when(F.col("there"), F.array(F.lit(False), F.lit(True)))
                                             .otherwise(F.array(F.lit(False))))))
    return (rows.select("conv_id", "is_text", "turn", "digest", "there", F.when(F.col("is_text"), missing).otherwise(content).alias("content"),
                        F.when(F.col("is_text"), F.col("role")).otherwise(F.left("role", F.lit(1))).alias("role"),
                        F.when(F.col("is_text"), F.col("text")).alias("text"))
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", "is_text", F.col("turn").asc_nulls_first(), "digest"))


def repairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Conversation, int, str, Iterator[tuple[str, str]]]]:
    """For each conversation: its id, its faults, the cost and letters of the edits, and the turns that they leave."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for conv_id, own in groupby(rows, itemgetter(0)):
        facts, texts = Conversation(), iter(())
        for _, is_text, turn, digest, there, content, role, text in own:
            if is_text:
                texts = chain([(role, text)], ((row[6], row[7]) for row in own))
                break
            if there:
                facts.add(turn, role, content, digest)
        cost, edits = Lattice(facts.turns).edits()
        yield conv_id, facts, cost, edits, repaired(edits, texts)


def find_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cheapest edits, and a digest of what they leave.

    ``turns`` has the columns conv_id, turn, role and text; others are ignored.
    Returned are conv_id, ``gaps`` (missing turn numbers), the numbers of
    ``blank``, ``duplicate`` and ``truncated`` turns (each turn has one fault at
    most, the first of these), ``illegal`` neighbours, the ``cost`` and letters
    (``audit``) of the edits, and ``repaired_sha256`` over the repaired turns,
    written as role:text and joined by line feeds.

    Turns are taken by number, those without one first, and turns of equal
    number in an order that depends only on their role and text. A null role or
    text is an empty one. A row in which turn, role and text are all null, as an
    outer join leaves it, adds no turn, but keeps its conversation in the
    result. Rows without a conv_id are one conversation.
    """
    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for conv_id, facts, cost, edits, left in repairs(batches):
                digest = hashlib.sha256()
                for i, (role, text) in enumerate(left):
                    digest.update(f"{chr(10) * (i > 0)}{role}:{text}".encode())
                yield {"conv_id": conv_id, "gaps": facts.gaps(), **facts.counts, "cost": cost, "audit": edits,
                       "repaired_sha256": digest.hexdigest()}
        return in_batches(rows(), schema)

    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(
        "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
        "audit string, repaired_sha256 string")])
    return in_order(turns).mapInArrow(report, schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations once mended: conv_id, turn (from 0), role and text. See ``find_repairs``."""
    def mend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(({"conv_id": conv_id, "turn": i, "role": role, "text": text}
                           for conv_id, *_, left in repairs(batches) for i, (role, text) in enumerate(left)), schema)

    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL("turn bigint, role string, text string")])
    return in_order(turns).mapInArrow(mend, schema)


def in_batches(rows: Iterator[dict[str, object]], schema: StructType) -> Iterator[pa.RecordBatch]:
    """Arrow batches of rows, none with many more than MAX_CHARS characters."""
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow, held, size = to_arrow_schema(schema), [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(v) for v in row.values() if isinstance(v, str))
        if size > MAX_CHARS:
            yield pa.RecordBatch.from_pylist(held, arrow)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, arrow)
