"""Tokens leave a worker in pieces, whatever the texts of a batch hold."""

import pyarrow as pa

from newslex.functions.segment import all_matches, prefix_table
from newslex.operators import tokens


def test_many_tokens_leave_in_pieces():
    texts = ["ab" * 30_000, None, "", "c"] * 5
    got = list(tokens._in_pieces([pa.array(texts)], list, lambda t: pa.array(t, pa.string())))
    assert max(len(piece.flatten()) for piece in got) < tokens.MAX_TOKENS + 60_000
    assert [row for piece in got for row in piece.to_pylist()] == [list(t or "") for t in texts]


def test_characters_in_no_word_stand_alone():
    table = prefix_table(["甲乙丙", "乙", "丁戊"])
    assert list(all_matches("甲乙丙己丁", *table, 10)) == [(10, "甲乙丙"), (11, "乙"), (13, "己"), (14, "丁")]
