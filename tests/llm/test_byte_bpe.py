"""Token ids equal those of the tokenizers library, and decode to the same text."""

import random

from tokenizers import Tokenizer

from newslex.llm.byte_bpe import default_tokenizer, encode_and_decode

ODD = [None, "", " ", "\n\n \t x", "it's  I'll 'S", "a<|endoftext|> b", "é́ ß 漢字かな 🙂🙂", "՘\U000323b0 1٥²",
       "\x00\x1c\x85\xa0 ", "ab" * 5000, "=" * 3000 + " " * 3000, "word " * 20_000]


def test_equals_library(make_docs):
    rng = random.Random(5)
    pool = [chr(c) for c in [*range(0x250), 0x558, 0x4E00, 0x10D40, 0x1F600, 0x301]]
    texts = ODD + ["".join(rng.choices(pool + list("  'st\n") * 60, k=rng.randint(1, 60))) for _ in range(400)]
    rows = encode_and_decode(make_docs(list(enumerate(texts))), ["doc_id"]).collect()
    library = Tokenizer.from_file(default_tokenizer())
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert bytes(row["token_ids"]) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False) == text


def test_repeated_rows_and_empty_table(make_docs):
    rows = encode_and_decode(make_docs([(1, "a b"), (1, "a b"), (None, "c")]), ["doc_id"]).collect()
    assert sorted(r["decoded"] for r in rows) == ["a b", "a b", "c"]
    assert encode_and_decode(make_docs([]), ["doc_id"]).count() == 0
