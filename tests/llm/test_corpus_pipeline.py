"""The stages keep clean documents and act on what they find. All texts are made up for the test."""

import random

from newslex.llm.byte_bpe import load_bpe, default_tokenizer


def test_stages_end_to_end(spark, make_docs, tmp_path):
    import corpus_pipeline

    rng = random.Random(1)
    names = ["aba", "bab", "aab", "bba"], ["xyx", "yyx", "xxy", "yxy"]

    def prose(i):
        return " ".join(rng.choice(names[i % 2]) + rng.choice("abcdefgh") + rng.choice("mnopqrs") for _ in range(80))

    clean = [(i, prose(i), ("left", "right")[i % 2], f"owner{i % 3}") for i in range(40)]
    passage = prose(1)
    rows = clean + [
        (100, None), (101, "12 34"), (None, prose(0)),
        (110, clean[0][1], "left", "owner1"), (111, clean[1][1] + " end", "right", "owner2"),
        (120, prose(1) + " " + " ".join(passage.split()[5:20]), None, "owner1"),
        (130, prose(0) + " password=hunter22secret", "left", "owner2")]
    make_docs(rows).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {*range(40), 130}
    assert all(got[i]["text"] == text for i, text, _, _ in clean)
    assert got[130]["text"].endswith(" password=[secret]")
    with open(default_tokenizer(), encoding="utf-8") as f:
        bpe = load_bpe(f.read())
    assert all(bpe.decode(bytes(r["token_ids"])) == r["text"] for r in got.values())


def test_texts_stay_if_no_language_is_known(spark, make_docs):
    from corpus_pipeline import keep_known_languages

    docs = make_docs([(1, "Some words."), (2, "12 34"), (3, None), (None, "More words.")])
    assert [(r["doc_id"], r["lang"]) for r in keep_known_languages(spark, docs, "").collect()] == [(1, None)]
