import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, token_ids string, spans string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text) or (id, text, lang, source), with columns named like results."""

    def make(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else None, r[3] if len(r) > 3 else None,
                 len(r[1] or ""), "x", "y") for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make
