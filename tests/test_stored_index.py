"""The stored index and its text export. All feeds are made up for the test."""

import pytest

from newslex.operators import index as ix
from newslex.plans import indexes
from newslex.sources.store import TableStore
from test_golden import DICTS, write_tables

FEED = [("/in/a b.txt", 0, "sz900001 2024-01-02 09:30 白酒增长 http://n.example/1"),
        ("/in/b@c.txt", 0, "sz900001 2024-01-02 09:30 白酒 http://n.example/2"),
        ("/in/c.txt", 0, "sz900001 2024-01-02 09:30 增长 12;http://n.example/@3;x")]


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([("/prev/0", 0, "白酒\told.txt@u@4;c.txt@u@9"), ("/prev/0", 60, "bad line")],
                          "path string, offset bigint, line string").write.parquet(f"{tmp_path}/postings_lines.parquet")
    return write_tables(spark, tmp_path, news5=FEED, dict_files=DICTS)


def test_text_export_gives_back_what_it_wrote(spark, folder):
    terms = indexes.index_text_export(spark, folder, f"{folder}/out").collect()
    merged = {tuple(r) for r in indexes.merged_postings(spark, folder).collect()}
    lines = spark.read.text(f"{folder}/out/lines").selectExpr("'p' AS path", "0L AS offset", "value AS line")
    rows, bad = ix.parse_index_lines(lines)
    written = {tuple(r) for r in rows.select("term", "file", "url", "tf").collect()}
    rejected = {tuple(r) for r in spark.read.parquet(f"{folder}/out/rejected").collect()}
    assert bad.count() == 0 and written | rejected == merged and not written & rejected
    assert {r[1] for r in rejected} == {"b@c.txt", "c.txt"}
    assert [r.term for r in terms] == sorted((r.term for r in terms), key=str.encode)
    assert (sum(r.written for r in terms), sum(r.rejected for r in terms)) == (len(written), len(rejected))


def test_stopped_update_keeps_the_old_index(spark, folder, monkeypatch):
    store = f"{folder}/store"
    first = {tuple(r) for r in indexes.index_merge(spark, folder, store).collect()}

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(ix, "upsert_files", stop)
        with pytest.raises(RuntimeError):
            indexes.index_upsert_files(spark, folder, store)
    assert {tuple(r) for r in TableStore(spark, store).read("index").collect()} == first
    updated = {tuple(r) for r in indexes.index_upsert_files(spark, folder, store).collect()}
    again = {tuple(r) for r in indexes.index_upsert_files(spark, folder, store).collect()}
    assert updated == again == {r for r in first if r[:3] != ("白酒", "c.txt", "u")}
