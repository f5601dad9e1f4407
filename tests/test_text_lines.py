"""Loading text files by line with byte offsets. All files are made up for the test."""

from pyspark.sql import functions as F

from newslex.plans import common
from newslex.sources.tables import read_text_lines


def test_offsets_in_blocks(spark, tmp_path):
    texts = {"/a b/x+1.txt": "é\r\n\n 汉字 \u2028z\nlast", "/c/%41.txt": "\n", "/long.txt": "".join(f"line {i}\n" for i in range(3000))}
    want = []
    for path, text in texts.items():
        file = tmp_path / "tree" / path[1:]
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(text.encode())
        at = 0
        for line in text.removesuffix("\n").split("\n"):
            want.append((path, at, line))
            at += len(line.encode()) + 1
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    try:
        got = read_text_lines(spark, str(tmp_path / "tree")).select("path", "offset", "line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, got)) == sorted(want)


def test_one_large_row_group_is_dealt_out(spark, tmp_path, monkeypatch):
    rows = [("/f.txt", i * 40, f"line {i} {hash((i, 'made up'))}") for i in range(4000)]
    table = spark.createDataFrame(rows, "path string, offset bigint, line string")
    table.coalesce(1).write.parquet(str(tmp_path / "news6_lines.parquet"))
    monkeypatch.setattr(common, "MAX_LINES", 100)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2048)
    spark.conf.set("spark.sql.files.openCostInBytes", 0)
    try:
        got = common.lines(spark, str(tmp_path), "news6_lines")
        held = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
        assert sorted(map(tuple, got.collect())) == rows
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert max(held) < 200
