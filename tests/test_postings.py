"""Decoding index text at its edges. All lines are made up for the test."""

from newslex.operators.index import parse_index_lines


def test_line_ends_and_counts(spark):
    lines = ["t\tf@u@1\r", "t\tf@u@1\r\r", "t\tf@u@1 ", "t\tf@u@" + "0" * 30 + "7", "t\tf@u@9223372036854775808",
             "t\tf@u;v@2;g@@3;", "t f@u@1", "t\t", "t\tf@u@x"]
    table = spark.createDataFrame([("p", i, line) for i, line in enumerate(lines)], "path string, offset bigint, line string")
    rows, rejected = parse_index_lines(table)
    assert sorted((r.offset, r.idx, r.file, r.url, r.tf) for r in rows.collect()) == [
        (0, 1, "f", "u", 1), (3, 1, "f", "u", 7), (5, 1, "f", "u;v", 2), (5, 2, "g", "", 3)]
    assert sorted(r.offset for r in rejected.collect()) == [1, 2, 4, 6, 7, 8]
