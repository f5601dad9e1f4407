"""Length histograms and their sums equal plain SQL over one row per document."""

import duckdb
import pandas as pd

from newslex.llm.token_lengths import LENGTH_LIMITS_SQL, length_histogram, with_limits


def test_sums_for_every_limit(spark):
    sizes = [0, 0, 3, 3, 3, 7, 12, 12, 500]
    lengths = pd.DataFrame({"n_tokens": sizes})
    counts = spark.createDataFrame(lengths).groupBy("n_tokens").count().withColumnRenamed("count", "n_docs")
    got = with_limits(counts)
    con = duckdb.connect()
    con.register("lengths", lengths)
    want = con.execute(f"SELECT {', '.join(got.columns)} FROM ({LENGTH_LIMITS_SQL}) ORDER BY 1").fetchall()
    assert [tuple(round(float(v), 9) for v in r) for r in got.orderBy("n_tokens").collect()] == [
        tuple(round(float(v), 9) for v in r) for r in want]


def test_histogram_counts_all_rows(make_docs):
    docs = make_docs([(1, None), (2, ""), (3, "the"), (3, "the"), (4, " of the")])
    assert sorted(map(tuple, length_histogram(docs).collect())) == [(0, 2), (1, 2), (2, 1)]
    assert with_limits(length_histogram(make_docs([]))).count() == 0
