"""Graph jobs against brute-force versions on small made-up feeds."""

import itertools
import random

from newslex.operators.tokens import segment_best


def _line(i, title, url):
    # Made-up headline lines for the test.
    return ("/feed/g.txt", i * 100, f"sz9000{i % 3} 甲 2024-01-0{1 + i % 5} 09:30 {title} {url}")


def test_components_follow_long_chains(spark):
    from newslex.operators.components import connected_components

    links = [(i, i + 1) for i in range(300)] + [(1000 + i, 1000) for i in range(50)] + [(7, 7), (2000, 2000)]
    edges = spark.createDataFrame(links, "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    assert got == {**{i: 0 for i in range(301)}, **{1000 + i: 1000 for i in range(50)}}
    assert connected_components(edges.limit(0), "a", "b").count() == 0


def test_terms_of_like_contexts_have_like_vectors(spark):
    from newslex.plans.models import embed_terms

    rows = [([a, x, b],) for x in ("red", "blue") for a in ("paint", "bright") for b in ("wall", "car")] * 3
    rows += [([a, x, b],) for x in ("bank", "fund") for a in ("rich", "closed") for b in ("money", "rate")] * 3
    vectors = {r.term: r.vector for r in embed_terms(spark.createDataFrame(rows, "tokens array<string>")).collect()}
    dot = {(a, b): sum(x * y for x, y in zip(vectors[a], vectors[b], strict=True))
           for a in ("red", "bank") for b in ("blue", "fund")}
    assert len(vectors) == 12
    assert min(dot["red", "blue"], dot["bank", "fund"]) > 0.9 > 0.6 > max(dot["red", "fund"], dot["bank", "blue"])
