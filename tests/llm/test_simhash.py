import random

import pytest
import xxhash
from pyspark.sql import functions as F

from rfmlab.llm import graph
from rfmlab.llm.graph import connected_components
from rfmlab.llm.simhash import fingerprint_text, link_fingerprints, near_duplicate_documents


def brute_components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {n: root(n) for n in nodes}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two\tTHREE four five  six ünd x"
    words = "one two three four five six ünd x".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(5)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2.5)
    assert fingerprint_text(text, 4) & (2**64 - 1) == expected
    assert fingerprint_text("A b", 4) & (2**64 - 1) == xxhash.xxh64_intdigest(b"a b", 42)
    assert fingerprint_text(None, 4) == fingerprint_text(" \n", 4) == 0
    assert fingerprint_text("É", 4) != fingerprint_text("é", 4)


def test_components_of_chains_stars_and_odd_edges(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, None), (2, 1), (2, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 150), 100)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_equal_brute_force_in_dense_and_sparse_groups(spark):
    rng = random.Random(5)
    nodes = {rng.getrandbits(63) for _ in range(40)}
    for centre in list(nodes)[:6]:
        for _ in range(40):
            value = centre
            for bit in rng.sample(range(63), rng.randint(1, 5)):
                value ^= 1 << bit
            nodes.add(value)
    chain = rng.getrandbits(63)
    for step in range(8):
        chain ^= 15 << (4 * step)
        nodes.add(chain)
    expected = brute_components(nodes, lambda a, b: (a ^ b).bit_count() <= 4)
    linked = link_fingerprints(spark.createDataFrame([(n,) for n in nodes], "fingerprint long"))
    got = dict.fromkeys(nodes) | {r.node: r.component for r in linked.collect()}
    assert {n: c if c is not None else n for n, c in got.items()} == expected
    with pytest.raises(ValueError):
        link_fingerprints(linked, 6)


def test_no_table_of_nodes_is_gathered_in_the_driver(spark, monkeypatch, capsys):
    written = graph.materialize

    def explained(df, name="table"):
        df.explain()
        return written(df, name)

    monkeypatch.setattr(graph, "materialize", explained)
    nodes = [(i << 40 | i % 7,) for i in range(300)]
    link_fingerprints(written(spark.createDataFrame(nodes, "fingerprint long"))).collect()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_documents_with_nulls_repeats_and_extra_columns(spark):
    long_text = " ".join(f"w{i}" for i in range(70_000))
    rows = [(5, None, 1), (3, "", 2), (9, "same text here", 3), (9, "same text here", 3), (8, "same  TEXT here", 4), (None, "alone", 5), (1, long_text, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component long")
    got = near_duplicate_documents(docs).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in got) == [("1", 1), ("3", 3), ("5", 3), ("8", 8), ("9", 8), ("9", 8), ("None", None)]
    assert {r.fingerprint for r in got if r.doc_id in (3, 5)} == {"0" * 16}
    assert near_duplicate_documents(docs.where(F.lit(False))).count() == 0
