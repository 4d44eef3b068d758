from collections import Counter, defaultdict

from pyspark.sql import functions as F

from rfmlab.llm.sharding import shard_evenly


def placed(docs, shards, **options):
    rows = shard_evenly(docs, shards, **options).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) <= set(range(shards))
    return rows


def test_shards_have_nearly_equal_bytes_with_a_third_of_copies(spark):
    rows = [(i, "copied text " * 5 if i % 3 == 0 else f"own {i} " * (1 + i * 7 % 50)) for i in range(6000)]
    got = placed(spark.createDataFrame(rows, "doc_id long, text string"), 7)
    assert sorted((r.doc_id, r.text) for r in got) == rows
    assert all(r["size"] == len(r.text.encode()) + 16 for r in got)
    sizes = Counter()
    for r in got:
        sizes[r.shard] += r["size"]
    mean = sum(sizes.values()) / 7
    assert len(sizes) == 7 and max(abs(s - mean) for s in sizes.values()) < 0.01 * mean


def test_small_groups_of_equal_texts_stay_together(spark):
    rows = [(i, f"group {i // 3}") for i in range(9000)]
    shards = defaultdict(set)
    for r in placed(spark.createDataFrame(rows, "doc_id long, text string"), 5, tolerance=0.01):
        shards[r.text].add(r.shard)
    assert sum(len(s) > 1 for s in shards.values()) == 0


def test_large_texts_that_are_equal_stay_together(spark):
    rows = [(i, f"text {i // 2} " * 500) for i in range(400)]
    shards, sizes = defaultdict(set), Counter()
    for r in placed(spark.createDataFrame(rows, "doc_id long, text string"), 8):
        shards[r.text].add(r.shard)
        sizes[r.shard] += r["size"]
    assert max(map(len, shards.values())) == 1 and max(sizes.values()) < 1.1 * sum(sizes.values()) / 8


def test_odd_rows(spark):
    rows = [(None, None, 1), (1, "", 2), (1, "", 2), (1, "", 2), (2, "x" * 3_000_000, 3), (None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    got = placed(docs, 4)
    assert Counter((r.doc_id, r.text) for r in got) == Counter(r[:2] for r in rows)
    assert got[0].asDict().keys() == {"doc_id", "text", "size", "shard", "slot"}
    assert placed(docs.where(F.lit(False)), 4) == []
