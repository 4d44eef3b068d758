"""Even shards of a corpus by histogram sort."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rfmlab.session import materialize

_SIGN = -(1 << 63)
#: Bits of the 128-bit sort key told apart after each round of counting.
_ROUNDS = (16, 24, 32, 40, 48, 56, 64, 80, 88, 96, 104, 112, 120, 128)
#: Rows and bytes that are numbered together in one task.
_ROWS_PER_BIN, _BYTES_PER_BIN = 50_000, 1 << 26


def _prefix(bits: int) -> list[Column]:
    """The first bits of the key as one or two integers; the halves hold signed hashes in their signed order."""
    first, second = (F.col(c).bitwiseXOR(F.lit(_SIGN)) for c in ("k1", "k2"))
    if bits <= 64:
        return [F.shiftrightunsigned(first, 64 - bits).alias("p1"), F.lit(0).cast("bigint").alias("p2")]
    return [first.alias("p1"), F.shiftrightunsigned(second, 128 - bits).alias("p2")]


def _joined(p1: int, p2: int, bits: int) -> int:
    """A counted prefix as one integer of ``bits`` bits."""
    mask = (1 << 64) - 1
    return p1 & mask if bits <= 64 else (p1 & mask) << (bits - 64) | (p2 & mask)


def find_splitters(keys: DataFrame, shards: int, tolerance: float = 0.001, group_tolerance: float = 0.1) -> list[int]:
    """Key boundaries that cut ``keys`` (``k1``, ``k2``, ``size``) into parts of nearly equal size.

    Each round counts the exact bytes between candidate boundaries, in Spark.
    A boundary is settled once the bytes between its two nearest candidates are
    below ``tolerance`` of a shard, or belong to one row, or are a group of equal
    ``k1`` below ``group_tolerance`` of a shard; the next round looks only
    between those of unsettled boundaries.  At most 65,536 counts per
    round reach the driver for the first cut and 256 or, at the step to the
    second half of the key, 65,536 per unsettled boundary afterwards.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    goals = {i: total * i / shards for i in range(1, shards)}
    found: dict[int, int] = {}
    inside: dict[int, tuple[int, int]] = {}  # unsettled boundary: its prefix and the bytes before that prefix
    before = 0
    for bits in _ROUNDS:
        rows = keys
        if before:
            wanted = {p for p, _ in inside.values()}
            split = _prefix(before)
            rows = keys.where(reduce(Column.__or__, [
                (split[0] == F.lit(_signed(p if before <= 64 else p >> (before - 64))))
                & (split[1] == F.lit(0 if before <= 64 else _signed(p & ((1 << (before - 64)) - 1))))
                for p in sorted(wanted)
            ]))
        counts = rows.groupBy(*_prefix(bits)).agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
        cells = sorted((_joined(r.p1, r.p2, bits), r.bytes, r.n) for r in counts)
        still = {}
        for i, goal in goals.items():
            if i in found:
                continue
            parent, below = inside.get(i, (0, 0))
            for cell, size, n in cells:
                if before and cell >> (bits - before) != parent:
                    continue
                if below + size >= goal:
                    if n == 1 or size <= (group_tolerance if bits == 64 else tolerance) * total / shards or bits == 128:
                        nearer_end = goal - below > size / 2
                        found[i] = (cell + nearer_end) << (128 - bits)
                    else:
                        still[i] = (cell, below)
                    break
                below += size
            else:
                found[i] = 1 << 128
        inside, before = still, bits
        if not inside:
            break
    return [found[i] for i in sorted(found)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _shard_of(splitters: list[int]) -> Column:
    """How many splitters lie at or below a row's key."""
    shard = F.lit(0)
    for s in splitters:
        if s < 1 << 128:
            first, second = (s >> 64) + _SIGN, (s & ((1 << 64) - 1)) + _SIGN
            shard = shard + ((F.col("k1") > first) | ((F.col("k1") == first) & (F.col("k2") >= second))).cast("int")
    return shard


def shard_evenly(documents: DataFrame, shards: int, overhead: int = 16, tolerance: float = 0.001) -> DataFrame:
    """Put every row into one of ``shards`` shards of nearly equal bytes, numbered within its shard.

    A row weighs the UTF-8 bytes of ``text`` plus ``overhead``; a null text has
    no bytes.  Rows are ordered by a hash of their text and then of their
    doc_id, so equal texts share a shard unless together they fill more than a
    tenth of one and a boundary falls among them.  Returns all columns plus ``size``,
    ``shard`` (from 0) and ``slot`` (from 0 without gaps within the shard);
    input columns of those names are replaced.  Null ids and repeated rows are
    placed like any others; an empty table stays empty.  Texts move between machines
    once.  Shards may stay empty if there are fewer rows than shards.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    keyed = documents.select(
        F.struct("*").alias("row"),
        F.xxhash64("text").alias("k1"),
        F.xxhash64("doc_id").alias("k2"),
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + overhead).alias("size"),
    )
    keys = materialize(keyed.select("k1", "k2", "size"), "shard-keys")
    splitters = find_splitters(keys, shards, tolerance)
    rows, held = keys.agg(F.count("*"), F.sum("size")).first()
    bins = 1 + max(rows // (shards * _ROWS_PER_BIN), (held or 0) // (shards * _BYTES_PER_BIN))

    place = [_shard_of(splitters).alias("shard"), F.pmod(F.xxhash64("k2"), F.lit(bins)).alias("bin")]
    earlier = W.partitionBy("shard").orderBy("bin").rowsBetween(W.unboundedPreceding, -1)
    starts = (
        keys.select(*place).groupBy("shard", "bin").agg(F.count("*").alias("n"))
        .select("shard", "bin", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    )
    numbered = keyed.select("row", "k1", "k2", "size", *place).withColumn(
        "rank", F.row_number().over(W.partitionBy("shard", "bin").orderBy("k1", "k2"))
    )
    kept = [F.col("row")[c].alias(c) for c in documents.columns if c not in ("size", "shard", "slot")]
    return numbered.join(starts, ["shard", "bin"]).select(*kept, "size", "shard", (F.col("start") + F.col("rank") - 1).alias("slot"))


def shard_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, with each text's size and checksum."""
    sharded = shard_evenly(spark.read.parquet(f"{tables}/documents.parquet"), 40)
    return sharded.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
