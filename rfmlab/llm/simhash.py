"""Near-duplicate documents by SimHash and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rfmlab.llm.graph import bits_apart, join_large, link_buckets
from rfmlab.session import materialize

#: Shingles whose bits are counted at once, so that long texts need no more memory.
_BLOCK = 1 << 16


def fingerprint_text(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of one text, as a signed integer.

    A-Z are lower-cased and words are separated by ASCII white space.  Each
    shingle counts as often as it occurs.  A text with fewer words than a
    shingle is one shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    digest, n = xxhash.xxh64_intdigest, len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _BLOCK):
        upto = min(n, at + _BLOCK)
        spans = zip(starts[at:upto].tolist(), ends[at + width - 1 : upto + width - 1].tolist(), strict=True)
        hashes = np.fromiter((digest(joined[s:e], 42) for s, e in spans), np.uint64, upto - at)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Fingerprint column (BIGINT) of a text column."""

    @pandas_udf("bigint")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_text(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def ball_keys(fingerprint: str) -> Column:
    """The halves of a fingerprint with none or one of their 32 bits flipped, each tagged with its half."""
    flips = F.concat(F.array(F.lit(0).cast("bigint")), F.transform(F.sequence(F.lit(0), F.lit(31)), lambda i: F.call_function("shiftleft", F.lit(1).cast("bigint"), i)))
    low = F.col(fingerprint).bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned(fingerprint, 32).bitwiseOR(F.lit(1 << 32))
    return F.concat(F.transform(flips, lambda f: low.bitwiseXOR(f)), F.transform(flips, lambda f: high.bitwiseXOR(f)))


def link_fingerprints(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Components of distinct 64-bit fingerprints that differ in few bits.

    Takes a BIGINT column ``fingerprint``; returns ``node`` and ``component``
    of those linked to another.  Of two fingerprints at most five bits apart,
    one half differs in two bits at most, so their balls of radius one around
    that half meet: each fingerprint is filed under the 66 keys of its balls,
    and members of a bucket are verified on all 64 bits.
    """
    if not 0 <= max_distance <= 5:
        raise ValueError("two halves with balls of radius one find distances from 0 to 5")
    nodes = fingerprints.select(F.col("fingerprint").alias("node"))
    return link_buckets(nodes, ball_keys("node"), lambda pairs: pairs.where(bits_apart("a", "b") <= max_distance))


def near_duplicate_documents(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by small distances.

    Takes ``doc_id`` and ``text`` (other columns are ignored); returns
    ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest doc_id of the group.  Null and blank texts have fingerprint zero
    and link like any other; repeated rows stay repeated; rows without doc_id
    get the smallest id of their group, or null if it has none.
    """
    marked = materialize(documents.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    lowest = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest"))
    linked = link_fingerprints(lowest.select("fingerprint"), max_distance)
    grouped = join_large(lowest, linked, lowest.fingerprint == linked.node, "left").select("fingerprint", "lowest", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("lowest").alias("component_id"))
    groups = join_large(grouped, smallest, "component").select("fingerprint", "component_id")
    return join_large(marked, groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Keep one row of each near-duplicate group: the smallest doc_id, rows without one last.

    Rows are told apart by doc_id and text, so ids may be null or repeated.
    Groups are those of ``near_duplicate_documents``; all columns stay.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_key"))
    marked = materialize(documents.select(order.alias("row"), simhash(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    first = marked.groupBy("fingerprint").agg(F.min("row").alias("row"))
    linked = link_fingerprints(first.select("fingerprint"), max_distance)
    group = F.coalesce("component", "fingerprint")
    kept = join_large(first, linked, first.fingerprint == linked.node, "left").groupBy(group.alias("group")).agg(F.min("row").alias("row")).select("row.*")
    same = documents.doc_id.eqNullSafe(kept.doc_id) & (F.xxhash64(documents.text) == kept.text_key)
    rows = documents.join(kept, same, "left_semi").withColumn("_text_key", F.xxhash64("text"))
    return rows.dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most four bits apart."""
    return near_duplicate_documents(spark.read.parquet(f"{tables}/documents.parquet"))
