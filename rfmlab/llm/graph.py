"""Connected components and bucket linking with DataFrame operations only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rfmlab.session import materialize


def join_large(left: DataFrame, right: DataFrame, on: str | Column, how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the data, by shuffling them.

    Files of a few MB may hold millions of ids, and more once they are exploded
    into keys.  Spark, which goes by the files' size, would gather such a table
    in the driver to send it to all executors.
    """
    return left.join(right.hint("merge"), on, how)


def _star_step(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step; every edge points from a larger to a smaller node."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = (
        join_large(both.where("b > a"), lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    )
    lowest = large.groupBy("a").agg(F.min("b").alias("m"))
    return (
        join_large(large, lowest, "a")
        .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        .select("e.*")
        .where("a <> b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node in ``edges`` (columns ``a``, ``b``).

    Returns ``node`` and ``component``.  Self-loops, repeated edges and edges
    with a null end are harmless: an edge with a null end links nothing.
    Large-star and small-star steps alternate until the edges stop changing;
    each step's table is written to the shared folder, so lineage stays short
    and lost executors cost one step at most.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("real"))
    edges = materialize(edges.where("real").drop("real").distinct(), "edges")
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        edges = materialize(_star_step(edges), "edges")
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)


def link_buckets(
    nodes: DataFrame, keys: Column, close: Callable[[DataFrame], DataFrame], may_link: Callable[[Column, Column], Column] | None = None
) -> DataFrame:
    """Components of nodes that share a bucket and pass a check.

    ``nodes`` has distinct values ``node``, and ``keys`` is the array of each
    one's buckets; ``close`` takes pairs (``a``, ``b``) and returns those that
    truly link.  ``may_link`` is a cheap condition on the column ``facts`` of
    two nodes that all linked pairs meet; others never reach ``close``.
    Returns ``node`` and ``component`` of linked nodes.

    Emitting all pairs of a bucket would be quadratic in dense groups.  So each
    member is first checked against its bucket's smallest member, which joins
    dense groups at linear cost.  Afterwards only buckets that hold several
    components can still add anything, and in them only pairs with at least one
    member outside the bucket's main component.  No link between different
    components is missed.
    """
    filed = nodes.select("node", F.explode(F.array_distinct(keys)).alias("key"))
    stars = (
        filed.withColumn("lead", F.min("node").over(W.partitionBy("key"))).where("node <> lead")
        .select(F.col("lead").alias("a"), F.col("node").alias("b")).distinct()
    )
    if may_link:
        a, b = (nodes.select(F.col("node").alias(side), F.col("facts").alias(f"facts_{side}")) for side in "ab")
        stars = join_large(join_large(stars, a, "a"), b, "b").where(may_link(F.col("facts_a"), F.col("facts_b"))).select("a", "b")
    first = materialize(connected_components(close(stars)), "components")

    placed = materialize(join_large(nodes, first, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed")
    members = placed.select("node", "component", F.explode(F.array_distinct(keys)).alias("key"))
    several = members.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most").select("key")
    mixed = materialize(join_large(members, several, "key"), "mixed")
    main = mixed.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    marked = join_large(mixed, main, "key")
    facts = []
    if may_link:
        marked, facts = join_large(marked, placed.select("node", "facts"), "node"), ["facts"]
    inner, outer = marked.alias("x"), marked.where("component <> main").select("key", "node", "component", *facts).alias("y")
    beyond = (F.col("x.component") != F.col("y.component")) & ((F.col("x.component") == F.col("x.main")) | (F.col("x.node") > F.col("y.node")))
    if may_link:
        beyond &= may_link(F.col("x.facts"), F.col("y.facts"))
    pairs = join_large(inner, outer, (F.col("x.key") == F.col("y.key")) & beyond).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    rest = close(pairs).select("a", "b")
    return connected_components(first.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(rest))


def bits_apart(a: str, b: str) -> Column:
    """Hamming distance of two BIGINT columns."""
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))
