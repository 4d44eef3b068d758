"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(clean: DataFrame, products_per_part: int = 200) -> DataFrame:
    """Every pair of products that share an invoice, with support, confidence and lift.

    A basket is an invoice number with its distinct products.  A large basket is
    cut into parts of about ``products_per_part`` products, and each two parts
    are paired in a task of their own, so that one giant basket is spread over
    the cluster.  Pairs are counted before they are shuffled.
    """
    items = clean.where("invoice_no IS NOT NULL").select("invoice_no", F.col("stock_code").alias("product")).distinct()
    sizes = items.groupBy("invoice_no").agg(F.ceil(F.count("*") / products_per_part).cast("int").alias("parts"))
    parts = items.join(sizes, "invoice_no").groupBy("invoice_no", "parts", F.pmod(F.xxhash64("product"), "parts").cast("int").alias("part")).agg(F.collect_list("product").alias("products"))
    met = parts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).groupBy(
        "invoice_no", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b")
    ).agg(F.collect_list("products").alias("sides"))
    # A part that meets itself comes alone; two different parts are complete only if both have products.
    whole = met.where((F.col("a") == F.col("b")) | (F.size("sides") == 2))
    within = F.col("a") == F.col("b")
    pairs = F.flatten(F.transform(F.col("sides")[0], lambda x: F.transform(
        F.filter(F.element_at("sides", -1), lambda y: ~within | (y > x)), lambda y: F.struct(F.least(x, y).alias("product_a"), F.greatest(x, y).alias("product_b"))
    )))
    together = whole.select(F.explode(pairs).alias("pair")).groupBy("pair").agg(F.count("*").alias("baskets")).select("pair.*", "baskets")
    single = items.groupBy("product").agg(F.count("*").alias("n"))
    a, b = (single.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"n_{side}")) for side in "ab")
    n = sizes.agg(F.count("*")).scalar().cast("double")
    return together.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "baskets", (F.col("baskets") / n).alias("support"), (F.col("baskets") / F.col("n_a")).alias("confidence_ab"),
        (F.col("baskets") / F.col("n_b")).alias("confidence_ba"), (F.col("baskets") / n * n * n / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )
