"""Purchase statistics: orders, customers, revenue and best-selling products.

Everything is one pass of partial-then-final aggregation. The per-product
counts are combined map-side, so a product that makes a large share of all
purchases costs one row per map task, not one row per purchase.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def product_counts(purchases: DataFrame) -> DataFrame:
    """Rows per product: ``(product, n_orders)``."""
    return purchases.groupBy("product").agg(F.count(F.lit(1)).alias("n_orders"))


def top_products(purchases: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most purchased products, ties to the smaller product string, ranked 1..k.

    Planned as a global top-k (``TakeOrderedAndProject``) over the small
    per-product table: each map task keeps only its own best ``k``.
    """
    counts = product_counts(purchases).orderBy(F.desc("n_orders"), F.asc("product")).limit(k)
    w = Window.orderBy(F.desc("n_orders"), F.asc("product"))
    return counts.select(F.row_number().over(w).cast("int").alias("rank"), "product", "n_orders")


def purchase_summary(purchases: DataFrame, approx_customers: bool = False, rsd: float = 0.01) -> DataFrame:
    """One row: ``n_orders, n_customers, revenue, top_product, top_count``.

    Revenue is the exact decimal sum (0 for no rows). The top product has the
    most rows, ties to the smallest string. With ``approx_customers`` the
    distinct customer count is a HyperLogLog estimate, from one sketch per product, with relative standard
    deviation ``rsd``; the default 1% keeps it well inside a 5% error bound
    while avoiding the shuffle of every distinct customer key.
    """
    if approx_customers:
        size = F.lit(math.ceil(2 * math.log2(1.04 / rsd)))  # log2 of the registers that give this deviation
        per_product = purchases.groupBy("product").agg(
            F.count(F.lit(1)).alias("n"), F.sum("amount").alias("revenue"), F.hll_sketch_agg("customer", size).alias("seen")
        )
        top = F.min(F.struct((-F.col("n")).alias("neg_n"), "product")).alias("_top")
        return per_product.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_orders"),
            F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("seen")), F.lit(0)).cast("bigint").alias("n_customers"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"), top,
        ).select("n_orders", "n_customers", "revenue", F.col("_top.product").alias("top_product"),
                 (-F.col("_top.neg_n")).cast("bigint").alias("top_count"))
    # One aggregation over two grouping sets: per product (rows, revenue) and
    # per customer (presence). The input is computed once and shuffled once;
    # partial aggregation runs map-side for both sets.
    parts = purchases.groupingSets([["product"], ["customer"]], "product", "customer").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("revenue"),
        F.grouping("customer").alias("_by_product"),
    )
    by_product = F.col("_by_product") == 1
    totals = parts.agg(
        F.coalesce(F.sum(F.when(by_product, F.col("n"))), F.lit(0)).cast("bigint").alias("n_orders"),
        F.count(F.when(~by_product & F.col("customer").isNotNull(), F.lit(1))).alias("n_customers"),
        F.coalesce(F.sum(F.when(by_product, F.col("revenue"))), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.min(F.when(by_product, F.struct((-F.col("n")).alias("neg_n"), F.col("product").alias("product"))))
        .alias("_top"),
    )
    return totals.select(
        "n_orders", F.col("n_customers").cast("bigint"), "revenue",
        F.col("_top.product").alias("top_product"),
        (-F.col("_top.neg_n")).cast("bigint").alias("top_count"),
    )


def summary_from_parts(per_product: DataFrame, customers: DataFrame) -> DataFrame:
    """The one-row summary from ``(product, n, revenue)`` rows and a one-row ``c`` customer count.

    Kept apart so that pre-aggregated parts (for example those written by a
    streaming job) give the same statistics as the raw purchases.
    """
    totals = per_product.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("product").alias("product"))).alias("_top"),
    )
    return totals.select(
        "n_orders",
        customers.scalar().cast("bigint").alias("n_customers"),
        "revenue",
        F.col("_top.product").alias("top_product"),
        (-F.col("_top.neg_n")).cast("bigint").alias("top_count"),
    )


def customer_summary(purchases: DataFrame) -> DataFrame:
    """Per customer: ``(customer, n_orders, n_products, revenue)``.

    ``n_orders`` counts rows, ``n_products`` distinct product strings and
    ``revenue`` is the exact decimal sum, refunds included. The distinct
    count is planned as an aggregate on (customer, product) first, so even a
    customer with a third of all rows is spread over many tasks before the
    per-customer step, which then sees one row per product.
    """
    return purchases.groupBy("customer").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_orders"),
        F.count_distinct("product").cast("bigint").alias("n_products"),
        F.sum("amount").cast("decimal(28,2)").alias("revenue"),
    )


def star_purchases(lineitem: DataFrame, orders: DataFrame, part: DataFrame) -> DataFrame:
    """Purchases from order tables: one per line item with a matching order and part.

    Only the four needed columns are read from each table, so the Parquet
    scans prune the rest. Both joins are inner equi-joins; adaptive execution
    turns the part join into a broadcast when the part table is small enough.
    """
    li = lineitem.select("l_orderkey", "l_partkey", "l_extendedprice")
    o = orders.select(F.col("o_orderkey"), F.col("o_custkey"))
    p = part.select(F.col("p_partkey"), F.col("p_name"))
    return (
        li.join(o, li.l_orderkey == o.o_orderkey)
        .join(p, li.l_partkey == p.p_partkey)
        .select(
            F.col("o_custkey").cast("string").alias("customer"),
            F.col("p_name").alias("product"),
            F.col("l_extendedprice").cast("decimal(18,2)").alias("amount"),
        )
    )
