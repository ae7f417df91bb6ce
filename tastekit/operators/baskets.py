"""Rules about products that the same customers buy."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekit.runtime import materialize

RULE_COLUMNS = "antecedent string, consequent string, n_customers long, support double, confidence double, lift double"


def basket_rules(purchases: DataFrame, least_customers: int = 5, least_percent: int = 3, least_confidence: float = 0.5) -> DataFrame:
    """Rules 'who bought ``antecedent`` also bought ``consequent``' from ``(customer, product)`` rows.

    A set of products gives rules when ``least_customers`` customers and
    ``least_percent`` percent of all customers bought all of it, at any time;
    values exactly at a limit are in. ``antecedent`` lists products in
    code-point order, joined by commas. ``support`` is the share of customers
    with the whole set, ``lift`` the confidence over the consequent's own share.

    Repeated purchases count once. Rows without a customer or product are left
    out. Without any customers there are no rules.
    """
    sold = purchases.where("customer is not null and product is not null")
    baskets = materialize(sold.groupBy("customer").agg(F.collect_set("product").alias("items")), "baskets")
    n = baskets.count()
    if n == 0:
        return purchases.sparkSession.createDataFrame([], RULE_COLUMNS)
    least = max(least_customers, ceil(least_percent * n / 100) if least_percent * n % 100 else least_percent * n // 100)
    # half a customer less, as the product of a share and n can come out just above the whole number
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / n), minConfidence=least_confidence).fit(baskets)
    n_customers = F.round(F.col("support") * n).cast("long")
    return (
        model.associationRules.where(n_customers >= least)
        .select(
            F.array_join(F.array_sort("antecedent"), ",").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
            n_customers.alias("n_customers"), "support", "confidence", "lift",
        )
    )
