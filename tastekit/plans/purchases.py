"""Purchase jobs: load the ``customer,product,amount`` lines and summarise them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastekit.operators import purchases as ops
from tastekit.operators.baskets import basket_rules
from tastekit.runtime import output_dir, read_table
from tastekit.sources.purchases import parse_purchase_lines


# Reference SQL (DuckDB dialect) over the raw tables, each a view named as its table.
# Tests run it beside the Spark jobs; it states what the jobs return, not how they run.
VALID_PURCHASES_SQL = r"""
WITH parts AS (
  SELECT line_id, string_split(line, ',') AS f FROM purchase_lines
), typed AS (
  SELECT line_id, f[1] AS customer, f[2] AS product, len(f) AS n_fields,
         regexp_replace(f[3], '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS amount_text
  FROM parts
), priced AS (
  SELECT line_id, customer, product,
         TRY_CAST(round(TRY_CAST(regexp_extract(amount_text, '^[+-]?[0-9]+(\.[0-9]{0,3})?', 0)
                                 AS DECIMAL(38,3)), 2) AS DECIMAL(18,2)) AS amount
  FROM typed
  WHERE n_fields >= 3 AND regexp_full_match(amount_text, '[+-]?[0-9]+(\.[0-9]+)?')
)
SELECT * FROM priced WHERE amount IS NOT NULL
"""

PRODUCT_COUNTS_SQL = f"""
SELECT product, count(*) AS n_orders FROM ({VALID_PURCHASES_SQL}) GROUP BY product
"""

TOP_PRODUCT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_orders DESC, product) AS INTEGER) AS rank, product, n_orders
FROM ({PRODUCT_COUNTS_SQL}) QUALIFY rank <= 1
"""

CUSTOMER_STATISTICS_SQL = f"""
SELECT customer, count(*) AS n_orders, count(DISTINCT product) AS n_products,
       CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
FROM ({VALID_PURCHASES_SQL}) GROUP BY customer
"""

# Sets grow by one product at a time, each behind the ones before it; a set keeps the customers who bought all of it.
BASKET_RULES_SQL = f"""
WITH RECURSIVE bought AS (
  SELECT DISTINCT customer, product FROM ({VALID_PURCHASES_SQL})
), n AS (
  SELECT count(DISTINCT customer) AS n FROM bought
), single AS (
  SELECT product, list(customer) AS customers FROM bought, n GROUP BY product, n
  HAVING count(*) >= 5 AND 100 * count(*) >= 3 * n
), sets AS (
  SELECT [product] AS items, customers FROM single
  UNION ALL
  SELECT list_append(items, product), list_intersect(sets.customers, single.customers)
  FROM sets JOIN single ON product > items[-1], n
  WHERE len(list_intersect(sets.customers, single.customers)) >= 5
    AND 100 * len(list_intersect(sets.customers, single.customers)) >= 3 * n
), counted AS (
  SELECT items, len(customers) AS n_customers FROM sets
), rules AS (
  SELECT list_filter(items, lambda x: x <> item) AS rest, item, n_customers
  FROM (SELECT items, unnest(items) AS item, n_customers FROM counted WHERE len(items) > 1)
)
SELECT array_to_string(rest, ',') AS antecedent, item AS consequent, r.n_customers,
       r.n_customers / n AS support, r.n_customers / a.n_customers AS confidence,
       r.n_customers / a.n_customers / (c.n_customers / n) AS lift
FROM rules r JOIN counted a ON a.items = rest JOIN counted c ON c.items = [item], n
WHERE 2 * r.n_customers >= a.n_customers
"""

# The statistics over any purchases relation ``p(customer, product, amount)``.
STATISTICS_OVER_PURCHASES_SQL = """
c AS (SELECT product, count(*) AS n_orders FROM p GROUP BY product)
SELECT (SELECT count(*) FROM p) AS n_orders,
       (SELECT count(DISTINCT customer) FROM p) AS n_customers,
       CAST(coalesce((SELECT sum(amount) FROM p), 0) AS DECIMAL(28,2)) AS revenue,
       (SELECT product FROM c ORDER BY n_orders DESC, product LIMIT 1) AS top_product,
       (SELECT n_orders FROM c ORDER BY n_orders DESC, product LIMIT 1) AS top_count
"""

PURCHASE_STATISTICS_SQL = f"WITH p AS ({VALID_PURCHASES_SQL}), {STATISTICS_OVER_PURCHASES_SQL}"

STAR_PURCHASE_STATISTICS_SQL = f"""
WITH p AS (
  SELECT CAST(o_custkey AS VARCHAR) AS customer, p_name AS product,
         CAST(l_extendedprice AS DECIMAL(18,2)) AS amount
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
), {STATISTICS_OVER_PURCHASES_SQL}"""


def purchase_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid typed purchases, as a lazy plan."""
    return parse_purchase_lines(read_table(spark, data_dir, "purchase_lines")).valid


def load_purchases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed purchases and the quarantined lines; return the purchases table."""
    parsed = parse_purchase_lines(read_table(spark, data_dir, "purchase_lines"))
    out = output_dir(spark, out_dir, "purchases")
    return parsed.write(f"{out}/purchases").valid


def purchase_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, distinct customers, revenue and the best-selling product."""
    return ops.purchase_summary(purchase_rows(spark, data_dir))


def approx_purchase_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """As purchase_statistics, with customers counted by HyperLogLog++."""
    return ops.purchase_summary(purchase_rows(spark, data_dir), approx_customers=True)


def product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per product."""
    return ops.product_counts(purchase_rows(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The ``k`` most purchased products, ranked."""
    return ops.top_products(purchase_rows(spark, data_dir), k)


def purchase_statistics_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase statistics over the order tables, one purchase per line item."""
    rows = ops.star_purchases(
        read_table(spark, data_dir, "lineitem"), read_table(spark, data_dir, "orders"),
        read_table(spark, data_dir, "part"),
    )
    return ops.purchase_summary(rows)


def customer_purchase_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: purchases, distinct products bought and exact revenue."""
    return ops.customer_summary(purchase_rows(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules about which products customers buy along with which others, for offers and shelf plans."""
    return basket_rules(purchase_rows(spark, data_dir))
