"""Product KPIs over cleaned order lines. None joins to orders, so lines of
cancelled orders count. Lines are aggregated per product_id before the join with
the product rows; a hot product is absorbed by partial aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.money import exact, round_half_up
from tillsight.functions.sqltext import r2_sql
from tillsight.operators.ranking import rank_desc
from tillsight.operators.silver import SILVER_ORDER_ITEMS_SQL

PRODUCT_KEYS = ["product_id", "product_name", "category", "subcategory", "brand"]


def product_line_totals(items: DataFrame) -> DataFrame:
    """Per product_id: exact _revenue and _qty."""
    return items.groupBy("product_id").agg(
        F.sum(exact("item_amount")).alias("_revenue"),
        F.sum(F.col("quantity").cast("long")).alias("_qty"))


def product_performance(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per distinct (product_id, name, category, subcategory, brand) of a sold,
    listed product: product_revenue and product_sales_qty."""
    dims = products.select(*PRODUCT_KEYS).dropDuplicates()
    joined = product_line_totals(items).join(dims, "product_id")
    return joined.select(*PRODUCT_KEYS, round_half_up("_revenue").alias("product_revenue"),
                         F.col("_qty").alias("product_sales_qty"))


def product_top_selling(performance: DataFrame) -> DataFrame:
    """Every product with sales_rank, a dense rank by units sold, highest first."""
    return rank_desc(performance, "product_sales_qty", "sales_rank", dense=True).select(
        *performance.columns, "sales_rank")


def product_category_performance(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per category (as stored): category_revenue and category_sales_qty. A line
    counts once for each distinct category listed for its product."""
    dims = products.select("product_id", "category").dropDuplicates()
    by_cat = product_line_totals(items).join(dims, "product_id").groupBy("category").agg(
        F.sum("_revenue").alias("_revenue"), F.sum("_qty").alias("category_sales_qty"))
    return by_cat.select("category", round_half_up("_revenue").alias("category_revenue"), "category_sales_qty")


def product_summary(items: DataFrame) -> DataFrame:
    """One row: total_product_revenue, total_quantity_sold, products_sold (distinct)."""
    per = product_line_totals(items)
    return per.agg(round_half_up(F.sum("_revenue")).alias("total_product_revenue"),
                   F.sum("_qty").alias("total_quantity_sold"),
                   F.count(F.lit(1)).alias("products_sold"))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB): the same result stated independently, for tests, over the raw tables as views.

_SILVER = f"WITH silver_order_items AS ({SILVER_ORDER_ITEMS_SQL})"
_REV = "sum(CAST(item_amount AS DECIMAL(38,6)))"

PRODUCT_PERFORMANCE_SQL = f"""{_SILVER}
SELECT p.product_id, p.product_name, p.category, p.subcategory, p.brand,
       {r2_sql(_REV)} AS product_revenue, CAST(sum(quantity) AS BIGINT) AS product_sales_qty
FROM silver_order_items i
JOIN (SELECT DISTINCT product_id, product_name, category, subcategory, brand FROM bronze_products) p
  ON i.product_id = p.product_id
GROUP BY 1, 2, 3, 4, 5"""

PRODUCT_TOP_SELLING_SQL = f"""WITH perf AS ({PRODUCT_PERFORMANCE_SQL})
SELECT *, CAST(dense_rank() OVER (ORDER BY product_sales_qty DESC) AS INTEGER) AS sales_rank FROM perf"""

PRODUCT_CATEGORY_PERFORMANCE_SQL = f"""{_SILVER}
SELECT p.category, {r2_sql(_REV)} AS category_revenue, CAST(sum(quantity) AS BIGINT) AS category_sales_qty
FROM silver_order_items i JOIN (SELECT DISTINCT product_id, category FROM bronze_products) p
  ON i.product_id = p.product_id
GROUP BY p.category"""

PRODUCT_SUMMARY_SQL = f"""{_SILVER}
SELECT {r2_sql(_REV)} AS total_product_revenue, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
       count(DISTINCT product_id) AS products_sold
FROM silver_order_items"""
