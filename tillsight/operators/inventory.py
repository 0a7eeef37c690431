"""Inventory KPIs over cleaned stock records. Records are aggregated by their
product or store key before joining the dimension rows; store coverage is a
distinct count per product of stores holding positive stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.silver import SILVER_INVENTORY_SQL
from tillsight.session import checkpointed

INVENTORY_COLUMNS = ["inventory_id", "product_id", "store_id", "stock_quantity", "reorder_level",
                     "safety_stock", "last_updated"]


def inventory_summary(inventory: DataFrame) -> DataFrame:
    """One row: total_stock (= current_stock), distinct products and stores."""
    return inventory.agg(
        F.sum(F.col("stock_quantity").cast("long")).alias("total_stock"),
        F.sum(F.col("stock_quantity").cast("long")).alias("current_stock"),
        F.count_distinct("product_id").alias("total_products"),
        F.count_distinct("store_id").alias("total_stores"))


def inventory_by_store(inventory: DataFrame, stores: DataFrame) -> DataFrame:
    """Per listed store: store_stock = units in stock."""
    per = inventory.groupBy("store_id").agg(F.sum(F.col("stock_quantity").cast("long")).alias("store_stock"))
    dims = stores.select("store_id", "store_name", "city", "state", "region").dropDuplicates()
    return per.join(dims, "store_id").select("store_id", "store_name", "city", "state", "region", "store_stock")


def inventory_by_product(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Per distinct listed product row: product_stock = units in stock."""
    per = inventory.groupBy("product_id").agg(F.sum(F.col("stock_quantity").cast("long")).alias("product_stock"))
    keys = ["product_id", "product_name", "category", "subcategory", "brand"]
    dims = products.select(*keys).dropDuplicates()
    return per.join(dims, "product_id").select(*keys, "product_stock")


def store_coverage(inventory: DataFrame) -> DataFrame:
    """Per product_id: store_coverage = distinct stores with positive stock."""
    return (inventory.where(F.col("stock_quantity") > 0).groupBy("product_id")
            .agg(F.count_distinct("store_id").alias("store_coverage")))


def inventory_store_coverage(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Per distinct (product_id, product_name, category) with stock somewhere."""
    dims = products.select("product_id", "product_name", "category").dropDuplicates()
    return store_coverage(inventory).join(dims, "product_id").select(
        "product_id", "product_name", "category", "store_coverage")


def inventory_metrics(inventory: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Per distinct (product, store) description: current_stock, the reorder and
    safety levels of the record with the lowest inventory_id, and the product's
    store coverage (NULL when it is stocked nowhere)."""
    # One aggregate over the records, stored once (one row per product and
    # store); coverage is then counted from it instead of re-reading the records.
    per_pair = checkpointed(inventory.dropDuplicates(INVENTORY_COLUMNS).groupBy("product_id", "store_id").agg(
        F.sum(F.col("stock_quantity").cast("long")).alias("current_stock"),
        F.min_by(F.struct("reorder_level", "safety_stock"), "inventory_id").alias("_first"),
        F.max((F.col("stock_quantity") > 0).cast("int")).alias("_stocked")))
    coverage = (per_pair.where(F.col("_stocked") == 1).groupBy("product_id")
                .agg(F.count(F.lit(1)).alias("store_coverage")))
    product_dims = products.select("product_id", "product_name", "category").dropDuplicates()
    store_dims = stores.select("store_id", "store_name", "city", "state").dropDuplicates()
    joined = per_pair.join(product_dims, "product_id").join(store_dims, "store_id")
    with_cov = joined.join(coverage, "product_id", "left")
    return with_cov.select("product_id", "product_name", "category", "store_id", "store_name", "city", "state",
                           "current_stock", F.col("_first.reorder_level").alias("reorder_level"),
                           F.col("_first.safety_stock").alias("safety_stock"), "store_coverage")


def inventory_low_stock(inventory: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Records at or below their reorder level with product name, category and store name."""
    low = inventory.where(F.col("stock_quantity") <= F.col("reorder_level"))
    product_dims = products.select("product_id", "product_name", "category").dropDuplicates()
    store_dims = stores.select("store_id", "store_name").dropDuplicates()
    return (low.join(product_dims, "product_id").join(store_dims, "store_id")
            .select(*INVENTORY_COLUMNS, "product_name", "category", "store_name").dropDuplicates())


# ---------------------------------------------------------------------------
# Check SQL (DuckDB): the same result stated independently, for tests, over the raw tables as views.

_SILVER = f"WITH silver_inventory AS ({SILVER_INVENTORY_SQL})"

INVENTORY_SUMMARY_SQL = f"""{_SILVER}
SELECT CAST(sum(stock_quantity) AS BIGINT) AS total_stock, CAST(sum(stock_quantity) AS BIGINT) AS current_stock,
       count(DISTINCT product_id) AS total_products, count(DISTINCT store_id) AS total_stores
FROM silver_inventory"""

INVENTORY_BY_STORE_SQL = f"""{_SILVER}
SELECT s.store_id, s.store_name, s.city, s.state, s.region, CAST(sum(stock_quantity) AS BIGINT) AS store_stock
FROM silver_inventory i JOIN (SELECT DISTINCT * FROM bronze_stores) s ON i.store_id = s.store_id
GROUP BY 1, 2, 3, 4, 5"""

INVENTORY_BY_PRODUCT_SQL = f"""{_SILVER}
SELECT p.product_id, p.product_name, p.category, p.subcategory, p.brand,
       CAST(sum(stock_quantity) AS BIGINT) AS product_stock
FROM silver_inventory i
JOIN (SELECT DISTINCT product_id, product_name, category, subcategory, brand FROM bronze_products) p
  ON i.product_id = p.product_id
GROUP BY 1, 2, 3, 4, 5"""

INVENTORY_STORE_COVERAGE_SQL = f"""{_SILVER}
SELECT p.product_id, p.product_name, p.category, count(DISTINCT i.store_id) AS store_coverage
FROM silver_inventory i
JOIN (SELECT DISTINCT product_id, product_name, category FROM bronze_products) p ON i.product_id = p.product_id
WHERE i.stock_quantity > 0
GROUP BY 1, 2, 3"""

INVENTORY_METRICS_SQL = f"""{_SILVER},
cov AS (SELECT product_id, count(DISTINCT store_id) AS store_coverage FROM silver_inventory
        WHERE stock_quantity > 0 GROUP BY product_id),
pairs AS (SELECT product_id, store_id, CAST(sum(stock_quantity) AS BIGINT) AS current_stock,
                 arg_min(reorder_level, inventory_id) AS reorder_level,
                 arg_min(safety_stock, inventory_id) AS safety_stock
          FROM (SELECT DISTINCT * FROM silver_inventory) GROUP BY product_id, store_id)
SELECT p.product_id, p.product_name, p.category, s.store_id, s.store_name, s.city, s.state,
       pairs.current_stock, pairs.reorder_level, pairs.safety_stock, cov.store_coverage
FROM pairs
JOIN (SELECT DISTINCT product_id, product_name, category FROM bronze_products) p ON pairs.product_id = p.product_id
JOIN (SELECT DISTINCT store_id, store_name, city, state FROM bronze_stores) s ON pairs.store_id = s.store_id
LEFT JOIN cov ON cov.product_id = pairs.product_id"""

INVENTORY_LOW_STOCK_SQL = f"""{_SILVER}
SELECT DISTINCT i.*, p.product_name, p.category, s.store_name
FROM silver_inventory i
JOIN (SELECT DISTINCT product_id, product_name, category FROM bronze_products) p ON i.product_id = p.product_id
JOIN (SELECT DISTINCT store_id, store_name FROM bronze_stores) s ON i.store_id = s.store_id
WHERE i.stock_quantity <= i.reorder_level"""


def inventory_shortages(understocked_inventory: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Records strictly below their reorder level, with the units short.

    Takes stock records cleaned with ``keep_understocked=True``; the default
    silver table drops them, so low stock there only means stock equal to the
    reorder level. One row per distinct record description, most units short first."""
    short = understocked_inventory.where(F.col("stock_quantity") < F.col("reorder_level"))
    product_dims = products.select("product_id", "product_name", "category").dropDuplicates()
    store_dims = stores.select("store_id", "store_name").dropDuplicates()
    return (short.join(product_dims, "product_id").join(store_dims, "store_id")
            .select(*INVENTORY_COLUMNS, "product_name", "category", "store_name",
                    (F.col("reorder_level") - F.col("stock_quantity")).alias("units_short"))
            .dropDuplicates())


INVENTORY_SHORTAGES_SQL = INVENTORY_LOW_STOCK_SQL.replace(
    "AND reorder_level <= stock_quantity AND", "AND stock_quantity >= 0 AND").replace(
    "SELECT DISTINCT i.*, p.product_name, p.category, s.store_name",
    "SELECT DISTINCT i.*, p.product_name, p.category, s.store_name, i.reorder_level - i.stock_quantity AS units_short"
).replace("WHERE i.stock_quantity <= i.reorder_level", "WHERE i.stock_quantity < i.reorder_level")
