"""Sales KPIs over cleaned orders.

Revenue is the exact sum of total_amount rounded half-up to cents; an order count
counts order rows (a re-sent order counts again); averages are exact means
rounded half-up. All statuses count unless a KPI says Completed.

Facts are aggregated by their key before any join with a dimension, so the join
sees one row per key and partial aggregation absorbs hot stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.money import exact, ratio_half_up, round_half_up
from tillsight.functions.sqltext import r2_sql, ratio_sql
from tillsight.operators.ranking import attach_one_row, rank_desc
from tillsight.operators.silver import SILVER_ORDERS_SQL


def _money_aggs(amount: str = "total_amount"):
    return [F.sum(exact(amount)).alias("_revenue"), F.count(F.lit(1)).alias("_orders")]


def _finish(df: DataFrame, revenue: str, orders: str, aov: str | None = "avg_order_value") -> DataFrame:
    cols = [c for c in df.columns if not c.startswith("_")]
    out = [*cols, round_half_up("_revenue").alias(revenue), F.col("_orders").alias(orders)]
    if aov:
        out.append(ratio_half_up("_revenue", "_orders").alias(aov))
    return df.select(*out)


def completed_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is Completed (repaired in-store orders included)."""
    return orders.where(F.col("order_status") == "Completed")


def sales_daily(orders: DataFrame) -> DataFrame:
    """Per order_date: total_revenue, total_orders, avg_order_value."""
    return _finish(orders.groupBy("order_date").agg(*_money_aggs()), "total_revenue", "total_orders")


def sales_monthly(orders: DataFrame) -> DataFrame:
    """Per calendar (year, month): monthly_revenue, monthly_orders."""
    agg = orders.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(*_money_aggs())
    return _finish(agg, "monthly_revenue", "monthly_orders", aov=None)


def _store_totals(orders: DataFrame, keys: list) -> DataFrame:
    return orders.groupBy("store_id", *keys).agg(*_money_aggs())


def sales_by_store(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Per listed store (store_id, store_name, city, state): store_revenue,
    total_orders, avg_order_value. Orders of unlisted stores are left out."""
    dims = stores.select("store_id", "store_name", "city", "state").dropDuplicates()
    joined = _store_totals(orders, []).join(dims, "store_id")
    return _finish(joined.select("store_id", "store_name", "city", "state", "_revenue", "_orders"),
                   "store_revenue", "total_orders")


def store_day_totals(orders: DataFrame) -> DataFrame:
    """Exact sums per store and order date, from which :func:`sales_by_store_until` gets any period."""
    return _store_totals(orders, ["order_date"])


def sales_by_store_until(day_totals: DataFrame, stores: DataFrame, as_of) -> DataFrame:
    """:func:`sales_by_store` of the orders up to ``as_of``."""
    dims = stores.select("store_id", "store_name", "city", "state").dropDuplicates()
    sums = day_totals.where(F.col("order_date") <= F.lit(as_of)).groupBy("store_id").agg(F.sum("_revenue").alias("_revenue"), F.sum("_orders").alias("_orders"))
    return _finish(sums.join(dims, "store_id").select("store_id", "store_name", "city", "state", "_revenue", "_orders"), "store_revenue", "total_orders")


def sales_by_channel(orders: DataFrame) -> DataFrame:
    return _finish(orders.groupBy("sales_channel").agg(*_money_aggs()), "channel_revenue", "total_orders")


def sales_summary(orders: DataFrame) -> DataFrame:
    """One row: total_revenue, total_orders, avg_order_value (NULLs with no orders)."""
    return _finish(orders.agg(*_money_aggs()), "total_revenue", "total_orders")


def sales_by_status(orders: DataFrame) -> DataFrame:
    agg = orders.groupBy("order_status").agg(*_money_aggs())
    return agg.select("order_status", F.col("_orders").alias("total_orders"),
                      round_half_up("_revenue").alias("revenue"))


def sales_store_monthly(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Completed orders per (store_id, store_name, year, month) of a listed store."""
    totals = _store_totals(completed_orders(orders),
                           [F.year("order_date").alias("year"), F.month("order_date").alias("month")])
    dims = stores.select("store_id", "store_name").dropDuplicates()
    joined = totals.join(dims, "store_id").select("store_id", "store_name", "year", "month", "_revenue", "_orders")
    return _finish(joined, "monthly_revenue", "monthly_orders")


def sales_by_state(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Completed orders per state of a listed store (text as stored; NULL is a group)."""
    totals = _store_totals(completed_orders(orders), [])
    dims = stores.select("store_id", "state").dropDuplicates()
    by_state = totals.join(dims, "store_id").groupBy("state").agg(
        F.sum("_revenue").alias("_revenue"), F.sum("_orders").alias("_orders"))
    return _finish(by_state, "state_revenue", "total_orders")


def sales_top_stores(store_sales: DataFrame, n: int = 10) -> DataFrame:
    """The n stores with the highest revenue, ties to the lower store_id."""
    return store_sales.orderBy(F.col("store_revenue").desc(), F.col("store_id").asc()).limit(n)


def sales_bottom_stores(store_sales: DataFrame, n: int = 10) -> DataFrame:
    """The n stores with the lowest revenue among stores with orders."""
    return store_sales.orderBy(F.col("store_revenue").asc(), F.col("store_id").asc()).limit(n)


def sales_store_rank_share(store_sales: DataFrame) -> DataFrame:
    """Adds revenue_rank (ties share a rank, then a gap) and
    revenue_contribution_pct = store_revenue / total * 100, rounded half-up."""
    total = store_sales.agg(F.sum(exact("store_revenue")).alias("_total"))
    ranked = rank_desc(store_sales, "store_revenue", "revenue_rank")
    shared = attach_one_row(ranked, total)
    return shared.select(*store_sales.columns, "revenue_rank",
                         ratio_half_up(exact("store_revenue") * 100, "_total").alias("revenue_contribution_pct"))


# Views over the named table of ranked store sales.
STORE_REVENUE_VIEWS = {
    "gold_top10_store_revenue": "SELECT * FROM gold_store_sales ORDER BY store_revenue DESC, store_id LIMIT 10",
    "gold_bottom10_store_revenue": "SELECT * FROM gold_store_sales ORDER BY store_revenue, store_id LIMIT 10",
}


# ---------------------------------------------------------------------------
# Check SQL (DuckDB): the same result stated independently, for tests, over the raw tables as views.

_SILVER = f"WITH silver_orders AS ({SILVER_ORDERS_SQL})"
_REV = "sum(CAST(total_amount AS DECIMAL(38,6)))"

SALES_DAILY_SQL = f"""{_SILVER}
SELECT order_date, {r2_sql(_REV)} AS total_revenue, count(*) AS total_orders,
       {ratio_sql(_REV, 'count(*)')} AS avg_order_value
FROM silver_orders GROUP BY order_date"""

SALES_MONTHLY_SQL = f"""{_SILVER}
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       {r2_sql(_REV)} AS monthly_revenue, count(*) AS monthly_orders
FROM silver_orders GROUP BY 1, 2"""

SALES_BY_STORE_SQL = f"""{_SILVER}
SELECT s.store_id, s.store_name, s.city, s.state, {r2_sql(_REV)} AS store_revenue,
       count(*) AS total_orders, {ratio_sql(_REV, 'count(*)')} AS avg_order_value
FROM silver_orders o JOIN (SELECT DISTINCT store_id, store_name, city, state FROM bronze_stores) s
  ON o.store_id = s.store_id
GROUP BY s.store_id, s.store_name, s.city, s.state"""

SALES_BY_CHANNEL_SQL = f"""{_SILVER}
SELECT sales_channel, {r2_sql(_REV)} AS channel_revenue, count(*) AS total_orders,
       {ratio_sql(_REV, 'count(*)')} AS avg_order_value
FROM silver_orders GROUP BY sales_channel"""

SALES_SUMMARY_SQL = f"""{_SILVER}
SELECT {r2_sql(_REV)} AS total_revenue, count(*) AS total_orders,
       {ratio_sql(_REV, 'count(*)')} AS avg_order_value
FROM silver_orders"""

SALES_BY_STATUS_SQL = f"""{_SILVER}
SELECT order_status, count(*) AS total_orders, {r2_sql(_REV)} AS revenue
FROM silver_orders GROUP BY order_status"""

SALES_COMPLETED_ORDERS_SQL = f"""{_SILVER}
SELECT * FROM silver_orders WHERE order_status = 'Completed'"""

SALES_STORE_MONTHLY_SQL = f"""{_SILVER}
SELECT s.store_id, s.store_name, CAST(year(order_date) AS INTEGER) AS year,
       CAST(month(order_date) AS INTEGER) AS month, {r2_sql(_REV)} AS monthly_revenue,
       count(*) AS monthly_orders, {ratio_sql(_REV, 'count(*)')} AS avg_order_value
FROM silver_orders o JOIN (SELECT DISTINCT store_id, store_name FROM bronze_stores) s
  ON o.store_id = s.store_id
WHERE o.order_status = 'Completed'
GROUP BY 1, 2, 3, 4"""

SALES_BY_STATE_SQL = f"""{_SILVER}
SELECT s.state, {r2_sql(_REV)} AS state_revenue, count(*) AS total_orders,
       {ratio_sql(_REV, 'count(*)')} AS avg_order_value
FROM silver_orders o JOIN (SELECT DISTINCT store_id, state FROM bronze_stores) s
  ON o.store_id = s.store_id
WHERE o.order_status = 'Completed'
GROUP BY s.state"""

_STORE_SALES = f"store_sales AS ({SALES_BY_STORE_SQL.replace(_SILVER, '', 1)})"

SALES_TOP_STORES_SQL = f"""{_SILVER}, {_STORE_SALES}
SELECT * FROM store_sales ORDER BY store_revenue DESC, store_id ASC LIMIT 10"""

SALES_BOTTOM_STORES_SQL = f"""{_SILVER}, {_STORE_SALES}
SELECT * FROM store_sales ORDER BY store_revenue ASC, store_id ASC LIMIT 10"""

SALES_STORE_RANK_SHARE_SQL = f"""{_SILVER}, {_STORE_SALES}
SELECT *, CAST(rank() OVER (ORDER BY store_revenue DESC) AS INTEGER) AS revenue_rank,
       {ratio_sql('CAST(store_revenue AS DECIMAL(38,6)) * 100', 'sum(CAST(store_revenue AS DECIMAL(38,6))) OVER ()')} AS revenue_contribution_pct
FROM store_sales"""

STORE_REVENUE_VIEWS_SQL = f"""WITH gold_store_sales AS ({SALES_STORE_RANK_SHARE_SQL})
""" + " UNION ALL ".join(f"SELECT '{name}' AS view_name, * FROM ({query})" for name, query in STORE_REVENUE_VIEWS.items())
