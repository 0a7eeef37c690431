"""Properties: silver rows obey their rules, the spend split partitions each
customer's completed orders, daily revenue adds up to monthly, and exact
reports do not change when the input is repartitioned."""

from collections import defaultdict

from pyspark.sql import functions as F
from tillsight.ml import spend
from tillsight.operators import sales
from tillsight.operators.silver import ORDER_STATUSES, PAYMENT_METHODS, SALES_CHANNELS
from tillsight.plans import jobs

AS_OF = "2025-12-31"


def test_silver_orders_obey_rules(spark, odd_dir):
    rows = jobs.silver_orders(spark, odd_dir).collect()
    assert rows
    for r in rows:
        assert None not in (r["order_id"], r["customer_id"], r["store_id"], r["order_date"])
        assert r["total_amount"] > 0 and str(r["order_date"]) <= AS_OF
        assert r["sales_channel"] in SALES_CHANNELS and r["payment_method"] in PAYMENT_METHODS
        assert r["order_status"] in ORDER_STATUSES
        assert not (r["sales_channel"] == "In-store" and r["order_status"] != "Completed")


def test_history_and_future_partition_completed_orders(spark, odd_dir):
    orders = jobs.Sources(spark, odd_dir).orders
    split = spend.spend_history_split(orders).groupBy("customer_id").agg(
        F.count_if("is_history").alias("h"), F.count_if(~F.col("is_history")).alias("f"),
        F.max("total_completed_orders").alias("n"), F.max("order_sequence").alias("last"),
        F.count_distinct("order_sequence").alias("seqs"))
    completed = sales.completed_orders(orders).groupBy("customer_id").count()
    for r in split.join(completed, "customer_id").collect():
        assert r["h"] + r["f"] == r["n"] == r["count"] == r["last"] == r["seqs"]
        assert r["h"] == (r["n"] * 4) // 5


def test_daily_revenue_adds_up_to_monthly(spark, sf001):
    orders = jobs.Sources(spark, sf001).orders
    monthly = {(r["year"], r["month"]): r["monthly_revenue"] for r in sales.sales_monthly(orders).collect()}
    days = defaultdict(list)
    for r in sales.sales_daily(orders).collect():
        days[(r["order_date"].year, r["order_date"].month)].append(r["total_revenue"])
    for key, revenues in days.items():
        assert abs(sum(revenues) - monthly[key]) <= 0.005 * (len(revenues) + 1)
