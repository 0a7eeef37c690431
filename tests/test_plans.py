"""Plan shape: relational reports stay JVM-side, never plan a Cartesian product
of two unbounded inputs, and read only the columns they use. The plans are those
before a result is published."""

from inspect import unwrap

import pytest

from tillsight.plans import jobs

RELATIONAL = ["sales_daily", "sales_by_store", "sales_store_rank_share", "customer_purchase_summary",
              "product_top_selling", "inventory_metrics", "supplier_performance", "risk_by_store",
              "forecast_store_features", "approx_store_order_value_quantiles"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", RELATIONAL)
def test_no_python_and_no_cartesian(spark, sf001, name):
    plan = _plan(unwrap(getattr(jobs, name))(spark, sf001))
    assert "EvalPython" not in plan and "CartesianProduct" not in plan


def test_dimension_scans_are_pruned(spark, sf001):
    plan = _plan(unwrap(jobs.product_performance)(spark, sf001))
    schemas = [line for line in plan.split("\n") if "ReadSchema" in line or "bronze_products" in line]
    product_scan = [s for s in schemas if "product_name" in s]
    assert product_scan and all("unit_price" not in s and "sku" not in s for s in product_scan)
