"""Retail analytics on Spark.

Cleans raw retail tables (orders, order lines, customers, stores, products,
inventory, suppliers, product-supplier links, purchase orders and their lines)
into typed silver tables, derives gold KPI tables, and runs customer spend
prediction, customer segmentation, inventory risk classification and per-store
revenue forecasting as Spark jobs.

Every operator is a function from DataFrames to a DataFrame; only the sinks,
model fitting and the plans in :mod:`tillsight.plans` trigger actions.
"""

__version__ = "0.1.0"
