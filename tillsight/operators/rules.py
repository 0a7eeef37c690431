"""Declared data rules: conditions on a row, and references to other tables.

All rules on a table are judged in one pass over it. A condition comes out as "true", "false"
or NULL, a reference as the value it refers with; both are counted by value before
anything is joined, so a value that a third of all rows share costs no more than any other. What a rule
allows ("true", or the values of the other table) is then joined with these counts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.parse import integer_text


@dataclass(frozen=True)
class Condition:
    """``holds`` gives the condition as a column: true, false, or NULL if it can't be told."""
    name: str
    table: str
    holds: Callable[[], Column]


@dataclass(frozen=True)
class Reference:
    """Every value of ``column`` must occur in ``to_column`` of ``to_table``."""
    name: str
    table: str
    column: str
    to_table: str
    to_column: str


Rule = Condition | Reference

# Where each id is at home, and which raw tables refer to it.
ID_TABLES = {"customer_id": "bronze_customers", "store_id": "bronze_stores", "order_id": "bronze_orders", "product_id": "bronze_products",
             "supplier_id": "bronze_suppliers", "purchase_order_id": "bronze_purchase_orders"}
REFERRING = (("bronze_orders", "customer_id"), ("bronze_orders", "store_id"), ("bronze_order_items", "order_id"),
             ("bronze_order_items", "product_id"), ("bronze_inventory", "product_id"), ("bronze_inventory", "store_id"),
             ("bronze_product_suppliers", "product_id"), ("bronze_product_suppliers", "supplier_id"), ("bronze_purchase_orders", "supplier_id"),
             ("bronze_purchase_order_items", "purchase_order_id"), ("bronze_purchase_order_items", "product_id"))


def ordered_levels() -> Column:
    """safety_stock <= reorder_level <= stock_quantity, read as integers. One level out of order is enough to tell."""
    stock, reorder, safety = (integer_text(c) for c in ("stock_quantity", "reorder_level", "safety_stock"))
    return (safety <= reorder) & (reorder <= stock)


DEFAULT_RULES: tuple[Rule, ...] = (
    *(Reference(f"{table}.{column}", table, column, ID_TABLES[column], column) for table, column in REFERRING),
    Condition("bronze_inventory.levels", "bronze_inventory", ordered_levels))


def rule_violations(tables: dict[str, DataFrame], rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """One row per rule: rule_name, table_name, total_rows, unknown_rows and violating_rows.

    Repeated rows count each time. Rows are unknown to a condition that is neither true nor false, and
    to a reference whose value is NULL. Tables without rows give zeros. Rules need different names."""
    if len({rule.name for rule in rules}) < len(rules):
        raise ValueError("two rules have the same name")
    if not rules:
        raise ValueError("no rules to check")
    counts = []
    for table in dict.fromkeys(rule.table for rule in rules):
        df = tables[table]
        judged = F.array(*(F.struct(F.lit(rule.name).alias("rule_name"), F.lit(_target(rule)).alias("target"), _value(rule, tables).alias("value"))
                           for rule in rules if rule.table == table))
        counts.append(df.select(F.explode(judged).alias("judged")).groupBy("judged.rule_name", "judged.target", "judged.value").agg(F.count("*").alias("rows")))
    spark = tables[rules[0].table].sparkSession
    allowed = [spark.range(1).select(F.lit("").alias("target"), F.lit("true").alias("value"))]
    for target, rule in {_target(rule): rule for rule in rules if isinstance(rule, Reference)}.items():
        known = tables[rule.to_table].select(F.lit(target).alias("target"), F.col(rule.to_column).cast("string").alias("value"))
        allowed.append(known.where("value is not null").distinct())
    union = lambda frames: reduce(DataFrame.union, frames)
    found = union(counts).join(union(allowed).withColumn("allowed", F.lit(True)), ["target", "value"], "left")
    sums = found.groupBy("rule_name").agg(F.sum("rows").alias("total_rows"), F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("unknown_rows"),
                                          F.sum(F.when(F.col("value").isNotNull() & F.col("allowed").isNull(), F.col("rows"))).alias("violating_rows"))
    names = spark.range(1).select(F.inline(F.array(*(F.struct(F.lit(rule.name).alias("rule_name"), F.lit(rule.table).alias("table_name")) for rule in rules))))
    return names.join(sums, "rule_name", "left").na.fill(0)


def _target(rule: Rule) -> str:
    return f"{rule.to_table}.{rule.to_column}" if isinstance(rule, Reference) else ""


def _value(rule: Rule, tables: dict[str, DataFrame]) -> Column:
    """What a row says to a rule, as text. References are read in the type of the column they refer to."""
    if isinstance(rule, Condition):
        return rule.holds().cast("string")
    return F.col(rule.column).cast(tables[rule.to_table].schema[rule.to_column].dataType).cast("string")


# ---------------------------------------------------------------------------
# Check SQL (DuckDB): the default rules stated independently, for tests, over the raw tables as views.

def _reference_sql(table: str, column: str) -> str:
    return (f"SELECT '{table}.{column}' AS rule_name, '{table}' AS table_name, count(*) AS total_rows, count(*) - count({column}) AS unknown_rows, "
            f"count({column}) FILTER ({column} NOT IN (SELECT {column} FROM {ID_TABLES[column]} WHERE {column} IS NOT NULL)) AS violating_rows FROM {table}")


_LEVELS_SQL = """SELECT 'bronze_inventory.levels', 'bronze_inventory', count(*), count(*) FILTER ((f <= r AND r <= s) IS NULL), count(*) FILTER (NOT (f <= r AND r <= s))
FROM (SELECT CASE WHEN regexp_full_match(stock_quantity, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(stock_quantity, ' ') AS INTEGER) END AS s,
             CASE WHEN regexp_full_match(reorder_level, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(reorder_level, ' ') AS INTEGER) END AS r,
             CASE WHEN regexp_full_match(safety_stock, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(safety_stock, ' ') AS INTEGER) END AS f
      FROM bronze_inventory)"""

DQ_DECLARED_RULES_SQL = "\nUNION ALL\n".join([*(_reference_sql(*one) for one in REFERRING), _LEVELS_SQL])
