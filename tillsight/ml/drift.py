"""How far a model's inputs have shifted between two dates.

The measure is the population stability index: both tables are counted by the same bins, and
the shares compared. Numbers are binned by the deciles of the earlier table, texts by their value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.money import ratio_half_up, round_half_up
from tillsight.ml.spend import CATEGORICAL_COLUMNS
from tillsight.operators.sequencing import number_within_groups

MODERATE, SHIFTED = 0.1, 0.25

# The numbers that the spend model reads. Money counts in cents; the mean is worked out again, so that it is rounded once.
SPEND_NUMBERS = {
    "customer_tenure_days": lambda: F.col("customer_tenure_days"),
    "historical_total_orders": lambda: F.col("historical_total_orders"),
    "historical_total_spend": lambda: round_half_up("historical_total_spend"),
    "historical_avg_order_value": lambda: ratio_half_up("historical_total_spend", "historical_total_orders"),
    "historical_max_order": lambda: round_half_up("historical_max_order"),
    "historical_min_order": lambda: round_half_up("historical_min_order"),
}


def deciles(values: DataFrame) -> dict[str, list[float]]:
    """The distinct deciles of each feature of ``values`` (feature, value): at most nine numbers each."""
    numbered = number_within_groups(values.where("value is not null"), ["feature"], ["value"], seq="place", size="n")
    tenths = F.transform(F.sequence(F.lit(1), F.lit(9)), lambda j: F.floor((j * F.col("n") + 9) / 10))
    found: dict[str, list[float]] = {}
    for row in numbered.where(F.array_contains(tenths, F.col("place").cast("long"))).select("feature", "value").distinct().collect():
        found.setdefault(row["feature"], []).append(row["value"])
    return found


def feature_drift(base: DataFrame, current: DataFrame, numbers: dict, texts: list[str]) -> DataFrame:
    """One row per feature: base_rows, current_rows, psi and drift (Stable, Moderate or Shifted).

    ``numbers`` maps names to functions that give the column, ``texts`` lists columns. NULL is a bin of its own. Half a row is
    added to every bin, so that bins without rows at one of the dates have a share."""
    long_numbers = lambda df: df.select(F.inline(F.array(*(F.struct(F.lit(name).alias("feature"), column().cast("double").alias("value"))
                                                           for name, column in numbers.items()))))
    edges = deciles(long_numbers(base)) if numbers else {}

    def bin_of(name: str, value: Column) -> Column:
        below = [(value > edge).cast("int") for edge in edges.get(name, [])]
        return F.when(value.isNotNull(), sum(below, F.lit(0)).cast("string"))
    bins = [F.struct(F.lit(name).alias("feature"), bin_of(name, column().cast("double")).alias("bin")) for name, column in numbers.items()]
    bins += [F.struct(F.lit(name).alias("feature"), F.col(name).alias("bin")) for name in texts]
    counted = lambda df, is_base: df.select(F.inline(F.array(*bins))).withColumn("is_base", F.lit(is_base))
    per_bin = counted(base, True).union(counted(current, False)).groupBy("feature", "bin").agg(
        F.count_if("is_base").alias("base"), F.count_if(~F.col("is_base")).alias("current"))
    totals = per_bin.groupBy("feature").agg(F.sum("base").alias("base_rows"), F.sum("current").alias("current_rows"), F.count("*").alias("bins"))
    share = lambda part: (F.col(part) + 0.5) / (F.col(f"{part}_rows") + F.col("bins") * 0.5)
    psi = per_bin.join(F.broadcast(totals), "feature").groupBy("feature").agg(  # one row per feature
        F.max("base_rows").alias("base_rows"), F.max("current_rows").alias("current_rows"),
        F.sum((share("current") - share("base")) * F.ln(share("current") / share("base"))).alias("psi"))
    names = base.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, [*numbers, *texts]))).alias("feature"))
    return names.join(psi, "feature", "left").na.fill(0).withColumn(
        "drift", F.when(F.col("psi") < MODERATE, "Stable").when(F.col("psi") < SHIFTED, "Moderate").otherwise("Shifted"))


def spend_feature_drift(base: DataFrame, current: DataFrame) -> DataFrame:
    """:func:`feature_drift` of the spend model's inputs, between two of its feature tables."""
    return feature_drift(base, current, SPEND_NUMBERS, CATEGORICAL_COLUMNS)
