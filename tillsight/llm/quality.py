"""Document quality by a sparse ensemble of rules.

Shallow decision trees over statistics of the text propose rules: each path from a root
is a conjunction of conditions such as "many symbols and few distinct words". A logistic regression with
a lasso penalty then weighs all rules at once and drops most of them. What is left
compiles into one Spark column expression, so scoring needs no model objects and no Python.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.common import bounded_sample, key_remainder, labelled_sample, let, read_table
from tillsight.session import checkpointed

MAX_TRAINING_ROWS = 20_000
TREES, DEPTH = 20, 3
LASSO = 0.003

STATISTICS = ("chars", "words", "word_length", "distinct_words", "repeated_neighbours", "symbols", "capitals", "digits", "exclamations", "lines")
Rule = tuple[tuple[int, str, float], ...]  # conditions: place in STATISTICS, "<=" or ">", limit


def statistics(text: Column) -> Column:
    """The numbers that rules test, in the order of STATISTICS; shares are 0 for an empty text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    chars = F.length(text)
    share = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))
    without = lambda pattern: share(chars - F.length(F.regexp_replace(text, pattern, "")), chars)

    def numbers(words: Column) -> Column:
        count = F.size(words)
        same = F.size(F.filter(F.zip_with(words, F.slice(words, 2, count), lambda a, b: a == b), lambda equal: equal))
        return F.array(chars.cast("double"), count.cast("double"), share(chars, count), share(F.size(F.array_distinct(words)), count),
                       share(same, count), without(r"[^\p{L}\p{N}\s.,;:'\"()-]+"), without(r"\p{Lu}+"), without(r"\p{N}+"), without("!+"),
                       share(F.size(F.split(text, "\n")), count))
    return let(F.filter(F.split(text, r"\s+"), lambda word: word != ""), numbers)


class QualityRules:
    def __init__(self, intercept: float, weights: dict[Rule, float]):
        self.intercept, self.weights = intercept, weights

    def score(self, numbers: Column) -> Column:
        """The probability of good quality, from a column of :func:`statistics`."""
        total = reduce(lambda a, b: a + b, (F.when(_holds(numbers, rule), weight).otherwise(0.0) for rule, weight in self.weights.items()),
                       F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _holds(numbers: Column, rule: Rule) -> Column:
    return reduce(and_, (numbers[place] <= limit if sign == "<=" else numbers[place] > limit for place, sign, limit in rule))


def tree_rules(description: str) -> list[Rule]:
    """All paths from a root to an inner node or leaf, out of the text form of a tree model."""
    rules, path = {}, []
    for line in description.splitlines():
        found = re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [(d, c) for d, c in path if d < depth] + [(depth, (int(found[2]), found[3], float(found[4])))]
            rules[tuple(sorted({c for _, c in path}))] = None
        elif line.lstrip().startswith("Tree"):
            path = []
    return list(rules)


def train(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityRules:
    """Learn rules from ``labelled`` (text, quality 0 or 1).

    About ``max_rows`` distinct texts are used, chosen by a hash of the text; copies of a text
    count once, with their most frequent label. NULL labels are left out, and NULL texts count as empty.
    Without labels of both kinds, every text gets the share of good ones, or one half."""
    texts = (labelled.where("quality is not null").groupBy(F.xxhash64("text").alias("key"))
             .agg(F.first("text").alias("text"), F.round(F.avg("quality")).alias("label")))
    sample = checkpointed(bounded_sample(texts, F.col("key"), max_rows).select(statistics(F.col("text")).alias("numbers"), "label").coalesce(4))
    good = sample.agg(F.avg("label")).first()[0]
    if good in (None, 0.0, 1.0):
        return QualityRules({None: 0.0, 0.0: -3.0, 1.0: 3.0}[good], {})
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=5, featuresCol="features", labelCol="label").fit(
        sample.select("label", array_to_vector("numbers").alias("features")))
    rules = tree_rules(forest.toDebugString)
    tested = checkpointed(sample.select("label", array_to_vector(F.array(
        *(_holds(F.col("numbers"), rule).cast("double") for rule in rules))).alias("features")))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=60, family="binomial", featuresCol="features", labelCol="label").fit(tested)
    return QualityRules(lasso.intercept, {rule: float(w) for rule, w in zip(rules, lasso.coefficients) if w})


def with_quality(docs: DataFrame, rules: QualityRules, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of one half).

    Columns of these names are replaced, others stay. NULL texts score as empty ones; every row is scored for itself."""
    scored = docs.withColumn("score", let(statistics(F.col(text_col)), rules.score))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the rules reject, with all its columns.

    NULL texts are judged as empty ones, repeated rows each for itself. Without labels of both kinds, all or none go."""
    rules = train(labelled_sample(docs, labels, ["quality"], MAX_TRAINING_ROWS))
    return docs.where(let(statistics(F.col("text")), rules.score) >= 0.5)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document; a third of the documents is held out from training."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", (key_remainder(F.col("doc_id"), 3) == 1).alias("held_out"))
    labels = read_table(spark, source_dir, "labels").where(key_remainder(F.col("doc_id"), 3) != 1)
    rules = train(labelled_sample(docs, labels, ["quality"], MAX_TRAINING_ROWS))
    return with_quality(docs, rules).select("doc_id", "held_out", "score", "predicted")
