"""Toxicity by a chain of classifiers.

The categories are predicted one after another. Each one has a linear model over the
words that set its texts apart, and also reads the probabilities of the categories before it, so a
special kind of attack raises the general verdict. In training, those earlier
probabilities come from models that didn't see the text (out of fold); otherwise the
later models would trust them more than they deserve.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.common import bounded_sample, labelled_sample, let, read_table
from tillsight.session import checkpointed

MAX_TRAINING_ROWS = 10_000
MAX_WORDS = 300        # words that the linear models read
MIN_TEXTS = 3          # texts a word must occur in
MIN_EVIDENCE = 6.0     # log-likelihood ratio that a word needs beyond what the luckiest of all words reaches by chance
FOLDS = 3
RIDGE = 1.0            # penalty on squared weights
BLOCK_ROWS = 1_000     # training rows that a fit expands at once
THRESHOLD = 0.5

# From special to general; the last one is the verdict.
CATEGORIES = ("toxic_prose", "toxic_junk", "toxic")


def distinct_words(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}]+"))


class ToxicityModel:
    def __init__(self, words: list[str], weights: list[np.ndarray]):
        """``weights``: for each category the intercept, one weight per word, and one for each
        category before it."""
        self.words, self.weights = words, weights

    def score(self, text: Column) -> Column:
        """A struct with a probability for each category, as one column expression.

        Whole texts count. Empty and NULL texts score as texts without any telling word; a model
        that had nothing to learn from gives 0."""
        if not self.weights:
            return F.struct(*(F.lit(0.0).alias(category) for category in CATEGORIES))
        n = len(self.words)
        tables = [F.create_map(*(F.lit(x) for pair in zip(self.words, map(float, w[1:n + 1])) for x in pair)) if n else None for w in self.weights]

        def chained(present: Column) -> Column:
            found: list[Column] = []
            for weights, table in zip(self.weights, tables):
                total = F.lit(float(weights[0]))
                if n:
                    total += F.aggregate(present, F.lit(0.0), lambda sum_, word: sum_ + F.try_element_at(table, word))
                for weight, earlier in zip(weights[n + 1:], found):
                    total += float(weight) * earlier
                found.append(1 / (1 + F.exp(-total)))
            return F.struct(*(p.alias(category) for p, category in zip(found, CATEGORIES)))
        known = F.array(*map(F.lit, self.words)).cast("array<string>")
        return let(F.array_intersect(distinct_words(text), known), chained)


def train(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn from ``labelled`` (text and a 0/1 column for each of CATEGORIES).

    About ``max_rows`` distinct texts are used, chosen by a hash of the text; copies of a text
    count once, toxic if most of them are. Rows with a NULL text or verdict are left out."""
    texts = (labelled.where(F.col("text").isNotNull() & F.col(CATEGORIES[-1]).isNotNull())
             .groupBy(F.xxhash64("text").alias("key"))
             .agg(F.first("text").alias("text"), *(F.round(F.avg(F.coalesce(F.col(c), F.lit(0)))).alias(c) for c in CATEGORIES)))
    sample = checkpointed(bounded_sample(texts, F.col("key"), max_rows)
                          .select("key", distinct_words(F.col("text")).alias("words"), *CATEGORIES))
    words = _telling_words(sample)
    known = F.array(*map(F.lit, words)).cast("array<string>")
    rows = sample.select("key", F.array_intersect("words", known).alias("present"), *CATEGORIES).orderBy("key").toArrow()
    if not rows.num_rows:
        return ToxicityModel([], [])
    present = rows["present"].combine_chunks()
    features = np.zeros((rows.num_rows, len(words)), np.float32)
    features[pc.list_parent_indices(present), pc.index_in(present.flatten(), pa.array(words, pa.string()))] = 1
    fold = rows["key"].to_numpy() % FOLDS
    weights, earlier = [], np.zeros((rows.num_rows, 0), np.float32)
    for category in CATEGORIES:
        known_labels, inputs = rows[category].to_numpy(), np.hstack([features, earlier])
        weights.append(fit_logistic(inputs, known_labels))
        if category == CATEGORIES[-1]:
            break
        unseen = np.zeros(rows.num_rows, np.float32)
        for k in range(FOLDS):
            unseen[fold == k] = predict_logistic(fit_logistic(inputs[fold != k], known_labels[fold != k]), inputs[fold == k])
        earlier = np.column_stack([earlier, unseen])
    return ToxicityModel(words, weights)


def predict_logistic(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + inputs @ weights[1:], -30, 30)))


def fit_logistic(inputs: np.ndarray, labels: np.ndarray, ridge: float = RIDGE) -> np.ndarray:
    """Intercept and weights of a ridge-penalised logistic regression, by Newton's method."""
    weights = np.zeros(inputs.shape[1] + 1)
    penalty = np.full(len(weights), ridge)
    penalty[0] = 1e-3
    for _ in range(25):
        curvature, slope = np.diag(penalty), -penalty * weights
        for start in range(0, len(inputs), BLOCK_ROWS):
            block = inputs[start:start + BLOCK_ROWS]
            x, p = np.column_stack([np.ones(len(block)), block]), predict_logistic(weights, block)
            curvature += (x * (p * (1 - p))[:, None]).T @ x
            slope += x.T @ (labels[start:start + BLOCK_ROWS] - p)
        step = np.linalg.solve(curvature, slope)
        weights += step
        if np.abs(step).max() < 1e-3:
            break
    return weights


def _telling_words(sample: DataFrame) -> list[str]:
    """The words whose rate in some category is least likely to be chance, by log-likelihood ratio."""
    rates = sample.agg(*(F.avg(c).alias(c) for c in CATEGORIES)).first()
    seen = checkpointed(sample.select(F.explode("words").alias("word"), *CATEGORIES).where("word != ''").groupBy("word").agg(
        F.count("*").alias("texts"), *(F.sum(c).alias(c) for c in CATEGORIES)).where(F.col("texts") >= MIN_TEXTS))

    def evidence(category: str) -> Column:
        inside, outside = F.col(category), F.col("texts") - F.col(category)
        part = lambda n, rate: F.when(n > 0, n * F.ln(n / F.col("texts") / rate)).otherwise(0.0)
        return 2 * (part(inside, rates[category]) + part(outside, 1 - rates[category]))
    varied = [evidence(c) for c in CATEGORIES if 0 < (rates[c] or 0) < 1]
    if not varied:
        return []
    needed = 2 * math.log(seen.count() + 1) + MIN_EVIDENCE
    top = seen.select("word", F.greatest(*varied, F.lit(0.0)).alias("evidence")).where(F.col("evidence") >= needed)
    return [row["word"] for row in top.orderBy(F.desc("evidence"), "word").limit(MAX_WORDS).collect()]


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A bounded sample of texts with the categories that the labels ``toxic`` and ``quality`` (both 0 or 1) amount to."""
    marks = labels.select("doc_id", F.col("toxic").alias("toxic"), (F.col("toxic") * F.col("quality")).alias("toxic_prose"),
                          (F.col("toxic") * (1 - F.col("quality"))).alias("toxic_junk"))
    return labelled_sample(docs, marks, list(CATEGORIES), MAX_TRAINING_ROWS)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents whose verdict reaches ``threshold``, with all its columns.

    NULL and empty texts stay, repeated rows are judged each for itself; without labels, everything stays."""
    verdict = train(labelled_texts(docs, labels)).score(F.col("text"))[CATEGORIES[-1]]
    return docs.where(verdict < threshold)


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document judged toxic, with the probability of each category."""
    docs = read_table(spark, source_dir, "documents")
    model = train(labelled_texts(docs, read_table(spark, source_dir, "labels")))
    return docs.select("doc_id", model.score(F.col("text")).alias("toxicity")).where(F.col("toxicity.toxic") >= THRESHOLD).select("doc_id", "toxicity.*")
