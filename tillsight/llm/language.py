"""Language identification with error-correcting output codes.

Every language has a codeword of bits, and each bit has a binary classifier over letter
trigrams that separates the languages with a 1 from those with a 0. A text gets the language
whose codeword fits the classifiers' answers with the least loss; reliable bits
weigh more. Single wrong bits are outvoted, and a text that fits two codewords about equally is
flagged as ambiguous.

The classifiers are log ratios of trigram frequencies, summed by Spark over all training rows.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.common import key_remainder, read_table, short_batches

BINS = 4096            # trigrams are hashed into so many features
SHORT_CODES = 6        # up to so many languages use every possible split
RANDOM_BITS = 48       # length of the random codewords for more languages
AMBIGUOUS_BELOW = 0.8
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
# ASCII bytes other than letters all count as one gap between words.
_BYTES = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def trigram_shares(text: str) -> np.ndarray:
    """How often each hashed trigram occurs, as shares of all trigrams."""
    b = _BYTES[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    grams = (b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA6B) + b[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(20)
    keep = (b[:-2] != 32) | (b[1:-1] != 32)
    counts = np.bincount(grams[keep], minlength=BINS).astype(float)
    return counts / max(1.0, counts.sum())


class LanguageModel:
    def __init__(self, languages: list[str], profiles: np.ndarray):
        """``profiles``: for each language the mean shares of its training texts."""
        self.languages = languages
        if not languages:
            return
        self.codes = codewords(len(languages))
        smooth = profiles + 1e-5
        means = lambda bit: np.array([smooth[self.codes[:, j] == bit].mean(axis=0) for j in range(self.codes.shape[1])])
        self.weights = np.log(means(1) / means(-1)).T if len(languages) > 1 else np.zeros((BINS, 0))
        margins = profiles @ self.weights * self.codes
        self.typical = np.maximum(margins.mean(axis=0), 1e-9)
        self.reliability = np.clip(margins.min(axis=0) / self.typical, 0.05, 1)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, score from 0 to 1, ambiguous)"""
        if not self.languages or not text or not _LETTER.search(text):
            return UNKNOWN, 0.0, True
        answers = trigram_shares(text) @ self.weights / self.typical
        losses = np.log1p(np.exp(-np.clip(4 * answers * self.codes, -30, 30))) @ self.reliability
        fits = np.exp(losses.min() - losses)
        best = int(losses.argmin())
        score = float(fits[best] / fits.sum())
        return self.languages[best], score, score < AMBIGUOUS_BELOW


def codewords(n: int) -> np.ndarray:
    """A row of 1 and -1 for each of ``n`` languages; no column is constant."""
    if n <= SHORT_CODES:
        splits = [(1, *rest) for rest in itertools.product((1, -1), repeat=max(0, n - 1)) if -1 in rest]
        return np.array(splits, int).reshape(len(splits), n).T
    draws = np.random.default_rng(11).permuted(np.tile(np.arange(n) % 2 * 2 - 1, (RANDOM_BITS, 1)), axis=1)
    return draws.T


def train(texts: DataFrame) -> LanguageModel:
    """Learn from all rows of ``texts`` (text, lang); rows without language or letters are left out.

    Each task adds up one profile per language, so what is shuffled and sent to the driver depends on
    the number of languages, not of rows."""
    short_batches(texts.sparkSession)

    def profiles(batches):
        sums: dict[str, np.ndarray] = {}
        counts: dict[str, int] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                if _LETTER.search(text):
                    sums[lang] = sums.get(lang, 0) + trigram_shares(text)
                    counts[lang] = counts.get(lang, 0) + 1
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (BINS + 1)), pa.array(range(-1, BINS), pa.int32()), pa.array([counts[lang], *total], pa.float64())],
                names=["lang", "bin", "amount"])

    rows = (texts.where("text is not null and lang is not null").select("text", "lang")
            .mapInArrow(profiles, "lang string, bin int, amount double")
            .groupBy("lang", "bin").agg(F.sum("amount").alias("amount")).collect())
    languages = sorted({row["lang"] for row in rows})
    sums = np.zeros((len(languages), BINS + 1))
    for row in rows:
        sums[languages.index(row["lang"]), row["bin"] + 1] = row["amount"]
    return LanguageModel(languages, sums[:, 1:] / np.maximum(sums[:, :1], 1))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with ``lang_pred``, ``score`` and ``ambiguous`` for each whole text.

    Texts that are NULL or hold no letter get ``und`` and 0, and so do all if nothing was learned.
    Columns named as the new ones are replaced, others stay."""
    short_batches(docs.sparkSession)
    docs = docs.drop("lang_pred", "score", "ambiguous")

    def predict(batches):
        for batch in batches:
            found = [model.predict(text) for text in batch.column(text_col).to_pylist()]
            langs, scores, unsure = zip(*found) if found else ((), (), ())
            kept = batch.drop_columns([text_col])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(unsure, pa.bool_())],
                                             names=[*kept.schema.names, "lang_pred", "score", "ambiguous"])
    kept = docs.limit(0).drop(text_col)
    return docs.mapInArrow(predict, kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous")).schema)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from training."""
    docs = read_table(spark, source_dir, "documents").withColumn("held_out", key_remainder(F.col("doc_id"), 4) == 2)
    return identify(docs.select("doc_id", "held_out", "text"), train(docs.where("not held_out")))
