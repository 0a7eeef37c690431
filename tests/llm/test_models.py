"""Neighbour search by recall, and the text classifiers on documents held out from training.

All texts here are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from tillsight.llm import language, neighbours, quality, toxicity


def test_neighbours_against_all_pairs(spark):
    vectors = np.random.default_rng(3).standard_normal((3000, 32)).astype(np.float32)
    vectors[7] = vectors[8] = vectors[20]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(5000, None, "x"), (5050, [0.0] * 32, "x"), (5100, [float("nan")] * 32, "x"), (5150, [None] * 32, "x"), (5200, [1.0], "x"), (None, rows[0][1], "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, id string")
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0).toPandas()
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    for query in range(0, 3000, 20):
        scores = units @ units[query]
        scores[query] = -2
        best = np.lexsort((np.arange(3000), -scores))[:5]
        own = found[found.query_id == query].sort_values("rank")
        assert len(own) == 5 and np.allclose(own.score, scores[own.vec_id])
        hits += len(set(best) & set(own.vec_id))
    assert hits >= 0.9 * 750
    assert found[found.query_id == 20].vec_id.tolist()[:2] == [7, 8]
    assert set(found.query_id) == set(range(0, 3000, 20))


SYLLABLES = {"aa": "ba do ki lu", "bb": "sch ung ver ich", "cc": "eau ment que oi", "dd": "ción ado esta ll"}


def _text(draw, lang, words=40):
    return " ".join("".join(draw.choices(SYLLABLES[lang].split(), k=3)) for _ in range(words))


def test_language_of_unseen_texts(spark):
    draw = random.Random(1)
    rows = [(i, _text(draw, lang), lang, "x") for i, lang in enumerate(list(SYLLABLES) * 30)]
    frame = spark.createDataFrame(rows + [(900, None, "aa", "x"), (901, "12 !", "aa", "x"), (902, "", None, "x")], "doc_id long, text string, lang string, score_ string")
    model = language.train(frame.where("doc_id % 3 != 0"))
    got = {r["doc_id"]: r for r in language.identify(frame, model).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang, _ in rows)
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (900, 901, 902))
    assert language.identify(frame, language.train(frame.limit(0))).where("lang_pred != 'und'").isEmpty()


def test_codewords_differ_in_many_bits():
    for n in (2, 4, 6, 12, 40):
        codes = language.codewords(n)
        apart = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
        assert min(apart) >= (1 if n == 2 else 2 ** (n - 2) if n <= 6 else 10)


def _labelled(spark, draw):
    rows = []
    for i in range(400):
        words = _text(draw, "aa", 60).split()
        toxic, good = i % 7 == 0, i % 4 != 0
        if toxic:
            words[draw.randrange(60)] = words[draw.randrange(60)] = draw.choice(["villain", "rotter"])
        rows.append((i, " ".join(words if good else [w + "#%" for w in words]), int(toxic), int(good)))
    rows += [(900, None, None, None), (901, "", 0, 1)]
    return rows, spark.createDataFrame([(a, b) for a, b, _, _ in rows], "doc_id long, text string"), \
        spark.createDataFrame([(a, c, d) for a, _, c, d in rows], "doc_id long, toxic int, quality int")


def test_toxicity_and_quality_of_unseen_texts(spark):
    rows, docs, labels = _labelled(spark, random.Random(2))
    seen = docs.where("doc_id % 3 != 0")
    model = toxicity.train(toxicity.labelled_texts(seen, labels))
    verdicts = {r[0]: r[1] for r in docs.select("doc_id", model.score(F.col("text"))["toxic"]).collect()}
    assert all((verdicts[i] >= 0.5) == bool(toxic) for i, _, toxic, _ in rows)
    rules = quality.train(seen.join(labels, "doc_id"))
    scores = {r["doc_id"]: r for r in quality.with_quality(docs, rules).collect()}
    assert all(scores[i]["predicted"] == good for i, _, _, good in rows if i < 900)
    assert all(0 <= r["score"] <= 1 for r in scores.values())


def test_classifiers_without_labels_keep_everything(spark):
    _, docs, labels = _labelled(spark, random.Random(3))
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == docs.count()
    assert quality.drop_poor(docs, labels.limit(0)).count() == docs.count()
    assert toxicity.drop_toxic(docs.limit(0), labels).count() == 0


def test_tree_rules_are_paths():
    text = "\n".join(["  Tree 0 (weight 1.0):", "    If (feature 1 <= 0.5)", "     If (feature 2 > 3.0)", "      Predict: 0.0",
                      "     Else (feature 2 <= 3.0)", "      Predict: 1.0", "    Else (feature 1 > 0.5)", "     Predict: 1.0"])
    assert set(quality.tree_rules(text)) == {((1, "<=", 0.5),), ((1, "<=", 0.5), (2, ">", 3.0)), ((1, "<=", 0.5), (2, "<=", 3.0)), ((1, ">", 0.5),)}
