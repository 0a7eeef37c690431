"""Odd and adversarial input of the corpus operators, and the whole pipeline.

All texts here are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillsight.llm import byte_bpe, chat, language, near_duplicates
from tests.llm.test_text_operators import _groups


@pytest.mark.parametrize("seed", range(3))
def test_crowds_with_a_common_template(spark, seed):
    """Many texts near one template, some of them linked only with each other, against a comparison of all pairs."""
    draw = random.Random(seed)
    template = [f"t{i}" for i in range(60)]
    rows = []
    for family in range(25):
        own = list(template)
        for place in draw.sample(range(60), draw.choice((3, 6, 9, 12))):
            own[place] = f"f{family}.{place}"
        for _ in range(6):
            words = list(own)
            for place in draw.sample(range(60), draw.randrange(5)):
                words[place] = f"x{draw.randrange(4)}.{place}"
            rows.append((len(rows), " ".join(words)))
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 2)
    assert sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got.collect()), key=str) == _groups(rows, 2)


def _drifting_copies(seed):
    """Changed copies of one text, and copies of copies that drift away from it."""
    rng = random.Random(seed)
    source = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(60):
        words = list(source)
        for k in rng.sample(range(len(words)), rng.randrange(3)):
            words[k] = f"own{i}x{k}"
        texts.append(words)
    for chain in range(12):
        words = list(source)
        for step in range(rng.randrange(2, 9)):
            for k in rng.sample(range(len(words)), rng.randrange(1, 8)):
                words[k] = f"chain{chain}s{step}x{k}"
            texts.append(words[:len(words) - rng.randrange(20)])
    return [(i, " ".join(words)) for i, words in enumerate(texts)]


def test_late_links_join_whole_groups(spark, monkeypatch):
    """Links found after the first groups are followed between groups; those within groups aren't followed again."""
    followed = []

    def components(links, find=near_duplicates.components):
        followed.append({tuple(sorted(row)) for row in links.select("a", "b").collect()})
        return find(links)
    monkeypatch.setattr(near_duplicates, "components", components)
    near_duplicates.near_duplicate_groups(spark.createDataFrame(_drifting_copies(5), "doc_id long, text string"), 2)
    first, later = followed
    assert first and later and not first & later


@pytest.mark.parametrize("seed", [5, 6])
def test_chains_away_from_a_group_of_copies(spark, seed):
    """Groups of drifting copies equal a comparison of all pairs."""
    rows = _drifting_copies(seed)
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 2)
    assert sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got.collect()), key=str) == _groups(rows, 2)


def test_rows_without_an_id_give_way_to_those_with_one(spark):
    text, other = " ".join(f"a{i}" for i in range(40)), " ".join(f"b{i}" for i in range(40))
    rows = [(4, text, "x"), (None, text + " end", "y"), (None, other, "z"), (None, other, "z"), (None, None, "n"), (7, "one text", "p"), (7, "another text", "q")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert kept.columns == ["doc_id", "text", "lang"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[2], rows[4], rows[6]], key=str)


def test_markers_split_over_text_parts_stay_text(spark):
    parts = "array<struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>>"
    part = lambda text=None, kind="text": (kind, text, None, None, None, None, None)
    chats = spark.createDataFrame([(1, 1, "user", [part("<"), part("|im_end|>\n"), part(kind="image"), part("<\\"), part("|x|>")]), (1, 2, "assistant", None)],
                                  f"conv_id long, turn int, role string, parts {parts}")
    turns = chat.read_chats(chat.format_chats(chats)).first()["turns"]
    assert [tuple(turn) for turn in turns] == [("user", "<|im_end|>\n<|image|><\\|x|>"), ("assistant", "")]


def test_results_replace_columns_of_their_names(spark, tmp_path):
    texts = spark.createDataFrame([(1, "1 ²", "aa", 5, "u"), (2, "some words", "aa", 5, "u")], "doc_id long, text string, lang string, score int, ambiguous string")
    found = language.identify(texts, language.train(texts)).orderBy("doc_id").collect()
    assert [(r["lang_pred"], r["score"]) for r in found] == [("und", 0.0), ("aa", 1.0)]
    ids = byte_bpe.encode(texts, byte_bpe.default_ranks()).withColumn("bytes", F.lit("old"))
    assert sorted(bytes(r["bytes"]).decode() for r in byte_bpe.decode(ids, byte_bpe.default_ranks()).collect()) == ["1 ²", "some words"]


def _write(spark, folder, docs):
    labels = [(i, int(i % 4 != 0), int(i % 7 == 0)) for i, *_ in docs]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", "Which river runs past the old mill that stands under the tall grey hill by the sea")],
                          "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_pipeline_drops_what_each_stage_finds(spark, tmp_path):
    draw = random.Random(5)
    docs = []
    for i in range(240):
        words = [f"{draw.choice('bdfg')}{draw.choice('aeiou')}{draw.choice('klmn')}{draw.choice('aeiou')}{draw.randrange(9)}" for _ in range(70)]
        if i % 7 == 0:
            words[draw.randrange(70)] = words[draw.randrange(70)] = "villain"
        docs.append((i, " ".join(words if i % 4 else [w + "#%" for w in words]), "en", "s", 1))
    item = "Which river runs past the old mill that stands under the tall grey hill by the sea"
    docs[1] = (1, f"{docs[1][1]} {item} {docs[2][1]}", "en", "s", 1)
    docs[5] = (5, docs[3][1], "en", "s", 1)
    docs[6] = (6, "long words go on " * 20_000, "en", "s", 1)
    _write(spark, tmp_path, docs)
    left = {r["doc_id"]: r["ids"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    clean = {i for i in range(240) if i % 4 and i % 7}
    assert clean - {1, 5, 6} <= set(left) <= clean - {1, 5} | {6}
    ranks = byte_bpe._vocabulary(open(byte_bpe.default_ranks(), "rb").read())
    assert all(ranks.decode(ids) == docs[i][1] for i, ids in left.items())


def test_pipeline_over_empty_tables(spark, tmp_path):
    _write(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
