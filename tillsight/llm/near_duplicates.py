"""Near-duplicate documents by SetSketch registers.

1. Each document becomes a set of word shingles and a sketch of 150 registers
   (:mod:`tillsight.llm.setsketch`). Documents with equal sets form one class,
   named by a 64-bit fingerprint of the set.
2. Classes that agree in all registers of a band meet in that band's bucket. A
   pair of similarity 0.8 misses all 30 bands with a probability of 7 in a million.
3. In each bucket, every class is compared with one pivot, the class that meets
   most others. In a group of copies this is the text they derive from, so the
   comparisons grow with the group's size, not with its square. The similarity is first
   estimated from both sketches by likelihood; only pairs that aren't clearly below the
   limit have their whole sets compared.
4. Classes that a pivot left unconnected may still be linked to each other. What
   they share with the pivot, and what else they share with anyone, bounds their
   similarity. Those that the bound allows are compared if they share one of their
   rarest shingles, as all sets of this similarity do; those already in the pivot's
   group are never compared with each other.
5. Links come only from comparing whole sets. Connected components give the groups.

Nothing is capped, and no step lists all pairs of a group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.llm import setsketch
from tillsight.llm.common import BROADCAST_IDS, read_table, short_batches, small_or_shuffled
from tillsight.operators.components import components
from tillsight.session import checkpointed

BANDS, BAND_ROWS = 30, 5
REGISTERS = BANDS * BAND_ROWS
ROW_KEY = "_near_duplicates_row"


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``min_percent`` percent; ``component_id`` is the smallest id that a
    document is linked to over any number of links, itself included, and ``kept`` marks the
    document with that id. Words are separated by ASCII white space, and A-Z equal a-z. A text
    with fewer words than a shingle has one shingle; an empty or NULL text has none and is linked
    with nothing. Rows that repeat an id are rows of their own. A row without an id takes part,
    but never names a group: its ``component_id`` is NULL, and it is kept, only if no row linked
    to it has an id. Other columns of ``docs`` are ignored."""
    short_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = checkpointed(texts.mapInArrow(
        _sketcher(shingle_words), "id long, n long, node long, registers binary, bands array<long>"))
    classes = checkpointed(sketches.where("n > 0").groupBy("node").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("registers").alias("registers"),
        F.first("bands").alias("bands")))
    met = _met_in_buckets(classes)
    ids = small_or_shuffled(met.join(classes, "node").select("id").distinct(), BROADCAST_IDS)
    sets = _shingle_sets(texts, ids, shingle_words)
    pairs = checkpointed(_estimated(met.where("node != pivot"), classes, min_percent / 100))
    compared = checkpointed(_with_sets(pairs.where("near"), sets, "node", "pivot").select(
        "node", "pivot", F.size("node_set").alias("n"), F.size("pivot_set").alias("pivot_n"),
        F.size(F.array_intersect("node_set", "pivot_set")).alias("common"),
        F.array_except("node_set", "pivot_set").alias("extra")))
    links = compared.where(f"100 * common >= {min_percent} * (n + pivot_n - common)").select(
        F.col("node").alias("a"), F.col("pivot").alias("b"))
    groups = components(links)
    placed = classes.select("node", "id").join(groups.withColumnRenamed("id", "node"), "node", "left").select(
        "node", "id", F.coalesce("component", "node").alias("component"))
    more = _links_past_pivots(compared, pairs.where("not near"), groups, sets, min_percent)
    if not more.isEmpty():
        merged = components(more).select(F.col("id").alias("component"), F.col("component").alias("whole"))
        placed = placed.join(merged, "component", "left").select("node", "id", F.coalesce("whole", "component").alias("component"))
    names = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    places = placed.join(names, "component").select("node", "component_id")
    return (sketches.select("id", "n", "node").join(places, "node", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def _fingerprints(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each set, whatever order its elements come in."""
    sums = np.append(np.uint64(0), np.cumsum(setsketch.mix(elements ^ np.uint64(0xA5A5A5A5)), dtype=np.uint64))
    return setsketch.mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def _sketcher(shingle_words: int):
    def sketch(batches):
        for batch in batches:
            at = 0
            for elements, bounds in setsketch.shingle_sets(batch.column("text"), shingle_words):
                values = setsketch.registers(elements, bounds, REGISTERS)
                keys = setsketch.band_keys(values, BAND_ROWS).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(at, len(values)), pa.array(np.diff(bounds), pa.int64()),
                     pa.array(_fingerprints(elements, bounds)),
                     pa.array([row.tobytes() for row in values], pa.binary()),
                     pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * BANDS, keys.ravel())],
                    names=["id", "n", "node", "registers", "bands"])
                at += len(values)
    return sketch


def _met_in_buckets(classes: DataFrame) -> DataFrame:
    """(node, pivot) for every class that shares a bucket with another; pivots come with themselves."""
    rows = classes.select("node", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    met = checkpointed(rows.join(shared, "band"))
    weights = met.groupBy("node").agg(F.sum("size").alias("weight"))
    pivots = met.join(weights, "node").groupBy("band").agg(F.max_by("node", F.struct("weight", "node")).alias("pivot"))
    return checkpointed(met.join(pivots, "band").select("node", "pivot").distinct())


def _shingle_sets(texts: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """(node, shingles) of the documents with these ids, computed again from their texts."""
    def to_sets(batches):
        for batch in batches:
            for elements, bounds in setsketch.shingle_sets(batch.column("text"), shingle_words):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_fingerprints(elements, bounds)),
                     pa.ListArray.from_arrays(bounds.astype(np.int32), elements.view(np.int64))],
                    names=["node", "shingles"])
    wanted = texts.join(ids.withColumnRenamed("id", "wanted"), F.col("id").eqNullSafe(F.col("wanted")), "left_semi")
    return checkpointed(wanted.mapInArrow(to_sets, "node long, shingles array<long>").dropDuplicates(["node"]))


def _with_sets(pairs: DataFrame, sets: DataFrame, a: str, b: str) -> DataFrame:
    """``pairs`` with the shingles of both columns, as ``<column>_set``."""
    for name in (a, b):
        pairs = pairs.join(sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set")), name)
    return pairs


def _estimated(pairs: DataFrame, classes: DataFrame, limit: float) -> DataFrame:
    """(node, pivot, n, near): ``near`` unless the estimate is five standard errors below ``limit``."""
    margin = 5 * math.sqrt(limit * (1 - limit) / REGISTERS)

    def estimate(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(f"registers_{x}").to_pylist()), np.uint16)
                    .reshape(-1, REGISTERS) for x in ("node", "pivot"))
            sizes = (batch.column(f"n_{x}").to_numpy().astype(float) for x in ("node", "pivot"))
            near = setsketch.joint_estimate(a, b, *sizes) >= limit - margin
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("node", "pivot", "n_node")), pa.array(near)],
                                             names=["node", "pivot", "n", "near"])
    for name in ("node", "pivot"):
        pairs = pairs.join(classes.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"),
                                          F.col("registers").alias(f"registers_{name}")), name)
    return pairs.mapInArrow(estimate, "node long, pivot long, n long, near boolean")


def _links_past_pivots(compared: DataFrame, far: DataFrame, groups: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Links (a, b) between groups, from classes that met the same pivot but are not yet in one group.

    Two sets share at most what each shares with the pivot, plus those further shingles that
    some other member of the pivot's bucket has as well. Sets that are ``far`` from the pivot
    were not compared with it; for them, all shingles that the pivot or another member has count as further ones."""
    limit = lambda common, sizes: f"{100 + min_percent} * ({common}) >= {min_percent} * ({sizes})"
    members = (compared.select("node", "pivot", "n", "common", "extra", F.lit(False).alias("far"))
               .union(far.select("node", "pivot", "n", F.lit(0), F.array().cast("array<long>"), F.lit(True)))
               .join(groups.withColumnRenamed("id", "node"), "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    members = checkpointed(_of_several_groups(members))
    beyond = members.where("far").select("pivot", "node")
    whole = beyond.union(beyond.select("pivot", F.col("pivot").alias("node")).distinct()).join(sets, "node").select("pivot", "node", "shingles")
    extras = members.select("pivot", "node", "extra").union(whole).select("pivot", "node", F.explode("extra").alias("shingle"))
    shared = extras.groupBy("pivot", "shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    further = extras.join(shared, ["pivot", "shingle"]).groupBy("pivot", "node").agg(F.count("*").alias("further"))
    members = (members.drop("extra").join(further, ["pivot", "node"], "left").na.fill(0, ["further"])
               .where(limit("common + further", "n + least_n")).drop("least_n"))
    members = checkpointed(_of_several_groups(members).select("pivot", "node", "component", "n").join(sets, "node"))
    pairs = _with_sets(_sharing_rare_shingles(members, groups, min_percent), sets, "a", "b")
    exact = limit("size(array_intersect(a_set, b_set))", "size(a_set) + size(b_set)")
    return checkpointed(pairs.where(exact).select(F.col("a_group").alias("a"), F.col("b_group").alias("b")).distinct())


def _sharing_rare_shingles(members: DataFrame, groups: DataFrame, min_percent: int) -> DataFrame:
    """Pairs (a, b) of members of one pivot that may be similar enough, with their different groups (a_group, b_group).

    Put the shingles of each set in one order: first those that no such pair can share, which need only be
    counted, then those with the fewest holders. Two sets that share at least k
    shingles have their first common one among the first n - k + 1 of each. Here k is at least ``min_percent`` of the
    larger set, and more of the smaller one, and what follows the common shingle must suffice for the rest."""
    pivots = groups.select(F.col("id").alias("pivot"), F.col("component").alias("pivot_component"))
    held = members.join(pivots, "pivot", "left").select(
        "pivot", "node", "component", "n", (F.col("component") != F.coalesce("pivot_component", "pivot")).alias("outside"),
        F.explode("shingles").alias("shingle"))
    holders = (held.groupBy("pivot", "shingle").agg(F.count("*").alias("holders"), F.max("outside").alias("reached"))
               .where("holders > 1 and reached").drop("reached"))
    each = Window.partitionBy("pivot", "node")
    place = F.col("n") - F.count("*").over(each) + F.row_number().over(each.orderBy("holders", "shingle"))
    of_larger = f"n - ({min_percent} * n + 99) div 100 + 1"
    of_smaller = f"n - ({2 * min_percent} * n + {99 + min_percent}) div {100 + min_percent} + 1"
    first = checkpointed(held.join(holders, ["pivot", "shingle"]).withColumn("place", place)
                         .where(f"place <= {of_larger}")
                         .withColumn("if_smaller", F.expr(f"place <= {of_smaller}")))
    a, b = first.where("outside").alias("a"), first.alias("b")
    fits = "if(a.n < b.n or (a.n = b.n and a.node < b.node), a.if_smaller, b.if_smaller)"
    suffices = f"{100 + min_percent} * (1 + least(a.n - a.place, b.n - b.place)) >= {min_percent} * (a.n + b.n)"
    one, other = (F.struct(f"{x}.node", f"{x}.component") for x in "ab")
    return (a.join(b, F.expr(f"a.pivot = b.pivot and a.shingle = b.shingle and a.component != b.component and {fits} and {suffices}"))
            .select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()
            .select("a.node", "a.component", "b.node", "b.component").toDF("a", "a_group", "b", "b_group"))


def _of_several_groups(members: DataFrame) -> DataFrame:
    """The members of those pivots whose members are in more than one group; ``least_n`` is the smallest size."""
    groups = members.groupBy("pivot").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("n").alias("least_n"))
    return members.join(groups.where("low != high").select("pivot", "least_n"), "pivot")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Rows without an id stay unless they are near-duplicates of one with an id or of another that stays; of
    rows that share their id, the one with the smallest text stays. All columns are kept."""
    # Rows without an id get one from their text, greater than the ids in use, so that it never wins over them.
    made_up = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(2 ** 62)
    keyed = docs.withColumn(ROW_KEY, F.coalesce(F.col("doc_id").cast("long"), made_up))
    groups = near_duplicate_groups(keyed, shingle_words, min_percent, id_col=ROW_KEY)
    ids = checkpointed(groups.groupBy(ROW_KEY).agg(F.max("kept").alias("kept"), F.count("*").alias("rows")))
    kept = keyed.join(small_or_shuffled(ids.where("not kept").select(ROW_KEY), BROADCAST_IDS), ROW_KEY, "left_anti")
    repeated = ids.where("kept and rows > 1").select(ROW_KEY)
    if not repeated.isEmpty():
        repeated = small_or_shuffled(repeated, BROADCAST_IDS)
        row = F.min(F.struct("text", *[c for c in docs.columns if c != "text"])).alias("row")
        one_each = kept.join(repeated, ROW_KEY, "left_semi").groupBy(ROW_KEY).agg(row).select(ROW_KEY, "row.*")
        kept = kept.join(repeated, ROW_KEY, "left_anti").unionByName(one_each)
    return kept.select(docs.columns)


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their pairs of neighbouring words."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"), shingle_words=2)
