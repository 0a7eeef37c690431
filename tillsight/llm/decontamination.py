"""Benchmark questions in training documents, also where their numbers, names or units were changed.

Texts are canonicalised word by word: numbers, names (capitalised words inside a sentence)
and units (after a number) become typed placeholders, other words lose case and punctuation. Every
window of eight canonical words is hashed, and document windows are joined with those of
the benchmark. Inserted and deleted words shift the offset between document and item, so matching
windows are added up over neighbouring offsets, as far apart as the item is long. There, most
values behind the placeholders must be kept or replaced consistently: a re-parameterised
question turns every "12" into the same new number, while unrelated text that only
shares a template doesn't. Different values may get the same new one.

Names can't be told in text that is all in lower case or capitals, so windows are also joined with
names as plain lower-case words.

Items of fewer than eight words are one window of their exact words. In scripts without spaces
between words, every character counts as a word.

Only DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.common import BROADCAST_IDS, let, read_table, small_or_shuffled
from tillsight.session import checkpointed

WINDOW_WORDS = 8
MIN_SHARE = 0.3            # of an item's windows that must match near one place
CONSISTENT_SHARE = 7 / 8   # of an item's values must each be replaced by the usual new value, ...
KEPT_SHARE = 2 / 3         # ... or so many be kept as they are, ...
CHANGED_WORDS = 1 / 12     # ... or at most so many of all words be changed; one always may
BROADCAST_WINDOWS = 500_000  # up to so many benchmark windows (about 20 MB) are sent to all executors

UNITS = ("mm", "cm", "m", "km", "in", "ft", "mi", "mg", "g", "kg", "t", "lb", "oz", "ml", "l", "ms", "s", "min", "h",
         "hours", "days", "weeks", "months", "years", "percent", "dollars", "euros", "usd", "eur", "km/h", "mph", "kb", "mb", "gb")

# Thai, Lao, Burmese, Khmer, Japanese and Chinese; the first range passes over other letters quickly.
UNSPACED = (r"[\x{E00}-\x{3FFFF}&&[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{3007}\x{3040}-\x{30FF}"
            r"\x{31F0}-\x{31FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9D}\x{20000}-\x{3FFFF}]]")

NAME, UNIT, JOINT = "\u0001", "\u0002", "\u0003"  # mark words of a text; removed from it beforehand


def marked_text(text: Column) -> Column:
    """A text as lower-case words, each after one space; names and units are marked by their first character."""
    text = replaced(F.coalesce(text.cast("string"), F.lit("")), NAME + UNIT + JOINT, " ")
    text = F.regexp_replace(text, UNSPACED, " $0 ")
    text = F.regexp_replace(text, r"([0-9])[.,:/](?=[0-9])", rf"$1{JOINT}")
    text = F.regexp_replace(text, r"\s(?<=[\p{Ll}0-9,;:]\s)(?=\p{Lu}\p{Ll})", f" {NAME}")
    text = F.regexp_replace(text, rf"(?i)([0-9])\s?(?=(?:{'|'.join(UNITS)})\b)", rf"$1 {UNIT}")
    return F.rtrim(F.regexp_replace(F.concat(F.lit(" "), F.lower(text)), rf"[^\p{{L}}\p{{N}}{NAME}{UNIT}{JOINT}]+", " "))


def replaced(text: Column, characters: str, by: str) -> Column:
    """``text`` with ``by`` for each of the ``characters``; much faster than ``translate``, which looks up every character."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(by))
    return text


def words_of(marked: Column) -> Column:
    return F.slice(F.split(marked, " "), 2, F.length(marked) + 1)


def canonical(word: Column) -> Column:
    """A typed placeholder for numbers, names and units; any other word as it is."""
    first = F.substring(word, 1, 1)
    return F.when(first.isin(NAME, UNIT), first).when(first.between("0", "9"), F.lit("0")).otherwise(word)


def windows_of(texts: DataFrame, key: str, short: list[int]) -> DataFrame:
    """(``key``, at, n_words, window): hashes of all windows of the marked texts in column ``marked``, by their first word.

    Windows of eight words have placeholders as :func:`canonical` has them, and come again with names as
    plain words where that differs. Those of the lengths in ``short`` have the exact words, but for their case."""
    typed_numbers = F.regexp_replace(F.regexp_replace("marked", f" {UNIT}[^ ]*", f" {UNIT}"), " [0-9][^ ]*", " 0")
    forms = (texts.select(key, "marked", typed_numbers.alias("numbered"))
             .select(key, words_of(F.regexp_replace("numbered", f"{NAME}[^ ]*", NAME)).alias("typed"),
                     words_of(replaced(F.col("numbered"), NAME, "")).alias("caseless"),
                     words_of(replaced(F.col("marked"), NAME + UNIT, "")).alias("exact")))

    def window(words: str, n_words: int) -> Column:
        return F.when(F.size(words) >= F.col("at") + n_words, F.xxhash64(F.slice(words, F.col("at") + 1, n_words)))
    # An inner explode would add a filter that works out the words a second time.
    hashed = (forms.select("*", F.posexplode_outer("typed").alias("at", "word"))
              .select(key, "at", window("typed", WINDOW_WORDS).alias("typed"), window("caseless", WINDOW_WORDS).alias("caseless"),
                      *(window("exact", n).alias(f"exact_{n}") for n in short)))
    kinds = [(WINDOW_WORDS, F.col("typed")), (WINDOW_WORDS, F.when(F.col("caseless") != F.col("typed"), F.col("caseless"))),
             *((n, F.col(f"exact_{n}")) for n in short)]
    return (hashed.select(key, "at", F.stack(F.lit(len(kinds)), *(c for n, hashes in kinds for c in (F.lit(n), hashes))).alias("n_words", "window"))
            .where("window is not null"))


def replacements(pairs: Column) -> Column:
    """Counts over ``pairs`` (ours, theirs) of an item's values and a document's: ``consistent`` has the most
    frequent replacement of every value, ``kept`` the equal pairs, ``changed`` the distinct unequal ones."""
    def step(state: Column, pair: Column) -> Column:
        known = state["ours"] == pair["ours"]
        again = known & (state["theirs"] == pair["theirs"])
        run = F.when(again, state["run"] + 1).otherwise(1)
        equal = pair["ours"] == pair["theirs"]
        return F.struct(pair["ours"].alias("ours"), pair["theirs"].alias("theirs"), run.alias("run"),
                        F.when(known, F.greatest(state["most"], run)).otherwise(1).alias("most"),
                        (state["consistent"] + F.when(known, 0).otherwise(state["most"])).alias("consistent"),
                        (state["kept"] + equal.cast("int")).alias("kept"),
                        (state["changed"] + (~equal & ~again).cast("int")).alias("changed"))
    start = F.struct(*(F.lit("").alias(c) for c in ("ours", "theirs")),
                     *(F.lit(0).alias(c) for c in ("run", "most", "consistent", "kept", "changed")))
    return F.aggregate(F.array_sort(pairs), start, step, lambda state: F.struct(
        (state["consistent"] + state["most"]).alias("consistent"), state["kept"].alias("kept"), state["changed"].alias("changed")))


def near_one_place(matches: DataFrame) -> DataFrame:
    """The matched windows of each document and item (doc_id, item, item_windows, at, item_at) by regions of offsets:
    ``matches`` has each of the item's windows once, with the offset that most windows share.

    Regions overlap by half, so offsets no further apart than the item is long always share one."""
    offsets = (matches.groupBy("doc_id", "item", "item_windows", (F.col("at") - F.col("item_at")).alias("offset"))
               .agg(F.collect_set("item_at").alias("places")))
    region = F.floor(F.col("offset") / (F.col("item_windows") + (WINDOW_WORDS - 1)))
    return (offsets.withColumn("region", F.explode(F.array(region, region - 1)))
            .select("doc_id", "item", "item_windows", "region", F.struct(F.size("places").alias("shared"), "offset").alias("best"),
                    F.explode("places").alias("item_at"))
            .groupBy("doc_id", "item", "item_windows", "region", "item_at").agg(F.max("best").alias("best"))
            .groupBy("doc_id", "item", "item_windows", "region")
            .agg(F.array_sort(F.collect_list(F.struct("item_at", "best.offset"))).alias("matches")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs (doc_id, item_id) where a document holds at least ``min_share`` of an item near one place.

    ``matched_windows`` and ``item_windows`` count windows of eight words; ``changed_values`` counts
    the item's placeholder values that the document replaced by others. Documents are read
    whole. Items shorter than a window are found only word for word. Empty texts and rows without
    an id are never reported; repeated rows give one result. Columns other than the ids and ``text`` are ignored."""
    items = (benchmark.where("item_id is not null").select("item_id", marked_text(F.col("text")).alias("marked")).distinct())
    items = items.select(F.xxhash64("item_id", "marked").alias("item"), "item_id", "marked", words_of(F.col("marked")).alias("item_words"))
    items = checkpointed(items.where(F.size("item_words") > 0).withColumn("window_words", F.least(F.size("item_words"), F.lit(WINDOW_WORDS))))
    is_short = F.col("window_words") < WINDOW_WORDS
    short = [row[0] for row in items.where(is_short).select("window_words").distinct().collect()]  # 7 lengths at most
    sizes = items.select("item", F.col("window_words").alias("n_words"), (F.size("item_words") - F.col("window_words") + 1).alias("item_windows"))
    item_windows = (windows_of(items, "item", short).join(sizes, ["item", "n_words"])
                    .select("item", "item_windows", F.col("at").alias("item_at"), "window").distinct())
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    windows = windows_of(texts.select("doc_id", marked_text(F.col("text")).alias("marked")), "doc_id", short).drop("n_words")
    matches = windows.join(small_or_shuffled(item_windows, BROADCAST_WINDOWS), "window")
    close = checkpointed(near_one_place(matches).where(F.size("matches") >= F.col("item_windows") * min_share)
                         .join(items.drop("marked"), "item"))

    def places(match: Column, i: Column) -> Column:
        """The item's words in a matched window that no window before it had."""
        covered = F.coalesce(F.get(F.col("matches"), i - 1)["item_at"] + F.col("window_words"), F.lit(0))
        return F.sequence(F.greatest(match["item_at"], covered), match["item_at"] + F.col("window_words") - 1)

    def word_pairs(words: Column) -> Column:
        return F.flatten(F.transform("matches", lambda match, i: F.transform(places(match, i), lambda at: F.struct(
            F.get("item_words", at).alias("ours"), F.get(words, at + match["offset"]).alias("theirs")))))

    def slots(pairs: Column) -> Column:
        return F.filter(pairs, lambda pair: (canonical(pair["ours"]) != pair["ours"]) & (canonical(pair["ours"]) == canonical(pair["theirs"])))

    def compared(words: Column) -> Column:
        return let(word_pairs(words), lambda pairs: let(slots(pairs), lambda values: F.struct(
            F.size(pairs).alias("n_pairs"), F.size(values).alias("n_values"), replacements(values).alias("found"))))
    n_values, kept = F.col("n_values"), F.col("found.kept")
    same = ((F.col("found.consistent") >= n_values * CONSISTENT_SHARE) | (kept >= n_values * KEPT_SHARE)
            | (n_values - kept <= F.greatest(F.lit(1), F.col("n_pairs") * CHANGED_WORDS)))
    held = small_or_shuffled(close.select("doc_id").distinct(), BROADCAST_IDS)
    # ``inline`` keeps the filter behind it, which would otherwise compare the words again for each of its terms.
    return (close.join(texts.join(held, "doc_id", "left_semi").select("doc_id", marked_text(F.col("text")).alias("marked")), "doc_id")
            .select("doc_id", "item_id", "item_windows", F.size("matches").alias("matched_windows"),
                    F.inline(F.array(let(words_of(F.col("marked")), compared)))).where(same)
            .groupBy("doc_id", "item_id").agg(F.max("matched_windows").alias("matched_windows"), F.max("item_windows").alias("item_windows"),
                                              F.min("found.changed").alias("changed_values")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without an id stay."""
    leaks = checkpointed(find_leaks(docs, benchmark).select("doc_id").distinct())
    return docs.join(small_or_shuffled(leaks, BROADCAST_IDS), "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
