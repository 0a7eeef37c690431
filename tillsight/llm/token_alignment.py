"""How the tokens of two tokenizers line up in the same text.

Tokenizer A is a byte-level BPE of the tokenizers library, B a sentencepiece model. Both
report which characters each token covers. Where a character is spread over several tokens,
those spans overlap or are empty, and the tokens' own bytes tell where each one ends. Byte
offsets where tokens of both end cut a text into groups; each A token of a group is linked with
each B token of it. How many documents link two ids shows which ids mean the same.

Neither tokenizer joins characters across a space that follows a visible character, so texts
are cut there, and words that a task has aligned before are looked up.

The links of every document are stored, then counted over all documents, then read again to
add up their counts. The most frequent pairs of ids are sent to all executors; if there are too many
pairs for that, the rare ones are joined.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillsight.llm.common import read_table, short_batches
from tillsight.session import checkpointed, run_folder

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
BROADCAST_PAIRS = 4_000_000   # the most frequent pairs, up to so many (68 MB), are sent to all executors
KNOWN_WORDS = 400_000         # words that a task remembers before it starts afresh
LINE_WORDS = 100              # new words that are encoded together
LISTED_LINKS = 256            # groups with more links than this have equal ones counted, not listed
WORD_BORDER = re.compile(r"(?<=\S)(?= [\s\S])")
B_BITS = 32                   # a pair of ids is one number: a << 32 | b
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 bytes: printable ones stand for themselves, others follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}


def token_ends(begins: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The byte offset where each token ends, from the spans of all tokens and their sizes in bytes.

    A span gives it directly, unless it is empty or the next one starts before its end: then a
    character is spread over tokens, and their bytes are counted on from the last certain end."""
    certain = ends > begins
    certain[:-1] &= begins[1:] >= ends[:-1]
    counted = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(certain, np.arange(len(ends)), -1))
    return counted + np.where(last >= 0, ends[last] - counted[last], 0)


def _offsets(sizes) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int64)


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every run, one run after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


class Vocabulary:
    """The bytes of every token, and its id as text with each separator that can follow it."""

    def __init__(self, tokens: list[bytes]):
        self.bytes = pa.array(tokens, pa.binary())
        self.sizes = np.array([len(token) for token in tokens])
        self.written = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(len(tokens))], pa.string())


class Aligner:
    """Aligns words and remembers them: a word's number is its place in all lists."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.a = Tokenizer.from_str(byte_tokenizer)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        alphabet = byte_alphabet()
        tokens = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_vocabulary = Vocabulary([bytes(alphabet.get(c, 0) for c in token) for token in tokens])
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_vocabulary = Vocabulary([bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("\u2581", " ").encode()
                                        for i, piece in enumerate(pieces)])
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[bytes] = []                    # `a1,a2|b1;a3|b2,b3`
        self.counts = np.zeros((0, len(COUNTS) + 1), np.int64)  # COUNTS, and 1 if the tokens' bytes aren't the word's
        self.link_ends = np.zeros(1, np.int64)           # where each word's links end in the next two
        self.pairs, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def number(self, words: list[str]) -> np.ndarray:
        """The number of each of these distinct words, which start with a space."""
        if len(self.numbers) > KNOWN_WORDS:
            self.forget()
        new = [word for word in words if word not in self.numbers]
        if new:
            self._align(new)
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
        return np.array([self.numbers[word] for word in words], np.int64)

    def _align(self, words: list[str]) -> None:
        """Encode words joined to lines, which is faster; one that ends with white space closes its line."""
        texts = pa.array(words, pa.string())
        starts = np.frombuffer(texts.buffers()[1], np.int32)[:len(words) + 1].astype(np.int64)
        raw = texts.buffers()[2].to_pybytes()[:starts[-1]]
        closing = [i + 1 for i, word in enumerate(words) if word[-1].isspace()]
        borders = sorted({*range(0, len(words), LINE_WORDS), *closing, len(words)})
        lines = ["".join(words[i:j]) for i, j in zip(borders, borders[1:])]
        # Spans of A count characters; these are the bytes where the characters of all words start.
        characters = np.append(np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80), starts[-1])
        a = self.a.encode_batch(lines, add_special_tokens=False)
        a_ids = np.fromiter(chain.from_iterable(line.ids for line in a), np.int64)
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(line.offsets for line in a)), np.int64).reshape(-1, 2)
        spans = characters[spans + np.repeat(_offsets([len(line) for line in lines])[:-1], [len(line) for line in a])[:, None]]
        # Spans of B count bytes, and leave out the space in front of a line.
        b = [line.pieces for line in self.b.encode([line[1:] for line in lines], return_type="proto", num_threads=1)]
        b_ids = np.array([piece.id for line in b for piece in line], np.int64)
        b_spans = np.array([[piece.begin for line in b for piece in line], [piece.end for line in b for piece in line]], np.int64).T
        b_spans = b_spans + (np.repeat(starts[borders[:-1]], [len(line) for line in b]) + 1)[:, None]
        a_sizes, b_sizes = (np.bincount(np.searchsorted(starts, span[:, 0], "right") - 1, minlength=len(words)) for span in (spans, b_spans))
        wrong = self._differing(raw, starts, ((a_ids, a_sizes, self.a_vocabulary), (b_ids, b_sizes, self.b_vocabulary)))
        if wrong.any():  # such words count as having no tokens
            kept_a, kept_b = np.repeat(~wrong, a_sizes), np.repeat(~wrong, b_sizes)
            a_ids, spans, b_ids, b_spans = a_ids[kept_a], spans[kept_a], b_ids[kept_b], b_spans[kept_b]
            a_sizes, b_sizes = a_sizes * ~wrong, b_sizes * ~wrong
        ends = [self._ends(np.repeat(starts[:-1], sizes), span, vocabulary.sizes[ids]) for ids, sizes, span, vocabulary in
                ((a_ids, a_sizes, spans, self.a_vocabulary), (b_ids, b_sizes, b_spans, self.b_vocabulary))]
        cuts = np.intersect1d(*ends)
        self._remember(a_ids, b_ids, a_sizes, b_sizes, *(np.searchsorted(cuts, end) for end in ends), np.searchsorted(cuts, starts[1:], "right"), wrong)

    @staticmethod
    def _ends(word_starts: np.ndarray, spans: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """:func:`token_ends` over many words. The words may have gaps between them, left by words without tokens."""
        if not len(sizes):
            return np.zeros(0, np.int64)
        gaps = word_starts - (_offsets(sizes)[:-1][np.searchsorted(word_starts, word_starts)])
        return token_ends(spans[:, 0] - gaps, spans[:, 1] - gaps, sizes) + gaps

    @staticmethod
    def _differing(raw: bytes, starts: np.ndarray, encodings) -> np.ndarray:
        """Whether the joined bytes of a word's tokens differ from the word, in either encoding."""
        wrong = np.zeros(len(starts) - 1, bool)
        for ids, sizes, vocabulary in encodings:
            joined = vocabulary.bytes.take(pa.array(ids))
            ends = np.frombuffer(joined.buffers()[1], np.int32)[:len(ids) + 1] if len(ids) else np.zeros(1, np.int32)
            data = joined.buffers()[2].to_pybytes()[:ends[-1]] if len(ids) else b""
            if data != raw:
                borders = ends[_offsets(sizes)]
                wrong |= [data[a:b] != raw[c:d] for a, b, c, d in zip(borders, borders[1:], starts, starts[1:])]
        return wrong

    def _remember(self, a_ids, b_ids, a_sizes, b_sizes, a_group, b_group, group_ends, wrong) -> None:
        n_groups = int(group_ends[-1])
        a_in, b_in = np.bincount(a_group, minlength=n_groups), np.bincount(b_group, minlength=n_groups)
        # Groups as text: each group's A ids, then its B ids; the separator depends on what comes next.
        order = np.argsort(np.concatenate([a_group * 2, b_group * 2 + 1]), kind="stable")
        mark = np.zeros(len(order), np.int64)
        mark[np.cumsum(a_in + b_in) - b_in - 1] = 1
        mark[np.cumsum(a_in + b_in) - 1] = 2
        a_written, b_written = self.a_vocabulary.written, self.b_vocabulary.written
        ids = np.concatenate([a_ids, b_ids + len(a_written)])[order]
        written = pa.concat_arrays([a_written, b_written]).take(pa.array(ids + mark * np.where(ids < len(a_written), len(a_written) // 3, len(b_written) // 3)))
        if len(ids):
            places = np.frombuffer(written.buffers()[1], np.int32)[_offsets(a_sizes + b_sizes)]
            data = written.buffers()[2].to_pybytes()
            self.groups += [data[start:max(start, end - 1)] for start, end in zip(places.tolist(), places[1:].tolist())]
        else:
            self.groups += [b""] * len(a_sizes)
        # Links: every A token with every B token of its group.
        links = a_in * b_in
        listed = links <= LISTED_LINKS
        a_used = listed[a_group]
        partners = b_in[a_group[a_used]]
        pairs = np.repeat(a_ids[a_used], partners) << B_BITS | b_ids[_runs((np.cumsum(b_in) - b_in)[a_group[a_used]], partners)]
        group, times = np.repeat(a_group[a_used], partners), np.ones(len(pairs), np.int64)
        for large in np.flatnonzero(~listed):
            counted = [(a << B_BITS | b, n * m) for a, n in Counter(a_ids[a_group == large].tolist()).items()
                       for b, m in Counter(b_ids[b_group == large].tolist()).items()]
            more = np.array(counted, np.int64)
            pairs, times, group = np.append(pairs, more[:, 0]), np.append(times, more[:, 1]), np.append(group, np.full(len(more), large))
        owner = np.searchsorted(group_ends, group, "right")
        order = np.argsort(owner, kind="stable")
        self.link_ends = np.append(self.link_ends, self.link_ends[-1] + np.cumsum(np.bincount(owner, minlength=len(a_sizes))))
        self.pairs, self.times = np.append(self.pairs, pairs[order]), np.append(self.times, times[order])
        group_starts = _offsets(links)
        first = np.append(0, group_ends[:-1])
        self.counts = np.vstack([self.counts, np.column_stack(
            [a_sizes, b_sizes, group_ends - first, group_starts[group_ends] - group_starts[first], wrong])])


@lru_cache(maxsize=1)
def _aligner(byte_tokenizer: str, piece_model: bytes) -> Aligner:
    """Spark reuses its Python workers, so later tasks find the words of earlier ones."""
    return Aligner(byte_tokenizer, piece_model)


def align_texts(aligner: Aligner, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every text its digest and COUNTS; then where each text's links end, their pairs (each once) and how often they occur."""
    split = [WORD_BORDER.split(" " + text) if text else [] for text in texts]
    words = pa.array([word for text in split for word in text], pa.string()).dictionary_encode()
    numbers = aligner.number(words.dictionary.to_pylist())[words.indices.to_numpy()]
    ends = _offsets([len(text) for text in split])
    running = np.vstack([np.zeros((1, len(COUNTS) + 1), np.int64), np.cumsum(aligner.counts[numbers], axis=0)])
    counts = running[ends[1:]] - running[ends[:-1]]
    fits = counts[:, -1] == 0  # a text that its tokens' bytes don't give back counts as empty
    groups = aligner.groups
    digests = [hashlib.sha256(b";".join([groups[i] for i in numbers[start:end].tolist()])).hexdigest() if fit and end > start else ""
               for start, end, fit in zip(ends, ends[1:], fits)]
    text = np.repeat(np.arange(len(texts)), np.diff(ends))
    used = fits[text]
    first = aligner.link_ends[numbers[used]]
    sizes = aligner.link_ends[numbers[used] + 1] - first
    at = _runs(first, sizes)
    text, pairs, times = np.repeat(text[used], sizes), aligner.pairs[at], aligner.times[at]
    order = np.lexsort((pairs, text))
    text, pairs, times = text[order], pairs[order], times[order]
    new = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(pairs) != 0))) if len(text) else np.zeros(0, np.int64)
    return (digests, counts[:, :-1] * fits[:, None], _offsets(np.bincount(text[new], minlength=len(texts))), pairs[new],
            np.add.reduceat(times, new) if len(new) else times)


def _lists(ends: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def align(docs: DataFrame, byte_tokenizer_path: str, piece_model_path: str, broadcast_pairs: int = BROADCAST_PAIRS,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best``, ``count_sum``, ``groups_sha256``.

    An id pair's count is the number of documents that link it. ``n_best`` counts the links whose
    count is the highest of their A id, ``count_sum`` adds up the counts of all links. The digest is
    of all groups, written `a1,a2|b1;a3|b2,b3`. Texts that are empty, NULL or not given back by the bytes
    of their tokens have no tokens: all counts are 0 and the digest is ''. Rows that repeat an
    id are aligned each for itself; other columns of ``docs`` are ignored."""
    spark = docs.sparkSession
    short_batches(spark)
    with open(byte_tokenizer_path, encoding="utf-8") as a, open(piece_model_path, "rb") as b:
        models = spark.sparkContext.broadcast((a.read(), b.read()))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def link(batches):
        aligner = _aligner(*models.value)
        for batch in batches:
            digests, counts, ends, pairs, times = align_texts(aligner, batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(digests, pa.string()), *(pa.array(column) for column in counts.T),
                 _lists(ends, pa.array(pairs)), _lists(ends, pa.array(times))], names=["id", "groups_sha256", *COUNTS, "pairs", "times"])
    folder = run_folder(spark, "token-alignment")
    kept = f"id {texts.schema['id'].dataType.simpleString()}, groups_sha256 string, {', '.join(f'{c} long' for c in COUNTS)}"
    links = f"{kept}, pairs array<long>, times array<long>"
    texts.mapInArrow(link, links).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    linked = spark.read.schema(f"{links}, row long").parquet(folder)
    counts = pair_counts(linked)
    least = _least_sent(counts, broadcast_pairs)
    frequent = counts.where(F.col("docs") >= least).orderBy("pair").toArrow()
    table = spark.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("pair", "docs", "best")))

    def add_up(batches):
        pairs, found_docs, best = table.value
        for batch in batches:
            lists = batch.column("pairs")
            ends = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
            pair, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            at = np.minimum(np.searchsorted(pairs, pair), max(0, len(pairs) - 1))
            sent = pairs[at] == pair if len(pairs) else np.zeros(len(pair), bool)
            sums = []
            for values in (best, found_docs):
                running = _offsets(np.where(sent, values[at] * times, 0) if len(pairs) else np.zeros(len(pair)))
                sums.append(pa.array(running[ends[1:]] - running[ends[:-1]]))
            rare = pa.StructArray.from_arrays([pa.array(pair[~sent]), pa.array(times[~sent])], names=["pair", "times"])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "id", "groups_sha256", *COUNTS)), *sums, _lists(_offsets(~sent)[ends], rare)],
                                             names=["row", "id", "groups_sha256", *COUNTS, "n_best", "count_sum", "rare"])
    summed = linked.mapInArrow(add_up, f"row long, {kept}, n_best long, count_sum long, rare array<struct<pair:long,times:long>>")
    if least > 1:  # some pairs were too many to send
        rest = (summed.select("row", F.explode("rare").alias("link")).select("row", "link.*").join(counts, "pair")
                .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                                    F.sum(F.col("times") * F.col("docs")).alias("more_count")))
        summed = (summed.join(rest, "row", "left").withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
                  .withColumn("count_sum", F.col("count_sum") + F.coalesce("more_count", F.lit(0))))
    return summed.select(F.col("id").alias(id_col), *COUNTS, "n_best", "count_sum", "groups_sha256")


def pair_counts(linked: DataFrame) -> DataFrame:
    """(pair, docs, best): how many documents link two ids; ``best`` if no other B id has more with the same A id."""
    counts = checkpointed(linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs")))
    a_id = F.shiftright("pair", B_BITS)
    highest = counts.groupBy(a_id.alias("a")).agg(F.max("docs").alias("highest"))  # one row per id of A's vocabulary
    return checkpointed(counts.join(F.broadcast(highest), a_id == F.col("a")).select("pair", "docs", (F.col("docs") == F.col("highest")).alias("best")))


def _least_sent(counts: DataFrame, most: int) -> int:
    """The smallest power of two such that at most ``most`` pairs have at least so many documents."""
    by_power = counts.groupBy(F.floor(F.log2("docs")).alias("power")).agg(F.count("*").alias("pairs")).collect()  # 64 rows at most
    sizes = {row["power"]: row["pairs"] for row in by_power}
    power, sent = max(sizes, default=0) + 1, 0
    while power > 0 and sent + sizes.get(power - 1, 0) <= most:
        power -= 1
        sent += sizes.get(power, 0)
    return 2 ** power


def document_alignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return align(read_table(spark, source_dir, "documents"), os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_TOKENIZER))
