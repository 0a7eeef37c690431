"""Token ids in Parquet files that can be read selectively.

A token folder holds one row per document in ascending id order: ``doc_id``,
``n_tokens``, ``ids`` (an integer list) and ``shard``, the file's place in that
order. Row groups have a set size, so a reader with few executors can split files
evenly. Ids are dictionary-encoded, which packs a vocabulary of 49,408 into 16 bits
each; ``doc_id`` and ``n_tokens`` are delta-encoded. Each page's range of doc_id is
in the page index, so a filter on doc_id reads the pages it needs, and a query for
counts alone never touches the ids.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillsight.llm.common import read_table, short_batches
from tillsight.session import run_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
ROW_GROUP_BYTES = 32 * 1024 * 1024
PAGE_BYTES = 1024 * 1024
WORD_END = "</w>"      # how the vocabulary marks tokens that end a word
PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+").fullmatch
LINE_WORDS = 200
KNOWN_WORDS = 400_000  # words whose ids a task remembers before it starts afresh
JOINED_BYTES = 12_000_000  # text encoded at once; a word is looked up once in it


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text of ``docs`` and write a token folder to ``path``, which must not exist yet.

    ``end_id`` closes each document, so that an empty or NULL text has one token. Documents
    without an id come first; rows that repeat an id are ordered by their text. Other columns
    of ``docs`` are ignored."""
    short_batches(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_encoder(tokenizer, end_id), "doc_id long, n_tokens int, ids array<int>")
     .withColumn("shard", F.spark_partition_id())
     .write.option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
     .option("parquet.writer.version", "v2").option("parquet.enable.dictionary#doc_id", "false")
     .option("parquet.enable.dictionary#n_tokens", "false").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a token folder. Columns that aren't selected are not read."""
    short_batches(spark)
    return spark.read.schema("doc_id long, n_tokens int, ids array<int>, shard int").parquet(path)


def with_starts(tokens: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """``tokens`` with ``start``: the number of ids in all documents before each one.

    Only counts are added up: within each shard, and over one total per shard. If ``tokens`` was
    derived from a token folder at some cost, ``counts`` can name the folder's own rows for the totals."""
    order = W.partitionBy("shard").orderBy("doc_id", "place").rowsBetween(W.unboundedPreceding, -1)
    totals = (tokens if counts is None else counts).groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("shard", F.coalesce(F.sum("total").over(
        W.orderBy("shard").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return (tokens.withColumn("place", F.monotonically_increasing_id())
            .withColumn("inside", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)))
            .join(F.broadcast(before), "shard").withColumn("start", F.col("before") + F.col("inside"))
            .drop("place", "inside", "before"))


def word_lists(texts: pa.Array) -> pa.Array:
    """The words of each text, so that the ids of a text are those of its words, one after another.

    The tokenizer never joins characters across white space, nor a letter with the ASCII sign or digit
    after it, and it ignores case. Splitting "Word," and lowering it leaves fewer different words.
    A capital before a combining mark stays, since the two may be one character."""
    texts = pc.if_else(pc.match_substring_regex(texts, r"[A-Z]\p{M}"), texts, pc.ascii_lower(texts))
    return pc.ascii_split_whitespace(pc.replace_substring_regex(texts, r"([A-Za-z])([!-@\[-`{-~])", r"\1 \2"))


class WordEncoder:
    """Encodes each distinct word once and remembers its ids."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.model = Tokenizer.from_str(tokenizer)
        self.model.encode_special_tokens = True  # their strings in a text are ordinary text
        self.closing = np.array([(self.model.id_to_token(i) or "").endswith(WORD_END) for i in range(self.model.get_vocab_size())])
        self.known: dict[str, list[int]] = {}

    def ids(self, words: list[str]) -> list[list[int]]:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self.known.update(self._encoded([word for word in words if word not in self.known]))
        return [self.known[word] for word in words]

    def _encoded(self, words: list[str]):
        """Yield (word, ids). Plain words are encoded many in a line, which is faster; each ends with a closing id."""
        plain = [word for word in words if PLAIN_WORD(word)]
        other = [word for word in words if not PLAIN_WORD(word)]
        lines = [plain[i:i + LINE_WORDS] for i in range(0, len(plain), LINE_WORDS)]
        for line, found in zip(lines, self.model.encode_batch_fast([" ".join(line) for line in lines], add_special_tokens=False)):
            ids, start = found.ids, 0
            ends = (np.flatnonzero(self.closing[ids]) + 1).tolist()
            for word, end in zip(line, ends, strict=True):
                yield word, ids[start:end]
                start = end
        for word, found in zip(other, self.model.encode_batch_fast(other, add_special_tokens=False)):
            yield word, found.ids


@lru_cache(maxsize=1)
def _word_encoder(tokenizer: str) -> WordEncoder:
    """Spark reuses its Python workers, so later tasks find the words of earlier ones."""
    return WordEncoder(tokenizer)


def joined_batches(batches, most_bytes: int = JOINED_BYTES):
    """The rows of ``batches`` in order, in fewer batches of up to ``most_bytes``; larger ones stay as they are."""
    held, size = [], 0
    for batch in batches:
        if held and size + batch.nbytes > most_bytes:
            yield pa.concat_batches(held)
            held, size = [], 0
        held.append(batch)
        size += batch.nbytes
    if held:
        yield pa.concat_batches(held)


def _encoder(tokenizer, end_id: int):
    def to_ids(batches):
        encoder = _word_encoder(tokenizer.value)
        for batch in joined_batches(batches):
            lists = word_lists(batch.column("text"))
            words = lists.flatten().dictionary_encode()
            ids = pa.array([*encoder.ids(words.dictionary.to_pylist()), [end_id]], pa.list_(pa.int32()))
            ends = lists.offsets.to_numpy()[1:] - lists.offsets[0].as_py()
            order = np.insert(words.indices.to_numpy(), ends, len(words.dictionary))
            picked = ids.take(pa.array(order))
            closes = picked.offsets.to_numpy()[np.append(0, ends + np.arange(1, len(ends) + 1))].astype(np.int32)
            closes -= closes[0]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(closes), pa.int32()), pa.ListArray.from_arrays(closes, picked.flatten())],
                names=["doc_id", "n_tokens", "ids"])
    return to_ids


def checksums(tokens: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, shard, ids_crc32): crc32 of each document's ids as little-endian 32-bit integers."""
    def to_sums(batches):
        for batch in batches:
            lists = batch.column("ids")
            ends, ids = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "n_tokens", "shard")),
                                              pa.array(sums, pa.int64())], names=["doc_id", "n_tokens", "shard", "ids_crc32"])
    return tokens.mapInArrow(to_sums, "doc_id long, n_tokens int, shard int, ids_crc32 long")


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files, and list where each document's ids lie and their checksum."""
    path = run_folder(spark, "token-files")
    write_tokens(read_table(spark, source_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokens = read_tokens(spark, path)
    return with_starts(checksums(tokens), tokens).select(
        "doc_id", "start", F.col("n_tokens").cast("long").alias("n_tokens"), "ids_crc32")
