"""Byte-level BPE: whole texts to token ids, and ids back to bytes.

The vocabulary is a file of ranks as the tiktoken library reads it. Long texts
are cut into pieces that different tasks encode. A cut must fall where the split
pattern ends a match in the whole text too: the text around a wanted border is
matched twice, from the end of the left chunk and from the start of the right
one, and the cut is the first place after a visible character and before white
space where both runs end a match. No match spans such a place, wherever
matching began, so the pieces' ids joined are the ids of the whole text.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.common import read_table, short_batches

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 32_768   # texts up to this length are encoded in one piece
OVERLAP_CHARS = 256    # how far neighbouring chunks overlap; doubled until they agree
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encode(docs: DataFrame, ranks_path: str, chunk_chars: int = CHUNK_CHARS,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``ids``, the token ids of its whole text.

    Empty and NULL texts have no ids. Strings that look like special tokens are ordinary text.
    Rows that repeat an id are encoded each for itself; other columns of ``docs`` are ignored."""
    spark = docs.sparkSession
    short_batches(spark)
    ranks = _ranks(spark, ranks_path)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    whole = texts.where(F.length("text") <= chunk_chars).mapInArrow(_encoder(ranks, ["id"]), f"id {id_type}, ids array<int>")
    pieces = (texts.where(F.length("text") > chunk_chars)
              .mapInArrow(_cutter(chunk_chars), f"row long, part int, id {id_type}, text string")
              .repartition("row", "part")
              .mapInArrow(_encoder(ranks, ["row", "part", "id"]), f"row long, part int, id {id_type}, ids array<int>"))
    joined = (pieces.groupBy("row").agg(F.first("id").alias("id"), F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("parts"))
              .select("id", F.flatten("parts.ids").alias("ids")))
    return whole.union(joined).withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """``tokens`` with a further column ``bytes``: the bytes of its ids, joined. NULL ids give none.

    A column of that name is replaced."""
    spark, tokens = tokens.sparkSession, tokens.drop("bytes")
    short_batches(spark)
    ranks = _ranks(spark, ranks_path)

    def to_bytes(batches):
        vocabulary = _vocabulary(ranks.value)
        for batch in batches:
            decoded = [vocabulary.decode_bytes(ids or []) for ids in batch.column(ids_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             names=[*batch.schema.names, "bytes"])
    return tokens.mapInArrow(to_bytes, tokens.limit(0).select("*", F.lit(b"").alias("bytes")).schema)


def _ranks(spark: SparkSession, path: str):
    """The vocabulary file, sent to every executor once; it has a fixed size of about a megabyte."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _vocabulary(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def _encoder(ranks, keys: list[str]):
    def to_ids(batches):
        vocabulary = _vocabulary(ranks.value)
        for batch in batches:
            ids = [vocabulary.encode_to_numpy(text, disallowed_special=()) for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = np.concatenate(ids).astype(np.int32) if ids else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keys), pa.ListArray.from_arrays(ends, values)],
                                             names=[*keys, "ids"])
    return to_ids


def _cutter(chunk_chars: int):
    def to_pieces(batches):
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                row += 1
                cuts = [0, *cut_places(text, chunk_chars), len(text)]
                pieces = [text[a:b] for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row] * len(pieces), pa.int64()), pa.array(range(len(pieces)), pa.int32()),
                     pa.array([key] * len(pieces), batch.schema.field("id").type), pa.array(pieces, pa.string())],
                    names=["row", "part", "id", "text"])
    return to_pieces


def cut_places(text: str, chunk_chars: int, overlap: int = OVERLAP_CHARS) -> list[int]:
    """Where to cut ``text`` into pieces of about ``chunk_chars`` characters; see the module's notes.

    A text without white space past a border isn't cut there."""
    pattern = regex.compile(SPLIT_PATTERN)
    cuts, border = [], chunk_chars
    while border < len(text):
        reach, cut = overlap, None
        while cut is None:
            end = min(len(text), border + reach)
            left, right = ({m.end() for m in pattern.finditer(text, start, end)} for start in (border - min(overlap, border), border))
            cut = min((p for p in left & right if p < end and text[p].isspace() and not text[p - 1].isspace()), default=None)
            if end == len(text):
                break
            reach *= 2
        if cut is None:
            break
        cuts.append(cut)
        border = cut + chunk_chars
    return cuts


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document, to compare encoders."""
    ranks = default_ranks()
    tokens = decode(encode(read_table(spark, source_dir, "documents"), ranks), ranks)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                         F.sha2("bytes", 256).alias("decoded_sha256"))
