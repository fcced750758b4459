"""Byte-level BPE: encode texts to token ids by a given rank file, and decode ids to bytes.

A text is split by a pattern into pre-tokens, and each is merged on its own.
Texts up to ``CHUNK`` characters are encoded as they are. Longer ones are cut
into overlapping chunks that the cluster pre-tokenises in parallel. Where the
pre-token starts of two neighbours agree inside their overlap, both read the
text alike from there on, so the text can be cut at that place and the pieces
encoded in parallel. The ids are those of encoding the text in one go.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmart.llm.text import free_name, lists, strings
from snapmart.session import cut_lineage

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
CHUNK, OVERLAP = 1 << 16, 1 << 10
#: Characters before the end of a chunk that may read differently when the text goes on.
UNSURE = 8


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file; by default ``RANKS`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


@functools.lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> pa.Array:
    """Each id's bytes; ids that the file lacks have none."""
    of = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return pa.array([of.get(i, b"") for i in range(max(of) + 1)], pa.binary())


def token_ids(text: Column, ranks: bytes) -> Column:
    """The ids of each text, as an array; a null text is an empty one. No string is taken for a special token."""
    shared = SparkContext.getOrCreate().broadcast(ranks)  # one vocabulary: its size does not depend on the texts

    @F.arrow_udf(T.ArrayType(T.IntegerType(), False))
    def encode_texts(texts: pa.Array) -> pa.Array:
        encode_one = encoding(shared.value).encode_to_numpy
        return lists([encode_one(x, disallowed_special=()) for x in strings(texts)], pa.int32())

    return encode_texts(text)


def _joined(table: pa.Array, ids: pa.Array) -> Iterator[bytes]:
    """The bytes of the ids, ``CHUNK`` ids at a time."""
    for at in range(0, len(ids), CHUNK):
        part = table.take(ids[at : at + CHUNK])
        yield pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part), b"")[0].as_py()


def decoded(ids: Column, ranks: bytes) -> Column:
    """The bytes that the ids of each row stand for, in order; null for null. An id beyond the rank file is an error."""
    shared = SparkContext.getOrCreate().broadcast(ranks)  # one vocabulary: its size does not depend on the texts

    @F.arrow_udf(T.BinaryType())
    def decode_ids(rows: pa.Array) -> pa.Array:
        # Row by row, and without a Python object for each token: a row may hold millions of them.
        table = token_bytes(shared.value)
        return pa.array((b"".join(_joined(table, row.values)) if row.is_valid else None for row in rows), pa.binary())

    return decode_ids(ids)


def starts(text: str) -> np.ndarray:
    """Where the pre-tokens of a text start, in characters."""
    return np.fromiter((m.start() for m in regex.finditer(PATTERN, text)), np.int32)


def _chunks(row: str, text: str, chunk: int, overlap: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, whole in zip(batch[row].to_pylist(), batch[text].to_pylist(), strict=True):
                at = range(0, len(whole), chunk)
                yield pa.RecordBatch.from_arrays([pa.array([key] * len(at)), pa.array(range(len(at)), pa.int32()), pa.array([whole[a : a + chunk + overlap] for a in at])], ["row", "n", "chunk"])

    return cut


def _edges(chunk: int, overlap: int) -> Column:
    """The pre-token starts in the first and in the last ``overlap`` characters, both counted from where the overlap begins."""

    @F.arrow_udf("struct<head:array<int>,tail:array<int>>")
    def edges(chunks: pa.Array) -> pa.Array:
        heads, tails = [], []
        for text in chunks.to_pylist():
            at = starts(text)
            heads.append(at[at < overlap])
            tails.append(at[(at >= chunk) & (at < len(text) - UNSURE)] - chunk)
        return pa.StructArray.from_arrays([lists(heads, pa.int32()), lists(tails, pa.int32())], ["head", "tail"])

    return edges(F.col("chunk"))


def _encode_long(docs: DataFrame, row: str, text: str, ranks: bytes, chunk: int, overlap: int) -> DataFrame:
    """(row, ids) of texts that are longer than a chunk."""
    chunks = docs.select(row, text).mapInArrow(_chunks(row, text, chunk, overlap), "row long, n int, chunk string")
    chunks = chunks.repartition(F.col("row"), F.col("n"))
    in_text = Window.partitionBy("row").orderBy("n")
    # Each chunk's first and last place: where it meets its neighbours. Behind a pair that
    # never meets, the text is not cut again, since no later start is known to be right.
    seams = (
        chunks.select("row", "n", _edges(chunk, overlap).alias("edge"))
        .select("row", "n", F.col("edge.head").alias("head"), F.lag("edge.tail").over(in_text).alias("before"))
        .withColumn("begin", F.array_min(F.array_intersect("head", "before")))
        .withColumn("met", F.min((F.col("begin").isNotNull() | (F.col("n") == 0)).cast("int")).over(in_text) == 1)
        .withColumn("begin", F.when(F.col("met") & (F.col("n") > 0), F.col("begin")).otherwise(0))
        .select("row", "n", "begin", F.coalesce(F.lead("begin").over(in_text), F.lit(overlap)).alias("end"), F.sum(F.col("met").cast("int")).over(in_text).alias("piece"))
    )
    part = F.struct("n", F.substring("chunk", F.col("begin") + 1, F.lit(chunk) + F.col("end") - F.col("begin")).alias("part"))
    pieces = chunks.join(seams, ["row", "n"]).groupBy("row", "piece").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    ids = pieces.select("row", F.struct("piece", token_ids(F.array_join("parts.part", ""), ranks).alias("ids")).alias("ids"))
    return ids.groupBy("row").agg(F.flatten(F.array_sort(F.collect_list("ids"))["ids"]).alias("ids"))


def encode(docs: DataFrame, ranks: bytes, text: str = "text", out: str = "token_ids", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with a column ``out``: the token ids of each whole text.

    A null text has the ids of an empty one: none. Repeated rows are encoded
    each on its own, other columns stay as they are, and an ``out`` that is
    there already is replaced.
    """
    docs = docs.drop(out)
    row = free_name(docs, "row")
    is_long = F.coalesce(F.length(text) > chunk, F.lit(False))
    short = docs.where(~is_long).withColumn(out, token_ids(F.col(text), ranks))
    long = cut_lineage(docs.where(is_long).withColumn(row, F.monotonically_increasing_id()))
    ids = _encode_long(long, row, text, ranks, chunk, overlap).select(F.col("row").alias(row), F.col("ids").alias(out))
    return short.unionByName(long.join(ids, row).drop(row))
