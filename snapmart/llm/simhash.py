"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Distinct fingerprints are packed into tiles of equal population count. Two
fingerprints within the radius have population counts within the radius, so
other tile pairs are skipped; the rest are compared exactly with exclusive-or
and bit counts. A tile pair returns links that connect what it found, not every
pair, so a large group of copies gives no more links than it has fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmart.llm.text import free_name, strings
from snapmart.session import cut_lineage, write_parallelism

SHINGLE, RADIUS = 3, 3
#: Fingerprints in a tile, about: 256 KB.
TILE = 1 << 15
#: Hashes counted, and pairs compared, in one numpy step.
STEP = 1 << 18


def fingerprint_of(text: str, words: int = SHINGLE) -> int:
    """The fingerprint of one text, as an unsigned number.

    A-Z are lower-cased and the text is split at ASCII white space. Each run of
    ``words`` words is hashed with XXH64 (seed 42); a shorter text is one run.
    A bit is set if more than half of the hashes have it; no word gives 0.
    """
    tokens = text.encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    runs = zip(*(tokens[i:] for i in range(words)), strict=False) if len(tokens) >= words else [tokens]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), STEP >> 4):
        part = hashes[at : at + (STEP >> 4)]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64 if len(part) > 65535 else np.uint16)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, words: int = SHINGLE) -> Column:
    """The fingerprint of each text as a 64-bit integer; a null text has that of an empty one."""

    @F.arrow_udf(T.LongType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint_of(x, words) for x in strings(texts)], np.uint64).view(np.int64))

    return fingerprints(text)


def spanning_links(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (one of ``a``, one of ``b``) within ``radius`` bits that connect all that such pairs connect."""
    root = np.arange(len(a) + len(b))
    left, right = [], []

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    step = max(1, STEP // max(1, len(b)))
    for at in range(0, len(a), step):
        i, j = np.nonzero(np.bitwise_count(a[at : at + step, None] ^ b) <= radius)
        if not len(i):
            continue
        i, j = i + at, j + len(a)
        while (root[root] != root).any():
            root = root[root]
        apart = root[i] != root[j]
        for x, y in zip(i[apart].tolist(), j[apart].tolist(), strict=True):
            if (p := top(x)) != (q := top(y)):
                root[q] = p
                left.append(x)
                right.append(y - len(a))
    return a[left], b[right]


def links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """(a, b): links between the distinct values of ``prints.fingerprint`` that lie within ``radius`` bits.

    Following the links reaches exactly what following all close pairs reaches.
    """
    spark = prints.sparkSession
    counted = prints.select("fingerprint", F.bit_count("fingerprint").alias("ones"))
    sizes = {r["ones"]: r["count"] for r in counted.groupBy("ones").count().collect()}  # at most 65 rows
    if not sizes:
        return spark.createDataFrame([], "a long, b long")
    parts = {ones: -(-n // tile) for ones, n in sizes.items()}
    parts_of = F.create_map(*(F.lit(x) for pair in parts.items() for x in pair))
    tiles = cut_lineage(counted.withColumn("part", F.pmod(F.xxhash64("fingerprint"), parts_of[F.col("ones")])).groupBy("ones", "part").agg(F.collect_list("fingerprint").alias("prints")))
    partners = spark.createDataFrame([(p, q, parts[q]) for p in parts for q in range(p, p + radius + 1) if q in parts], "ones int, ones_2 int, parts_2 int")
    left = tiles.join(partners, "ones").withColumn("part_2", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts_2").cast("long") - 1)))
    left = left.where((F.col("ones") < F.col("ones_2")) | (F.col("part") <= F.col("part_2"))).withColumnRenamed("prints", "a")
    right = tiles.select(F.col("ones").alias("ones_2"), F.col("part").alias("part_2"), F.col("prints").alias("b"))
    pairs = left.join(right, ["ones_2", "part_2"]).repartition(write_parallelism(spark), "ones", "part", "ones_2", "part_2")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch["a"], batch["b"], strict=True):
                found = spanning_links(*(x.values.to_numpy().view(np.uint64) for x in (a, b)), radius)
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], ["a", "b"])

    return pairs.select("a", "b").mapInArrow(compare, "a long, b long").where("a != b")


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): the smallest node that it is connected with.

    Each turn hangs a node's neighbours on its smallest neighbour, first the
    larger ones, then the smaller ones, until every component is a star. The
    number of turns grows with the logarithm of a component's size.
    """

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()

    stars = cut_lineage(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before, now = None, state(stars)
    while now != before:
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = cut_lineage(small.union(least).distinct())
        before, now = now, state(stars)
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).union(stars.select("v", "v").distinct())


def near_duplicates(docs: DataFrame, words: int = SHINGLE, radius: int = RADIUS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest key reachable over fingerprints within
    ``radius`` bits. Texts without words, nulls included, have fingerprint 0 and
    are linked like any other. Repeated rows are returned each. Other columns
    are not read.
    """
    prints = cut_lineage(docs.select(F.col(key), fingerprint(F.col(text), words).alias("fingerprint")))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min(key).alias("first")))
    roots = components(links(distinct, radius))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = cut_lineage(rooted.join(smallest, "root").select("fingerprint", "component_id"))
    return prints.join(classes, "fingerprint").select(key, "fingerprint", "component_id")


def one_of_each(docs: DataFrame, words: int = SHINGLE, radius: int = RADIUS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with exactly one row for each group of near-duplicates: that of the smallest key, a null one being the last.

    Rows are told apart by a number of their own, so different texts stay, even if they share a key or have none.
    """
    row = free_name(docs, "row")
    order = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.monotonically_increasing_id().alias("number"))
    stored = cut_lineage(docs.withColumn(row, order))  # written, as the numbers could differ if they were computed again
    groups = near_duplicates(stored, words, radius, row, text)
    kept = groups.select(F.col(row)["number"].alias("number"), F.col("component_id")["number"].alias("first")).where("number = first")
    return stored.join(kept, stored[row]["number"] == kept["number"], "left_semi").select(docs.columns)
