"""Approximate nearest neighbours by inner product, with a tree of k-means cells.

The tree is fitted on a bounded sample and every vector is put into its leaf. A
query walks the tree best bin first: a priority queue always opens the nearest
cell next. How many leaves it visits is widened until the sample's own queries,
compared with brute force, reach the recall asked for. Leaves are gathered in
shards of bounded size, and each shard is compared with the queries that visit it,
which are taken in blocks of bounded size, too.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.text import about
from snapmart.session import cut_lineage

#: Vectors that the tree is fitted on at most, about; children of a cell; sampled vectors in a leaf, about.
SAMPLE, BRANCHES, LEAF = 8000, 8, 64
#: The recall that calibration has to reach, and the queries it uses.
RECALL, TRIALS = 0.97, 200
#: Vectors in a shard, about, and queries compared with it in one numpy step.
SHARD, STEP = 1 << 14, 128
#: Queries in a block, about, that one task compares with a shard.
ASKED = 1 << 14


def matrix(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equal lengths as a matrix in double precision."""
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    flat = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(rows), -1)


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


@dataclass
class Tree:
    """Cells by number: the centre, the children, and the leaf's number if there are none.

    Inner products are turned into distances by one more component, which
    brings every vector to the length ``longest``.
    """

    longest: float
    centres: list[np.ndarray] = field(default_factory=list)
    children: list[np.ndarray] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)
    visits: int = 1

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, self.longest**2 - (vectors**2).sum(1)))
        return np.column_stack([vectors, rest])

    def grow(self, rows: np.ndarray, random: np.random.Generator) -> int:
        """Add the cell of ``rows``, split by k-means as long as it is large; returns its number."""
        me = len(self.centres)
        self.centres.append(rows.mean(0))
        self.children.append(np.zeros((0, rows.shape[1])))
        self.leaf.append(-1)
        part = np.zeros(len(rows), np.int64)
        if len(rows) > 2 * LEAF:
            centres = rows[random.choice(len(rows), BRANCHES, replace=False)]
            for _ in range(10):
                part = nearest(rows, centres)
                centres = np.array([rows[part == i].mean(0) if (part == i).any() else c for i, c in enumerate(centres)])
            part = nearest(rows, centres)
        found = np.unique(part)
        if len(found) > 1:
            self.children[me] = np.array([self.grow(rows[part == i], random) for i in found])
        else:
            self.children[me] = np.zeros(0, np.int64)
            self.leaf[me] = max(self.leaf) + 1
        return me

    def leaves_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each lifted vector: down the tree, always to the nearest child."""
        out, waiting = np.zeros(len(rows), np.int64), [(0, np.arange(len(rows)))]
        while waiting:
            cell, at = waiting.pop()
            if not len(self.children[cell]):
                out[at] = self.leaf[cell]
                continue
            part = nearest(rows[at], np.array([self.centres[c] for c in self.children[cell]]))
            waiting += [(int(c), at[part == i]) for i, c in enumerate(self.children[cell]) if (part == i).any()]
        return out

    def visit(self, query: np.ndarray, count: int) -> list[int]:
        """The first ``count`` leaves of a best-bin-first walk."""
        apart = ((np.array(self.centres) - np.append(query, 0)) ** 2).sum(1)
        queue, out = [(apart[0], 0)], []
        while queue and len(out) < count:
            _, cell = heapq.heappop(queue)
            if len(self.children[cell]):
                for child in self.children[cell].tolist():
                    heapq.heappush(queue, (apart[child], child))
            else:
                out.append(self.leaf[cell])
        return out


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * rows @ centres.T).argmin(1)


def fit_tree(sample: np.ndarray, longest: float, k: int, recall: float = RECALL, seed: int = 7) -> Tree:
    """Grow a tree over the sample and find the least number of visits that gives the recall on it."""
    random, tree = np.random.default_rng(seed), Tree(longest)
    rows = tree.lifted(sample)
    tree.grow(rows, random)
    leaves, total = tree.leaves_of(rows), max(tree.leaf) + 1
    found = np.zeros(total + 1)
    for at in random.permutation(len(sample))[:TRIALS]:
        scores = sample @ sample[at]
        scores[at] = -np.inf
        best = np.argsort(-scores, kind="stable")[: min(k, len(sample) - 1)]
        turn = np.empty(total, np.int64)
        turn[tree.visit(sample[at], total)] = np.arange(total)
        np.add.at(found, turn[leaves[best]] + 1, 1 / max(1, len(best)))
    reached = np.cumsum(found) / min(TRIALS, len(sample))
    tree.visits = max(1, int(np.argmax(reached >= min(recall, reached[-1]) - 1e-9)))
    return tree


def top(scores: np.ndarray, rows: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best rows by their exact product with the query, equal ones by place."""
    if len(scores) > k:
        # The matrix product may round equal rows differently: keep what is close to the k-th, then compute alike.
        bound = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= bound - 1e-9 * max(1.0, abs(bound)) if np.isfinite(bound) else scores > -np.inf)
    else:
        at = np.flatnonzero(scores > -np.inf)
    exact = (rows[at] * query).sum(1)
    order = np.argsort(-exact, kind="stable")[:k]
    return at[order], exact[order]


def in_blocks(stored: DataFrame, asked: DataFrame, size: int = ASKED) -> tuple[DataFrame, DataFrame]:
    """Both tables with a ``block``: a shard's queries are dealt over blocks of about ``size``, each of which gets all of its rows."""
    blocks = cut_lineage(asked.groupBy("shard").agg(F.ceil(F.count("*") / size).cast("long").alias("blocks")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    one = F.pmod(F.xxhash64("id"), F.col("blocks"))
    return stored.join(blocks, "shard").withColumn("block", every).drop("blocks"), asked.join(blocks, "shard").withColumn("block", one).drop("blocks")


def neighbours(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding", sample: int = SAMPLE, recall: float = RECALL) -> DataFrame:
    """(query_id, rank, key, score): the ``k`` nearest rows found for each row that ``is_query`` names.

    All rows but the query's own are candidates. Nearness is the largest inner
    product of the original vectors in double precision, ties go to the smaller
    key. Vectors that are null, zero, hold a null or non-finite component, or
    have another length than most, take no part. With fewer than ``k``
    candidates all are returned.
    """
    spark = vectors.sparkSession
    columns = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")).where(usable(F.col("vector")))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    length = columns.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows"), F.max(squares).alias("longest")).orderBy(F.desc("rows"), "n").first()
    if length is None:
        return spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    columns = columns.where(F.size("vector") == length["n"])
    chosen = np.array([r[0] for r in about(columns.select("vector", "id"), sample, "id").select("vector").collect()], np.float64)
    shared = spark.sparkContext.broadcast(fit_tree(chosen, length["longest"] ** 0.5 * (1 + 1e-9), k, recall))

    @F.arrow_udf("int")
    def leaf(rows: pa.Array) -> pa.Array:
        return pa.array(shared.value.leaves_of(shared.value.lifted(matrix(rows))), pa.int32())

    placed = cut_lineage(columns.withColumn("leaf", leaf("vector")))
    sizes = dict(placed.groupBy("leaf").count().collect())  # as many rows as leaves, which the sample bounds
    begin, at = {}, 0
    for number in sorted(sizes):
        begin[number], at = at, at + sizes[number]
    of_leaf = [F.create_map(*(F.lit(x) for pair in table.items() for x in pair))[F.col("leaf")] for table in (begin, sizes)]
    shard = F.floor((of_leaf[0] + F.pmod(F.xxhash64("id"), of_leaf[1])) / SHARD).cast("int")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        for batch in batches:
            out = []
            for number, row, query in zip(batch["id"].to_pylist(), batch["vector"], matrix(batch["vector"]), strict=True):
                where: dict[int, list[int]] = {}
                for x in tree.visit(query, tree.visits):
                    for part in range(begin[x] // SHARD, (begin[x] + sizes[x] - 1) // SHARD + 1) if x in sizes else ():
                        where.setdefault(part, []).append(x)
                out += [{"shard": part, "id": number, "vector": row.as_py(), "leaves": leaves} for part, leaves in where.items()]
            if out:
                yield pa.RecordBatch.from_pylist(out, pa.schema([("shard", pa.int32()), ("id", pa.int64()), ("vector", batch["vector"].type), ("leaves", pa.list_(pa.int32()))]))

    kind = placed.schema["vector"].dataType.simpleString()
    asked = cut_lineage(placed.where("asks").select("id", "vector").mapInArrow(ask, f"shard int, id long, vector {kind}, leaves array<int>"))

    def compare(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(rows) and len(queries):
            rows = rows.sort_by("id")
            ids, inside, leaves = rows["id"].to_numpy(), matrix(rows["vector"]), rows["leaf"].to_numpy()
            numbers, asking, wanted = queries["id"].to_numpy(), matrix(queries["vector"]), queries["leaves"].to_pylist()
            for at in range(0, len(numbers), STEP):
                scores = asking[at : at + STEP] @ inside.T
                for i, line in enumerate(scores, at):
                    line[~np.isin(leaves, wanted[i]) | (ids == numbers[i])] = -np.inf
                    best, exact = top(line, inside, asking[i], k)
                    found.append((np.full(len(best), numbers[i]), ids[best], exact))
        parts = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [[], [], []]
        return pa.table({"query_id": pa.array(parts[0], pa.int64()), "id": pa.array(parts[1], pa.int64()), "score": pa.array(parts[2], pa.float64())})

    stored, asked = in_blocks(placed.select(shard.alias("shard"), "id", "vector", "leaf"), asked)
    found = stored.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(compare, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
