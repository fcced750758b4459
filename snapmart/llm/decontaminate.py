"""Find documents that contain benchmark items, also with their passages reordered.

Greedy string tiling: words shared in runs of at least ``LEAST`` give the seeds
that name candidate pairs. For each pair, the longest runs that match and don't
overlap are marked again and again, found by running Karp-Rabin hashes over
ever shorter windows. The share of the item that is covered decides.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.text import strings

WORDS = re.compile(r"\w+")
#: Words in the shortest run that counts, and the least share of an item's words that such runs must cover.
LEAST, COVERAGE = 5, 0.8
#: Characters of benchmark text that are compared in one pass; a larger benchmark takes more passes.
BLOCK = 8_000_000
#: Windows of a document compared in one numpy step.
STEP = 1 << 14
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hashes of all windows of ``size`` words, modulo 2^64."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    up, down = (np.cumprod(np.append(np.uint64(1), np.full(len(words) - 1, base, np.uint64))) for base in (BASE, INVERSE))
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    sums = np.append(np.uint64(0), np.cumsum((mixed ^ mixed >> np.uint64(32)) * up))
    return (sums[size:] - sums[:-size]) * down[: len(words) - size + 1]


def free_windows(free: np.ndarray, size: int) -> np.ndarray:
    taken = np.append(0, np.cumsum(~free))
    return np.flatnonzero(taken[size:] == taken[:-size])


def matches(item: np.ndarray, text: np.ndarray, item_free: np.ndarray, text_free: np.ndarray, size: int) -> np.ndarray:
    """Rows (length, place in item, place in text) of unmarked runs of ``size`` or more equal words that can't be made longer."""
    if min(len(item), len(text)) < size:
        return np.zeros((0, 3), np.int64)
    a, b = free_windows(item_free, size), free_windows(text_free, size)
    of_item, of_text = hashes(item, size)[a], hashes(text, size)[b]
    a = a[order := np.argsort(of_item, kind="stable")]
    of_item, found = of_item[order], [np.zeros((0, 3), np.int64)]
    for at in range(0, len(b), STEP):
        low, high = (np.searchsorted(of_item, of_text[at : at + STEP], side) for side in ("left", "right"))
        each = high - low
        j = np.repeat(b[at : at + STEP], each)
        i = a[np.repeat(low - np.append(0, np.cumsum(each)[:-1]), each) + np.arange(len(j))]
        first = (i == 0) | (j == 0) | (item[i - 1] != text[j - 1]) | ~item_free[i - 1] | ~text_free[j - 1]
        i, j = i[first], j[first]
        length, going = np.zeros(len(i), np.int64), np.arange(len(i))
        while len(going):
            x, y = i[going] + length[going], j[going] + length[going]
            inside = (x < len(item)) & (y < len(text))
            going, x, y = going[inside], x[inside], y[inside]
            going = going[(item[x] == text[y]) & item_free[x] & text_free[y]]
            length[going] += 1
        found.append(np.stack([length, i, j], 1)[length >= size])
    return np.concatenate(found)


def tiles(item: np.ndarray, text: np.ndarray, least: int = LEAST) -> list[tuple[int, int, int]]:
    """(place in item, place in text, words) of greedily chosen equal runs: the longest first, then the earliest, none overlapping."""
    item_free, text_free, size, out = np.ones(len(item), bool), np.ones(len(text), bool), max(least, len(item)), []
    while True:
        found = matches(item, text, item_free, text_free, size)
        for length, i, j in found[np.lexsort((found[:, 2], found[:, 1], -found[:, 0]))].tolist():
            if item_free[i : i + length].all() and text_free[j : j + length].all():
                item_free[i : i + length] = text_free[j : j + length] = False
                out.append((i, j, length))
        if not len(found):
            if size <= least:
                return out
            size = max(least, size // 2)


@dataclass
class Items:
    """Benchmark items as numbered words, with an index of the runs of ``least`` words in them."""

    ids: list
    numbers: dict[str, int]
    words: list[np.ndarray]
    seeds: np.ndarray
    seed_items: np.ndarray
    least: int

    @staticmethod
    def of(rows: list[tuple[object, str]], least: int) -> Items:
        numbers: dict[str, int] = {}
        words = [np.array([numbers.setdefault(w, len(numbers) + 1) for w in WORDS.findall((text or "").lower())], np.int64) for _, text in rows]
        seeds = [hashes(w, least) for w in words]
        flat, items = np.concatenate([np.zeros(0, np.uint64), *seeds]), np.repeat(np.arange(len(words)), [len(s) for s in seeds])
        order = np.argsort(flat, kind="stable")
        return Items([i for i, _ in rows], numbers, words, flat[order], items[order], least)

    def found_in(self, text: str, coverage: float) -> list[dict]:
        """The items of which ``text`` holds the given share, with the tiles."""
        number = self.numbers.get
        words = np.array([number(w, 0) for w in WORDS.findall(text.lower())], np.int64)
        known = free_windows(words > 0, self.least) if len(words) >= self.least else []
        if not len(known):
            return []
        seeds = np.unique(hashes(words, self.least)[known])
        low, high = (np.searchsorted(self.seeds, seeds, side) for side in ("left", "right"))
        shared = np.concatenate([np.zeros(0, np.int64), *(self.seed_items[x:y] for x, y in zip(low, high, strict=True) if x < y)])
        out = []
        for item, seeds_shared in zip(*np.unique(shared, return_counts=True), strict=True):
            size = len(self.words[item])
            if seeds_shared * self.least < coverage * size:
                continue  # even apart from each other, the shared runs can't cover enough
            found = tiles(self.words[item], words, self.least)
            if (share := sum(t[2] for t in found) / size) >= coverage:
                out.append({"item_id": self.ids[item], "coverage": share, "tiles": [dict(zip(("item_word", "text_word", "words"), t, strict=True)) for t in found]})
        return out


def leaks(text: Column, benchmark: DataFrame, coverage: float = COVERAGE, least: int = LEAST, item: str = "item_id", item_text: str = "text") -> Column:
    """The benchmark items that each whole text contains: an array of (item_id, coverage, tiles).

    Words are runs of letters and digits, without regard to case. An item
    counts if runs of at least ``least`` words cover ``coverage`` of its words,
    in any order. Items of fewer than ``least`` words, nulls included, match
    nothing; null and empty texts contain nothing. Repeated items are reported
    each. The benchmark is compared in blocks of bounded size.
    """
    spark = benchmark.sparkSession
    characters = benchmark.agg(F.sum(F.length(item_text))).first()[0] or 0
    blocks = -(-characters // BLOCK) or 1
    kind = "string" if benchmark.schema[item].dataType.simpleString() == "string" else "bigint"
    blocked = benchmark.withColumn("block", F.pmod(F.xxhash64(item, item_text), F.lit(blocks)))
    rows = [blocked.where(F.col("block") == block).select(item, item_text).collect() for block in range(blocks)]
    return F.concat(*(_leaks(text, Items.of([tuple(r) for r in part], least), coverage, kind) for part in rows))


def _leaks(text: Column, items: Items, coverage: float, kind: str) -> Column:
    shared = SparkContext.getOrCreate().broadcast(items)  # of at most about BLOCK characters

    @F.arrow_udf(f"array<struct<item_id:{kind},coverage:double,tiles:array<struct<item_word:int,text_word:int,words:int>>>>")
    def find_items(texts: pa.Array) -> pa.Array:
        tile = pa.struct([("item_word", pa.int32()), ("text_word", pa.int32()), ("words", pa.int32())])
        item_id = pa.string() if kind == "string" else pa.int64()
        return pa.array([shared.value.found_in(x, coverage) for x in strings(texts)], pa.list_(pa.struct([("item_id", item_id), ("coverage", pa.float64()), ("tiles", pa.list_(tile))])))

    return find_items(text)


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """One row (key, item_id, coverage, tiles) for each benchmark item that a document contains. See ``leaks``."""
    return docs.select(key, F.explode(leaks(F.col(text), benchmark, **how)).alias("leak")).select(key, "leak.*")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", **how) -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item. See ``leaks``."""
    return docs.where(F.size(leaks(F.col(text), benchmark, **how)) == 0)
