"""Score documents by a small bidirectional language model: masked pseudo-likelihood.

Every word is predicted from the words on both sides of it. A network with one
hidden layer, trained in numpy, goes down a tree of binary choices to the word.
The most frequent words are leaves of their own. The others share a leaf for
each ending and are told apart by their own counts, which stay in a Spark table
and are joined to the places where such words occur. The logarithms of these
conditional probabilities are summed over the whole text.

The network learns from every word of all documents: one fit for each portion of
some hundred thousand words, run in parallel, and the average of all fits.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.text import lists, strings
from snapmart.session import cut_lineage

WORDS = re.compile(r"\w+|[^\w\s]+")
#: Words that are leaves of the tree, and groups of the other words by their last two letters.
LEAVES, ENDINGS = 16_384, 64
#: Frequent words that the network tells apart when they stand beside a word; of the others it sees the ending.
NEAR = 1000
#: Words that one fit learns from, about.
PORTION = 400_000
#: Inner nodes nearest to the root, which most ways pass; they are computed for all words of a batch at once.
TOP = 64
SIDES, HIDDEN = (-3, -2, -1, 1, 2, 3), 32
STEP, FLUSH = 2048, 300_000
#: Numbers of a fit that are averaged together in one row.
BLOCK = 4096


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) over all texts. Tasks count first, so few rows are shuffled for a frequent word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def table() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return made

        for batch in batches:
            for x in batch[0].drop_null():
                counts.update(WORDS.findall(x.as_py().lower()))
                if len(counts) > FLUSH:
                    yield table()
        yield table()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def ending(word: str) -> int:
    return crc32(word[-2:].encode("utf-8", "replace")) % ENDINGS


def ending_of(word: str) -> Column:
    return F.pmod(F.crc32(F.right(word, F.lit(2))), F.lit(ENDINGS)).cast("int")


@dataclass
class Network:
    """A tree of words and the tables that choose a way down.

    ``leaves`` numbers the words that have leaves; the leaves after them are the
    endings. ``classes`` says how a leaf looks from beside it, with one class
    more for places beyond the text. The way to leaf i passes the inner nodes
    ``nodes[starts[i]:starts[i + 1]]`` and turns to the side told by ``turns``.
    """

    leaves: dict[str, int]
    classes: np.ndarray
    starts: np.ndarray
    nodes: np.ndarray
    turns: np.ndarray
    sides: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @staticmethod
    def of(words: list[str], counts: list[int], seed: int = 7) -> Network:
        """An untrained network: it gives every leaf its share of the ``counts``, which are those of the words and then of the endings."""
        size = len(counts)
        up, turn, bias = [0] * (2 * size - 1), [0] * (2 * size - 1), np.zeros((size - 1, 1), np.float32)
        heap = [(n, i) for i, n in enumerate(counts)]
        heapq.heapify(heap)
        for node in range(size, 2 * size - 1):
            (few, a), (many, b) = heapq.heappop(heap), heapq.heappop(heap)
            up[a] = up[b] = node
            turn[a], turn[b], bias[node - size] = -1, 1, log(many / few)
            heapq.heappush(heap, (few + many, node))
        starts, nodes, turns = [0], [], []
        for at in range(size):
            while at < 2 * size - 2:
                nodes.append(up[at] - size)
                turns.append(turn[at])
                at = up[at]
            starts.append(len(nodes))
        near = min(NEAR, len(words))
        classes = [i if i < near else near + ending(w) for i, w in enumerate(words)] + [near + i for i in range(ENDINGS)]
        sides = np.random.default_rng(seed).normal(0, 0.1, (len(SIDES) * (near + ENDINGS + 1), HIDDEN)).astype(np.float32)
        return Network({w: i for i, w in enumerate(words)}, np.array([*classes, near + ENDINGS]), np.array(starts), np.array(nodes), np.array(turns, np.float32), sides, np.zeros((size - 1, HIDDEN), np.float32), bias)

    def numbers(self, words: list[str]) -> np.ndarray:
        get, first = self.leaves.get, len(self.leaves)
        return np.array([first + ending(w) if (n := get(w)) is None else n for w in words], np.int64)

    def beside(self, line: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rows of ``sides`` for what stands around the places ``at``, one line for each side."""
        each = len(self.sides) // len(SIDES)
        return np.array([self.classes[line[at + side]] + i * each for i, side in enumerate(SIDES)])

    def ways(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The steps to all ``leaves`` in one line: where each way begins in it, its length, and the steps' places in ``nodes``."""
        size = self.starts[leaves + 1] - self.starts[leaves]
        first = np.cumsum(size) - size
        return first, size, np.arange(size.sum()) + np.repeat(self.starts[leaves] - first, size)

    def log_rates(self, around: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """The log-probability of each leaf, given what stands around it."""
        hidden = np.tanh(self.sides[around].sum(0))
        first, size, steps = self.ways(leaves)
        node = self.nodes[steps]
        raw = np.einsum("ij,ij->i", self.weights[node], np.repeat(hidden, size, 0)) + self.bias[node, 0]
        return -np.add.reduceat(np.logaddexp(np.float32(0), -self.turns[steps] * raw), first)

    def line(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The leaves of all texts in one line with places beyond the text between them, and the words' places in it."""
        edge = np.full(max(SIDES), len(self.classes) - 1)
        line = np.concatenate([edge, *(x for text in texts for x in (text, edge))])
        return line, np.flatnonzero(line < len(self.classes) - 1)

    def score(self, texts: list[list[str]]) -> np.ndarray:
        """The summed log-probability of the leaves of each text's words."""
        line, at = self.line([self.numbers(words) for words in texts])
        parts = [at[i : i + STEP] for i in range(0, len(at), STEP)]
        each = np.concatenate([np.zeros(1), *(self.log_rates(self.beside(line, part), line[part]) for part in parts)])
        ends = np.cumsum([0, *map(len, texts)])
        return np.diff(np.cumsum(each)[ends])

    def trained(self, texts: list[np.ndarray], steps: int = 400, batch: int = 1024, seed: int = 7) -> Network:
        """This network fitted to texts given as leaves: every word is predicted from both sides.

        Each word is learnt from once, and again in the same order while there are fewer than ``steps`` batches.
        """
        net = replace(self, sides=self.sides.copy(), weights=self.weights.copy(), bias=self.bias.copy())
        squares = {id(table): np.ones(len(table), np.float32) for table in (net.sides, net.weights, net.bias)}

        def descend(table: np.ndarray, rows: np.ndarray, slope: np.ndarray, rate: float) -> None:
            squares[id(table)][rows] += (slope**2).mean(1)
            table[rows] -= rate * slope / np.sqrt(squares[id(table)][rows])[:, None]

        def summed(rows: np.ndarray, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """The rows without repeats, and the sum of each one's slopes."""
            order = np.argsort(rows.astype(np.uint16) if rows.max() < 1 << 16 else rows, kind="stable")  # short numbers sort faster
            rows = rows[order]
            first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
            return rows[first], np.add.reduceat(slopes[order], first)

        line, places = self.line(texts)
        places = np.random.default_rng(seed).permutation(places)
        steps = max(steps, -(-len(places) // batch)) if len(places) else 0
        # Nodes are numbered by their weight, so the most used ones are the last.
        cut = max(0, len(net.weights) - TOP)
        top = np.arange(cut, len(net.weights))
        for step in range(steps):
            at = places[np.arange(step * batch, (step + 1) * batch) % len(places)]
            around, (_, size, ways) = net.beside(line, at), net.ways(line[at])
            hidden, node, word = np.tanh(net.sides[around].sum(0)), net.nodes[ways], np.repeat(np.arange(batch), size)
            right, near = net.turns[ways] > 0, node >= cut
            rate = 0.2 * (1 - step / steps)

            def slope(raw: np.ndarray, turned: np.ndarray) -> np.ndarray:
                return (1 / (1 + np.exp(-np.clip(raw, -60, 60))) - turned).astype(np.float32)

            passed = word[near], node[near] - cut
            slopes = np.zeros((batch, len(top)), np.float32)
            slopes[passed] = slope((hidden @ net.weights[cut:].T + net.bias[cut:, 0])[passed], right[near])
            back = slopes @ net.weights[cut:]
            changes = [(net.weights, top, slopes.T @ hidden, rate), (net.bias, top, slopes.sum(0)[:, None], rate / 4)]
            node, word, right = node[~near], word[~near], right[~near]
            if len(node):
                each, towards = hidden[word], net.weights[node]
                rest = slope(np.einsum("ij,ij->i", towards, each) + net.bias[node, 0], right)[:, None]
                first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
                back[word[first]] += np.add.reduceat(rest * towards, first)
                rows, sums = summed(node, np.hstack([rest * each, rest]))
                changes += [(net.weights, rows, sums[:, :-1], rate), (net.bias, rows, sums[:, -1:], rate / 4)]
            back *= 1 - hidden**2
            for side in around:
                changes.append((net.sides, *summed(side, back), rate))
            for change in changes:
                descend(*change)
        return net

    def values(self) -> np.ndarray:
        """All that is learnt, in one line."""
        return np.concatenate([self.sides.ravel(), self.weights.ravel(), self.bias.ravel()])

    def with_values(self, values: np.ndarray) -> Network:
        sides, weights, bias = np.split(values.astype(np.float32), np.cumsum([self.sides.size, self.weights.size]))
        return replace(self, sides=sides.reshape(self.sides.shape), weights=weights.reshape(self.weights.shape), bias=bias.reshape(self.bias.shape))


@dataclass
class Model:
    """The network, the table (word, n) of all words, and for each ending the count that its words without leaves share."""

    network: Network
    counts: DataFrame
    shared: list[int]


def fit(docs: DataFrame, text: str = "text", leaves: int = LEAVES) -> Model:
    """Count the words of all texts, and train the network on all of them."""
    counts = cut_lineage(word_counts(docs, text))
    top = [(r["word"], r["n"]) for r in counts.orderBy(F.desc("n"), "word").limit(leaves).collect()]
    # Every word counts once more than it occurs, and one word more stands for those never seen.
    shared = [1] * ENDINGS
    for row in counts.groupBy(ending_of("word").alias("ending")).agg(F.sum("n") + F.count("*")).collect():
        shared[row[0]] += row[1]
    for word, n in top:
        shared[ending(word)] -= n + 1
    start = Network.of([w for w, _ in top], [n for _, n in top] + shared)
    total = counts.agg(F.sum("n")).first()[0] or 0
    # A fit of few words learns little, so a small corpus isn't spread over many tasks.
    texts = docs.where(F.col(text).isNotNull()).select(text).coalesce(max(1, total // PORTION))
    return Model(average(texts, start), counts, shared)


def average(texts: DataFrame, start: Network) -> Network:
    """One fit for every PORTION words of ``texts``, all from the same start, averaged by their numbers of words.

    A task adds up its own fits. The sums are cut into blocks and each block is averaged by itself, so that no
    task holds the fits of others.
    """
    known = SparkContext.getOrCreate().broadcast(start)  # LEAVES bounds its size

    def rows(blocks: dict[int, tuple[int, np.ndarray]]) -> pa.RecordBatch:
        sums = lists([s for _, s in blocks.values()], pa.float64())
        return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array([w for w, _ in blocks.values()], pa.int64()), sums], ["block", "words", "sums"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, words, waiting, size = 0.0, 0, [], 0
        for text in chain((x.as_py() for batch in batches for x in batch[0]), [None]):
            if text is not None:
                waiting.append(known.value.numbers(WORDS.findall(text.lower())))
                size += len(waiting[-1])
            if size >= PORTION or text is None and size:
                # Only a task's first fit may have so few words that it needs them more than once.
                fit = known.value.trained(waiting, 1 if words else 400)
                total, words, waiting, size = total + fit.values().astype(np.float64) * size, words + size, [], 0
        if words:
            yield rows({i: (words, total[i * BLOCK : (i + 1) * BLOCK]) for i in range(-(-len(total) // BLOCK))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for i, (block, words) in enumerate(zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True)):
                had = total.get(block, (0, 0.0))
                total[block] = had[0] + words, had[1] + batch[2][i].values.to_numpy()
        if total:
            yield rows(total)

    schema = "block int, words long, sums array<double>"
    fits = texts.mapInArrow(learn, schema).repartition("block").mapInArrow(add, schema)
    found = sorted(fits.toArrow().to_pylist(), key=lambda r: r["block"])  # the size of one fit
    return start.with_values(np.concatenate([np.array(r["sums"]) / r["words"] for r in found])) if found else start


def pseudo_likelihood(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (key, log_likelihood, words) for each row of ``docs``, repeated ones and null keys included.

    A null text and one without words have 0 and 0. Other columns aren't kept.
    """
    shared = SparkContext.getOrCreate().broadcast(model.network)  # LEAVES bounds its size

    @F.arrow_udf("struct<score:double,words:long,rare:array<string>>")
    def score_texts(texts: pa.Array) -> pa.Array:
        network, sums, sizes, rare, waiting = shared.value, [np.zeros(0)], [], [], []
        for x in [*strings(texts), None]:
            if waiting and (x is None or sum(map(len, waiting)) > FLUSH):
                sums.append(network.score(waiting))
                sizes += map(len, waiting)
                rare += [[w for w in words if w not in network.leaves] for words in waiting]
                waiting = []
            if x is not None:
                waiting.append(WORDS.findall(x.lower()))
        columns = [pa.array(np.concatenate(sums)), pa.array(sizes, pa.int64()), pa.array(rare, pa.list_(pa.string()))]
        return pa.StructArray.from_arrays(columns, ["score", "words", "rare"])

    # Rows get ids of their own in a written table, as keys may be null or repeated.
    scored = cut_lineage(docs.select(F.struct(key).alias("of"), F.monotonically_increasing_id().alias("row"), score_texts(F.col(text)).alias("found")))
    totals = F.array(*map(F.lit, model.shared))
    own = F.log((F.coalesce("n", F.lit(0)) + 1) / F.get(totals, ending_of("word")))
    rare = scored.select("row", F.explode("found.rare").alias("word")).join(model.counts, "word", "left").groupBy("row").agg(F.sum(own).alias("own"))
    whole = F.col("found.score") + F.coalesce("own", F.lit(0.0))
    return scored.join(rare, "row", "left").select("of.*", whole.alias("log_likelihood"), "found.words")
