"""Periodic runs: stretches of a text whose words repeat with a fixed period.

Only stretches in which every three words in a row come back often enough for a run
are looked at; the rest can't hold one. An enhanced suffix array of these (the sorted
suffixes, each one's place in that order, and the lengths of common prefixes) gives
the intervals of suffixes that share a prefix. For each interval, the suffixes of all
its children but the largest are tested for a branching tandem repeat: a suffix that
starts one prefix length before or after and lies in the same interval, but in another
child. Such a repeat is the right end of a run; turning it to the left word by word
gives the whole run. Repeats of a multiple of the period merge into the same run. No
tree is built, and numpy takes a block of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Least number of words in a run, and least number of its periods.
WORDS, PERIODS = 6, 4
#: Words, about, that are taken at a time; a longer text is taken alone.
BLOCK = 1 << 19

Run = tuple[int, int, int]


def stretches(words: np.ndarray, texts: np.ndarray) -> Iterator[tuple[int, int]]:
    """(begin, end) of the parts that may hold runs.

    In a run of four periods and six words, every three words in a row occur at
    least three times in the text. They are counted by hash: a collision only adds
    a part in vain.
    """
    if len(words) < WORDS:
        return
    mixed = (words[:-2] * 0x9E3779B1 + words[1:-1] * 0x85EBCA77 + words[2:] * 0xC2B2AE3D + texts[:-2] * 0x27D4EB2F).astype(np.uint64)
    size = 1 << (4 * len(words)).bit_length()
    cell = ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)).astype(np.int64) & (size - 1)
    often = (np.bincount(cell, minlength=size)[cell] >= 3) & (texts[:-2] == texts[2:])
    edge = np.flatnonzero(np.diff(np.concatenate([[False], often, [False]]).astype(np.int8)))
    for begin, end in zip(edge[::2].tolist(), edge[1::2].tolist(), strict=True):
        if end + 2 - begin >= WORDS:
            yield begin, end + 2


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffix array, each suffix's place in it, and the common prefix of each suffix with the one before it.

    Prefixes of doubled length are ranked until all ranks differ. The ranks of every
    length are kept, and give the common prefixes from the longest power of two down.
    """
    size = len(symbols)
    ranks = [np.append(np.unique(symbols, return_inverse=True)[1], -1)]
    while ranks[-1].max() < size - 1:
        step = 1 << (len(ranks) - 1)
        behind = np.full(size, -1)
        behind[: size - step] = ranks[-1][step:size]
        ranks.append(np.append(np.unique(ranks[-1][:size] * (size + 1) + behind + 1, return_inverse=True)[1], -1))
    place = ranks[-1][:size]
    order = np.empty(size, np.int64)
    order[place] = np.arange(size)
    common = np.zeros(size + 1, np.int64)
    one, other = order[:-1], order[1:]
    for level in range(len(ranks) - 1, -1, -1):
        length = common[1:size]
        common[1:size] += (ranks[level][one + length] == ranks[level][other + length]).astype(np.int64) << level
    return order, place, common


def smaller_children(common: np.ndarray) -> np.ndarray:
    """Rows (first, last, interval's first, interval's last, depth): each child but the largest of every interval."""
    out: list[tuple[int, int, int, int, int]] = []
    open_: list[tuple[int, int, list[int]]] = []  # depth, first suffix, where further children begin
    for at, depth in enumerate(common[1:].tolist(), 1):
        first = at - 1
        while open_ and open_[-1][0] > depth:
            deep, first, cuts = open_.pop()
            if at - first >= PERIODS:
                begins, ends = [first, *cuts], [*cuts, at]
                largest = max(range(len(begins)), key=lambda i: ends[i] - begins[i])
                out += [(b, e - 1, first, at - 1, deep) for i, (b, e) in enumerate(zip(begins, ends, strict=True)) if i != largest]
        if depth and open_ and open_[-1][0] == depth:
            open_[-1][2].append(at)
        elif depth:
            open_.append((depth, first, [at]))
    return np.array(out, np.int64).reshape(-1, 5)


def branching_repeats(symbols: np.ndarray) -> np.ndarray:
    """(end, period) of each stretch of four periods or more that its next word ends, by end and period."""
    order, place, common = suffix_order(symbols)
    child = smaller_children(common)
    many = child[:, 1] - child[:, 0] + 1
    first, last, low, high, depth = np.repeat(child, many, axis=0).T
    suffix = order[first + np.arange(len(first)) - np.repeat(np.cumsum(many) - many, many)]
    found = []
    for start, partner in ((suffix, suffix + depth), (suffix - depth, suffix - depth)):
        at = np.flatnonzero((partner >= 0) & (partner < len(order)) & (start >= 2 * depth))
        where = place[partner[at]]
        at = at[(where >= low[at]) & (where <= high[at]) & ((where < first[at]) | (where > last[at]))]
        # The same prefix one and two periods earlier makes four periods in all.
        for earlier in (1, 2):
            where = place[start[at] - earlier * depth[at]]
            at = at[(where >= low[at]) & (where <= high[at])]
        found.append(np.column_stack([start[at] + 2 * depth[at], depth[at]]))
    return np.unique(np.concatenate(found), axis=0)


def runs_in(symbols: np.ndarray) -> list[Run]:
    """(start, length, period) of every run."""
    out: list[Run] = []
    last_end, merged = -1, []
    for end, period in branching_repeats(symbols).tolist():
        if end != last_end:
            last_end, merged = end, []
        if any(period % shorter == 0 and start <= end - PERIODS * period for start, shorter in merged):
            continue
        start, step = end - PERIODS * period, 64
        while start > 0:  # turn the repeat to the left as long as the words agree
            begin = max(0, start - step)
            differ = np.flatnonzero(symbols[begin:start] != symbols[begin + period : start + period])
            if len(differ):
                start = begin + int(differ[-1]) + 1
                break
            start, step = begin, 2 * step
        merged.append((start, period))
        if end - start >= WORDS:
            out.append((start, end - start, period))
    return out


def block_runs(block: list[list[bytes]]) -> list[list[Run]]:
    """The runs of each text of a block, by start and period."""
    codes: dict[bytes, int] = {}
    number = count()
    words = np.array([codes.setdefault(word, next(number)) for text in block for word in text], np.int64)
    begins = np.concatenate([[0], np.cumsum([len(text) for text in block])]).astype(np.int64)
    texts = np.repeat(np.arange(len(block)), np.diff(begins))
    parts = list(stretches(words, texts))
    out: list[list[Run]] = [[] for _ in block]
    if not parts:
        return out
    # One text of all parts: words count as equal only within a part, and a mark of its own ends each part.
    size, places, symbols = len(words) + 1, [], []
    for part, (begin, end) in enumerate(parts):
        places.append(np.arange(begin, end + 1))
        symbols.append(np.append(words[begin:end], len(words)) + part * size)
    place = np.concatenate(places)
    for start, length, period in runs_in(np.concatenate(symbols)):
        text = int(texts[place[start]])
        out[text].append((int(place[start] - begins[text]), length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in out]


def without_repeats(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by spaces, without those that only continue a run."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def blocks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of each text, in blocks of bounded size."""
    block, size = [], 0
    for text in texts:
        words = (text.as_py() or b"").split()
        if block and size + len(words) > BLOCK:
            yield block
            block, size = [], 0
        block.append(words)
        size += len(words)
    if block:
        yield block


def periodic(text: Column) -> Column:
    """(runs, collapsed) of a text.

    Words are what ASCII white space separates. ``runs`` holds (start, length,
    period) of every run by start and period: a stretch of at least six words and
    four times its smallest period, which can't be extended, counted in words from 0.
    ``collapsed`` is the text with one period left of each run and single spaces. A
    null or empty text has no runs and an empty ``collapsed``; each row is judged by
    itself, so repeated rows give equal results.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf("struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def find(texts: pa.Array) -> pa.Array:
        offsets, spans, left = [0], [], []
        for block in blocks(texts.cast(pa.binary())):
            for words, runs in zip(block, block_runs(block), strict=True):
                spans += runs
                offsets.append(len(spans))
                left.append(without_repeats(words, runs))
        columns = np.array(spans, np.int64).reshape(-1, 3).T
        flat = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(run))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat), pa.array(left, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return find(text)
