"""Language identification, word by word, with a linear-chain conditional random field.

A word's features are its first and last letters, the letter n-grams in it and
whether it is in the lexicon of frequent words; learned transitions say how
likely the language changes between words. Forward-backward gives each word's
probability for each language, so text that switches language is labelled in
parts. A document's language is the one with the largest share of its words.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.text import strings

LETTERS = regex.compile(r"\p{L}+")
UNKNOWN = "und"
#: Documents of each language that the field is fitted on at most, about, and windows of words taken from each.
SAMPLE, WINDOWS, WINDOW = 250, 4, 16
FEATURES, PER_WORD, LEXICON = 1 << 15, 24, 2000
#: Letters of a word that its features look at: the first and the last ones.
SEEN = 12
#: Words labelled in one numpy step, words in a block of it, and distinct words a task remembers.
STEP, BLOCK, REMEMBERED = 400_000, 32, 200_000
#: Probabilities (words by languages) that fitting holds at once.
FITTED = 1 << 20


def features(word: str, lexicon: frozenset[str] | set[str]) -> list[int]:
    """Hashed feature numbers of a lower-cased word, padded with 0, which has no weight."""
    short = word if len(word) <= 2 * SEEN else word[:SEEN] + word[-SEEN:]
    marked = f"<{short}>"
    found = [f"w{word}"] if word in lexicon else []
    found += [f"p{short[:n]}" for n in (1, 2, 3)] + [f"s{short[-n:]}" for n in (1, 2, 3, 4)]
    found += [marked[i : i + 3] for i in range(len(marked) - 2)]
    out = [crc32(x.encode("utf-8", "replace")) % (FEATURES - 1) + 1 for x in found[:PER_WORD]]
    return out + [0] * (PER_WORD - len(out))


def _scaled(x: np.ndarray) -> np.ndarray:
    return x / x.max(-1, keepdims=True)


def messages(emission: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The forward and backward messages over sequences of equal length, by (time, sequence, label).

    Their product is in proportion to each label's probability. The first word
    counts as entered from any language alike.
    """
    forward, backward = np.empty_like(emission), np.ones_like(emission)
    before = np.ones_like(emission[0])
    for t in range(len(emission)):
        before = forward[t] = _scaled(before @ change * emission[t])
    for t in range(len(emission) - 2, -1, -1):
        backward[t] = _scaled((backward[t + 1] * emission[t + 1]) @ change.T)
    return forward, backward


@dataclass
class Field:
    """A fitted field. ``weights``: feature by language; ``change``: exponentiated transition weights."""

    languages: list[str]
    weights: np.ndarray
    change: np.ndarray
    lexicon: frozenset[str]
    _known: dict[str, int] = field(default_factory=dict)
    _emission: list[np.ndarray] = field(default_factory=list)

    def _numbers(self, words: list[str]) -> np.ndarray:
        """Each word's row in the table of emissions, which keeps the words it has met."""
        if new := list(set(words).difference(self._known)):
            rows = np.concatenate([self.weights[np.array([features(w, self.lexicon) for w in new[at : at + 10_000]])].sum(1) for at in range(0, len(new), 10_000)])
            self._emission.append(np.exp(rows - rows.max(1, keepdims=True)).astype(np.float32))
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new)), strict=True))
        return np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))

    def label(self, texts: list[list[str]]) -> list[np.ndarray]:
        """(words, languages): the probability of each language at each word of each text."""
        sizes = np.array([len(t) for t in texts])
        numbers = self._numbers([w for t in texts for w in t])
        table = np.concatenate(self._emission) if self._emission else np.zeros((0, len(self.languages)), np.float32)
        self._emission = [table]
        # Texts lie in blocks of equal length, so that one step handles a place of all blocks at once.
        blocks = -(-sizes // BLOCK)
        first = np.cumsum(blocks) - blocks
        place = np.arange(len(numbers)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(first * BLOCK, sizes)
        emission = np.ones((blocks.sum() * BLOCK, len(self.languages)), np.float32)
        emission[place] = table[numbers]
        inside = np.zeros(len(emission), bool)
        inside[place] = True
        emission = np.ascontiguousarray(emission.reshape(-1, BLOCK, len(self.languages)).swapaxes(0, 1))
        inside = np.ascontiguousarray(inside.reshape(-1, BLOCK).T)[:, :, None]
        both = self._through(emission, inside, blocks, first)
        both = both.swapaxes(0, 1).reshape(-1, len(self.languages))[place]
        if len(self._known) > REMEMBERED:
            self._known, self._emission = {}, []
        return np.split(both / both.sum(1, keepdims=True), np.cumsum(sizes)[:-1]) if len(sizes) else []

    def _through(self, emission: np.ndarray, inside: np.ndarray, blocks: np.ndarray, first: np.ndarray) -> np.ndarray:
        change, labels = self.change.astype(np.float32), len(self.languages)
        # What each block does to any message that enters it. Its first word has the change from the word before.
        through = np.tile(np.eye(labels, dtype=np.float32), (emission.shape[1], 1, 1))
        for t in range(BLOCK):
            after = (through.reshape(-1, labels) @ change).reshape(through.shape) * emission[t][:, None, :]
            through = np.where(inside[t][:, :, None], after / after.max((1, 2), keepdims=True), through)
        enter, leave = (np.ones((emission.shape[1], labels), np.float32) for _ in range(2))
        for k in range(1, blocks.max(initial=0)):  # the k-th block of all texts that have one, from the front and from the back
            ahead, back = (first + k)[blocks > k], (first + blocks - 1 - k)[blocks > k]
            enter[ahead] = _scaled((enter[ahead - 1][:, None, :] @ through[ahead - 1])[:, 0])
            leave[back] = _scaled((through[back + 1] @ leave[back + 1][:, :, None])[:, :, 0])
        forward, out = enter, np.empty_like(emission)
        for t in range(BLOCK):
            forward = np.where(inside[t], _scaled(forward @ change * emission[t]), forward)
            out[t] = forward
        backward = leave
        for t in range(BLOCK - 1, -1, -1):
            out[t] *= backward
            backward = np.where(inside[t], _scaled((backward * emission[t]) @ change.T), backward)
        return out


def fit_field(windows: list[tuple[str, list[str]]], turns: int = 30, seed: int = 7) -> Field:
    """Fit a field on windows of words of known language, by the gradient of their likelihood.

    The windows are put together to sequences of four full ones' length, of one
    language or several, so that the field also learns where a text may switch.
    """
    random = np.random.default_rng(seed)
    languages = sorted({lang for lang, words in windows if words})
    windows = [(languages.index(lang), words) for lang, words in windows if words]
    counts: dict[str, int] = {}
    for _, words in windows:
        for w in words:
            counts[w] = counts.get(w, 0) + 1
    lexicon = frozenset(sorted(counts, key=lambda w: (-counts[w], w))[:LEXICON])
    labels = max(1, len(languages))
    weights, steps = np.zeros((FEATURES, labels)), np.zeros((labels, labels))
    if labels == 1:
        return Field(languages or [UNKNOWN], weights, np.exp(steps), lexicon)
    by_language: list[list[list[str]]] = [[] for _ in languages]
    for lang, words in windows:
        by_language[lang].append(words)
    known = {w: i for i, w in enumerate(counts)}
    found = np.array([features(w, lexicon) for w in known])
    length = 4 * WINDOW
    word, truth = np.empty((length, len(windows)), np.int64), np.empty((length, len(windows)), np.int64)
    for i, (lang, words) in enumerate(windows):
        at, part, x = 0, words, lang
        while at < length:
            part = part[: length - at]
            word[at : at + len(part), i], truth[at : at + len(part), i] = [known[w] for w in part], x
            at += len(part)
            x = int(random.integers(labels)) if random.random() < 0.3 else lang
            part = by_language[x][random.integers(len(by_language[x]))]
    moves = np.bincount((truth[:-1] * labels + truth[1:]).ravel(), minlength=labels**2).reshape(labels, labels)
    total, squares, step_squares = word.size, np.full(weights.shape, 1e-8), np.full(steps.shape, 1e-8)
    held = max(1, FITTED // (length * labels))
    for _ in range(turns):
        score = weights[found].sum(1)
        rates, change = np.exp(score - score.max(1, keepdims=True)), np.exp(steps)
        by_word, pairs = np.zeros((len(known), labels)), np.zeros((labels, labels))
        for at in range(0, len(windows), held):
            here = word[:, at : at + held]
            emission = rates[here]
            forward, backward = messages(emission, change)
            both = forward * backward
            both /= both.sum(-1, keepdims=True)
            after = emission[1:] * backward[1:]
            before = forward[:-1] / ((forward[:-1] @ change) * after).sum(-1, keepdims=True)
            pairs += change * (before.reshape(-1, labels).T @ after.reshape(-1, labels))
            for x in range(labels):
                by_word[:, x] += np.bincount(here.ravel(), ((truth[:, at : at + held] == x) - both[:, :, x]).ravel(), len(known))
        slope = np.stack([np.bincount(found.ravel(), np.repeat(by_word[:, x], PER_WORD), FEATURES) for x in range(labels)], 1) / total - 1e-6 * weights
        slope[0] = 0
        step_slope = (moves - pairs) / total
        squares += slope**2
        step_squares += step_slope**2
        weights += 0.3 * slope / np.sqrt(squares)
        steps += 0.6 * step_slope / np.sqrt(step_squares)
    return Field(languages, weights, np.exp(steps - steps.max()), lexicon)


def _windows(languages: DataFrame, lang: str, text: str) -> DataFrame:
    """(lang, words): ``WINDOWS`` windows of ``WINDOW`` words from each text, evenly spread over it; a shorter text is one window."""

    @F.arrow_udf("array<array<string>>")
    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for x in strings(texts):
            words = LETTERS.findall(x.lower())
            at = sorted({int(i) for i in np.linspace(0, max(0, len(words) - WINDOW), WINDOWS)})
            out.append([words[i : i + WINDOW] for i in at if words])
        return pa.array(out, pa.list_(pa.list_(pa.string())))

    return languages.select(F.col(lang).alias("lang"), F.explode(cut(F.col(text))).alias("words"))


def fit(docs: DataFrame, sample: int = SAMPLE, text: str = "text", lang: str = "lang") -> Field:
    """Fit a field on windows of words from about ``sample`` documents of each language, or all if it has fewer.

    So a rare language is learnt as well as a frequent one. Rows without
    language or letters teach nothing, and copies of a text count once. If
    nothing is left, every text with letters gets ``und``.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(F.col(lang).alias("lang"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    sizes = dict(known.groupBy("lang").agg(F.approx_count_distinct("hash", 0.02)).collect())  # a row for each language, as in the field
    if not sizes:
        return fit_field([])
    shares = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, 1.0 if n <= sample else sample / n)))
    chosen = known.where(F.pmod(F.xxhash64("hash", F.lit("sample")), F.lit(1 << 30)) < shares[F.col("lang")] * (1 << 30))
    return fit_field(sorted((r["lang"], r["words"]) for r in _windows(chosen, "lang", "text").distinct().collect()))


def identify(text: Column, model: Field) -> Column:
    """(lang, score, sure, runs) of each whole text.

    ``score`` is the expected share of ``lang`` among the words, ``sure`` the
    mean probability of each word's likeliest language, and ``runs`` lists the stretches (first_word, words, lang) of one language, words being
    runs of letters. A null text and one without letters have ``und``, 0, 0 and no
    run. Languages of equal share go by their names.
    """
    shared = SparkContext.getOrCreate().broadcast(model)  # its size is fixed by FEATURES and LEXICON

    @F.arrow_udf("struct<lang:string,score:double,sure:double,runs:array<struct<first_word:int,words:int,lang:string>>>")
    def label_words(texts: pa.Array) -> pa.Array:
        out: list[dict] = []
        waiting: list[list[str]] = []

        def label() -> None:
            for rates in shared.value.label(waiting):
                out.append(_summary(rates, shared.value.languages))
            waiting.clear()

        size = 0
        for x in strings(texts):
            waiting.append(LETTERS.findall(x.lower()))
            size += len(waiting[-1])
            if size > STEP:
                label()
                size = 0
        label()
        run = pa.struct([("first_word", pa.int32()), ("words", pa.int32()), ("lang", pa.string())])
        return pa.array(out, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("sure", pa.float64()), ("runs", pa.list_(run))]))

    return label_words(text)


def _summary(rates: np.ndarray, languages: list[str]) -> dict:
    if not len(rates):
        return {"lang": UNKNOWN, "score": 0.0, "sure": 0.0, "runs": []}
    share, best = rates.mean(0, dtype=np.float64), rates.argmax(1)
    at = np.flatnonzero(np.diff(best, prepend=-1))
    runs = [{"first_word": a, "words": b - a, "lang": languages[x]} for a, b, x in zip(at.tolist(), [*at[1:].tolist(), len(best)], best[at].tolist(), strict=True)]
    return {"lang": languages[int(share.argmax())], "score": float(min(share.max(), 1.0)), "sure": float(min(rates.max(1).mean(dtype=np.float64), 1.0)), "runs": runs}


def with_known_language(docs: DataFrame, model: Field, least: float = 0.5, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose words have no clear language: their likeliest ones have a mean probability under ``least``.

    A text may switch between languages, none of which needs to lead.
    """
    return docs.where(identify(F.col(text), model)["sure"] >= least)
