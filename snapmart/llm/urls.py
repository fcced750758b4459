"""URL filter: rules by host and path, and boosted trees over lexical features for the rest."""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.text import about, free_name, strings

#: Labelled URLs that the trees are fitted on at most, about.
SAMPLE = 50_000
SUFFIXES = 256
TREES, DEPTH = 10, 3


def host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; empty if there is none."""
    found = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """From the host's end up to ``?``, ``#`` or the end; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, like ``example.com/de/``, whose host is the URL's or a parent of it and whose path begins the URL's; else null.

    ``rules`` is a list kept by hand: each becomes one condition.
    """
    found = [F.lit(None).cast("string")]
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found.insert(0, F.when(fits, F.lit(rule)))
    return F.coalesce(*found)


def lexical(url: str) -> list[float]:
    """Length, depth, digit ratio, entropy, parameter counts and the shape of the host."""
    where, _, query = url.partition("?")
    name, _, rest = where.partition("://")[2].partition("/")
    counts = Counter(url)
    entropy = -sum(n / len(url) * math.log2(n / len(url)) for n in counts.values())
    labels = name.split(".")
    digits = sum(c.isdigit() for c in url) / max(1, len(url))
    return [len(url), len(name), rest.count("/") + bool(rest), digits, entropy, query.count("=") + query.count("&"), len(labels), name.count("-"), sum(c.isdigit() for c in name), max(map(len, labels)), len(re.findall(r"%[0-9a-fA-F]{2}", url)), url.startswith("https")]


def _measured(urls: DataFrame, url: str, out: str, rates: list[float]) -> DataFrame:
    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([[float(x) for x in lexical(u)] for u in strings(texts)], pa.list_(pa.float64()))

    rate = F.array(*map(F.lit, rates))[_suffix(F.col(url))]
    return urls.withColumn(out, array_to_vector(F.concat(measure(F.col(url)), F.array(rate))))


def _suffix(url: Column) -> Column:
    """The number of the bucket that the host's last label falls in."""
    return F.pmod(F.xxhash64(F.substring_index(host(url), ".", -1)), F.lit(SUFFIXES)).cast("int")


class UrlModel:
    """Fitted trees, with the share of blocked URLs by host suffix."""

    def __init__(self, rates: list[float], trees: GBTClassificationModel | None):
        self.rates, self.trees = rates, trees

    def scored(self, urls: DataFrame, url: str = "url", out: str = "blocked") -> DataFrame:
        """``urls`` with the probability that each should be blocked. A null URL counts as an empty one."""
        if self.trees is None:
            return urls.withColumn(out, F.lit(self.rates[0]))
        names = {x: free_name(urls, x) for x in ("features", "probability", "raw")}
        self.trees.setFeaturesCol(names["features"]).setProbabilityCol(names["probability"]).setRawPredictionCol(names["raw"]).setPredictionCol("")
        scored = self.trees.transform(_measured(urls, url, names["features"], self.rates))
        return scored.withColumn(out, vector_to_array(names["probability"])[1]).drop(*names.values())


def fit(labelled: DataFrame, sample: int = SAMPLE, url: str = "url", label: str = "label") -> UrlModel:
    """Fit on about ``sample`` labelled URLs (label 1: block). Rows without URL or label teach nothing.

    Where all labels agree, or none is left, every URL gets the share of blocked ones.
    """
    known = about(labelled.where(F.col(url).isNotNull() & F.col(label).isNotNull()).select(F.col(url).alias("url"), F.col(label).cast("double").alias("label")), sample, "url")
    by_suffix = {r[0]: (r[1], r[2]) for r in known.groupBy(_suffix(F.col("url"))).agg(F.sum("label"), F.count("*")).collect()}
    blocked, total = (sum(x[i] for x in by_suffix.values()) for i in (0, 1))
    share = blocked / total if total else 0.0
    if blocked in (0, total):
        return UrlModel([share] * SUFFIXES, None)
    rates = [(b + 20 * share) / (n + 20) for b, n in (by_suffix.get(i, (0, 0)) for i in range(SUFFIXES))]
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7, featuresCol="features", labelCol="label")
    return UrlModel(rates, trees.fit(_measured(known, "url", "features", rates).select("features", "label")))


def judged(pages: DataFrame, rules: dict[str, str], model: UrlModel, url: str = "url", threshold: float = 0.5) -> DataFrame:
    """``pages`` with host, path, rule, blocked (the model's probability) and verdict: the rule's, else by the model."""
    scored = model.scored(pages, url).withColumns({"host": host(F.col(url)), "path": path(F.col(url))})
    scored = scored.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.create_map(*(F.lit(x) for rule in rules.items() for x in rule))[F.col("rule")] if rules else F.lit(None).cast("string")
    return scored.withColumn("verdict", F.coalesce(by_rule, F.when(F.col("blocked") >= threshold, "block").otherwise("allow")))
