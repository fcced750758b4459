"""The text operators as ready-to-run queries: functions of (spark, base), ``base`` being the tables' folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm import bpe, crf, decontaminate, licenses, likelihood, periodic, quality, simhash, styletree, surrogates, urls, vectors, whitening
from snapmart.sources.feed import read_table

#: Key for surrogates in queries over sample tables; give ``surrogates.masked`` a secret one in production.
SAMPLE_KEY = b"sample tables"
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Words in a host name that mark the URLs from which the filter learns what to block.
BLOCKED_WORDS = r"(^|[.-])(ads|adult|bets|casino|pills|spam)([.-]|$)"


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that a model doesn't learn from."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds)) == fold


def personal_data_masked(spark: SparkSession, base: str) -> DataFrame:
    """Every document with surrogates in place of personal data, and the list of them."""
    masked = surrogates.mask(F.col("text"), SAMPLE_KEY)
    return read_table(spark, base, "documents").select("doc_id", masked.alias("masked")).select("doc_id", "masked.text", "masked.entities")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every document's probability of good quality, learnt from two of three folds."""
    docs, labels = read_table(spark, base, "documents").select("doc_id", "text"), read_table(spark, base, "labels")
    out = held_out("doc_id", 3, 1)
    model = quality.fit(docs.where(~out), labels.where(~out))
    scored = docs.select("doc_id", out.alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Each benchmark item that a document contains, in whatever order of its passages."""
    return decontaminate.contaminated(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Each license notice in the documents, with the words that differ from the license's own."""
    return licenses.scan(read_table(spark, base, "documents"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block each page by rules, else by trees that learn from hosts with telling names."""
    pages = read_table(spark, base, "pages").select("page_id", "url")
    labelled = pages.select("url", urls.host(F.col("url")).rlike(BLOCKED_WORDS).cast("int").alias("label"))
    return urls.judged(pages, URL_RULES, urls.fit(labelled)).select("page_id", "host", "path", "rule", "verdict", "blocked")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's language, learnt from three of four folds."""
    docs, out = read_table(spark, base, "documents"), held_out("doc_id", 4, 2)
    found = crf.identify(F.col("text"), crf.fit(docs.where(~out)))
    labelled = docs.select("doc_id", out.alias("held_out"), found.alias("found"))
    return labelled.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.runs")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors found for each vector whose id is divisible by 20."""
    return vectors.neighbours(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint and its group of near-duplicates."""
    groups = simhash.near_duplicates(read_table(spark, base, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Every document's pseudo-likelihood, summed and per word."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    scored = likelihood.pseudo_likelihood(docs, likelihood.fit(docs))
    return scored.withColumn("per_word", F.when(F.col("words") > 0, F.col("log_likelihood") / F.col("words")))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text decoded from them."""
    return token_digests(read_table(spark, base, "documents").select("doc_id", "text"))


def token_digests(docs: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of texts that are encoded and decoded again."""
    ranks = ranks or bpe.read_ranks()
    ids = F.col("token_ids")
    digests = {
        "n_tokens": F.size(ids).cast("long"),
        "ids_sha256": F.sha2(F.array_join(ids.cast("array<string>"), " ").cast("binary"), 256),
        "decoded_sha256": F.sha2(bpe.decoded(ids, ranks), 256),
    }
    return bpe.encode(docs, ranks).select("doc_id", *(x.alias(name) for name, x in digests.items()))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    pages = styletree.main_text(read_table(spark, base, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The most repetitive run of every text, and digests of all runs and of the text without what they repeat."""
    found = docs.select("doc_id", periodic.periodic(F.col("text")).alias("found")).select("doc_id", "found.*")
    # Runs come by start and period, so the first of equally repetitive ones stays.
    more = lambda best, run: best["start"].isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    best = F.reduce("runs", none, lambda best, run: F.when(more(best, run), run).otherwise(best))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every vector on the 32 directions of greatest variance, each scaled to variance one."""
    return whitening.whitened(read_table(spark, base, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
