"""From landed text rows to the typed, deduplicated clean layer.

The steps run in this order: unify the two header generations, parse the report
date (falling back to the file name), normalise the country, flag excluded
entities, coerce counts and coordinates, drop incomplete rows, keep the last row
per report date and location.

Everything is column expressions plus two joins against small lookup tables
(broadcast when their size is within the spec's bound) and one grouped
aggregate for the deduplication, which combines map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.functions.dates import file_date, parse_report_date
from snapmart.functions.text import coerce_coordinate, coerce_count, strip_whitespace
from snapmart.spec import CLEAN_KEY, COUNT_COLUMNS, DEFAULT_SPEC, UNIFIED_PAIRS, FeedSpec

CLEAN_COLUMNS: tuple[str, ...] = (
    "report_date",
    "country_region",
    "province_state",
    "confirmed",
    "deaths",
    "recovered",
    "active",
    "lat",
    "long_",
    "source_file",
)

PREPARED_COLUMNS: tuple[str, ...] = (
    "source_file",
    "row_ord",
    "report_date",
    "country_region",
    "province_state",
    "confirmed",
    "deaths",
    "recovered",
    "active",
    "lat",
    "long_",
)


def _unified(raw: DataFrame, name: str) -> Column:
    for out, new, old in UNIFIED_PAIRS:
        if out == name:
            return F.coalesce(raw[new], raw[old])
    raise KeyError(name)


def unify_columns(raw: DataFrame) -> DataFrame:
    """One text row per landed row, old and new header spellings merged.

    The new-style column wins when it is not NULL. Values stay exactly as landed.
    """
    return raw.select(
        F.col("_source_file").alias("source_file"),
        F.col("_ingested_at").alias("ingested_at"),
        F.col("_row_ord").alias("row_ord"),
        *[_unified(raw, out).alias(out) for out, _, _ in UNIFIED_PAIRS],
        *[F.col(c) for c in COUNT_COLUMNS],
    )


def normalize_countries(
    df: DataFrame, aliases: DataFrame, column: str = "country_region", spec: FeedSpec = DEFAULT_SPEC
) -> DataFrame:
    """Trim white space off ``column`` and replace alias spellings by their canonical name.

    Matching is exact (case and accents count). Replacement happens once; no
    canonical name is itself an alias, so the step is idempotent.
    """
    lookup = aliases.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canonical")).dropDuplicates(["_alias"])
    trimmed = df.withColumn(column, strip_whitespace(F.col(column)))
    joined = trimmed.join(lookup, trimmed[column] == lookup["_alias"], "left")
    return joined.withColumn(column, F.coalesce(F.col("_canonical"), F.col(column))).drop("_alias", "_canonical")


def flag_excluded(
    df: DataFrame, excluded: DataFrame, column: str = "country_region", spec: FeedSpec = DEFAULT_SPEC
) -> DataFrame:
    """Add ``is_excluded``: the (normalised) country names an entity that is not a place.

    A NULL country is not excluded by this step.
    """
    lookup = excluded.select(F.col("name").alias("_excluded_name")).distinct()
    joined = df.join(lookup, df[column] == lookup["_excluded_name"], "left")
    return joined.withColumn("is_excluded", F.col("_excluded_name").isNotNull()).drop("_excluded_name")


def report_date(raw: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> Column:
    """The date a landed row reports on: that of its last update, else its file's."""
    return F.coalesce(parse_report_date(_unified(raw, "last_update")), file_date(F.col("_source_file"), spec.file_suffix))


def annotate_rows(
    raw: DataFrame, aliases: DataFrame, excluded: DataFrame, spec: FeedSpec = DEFAULT_SPEC, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Every landed row, typed and normalised, with the flags later steps filter on.

    Columns: source_file, row_ord, ingested_at, file_date, last_update, parsed_date,
    report_date, from_file, raw_country, country_region, province_state, the
    four counts, lat, long_, is_excluded, and landed columns named by ``carry``,
    as they are. Nothing is dropped here.
    """
    last_update = _unified(raw, "last_update")
    parsed = parse_report_date(last_update)
    fdate = file_date(F.col("_source_file"), spec.file_suffix)
    typed = raw.select(
        F.col("_source_file").alias("source_file"),
        F.col("_row_ord").alias("row_ord"),
        F.col("_ingested_at").alias("ingested_at"),
        fdate.alias("file_date"),
        last_update.alias("last_update"),
        parsed.alias("parsed_date"),
        F.coalesce(parsed, fdate).alias("report_date"),
        parsed.isNull().alias("from_file"),
        _unified(raw, "country_region").alias("raw_country"),
        _unified(raw, "country_region").alias("country_region"),
        _unified(raw, "province_state").alias("province_state"),
        *[coerce_count(F.col(c)).alias(c) for c in COUNT_COLUMNS],
        coerce_coordinate(_unified(raw, "lat")).alias("lat"),
        coerce_coordinate(_unified(raw, "long_")).alias("long_"),
        *carry,
    )
    normalised = normalize_countries(typed, aliases, "country_region", spec)
    return flag_excluded(normalised, excluded, "country_region", spec)


def prepare_rows(
    raw: DataFrame, aliases: DataFrame, excluded: DataFrame, spec: FeedSpec = DEFAULT_SPEC, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Landed rows ready for the clean layer (repeats kept).

    Excluded entities go first, then rows without a report date or a country. An
    empty country '' is kept (the quality rules report it). Keeps ``file_date``
    and ``ingested_at`` for the last-wins ordering, and the landed columns ``carry``.
    """
    annotated = annotate_rows(raw, aliases, excluded, spec, carry)
    kept = annotated.where(~F.col("is_excluded")).dropna(subset=["report_date", "country_region"])
    return kept.select(*PREPARED_COLUMNS, "file_date", "ingested_at", *carry)


def dedup_keep_last(prepared: DataFrame) -> DataFrame:
    """One row per (report_date, country_region, province_state), NULL province equal to NULL.

    The survivor has the latest file date and, within it, the largest row
    position; when a file was landed more than once, the latest landing wins.
    ``max_by`` over a struct ordering is an ordinary aggregate, so it is
    combined map-side before the shuffle and no sort of whole groups is needed.
    The result keeps ``row_ord``, ``file_date`` and ``ingested_at`` so later
    batches can be merged with the same rule.
    """
    carried = ("confirmed", "deaths", "recovered", "active", "lat", "long_", "source_file", "row_ord", "file_date", "ingested_at")
    order = F.struct("file_date", "row_ord", "ingested_at")
    grouped = prepared.groupBy(*CLEAN_KEY).agg(F.max_by(F.struct(*carried), order).alias("_last"))
    return grouped.select(*CLEAN_KEY, *[F.col("_last")[c].alias(c) for c in carried])


def clean_rows(raw: DataFrame, aliases: DataFrame, excluded: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """The clean layer of ``raw`` as one batch, with the merge columns ``row_ord`` and ``file_date``."""
    return dedup_keep_last(prepare_rows(raw, aliases, excluded, spec))


def clean_view(clean: DataFrame) -> DataFrame:
    """The public columns of the clean table."""
    return clean.select(*CLEAN_COLUMNS)
