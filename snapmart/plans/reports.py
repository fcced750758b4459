"""Ready-to-run jobs over a feed folder: each takes (spark, base) and returns a DataFrame.

``base`` is the folder holding the feed's tables (``raw_reports``,
``landing_files``, ``landing_lines``, ``country_aliases``,
``excluded_entities``). Jobs that keep state build their warehouse in a new
folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.functions.dates import file_date, parse_report_date
from snapmart.functions.text import coerce_coordinate, coerce_count
from snapmart.operators import analytics, cleanse, quality, series, star, views
from snapmart.plans import corrections, pipeline
from snapmart.plans.inputs import FeedInputs
from snapmart.plans.warehouse import Warehouse
from snapmart.session import new_work_dir
from snapmart.sources import feed, landing
from snapmart.spec import CLEAN_KEY, DEFAULT_SPEC, LANDED_COLUMNS, LOCATION_KEY, FeedSpec

# ---------------------------------------------------------------- cleaning steps


def unify_columns(spark: SparkSession, base: str) -> DataFrame:
    """Landed rows with old and new header spellings merged into one set of text fields."""
    return cleanse.unify_columns(feed.raw_reports(spark, base))


def parse_report_dates(spark: SparkSession, base: str) -> DataFrame:
    """Every landed row's last-update text and the calendar date read from it (NULL when unreadable)."""
    raw = feed.raw_reports(spark, base)
    text = F.coalesce(raw["last_update"], raw["last_update_v1"])
    return raw.select(
        F.col("_source_file").alias("source_file"),
        F.col("_row_ord").alias("row_ord"),
        text.alias("last_update"),
        parse_report_date(text).alias("parsed_date"),
    )


def report_dates_with_fallback(spark: SparkSession, base: str) -> DataFrame:
    """Every landed row's report date: the parsed last update, else the date in its file name."""
    a = FeedInputs(spark, base).annotated()
    return a.select("source_file", "row_ord", "report_date", "from_file")


def normalized_countries(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct raw country text: its canonical name and how many landed rows carry it."""
    fi = FeedInputs(spark, base)
    raw = fi.raw
    counted = (
        raw.select(F.coalesce(raw["country_region"], raw["country_region_v1"]).alias("raw_country"))
        .where(F.col("raw_country").isNotNull())
        .groupBy("raw_country")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("country_region", F.col("raw_country"))
    )
    out = cleanse.normalize_countries(counted, fi.aliases, "country_region", fi.spec)
    return out.select("raw_country", "country_region", "rows")


def excluded_rows_per_file(spark: SparkSession, base: str) -> DataFrame:
    """Per landed file: its rows and how many of them name an entity that is not a place."""
    a = FeedInputs(spark, base).annotated()
    return a.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if(F.col("is_excluded")).alias("rows_excluded")
    )


def _distinct_text_values(raw: DataFrame, columns: list) -> DataFrame:
    values = None
    for c in columns:
        part = raw.select(c.alias("raw_text"))
        values = part if values is None else values.unionByName(part)
    return values.distinct()


def coerced_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct counter text (NULL included): the non-negative bigint it becomes."""
    raw = feed.raw_reports(spark, base)
    values = _distinct_text_values(raw, [F.col(c) for c in ("confirmed", "deaths", "recovered", "active")])
    return values.select("raw_text", coerce_count(F.col("raw_text")).alias("value"))


def coerced_coordinates(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct coordinate text (NULL included): the decimal(9,6) it becomes, NULL for junk."""
    raw = feed.raw_reports(spark, base)
    values = _distinct_text_values(
        raw,
        [F.coalesce(raw["lat"], raw["latitude_v1"]), F.coalesce(raw["long_"], raw["longitude_v1"])],
    )
    return values.select("raw_text", coerce_coordinate(F.col("raw_text")).alias("value"))


def prepared_rows(spark: SparkSession, base: str) -> DataFrame:
    """Landed rows ready for the clean layer: typed, normalised, excluded and incomplete rows dropped."""
    return FeedInputs(spark, base).prepared().select(*cleanse.PREPARED_COLUMNS)


def clean_table(spark: SparkSession, base: str) -> DataFrame:
    """The clean layer of all landed rows: one row per report date and location, last row wins."""
    return cleanse.clean_view(FeedInputs(spark, base).clean())


def cleaning_stage_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows after each cleaning stage over the whole landed table as one batch."""
    fi = FeedInputs(spark, base)
    return quality.stage_row_counts(fi.annotated(), fi.clean())


def clean_null_report(spark: SparkSession, base: str) -> DataFrame:
    """Per clean-table column: its type and NULL count (the write is refused on NULL in a not-null column)."""
    clean = quality.conform_clean(FeedInputs(spark, base).clean())
    return quality.null_report(clean)


# ---------------------------------------------------------------- series and star


def facts(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows with natural keys over the clean rows of all landed rows."""
    return FeedInputs(spark, base).facts()


def deltas(spark: SparkSession, base: str) -> DataFrame:
    """Per location, raw and clipped day-over-previous-row changes of confirmed and deaths."""
    return analytics.daily_deltas(FeedInputs(spark, base).clean())


def moving_averages(spark: SparkSession, base: str) -> DataFrame:
    """Per clean row: clipped new cases and their seven-row trailing mean."""
    fi = FeedInputs(spark, base)
    s = series.with_moving_avg(series.with_deltas(fi.clean()), spec=fi.spec)
    return s.select(*CLEAN_KEY, "new_confirmed", "moving_avg_7d")


def lookback_rows(spark: SparkSession, base: str, new_from: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Clean rows an incremental fact load from the earliest date >= ``new_from`` needs."""
    clean = FeedInputs(spark, base).clean()
    since = clean.where(F.col("report_date") >= F.lit(new_from)).agg(F.min("report_date")).first()[0]
    if since is None:
        return clean.limit(0).select(*CLEAN_KEY, "confirmed", "deaths")
    return series.history_lookback(clean, since).select(*CLEAN_KEY, "confirmed", "deaths")


def date_dimension(spark: SparkSession, base: str) -> DataFrame:
    """The date dimension of all clean rows."""
    return star.dim_date(FeedInputs(spark, base).clean()).select(*star.DIM_DATE_COLUMNS)


def location_dimension(spark: SparkSession, base: str) -> DataFrame:
    """The location dimension of all clean rows."""
    return star.dim_location(FeedInputs(spark, base).clean()).select(*star.DIM_LOCATION_COLUMNS)


def location_ids(spark: SparkSession, base: str) -> DataFrame:
    """Stable location ids for every clean location."""
    return location_dimension(spark, base).select("country_region", "province_state", "location_id")


def rows_with_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows with their calendar attributes, through the date dimension (joined on date id)."""
    fi = FeedInputs(spark, base)
    clean = fi.clean().select(*CLEAN_KEY).withColumn("date_id", star.date_key(F.col("report_date")))
    dates = star.dim_date(fi.clean())
    joined = star.join_dates(clean, dates.drop("full_date"), fi.spec)
    return joined.select(*CLEAN_KEY, "year", "quarter", "month_name", "week_number", "day_of_week")


def rows_with_location(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows with their location record, matched on country and null-safe province."""
    fi = FeedInputs(spark, base)
    clean = fi.clean()
    joined = star.attach_location(clean.select(*CLEAN_KEY), star.dim_location(clean), fi.spec)
    return joined.select(*CLEAN_KEY, "dim_lat", "dim_long")


# ---------------------------------------------------------------- views


def global_daily_cases(spark: SparkSession, base: str) -> DataFrame:
    """Worldwide new cases per date."""
    return views.global_daily_cases(facts(spark, base))


def global_cumulative_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Worldwide sums of the cumulative counters per date."""
    return views.global_cumulative_metrics(facts(spark, base))


def moving_avg_view(spark: SparkSession, base: str) -> DataFrame:
    """Every fact row's date, new cases and moving average."""
    return views.moving_avg_view(facts(spark, base))


# ---------------------------------------------------------------- analytics


def country_daily_new_cases(spark: SparkSession, base: str) -> DataFrame:
    return analytics.country_daily_new_cases(facts(spark, base))


def weekly_new_cases(spark: SparkSession, base: str) -> DataFrame:
    return analytics.weekly_new_cases(facts(spark, base))


def country_weekly_growth(spark: SparkSession, base: str) -> DataFrame:
    """Where cases rise fastest: each country's change in new cases from week to week, ranked."""
    return analytics.country_weekly_growth(facts(spark, base))


def location_doubling_time(spark: SparkSession, base: str) -> DataFrame:
    """How many days each location's confirmed count took to double, as of every date."""
    return analytics.location_doubling_time(facts(spark, base))


def location_latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return analytics.location_latest_snapshot(FeedInputs(spark, base).clean())


def correction_events(spark: SparkSession, base: str) -> DataFrame:
    return analytics.correction_events(FeedInputs(spark, base).clean())


def false_new_cases(spark: SparkSession, base: str) -> DataFrame:
    """Counts that are wrong by those before and after them, with the new cases that they invent."""
    return analytics.false_new_cases(facts(spark, base))


def reporting_gaps(spark: SparkSession, base: str) -> DataFrame:
    return analytics.reporting_gaps(FeedInputs(spark, base).clean())


def peak_new_cases_by_location(spark: SparkSession, base: str) -> DataFrame:
    return analytics.peak_new_cases_by_location(facts(spark, base))


def case_fatality_by_country(spark: SparkSession, base: str) -> DataFrame:
    return analytics.case_fatality_by_country(FeedInputs(spark, base).clean())


def active_locations_per_day(spark: SparkSession, base: str) -> DataFrame:
    return analytics.active_locations_per_day(FeedInputs(spark, base).clean())


def first_report_by_location(spark: SparkSession, base: str) -> DataFrame:
    return analytics.first_report_by_location(FeedInputs(spark, base).clean())


def top_countries_monthly(spark: SparkSession, base: str) -> DataFrame:
    return analytics.top_countries_monthly(facts(spark, base))


def file_quality_report(spark: SparkSession, base: str) -> DataFrame:
    fi = FeedInputs(spark, base)
    return analytics.file_quality_report(fi.annotated(), fi.clean())


def stale_report_rows(spark: SparkSession, base: str) -> DataFrame:
    return analytics.stale_report_rows(FeedInputs(spark, base).prepared())


def alias_usage(spark: SparkSession, base: str) -> DataFrame:
    fi = FeedInputs(spark, base)
    return analytics.alias_usage(fi.raw, fi.aliases, fi.spec)


def county_collapse_loss(spark: SparkSession, base: str) -> DataFrame:
    return analytics.county_collapse_loss(FeedInputs(spark, base).prepared())


def approx_locations_per_day(spark: SparkSession, base: str) -> DataFrame:
    return analytics.approx_locations_per_day(FeedInputs(spark, base).clean())


def approx_new_case_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return analytics.approx_new_case_quantiles(facts(spark, base))


def growth_rate_fit(spark: SparkSession, base: str) -> DataFrame:
    """Log-linear growth per location over the 28 days up to the latest fact date."""
    f = facts(spark, base)
    as_of = analytics.latest_fact_date(f)
    if as_of is None:
        return analytics.growth_rate_fit(f, dt.date(2020, 1, 22))
    return analytics.growth_rate_fit(f, as_of)


def new_case_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Seven-day new-case forecast per location from its recent log-linear trend."""
    f = facts(spark, base)
    as_of = analytics.latest_fact_date(f) or dt.date(2020, 1, 22)
    return analytics.new_case_forecast(f, as_of)


def weekly_incidence(spark: SparkSession, base: str) -> DataFrame:
    """New cases per 100,000 people over seven days, for every place down to counties."""
    fi = FeedInputs(spark, base)
    return analytics.weekly_incidence(cleanse.prepare_rows(fi.raw, fi.aliases, fi.excluded, fi.spec, carry=("admin2", "incident_rate")))


# ---------------------------------------------------------------- quality


def validate_clean(spark: SparkSession, base: str) -> DataFrame:
    fi = FeedInputs(spark, base)
    return quality.validate_batch(fi.clean(), fi.aliases, fi.spec)


def audit_landed(spark: SparkSession, base: str) -> DataFrame:
    return quality.audit_landed(feed.raw_reports(spark, base))


def audit_clean(spark: SparkSession, base: str) -> DataFrame:
    fi = FeedInputs(spark, base)
    return quality.audit_clean(fi.clean(), fi.aliases, fi.spec.feed_start, fi.spec.feed_end, fi.spec)


def audit_facts(spark: SparkSession, base: str) -> DataFrame:
    return quality.audit_facts(facts(spark, base))


# ---------------------------------------------------------------- delivered files


def header_rename(spark: SparkSession, base: str) -> DataFrame:
    return landing.header_rename(feed.landing_files(spark, base))


def header_generation_census(spark: SparkSession, base: str) -> DataFrame:
    return landing.header_generation(feed.landing_files(spark, base))


def delivered_file_status(spark: SparkSession, base: str) -> DataFrame:
    return landing.file_status(feed.landing_files(spark, base), feed.landing_lines(spark, base))


def parsed_delivered_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every line of a daily delivered file parsed by its own header into the landed columns."""
    files = feed.landing_files(spark, base)
    daily = files.where(landing.is_daily_name(F.col("file_name")))
    return landing.parse_lines(feed.landing_lines(spark, base), daily)


def stamped_delivered_lines(spark: SparkSession, base: str) -> DataFrame:
    """Parsed lines of loadable delivered files with their file name, line position and load time."""
    files = feed.landing_files(spark, base)
    lines = feed.landing_lines(spark, base)
    ok = landing.file_status(files, lines).where(F.col("status") == "ok").select("file_name")
    keep = ok
    parsed = landing.parse_lines(lines.join(keep, "file_name", "left_semi"), files.join(keep, "file_name", "left_semi"))
    return landing.stamp_lineage(parsed)


def unlanded_days(spark: SparkSession, base: str) -> DataFrame:
    """Days of the feed range whose file name is not landed yet."""
    manifest = pipeline.day_manifest(spark, DEFAULT_SPEC.feed_start, DEFAULT_SPEC.feed_end)
    return pipeline.not_landed(manifest, feed.raw_reports(spark, base))


def backfill_resume_date(spark: SparkSession, base: str) -> DataFrame:
    return pipeline.resume_date(feed.raw_reports(spark, base))


def scan_files(spark: SparkSession, base: str, names_from: dt.date = dt.date(2022, 12, 1)) -> DataFrame:
    """Landed rows of the files dated ``names_from`` or later (all columns but ``_ingested_at``).

    The file list is a one-column DataFrame; the scan keeps only its rows with
    a (broadcast) semi-join.
    """
    raw = feed.raw_reports(spark, base)
    names = (
        raw.select(F.col("_source_file").alias("file_name"))
        .distinct()
        .where(file_date(F.col("file_name")) >= F.lit(names_from))
    )
    keep = names.withColumnRenamed("file_name", "_source_file")
    return raw.join(keep, "_source_file", "left_semi").select("_source_file", "_row_ord", *LANDED_COLUMNS)


def _feed_warehouse(spark: SparkSession, base: str, purpose: str, spec: FeedSpec = DEFAULT_SPEC) -> Warehouse:
    fi = FeedInputs(spark, base, spec)
    return Warehouse(
        spark,
        new_work_dir(spark, purpose),
        landed_base=feed.table_path(base, "raw_reports"),
        spec=spec,
        lookups=(fi.aliases, fi.excluded),
    )


def stacked_generations(spark: SparkSession, base: str) -> DataFrame:
    """Landed rows plus the parsed rows of every loadable delivered daily file, stacked by column name."""
    fi = FeedInputs(spark, base)
    manifest = pipeline.day_manifest(spark, fi.spec.feed_start, fi.spec.feed_end)
    status = pipeline.day_status(manifest, fi.raw, fi.landing_files, fi.landing_lines)
    loaded = status.where(F.col("status") == "loaded").select("file_name")
    parsed = landing.parse_lines(
        fi.landing_lines.join(loaded, "file_name", "left_semi"), fi.landing_files.join(loaded, "file_name", "left_semi")
    )
    landed = fi.raw.select("_source_file", "_row_ord", *LANDED_COLUMNS)
    return landed.unionByName(parsed, allowMissingColumns=True).select("_source_file", "_row_ord", *LANDED_COLUMNS)


def ingest_day(spark: SparkSession, base: str, day: dt.date = dt.date(2023, 1, 11)) -> DataFrame:
    """Land one day's delivered file into a warehouse over the landed table; return the rows added."""
    wh = _feed_warehouse(spark, base, "ingest-day")
    fi = FeedInputs(spark, base)
    pipeline.land_days(wh, pipeline.day_manifest(spark, day, day), fi.landing_files, fi.landing_lines)
    return wh.read("landed").drop("_ingested_at").select("_source_file", "_row_ord", *LANDED_COLUMNS)


def backfill(spark: SparkSession, base: str) -> DataFrame:
    """Land every delivered daily file of the feed range that is not landed yet; status per day."""
    wh = _feed_warehouse(spark, base, "backfill")
    fi = FeedInputs(spark, base)
    manifest = pipeline.day_manifest(spark, fi.spec.feed_start, fi.spec.feed_end)
    return pipeline.land_days(wh, manifest, fi.landing_files, fi.landing_lines)


# ---------------------------------------------------------------- pipelines


def full_rebuild(spark: SparkSession, base: str) -> DataFrame:
    """Build every layer from the landed table in one batch; return the fact with natural keys."""
    wh = pipeline.rebuild(_feed_warehouse(spark, base, "rebuild"))
    return pipeline.fact_with_natural_keys(wh)


def clean_load(spark: SparkSession, base: str) -> DataFrame:
    """Clean every landed file into an empty clean table; return the clean table."""
    wh = _feed_warehouse(spark, base, "clean-load")
    pipeline.bronze_to_silver(wh)
    return cleanse.clean_view(wh.read("clean"))


def star_load(spark: SparkSession, base: str) -> DataFrame:
    """Clean everything, then load the empty star schema; return the fact with natural keys."""
    wh = _feed_warehouse(spark, base, "star-load")
    pipeline.bronze_to_silver(wh)
    pipeline.silver_to_gold(wh)
    return pipeline.fact_with_natural_keys(wh)


def _split_build(spark: SparkSession, base: str, cut: dt.date, purpose: str, gold: bool = True) -> Warehouse:
    """A warehouse whose first run processed the landed files dated up to ``cut``."""
    wh = _feed_warehouse(spark, base, purpose)
    names = wh.landed().select(F.col("_source_file").alias("source_file")).distinct()
    first = names.where(file_date(F.col("source_file")) <= F.lit(cut))
    pipeline.bronze_to_silver(wh, only=first)
    if gold:
        pipeline.silver_to_gold(wh)
    return wh


def pending_files_after_split(spark: SparkSession, base: str, cut: dt.date = dt.date(2022, 6, 30)) -> DataFrame:
    """Files still pending for the clean layer after a first run over the files up to ``cut``."""
    wh = _split_build(spark, base, cut, "pending-files")
    return pipeline.pending_files(wh).orderBy("source_file")


def pending_dates_after_split(spark: SparkSession, base: str, cut: dt.date = dt.date(2022, 6, 30)) -> DataFrame:
    """Dates the second gold load must compute after the remaining files were cleaned."""
    wh = _split_build(spark, base, cut, "pending-dates")
    pipeline.bronze_to_silver(wh)
    return pipeline.pending_dates(wh)


def locations_after_split(spark: SparkSession, base: str, cut: dt.date = dt.date(2022, 6, 30)) -> DataFrame:
    """The location dimension after a second load inserted only unseen locations."""
    wh = _split_build(spark, base, cut, "dim-insert")
    pipeline.bronze_to_silver(wh)
    pipeline.silver_to_gold(wh)
    return wh.read("dim_location").select("country_region", "province_state", "lat", "long_")


def facts_after_split(spark: SparkSession, base: str, cut: dt.date = dt.date(2022, 6, 30)) -> DataFrame:
    """The fact after a second load upserted the rows of the remaining files."""
    wh = _split_build(spark, base, cut, "fact-upsert")
    pipeline.bronze_to_silver(wh)
    pipeline.silver_to_gold(wh)
    return pipeline.fact_with_natural_keys(wh)


def clean_after_split(spark: SparkSession, base: str, cut: dt.date = dt.date(2021, 12, 31)) -> DataFrame:
    """The clean table after merging the files dated after ``cut`` into a table of the earlier ones."""
    wh = _split_build(spark, base, cut, "silver-write", gold=False)
    pipeline.bronze_to_silver(wh)
    return cleanse.clean_view(wh.read("clean"))


def daily_run(spark: SparkSession, base: str, day: dt.date = dt.date(2023, 1, 11)) -> DataFrame:
    """Rebuild from the landed table, then take ``day`` through all layers; return the fact."""
    wh = pipeline.rebuild(_feed_warehouse(spark, base, "daily-run"))
    fi = FeedInputs(spark, base)
    pipeline.daily_run(wh, day, fi.landing_files, fi.landing_lines)
    return pipeline.fact_with_natural_keys(wh)


def catch_up_range(
    spark: SparkSession, base: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Rebuild, then run the daily job over every day of the range in order; return the fact."""
    wh = pipeline.rebuild(_feed_warehouse(spark, base, "catch-up"))
    fi = FeedInputs(spark, base)
    pipeline.catch_up(wh, start or fi.spec.feed_start, end or fi.spec.feed_end, fi.landing_files, fi.landing_lines)
    return pipeline.fact_with_natural_keys(wh)


def late_date_recompute(spark: SparkSession, base: str, before: dt.date = dt.date(2023, 1, 11)) -> DataFrame:
    """Rebuild, land the late deliveries of days before ``before``, and reload; return the fact."""
    wh = pipeline.rebuild(_feed_warehouse(spark, base, "late-dates"))
    fi = FeedInputs(spark, base)
    manifest = pipeline.day_manifest(spark, fi.spec.feed_start, before - dt.timedelta(days=1))
    pipeline.land_days(wh, manifest, fi.landing_files, fi.landing_lines)
    pipeline.bronze_to_silver(wh)
    pipeline.silver_to_gold(wh)
    return pipeline.fact_with_natural_keys(wh)


def replay_history(spark: SparkSession, base: str, files_per_run: int = 1) -> DataFrame:
    """Replay the landed files in file-date order, ``files_per_run`` files per incremental run; return the fact."""
    fi = FeedInputs(spark, base)
    wh = Warehouse(spark, new_work_dir(spark, "replay"), spec=fi.spec, lookups=(fi.aliases, fi.excluded))
    pipeline.replay(wh, fi.raw, files_per_run)
    return pipeline.fact_with_natural_keys(wh)


def facts_after_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild, replace the landed days by their revised copies, and return the corrected fact."""
    wh = pipeline.rebuild(_feed_warehouse(spark, base, "revisions"))
    fi = FeedInputs(spark, base)
    corrections.reload_revised(wh, fi.landing_files, fi.landing_lines)
    return pipeline.fact_with_natural_keys(wh)


def fact_changes(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild, load all delivered files that are fit to load, and return the fact rows that this added or changed."""
    wh = pipeline.rebuild(_feed_warehouse(spark, base, "changes"))
    fi = FeedInputs(spark, base)
    manifest = pipeline.day_manifest(spark, fi.spec.feed_start, fi.spec.feed_end)
    pipeline.land_days(wh, manifest, fi.landing_files, fi.landing_lines)
    pipeline.bronze_to_silver(wh)
    _, changes = pipeline.load_pending(wh)
    if changes is None:
        changes = wh.read("fact").limit(0).withColumn("change", F.lit(""))
    dates, places = wh.read("dim_date").select("date_id", "full_date"), wh.read("dim_location").select("location_id", *LOCATION_KEY)
    named = star.join_locations(star.join_dates(changes, dates), places)
    return named.select(*star.FACT_COLUMNS[:3], "change", *star.FACT_COLUMNS[3:])


def days_caught_up(spark: SparkSession, base: str, stopped: dt.date = dt.date(2022, 6, 30)) -> DataFrame:
    """Catch up the feed's whole range after a run that cleaned only files dated up to ``stopped``; every day's status."""
    wh = _split_build(spark, base, stopped, "catch-up-unfinished")
    fi = FeedInputs(spark, base)
    return pipeline.catch_up(wh, fi.spec.feed_start, fi.spec.feed_end, fi.landing_files, fi.landing_lines, at_once=True)


def clean_fact_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per date: clean and fact row counts and confirmed totals of a full rebuild, and whether they match."""
    wh = pipeline.rebuild(_feed_warehouse(spark, base, "reconcile"))
    clean = wh.read("clean").groupBy("report_date").agg(
        F.count(F.lit(1)).alias("clean_rows"), F.sum("confirmed").cast("bigint").alias("clean_confirmed")
    )
    fact = pipeline.fact_with_natural_keys(wh).groupBy(F.col("full_date").alias("report_date")).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("confirmed").cast("bigint").alias("fact_confirmed")
    )
    zero = F.lit(0).cast("bigint")
    j = clean.join(fact, "report_date", "full_outer").select(
        "report_date",
        F.coalesce("clean_rows", zero).alias("clean_rows"),
        F.coalesce("fact_rows", zero).alias("fact_rows"),
        F.coalesce("clean_confirmed", zero).alias("clean_confirmed"),
        F.coalesce("fact_confirmed", zero).alias("fact_confirmed"),
    )
    return j.withColumn(
        "matches",
        (F.col("clean_rows") == F.col("fact_rows")) & (F.col("clean_confirmed") == F.col("fact_confirmed")),
    )
