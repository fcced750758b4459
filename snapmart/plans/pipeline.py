"""The incremental jobs that keep the three layers current.

``land_days`` lands delivered daily files into the landed layer,
``bronze_to_silver`` cleans the landed files not yet processed and merges them
into the clean table, and ``silver_to_gold`` loads the dimensions and the fact
for the dates those files touched. ``daily_run`` chains the three for one day.

Every job derives its progress from stored tables (the landed file names, the
ledger, the dimensions), writes its data before its ledger rows, and merges
idempotently, so a rerun after a stop at any point finishes the work without
repeats or loss. Any split of the input into runs, in any order, converges on
the one-batch result: last-wins across batches follows the file date and line
position stored with each clean row, and the fact is recomputed for the rows that
a changed clean row counts in.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from snapmart.functions.dates import date_key, file_date, file_name_for
from snapmart.operators import cleanse, quality, star, views
from snapmart.operators.series import with_deltas, with_moving_avg
from snapmart.session import cut_lineage
from snapmart.sources import landing
from snapmart.spec import CLEAN_KEY, DEFAULT_SPEC, LOCATION_KEY, FeedSpec
from snapmart.plans.warehouse import Warehouse

CLEAN_STAGE = "clean"
GOLD_STAGE = "gold"


def day_manifest(spark, start: dt.date, end: dt.date, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (empty when start > end): file_date, file_name."""
    if start > end:
        days = spark.range(0).select(F.lit(None).cast("date").alias("file_date"))
    else:
        days = spark.range(1).select(
            F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("file_date")
        )
    return days.select("file_date", file_name_for(F.col("file_date"), spec.file_suffix).alias("file_name"))


def landed_names(landed: DataFrame) -> DataFrame:
    """Distinct file names of landed rows or of the catalogue of landed files."""
    return landed.select(F.col("_source_file").alias("file_name")).distinct()


def not_landed(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Manifest days whose file name is not landed yet (matched by name only)."""
    return manifest.join(landed_names(landed), "file_name", "left_anti").select("file_date", "file_name")


def resume_date(landed: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """The day after the latest landed file date (compared as dates), or the feed's first day."""
    latest = landed.select(file_date(F.col("_source_file"), spec.file_suffix).alias("d")).agg(F.max("d").alias("d"))
    return latest.select(F.coalesce(F.date_add("d", 1), F.lit(spec.feed_start)).alias("resume_date"))


def day_status(
    manifest: DataFrame,
    landed: DataFrame,
    files: DataFrame,
    lines: DataFrame,
    spec: FeedSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Per manifest day: file_date, file_name, status and data lines.

    already_loaded (name landed; checked first), missing (not delivered), then
    the delivered file's own status (no_rows, unknown_header, malformed), else
    loaded.
    """
    wanted = manifest.select("file_name")
    delivered = files.join(wanted, "file_name", "left_semi")
    status = landing.file_status(delivered, lines.join(wanted, "file_name", "left_semi"), spec)
    done = landed_names(landed).join(wanted, "file_name", "left_semi").withColumn("_landed", F.lit(True))
    joined = manifest.join(done, "file_name", "left").join(status, "file_name", "left")
    s = (
        F.when(F.col("_landed"), "already_loaded")
        .when(F.col("status").isNull(), "missing")
        .when(F.col("status") == "ok", "loaded")
        .otherwise(F.col("status"))
    )
    return joined.select("file_date", "file_name", s.alias("status"), F.coalesce("data_lines", F.lit(0)).alias("data_lines"))


def land_days(
    wh: Warehouse,
    manifest: DataFrame,
    files: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Land every manifest day whose delivered file is loadable; return the status of each day.

    The statuses are stored first, so they report this run's outcome even if it
    stops half-way; the rows of all loadable files are parsed and stored in one
    write, with one load time for the run. Bad or missing days are reported and
    skipped. A rerun finds the files landed and adds nothing.
    """
    spec = wh.spec
    status = cut_lineage(day_status(manifest, wh.landed_files(), files, lines, spec))
    rows = F.when(F.col("status") == "loaded", F.col("data_lines")).otherwise(F.lit(0)).cast("bigint")
    report = status.select("file_date", "file_name", "status", rows.alias("rows_loaded"))
    wh.append("statuses", report.withColumn("recorded_at", F.current_timestamp()))
    loadable = status.where(F.col("status") == "loaded").select("file_name")
    if not loadable.isEmpty():
        parsed = landing.parse_lines(
            lines.join(loadable, "file_name", "left_semi"), files.join(loadable, "file_name", "left_semi"), spec
        )
        counts = status.where(F.col("status") == "loaded").select(F.col("file_name").alias("_source_file"), F.col("data_lines").alias("rows"))
        wh.land(landing.stamp_lineage(parsed), counts)
    return report


def land_folder(wh: Warehouse, folder: str) -> DataFrame:
    """Land the daily CSV files in ``folder`` that are fit to load and not landed yet; every file's status.

    Returns file_name, status and rows_loaded. Other files are reported and stop nothing;
    a second run over the same folder lands nothing.
    """
    files, lines = landing.read_csv_folder(wh.spark, folder, "*")
    files, lines = cut_lineage(files), cut_lineage(lines)  # read the files once
    daily = files.where(landing.is_daily_name(F.col("file_name"), wh.spec))
    manifest = daily.select(file_date(F.col("file_name"), wh.spec.file_suffix, strict=False).alias("file_date"), "file_name")
    landed = land_days(wh, manifest, files, lines).select("file_name", "status", "rows_loaded")
    others = files.join(daily, "file_name", "left_anti").select("file_name", F.lit("not_a_report").alias("status"), F.lit(0).cast("bigint").alias("rows_loaded"))
    return landed.unionByName(others)


def day_statuses(wh: Warehouse) -> DataFrame:
    """One row for each day that a run was asked to land: file_date, status, rows_loaded, rows_kept, new_cases.

    The status is the last one that says more than that the day was landed before.
    ``rows_kept`` counts the clean rows that come from the day's file, ``new_cases``
    sums the fact's new cases dated that day.
    """
    outcome = F.struct(F.col("status") != "already_loaded", "recorded_at")
    last = wh.read("statuses").groupBy("file_date", "file_name").agg(F.max_by(F.struct("status", "rows_loaded"), outcome).alias("last"))
    kept = wh.read("clean").groupBy(F.col("source_file").alias("file_name")).agg(F.count("*").alias("rows_kept"))
    cases = wh.read("fact").groupBy("date_id").agg(F.sum("new_confirmed").alias("new_cases"))
    joined = last.join(kept, "file_name", "left").withColumn("date_id", date_key(F.col("file_date"))).join(cases, "date_id", "left")
    return joined.select("file_date", "last.*", "rows_kept", "new_cases").fillna(0, ["rows_kept", "new_cases"])


@dataclass
class CleanRunReport:
    """What one ``bronze_to_silver`` run did."""

    files: int
    stage_rows: dict[str, int]
    validation: list[tuple[str, int, bool]]


def pending_files(wh: Warehouse) -> DataFrame:
    """Landed files the clean layer has not processed (files that gave no rows count as processed)."""
    names = wh.landed_files().select(F.col("_source_file").alias("source_file"))
    return names.join(wh.processed(CLEAN_STAGE), "source_file", "left_anti")


def merge_clean(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Last-wins union of stored clean rows and a cleaned batch, by file date then line position."""
    cols = [f.name for f in existing.schema.fields]
    both = existing.select(*cols).unionByName(batch.select(*cols))
    return cleanse.dedup_keep_last(both)


def clean_batch(
    wh: Warehouse, batch_raw: DataFrame, raise_on_invalid: bool = True
) -> tuple[DataFrame, list[tuple[str, int, bool]], dict[str, int]]:
    """Clean a batch of landed rows and validate it.

    Returns (deduplicated and conformed batch, validation report, rows per
    stage). The batch is staged once; the stage counts are observed while it
    is written, so the landed rows are read a single time. A failed rule
    raises ``ValidationError`` carrying the report; a NULL in a not-null
    column refuses the write.
    """
    spec = wh.spec
    aliases, excluded = _lookups(wh)
    annotated = cleanse.annotate_rows(batch_raw, aliases, excluded, spec)
    counts = Observation("stage_rows")
    observed = annotated.observe(
        counts,
        F.count(F.lit(1)).alias("landed"),
        F.count_if(~F.col("is_excluded")).alias("after_exclusion"),
        F.count_if(
            ~F.col("is_excluded") & F.col("report_date").isNotNull() & F.col("country_region").isNotNull()
        ).alias("after_drop_incomplete"),
    )
    prepared = observed.where(~F.col("is_excluded")).dropna(subset=["report_date", "country_region"])
    deduped = cleanse.dedup_keep_last(prepared.select(*cleanse.PREPARED_COLUMNS, "file_date", "ingested_at"))
    batch = cut_lineage(quality.conform_clean(deduped))
    stage_rows = {k: int(v) for k, v in counts.get.items()}
    stage_rows["after_dedup"] = batch.count()
    report = quality.validate_batch(batch, aliases, spec)
    if raise_on_invalid:
        validation = quality.enforce(report, quality.unmapped_countries(batch, aliases))
    else:
        validation = [(r["rule"], int(r["observed"]), bool(r["passed"])) for r in report.collect()]
    quality.enforce_not_null(quality.null_report(batch))
    return batch, validation, stage_rows


def merge_into_clean(wh: Warehouse, batch: DataFrame) -> None:
    """Merge a cleaned batch, which is stored already, into the clean table, rewriting only the periods it touches.

    A batch row replaces the stored row of its key when its file date is
    later, or the same file with a larger line position. Merging the same
    batch twice changes nothing.
    """
    existing = wh.read_periods("clean", batch)
    # Where nothing is stored yet, as in a full build, the batch is the table's content.
    wh.replace_periods("clean", batch if existing.isEmpty() else cut_lineage(merge_clean(existing, batch)))


def bronze_to_silver(wh: Warehouse, only: DataFrame | None = None, raise_on_invalid: bool = True) -> CleanRunReport:
    """Clean every pending landed file and merge it into the clean table.

    Steps: find pending files; read only their landed rows; unify, parse,
    normalise, exclude, coerce and drop; deduplicate the batch; validate it
    (a failed rule blocks the whole batch and raises with the report); merge
    with the stored rows of the report dates the batch touches and rewrite
    exactly those partitions; record the processed files, including files that
    gave no rows. A run with nothing pending changes nothing. ``only`` (a
    ``source_file`` column) restricts the run to some of the pending files.
    """
    spec = wh.spec
    pending = pending_files(wh)
    if only is not None:
        pending = pending.join(only.select("source_file"), "source_file", "left_semi")
    pending = cut_lineage(pending)
    if pending.isEmpty():
        return CleanRunReport(0, {}, [])
    # At most one name for each day of the feed; as a filter they reach the scan, which a join's keys don't.
    names = [r["source_file"] for r in pending.collect()]
    batch_raw = wh.landed().where(F.col("_source_file").isin(names))
    batch, validation, stage_rows = clean_batch(wh, batch_raw, raise_on_invalid)
    merge_into_clean(wh, batch)
    wh.record(CLEAN_STAGE, _rows_per_file(pending, batch))
    return CleanRunReport(pending.count(), stage_rows, validation)


def _rows_per_file(files: DataFrame, batch: DataFrame) -> DataFrame:
    """Per file: the clean rows it contributed to a batch (0 for none) and the report dates they span."""
    per_file = batch.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
    )
    return files.join(per_file, "source_file", "left").fillna(0, ["rows"])


def _lookups(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    if wh.lookups is None:
        raise ValueError("the warehouse needs its country aliases and excluded entities")
    return wh.lookups


def pending_gold_files(wh: Warehouse) -> DataFrame:
    """Files cleaned but not yet loaded into the star schema."""
    return wh.processed(CLEAN_STAGE).join(wh.processed(GOLD_STAGE), "source_file", "left_anti")


def pending_dates(wh: Warehouse) -> DataFrame:
    """Report dates the next gold load computes: report_date, is_new (not yet in the date dimension).

    These are the dates of clean rows whose file is pending for gold: new dates,
    and older dates that stale rows of new files touched.
    """
    files = pending_gold_files(wh)
    dates = wh.read("clean").join(files, "source_file", "left_semi").select("report_date").distinct()
    known = wh.read("dim_date").select(F.col("full_date").alias("report_date"), F.lit(False).alias("is_new"))
    return dates.join(known, "report_date", "left").select(
        "report_date", F.coalesce(F.col("is_new"), F.lit(True)).alias("is_new")
    )


def insert_missing_dates(wh: Warehouse, rows: DataFrame) -> None:
    """Append date-dimension rows for dates of ``rows`` not yet present; existing rows never change."""
    new = star.calendar(rows, "report_date").join(wh.read("dim_date").select("full_date"), "full_date", "left_anti")
    wh.append("dim_date", new)


def insert_missing_locations(wh: Warehouse, rows: DataFrame) -> None:
    """Append locations of ``rows`` not yet present, with the mean of their batch coordinates.

    Matching is null-safe on the province, so a country-level location is never
    inserted twice; existing members keep their coordinates.
    """
    batch = star.dim_location(rows)
    known = wh.read("dim_location").select(
        F.col("country_region").alias("_c"), F.col("province_state").alias("_p")
    )
    cond = (batch["country_region"] == known["_c"]) & batch["province_state"].eqNullSafe(known["_p"])
    wh.append("dim_location", batch.join(known, cond, "left_anti"))


def _same_location(rows: DataFrame, locations: DataFrame) -> Column:
    """Join condition to a table that names locations ``_c`` (country) and ``_p`` (province)."""
    return (rows["country_region"] == locations["_c"]) & rows["province_state"].eqNullSafe(locations["_p"])


def affected_series(
    wh: Warehouse,
    changed: DataFrame,
    reach_days: int = 92,
) -> DataFrame:
    """Fact rows to (re)compute, with natural keys.

    ``changed`` holds the keys of clean rows that were added, changed or removed. A
    row counts in its own fact row and in those of the location's next
    ``spec.history_rows`` rows: in the change of the next one and the averages of the
    rest. For each location these are computed from its first changed date to that
    many rows after its last one, with as many earlier rows for the first window.

    The rows on both sides are first looked for within ``reach_days``, which prunes
    the clean table's date partitions. Only locations that have fewer rows there
    than needed, though there may be more beyond, read their whole history. A location
    that isn't in the dimension yet has no rows but the changed ones.
    """
    spec, clean = wh.spec, wh.read("clean")
    span = changed.groupBy(*LOCATION_KEY).agg(F.min("report_date").alias("_since"), F.max("report_date").alias("_until"))
    span = cut_lineage(span.select(F.col("country_region").alias("_c"), F.col("province_state").alias("_p"), "_since", "_until"))
    since, until = span.agg(F.min("_since"), F.max("_until")).first()
    if since is None:
        return star.fact_rows(clean.limit(0), spec)
    begin, end = since - dt.timedelta(days=reach_days), until + dt.timedelta(days=reach_days)
    date = F.col("report_date")
    side = F.when(date < F.col("_since"), -1).when(date > F.col("_until"), 1).otherwise(0)

    def flanks(rows: DataFrame) -> DataFrame:
        apart = F.abs(F.datediff(date, F.when(F.col("_side") < 0, F.col("_since")).otherwise(F.col("_until"))))
        nearest = F.row_number().over(Window.partitionBy(*LOCATION_KEY, "_side").orderBy(apart))
        return rows.where(F.col("_side") != 0).withColumn("_rank", nearest).where(F.col("_rank") <= spec.history_rows).drop("_rank")

    def rows_of(part: DataFrame, wanted: DataFrame) -> DataFrame:
        return part.join(wanted, _same_location(part, wanted), "inner").drop("_c", "_p").withColumn("_side", side)

    near = rows_of(wh.read_dates("clean", begin, end), span)
    beside = cut_lineage(flanks(near))
    first, last = wh.read("dim_date").agg(F.min("full_date"), F.max("full_date")).first()
    before, after = first is not None and first < begin, last is not None and last > end
    if before or after:
        count = beside.groupBy(F.col("country_region").alias("_fc"), F.col("province_state").alias("_fp")).agg(
            F.count_if(F.col("_side") < 0).alias("_before"), F.count_if(F.col("_side") > 0).alias("_after")
        )
        few = (F.coalesce("_before", F.lit(0)) < spec.history_rows) & before | (F.coalesce("_after", F.lit(0)) < spec.history_rows) & after
        short = span.join(count, (F.col("_c") == F.col("_fc")) & F.col("_p").eqNullSafe(F.col("_fp")), "left").where(few).select(*span.columns)
        seen = wh.read("dim_location").select(F.col("country_region").alias("_kc"), F.col("province_state").alias("_kp"))
        short = cut_lineage(short.join(seen, (F.col("_c") == F.col("_kc")) & F.col("_p").eqNullSafe(F.col("_kp")), "left_semi"))
        if not short.isEmpty():
            beside = beside.join(short.select("_c", "_p"), _same_location(beside, short), "left_anti").unionByName(flanks(rows_of(clean, short)))
    series = with_moving_avg(with_deltas(near.where(F.col("_side") == 0).unionByName(beside)), spec=spec)
    return series.where(F.col("_side") >= 0).select(*star.fact_columns_from_series())


def merge_facts(wh: Warehouse, batch: DataFrame, corrected: DataFrame | None = None) -> DataFrame:
    """Upsert star fact rows: a batch row replaces the stored row of its (date, location), others are inserted.

    Stored rows of ``corrected`` keys (date_id, location_id) that the batch doesn't
    hold are removed. Only periods in which a row differs are rewritten. ``batch``
    must be stored already. Returns the rows that are new or differ, with ``change``:
    added or changed.
    """
    key = ["date_id", "location_id"]
    keys = batch.select(*key) if corrected is None else batch.select(*key).unionByName(corrected)
    existing = wh.read_periods("fact", keys)
    if existing.isEmpty():
        wh.replace_periods("fact", batch)
        return batch.withColumn("change", F.lit("added"))
    values = [c for c in existing.columns if c not in key]
    old = existing.select(*key, F.struct(*values).alias("_old"))
    compared = batch.join(old, key, "left").where(~F.struct(*values).eqNullSafe(F.col("_old")))
    change = F.when(F.col("_old").isNull(), "added").otherwise("changed")
    changes = cut_lineage(compared.select(*existing.columns, change.alias("change")))
    replaced = changes.select(*key)
    if corrected is not None:
        replaced = replaced.unionByName(existing.select(*key).join(corrected, key, "left_semi").join(batch, key, "left_anti"))
    replaced = cut_lineage(replaced)
    if not replaced.isEmpty():
        kept = wh.read_periods("fact", replaced).join(replaced, key, "left_anti")
        wh.replace_periods("fact", cut_lineage(kept.unionByName(changes.drop("change"))), replaced)
    return changes


def load_star(wh: Warehouse, touched: DataFrame, corrections: DataFrame | None = None) -> DataFrame:
    """Bring the dimensions and the fact up to date with the clean rows ``touched``, already in the clean table.

    ``corrections`` are keys of clean rows that were changed or removed otherwise.
    Loading the same rows again changes nothing. Returns the fact rows that differ.
    """
    changed, corrected, added = touched.select(*CLEAN_KEY), None, touched
    if corrections is not None:
        changed = changed.unionByName(corrections.select(*CLEAN_KEY))
        corrected = cut_lineage(corrections.select(date_key(F.col("report_date")).alias("date_id"), star.location_id().alias("location_id")).distinct())
        of_places = corrections.select(F.col("country_region").alias("_c"), F.col("province_state").alias("_p")).distinct()
        stored = wh.read_periods("clean", corrections)
        added = touched.unionByName(stored.join(of_places, _same_location(stored, of_places), "left_semi"))
    series = affected_series(wh, changed)
    batch = cut_lineage(star.to_star_fact(series))
    insert_missing_dates(wh, added)
    insert_missing_locations(wh, added)
    return merge_facts(wh, batch, corrected)


def load_pending(wh: Warehouse) -> tuple[int, DataFrame | None]:
    """Load the star schema for the files cleaned, and the history corrected, since the last load.

    Reads the clean rows of those files from the date range the ledger says
    they span, computes the fact rows that they change, inserts missing dates and
    locations, merges the fact rows into the periods that differ, and writes
    the ledger last. Returns the number of files and the fact rows that are new or
    differ (None if nothing was pending).
    """
    files = cut_lineage(pending_gold_files(wh))
    corrections = wh.read("corrections")
    done = wh.processed(GOLD_STAGE).withColumnRenamed("source_file", "batch")
    corrections = cut_lineage(corrections.join(done, "batch", "left_anti"))
    corrected = not corrections.isEmpty()
    if files.isEmpty() and not corrected:
        return 0, None
    spans = wh.read("ledger").where(F.col("stage") == CLEAN_STAGE).join(files, "source_file", "left_semi")
    lo, hi = spans.agg(F.min("first_date"), F.max("last_date")).first()
    if lo is None:
        touched = wh.read("clean").limit(0)
    else:
        touched = cut_lineage(wh.read_dates("clean", lo, hi).join(files, "source_file", "left_semi"))
    changes = load_star(wh, touched, corrections if corrected else None)
    processed = _rows_per_file(files, touched)
    if corrected:
        batches = corrections.select(F.col("batch").alias("source_file")).distinct()
        processed = processed.unionByName(batches.withColumn("rows", F.lit(0)), allowMissingColumns=True)
    wh.record(GOLD_STAGE, processed)
    return files.count(), changes


def silver_to_gold(wh: Warehouse) -> int:
    """Load the star schema for all that is pending; returns the number of files. Nothing pending: no change."""
    return load_pending(wh)[0]


def fact_with_natural_keys(wh: Warehouse) -> DataFrame:
    """The stored fact with natural keys, through both dimensions."""
    return star.natural_key_fact(wh.read("fact"), wh.read("dim_date"), wh.read("dim_location"), wh.spec)


def register_views(wh: Warehouse) -> dict[str, DataFrame]:
    """Define the three reporting views over the stored star schema and register them as temp views."""
    facts = star.join_dates(wh.read("fact"), wh.read("dim_date").select("date_id", "full_date"), wh.spec)
    out = {
        "global_daily_cases": views.global_daily_cases(facts),
        "global_cumulative_metrics": views.global_cumulative_metrics(facts),
        "moving_avg_view": views.moving_avg_view(facts),
    }
    for name, df in out.items():
        df.createOrReplaceTempView(name)
    return out


def rebuild(wh: Warehouse) -> Warehouse:
    """Build every layer from the landed layer in one batch (clean, dimensions, fact, views)."""
    bronze_to_silver(wh)
    silver_to_gold(wh)
    register_views(wh)
    return wh


def daily_run(wh: Warehouse, day: dt.date, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Take one day through all layers: land its file, clean pending files, load gold. Returns the day's status."""
    manifest = day_manifest(wh.spark, day, day, wh.spec)
    status = land_days(wh, manifest, files, lines)
    bronze_to_silver(wh)
    silver_to_gold(wh)
    return status


def catch_up(wh: Warehouse, start: dt.date, end: dt.date, files: DataFrame, lines: DataFrame, at_once: bool = False) -> DataFrame:
    """Bring every day of ``[start, end]`` through all layers; returns ``day_statuses``.

    Files that were landed earlier but not cleaned or loaded are finished, also when
    no day brings a new file. Each day with a loadable file gets its own daily run, in
    date order; days with nothing to land are recorded without one. With ``at_once``
    all days are landed, cleaned and loaded as one batch, which gives the same fact.
    """
    manifest = day_manifest(wh.spark, start, end, wh.spec)
    if at_once:
        land_days(wh, manifest, files, lines)
        bronze_to_silver(wh)
        silver_to_gold(wh)
        return day_statuses(wh)
    plan = cut_lineage(day_status(manifest, wh.landed_files(), files, lines, wh.spec))
    land_days(wh, plan.where(F.col("status") != "loaded").select("file_date", "file_name"), files, lines)
    bronze_to_silver(wh)
    silver_to_gold(wh)
    for row in plan.where(F.col("status") == "loaded").select("file_date").orderBy("file_date").collect():
        daily_run(wh, row["file_date"], files, lines)
    return day_statuses(wh)


def replay(wh: Warehouse, source: DataFrame, files_per_run: int = 1) -> None:
    """Replay landed files through clean and gold in file-date order, ``files_per_run`` files per run.

    ``source`` is a landed table; its files are attached to the warehouse one
    run at a time. Each run is incremental (bronze_to_silver then
    silver_to_gold over the new files only).
    """
    names = source.select("_source_file").distinct().withColumn("_d", file_date(F.col("_source_file")))
    ordered = [r["_source_file"] for r in names.orderBy("_d", "_source_file").collect()]
    for i in range(0, len(ordered), files_per_run):
        chunk = ordered[i : i + files_per_run]
        wh.land(source.where(F.col("_source_file").isin(chunk)))
        bronze_to_silver(wh)
        silver_to_gold(wh)


def validated_merge(wh: Warehouse, batch: DataFrame) -> list[tuple[str, int, bool]]:
    """Validate a cleaned batch and merge it only when every rule passes.

    A failed rule raises ``ValidationError`` carrying the whole report before
    anything is written, so the clean table keeps its previous content. The batch
    is staged first, so that the rules, the reports and the merge don't each compute it.
    """
    aliases, _ = _lookups(wh)
    batch = cut_lineage(batch)
    report = quality.enforce(quality.validate_batch(batch, aliases, wh.spec), quality.unmapped_countries(batch, aliases))
    quality.enforce_not_null(quality.null_report(batch))
    merge_into_clean(wh, batch)
    return report
