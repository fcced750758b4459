"""Incremental jobs over the small tables: split runs, reruns, the validation gate, late days."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapmart.functions.dates import file_date
from snapmart.operators import cleanse, quality
from snapmart.plans import pipeline, reference_sql, reports
from snapmart.plans.inputs import FeedInputs
from snapmart.plans.warehouse import Warehouse
from snapmart.session import new_work_dir
from snapmart.testing.compare import diff, duckdb_over


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_three_runs_in_any_order_converge(spark, small):
    wh = reports._feed_warehouse(spark, small, "three-runs")
    names = wh.landed().select(F.col("_source_file").alias("source_file")).distinct()
    fd = file_date(F.col("source_file"))
    for cut in (names.where(fd >= dt.date(2022, 1, 1)), names.where(fd < dt.date(2021, 1, 1)), None):
        pipeline.bronze_to_silver(wh, only=cut)
        pipeline.silver_to_gold(wh)
    expected = duckdb_over(small).execute(reference_sql.REBUILT_FACT).fetchall()
    assert diff(_rows(pipeline.fact_with_natural_keys(wh)), expected) == ""
    for table, key in (("clean", ("report_date", "country_region", "province_state")), ("fact", ("date_id", "location_id")),
                       ("dim_location", ("country_region", "province_state")), ("dim_date", ("full_date",))):
        assert quality.repeated_keys(wh.read(table), key).isEmpty()


def test_gate_blocks_invalid_batch(spark, small):
    wh = reports._feed_warehouse(spark, small, "gate")
    clean = FeedInputs(spark, small).clean()
    # A made-up row whose country is only spaces.
    batch = clean.unionByName(clean.limit(1).withColumn("country_region", F.lit("   ")))
    with pytest.raises(quality.ValidationError) as failure:
        pipeline.validated_merge(wh, batch)
    report = {rule: (observed, ok) for rule, observed, ok in failure.value.report}
    assert report["country_blank"] == (1, False)
    assert [r for r, _, _ in failure.value.report] == list(quality.VALIDATION_RULES)
    assert not wh.exists("clean")


def test_daily_run_equals_batch_over_landed_plus_new(spark, small):
    fi = FeedInputs(spark, small)
    wh = pipeline.rebuild(reports._feed_warehouse(spark, small, "daily"))
    status = pipeline.daily_run(wh, dt.date(2023, 1, 11), fi.landing_files, fi.landing_lines)
    assert [r["status"] for r in status.collect()] == ["loaded"]
    expected = fi.facts(raw=wh.landed())
    got = pipeline.fact_with_natural_keys(wh)
    assert diff(_rows(got), _rows(expected)) == ""
    again = pipeline.daily_run(wh, dt.date(2023, 1, 11), fi.landing_files, fi.landing_lines)
    assert [r["status"] for r in again.collect()] == ["already_loaded"]


def test_late_deliveries_recompute_later_dates(spark, small):
    fi = FeedInputs(spark, small)
    wh = pipeline.rebuild(reports._feed_warehouse(spark, small, "late"))
    manifest = pipeline.day_manifest(spark, fi.spec.feed_start, dt.date(2023, 1, 10))
    status = {r["file_name"]: r["status"] for r in pipeline.land_days(wh, manifest, fi.landing_files, fi.landing_lines).collect()}
    assert "loaded" in status.values()
    pipeline.bronze_to_silver(wh)
    pipeline.silver_to_gold(wh)
    expected = fi.facts(raw=wh.landed())
    assert diff(_rows(pipeline.fact_with_natural_keys(wh)), _rows(expected)) == ""


def test_backfill_statuses(spark, small):
    rows = {r["file_name"]: (r["status"], r["rows_loaded"]) for r in reports.backfill(spark, small).collect()}
    assert len(rows) == (dt.date(2023, 3, 9) - dt.date(2020, 1, 22)).days + 1
    statuses = {s for s, _ in rows.values()}
    assert {"already_loaded", "loaded", "missing", "no_rows", "unknown_header"} <= statuses
    assert all(n == 0 for s, n in rows.values() if s != "loaded")
    assert rows["01-10-2023.csv"][0] == "already_loaded"


def test_resume_date_on_empty_and_full(spark, small):
    empty = FeedInputs(spark, small).raw.limit(0)
    assert pipeline.resume_date(empty).first()[0] == dt.date(2020, 1, 22)
    assert pipeline.resume_date(FeedInputs(spark, small).raw).first()[0] == dt.date(2023, 1, 11)


def test_clean_view_columns(spark, small):
    assert cleanse.clean_view(FeedInputs(spark, small).clean()).columns == list(cleanse.CLEAN_COLUMNS)


def test_gold_load_of_a_file_without_clean_rows(spark, small):
    fi = FeedInputs(spark, small)
    wh = Warehouse(spark, new_work_dir(spark, "no-rows"), lookups=(fi.aliases, fi.excluded))
    nowhere = {c: F.lit(None).cast("string") for c in ("country_region", "country_region_v1")}
    wh.land(fi.raw.where(F.col("_source_file") == "06-01-2021.csv").withColumns(nowhere))
    pipeline.bronze_to_silver(wh, raise_on_invalid=False)
    assert pipeline.silver_to_gold(wh) == 1
    assert wh.read("fact").isEmpty()
    assert pipeline.silver_to_gold(wh) == 0
