"""Each report against the DuckDB reference SQL that states its result, on the small and odd tables."""

from __future__ import annotations

import pytest

from snapmart.plans import reference_sql as sql
from snapmart.plans import reports
from snapmart.testing.compare import diff, duckdb_over

PAIRS = [
    (reports.unify_columns, sql.UNIFIED_TEXT_FIELDS),
    (reports.parse_report_dates, sql.PARSED_REPORT_DATES),
    (reports.report_dates_with_fallback, sql.REPORT_DATES_WITH_FALLBACK),
    (reports.normalized_countries, sql.NORMALIZED_COUNTRIES),
    (reports.excluded_rows_per_file, sql.EXCLUDED_ROWS_PER_FILE),
    (reports.coerced_counts, sql.COERCED_COUNTS),
    (reports.coerced_coordinates, sql.COERCED_COORDINATES),
    (reports.prepared_rows, sql.PREPARED_ROWS),
    (reports.clean_table, sql.CLEAN_ROWS),
    (reports.facts, sql.FACT_ROWS),
    (reports.date_dimension, sql.DATE_DIMENSION),
    (reports.location_dimension, sql.LOCATION_DIMENSION),
    (reports.location_ids, sql.LOCATION_IDS),
    (reports.deltas, sql.DELTAS),
    (reports.moving_averages, sql.MOVING_AVERAGES),
    (reports.lookback_rows, sql.LOOKBACK_ROWS),
    (reports.global_daily_cases, sql.GLOBAL_DAILY_CASES),
    (reports.global_cumulative_metrics, sql.GLOBAL_CUMULATIVE_METRICS),
    (reports.moving_avg_view, sql.MOVING_AVG_VIEW),
    (reports.country_daily_new_cases, sql.COUNTRY_DAILY_NEW_CASES),
    (reports.weekly_new_cases, sql.WEEKLY_NEW_CASES),
    (reports.country_weekly_growth, sql.COUNTRY_WEEKLY_GROWTH),
    (reports.location_doubling_time, sql.LOCATION_DOUBLING_TIME),
    (reports.location_latest_snapshot, sql.LOCATION_LATEST_SNAPSHOT),
    (reports.correction_events, sql.CORRECTION_EVENTS),
    (reports.false_new_cases, sql.FALSE_NEW_CASES),
    (reports.reporting_gaps, sql.REPORTING_GAPS),
    (reports.peak_new_cases_by_location, sql.PEAK_NEW_CASES_BY_LOCATION),
    (reports.case_fatality_by_country, sql.CASE_FATALITY_BY_COUNTRY),
    (reports.active_locations_per_day, sql.ACTIVE_LOCATIONS_PER_DAY),
    (reports.first_report_by_location, sql.FIRST_REPORT_BY_LOCATION),
    (reports.top_countries_monthly, sql.TOP_COUNTRIES_MONTHLY),
    (reports.file_quality_report, sql.FILE_QUALITY_REPORT),
    (reports.stale_report_rows, sql.STALE_REPORT_ROWS),
    (reports.alias_usage, sql.ALIAS_USAGE),
    (reports.county_collapse_loss, sql.COUNTY_COLLAPSE_LOSS),
    (reports.cleaning_stage_counts, sql.CLEANING_STAGE_COUNTS),
    (reports.validate_clean, sql.VALIDATE_CLEAN),
    (reports.audit_clean, sql.AUDIT_CLEAN),
    (reports.audit_facts, sql.AUDIT_FACTS),
    (reports.audit_landed, sql.AUDIT_LANDED),
    (reports.clean_null_report, sql.CLEAN_NULL_REPORT),
    (reports.rows_with_calendar, sql.ROWS_WITH_CALENDAR),
    (reports.rows_with_location, sql.ROWS_WITH_LOCATION),
    (reports.unlanded_days, sql.UNLANDED_DAYS),
    (reports.backfill_resume_date, sql.BACKFILL_RESUME_DATE),
    (reports.scan_files, sql.SCAN_FILES),
    (reports.header_rename, sql.HEADER_RENAME),
    (reports.header_generation_census, sql.HEADER_GENERATION_CENSUS),
]


@pytest.mark.parametrize("fn, query", PAIRS, ids=[f.__name__ for f, _ in PAIRS])
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_report_matches_reference(spark, request, tables, fn, query):
    base = request.getfixturevalue(tables)
    expected = duckdb_over(base).execute(query).fetchall()
    got = [tuple(r) for r in fn(spark, base).collect()]
    assert diff(got, expected) == ""


def test_ordered_views_come_sorted(spark, small):
    for fn in (reports.global_daily_cases, reports.global_cumulative_metrics):
        dates = [r[0] for r in fn(spark, small).collect()]
        assert dates == sorted(dates)


@pytest.mark.parametrize(
    "fn, query",
    [(reports.full_rebuild, sql.REBUILT_FACT), (reports.clean_load, sql.REBUILT_CLEAN),
     (reports.facts_after_split, sql.REBUILT_FACT), (reports.clean_after_split, sql.REBUILT_CLEAN),
     (reports.pending_files_after_split, sql.PENDING_FILES_AFTER_SPLIT),
     (reports.pending_dates_after_split, sql.PENDING_DATES_AFTER_SPLIT)],
    ids=["full_rebuild", "clean_load", "facts_after_split", "clean_after_split", "pending_files", "pending_dates"],
)
def test_stored_layers_match_one_batch(spark, odd, fn, query):
    expected = duckdb_over(odd).execute(query).fetchall()
    got = [tuple(r) for r in fn(spark, odd).collect()]
    assert diff(got, expected) == ""
