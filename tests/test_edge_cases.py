"""Values at the edges of what the column functions and checks accept. Rows written out here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from snapmart.functions.dates import parse_report_date
from snapmart.functions.text import coerce_count
from snapmart.operators import analytics, quality, series
from snapmart.plans import reports
from snapmart.plans.inputs import FeedInputs
from snapmart.sources.landing import _QUOTED_FIELD

DAY = dt.date(2021, 3, 1)
EXPONENTS = {
    "0.00000000000000000001e20": 1, "123456789012345678901e-18": 123, "+12.5E1": 125, "129e-1": 12, "1e-99999999999": 0,
    "00.5e1": 5, ".5e0": 0, "0e99999999999": 0, "1e99999999999": 0, "-1e3": 0, "9.223372036854775807e18": 2**63 - 1, "9.3e18": 0,
}


def value(spark, text, column):
    return spark.createDataFrame([(text,)], "t string").select(column(F.col("t"))).first()[0]


def test_trailing_newline_is_no_date(spark):
    assert value(spark, "1/22/2020", parse_report_date) == dt.date(2020, 1, 22)
    assert value(spark, "1/22/2020\n", parse_report_date) is None
    assert value(spark, "2020-01-22 10:00\n", parse_report_date) is None


@pytest.mark.parametrize("text, count", [("0.9999999999999999999", 0), ("12.99999999999999999999", 12), ("1e3", 1000), *EXPONENTS.items()])
def test_fractions_truncate(spark, text, count):
    assert value(spark, text, coerce_count) == count


def test_long_quoted_field(spark):
    line = '"' + 'a""' * 20_000 + '",b'
    assert value(spark, line, lambda c: F.regexp_replace(c, _QUOTED_FIELD, "")) == ",b"


def test_null_counts_are_reported(spark):
    rows = spark.createDataFrame([("X", None, DAY), ("Y", 1, DAY)], "country_region string, confirmed long, report_date date")
    report = {r["column_name"]: r["null_count"] for r in quality.null_report(quality.conform_clean(rows)).collect()}
    assert report["confirmed"] == 1
    assert report["deaths"] == 0


def test_few_locations_are_counted_exactly(spark):
    rows = spark.range(99 * 300).select(
        F.date_add(F.lit(DAY), (F.col("id") / 99).cast("int")).alias("report_date"), F.concat(F.lit("c"), F.col("id")).alias("country_region"), F.lit(None).cast("string").alias("province_state")
    )
    assert {r[1] for r in analytics.approx_locations_per_day(rows).collect()} == {99.0}


def test_huge_jump_leaves_no_mean(spark):
    rows = spark.createDataFrame([("X", None, DAY, 10**12)], "country_region string, province_state string, report_date date, new_confirmed long")
    assert series.with_moving_avg(rows).first()["moving_avg_7d"] is None


def test_doubling_time(spark):
    counts = [10, 15, 20, 0, 45]
    facts = spark.createDataFrame([(DAY + dt.timedelta(i), "X", None, n) for i, n in enumerate(counts)], "full_date date, country_region string, province_state string, confirmed long")
    assert [r["doubling_days"] for r in analytics.location_doubling_time(facts).orderBy("full_date").collect()] == [None, None, 2, None, 2]


def test_weekly_growth_ranks(spark):
    weeks = [("A", 0, 10), ("A", 7, 30), ("B", 7, 5), ("C", 0, 10), ("C", 7, 30), ("D", 0, 0), ("D", 7, 9)]
    facts = spark.createDataFrame([(DAY + dt.timedelta(d), c, n) for c, d, n in weeks], "full_date date, country_region string, new_confirmed long")
    rows = {r["country_region"]: r for r in analytics.country_weekly_growth(facts).where(F.col("week_start") > DAY).collect()}
    assert [(c, rows[c]["growth"], rows[c]["rank"]) for c in "ABCD"] == [("A", 2.0, 1), ("B", None, None), ("C", 2.0, 2), ("D", None, None)]


def test_growth_and_forecast_follow_an_exponential(spark):
    # x: ln(1 + mean) grows by 0.1 a day for 20 days. y: too few rows for a trend.
    rows = [(DAY + dt.timedelta(i), c, None, math.expm1(0.1 * i)) for c, n in (("x", 20), ("y", 13)) for i in range(n)]
    facts = spark.createDataFrame(rows, "full_date date, country_region string, province_state string, moving_avg_7d double")
    last = analytics.latest_fact_date(facts)
    assert last == DAY + dt.timedelta(19)
    (fit,) = analytics.growth_rate_fit(facts, last).collect()
    assert (fit["country_region"], fit["rows_used"], fit["slope"]) == ("x", 20, pytest.approx(0.1))
    days = analytics.new_case_forecast(facts, last).orderBy("horizon_days").collect()
    assert [r["forecast_date"] for r in days] == [last + dt.timedelta(h) for h in range(1, 8)]
    assert [r["forecast_new_cases"] for r in days] == pytest.approx([math.expm1(0.1 * (19 + h)) for h in range(1, 8)])


def test_quantiles_of_new_cases(spark):
    facts = spark.range(1, 102).select(F.lit(DAY).alias("full_date"), F.col("id").alias("new_confirmed"))
    assert [tuple(r) for r in analytics.approx_new_case_quantiles(facts).collect()] == [(DAY, 101, 51, 91)]


def test_delivered_lines_join_the_landed_rows(spark, small):
    landed, stacked = FeedInputs(spark, small).raw, reports.stacked_generations(spark, small)
    added = stacked.join(landed.select("_source_file").distinct(), "_source_file", "left_anti")
    new = {r["file_name"]: r["rows_loaded"] for r in reports.backfill(spark, small).where("status = 'loaded'").collect()}
    assert {r["_source_file"]: r["count"] for r in added.groupBy("_source_file").count().collect()} == new != {}
    assert stacked.count() == landed.count() + sum(new.values())


def test_lines_of_a_load_share_its_time(spark, small):
    stamped = reports.stamped_delivered_lines(spark, small)
    assert stamped.select("_ingested_at").distinct().count() == 1
    assert stamped.where(F.col("_source_file").isNull() | F.col("_row_ord").isNull()).isEmpty()


def test_clean_table_and_fact_agree(spark, small):
    days = reports.clean_fact_reconciliation(spark, small).collect()
    assert all(r["matches"] for r in days)
    assert sum(r["clean_rows"] for r in days) == FeedInputs(spark, small).clean().count() > 0


def test_weekly_incidence_looks_back_by_days_not_rows(spark):
    # Made-up rates: a missing day, a county beside its province, a correction, junk, and a later file's row for the same day.
    days = {1: "10", 2: "11", 8: "17.5", 9: "3", 10: "99", 15: "junk", 16: "4.25"}
    rows = [("A", "P", "C", dt.date(2021, 1, d), rate, d, 1) for d, rate in days.items()]
    rows += [("A", "P", None, dt.date(2021, 1, 1), "0", 1, 2), ("A", "P", None, dt.date(2021, 1, 8), "1e1", 8, 2), ("A", "P", "C", dt.date(2021, 1, 8), "18", 9, 1)]
    table = spark.createDataFrame(rows, "country_region string, province_state string, admin2 string, report_date date, incident_rate string, file int, row_ord int")
    table = table.withColumn("file_date", F.date_add(F.lit(DAY), F.col("file"))).withColumn("ingested_at", F.current_timestamp())
    got = {(r["admin2"], r["report_date"].day): r["incidence_7d"] for r in analytics.weekly_incidence(table).collect()}
    assert got == {("C", 8): 8.0, ("C", 9): 0.0, ("C", 16): 1.25, (None, 8): 10.0}


def test_failed_validation_names_the_countries(spark):
    batch = spark.createDataFrame([("Old", 1), ("Old", 2), ("New", 3)], "country_region string, row int")
    aliases = spark.createDataFrame([("Old", "New"), ("Older", "New")], "alias string, canonical string")
    report = spark.createDataFrame([("country_unmapped", 1, False)], "rule string, observed long, passed boolean")
    with pytest.raises(quality.ValidationError, match="Old should be New in 2 rows") as failure:
        quality.enforce(report, quality.unmapped_countries(batch, aliases))
    assert failure.value.unmapped == [("Old", "New", 2)]


def test_isolated_wrong_counts_are_reported(spark):
    # Made-up counts of three places: too low, too high, and a fall that lasts.
    counts = {"low": (100, 0, 102), "high": (100, 900, 102), "falling": (100, 90, 95)}
    rows = [(dt.date(2021, 1, 1 + 3 * i), place, None, n) for place, ns in counts.items() for i, n in enumerate(ns)]
    facts = spark.createDataFrame(rows, "full_date date, country_region string, province_state string, confirmed long")
    found = {(r["country_region"], r["full_date"].day, r["false_new_cases"]) for r in analytics.false_new_cases(facts).collect()}
    assert found == {("low", 4, 100), ("high", 4, 798)}
