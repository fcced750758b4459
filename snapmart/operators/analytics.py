"""Reports over clean rows and fact rows.

All are grouped aggregates or per-location windows. Groups are locations,
countries, dates or months; a location's series holds one row per reported
day, so no group grows with the number of landed rows.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.dates import iso_week, iso_week_monday, iso_year
from snapmart.functions.keys import stable_id
from snapmart.operators.series import location_window, with_deltas
from snapmart.spec import CLEAN_KEY, DEFAULT_SPEC, LOCATION_KEY, FeedSpec
from snapmart.functions.text import number_text, strip_whitespace


def location_latest_snapshot(clean: DataFrame) -> DataFrame:
    """Per location: its latest report date, the counts reported then, and its number of clean rows."""
    latest = F.max_by(F.struct("report_date", "confirmed", "deaths", "recovered", "active"), F.col("report_date"))
    agg = clean.groupBy(*LOCATION_KEY).agg(latest.alias("_l"), F.count(F.lit(1)).alias("days_reported"))
    return agg.select(
        *LOCATION_KEY,
        F.col("_l.report_date").alias("last_date"),
        *[F.col(f"_l.{c}").alias(c) for c in ("confirmed", "deaths", "recovered", "active")],
        "days_reported",
    )


def first_report_by_location(clean: DataFrame) -> DataFrame:
    """Per location: its earliest report date with the counts and file of that row."""
    first = F.min_by(F.struct("report_date", "confirmed", "deaths", "source_file"), F.col("report_date"))
    agg = clean.groupBy(*LOCATION_KEY).agg(first.alias("_f"))
    return agg.select(
        *LOCATION_KEY,
        F.col("_f.report_date").alias("first_date"),
        F.col("_f.confirmed").alias("first_confirmed"),
        F.col("_f.deaths").alias("first_deaths"),
        F.col("_f.source_file").alias("first_file"),
    )


def case_fatality_by_country(clean: DataFrame) -> DataFrame:
    """Per country: confirmed and deaths summed over its locations' latest rows, and deaths as a percentage."""
    snap = location_latest_snapshot(clean)
    agg = snap.groupBy("country_region").agg(
        F.sum("confirmed").cast("bigint").alias("confirmed"), F.sum("deaths").cast("bigint").alias("deaths")
    )
    return agg.withColumn(
        "fatality_pct",
        F.when(F.col("confirmed") != 0, F.col("deaths").cast("double") * 100.0 / F.col("confirmed").cast("double")),
    )


def correction_events(clean: DataFrame) -> DataFrame:
    """Clean rows whose confirmed count is below the location's previous row."""
    w = location_window()
    prev = clean.withColumn("previous_confirmed", F.lag("confirmed").over(w))
    return prev.where(F.col("confirmed") < F.col("previous_confirmed")).select(
        *CLEAN_KEY,
        "previous_confirmed",
        "confirmed",
        (F.col("previous_confirmed") - F.col("confirmed")).alias("drop"),
    )


def false_new_cases(facts: DataFrame) -> DataFrame:
    """Fact rows whose count lies outside those of the location's rows before and after, though these don't fall.

    Such a count is likely wrong, such as an unreadable one stored as 0. The way
    down and up again (or up and down) adds ``false_new_cases`` new cases.
    """
    w = location_window("full_date")
    before, now, after = F.col("previous_confirmed"), F.col("confirmed"), F.col("next_confirmed")
    beside = facts.select("full_date", *LOCATION_KEY, F.lag("confirmed").over(w).alias("previous_confirmed"), "confirmed", F.lead("confirmed").over(w).alias("next_confirmed"))
    wrong = beside.where((after >= before) & ((now < before) | (now > after)))
    return wrong.withColumn("false_new_cases", F.when(now < before, before - now).otherwise(now - after))


def reporting_gaps(clean: DataFrame) -> DataFrame:
    """Consecutive report dates of a location more than one day apart."""
    w = location_window()
    prev = clean.select(*LOCATION_KEY, "report_date").withColumn("gap_start", F.lag("report_date").over(w))
    gap = F.datediff(F.col("report_date"), F.col("gap_start"))
    return prev.where(gap > 1).select(
        *LOCATION_KEY,
        "gap_start",
        F.col("report_date").alias("gap_end"),
        (gap - 1).cast("int").alias("missing_days"),
    )


def active_locations_per_day(clean: DataFrame) -> DataFrame:
    """Per date: distinct locations and distinct countries with a clean row.

    Clean rows are unique per date and location, so the location count is a row
    count; the country count is a distinct aggregate.
    """
    return clean.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("locations"), F.countDistinct("country_region").alias("countries")
    )


def approx_locations_per_day(clean: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per date: a HyperLogLog++ estimate of the distinct locations reporting, exact below 100.

    The sketch hashes the location id (NULL-safe), so any number of rows per
    location and date is fine; memory per group is fixed by ``rsd``.
    """
    loc = stable_id(F.col("country_region"), F.col("province_state"))
    rough = clean.groupBy("report_date").agg(F.approx_count_distinct(loc, rsd).alias("rough"))
    # Dates near or below 100 are counted exactly: so few ids cost little.
    few = rough.where(F.col("rough") < 110).select("report_date")
    exact = clean.join(few, F.equal_null(clean["report_date"], few["report_date"]), "left_semi").groupBy("report_date").agg(F.count_distinct(loc).alias("exact"))
    both = rough.join(exact.withColumnRenamed("report_date", "_date"), F.equal_null("report_date", "_date"), "left")
    return both.select("report_date", F.coalesce("exact", "rough").cast("double").alias("locations_estimate"))


def country_daily_new_cases(facts: DataFrame) -> DataFrame:
    """Per date and country: summed new cases and deaths, and the number of reporting locations."""
    return facts.groupBy("full_date", "country_region").agg(
        F.sum("new_confirmed").cast("bigint").alias("new_cases"),
        F.sum("new_deaths").cast("bigint").alias("new_deaths"),
        F.count(F.lit(1)).alias("locations"),
    )


def weekly_new_cases(facts: DataFrame) -> DataFrame:
    """Worldwide new cases per ISO week, with the number of distinct fact dates in it."""
    d = F.col("full_date")
    weekly = facts.groupBy(iso_week_monday(d).alias("week_start")).agg(
        F.sum("new_confirmed").cast("bigint").alias("new_cases"), F.countDistinct("full_date").alias("days")
    )
    ws = F.col("week_start")
    return weekly.select(
        "week_start",
        iso_year(ws).cast("int").alias("iso_year"),
        iso_week(ws).cast("int").alias("iso_week"),
        "new_cases",
        "days",
    )


def top_countries_monthly(facts: DataFrame, top: int = 5) -> DataFrame:
    """Per calendar month, the ``top`` countries by new cases; ties go to the smaller name."""
    monthly = facts.groupBy(F.trunc("full_date", "month").alias("month_start"), "country_region").agg(
        F.sum("new_confirmed").cast("bigint").alias("new_cases")
    )
    w = Window.partitionBy("month_start").orderBy(F.col("new_cases").desc(), F.col("country_region").asc())
    ranked = monthly.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("month_start", "rank", "country_region", "new_cases")


def peak_new_cases_by_location(facts: DataFrame) -> DataFrame:
    """Per location: the date of its largest moving average (earliest among equals)."""
    order = F.struct(F.col("moving_avg_7d"), (-F.unix_date(F.col("full_date"))).alias("_neg_day"))
    best = F.max_by(F.struct("full_date", "moving_avg_7d", "new_confirmed"), order)
    agg = facts.groupBy(*LOCATION_KEY).agg(best.alias("_p"))
    return agg.select(
        *LOCATION_KEY,
        F.col("_p.full_date").alias("peak_date"),
        F.col("_p.moving_avg_7d").alias("peak_moving_avg"),
        F.col("_p.new_confirmed").alias("new_confirmed"),
    )


def daily_deltas(clean: DataFrame) -> DataFrame:
    """Raw and clipped day-over-previous-row changes per location."""
    return with_deltas(clean).select(
        *CLEAN_KEY, "raw_new_confirmed", "raw_new_deaths", "new_confirmed", "new_deaths"
    )


def approx_new_case_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per date: exact row count and approximate median and 90th percentile of new cases.

    ``percentile_approx`` keeps a bounded summary per group; its rank error is at
    most ``rows / accuracy``.
    """
    q = F.percentile_approx("new_confirmed", [0.5, 0.9], accuracy)
    agg = facts.groupBy("full_date").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select(
        "full_date",
        "rows",
        F.col("_q")[0].cast("bigint").alias("median_new"),
        F.col("_q")[1].cast("bigint").alias("p90_new"),
    )


def latest_fact_date(facts: DataFrame) -> dt.date | None:
    """The latest fact date (one scalar)."""
    return facts.agg(F.max("full_date")).first()[0]


def growth_rate_fit(
    facts: DataFrame,
    as_of: dt.date,
    days: int = 28,
    min_rows: int = 14,
    origin: dt.date = dt.date(2020, 1, 22),
) -> DataFrame:
    """Least-squares slope and intercept of ln(1 + moving average) against days since ``origin``.

    Uses each location's fact rows dated after ``as_of - days``; locations with
    fewer than ``min_rows`` such rows are left out. Population covariance and
    variance are combined map-side, so each location is a handful of numbers.
    """
    x = F.datediff(F.col("full_date"), F.lit(origin)).cast("double")
    y = F.log1p(F.col("moving_avg_7d").cast("double"))
    recent = facts.where(F.col("full_date") > F.date_sub(F.lit(as_of), days)).select(
        *LOCATION_KEY, x.alias("x"), y.alias("y")
    )
    agg = recent.groupBy(*LOCATION_KEY).agg(
        F.count(F.lit(1)).alias("rows_used"),
        F.covar_pop("x", "y").alias("_cxy"),
        F.var_pop("x").alias("_vx"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
    )
    slope = F.col("_cxy") / F.col("_vx")
    return agg.where(F.col("rows_used") >= min_rows).select(
        *LOCATION_KEY,
        "rows_used",
        slope.alias("slope"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
    )


def new_case_forecast(
    facts: DataFrame,
    as_of: dt.date,
    horizon: int = 7,
    days: int = 28,
    min_rows: int = 14,
    origin: dt.date = dt.date(2020, 1, 22),
) -> DataFrame:
    """Forecast each location's daily new cases for the ``horizon`` days after ``as_of``.

    Extends the log-linear trend of ``growth_rate_fit``: the forecast for day t
    is exp(a + b * x_t) - 1, floored at 0, where x_t counts days since ``origin``.
    Locations without enough recent rows get no forecast.
    """
    fit = growth_rate_fit(facts, as_of, days, min_rows, origin)
    steps = fit.withColumn("horizon_days", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    day = F.date_add(F.lit(as_of), F.col("horizon_days"))
    x = F.datediff(day, F.lit(origin)).cast("double")
    value = F.greatest(F.expm1(F.col("intercept") + F.col("slope") * x), F.lit(0.0))
    return steps.select(
        *LOCATION_KEY,
        day.alias("forecast_date"),
        F.col("horizon_days").cast("int").alias("horizon_days"),
        value.alias("forecast_new_cases"),
        "slope",
        "rows_used",
    )


def file_quality_report(annotated: DataFrame, clean: DataFrame) -> DataFrame:
    """Per landed file: rows landed, excluded, without country, dated from the name, stale, kept."""
    per_file = annotated.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count_if(F.col("is_excluded")).alias("rows_excluded"),
        F.count_if(~F.col("is_excluded") & F.col("country_region").isNull()).alias("rows_no_country"),
        F.count_if(F.col("from_file")).alias("rows_file_date"),
        F.count_if(F.col("report_date") < F.col("file_date")).alias("rows_stale"),
    )
    kept = clean.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_kept"))
    return per_file.join(kept, "source_file", "left").select(
        "source_file",
        "rows_landed",
        "rows_excluded",
        "rows_no_country",
        "rows_file_date",
        "rows_stale",
        F.coalesce(F.col("rows_kept"), F.lit(0).cast("bigint")).alias("rows_kept"),
    )


def stale_report_rows(prepared: DataFrame) -> DataFrame:
    """Prepared rows per lag: the file's date minus the row's report date, in days."""
    lag = F.datediff(F.col("file_date"), F.col("report_date")).cast("int")
    return prepared.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("rows"))


def alias_usage(raw: DataFrame, aliases: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Per known alias: how many landed rows spell the country that way, and their first and last file dates.

    The landed rows meet a broadcast of the alias table, so only alias rows
    reach the aggregate.
    """
    from snapmart.functions.dates import file_date

    lookup = aliases.select("alias", "canonical")
    country = strip_whitespace(F.coalesce(raw["country_region"], raw["country_region_v1"]))
    rows = raw.select(country.alias("alias"), file_date(F.col("_source_file"), spec.file_suffix).alias("file_date"))
    hits = rows.join(lookup.select("alias"), "alias", "left_semi").groupBy("alias").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("file_date").alias("first_file_date"),
        F.max("file_date").alias("last_file_date"),
    )
    return lookup.join(hits, "alias", "left").select(
        "alias",
        "canonical",
        F.coalesce(F.col("rows"), F.lit(0).cast("bigint")).alias("rows"),
        "first_file_date",
        "last_file_date",
    )


def county_collapse_loss(prepared: DataFrame) -> DataFrame:
    """Keys whose surviving file holds several rows (counties) that the last-wins rule collapses.

    Per key and file: the number of distinct line positions, their confirmed
    total and the last line's confirmed; then per key the surviving file's
    figures (latest file date). Copies of a line from repeated landings count
    once, with the latest landing's value. Three aggregates, no join.
    """
    lines = prepared.groupBy(*CLEAN_KEY, "source_file", "file_date", "row_ord").agg(
        F.max_by("confirmed", "ingested_at").alias("confirmed")
    )
    per_file = lines.groupBy(*CLEAN_KEY, "source_file", "file_date").agg(
        F.count(F.lit(1)).alias("county_rows"),
        F.sum("confirmed").cast("bigint").alias("summed_confirmed"),
        F.max_by("confirmed", "row_ord").alias("kept_confirmed"),
    )
    survivor = per_file.groupBy(*CLEAN_KEY).agg(
        F.max_by(F.struct("county_rows", "kept_confirmed", "summed_confirmed"), F.col("file_date")).alias("_s")
    )
    return survivor.where(F.col("_s.county_rows") >= 2).select(
        *CLEAN_KEY,
        F.col("_s.county_rows").alias("county_rows"),
        F.col("_s.kept_confirmed").alias("kept_confirmed"),
        F.col("_s.summed_confirmed").alias("summed_confirmed"),
    )


def country_weekly_growth(facts: DataFrame) -> DataFrame:
    """Per ISO week and country: new cases, their change from the week before, and the rank by growth.

    The week before is the calendar week; a country without rows in it has no
    change. Ranks go from the largest growth, ties by name, and only count rows
    with a growth.
    """
    weekly = facts.groupBy(iso_week_monday(F.col("full_date")).alias("week_start"), "country_region").agg(
        F.sum("new_confirmed").cast("bigint").alias("new_cases"), F.countDistinct("full_date").alias("days")
    )
    in_country = Window.partitionBy("country_region").orderBy("week_start")
    follows = F.lag("week_start").over(in_country) == F.date_sub("week_start", 7)
    change = F.col("new_cases") - F.col("previous_new_cases")
    growth = change / F.nullif(F.col("previous_new_cases"), F.lit(0)).cast("double")
    place = F.row_number().over(Window.partitionBy("week_start").orderBy(F.desc_nulls_last("growth"), "country_region"))
    return (
        weekly.withColumn("previous_new_cases", F.when(follows, F.lag("new_cases").over(in_country)))
        .withColumn("change", change)
        .withColumn("growth", growth)
        .withColumn("rank", F.when(F.col("growth").isNotNull(), place))
    )


def location_doubling_time(facts: DataFrame) -> DataFrame:
    """Per fact row: the days since the location last had at most half of its confirmed count.

    Counts of 0 don't start a doubling. A location has one row per date, so its
    whole series is a small group.
    """

    def days(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("full_date", ignore_index=True)
        counts, dates = series["confirmed"].to_numpy(), pd.to_datetime(series["full_date"]).to_numpy("datetime64[D]")
        half = np.tril((counts > 0) & (counts <= counts[:, None] // 2), -1)
        last = len(counts) - 1 - half[:, ::-1].argmax(1)
        found = pd.array((dates - dates[last]).astype(int), "Int32")
        found[~half.any(1)] = pd.NA
        return series.assign(doubling_days=found)

    columns = facts.select("full_date", "country_region", "province_state", "confirmed")
    return columns.groupBy("country_region", "province_state").applyInPandas(
        days, "full_date date, country_region string, province_state string, confirmed bigint, doubling_days int"
    )


def weekly_incidence(prepared: DataFrame, days: int = 7) -> DataFrame:
    """New cases per 100,000 people over ``days`` days, for every place down to counties.

    ``prepared`` are cleaned landed rows with their ``admin2`` (county) and
    ``incident_rate``, the cumulative cases per 100,000 people, as text. The last row
    of a place and date counts. A row whose rate is no number, or whose place has no
    number exactly ``days`` days earlier, gives none; a falling rate is a correction
    and gives 0.
    """
    place = ("country_region", "province_state", "admin2")
    last = F.max_by("incident_rate", F.struct("file_date", "row_ord", "ingested_at"))
    rates = prepared.groupBy("report_date", *place).agg(number_text(last).try_cast("double").alias("rate")).where("rate IS NOT NULL")
    # A frame of dates, not of rows: it holds the row of exactly that many days before, if any.
    by_day = Window.partitionBy(*place).orderBy(F.unix_date("report_date")).rangeBetween(-days, -days)
    grown = F.greatest(F.col("rate") - F.first("rate").over(by_day), F.lit(0.0))
    risen = rates.withColumn("before", F.first("rate").over(by_day)).withColumn("incidence_7d", grown)
    return risen.where("before IS NOT NULL").select("report_date", *place, "incidence_7d")
