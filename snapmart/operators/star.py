"""The star schema: date and location dimensions and the periodic-snapshot fact.

Ids come from the natural keys (``snapmart.functions.keys``), so building a fact
row needs no lookup of dimension ids: loading is a projection, and the joins
happen only when facts are read back with natural keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.functions.dates import date_key, iso_week, padded_day_name, padded_month_name
from snapmart.functions.keys import stable_id
from snapmart.operators.series import with_deltas, with_moving_avg
from snapmart.spec import COUNT_COLUMNS, DEFAULT_SPEC, LOCATION_KEY, FeedSpec

FACT_COLUMNS: tuple[str, ...] = (
    "full_date",
    "country_region",
    "province_state",
    "confirmed",
    "deaths",
    "recovered",
    "active",
    "new_confirmed",
    "new_deaths",
    "moving_avg_7d",
)

STAR_FACT_COLUMNS: tuple[str, ...] = (
    "cases_id",
    "date_id",
    "location_id",
    "confirmed",
    "deaths",
    "recovered",
    "active",
    "new_confirmed",
    "new_deaths",
    "moving_avg_7d",
)

DIM_DATE_COLUMNS: tuple[str, ...] = (
    "full_date",
    "year",
    "month",
    "day",
    "quarter",
    "month_name",
    "week_number",
    "day_of_week",
    "date_id",
)

DIM_LOCATION_COLUMNS: tuple[str, ...] = ("country_region", "province_state", "lat", "long_", "location_id")


def location_id(country: str = "country_region", province: str = "province_state"):
    return stable_id(F.col(country), F.col(province))


def fact_id(date_id_col: str = "date_id", location_id_col: str = "location_id"):
    return stable_id(F.col(date_id_col), F.col(location_id_col))


def calendar(dates: DataFrame, date_col: str = "report_date") -> DataFrame:
    """Date-dimension rows for the distinct dates in ``dates[date_col]``.

    Observed dates only, not a dense calendar. Names are English and padded to 9
    characters; the week is the ISO week, shown beside the calendar year.
    """
    d = F.col("full_date")
    return (
        dates.select(F.col(date_col).alias("full_date"))
        .where(d.isNotNull())
        .distinct()
        .select(
            d,
            F.year(d).cast("smallint").alias("year"),
            F.month(d).cast("smallint").alias("month"),
            F.dayofmonth(d).cast("smallint").alias("day"),
            F.quarter(d).cast("smallint").alias("quarter"),
            padded_month_name(d).alias("month_name"),
            iso_week(d).cast("smallint").alias("week_number"),
            padded_day_name(d).alias("day_of_week"),
            date_key(d).alias("date_id"),
        )
    )


def dim_date(clean: DataFrame) -> DataFrame:
    """One row per distinct report date of the clean rows."""
    return calendar(clean, "report_date")


def dim_location(clean: DataFrame) -> DataFrame:
    """One row per location with the plain mean of its non-NULL coordinates.

    The means are exact decimals rounded half away from zero to 6 places; a
    location with no coordinates gets NULL. Grouping treats NULL provinces as one
    key, so a country-level location has exactly one row.
    """
    return (
        clean.groupBy(*LOCATION_KEY)
        .agg(F.avg("lat").alias("lat"), F.avg("long_").alias("long_"))
        .select(
            *LOCATION_KEY,
            F.col("lat").cast("decimal(9,6)").alias("lat"),
            F.col("long_").cast("decimal(9,6)").alias("long_"),
            location_id().alias("location_id"),
        )
    )


def fact_columns_from_series() -> list:
    """The fact columns of a series frame keyed by ``report_date``."""
    return [
        F.col("report_date").alias("full_date"),
        *LOCATION_KEY,
        *COUNT_COLUMNS,
        "new_confirmed",
        "new_deaths",
        "moving_avg_7d",
    ]


def fact_rows(clean: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Fact rows with natural keys: one per clean row.

    ``new_confirmed``/``new_deaths`` are the clipped changes from the location's
    previous row (0 on its first row), ``moving_avg_7d`` their trailing mean.
    """
    series = with_moving_avg(with_deltas(clean), spec=spec)
    return series.select(*fact_columns_from_series())


def to_star_fact(facts: DataFrame) -> DataFrame:
    """Replace the natural keys of fact rows by date, location and fact ids."""
    with_ids = facts.withColumn("date_id", date_key(F.col("full_date"))).withColumn("location_id", location_id())
    return with_ids.withColumn("cases_id", fact_id()).select(*STAR_FACT_COLUMNS)


def join_dates(df: DataFrame, dates: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Inner join on ``date_id`` to the date dimension (one row per observed day)."""
    return df.join(dates, "date_id", "inner")


def join_locations(df: DataFrame, locations: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Inner join on ``location_id`` to the location dimension."""
    return df.join(locations, "location_id", "inner")


def natural_key_fact(
    fact: DataFrame, dates: DataFrame, locations: DataFrame, spec: FeedSpec = DEFAULT_SPEC
) -> DataFrame:
    """Stored fact rows expressed with natural keys, through both dimensions."""
    d = dates.select("date_id", "full_date")
    loc = locations.select("location_id", *LOCATION_KEY)
    joined = join_locations(join_dates(fact, d, spec), loc, spec)
    return joined.select(*FACT_COLUMNS)


def attach_location(
    rows: DataFrame, locations: DataFrame, spec: FeedSpec = DEFAULT_SPEC
) -> DataFrame:
    """Join rows to their location record on country and null-safe province."""
    loc = locations.select(
            F.col("country_region").alias("_dim_country"),
            F.col("province_state").alias("_dim_province"),
            F.col("lat").alias("dim_lat"),
            F.col("long_").alias("dim_long"),
            "location_id",
        )
    cond = (rows["country_region"] == loc["_dim_country"]) & rows["province_state"].eqNullSafe(loc["_dim_province"])
    return rows.join(loc, cond, "inner").drop("_dim_country", "_dim_province")
