"""Per-location time series over clean rows: deltas, moving average, history.

A location is (country_region, province_state); window partitioning treats a
NULL province as one key, so country-level rows form their own series. The
clean table holds at most one row per location and date, so no series is
larger than the number of days in the feed, however skewed the countries are.
``lag`` and the framed average share one window specification, which Spark
evaluates with a single exchange and a single sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from snapmart.spec import DEFAULT_SPEC, LOCATION_KEY, FeedSpec



def location_window(date_col: str = "report_date") -> WindowSpec:
    return Window.partitionBy(*LOCATION_KEY).orderBy(date_col)


def with_deltas(df: DataFrame, date_col: str = "report_date") -> DataFrame:
    """Add the change in confirmed and deaths from the location's previous row by date.

    ``raw_new_*`` is NULL on a location's first row and negative after a
    downward correction; ``new_*`` clips both to 0. Gaps between dates are not
    filled, so the previous row may be days earlier.
    """
    w = location_window(date_col)
    zero = F.lit(0).cast("bigint")
    raw_conf = F.col("confirmed") - F.lag("confirmed").over(w)
    raw_deaths = F.col("deaths") - F.lag("deaths").over(w)
    return (
        df.withColumn("raw_new_confirmed", raw_conf)
        .withColumn("raw_new_deaths", raw_deaths)
        .withColumn("new_confirmed", F.greatest(F.coalesce(F.col("raw_new_confirmed"), zero), zero))
        .withColumn("new_deaths", F.greatest(F.coalesce(F.col("raw_new_deaths"), zero), zero))
    )


def trailing_mean(value: Column, w: WindowSpec, rows: int) -> Column:
    """Mean of ``value`` over the row and up to ``rows - 1`` rows before it, as decimal(12,2).

    The sum is exact (bigint) and the division is decimal, so the result rounds
    half away from zero. Short frames at the start divide by their own size;
    a mean too large for the type is NULL.
    """
    frame = w.rowsBetween(-(rows - 1), Window.currentRow)
    total = F.sum(value).over(frame).cast("decimal(20,0)")
    n = F.count(value).over(frame).cast("decimal(20,0)")
    return (total / n).try_cast("decimal(12,2)")


def with_moving_avg(df: DataFrame, date_col: str = "report_date", spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Add ``moving_avg_7d``: the trailing mean of ``new_confirmed`` over ``spec.window_rows`` rows."""
    return df.withColumn(
        "moving_avg_7d", trailing_mean(F.col("new_confirmed"), location_window(date_col), spec.window_rows)
    )


def history_lookback(
    clean: DataFrame,
    since: dt.date | Column,
    spec: FeedSpec = DEFAULT_SPEC,
    lookback_days: int | None = None,
) -> DataFrame:
    """The clean rows an incremental fact load for dates >= ``since`` needs.

    Every row dated ``since`` or later, plus each location's ``spec.history_rows``
    latest rows before it: enough for the lag and the whole moving-average frame
    of the first new row. With ``lookback_days`` the history is instead cut at a
    calendar distance, which prunes more partitions but is exact only when no
    location has a gap that long.
    """
    since_col = since if isinstance(since, Column) else F.lit(since).cast("date")
    new = clean.where(F.col("report_date") >= since_col)
    older = clean.where(F.col("report_date") < since_col)
    if lookback_days is not None:
        return new.unionByName(older.where(F.col("report_date") >= F.date_sub(since_col, lookback_days)))
    latest_first = Window.partitionBy(*LOCATION_KEY).orderBy(F.col("report_date").desc())
    recent = older.withColumn("_rank", F.row_number().over(latest_first)).where(
        F.col("_rank") <= spec.history_rows
    ).drop("_rank")
    return new.unionByName(recent)
