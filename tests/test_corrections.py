"""Corrections of loaded history, over small feeds made up for the tests."""

from __future__ import annotations

import datetime as dt

from snapmart.operators import cleanse, star
from snapmart.plans import pipeline
from snapmart.plans.warehouse import Warehouse
from snapmart.session import cut_lineage, new_work_dir
from snapmart.sources.feed import RAW_REPORTS_SCHEMA
from snapmart.testing.compare import diff

HEADER = "Province_State,Country_Region,Last_Update,Confirmed,Deaths,Recovered"
FILES, LINES = "file_name string, header string, delivered_at timestamp", "file_name string, line_no long, line string"


def stored(df):
    """A small table in one file, so that jobs don't make its rows in Python each time."""
    return cut_lineage(df.coalesce(1))


def name(day: dt.date) -> str:
    return day.strftime("%m-%d-%Y.csv")


def landed(spark, rows):
    """Landed rows from (day of the file, position, country, province, day of the update, confirmed)."""
    stamp = dt.datetime(2022, 1, 1)
    values = [
        {"_source_file": name(day), "_ingested_at": stamp, "_row_ord": at, "country_region": country, "province_state": province,
         "last_update": f"{updated} 01:00:00" if updated else None, "confirmed": str(confirmed), "deaths": "0", "recovered": "0", "active": "0"}
        for day, at, country, province, updated, confirmed in rows
    ]
    return stored(spark.createDataFrame([tuple(v.get(c) for c in RAW_REPORTS_SCHEMA.names) for v in values], RAW_REPORTS_SCHEMA))


def delivered(spark, days):
    """Delivered files and lines from {day: [(country, province, day of the update, confirmed)]}."""
    files = [(name(day), HEADER, dt.datetime(2022, 2, 1)) for day in days]
    lines = [(name(day), i, f"{p or ''},{c},{u or ''},{n},0,0") for day, rows in days.items() for i, (c, p, u, n) in enumerate(rows, 1)]
    return stored(spark.createDataFrame(files, FILES)), stored(spark.createDataFrame(lines, LINES))


def warehouse(spark, raw, aliases=(), excluded=("Ship",)):
    root = new_work_dir(spark, "corrections")
    raw.coalesce(1).write.parquet(f"{root}/base.parquet")
    lookups = (
        stored(spark.createDataFrame(list(aliases), "alias string, canonical string")),
        stored(spark.createDataFrame([(x, "vessel") for x in excluded], "name string, kind string")),
    )
    return pipeline.rebuild(Warehouse(spark, f"{root}/wh", landed_base=f"{root}/base.parquet", lookups=lookups))


def rows(df):
    return [tuple(r) for r in df.collect()]


def assert_equals_rebuild(wh, raw):
    expected = star.fact_rows(cleanse.clean_rows(raw, *wh.lookups))
    assert diff(rows(pipeline.fact_with_natural_keys(wh)), rows(expected)) == ""
    assert diff(rows(cleanse.clean_view(wh.read("clean"))), rows(cleanse.clean_view(cleanse.clean_rows(raw, *wh.lookups)))) == ""


def written_files(wh, table="fact"):
    return {f.rsplit("period=", 1)[1].split("/")[0]: f for f in wh.read(table).inputFiles()}


DAYS = [dt.date(2021, 1, 5) + dt.timedelta(days=10 * i) for i in range(30)]


def test_a_late_row_leaves_distant_periods_alone(spark):
    raw = landed(spark, [(day, i, c, None, None, 100 * n + i) for n, day in enumerate(DAYS) for i, c in enumerate(["Aland", "Bland"], 1)])
    wh = warehouse(spark, raw)
    before = written_files(wh)
    late = dt.date(2021, 3, 1)
    files, lines = delivered(spark, {late: [("Aland", None, None, 555)]})
    pipeline.daily_run(wh, late, files, lines)
    assert_equals_rebuild(wh, wh.landed())
    # The row counts in the location's next seven rows, up to 2021-05-05.
    rewritten = {period for period, file in written_files(wh).items() if before.get(period) != file}
    assert rewritten == {"2021-03-01", "2021-04-01", "2021-05-01"}
    # The names of landed files come from the catalogue, not from the landed rows.
    plan = pipeline.pending_files(wh)._jdf.queryExecution().executedPlan().toString()
    assert "base.parquet" not in plan and "/landed" not in plan
    assert dict(rows(wh.landed_files())) == {name(day): 2 for day in DAYS} | {name(late): 1}


def test_long_gaps_still_give_whole_windows(spark):
    days = [dt.date(2020, 2, 1) + dt.timedelta(days=100 * i) for i in range(11)]
    wh = warehouse(spark, landed(spark, [(day, 1, "Aland", None, None, 10 * n * n) for n, day in enumerate(days)]))
    files, lines = delivered(spark, {dt.date(2021, 6, 2): [("Aland", None, None, 7)]})
    pipeline.daily_run(wh, dt.date(2021, 6, 2), files, lines)
    assert_equals_rebuild(wh, wh.landed())


ALIASES = [("A'land", "Aland"), ("Ship", "Bland"), ("Boat", "Ship"), ("Never", "Used")]


def test_catching_up_after_a_stop_between_landing_and_cleaning(spark):
    day = dt.date(2021, 5, 1)
    wh = warehouse(spark, landed(spark, [(day, 1, "Aland", None, None, 10)]))
    files, lines = delivered(spark, {day + dt.timedelta(days=i): [("Aland", None, None, 10 + i * i)] for i in (1, 2, 4)})
    two_days = pipeline.day_manifest(spark, day, day + dt.timedelta(days=2))
    pipeline.land_days(wh, two_days, files, lines)  # and here the run stops
    for _ in range(2):
        got = {r["file_date"].day: tuple(r)[1:] for r in pipeline.catch_up(wh, day, day + dt.timedelta(days=4), files, lines, at_once=True).collect()}
        assert got == {1: ("already_loaded", 0, 1, 0), 2: ("loaded", 1, 1, 1), 3: ("loaded", 1, 1, 3), 4: ("missing", 0, 0, 0), 5: ("loaded", 1, 1, 12)}
        assert_equals_rebuild(wh, wh.landed())
