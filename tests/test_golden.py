"""A four-file example, one file per header generation, worked out by hand.

The rows are made up for this test. The example lands the files, cleans them,
builds the star schema and checks every layer, then replays the same files a
day at a time and checks that the incremental result is the same.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from snapmart.plans import pipeline
from snapmart.plans.warehouse import Warehouse
from snapmart.session import new_work_dir

FILES = {
    "01-22-2020.csv": [
        "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered",
        "Hubei,Mainland China,1/22/2020 17:00,10,1,",
        ',"Korea, South",1/22/2020 17:00,1,,',
        ",Others,1/22/2020 17:00,7,0,0",
    ],
    "03-01-2020.csv": [
        "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered,Latitude,Longitude",
        "Hubei,Mainland China,2020-03-01T10:13:19,25.0,3,4,30.0,112.0",
        ", Republic of Korea,,6,-1,abc,36.0,128.0",
        "Nowhere,,2020-03-01T10:13:19,9,0,0,,",
    ],
    "03-22-2020.csv": [
        "FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key",
        ',,Hubei,China,2020-03-22 09:43:06,31.0,113.0,22,4,9,9,"Hubei, China"',
        '53033,King,Washington,US,2020-03-22 23:45:00,47.5,-121.8,100,7,0,93,"King, Washington, US"',
        '53061,Snohomish,Washington,US,2020-03-22 23:45:00,48.0,-121.7,40,2,0,38,"Snohomish, Washington, US"',
    ],
    "03-23-2020.csv": [
        "﻿FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,"
        "Combined_Key,Incidence_Rate,Case-Fatality_Ratio",
        ',,Hubei,China,2020-03-23 09:00:00,32.0,114.0,30,4,12,14,"Hubei, China",0.05,13.3',
        '53061,Snohomish,Washington,US,junk,48.0,-121.7,45,2,0,43,"Snohomish, Washington, US",5.5,4.4',
    ],
}

ALIASES = [
    ("Mainland China", "China"),
    ("Korea, South", "South Korea"),
    ("Republic of Korea", "South Korea"),
    ("US", "United States"),
]
EXCLUDED = [("Others", "other")]

EXPECTED_FACT = {
    (dt.date(2020, 1, 22), "China", "Hubei"): (10, 1, 0, 0, 0, 0, "0.00"),
    (dt.date(2020, 3, 1), "China", "Hubei"): (25, 3, 4, 0, 15, 2, "7.50"),
    (dt.date(2020, 3, 22), "China", "Hubei"): (22, 4, 9, 9, 0, 1, "5.00"),
    (dt.date(2020, 3, 23), "China", "Hubei"): (30, 4, 12, 14, 8, 0, "5.75"),
    (dt.date(2020, 1, 22), "South Korea", None): (1, 0, 0, 0, 0, 0, "0.00"),
    (dt.date(2020, 3, 1), "South Korea", None): (6, 0, 0, 0, 5, 0, "2.50"),
    (dt.date(2020, 3, 22), "United States", "Washington"): (40, 2, 0, 38, 0, 0, "0.00"),
    (dt.date(2020, 3, 23), "United States", "Washington"): (45, 2, 0, 43, 5, 0, "2.50"),
}


def _landing(spark):
    files = spark.createDataFrame(
        [(name, lines[0], dt.datetime(2020, 3, 24)) for name, lines in FILES.items()],
        "file_name string, header string, delivered_at timestamp",
    )
    lines = spark.createDataFrame(
        [(name, i, line) for name, ls in FILES.items() for i, line in enumerate(ls[1:], start=1)],
        "file_name string, line_no bigint, line string",
    )
    return files, lines


def _warehouse(spark, purpose):
    aliases = spark.createDataFrame(ALIASES, "alias string, canonical string")
    excluded = spark.createDataFrame(EXCLUDED, "name string, kind string")
    return Warehouse(spark, new_work_dir(spark, purpose), lookups=(aliases, excluded))


def _fact_map(df):
    out = {}
    for r in df.collect():
        key = (r["full_date"], r["country_region"], r["province_state"])
        out[key] = (
            r["confirmed"], r["deaths"], r["recovered"], r["active"],
            r["new_confirmed"], r["new_deaths"], str(r["moving_avg_7d"]),
        )
    return out


@pytest.fixture(scope="module")
def built(spark):
    files, lines = _landing(spark)
    wh = _warehouse(spark, "golden")
    manifest = pipeline.day_manifest(spark, dt.date(2020, 1, 22), dt.date(2020, 3, 23))
    status = pipeline.land_days(wh, manifest, files, lines)
    loaded = {r["file_name"]: r["rows_loaded"] for r in status.where(F.col("status") == "loaded").collect()}
    pipeline.rebuild(wh)
    return wh, loaded


def test_landing(built):
    wh, loaded = built
    assert loaded == {"01-22-2020.csv": 3, "03-01-2020.csv": 3, "03-22-2020.csv": 3, "03-23-2020.csv": 2}
    assert wh.read("landed").count() == 11


def test_clean_layer(built):
    wh, _ = built
    clean = wh.read("clean")
    assert clean.count() == 8
    korea = clean.where((F.col("country_region") == "South Korea") & (F.col("report_date") == dt.date(2020, 3, 1))).first()
    assert (korea["confirmed"], korea["deaths"], korea["recovered"], korea["province_state"]) == (6, 0, 0, None)


def test_fact_and_views(built, spark):
    wh, _ = built
    assert _fact_map(pipeline.fact_with_natural_keys(wh)) == EXPECTED_FACT
    daily = {r[0]: r[1] for r in spark.table("global_daily_cases").collect()}
    assert daily == {dt.date(2020, 1, 22): 0, dt.date(2020, 3, 1): 20, dt.date(2020, 3, 22): 0, dt.date(2020, 3, 23): 13}
    cumulative = [tuple(r) for r in spark.table("global_cumulative_metrics").collect()]
    assert cumulative == [
        (dt.date(2020, 1, 22), 11, 1, 0),
        (dt.date(2020, 3, 1), 31, 3, 4),
        (dt.date(2020, 3, 22), 62, 6, 9),
        (dt.date(2020, 3, 23), 75, 6, 12),
    ]
    assert spark.table("moving_avg_view").count() == 8


def test_dimensions(built):
    wh, _ = built
    locs = {(r[0], r[1]): (r[2], r[3]) for r in wh.read("dim_location").select(
        "country_region", "province_state", "lat", "long_").collect()}
    assert locs == {
        ("China", "Hubei"): (Decimal("31.000000"), Decimal("113.000000")),
        ("South Korea", None): (Decimal("36.000000"), Decimal("128.000000")),
        ("United States", "Washington"): (Decimal("48.000000"), Decimal("-121.700000")),
    }
    days = {r["full_date"]: (r["week_number"], r["day_of_week"]) for r in wh.read("dim_date").collect()}
    assert days[dt.date(2020, 1, 22)] == (4, "Wednesday")
    assert days[dt.date(2020, 3, 22)] == (12, "Sunday   ")
    assert days[dt.date(2020, 3, 23)] == (13, "Monday   ")


def test_rerun_changes_nothing(built):
    wh, _ = built
    before = sorted(map(tuple, wh.read("fact").collect()))
    assert pipeline.bronze_to_silver(wh).files == 0
    assert pipeline.silver_to_gold(wh) == 0
    assert sorted(map(tuple, wh.read("fact").collect())) == before


def test_daily_runs_converge(spark):
    files, lines = _landing(spark)
    wh = _warehouse(spark, "golden-daily")
    pipeline.catch_up(wh, dt.date(2020, 1, 22), dt.date(2020, 3, 23), files, lines)
    assert _fact_map(pipeline.fact_with_natural_keys(wh)) == EXPECTED_FACT
    locs = {(r[0], r[1]): r[2] for r in wh.read("dim_location").select("country_region", "province_state", "lat").collect()}
    # Coordinates freeze at a location's first batch, which had none for these two.
    assert locs[("China", "Hubei")] is None and locs[("South Korea", None)] is None
    assert wh.read("dim_location").count() == 3


def test_late_day_corrects_later_facts(spark):
    files, lines = _landing(spark)
    wh = _warehouse(spark, "golden-late")
    for day in (dt.date(2020, 1, 22), dt.date(2020, 3, 22), dt.date(2020, 3, 23), dt.date(2020, 3, 1)):
        pipeline.daily_run(wh, day, files, lines)
    assert _fact_map(pipeline.fact_with_natural_keys(wh)) == EXPECTED_FACT
