"""Delivered files: header mapping, line parsing and file status on files built here.

All file contents are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

from snapmart.plans.inputs import FeedInputs
from snapmart.sources import landing

V4 = "FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key,Incident_Rate,Case_Fatality_Ratio"
V1 = "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered"

FILES = [
    ("01-01-2023.csv", V4),
    ("01-02-2023.csv", "﻿" + V1),
    ("01-03-2023.csv", V4 + "\r"),
    ("01-04-2023.csv", V4 + ",People_Tested"),
    ("01-05-2023.csv", V4),
    ("01-06-2023.csv", V1),
    ("01-07-2023.csv", ""),
    ("notes.txt", "free text"),
    ("13-45-2023.csv", V1),
]

LINES = [
    ("01-01-2023.csv", 1, ',,"Alpha, North",Betaland,2023-01-01 04:00:00,1.5,2.5,10,1,None,9,"k ""q""",NA,#DIV/0!'),
    ("01-01-2023.csv", 3, ",,Gamma,Betaland,2023-01-01 04:00:00,1.5,2.5,11,1,0,9,k"),
    ("01-02-2023.csv", 1, " Alpha ,Deltaland,1/2/23 10:00,5,n/a,"),
    ("01-03-2023.csv", 2, ",,Gamma,Betaland,2023-01-03 04:00:00,1.5,2.5,12,1,0,9,k,1.0,2.0\r"),
    ("01-04-2023.csv", 1, ",,Gamma,Betaland,2023-01-04 04:00:00,1.5,2.5,12,1,0,9,k,1.0,2.0,77"),
    ("01-05-2023.csv", 1, ",,Gamma,Betaland,2023-01-05 04:00:00,1.5,2.5,12,1,0,9,k,1.0,2.0,extra"),
    ("01-05-2023.csv", 2, ",,Gamma,Betaland,2023-01-05 04:00:00,1.5,2.5,12,1,0,9,k,1.0,2.0"),
    ("notes.txt", 1, "hello"),
]


def _tables(spark):
    files = spark.createDataFrame(
        [(n, h, dt.datetime(2023, 1, 8)) for n, h in FILES], "file_name string, header string, delivered_at timestamp"
    )
    lines = spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")
    return files, lines


def test_file_status(spark):
    files, lines = _tables(spark)
    got = {r[0]: (r[1], r[2]) for r in landing.file_status(files, lines).collect()}
    assert got == {
        "01-01-2023.csv": (2, "ok"),
        "01-02-2023.csv": (1, "ok"),
        "01-03-2023.csv": (1, "ok"),
        "01-04-2023.csv": (1, "unknown_header"),
        "01-05-2023.csv": (2, "malformed"),
        "01-06-2023.csv": (0, "no_rows"),
        "01-07-2023.csv": (0, "no_rows"),
        "notes.txt": (1, "not_a_report"),
        "13-45-2023.csv": (0, "not_a_report"),
    }


def test_header_generation(spark):
    files, _ = _tables(spark)
    got = {r[0]: (r[1], r[2]) for r in landing.header_generation(files).collect()}
    assert got["01-01-2023.csv"] == (4, False)
    assert got["01-02-2023.csv"] == (1, True)
    assert got["01-03-2023.csv"] == (4, False)
    assert got["01-07-2023.csv"] == (None, False)
    assert got["notes.txt"] == (None, False)


def test_header_rename_flags_unknown(spark):
    files, _ = _tables(spark)
    rows = landing.header_rename(files).collect()
    unknown = [(r.file_name, r.position, r.source_header) for r in rows if r.landed_column is None]
    assert unknown == [("01-04-2023.csv", 15, "People_Tested")]
    bom = [r for r in rows if r.file_name == "01-02-2023.csv" and r.position == 1][0]
    assert (bom.source_header, bom.landed_column) == ("Province/State", "province_state_v1")


def test_parse_lines(spark):
    files, lines = _tables(spark)
    rows = {(r["_source_file"], r["_row_ord"]): r for r in landing.parse_lines(lines, files).collect()}
    first = rows[("01-01-2023.csv", 1)]
    assert first["province_state"] == "Alpha, North"
    assert first["recovered"] is None  # 'None' is a missing-value token
    assert first["combined_key"] == 'k "q"'
    assert first["incident_rate"] is None
    assert first["case_fatality_ratio"] == "#DIV/0!"
    short = rows[("01-01-2023.csv", 3)]
    assert short["incident_rate"] is None and short["case_fatality_ratio"] is None
    old = rows[("01-02-2023.csv", 1)]
    assert (old["province_state_v1"], old["country_region_v1"], old["deaths"], old["recovered"]) == (" Alpha ", "Deltaland", None, None)
    assert old["province_state"] is None
    cr = rows[("01-03-2023.csv", 2)]
    assert cr["case_fatality_ratio"] == "2.0"
    unknown = rows[("01-04-2023.csv", 1)]
    assert unknown["case_fatality_ratio"] == "2.0"


def test_csv_folder_gives_files_and_lines_in_order(spark, small, tmp_path):
    fi = FeedInputs(spark, small)
    written: dict[str, list[str]] = {}
    for r in fi.landing_lines.orderBy("file_name", "line_no").collect():
        written.setdefault(r["file_name"], []).append(r["line"])
    headers = {r["file_name"]: r["header"] for r in fi.landing_files.collect() if r["file_name"].endswith(".csv")}
    for name, header in headers.items():
        text = "".join(f"{x}\n" for x in [header, *written.get(name, [])]) if header else ""
        (tmp_path / name).write_bytes(text.encode())
    settings = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        files, lines = landing.read_csv_folder(spark, str(tmp_path))
        got: dict[str, list[str]] = {}
        rows = sorted((r["file_name"], r["line_no"], r["line"]) for r in lines.collect())
        status = {tuple(r) for r in landing.file_status(files, lines).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [r[1] for r in rows] == [i for name in sorted(written) if name in headers for i in range(1, len(written[name]) + 1)]
    for name, _, line in rows:
        got.setdefault(name, []).append(line)
    assert got == {name: x for name, x in written.items() if name in headers}
    assert status == {tuple(r) for r in landing.file_status(fi.landing_files, fi.landing_lines).collect() if r["file_name"] in headers}
