"""Delivered files: headers, line parsing and per-file status.

A delivered file arrives as one ``landing_files`` row (name, first line, arrival
time) and its data lines in ``landing_lines``. Each file is parsed by its own
header: the header becomes a per-file layout (the position of every landed
column), the lines are parsed with Spark's CSV parser (``from_csv``) into a
positional array, and each landed column picks its field by position. Files of
different header generations therefore never misalign, and no per-file read
or driver loop is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.functions.dates import file_date
from snapmart.functions.text import null_if_token
from snapmart.spec import DEFAULT_SPEC, LANDED_COLUMNS, FeedSpec

BOM = "﻿"

FILE_STATUSES = ("not_a_report", "no_rows", "unknown_header", "malformed", "ok")

# A double-quoted CSV field; one with doubled quotes inside is several matches in a row.
_QUOTED_FIELD = r'"[^"]*"'


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines within each split of a file, from 0. Empty lines are left out, unless they are a file's first."""
    split, seen = None, 0
    for batch in batches:
        names, starts, lines = (batch[c].to_pylist() for c in ("file_name", "start", "line"))
        places = np.full(len(names), -1)
        for i, (here, line) in enumerate(zip(zip(names, starts, strict=True), lines, strict=True)):
            if here != split:
                split, seen = here, 0
                first = here[1] == 0
            if first or line not in ("", "\r"):
                places[i], seen = seen, seen + 1
            first = False
        kept = pa.array(places >= 0)
        yield pa.RecordBatch.from_arrays([batch["file_name"], batch["start"], pa.array(places), batch["line"]], ["file_name", "start", "place", "line"]).filter(kept)


def read_csv_folder(spark: SparkSession, folder: str, names: str = "*.csv") -> tuple[DataFrame, DataFrame]:
    """The CSV files in ``folder`` as delivered files and their data lines: (files, lines).

    ``files`` has file_name, header ('' for a file without a byte) and
    delivered_at (when the file was last changed; null for one without a byte),
    ``lines`` has file_name, line_no and line. ``line_no`` counts a file's data lines
    from 1 without gaps, however the file is split for reading: each split numbers its
    own lines, and the sizes of the splits before it are added. Lines end with a
    newline; a carriage return before it stays, and parsing removes it. Empty lines are
    left out and don't count.
    """
    text = spark.read.option("lineSep", "\n").text(folder, pathGlobFilter=names)
    split = text.select(F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line"))
    placed = split.mapInArrow(_placed, "file_name string, start long, place long, line string")
    sizes = placed.groupBy("file_name", "start").agg(F.count("*").alias("size"))  # a row for each split
    before = F.sum("size").over(Window.partitionBy("file_name").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("file_name", "start", F.coalesce(before, F.lit(0)).alias("offset"))
    numbered = placed.join(offsets, ["file_name", "start"]).select("file_name", (F.col("offset") + F.col("place")).alias("line_no"), "line")
    headers = numbered.where(F.col("line_no") == 0).select("file_name", F.col("line").alias("header"))
    listed = spark.read.format("binaryFile").option("pathGlobFilter", names).load(folder)
    times = listed.select(F.col("_metadata.file_name").alias("file_name"), F.col("modificationTime").alias("delivered_at"))
    # Scans leave out files without a byte, so the names come from the listing: one for each day.
    found = spark.createDataFrame([(unquote(path.rsplit("/", 1)[-1]),) for path in text.inputFiles()], "file_name string")
    files = found.join(times, "file_name", "left").join(headers, "file_name", "left")
    files = files.select("file_name", F.coalesce("header", F.lit("")).alias("header"), "delivered_at")
    return files, numbered.where(F.col("line_no") > 0)


def _header_map(spec: FeedSpec) -> Column:
    items = []
    for k, v in spec.header_map.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def clean_header(header: Column) -> Column:
    """The header without a leading byte-order mark or a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(header, "^" + BOM, ""), "\r$", "")


def is_daily_name(name: Column, spec: FeedSpec = DEFAULT_SPEC) -> Column:
    """True when ``name`` is ``MM-DD-YYYY.csv`` naming a real date."""
    return F.coalesce(name.rlike(spec.file_name_regex) & file_date(name, spec.file_suffix, strict=False).isNotNull(), F.lit(False))


def file_layouts(files: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Per delivered file: its header fields, their landed columns and where each landed column sits.

    Columns: file_name, header_fields (array), landed (array, NULL for an
    unknown header), header_size, has_unknown, and ``pos_<column>`` (1-based
    field position, 0 when the header lacks the column).
    """
    cleaned = clean_header(F.col("header"))
    fields = F.when(cleaned != "", F.split(cleaned, ",", -1)).otherwise(F.array().cast("array<string>"))
    hmap = _header_map(spec)
    laid = files.select(
        "file_name",
        F.col("header"),
        fields.alias("header_fields"),
    ).withColumn("landed", F.transform("header_fields", lambda f: F.try_element_at(hmap, f)))
    laid = laid.withColumn("header_size", F.size("header_fields")).withColumn(
        "has_unknown", F.exists("landed", lambda x: x.isNull())
    )
    for c in LANDED_COLUMNS:
        laid = laid.withColumn(f"pos_{c}", F.array_position("landed", F.lit(c)).cast("int"))
    return laid


def header_rename(files: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per header field of each daily file with a header: position, source header, landed column."""
    daily = files.where(is_daily_name(F.col("file_name"), spec) & (F.col("header") != ""))
    laid = file_layouts(daily, spec)
    zipped = F.arrays_zip(F.col("header_fields").alias("source_header"), F.col("landed").alias("landed_column"))
    return laid.select("file_name", F.posexplode(zipped).alias("p", "f")).select(
        "file_name",
        (F.col("p") + 1).cast("int").alias("position"),
        F.col("f.source_header").alias("source_header"),
        F.col("f.landed_column").alias("landed_column"),
    )


def header_generation(files: DataFrame) -> DataFrame:
    """Which header generation a file uses (1-4, NULL when not a report), and whether it starts with a BOM."""
    fields = F.split(clean_header(F.col("header")), ",", -1)

    def has(name: str) -> Column:
        return F.array_contains(fields, name)

    rate = has("Incident_Rate") | has("Incidence_Rate") | has("Case_Fatality_Ratio") | has("Case-Fatality_Ratio")
    gen = (
        F.when(has("Province/State") & ~has("Latitude"), 1)
        .when(has("Province/State") & has("Latitude"), 2)
        .when(has("Province_State") & ~rate, 3)
        .when(has("Province_State") & rate, 4)
    )
    return files.select(
        "file_name", gen.cast("int").alias("generation"), F.col("header").startswith(BOM).alias("byte_order_mark")
    )


def line_field_count(line: Column) -> Column:
    """Number of CSV fields in a line; commas inside double quotes do not split."""
    unquoted = F.regexp_replace(line, _QUOTED_FIELD, "")
    return F.size(F.split(unquoted, ",", -1))


def _csv_schema(width: int) -> str:
    return ", ".join(f"f{i} string" for i in range(1, width + 1))


def parse_lines(
    lines: DataFrame, files: DataFrame, spec: FeedSpec = DEFAULT_SPEC, width: int | None = None
) -> DataFrame:
    """Parse delivered lines into the landed text columns, each by its own file's header.

    A trailing carriage return is removed; fields split on commas outside
    double quotes, quoted fields lose their quotes and doubled quotes become
    one. Fields under unknown headers or beyond the header are dropped, missing
    trailing fields are NULL, and NA tokens become NULL. Output: _source_file,
    _row_ord and the 19 landed columns, one row per (file, line number).
    """
    layouts = file_layouts(files, spec).drop("header", "header_fields", "landed")
    if width is None:
        width = int(layouts.agg(F.max("header_size")).first()[0] or 0)
    width = max(width, 1)
    pos_cols = [f"pos_{c}" for c in LANDED_COLUMNS]
    layouts = layouts.select("file_name", *pos_cols)
    text = F.regexp_replace(F.col("line"), "\r$", "")
    parsed = F.from_csv(text, _csv_schema(width), {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    rows = (
        lines.dropDuplicates(["file_name", "line_no"])
        .select("file_name", "line_no", parsed.alias("_csv"))
        .join(layouts, "file_name", "inner")
    )
    fields = F.array(*[F.col(f"_csv.f{i}") for i in range(1, width + 1)])
    rows = rows.withColumn("_fields", fields)

    def pick(c: str) -> Column:
        pos = F.col(f"pos_{c}")
        return null_if_token(F.when(pos > 0, F.get(F.col("_fields"), pos - 1)), spec.na_tokens)

    return rows.select(
        F.col("file_name").alias("_source_file"),
        F.col("line_no").alias("_row_ord"),
        *[pick(c).alias(c) for c in LANDED_COLUMNS],
    )


def file_status(files: DataFrame, lines: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Classify each delivered file: file_name, data_lines, status.

    The first that applies: not_a_report (name is not a daily name), no_rows
    (empty header or no lines), unknown_header (a header field maps to no landed
    column), malformed (a line has more fields than the header), ok. Short
    lines do not make a file bad.
    """
    per_file = (
        lines.dropDuplicates(["file_name", "line_no"])
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("data_lines"),
            F.max(line_field_count(F.regexp_replace(F.col("line"), "\r$", ""))).alias("max_fields"),
        )
    )
    laid = file_layouts(files, spec).select("file_name", "header", "header_size", "has_unknown")
    joined = laid.join(per_file, "file_name", "left")
    n = F.coalesce(F.col("data_lines"), F.lit(0).cast("bigint"))
    status = (
        F.when(~is_daily_name(F.col("file_name"), spec), "not_a_report")
        .when((clean_header(F.col("header")) == "") | (n == 0), "no_rows")
        .when(F.col("has_unknown"), "unknown_header")
        .when(F.col("max_fields") > F.col("header_size"), "malformed")
        .otherwise("ok")
    )
    return joined.select("file_name", n.alias("data_lines"), status.alias("status"))


def stamp_lineage(parsed: DataFrame) -> DataFrame:
    """Add ``_ingested_at``: the load time in UTC, one value for the whole job and so for every file."""
    return parsed.withColumn("_ingested_at", F.current_timestamp())
