"""Data-quality rules and audits, each one aggregate job returning a small report.

Reports have one row per rule. A single ``agg`` of conditional counts evaluates
every rule in one pass; the rows are then laid out with ``inline`` in a fixed
order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.spec import CLEAN_KEY, DEFAULT_SPEC, FeedSpec

VALIDATION_RULES: tuple[str, ...] = (
    "report_date_null",
    "country_null",
    "country_blank",
    "country_unmapped",
    "province_null",
    "confirmed_null",
    "confirmed_negative",
    "deaths_null",
    "deaths_negative",
    "recovered_null",
    "recovered_negative",
    "source_file_null",
)

# Rules reported for information only; they never fail a batch.
INFORMATIONAL_RULES = frozenset({"province_null"})

CLEAN_TABLE_TYPES: tuple[tuple[str, str, bool], ...] = (
    ("report_date", "date", False),
    ("country_region", "string", False),
    ("province_state", "string", True),
    ("confirmed", "bigint", False),
    ("deaths", "bigint", False),
    ("recovered", "bigint", False),
    ("active", "bigint", False),
    ("lat", "decimal(9,6)", True),
    ("long_", "decimal(9,6)", True),
    ("source_file", "string", False),
)


class ValidationError(RuntimeError):
    """A batch broke at least one quality rule.

    ``report`` holds every rule's outcome, ``unmapped`` the country names that are
    still aliases, as (country_region, canonical, rows).
    """

    def __init__(self, report: list[tuple[str, int, bool]], unmapped: list[tuple[str, str, int]] | None = None):
        self.report, self.unmapped = report, unmapped or []
        failed = [r for r, _, ok in report if not ok]
        names = "".join(f"; {name} should be {canonical} in {rows} rows" for name, canonical, rows in self.unmapped)
        super().__init__(f"validation failed: {', '.join(failed)}{names}")


def _rows(pairs: list[tuple[str, Column]], value_type: str) -> Column:
    """An array of (name, value, position) structs, to be inlined into rows."""
    return F.array(
        *[
            F.struct(F.lit(name).alias("name"), value.cast(value_type).alias("value"), F.lit(i).alias("pos"))
            for i, (name, value) in enumerate(pairs)
        ]
    )


def validate_batch(clean: DataFrame, aliases: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Evaluate the clean layer's twelve rules over a batch: rule, observed, passed.

    ``country_unmapped`` counts distinct country names still equal to an alias;
    every other rule counts rows. ``province_null`` always passes.
    """
    lookup = aliases.select(F.col("alias").alias("_alias")).distinct()
    marked = clean.join(lookup, clean["country_region"] == lookup["_alias"], "left")
    blank = F.regexp_replace(F.col("country_region"), r"(?U)\s", "") == ""
    counts = [
        ("report_date_null", F.count_if(F.col("report_date").isNull())),
        ("country_null", F.count_if(F.col("country_region").isNull())),
        ("country_blank", F.count_if(blank)),
        ("country_unmapped", F.count_distinct(F.when(F.col("_alias").isNotNull(), F.col("country_region")))),
        ("province_null", F.count_if(F.col("province_state").isNull())),
        ("confirmed_null", F.count_if(F.col("confirmed").isNull())),
        ("confirmed_negative", F.count_if(F.col("confirmed") < 0)),
        ("deaths_null", F.count_if(F.col("deaths").isNull())),
        ("deaths_negative", F.count_if(F.col("deaths") < 0)),
        ("recovered_null", F.count_if(F.col("recovered").isNull())),
        ("recovered_negative", F.count_if(F.col("recovered") < 0)),
        ("source_file_null", F.count_if(F.col("source_file").isNull())),
    ]
    report = marked.agg(_rows(counts, "bigint").alias("_r")).select(F.inline("_r"))
    info = F.lit(list(INFORMATIONAL_RULES)[0])
    return report.orderBy("pos").select(
        F.col("name").alias("rule"),
        F.col("value").alias("observed"),
        ((F.col("value") == 0) | (F.col("name") == info)).alias("passed"),
    )


def unmapped_countries(clean: DataFrame, aliases: DataFrame) -> DataFrame:
    """The country names of a batch that are still aliases: country_region, canonical (what to use instead), rows."""
    lookup = aliases.select(F.col("alias").alias("country_region"), "canonical").dropDuplicates(["country_region"])
    return clean.groupBy("country_region").agg(F.count("*").alias("rows")).join(lookup, "country_region").select("country_region", "canonical", "rows")


def enforce(report: DataFrame, unmapped: DataFrame | None = None) -> list[tuple[str, int, bool]]:
    """Collect a (twelve-row) report and raise ``ValidationError`` when a rule failed.

    ``unmapped`` names the countries for the failure; there are at most as many as aliases.
    """
    rows = [(r["rule"], int(r["observed"]), bool(r["passed"])) for r in report.collect()]
    if not all(ok for _, _, ok in rows):
        raise ValidationError(rows, [tuple(r) for r in unmapped.orderBy("country_region").collect()] if unmapped is not None else None)
    return rows


def _checks(df: DataFrame, items: list[tuple[str, Column, Column]]) -> DataFrame:
    """One aggregate over ``df``; each item is (check, observed aggregate, pass test on it)."""
    observed = [(name, agg) for name, agg, _ in items]
    one = df.agg(*[agg.alias(f"_o{i}") for i, (_, agg) in enumerate(observed)])
    verdicts = [test(F.col(f"_o{i}")) for i, (_, _, test) in enumerate(items)]
    arr = F.array(
        *[
            F.struct(
                F.lit(name).alias("check"),
                F.col(f"_o{i}").cast("string").alias("observed"),
                verdicts[i].alias("passed"),
                F.lit(i).alias("pos"),
            )
            for i, (name, _, _) in enumerate(items)
        ]
    )
    return one.select(F.inline(arr)).orderBy("pos").select("check", "observed", "passed")


def audit_landed(raw: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Row count above the threshold, no row without a file name, counts still stored as text."""
    confirmed_type = raw.schema["confirmed"].dataType.simpleString()
    return _checks(
        raw,
        [
            ("row_count", F.count(F.lit(1)), lambda o: o > spec.min_landed_rows),
            ("source_file_null", F.count_if(F.col("_source_file").isNull()), lambda o: o == 0),
            ("confirmed_is_text", F.lit(confirmed_type), lambda o: o == F.lit("string")),
        ],
    )


def audit_clean(
    clean: DataFrame,
    aliases: DataFrame,
    first_date: dt.date,
    last_date: dt.date,
    spec: FeedSpec = DEFAULT_SPEC,
) -> DataFrame:
    """No negative counts, no NULL dates, no alias left, and the expected first and last dates."""
    lookup = aliases.select(F.col("alias").alias("_alias")).distinct()
    marked = clean.join(lookup, clean["country_region"] == lookup["_alias"], "left")
    return _checks(
        marked,
        [
            ("negative_counts", F.count_if((F.col("confirmed") < 0) | (F.col("deaths") < 0)), lambda o: o == 0),
            ("null_dates", F.count_if(F.col("report_date").isNull()), lambda o: o == 0),
            ("alias_left", F.count_if(F.col("_alias").isNotNull()), lambda o: o == 0),
            (
                "first_date",
                F.date_format(F.min("report_date"), "yyyy-MM-dd"),
                lambda o: F.coalesce(o == F.lit(first_date.isoformat()), F.lit(False)),
            ),
            (
                "last_date",
                F.date_format(F.max("report_date"), "yyyy-MM-dd"),
                lambda o: F.coalesce(o == F.lit(last_date.isoformat()), F.lit(False)),
            ),
        ],
    )


def audit_facts(facts: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """A moving average on every fact row after the first week, and no negative new cases."""
    after = F.col("full_date") > F.lit(spec.moving_avg_audit_after)
    return _checks(
        facts,
        [
            ("moving_avg_missing", F.count_if(after & F.col("moving_avg_7d").isNull()), lambda o: o == 0),
            ("negative_new_confirmed", F.count_if(F.col("new_confirmed") < 0), lambda o: o == 0),
        ],
    )


def repeated_keys(df: DataFrame, key: tuple[str, ...] = CLEAN_KEY) -> DataFrame:
    """Keys held by more than one row, NULLs grouped together, with their number of copies."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def orphan_facts(fact: DataFrame, dates: DataFrame, locations: DataFrame) -> DataFrame:
    """Fact rows whose date id or location id has no dimension row, counted per kind."""
    no_date = fact.join(dates.select("date_id"), "date_id", "left_anti").agg(F.count(F.lit(1)).alias("n"))
    no_loc = fact.join(locations.select("location_id"), "location_id", "left_anti").agg(
        F.count(F.lit(1)).alias("n")
    )
    return no_date.select(F.lit("date").alias("orphan_kind"), F.col("n").alias("orphan_rows")).unionByName(
        no_loc.select(F.lit("location").alias("orphan_kind"), F.col("n").alias("orphan_rows"))
    )


def conform_clean(df: DataFrame) -> DataFrame:
    """Cast to the clean table's types; a count column that is absent becomes 0, a NULL count stays for the checks to find."""
    cols = []
    for name, typ, _ in CLEAN_TABLE_TYPES:
        c = F.col(name) if name in df.columns else F.lit(None)
        if typ == "bigint" and name != "row_ord" and name not in df.columns:
            c = F.lit(0)
        cols.append(c.cast(typ).alias(name))
    extra = [F.col(c) for c in ("row_ord", "file_date", "ingested_at") if c in df.columns]
    return df.select(*cols, *extra)


def null_report(df: DataFrame) -> DataFrame:
    """Per clean-table column: its Spark type and NULL count."""
    counts = df.agg(*[F.count_if(F.col(n).isNull()).alias(n) for n, _, _ in CLEAN_TABLE_TYPES])
    arr = F.array(
        *[
            F.struct(
                F.lit(n).alias("column_name"),
                F.lit(df.schema[n].dataType.simpleString()).alias("spark_type"),
                F.col(n).alias("null_count"),
                F.lit(i).alias("pos"),
            )
            for i, (n, _, _) in enumerate(CLEAN_TABLE_TYPES)
        ]
    )
    return counts.select(F.inline(arr)).orderBy("pos").select("column_name", "spark_type", "null_count")


def enforce_not_null(report: DataFrame) -> None:
    """Refuse a write when a not-null clean column holds NULL."""
    nullable = {n for n, _, ok in CLEAN_TABLE_TYPES if ok}
    bad = [(r["column_name"], r["null_count"]) for r in report.collect() if r["column_name"] not in nullable and r["null_count"]]
    if bad:
        raise ValueError(f"NULL in not-null columns: {bad}")


def stage_row_counts(annotated: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows after each cleaning stage of one batch: landed, after exclusion, after drop, after dedup."""
    stages = annotated.agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if(~F.col("is_excluded")).alias("after_exclusion"),
        F.count_if(
            ~F.col("is_excluded") & F.col("report_date").isNotNull() & F.col("country_region").isNotNull()
        ).alias("after_drop_incomplete"),
    )
    deduped = clean.agg(F.count(F.lit(1)).alias("after_dedup"))
    names = ["landed", "after_exclusion", "after_drop_incomplete"]
    first = stages.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(n).alias("stage"), F.col(n).alias("rows"), F.lit(i).alias("pos")) for i, n in enumerate(names)]
            )
        )
    )
    last = deduped.select(F.lit("after_dedup").alias("stage"), F.col("after_dedup").alias("rows"), F.lit(3).alias("pos"))
    return first.unionByName(last).orderBy("pos").select("stage", "rows")

