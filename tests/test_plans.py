"""Physical-plan checks: no Python UDFs, pruned scans, one exchange per series window."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from snapmart.plans import pipeline, reports
from snapmart.plans.inputs import FeedInputs
from snapmart.plans.warehouse import Warehouse
from snapmart.session import cut_lineage, new_work_dir, write_parallelism
from snapmart.sources.feed import spread
from snapmart.spec import DEFAULT_SPEC


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_main_reports(spark, small):
    for fn in (reports.facts, reports.global_daily_cases, reports.clean_table, reports.parsed_delivered_lines,
               reports.file_quality_report, reports.validate_clean):
        plan = _plan(fn(spark, small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, fn.__name__


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(reports.global_daily_cases(spark, small))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "raw_reports" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema:")[1]
        for unused in ("fips", "admin2", "combined_key", "incident_rate", "case_fatality_ratio"):
            assert unused not in schema


def test_series_window_shares_one_exchange(spark, small):
    plan = _plan(reports.facts(spark, small))
    windows = plan.count("Window [")
    assert windows >= 1
    assert plan.count("Exchange hashpartitioning(country_region") == 1


def test_pending_file_names_reach_the_scan(spark, small):
    landed = reports._feed_warehouse(spark, small, "names").landed()
    scan = next(x for x in _plan(landed.where(F.col("_source_file").isin("06-01-2021.csv", "06-02-2021.csv"))).splitlines() if "FileScan" in x)
    assert "In(_source_file" in scan.split("PushedFilters:")[1]


def test_large_day_is_written_by_several_tasks(spark, small):
    fi, root = FeedInputs(spark, small), new_work_dir(spark, "large-day")
    wh = Warehouse(spark, root, spec=replace(DEFAULT_SPEC, rows_per_file=100), lookups=(fi.aliases, fi.excluded))
    day = cut_lineage(fi.clean().withColumn("report_date", F.lit("2021-06-01").cast("date")))
    wh.replace_periods("clean", day)
    assert len(wh.read("clean").inputFiles()) > 1
    assert wh.read("clean").count() == day.count() > 100


def test_unreadable_table_is_not_taken_for_an_empty_one(spark, tmp_path):
    wh = Warehouse(spark, "nosuchscheme://warehouse")
    with pytest.raises(Exception, match="nosuchscheme"):
        wh.read("clean")
    assert Warehouse(spark, str(tmp_path)).read("clean").isEmpty()


def test_cleaning_is_compiled(spark, small):
    """The JVM leaves methods of more than 8,000 bytes to its interpreter, which is many times slower for every row."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan has no code before it runs
    try:
        stages = reports.clean_table(spark, small)._jdf.queryExecution().debug().codegenToSeq()
        sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sizes and 0 < max(sizes) < 8000


def test_only_a_scan_that_leaves_most_slots_idle_is_spread(spark, tmp_path):
    slots = min(spark.sparkContext.defaultParallelism, write_parallelism(spark))
    few, many = str(tmp_path / "few"), str(tmp_path / "many")
    spark.range(1000).coalesce(1).write.parquet(few)
    spark.range(1000).repartition(max(1, slots - 1)).write.parquet(many)
    assert ("Exchange" in _plan(spread(spark.read.parquet(few)))) == (slots > 2)
    assert "Exchange" not in _plan(spread(spark.read.parquet(many)))


def test_gated_batch_is_computed_once(spark, small, tmp_path):
    fi, computed = FeedInputs(spark, small), spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(name):
        computed.add(1)
        return name

    batch = cut_lineage(fi.clean().limit(50))
    wh = Warehouse(spark, str(tmp_path / "gate"), lookups=(fi.aliases, fi.excluded))
    pipeline.validated_merge(wh, batch.withColumn("source_file", counted("source_file")))
    assert computed.value == wh.read("clean").count() == 50
