"""Readers for the feed's stored tables.

Every reader takes the folder that holds the tables as an argument. Tables are
Parquet; Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from snapmart.session import write_parallelism
from snapmart.spec import LANDED_COLUMNS

RAW_REPORTS_SCHEMA = T.StructType(
    [
        T.StructField("_source_file", T.StringType()),
        T.StructField("_ingested_at", T.TimestampType()),
        T.StructField("_row_ord", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in LANDED_COLUMNS],
    ]
)

LANDING_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("header", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

LANDING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

ALIASES_SCHEMA = T.StructType([T.StructField("alias", T.StringType()), T.StructField("canonical", T.StringType())])
EXCLUDED_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("kind", T.StringType())])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that would leave most of the session's task slots idle over the shuffle partitions.

    A table stored as one file with one row group would otherwise run every
    per-row expression of the next stage in a single task. A table that keeps at
    least half of the slots busy is read as it is: moving its rows costs more than
    the idle slots, and its tasks take in proportion as long as those of a larger one.
    """
    spark = df.sparkSession
    target = write_parallelism(spark)
    slots = spark.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() < min(target, slots):
        return df.repartition(target)
    return df


def raw_reports(spark: SparkSession, base: str) -> DataFrame:
    """The landed table: one row per data line of a landed daily file, payload as text."""
    return spread(read_table(spark, base, "raw_reports"))


def landing_files(spark: SparkSession, base: str) -> DataFrame:
    """Delivered files not yet landed: name, first line and arrival time."""
    return read_table(spark, base, "landing_files")


def landing_lines(spark: SparkSession, base: str) -> DataFrame:
    """Data lines of the delivered files."""
    return spread(read_table(spark, base, "landing_lines"))


def country_aliases(spark: SparkSession, base: str) -> DataFrame:
    """Country spellings to replace by a canonical name."""
    return read_table(spark, base, "country_aliases")


def excluded_entities(spark: SparkSession, base: str) -> DataFrame:
    """Country-field values that are not places (ships, events)."""
    return read_table(spark, base, "excluded_entities")
