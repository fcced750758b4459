"""Storage for the three layers: Parquet folders under one root.

Layout under ``root``:

- ``landed/``: rows landed by this warehouse, partitioned by ``_source_file``.
  An existing landed table (``landed_base``) can be attached read-only; the
  landed layer is then the base plus these additions, so history is never
  copied.
- ``files/``: the catalogue of landed files, one small row for each landing, so
  that no job scans the landed rows only to learn their files' names.
- ``clean/``: the clean table, partitioned by ``period``: the month (or other
  ``FeedSpec.period``) of the report date.
- ``dim_date/``, ``dim_location/``: append-only dimensions (members are
  inserted, never changed).
- ``fact/``: the fact, partitioned like the clean table.
- ``ledger/``: (stage, source_file, rows, first_date, last_date, recorded_at):
  which landed files each layer has processed, and the report dates their
  clean rows span. Progress is always derived from stored tables.
- ``spans/``: the report dates that the rows of a landed file reach over, kept once
  a correction of history has asked for them.
- ``corrections/``: keys of clean rows that a correction of history changes,
  written before the clean table is, and pending until the fact follows.

Partitioned tables are replaced one partition at a time with dynamic
partition overwrite, so a run rewrites only the periods it touches. Data read
from a table is checkpointed before that table is overwritten. A partition that
loses its last row keeps a row of nulls, which reading leaves out.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmart.session import write_parallelism
from snapmart.sources.feed import RAW_REPORTS_SCHEMA, spread
from snapmart.spec import DEFAULT_SPEC, FeedSpec

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("country_region", T.StringType()),
        T.StructField("province_state", T.StringType()),
        T.StructField("confirmed", T.LongType()),
        T.StructField("deaths", T.LongType()),
        T.StructField("recovered", T.LongType()),
        T.StructField("active", T.LongType()),
        T.StructField("lat", T.DecimalType(9, 6)),
        T.StructField("long_", T.DecimalType(9, 6)),
        T.StructField("source_file", T.StringType()),
        T.StructField("row_ord", T.LongType()),
        T.StructField("file_date", T.DateType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("report_date", T.DateType()),
    ]
)

DIM_DATE_SCHEMA = T.StructType(
    [
        T.StructField("full_date", T.DateType()),
        T.StructField("year", T.ShortType()),
        T.StructField("month", T.ShortType()),
        T.StructField("day", T.ShortType()),
        T.StructField("quarter", T.ShortType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("week_number", T.ShortType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("date_id", T.IntegerType()),
    ]
)

DIM_LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("country_region", T.StringType()),
        T.StructField("province_state", T.StringType()),
        T.StructField("lat", T.DecimalType(9, 6)),
        T.StructField("long_", T.DecimalType(9, 6)),
        T.StructField("location_id", T.LongType()),
    ]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("cases_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("confirmed", T.LongType()),
        T.StructField("deaths", T.LongType()),
        T.StructField("recovered", T.LongType()),
        T.StructField("active", T.LongType()),
        T.StructField("new_confirmed", T.LongType()),
        T.StructField("new_deaths", T.LongType()),
        T.StructField("moving_avg_7d", T.DecimalType(12, 2)),
        T.StructField("date_id", T.IntegerType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("first_date", T.DateType()),
        T.StructField("last_date", T.DateType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("file_date", T.DateType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

FILES_SCHEMA = T.StructType(
    [
        T.StructField("_source_file", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        # Where the rows are: in the attached base table, here, or here in place of those in the base table.
        T.StructField("place", T.StringType()),
    ]
)

SPANS_SCHEMA = T.StructType(
    [
        T.StructField("_source_file", T.StringType()),
        T.StructField("first_date", T.DateType()),
        T.StructField("last_date", T.DateType()),
    ]
)

CORRECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("country_region", T.StringType()),
        T.StructField("province_state", T.StringType()),
        T.StructField("batch", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "files": FILES_SCHEMA,
    "spans": SPANS_SCHEMA,
    "corrections": CORRECTIONS_SCHEMA,
    "landed": RAW_REPORTS_SCHEMA,
    "clean": CLEAN_SCHEMA,
    "dim_date": DIM_DATE_SCHEMA,
    "dim_location": DIM_LOCATION_SCHEMA,
    "fact": FACT_SCHEMA,
    "ledger": LEDGER_SCHEMA,
    "statuses": STATUS_SCHEMA,
}

PARTITIONS = {"landed": "_source_file", "clean": "period", "fact": "period"}

#: The date of a row in the tables that are partitioned by period, and the column that holds it.
DATES = {"clean": ("report_date", "report_date"), "fact": ("date_id", "to_date(cast(date_id AS string), 'yyyyMMdd')")}

#: A column that every row has; it is null only in the row that an emptied partition keeps.
ALWAYS = {"landed": "_row_ord", "clean": "source_file", "fact": "location_id"}


@dataclass
class Warehouse:
    """The layers of one feed under ``root``, optionally over a read-only landed base table."""

    spark: SparkSession
    root: str
    landed_base: str | None = None
    spec: FeedSpec = field(default=DEFAULT_SPEC)
    # (country_aliases, excluded_entities) used by the clean layer.
    lookups: tuple[DataFrame, DataFrame] | None = None

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def read(self, table: str) -> DataFrame:
        """A stored table, or an empty DataFrame of its schema when nothing was written yet."""
        schema = TABLE_SCHEMAS[table]
        try:
            df = self.spark.read.schema(schema).parquet(self.path(table))
        except AnalysisException as failure:
            return self._nothing_written(failure, schema)
        return self._rows(table, df)

    def _rows(self, table: str, df: DataFrame) -> DataFrame:
        rows = df.where(F.col(ALWAYS[table]).isNotNull()) if table in ALWAYS else df
        return rows.select(*TABLE_SCHEMAS[table].names)

    def periods(self, table: str, rows: DataFrame) -> DataFrame:
        """The distinct partitions (one column, ``period``) that rows with the table's date column belong to."""
        date = F.expr(DATES[table][1])
        return rows.select(F.date_trunc(self.spec.period, date).cast("date").alias("period")).where("period IS NOT NULL").distinct()

    def read_dates(self, table: str, first: dt.date, last: dt.date) -> DataFrame:
        """The rows dated ``first`` to ``last``, from the partitions of these dates only."""
        try:
            df = self.spark.read.schema(self._stored(table)).parquet(self.path(table))
        except AnalysisException as failure:
            return self._nothing_written(failure, TABLE_SCHEMAS[table])
        begin, end = F.date_trunc(self.spec.period, F.lit(first)).cast("date"), F.lit(last)
        return self._rows(table, df.where(F.col("period").between(begin, end) & F.expr(DATES[table][1]).between(F.lit(first), end)))

    def read_periods(self, table: str, rows: DataFrame) -> DataFrame:
        """All stored rows of the partitions that ``rows``, which have the table's date column, belong to.

        Only those partition folders are listed and read, through a glob of the
        values, instead of listing the whole table. There is at most one for each
        day of the feed.
        """
        names = sorted(str(r[0]) for r in self.periods(table, rows).collect())
        if not names:
            return self.spark.createDataFrame([], TABLE_SCHEMAS[table])
        pattern = f"{self.path(table)}/period=" + ("{" + ",".join(names) + "}" if len(names) > 1 else names[0])
        try:
            df = self.spark.read.schema(self._stored(table)).option("basePath", self.path(table)).parquet(pattern)
        except AnalysisException as failure:
            return self._nothing_written(failure, TABLE_SCHEMAS[table])
        return self._rows(table, df)

    def _stored(self, table: str) -> T.StructType:
        return T.StructType([*TABLE_SCHEMAS[table].fields, T.StructField("period", T.DateType())])

    def _nothing_written(self, failure: AnalysisException, schema: T.StructType) -> DataFrame:
        """No rows, if a read failed because its path doesn't exist; any other failure must not pass for an empty table."""
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise failure
        return self.spark.createDataFrame([], schema)

    def exists(self, table: str) -> bool:
        """Whether the table holds at least one row."""
        return not self.read(table).isEmpty()

    def landed(self) -> DataFrame:
        """The landed layer: the attached base table, without files landed anew here, plus the rows landed here."""
        own = self.read("landed")
        if self.landed_base is None:
            return own
        base = spread(self.spark.read.parquet(self.landed_base)).select(*RAW_REPORTS_SCHEMA.names)
        # At most one name for each day of the feed.
        replaced = [r[0] for r in self.read("files").where("place = 'instead'").select("_source_file").distinct().collect()]
        return (base.where(~F.col("_source_file").isin(replaced)) if replaced else base).unionByName(own)

    def landed_files(self) -> DataFrame:
        """The catalogue of landed files: _source_file and rows, one row for each file.

        The base table's files enter it when they are first asked for, which is the
        only time that its rows are scanned for their names.
        """
        if self.landed_base is not None and self.read("files").where("place = 'base'").isEmpty():
            base = self.spark.read.parquet(self.landed_base)
            found = base.groupBy("_source_file").agg(F.count("*").alias("rows"), F.max("_ingested_at").alias("landed_at"))
            self.append("files", found.withColumn("place", F.lit("base")))
        return self.read("files").groupBy("_source_file").agg(F.max_by("rows", "landed_at").alias("rows"))

    def land(self, rows: DataFrame, files: DataFrame | None = None, instead: bool = False) -> None:
        """Store landed rows and enter their files in the catalogue; landing a file again replaces its rows here.

        ``files`` (_source_file, rows) saves counting them. With ``instead`` the rows
        also take the place of those that the base table holds of these files.
        """
        files = rows.groupBy("_source_file").agg(F.count("*").alias("rows")) if files is None else files
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in RAW_REPORTS_SCHEMA.fields])
        self._overwrite("landed", self._by_partition(out, "_source_file", F.floor(F.col("_row_ord") / self.spec.rows_per_file)))
        place = F.lit("instead" if instead else "here")
        self.append("files", files.select("_source_file", "rows", F.current_timestamp().alias("landed_at"), place.alias("place")))

    def _by_partition(self, df: DataFrame, part: str, piece: Column) -> DataFrame:
        """Cluster rows so that each task writes whole pieces of partitions.

        Without this every task would write a file into every partition it
        holds rows of. A fixed task count keeps the writes parallel; ``piece``
        numbers the pieces of a partition of more than ``spec.rows_per_file``
        rows, so that a large day doesn't fall to one task.
        """
        return df.repartition(write_parallelism(self.spark), F.col(part), piece)

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows to a table that isn't partitioned."""
        df.select(*[F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMAS[table].fields]).write.mode("append").parquet(self.path(table))

    def replace(self, table: str, df: DataFrame) -> None:
        """Put other rows in a small table that isn't partitioned. ``df`` must not read from the table itself."""
        df.select(*[F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMAS[table].fields]).write.mode("overwrite").parquet(self.path(table))

    def replace_periods(self, table: str, df: DataFrame, emptied: DataFrame | None = None) -> None:
        """Overwrite exactly the partitions present in ``df`` (dynamic partition overwrite).

        ``df`` must not read from the table itself; checkpoint it first. It is
        read twice: first to count the rows of its partitions. The partitions of
        ``emptied`` (rows with the table's date column) are replaced even if ``df``
        has no row of them.
        """
        column, date = DATES[table]
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMAS[table].fields])
        out = out.withColumn("period", F.date_trunc(self.spec.period, F.expr(date)).cast("date"))
        sizes = out.groupBy("period").count()
        largest = sizes.agg(F.max("count")).first()[0] or 0
        pieces = F.lit(-(-largest // self.spec.rows_per_file) or 1)
        if emptied is not None:
            out = out.unionByName(self.periods(table, emptied).join(sizes, "period", "left_anti"), allowMissingColumns=True)
        spread_out = self._by_partition(out, "period", F.pmod(F.xxhash64(*df.columns), pieces))
        # By date, so that reading a few days skips the other row groups.
        self._overwrite(table, spread_out.sortWithinPartitions("period", column))

    def _overwrite(self, table: str, df: DataFrame) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITIONS[table]).parquet(self.path(table))

    def record(self, stage: str, files: DataFrame) -> None:
        """Append ledger rows for ``files`` (source_file, rows, first_date, last_date) under ``stage``."""
        self.append(
            "ledger",
            files.select(
                F.lit(stage).alias("stage"),
                "source_file",
                F.col("rows").cast("bigint").alias("rows"),
                F.col("first_date").cast("date").alias("first_date"),
                F.col("last_date").cast("date").alias("last_date"),
                F.current_timestamp().alias("recorded_at"),
            ),
        )

    def processed(self, stage: str) -> DataFrame:
        """Distinct files the ledger records for ``stage``."""
        return self.read("ledger").where(F.col("stage") == stage).select("source_file").distinct()
