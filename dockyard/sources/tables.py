"""Typed scans of the domain tables.

Each table is a Parquet dataset named ``<name>.parquet`` under a base folder.
``read_table`` projects it onto the declared column names and types; casts that
already match are removed by the optimizer, so filters and column pruning still
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard import schemas
from dockyard.functions.predicates import as_timestamp, between
from dockyard.sources import store


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def day_column(column: str) -> str:
    """Name of the partition column that holds the day of a time column."""
    return f"{column}_day"


def write_by_day(df: DataFrame, path: str, column: str) -> None:
    """Write a table in one folder per day of a time column, for ``read_table`` to skip the days outside a period.

    Rows are dealt by day and a hash, so a busy day is written by several tasks.
    """
    day = day_column(column)
    dealt = df.withColumn(day, F.to_date(column)).repartition(day, F.pmod(F.xxhash64(*df.columns[:1]), F.lit(8)))
    dealt.write.partitionBy(day).parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str, period: tuple[str, object, object] | None = None
               ) -> DataFrame:
    """Read one domain table with its declared schema.

    ``period`` is a time column and its inclusive bounds; rows outside are left
    out. Where the table is stored by day of that column, other days are not read.
    """
    schema = schemas.TABLES[name]
    raw = spark.read.parquet(table_path(base_dir, name))
    if period:
        column, start, end = period[0], as_timestamp(period[1]), as_timestamp(period[2])
        if day_column(column) in raw.columns:
            raw = raw.filter(F.col(day_column(column)).between(F.to_date(start), F.to_date(end)))
        raw = raw.filter(between(column, start, end))
    present = set(raw.columns)
    cols = [
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return raw.select(*cols)


def read_table_jdbc(spark: SparkSession, name: str, url: str, table: str, properties: dict[str, str],
                    partition_column: str = "id", lower_bound: int = 0, upper_bound: int = 0,
                    num_partitions: int = 1, columns: dict[str, str] | None = None) -> DataFrame:
    """Read one domain table from a database over JDBC in parallel ranges of ``partition_column``.

    ``columns`` maps our column names to the database's; the result has the
    declared names and types of table ``name``.
    """
    raw = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
                          numPartitions=num_partitions, properties=properties)
    renamed = raw.select(*[F.col(src).alias(dst) for dst, src in (columns or {}).items()]) if columns else raw
    return conform(renamed, name)


class Tables:
    """Lazy accessor for the tables of one base folder: ``Tables(spark, d).scans``.

    With ``current`` a table that earlier jobs have changed is read as they left
    it, the others from the folder.
    """

    def __init__(self, spark: SparkSession, base_dir: str, current: bool = False):
        self.spark = spark
        self.base_dir = base_dir
        self.current = current
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            changed = self.current and store.current_folders(self.spark, name)
            self._cache[name] = (conform(self.spark.table(store.view_name(name)), name) if changed
                                 else read_table(self.spark, self.base_dir, name))
        return self._cache[name]

    def within(self, name: str, column: str, start, end) -> DataFrame:
        """The rows of a table whose time column lies in the period, bounds included."""
        if self.current and store.current_folders(self.spark, name):
            return getattr(self, name).filter(between(column, as_timestamp(start), as_timestamp(end)))
        return read_table(self.spark, self.base_dir, name, (column, start, end))

    def folders(self, name: str) -> list[str]:
        """The folders or files that hold the table as this accessor reads it."""
        return (self.current and store.current_folders(self.spark, name)) or [table_path(self.base_dir, name)]


def table_row_counts(spark: SparkSession, base_dir: str, names: list[str]) -> DataFrame:
    """One row per table with its full row count (deleted and repeated rows included).

    Each count is a separate scan whose partial counts are combined on the
    executors; only the per-table totals reach the union.
    """
    parts = [
        read_table(spark, base_dir, n).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias("table_name"), F.col("row_count"))
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conform(df: DataFrame, name: str, keep: list[str] | None = None) -> DataFrame:
    """``df`` with exactly the declared columns of table ``name`` (absent ones NULL), plus ``keep``."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schemas.TABLES[name].fields
    ], *(keep or []))
