"""Where jobs publish the tables they produce.

Parquet files are immutable, so an update never rewrites its input: the next
state of a table is written to a fresh folder under the store root and read
back, which also cuts the lineage of long chains of updates.

The tables of the domain also have a name in Spark's catalog: a view
``dockyard_<table>`` over the folders of the current state. It is moved once the
new files are complete, so the next job finds either the old state or the new
one. With a shared metastore that holds across applications.

The root is the session setting ``dockyard.store.dir``; otherwise a ``store``
folder under ``spark.checkpoint.dir`` (a shared folder on a cluster). Only a
local-mode session with neither setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from dockyard import schemas

STORE_CONF = "dockyard.store.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder to run this job on a cluster")
        # The setting itself cannot change at run time; the context's folder can.
        configured = tempfile.mkdtemp(prefix="dockyard-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def store_root(spark: SparkSession) -> str:
    root = spark.conf.get(STORE_CONF, None)
    if root:
        return root.rstrip("/")
    root = checkpoint_dir(spark).rstrip("/") + "/store"
    spark.conf.set(STORE_CONF, root)
    return root


def new_location(spark: SparkSession, name: str) -> str:
    """A folder that no earlier run has used, for one table or stream of this run."""
    return f"{store_root(spark)}/{name}/{uuid.uuid4().hex}"


# Tables whose current state has a name in the catalog.
NAMED_TABLES = {*schemas.TABLES, "receipt_staging", "aaf_staging"}
FOLDERS_PROPERTY = "dockyard.folders"
# More added folders than this are merged into one.
MAX_ADDED_FOLDERS = 20


def view_name(name: str) -> str:
    return f"dockyard_{name}"


def current_folders(spark: SparkSession, name: str) -> list[str]:
    """The folders that hold the current state of a named table; none if no job has written it yet."""
    view = view_name(name)
    if not spark.catalog.tableExists(view):
        return []
    return spark.sql(f"SHOW TBLPROPERTIES {view} ('{FOLDERS_PROPERTY}')").first()["value"].split("\n")


def _point(df: DataFrame, name: str, folders: list[str]) -> None:
    """Name the rows of ``folders`` as the current state, with the columns and types of ``df``."""
    spark = df.sparkSession
    parts = []
    fields = [f for f in df.schema.fields if name not in schemas.TABLES or f.name in schemas.TABLES[name].names]
    for folder in folders:
        present = set(spark.read.parquet(folder).columns)
        columns = [f"CAST({f'`{f.name}`' if f.name in present else 'NULL'} AS {f.dataType.simpleString()}) AS `{f.name}`"
                   for f in fields]
        parts.append(f"SELECT {', '.join(columns)} FROM parquet.`{folder}`")
    spark.sql(f"CREATE OR REPLACE VIEW {view_name(name)} TBLPROPERTIES ('{FOLDERS_PROPERTY}' = '"
              + "\n".join(folders) + "') AS " + " UNION ALL ".join(parts))


def publish(df: DataFrame, name: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as the next state of table ``name`` and return it read back.

    A table of the domain is current under its catalog name from then on.
    """
    spark = df.sparkSession
    path = new_location(spark, name)
    df.write.mode(mode).parquet(path)
    written = spark.read.schema(df.schema).parquet(path)
    if name in NAMED_TABLES:
        _point(written, name, [path])
    return written


def add_rows(df: DataFrame, name: str, onto: list[str] | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``df`` to the table ``name`` without rewriting it, and return the added rows read back.

    ``onto`` names the folders of the state to add to (the current ones by
    default). Folders that earlier additions left are merged when there are many.
    ``by`` names columns whose every value gets a folder of its own to be read by;
    without rows there are no such folders and the table stays as it is.
    """
    spark = df.sparkSession
    onto = current_folders(spark, name) if onto is None else onto
    path = new_location(spark, name)
    df.write.partitionBy(*by).parquet(path)
    written = spark.read.schema(df.schema).parquet(path)
    if by and written.isEmpty():
        return written
    folders = [*onto, path]
    if len(folders) > MAX_ADDED_FOLDERS + 1:
        merged = new_location(spark, name)
        parts = [spark.read.schema(df.schema).parquet(folder) for folder in folders[1:]]
        reduce(DataFrame.unionByName, parts).write.partitionBy(*by).parquet(merged)
        folders = [folders[0], merged]
    _point(written, name, folders)
    return written


def append(df: DataFrame, name: str) -> str:
    """Append ``df`` to the store table ``name`` (one folder shared by all runs of a session)."""
    path = f"{store_root(df.sparkSession)}/{name}"
    df.write.mode("append").parquet(path)
    return path
