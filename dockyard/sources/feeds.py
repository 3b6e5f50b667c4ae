"""Raw upload files: read JSON-lines feeds with declared schemas and separate
records that lack a required field or carry text of the wrong type.

Each record is parsed twice from its raw text: once as all-text fields (to
see which fields are present) and once with the declared types (to see which
present fields convert). Both parses are column expressions on the same scan,
so validation stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockyard import schemas

# Required fields of each upload.
REQUIRED = {
    "catalog_feed": ["pn"],
    "manifest_feed": ["pn", "description", "reference", "qty", "waybill", "process_lines"],
    "scans": ["line_id", "pn", "reference", "waybill"],
}

# Defaults of absent optional count fields in the typed rows.
SCAN_DEFAULTS = {"description": "", "position": "", "class_code": "", "operator_id": "", "user_id": "",
                 "qty": 0, "volume": 0, "damaged": False}


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def check_feed(spark: SparkSession, kind: str, path: str) -> DataFrame:
    """Every record of an upload folder with ``raw`` text, its fields as text
    (``_t``) and typed (``_v``), the failing field names and ``valid``."""
    schema = schemas.TABLES[kind]
    raw = spark.read.text(path).withColumnRenamed("value", "raw")
    parsed = raw.select(
        "raw",
        F.from_json("raw", _text_schema(schema)).alias("_t"),
        F.from_json("raw", schema).alias("_v"),
    )
    missing = [F.when(F.col(f"_t.{c}").isNull(), F.lit(c)) for c in REQUIRED[kind]]
    unconvertible = [
        F.when(F.col(f"_t.{f.name}").isNotNull() & F.col(f"_v.{f.name}").isNull(), F.lit(f.name))
        for f in schema.fields if not isinstance(f.dataType, T.StringType)
    ]
    problems = F.filter(F.array(*missing, *unconvertible), lambda x: x.isNotNull())
    return parsed.withColumn("problems", problems).withColumn("valid", F.size("problems") == 0)


def typed_records(checked: DataFrame, kind: str) -> DataFrame:
    """The valid records of ``check_feed`` with declared types; absent optional scan fields take defaults."""
    values = []
    for f in schemas.TABLES[kind].fields:
        v = F.col(f"_v.{f.name}")
        if kind == "scans" and f.name in SCAN_DEFAULTS:
            v = F.coalesce(v, F.lit(SCAN_DEFAULTS[f.name]).cast(f.dataType))
        values.append(v.alias(f.name))
    return checked.filter("valid").select(*values)


def quarantined_records(checked: DataFrame) -> DataFrame:
    """The invalid records of ``check_feed`` with their raw text and failing fields."""
    return checked.filter(~F.col("valid")).select(
        F.col("_t.seq").try_cast("long").alias("seq"), "raw", "problems")


def read_feed(spark: SparkSession, kind: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Read one JSON-lines upload folder: ``(typed valid records, quarantined records)``."""
    checked = check_feed(spark, kind, path)
    return typed_records(checked, kind), quarantined_records(checked)


def intake(spark: SparkSession, folders: dict[str, str]) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Validate several upload folders by kind.

    Returns ``(report, quarantine, typed)``: one report row per record
    (``feed``, ``seq``, ``valid``), the invalid records with their raw text,
    and the typed valid records of each feed.
    """
    report = quarantine = None
    typed: dict[str, DataFrame] = {}
    for kind, path in folders.items():
        checked = check_feed(spark, kind, path)
        rows = checked.select(F.lit(kind).alias("feed"), F.col("_t.seq").try_cast("long").alias("seq"), "valid")
        bad = quarantined_records(checked).withColumn("feed", F.lit(kind))
        typed[kind] = typed_records(checked, kind)
        report = rows if report is None else report.unionByName(rows)
        quarantine = bad if quarantine is None else quarantine.unionByName(bad)
    return report, quarantine, typed
