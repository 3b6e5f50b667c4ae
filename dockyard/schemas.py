"""Declared schemas of the domain tables and feeds.

Quantities are ``decimal(18,4)`` so balances and parallel sums are exact;
times are zone-less timestamps (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

QTY = T.DecimalType(18, 4)
SUM_QTY = T.DecimalType(28, 4)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I, B, D = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.DateType()

PRODUCTS = _schema(
    ("id", L), ("pn", S), ("description", S), ("position", S), ("position_aux", S),
    ("class_code", S), ("status", S), ("updated_at", TS),
)

CATALOG_FEED = _schema(
    ("seq", L), ("pn", S), ("description", S), ("position", S), ("position_aux", S), ("class_code", S),
)

POSITIONS = _schema(("position", S))

MANIFEST_FEED = _schema(
    ("seq", L), ("pn", S), ("description", S), ("reference", S), ("qty", QTY), ("waybill", S),
    ("process_lines", S),
)

INBOUND_FEED = _schema(
    ("seq", L), ("kind", S), ("flag", S), ("field01", S), ("pn", S), ("description", S), ("qty", S),
    ("reference", S), ("waybill", S), ("process_lines", S), ("use_pn_as_description", B),
)

_SHARED_HEAD = (
    ("reference", S), ("waybill", S), ("pn", S), ("description", S), ("position", S), ("class_code", S),
)
_DOCUMENTS = (("grn", S), ("grn1", D), ("grn3", D), ("aaf", TS), ("rnc", S), ("process_date", D))
_TIMES = (("created_at", TS), ("started_at", TS), ("ended_at", TS))

RECEIPT_LINES = _schema(
    ("id", L), *_SHARED_HEAD,
    ("qty", QTY), ("revised_qty", QTY), ("standard_qty", QTY), ("excess_qty", QTY),
    ("undeclared_qty", QTY), ("damaged_qty", QTY), ("volume", I), ("operator_id", S),
    ("process_lines", I), ("criticality", S), ("print_flag", S), ("label_type", S),
    *_DOCUMENTS, *_TIMES,
    ("user_ids", T.ArrayType(S, True)), ("input_type", S), ("aaf_updated_at", TS),
    ("status", S), ("updated_at", TS),
)

SCAN_LOG = _schema(
    ("id", L), ("line_id", L), *_SHARED_HEAD,
    ("qty", QTY), ("revised_qty", QTY), ("released_qty", QTY), ("standard_qty", QTY),
    ("excess_qty", QTY), ("undeclared_qty", QTY), ("damaged_qty", QTY), ("volume", I),
    ("operator_id", S), ("user_id", L), ("process_lines", I), ("criticality", S),
    ("print_flag", S), ("print_qty", I), ("label_type", S), ("qrcode", S),
    *_DOCUMENTS, *_TIMES, ("status", S), ("updated_at", TS),
)

SCANS = _schema(
    ("seq", L), ("line_id", L), ("pn", S), ("reference", S), ("waybill", S), ("description", S),
    ("position", S), ("class_code", S), ("qty", QTY), ("volume", I), ("operator_id", S),
    ("user_id", S), ("damaged", B), ("sent_at", TS),
)

RECEIPT_FEED = _schema(
    ("seq", L), ("doc_type", S), ("file_ref", S), ("file_ref_prefix", S), ("item", S),
    ("stock_flag", S), ("receipt_date", S), ("issue_date", S), ("grn", S), ("pmp", S),
)

AAF_FEED = _schema(
    ("seq", L), ("flag_yes", S), ("reference", S), ("waybill", S), ("aaf", S), ("criticality", S),
    ("grn1", S), ("import_ref_code", S),
)

MOVEMENTS_RAW = _schema(
    ("log_id", L), ("user_id", L), ("pn", S), ("position", S), ("standard_position", S),
    ("reference", S), ("created_at", S), ("cont", S), ("status", S), ("confirm", S),
    ("updated_at", S), ("synchronize", S),
)

MOVEMENTS = _schema(
    ("log_id", L), ("user_id", L), ("pn", S), ("position", S), ("standard_position", S),
    ("reference", S), ("created_at", TS), ("cont", S), ("status", S), ("confirm", S),
    ("updated_at", TS), ("synchronize", S),
)

USERS = _schema(
    ("id", L), ("name", S), ("user_type", S), ("has_password", B), ("status", S), ("updated_at", TS),
)

RUN_AUDIT = _schema(
    ("operation", S), ("inserts", L), ("updates", L), ("total", L), ("user", S), ("description", S),
    ("status", S), ("duration_ms", L), ("logged_at", TS),
)

TABLES: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "catalog_feed": CATALOG_FEED,
    "positions": POSITIONS,
    "manifest_feed": MANIFEST_FEED,
    "inbound_feed": INBOUND_FEED,
    "receipt_lines": RECEIPT_LINES,
    "scan_log": SCAN_LOG,
    "scans": SCANS,
    "receipt_feed": RECEIPT_FEED,
    "aaf_feed": AAF_FEED,
    "movements": MOVEMENTS_RAW,
    "users": USERS,
}
