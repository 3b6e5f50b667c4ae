"""Reports over receipt lines and label rows: task board, productivity,
follow-up, completion, discrepancies, listings and searches.

All filters are applied before grouping, so they reach the Parquet scan, and
every aggregate is split into partial and final phases by Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard import schemas
from dockyard.functions.predicates import (
    DISCREPANCY_KINDS, as_timestamp, between, discrepancy, hours_between, is_live, true_or_false,
)
from dockyard.functions.text import contains, strip_ws

SHIPMENT = ["reference", "waybill"]
LINE_KEY = ["reference", "waybill", "pn"]

# Fields a period filter may test. ``grn`` is a document number compared as text.
PERIOD_FIELDS = {
    "created": "created_at",
    "start": "started_at",
    "end": "ended_at",
    "aaf": "aaf",
    "grn": "grn",
    "grn1": "grn1",
    "grn3": "grn3",
    "process_date": "process_date",
}


# Document fields that the task board can be narrowed to, by exact value.
DOCUMENT_FIELDS = ("grn1", "grn3", "process_date", "aaf", "rnc", "grn")


def _period_bound(field: str, value):
    column = PERIOD_FIELDS[field]
    if column == "grn":
        return F.lit(str(value))
    if column in ("grn1", "grn3", "process_date"):
        return F.lit(value).cast("date")
    return as_timestamp(value)


def filter_period(df: DataFrame, field: str, start, end) -> DataFrame:
    """Inclusive range on one document or time field; both bounds are required."""
    if field not in PERIOD_FIELDS:
        raise ValueError(f"unknown period field {field!r}; expected one of {sorted(PERIOD_FIELDS)}")
    column = PERIOD_FIELDS[field]
    return df.filter(between(column, _period_bound(field, start), _period_bound(field, end)))


def task_board(
    lines: DataFrame,
    reference: str | None = None,
    waybill: str | None = None,
    pn: str | None = None,
    operator: str | None = None,
    urgent: bool = False,
    period: tuple[str, object, object] | None = None,
    columns: str = "full",
    documents: dict[str, object] | None = None,
) -> DataFrame:
    """Live lines per (reference, waybill, operator_id).

    Optional filters apply to lines before grouping: exact key parts, the
    operator as a substring of ``operator_id``, urgent lines (criticality
    starting with 'E'), an inclusive period ``(field, start, end)`` and the
    exact value of document fields (``{"grn1": "2026-03-02"}``, see ``DOCUMENT_FIELDS``).
    ``columns='short'`` gives the compact board (count, first creation and
    start, last end, lowest criticality).
    """
    kept = lines.filter(is_live("status"))
    for name, value in (("reference", reference), ("waybill", waybill), ("pn", pn)):
        if value:
            kept = kept.filter(F.col(name) == value)
    if operator:
        kept = kept.filter(contains("operator_id", operator))
    if urgent:
        kept = kept.filter(true_or_false(F.col("criticality").startswith("E")))
    if period is not None:
        kept = filter_period(kept, *period)
    for name, value in (documents or {}).items():
        if name not in DOCUMENT_FIELDS:
            raise ValueError(f"unknown document field {name!r}; expected one of {DOCUMENT_FIELDS}")
        text = value.strip() if isinstance(value, str) else value
        kept = kept.filter(F.col(name) == F.lit(text).cast(lines.schema[name].dataType))
    group = kept.groupBy("reference", "waybill", "operator_id")
    if columns == "short":
        return group.agg(
            F.count(F.lit(1)).alias("line_count"),
            F.min("created_at").alias("created_at"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.min("criticality").alias("criticality"),
        )
    return group.agg(
        F.count("reference").alias("line_count"),
        F.max("grn1").alias("grn1"),
        F.max("process_lines").alias("process_lines"),
        F.max("process_date").alias("process_date"),
        F.max("grn").alias("grn"),
        F.max("grn3").alias("grn3"),
        F.max("aaf").alias("aaf"),
        F.max("rnc").alias("rnc"),
        F.max("ended_at").alias("ended_at"),
        F.min("created_at").alias("created_at"),
        F.min("started_at").alias("started_at"),
        F.min("criticality").alias("criticality"),
    )


def order_task_board(board: DataFrame, order: int = 0) -> DataFrame:
    """0: by start time; 1: started boards first, then creation; 2: finished first, then creation."""
    if order == 1:
        return board.orderBy(F.col("started_at").isNull(), "created_at")
    if order == 2:
        return board.orderBy(F.col("ended_at").isNull(), "created_at")
    return board.orderBy("started_at")


def productivity(scan_log: DataFrame, start, end, finished: bool = False, by_hour: bool = False) -> DataFrame:
    """Live label rows created in ``[start, end]`` per user (and hour of ``updated_at``).

    A date-only ``end`` means midnight. ``finished`` keeps rows with an end time.
    A split scan has two label rows and counts twice.
    """
    kept = scan_log.filter(is_live("status") & between("created_at", as_timestamp(start), as_timestamp(end)))
    if finished:
        kept = kept.filter(F.col("ended_at").isNotNull())
    keys: list[str | Column] = ["user_id"]
    if by_hour:
        keys.append(F.hour("updated_at").alias("hour"))
    return kept.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("pn").alias("distinct_parts"),
        F.sum("revised_qty").cast(schemas.SUM_QTY).alias("pieces"),
    )


def order_productivity(df: DataFrame, order: int = 0) -> DataFrame:
    """0: by user; 1: by user then hour; 2: by hour then user."""
    if order == 1:
        return df.orderBy("user_id", "hour")
    if order == 2:
        return df.orderBy("hour", "user_id")
    return df.orderBy("user_id")


def order_follow_up(df: DataFrame, order: int = 0) -> DataFrame:
    """0: by posting date then user; 1: by user then posting date."""
    if order == 1:
        return df.orderBy("user_id", "posting_date")
    return df.orderBy("posting_date", "user_id")


def follow_up(lines: DataFrame, scan_log: DataFrame, start, end, finished: bool = False) -> DataFrame:
    """Shipments created in ``[start, end]`` followed through their label rows.

    ``finished`` keeps lines with an end time only.

    Pairs are lines and label rows with the same line key (all statuses;
    repeated keys fan out). Each side is first reduced per line key and group
    attributes, so the join multiplies counts instead of materializing every
    pair; ``line_rows`` and ``log_rows`` are both the pair count.
    """
    if finished:
        lines = lines.filter(F.col("ended_at").isNotNull())
    line_groups = ["reference", "aaf", "grn1", "grn", "grn3", "process_lines", "rnc"]
    lines_part = (
        lines.filter(between("created_at", as_timestamp(start), as_timestamp(end)))
        .groupBy(*LINE_KEY, F.to_date("created_at").alias("_created_day"), *line_groups[1:])
        .agg(
            F.min("created_at").alias("_created"),
            F.min("started_at").alias("_started"),
            F.max("ended_at").alias("_ended"),
            F.count(F.lit(1)).alias("_n_lines"),
        )
    )
    log_part = scan_log.groupBy(*LINE_KEY, "user_id", F.to_date("updated_at").alias("posting_date")).agg(
        F.count(F.lit(1)).alias("_n_logs")
    )
    pairs = lines_part.join(log_part, LINE_KEY)
    out = pairs.groupBy("_created_day", *line_groups, "user_id", "posting_date").agg(
        F.min("_created").alias("created_at"),
        F.min("_started").alias("started_at"),
        F.max("_ended").alias("ended_at"),
        F.sum(F.col("_n_lines") * F.col("_n_logs")).alias("line_rows"),
    )
    return out.select(
        "created_at", "reference", "aaf", "grn1", "grn", "grn3", "user_id", "posting_date",
        "started_at", "ended_at", "process_lines", "rnc", "line_rows", F.col("line_rows").alias("log_rows"),
    )


def _operator_tokens(c: str) -> Column:
    return F.size(F.filter(F.split(F.coalesce(F.col(c), F.lit("")), ","), lambda t: strip_ws(t) != ""))


def missing_lines(lines: DataFrame) -> DataFrame:
    """Per shipment: uncounted expected lines (qty > 0, counted 0; any status)
    and whether one such line lists more than one operator."""
    missing = true_or_false((F.col("qty") > 0) & (F.col("revised_qty") == 0))
    return lines.groupBy(*SHIPMENT).agg(
        F.bool_or(missing).alias("found"),
        F.count_if(missing).alias("missing_count"),
        F.bool_or(missing & (_operator_tokens("operator_id") > 1)).alias("multi_operator"),
    )


def shipment_completion(lines: DataFrame) -> DataFrame:
    """Per shipment (all statuses): lines, lines still open and whether none is open."""
    return lines.groupBy(*SHIPMENT).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("ended_at").isNull()).alias("open_count"),
    ).withColumn("complete", F.col("open_count") == 0)


def filter_discrepancy(df: DataFrame, kinds: list[int] | None = None) -> DataFrame:
    """One row per (row, kind) the row satisfies, with a ``kind`` column."""
    kinds = kinds or list(DISCREPANCY_KINDS)
    tagged = F.filter(
        F.array(*[F.struct(F.lit(k).alias("kind"), discrepancy(k).alias("hit")) for k in kinds]),
        lambda s: s["hit"],
    )
    return df.withColumn("_k", F.explode(tagged)).withColumn("kind", F.col("_k.kind")).drop("_k")


def discrepancy_summary(lines: DataFrame) -> DataFrame:
    """Live lines, quantity expected and counted per shipment and discrepancy kind."""
    live = lines.filter(is_live("status")).select(*SHIPMENT, "qty", "revised_qty", "excess_qty",
                                                   "undeclared_qty", "damaged_qty")
    return filter_discrepancy(live).groupBy(*SHIPMENT, "kind").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("qty").cast(schemas.SUM_QTY).alias("expected"),
        F.sum("revised_qty").cast(schemas.SUM_QTY).alias("counted"),
    )


# Listing sort options: position 1..19 of the receipt-line listing.
LISTING_ORDER = [
    "id", "user_ids", "pn", "description", "qty", "revised_qty", "position", "updated_at", "class_code",
    "reference", "waybill", "operator_id", "process_lines", "aaf", "grn1", "grn", "grn3", "rnc",
    "process_date",
]


def list_rows(
    df: DataFrame,
    reference: str | None = None,
    waybill: str | None = None,
    pn: str | None = None,
    situation: int | None = None,
    discrepancy_kind: int | None = None,
    finished: bool = False,
    operator: str | None = None,
    user_id: int | None = None,
    period: tuple[str, object, object] | None = None,
    order: int = 0,
) -> DataFrame:
    """Listing of receipt lines or label rows.

    Keys compare with the trimmed stored value; situation 0 keeps live rows,
    1 deleted rows, anything else all rows; ``finished`` needs an end time;
    ``operator`` is a substring of ``operator_id`` (lines) and ``user_id`` an
    exact user (label rows). ``order`` picks a sort column (0 leaves it open).
    """
    out = df.filter(F.col("id") > 0)
    for name, value in (("reference", reference), ("waybill", waybill), ("pn", pn)):
        if value:
            out = out.filter(F.trim(F.col(name)) == value)
    if situation == 0:
        out = out.filter(is_live("status"))
    elif situation == 1:
        out = out.filter(F.col("status") == "E")
    if discrepancy_kind:
        out = out.filter(discrepancy(discrepancy_kind))
    if finished:
        out = out.filter(F.col("ended_at").isNotNull())
    if operator:
        out = out.filter(contains("operator_id", operator))
    if user_id:
        out = out.filter(F.col("user_id") == user_id)
    if period is not None:
        out = filter_period(out, *period)
    if order:
        column = LISTING_ORDER[order - 1]
        if column == "user_ids" and "user_ids" not in df.columns:
            column = "user_id"
        out = out.orderBy(column)
    return out


def search_lines(lines: DataFrame, line_id: int | None = None, pn: str | None = None,
                 position: str | None = None) -> DataFrame:
    """Live lines by exact id, exact part number and bin substring (each optional)."""
    out = lines.filter(is_live("status"))
    if line_id:
        out = out.filter(F.col("id") == line_id)
    if pn:
        out = out.filter(F.col("pn") == pn)
    if position:
        out = out.filter(contains("position", position))
    return out


def _like_literal(text: str) -> str:
    return text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def search_positions(positions: DataFrame, text: str, mode: int) -> DataFrame:
    """Mode 0: bins at or after ``text``; mode 1: bins starting with the pattern,
    ``*`` matching any run of characters; otherwise the whole registry."""
    if mode == 0:
        return positions.filter(true_or_false(F.col("position") >= text))
    if mode == 1:
        pattern = "%".join(_like_literal(p) for p in text.split("*")) + "%"
        return positions.filter(true_or_false(F.col("position").like(pattern)))
    return positions


LABEL_RANK = {"N": 1, "L": 2, "F": 3}


def qr_text(with_id: bool = False) -> Column:
    """Label QR text: five lines (part, class, bin, reference, creation time),
    optionally preceded by an id line; NULL when any part is NULL."""
    parts: list[Column] = []
    if with_id:
        parts += [F.lit("id :"), F.col("id").cast("string"), F.lit("\n")]
    parts += [
        F.lit("PN: "), F.col("pn"), F.lit("\n"),
        F.lit("classe: "), F.col("class_code"), F.lit("\n"),
        F.lit("Position: "), F.col("position"), F.lit("\n"),
        F.lit("ref: "), F.col("reference"), F.lit("\n"),
        F.lit("Date: "), F.substring(F.col("created_at").cast("string"), 1, 19),
    ]
    return F.concat(*parts)


def label_rank() -> Column:
    rank = F.lit(4)
    for label, value in sorted(LABEL_RANK.items(), key=lambda kv: -kv[1]):
        rank = F.when(F.col("label_type") == label, value).otherwise(rank)
    return rank.cast("int")


def label_queue(scan_log: DataFrame, pn: str | None = None, line_id: int | None = None) -> DataFrame:
    """Label rows of a part (or else of a line), any status, with QR text and label rank,
    newest first and standard labels before others."""
    if pn:
        rows = scan_log.filter(F.col("pn") == pn)
    elif line_id:
        rows = scan_log.filter(F.col("line_id") == line_id)
    else:
        rows = scan_log
    return rows.select(
        "id", "line_id", "pn", "user_id", "created_at", "label_type",
        qr_text().alias("qrcode"), label_rank().alias("rank"),
    ).orderBy(F.desc("created_at"), "rank")


def label_payloads(ids: DataFrame, scan_log: DataFrame) -> DataFrame:
    """Printable payload per requested label id (column ``id``); ``found`` is false for unknown ids."""
    found = scan_log.select(
        "id", F.lit(True).alias("found"), "line_id", "pn", "class_code", "position", "reference",
        "label_type", qr_text(with_id=True).alias("qrcode"),
    )
    return ids.select("id").join(found, "id", "left").withColumn("found", true_or_false(F.col("found")))


def print_states(ids: DataFrame, scan_log: DataFrame) -> DataFrame:
    """Stored print count, QR text and label type per requested label id."""
    found = scan_log.select("id", F.lit(True).alias("found"), "print_qty", "qrcode", "label_type")
    return ids.select("id").join(found, "id", "left").withColumn("found", true_or_false(F.col("found")))


def open_scans(scan_log: DataFrame, shipments: DataFrame) -> DataFrame:
    """Open label rows (no end time, any status) per shipment: row count and the distinct users.

    Label rows are first reduced to one row per (shipment, user), so the user
    list of a shipment is bounded by the user dimension, not by its row count.
    """
    per_user = (
        scan_log.filter(F.col("ended_at").isNull())
        .groupBy(*SHIPMENT, "user_id").agg(F.count(F.lit(1)).alias("_n"))
    )
    per_shipment = per_user.groupBy(*SHIPMENT).agg(
        F.sum("_n").alias("open_rows"),
        F.sort_array(F.collect_list("user_id")).alias("users"),
    )
    return (
        shipments.select(*SHIPMENT).distinct()
        .join(per_shipment, SHIPMENT, "left")
        .select(
            *SHIPMENT,
            F.coalesce("open_rows", F.lit(0)).cast("long").alias("open_rows"),
            F.coalesce("users", F.array().cast("array<bigint>")).alias("users"),
        )
    )


def scan_totals(scan_log: DataFrame, keys: DataFrame) -> DataFrame:
    """Sums of the four bucket quantities of live, counted label rows per line key.

    A key without such rows gets NULL sums, not zeros.
    """
    sums = (
        scan_log.filter(is_live("status") & true_or_false(F.col("revised_qty") > 0))
        .groupBy(*LINE_KEY)
        .agg(*[F.sum(c).cast(schemas.SUM_QTY).alias(c)
               for c in ("standard_qty", "excess_qty", "undeclared_qty", "damaged_qty")])
    )
    return keys.select(*LINE_KEY).distinct().join(sums, LINE_KEY, "left")


def lookup_items(keys: DataFrame, lines: DataFrame, products: DataFrame, scan_log: DataFrame,
                 with_totals: bool = True) -> DataFrame:
    """Per line key: the lowest-id live line, the highest-id live catalog row of its part,
    and label totals only when requested and no live line exists."""
    keys = keys.select(*LINE_KEY).distinct()
    line = lines.filter(is_live("status")).groupBy(*LINE_KEY).agg(F.min("id").alias("line_id"))
    product = products.filter(is_live("status")).groupBy("pn").agg(
        F.max_by(F.struct(F.col("id").alias("product_id"), F.col("position").alias("product_position")),
                 F.col("id")).alias("_p")
    ).select("pn", "_p.product_id", "_p.product_position")
    out = keys.join(line, LINE_KEY, "left").join(product, "pn", "left")
    qty_cols = ("standard_qty", "excess_qty", "undeclared_qty", "damaged_qty")
    if with_totals:
        totals = scan_totals(scan_log, keys)
        out = out.join(totals, LINE_KEY, "left")
        for c in qty_cols:
            out = out.withColumn(c, F.when(F.col("line_id").isNull(), F.col(c)))
    else:
        for c in qty_cols:
            out = out.withColumn(c, F.lit(None).cast(schemas.SUM_QTY))
    return out.select(*LINE_KEY, "line_id", "product_id", "product_position", *qty_cols)


def duplicate_line_keys(lines: DataFrame) -> DataFrame:
    """Line keys held by more than one live line, with their ids ascending."""
    return (
        lines.filter(is_live("status"))
        .groupBy(*LINE_KEY)
        .agg(F.count(F.lit(1)).alias("line_count"), F.sort_array(F.collect_list("id")).alias("ids"))
        .filter(F.col("line_count") >= 2)
    )


def ledger_consistency(lines: DataFrame, scan_log: DataFrame) -> DataFrame:
    """Lines (not deleted) whose counted balance differs from the sum of their live label rows,
    plus label rows pointing at no line."""
    logged = (
        scan_log.filter(is_live("status"))
        .groupBy(F.col("line_id").alias("id"))
        .agg(F.sum(F.coalesce("revised_qty", F.lit(0))).cast(schemas.SUM_QTY).alias("logged"))
    )
    all_log_lines = scan_log.select(F.col("line_id").alias("id")).distinct()
    zero = F.lit(0).cast(schemas.SUM_QTY)
    line_side = (
        lines.filter(F.col("status").isNull() | (F.col("status") != "E"))
        .select("id", "reference", "waybill", "pn",
                F.coalesce("revised_qty", F.lit(0)).cast(schemas.SUM_QTY).alias("stored"))
        .join(logged, "id", "left")
        .withColumn("logged", F.coalesce("logged", zero))
        .filter(F.col("stored") != F.col("logged"))
    )
    orphans = (
        all_log_lines.join(lines.select("id"), "id", "left_anti")
        .join(logged, "id", "left")
        .select("id", F.lit(None).cast("string").alias("reference"), F.lit(None).cast("string").alias("waybill"),
                F.lit(None).cast("string").alias("pn"), F.lit(None).cast(schemas.SUM_QTY).alias("stored"),
                F.coalesce("logged", zero).alias("logged"))
    )
    return line_side.unionByName(orphans).withColumn(
        "difference", (F.col("stored") - F.col("logged")).cast(schemas.SUM_QTY)
    )


def lead_time_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile lead time (hours from creation to end) per input type.

    ``percentile_approx`` keeps a bounded sketch per group; its rank error is
    at most 1/accuracy of the group size.
    """
    hours = hours_between(F.col("created_at"), F.col("ended_at"))
    kept = lines.filter(is_live("status") & F.col("created_at").isNotNull() & F.col("ended_at").isNotNull())
    return kept.withColumn("_h", hours).groupBy("input_type").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.percentile_approx("_h", 0.5, accuracy).alias("p50_hours"),
        F.percentile_approx("_h", 0.9, accuracy).alias("p90_hours"),
    )


def distinct_parts_approx(scan_log: DataFrame, lg_config_k: int = 15) -> DataFrame:
    """Estimated distinct parts per user over live label rows.

    Each user keeps an HLL sketch that is merged across partitions; small
    groups stay in the sketch's exact list mode, large ones are estimated.
    """
    return scan_log.filter(is_live("status")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("pn", lg_config_k)).alias("distinct_parts"),
    )


def putaway_backlog(scan_log: DataFrame, movements: DataFrame, now: str) -> DataFrame:
    """Live label rows with no placement event yet, per shipment.

    A placement event names its label row in ``log_id``; repeated events count
    once. Per shipment: waiting rows and pieces, the oldest waiting row, and
    the rows waiting under one day, one to three days and over three days at
    ``now``.
    """
    placed = movements.select(F.col("log_id").alias("id")).distinct()
    waiting = scan_log.filter(is_live("status")).join(placed, "id", "left_anti")
    age_hours = hours_between(F.col("created_at"), as_timestamp(now))
    return waiting.withColumn("_age", age_hours).groupBy(*SHIPMENT).agg(
        F.count(F.lit(1)).alias("waiting_rows"),
        F.sum("revised_qty").cast(schemas.SUM_QTY).alias("waiting_pieces"),
        F.min("created_at").alias("oldest_created_at"),
        F.count_if(F.col("_age") < 24).alias("under_1_day"),
        F.count_if((F.col("_age") >= 24) & (F.col("_age") <= 72)).alias("from_1_to_3_days"),
        F.count_if(F.col("_age") > 72).alias("over_3_days"),
    )


def operator_cancel_rate(scan_log: DataFrame) -> DataFrame:
    """Label rows and cancelled (deleted) label rows per user and week of creation."""
    week = F.date_trunc("week", F.col("created_at")).cast("date")
    return scan_log.groupBy("user_id", week.alias("week")).agg(
        F.count(F.lit(1)).alias("label_rows"),
        F.count_if(F.col("status") == "E").alias("cancelled_rows"),
    ).withColumn("cancel_rate", F.round(F.col("cancelled_rows") / F.col("label_rows"), 6))
