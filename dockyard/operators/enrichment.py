"""Enrichment of receipt lines and label rows from goods-receipt and AAF
feeds, reconciliation of the AAF feed, and manual patches of document fields.

Every feed is reduced to one row per matching key before it is joined to
the lines, so repeated feed rows never fan out an update.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard import schemas
from dockyard.functions.cleansing import day_first_date, iso_date, iso_timestamp
from dockyard.functions.predicates import ntz, true_or_false
from dockyard.functions.text import blank_after_trim, strip_ws

RECEIPT_COLUMNS = ["doc_type", "file_ref", "file_ref_prefix", "item", "stock_flag", "receipt_date", "issue_date",
                   "grn", "pmp"]
AAF_TEXT_COLUMNS = ["reference", "waybill", "aaf", "criticality", "grn1", "import_ref_code"]
PATCH_FIELDS = ["grn1", "grn3", "process_date", "aaf", "rnc", "grn"]


def stage_receipt_feed(feed: DataFrame, now: dt.datetime) -> DataFrame:
    """Goods-receipt rows without exact repeats over all their fields (``seq`` aside), stamped 'I'."""
    return feed.select(*RECEIPT_COLUMNS).dropDuplicates(RECEIPT_COLUMNS).select(
        *RECEIPT_COLUMNS, F.lit("I").alias("status"), ntz(now).alias("staged_at")
    )


def _receipt_values(feed: DataFrame, flag_filter: bool) -> DataFrame:
    """Maximum qualifying issue date, receipt date and document number per (reference, part)."""
    flag = F.col("stock_flag")
    grn_ok = ~blank_after_trim("grn")
    if flag_filter:
        grn3 = F.when(true_or_false(flag == "S"), iso_date("receipt_date"))
        grn = F.when(grn_ok & true_or_false(flag.isin("G", "S")), F.col("grn"))
    else:
        grn3 = iso_date("receipt_date")
        grn = F.when(grn_ok, F.col("grn"))
    return feed.groupBy(F.trim("file_ref_prefix").alias("_rk"), F.trim("item").alias("_pk")).agg(
        F.max(iso_date("issue_date")).alias("_grn1"), F.max(grn3).alias("_grn3"), F.max(grn).alias("_grn"),
    )


def apply_receipts(target: DataFrame, feed: DataFrame, overwrite: bool = False, flag_filter: bool = True
                   ) -> DataFrame:
    """Set ``grn1``, ``grn3`` and ``grn`` on lines (or label rows) from the receipt feed.

    Rows match on trimmed reference = trimmed file prefix and trimmed part =
    trimmed item, whatever their status. With ``flag_filter`` the receipt
    date counts only from stock flag 'S' and the number from 'G' or 'S'. Fill
    mode sets blank fields only; overwrite mode replaces differing values.
    NULL is never written. Adds ``grn1_set``, ``grn3_set``, ``grn_set`` and
    ``changed``.
    """
    values = _receipt_values(feed, flag_filter)
    joined = target.join(
        values, (F.trim(target["reference"]) == F.col("_rk")) & (F.trim(target["pn"]) == F.col("_pk")), "left"
    )
    empty = {"grn1": F.col("grn1").isNull(), "grn3": F.col("grn3").isNull(),
             "grn": F.col("grn").isNull() | (F.col("grn") == "")}
    out = joined
    for field in ("grn1", "grn3", "grn"):
        new = F.col(f"_{field}")
        if overwrite:
            should = new.isNotNull() & ~F.col(field).eqNullSafe(new)
        else:
            should = new.isNotNull() & empty[field]
        out = out.withColumn(f"{field}_set", should)
    for field in ("grn1", "grn3", "grn"):
        out = out.withColumn(field, F.when(F.col(f"{field}_set"), F.col(f"_{field}")).otherwise(F.col(field)))
    return out.withColumn("changed", F.col("grn1_set") | F.col("grn3_set") | F.col("grn_set")).drop(
        "_rk", "_pk", "_grn1", "_grn3", "_grn")


def unmatched_receipts(feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Receipt rows whose trimmed (reference, part) matches no line of any status."""
    keys = lines.select(F.trim("reference").alias("_rk"), F.trim("pn").alias("_pk")).distinct()
    return feed.join(
        keys, (F.trim(feed["file_ref_prefix"]) == F.col("_rk")) & (F.trim(feed["item"]) == F.col("_pk")), "left_anti"
    )


def stage_aaf_feed(feed: DataFrame, now: dt.datetime) -> DataFrame:
    """AAF rows without flagged ('YES') and header ('GRN No') rows, values stripped, stamped 'I'."""
    kept = feed.filter(
        ~true_or_false(F.col("flag_yes") == "YES") & ~true_or_false(F.col("import_ref_code") == "GRN No")
    )
    return kept.select(
        "seq", *[strip_ws(c).alias(c) for c in AAF_TEXT_COLUMNS],
        F.lit("I").alias("status"), ntz(now).alias("staged_at"),
    )


def _aaf_values(feed: DataFrame, overwrite: bool) -> DataFrame:
    """One AAF value per stripped reference: the first usable row, or the last when overwriting."""
    usable = feed.select(
        "seq", strip_ws("reference").alias("_ref"), iso_timestamp("aaf").alias("_aaf"),
        strip_ws("criticality").alias("_crit"),
    ).filter(F.col("_aaf").isNotNull())
    pick = F.max_by if overwrite else F.min_by
    return usable.groupBy("_ref").agg(pick(F.struct("_aaf", "_crit"), "seq").alias("_v")).select(
        "_ref", "_v._aaf", "_v._crit")


def apply_aaf(target: DataFrame, feed: DataFrame, now: dt.datetime | None, overwrite: bool = False) -> DataFrame:
    """Set the AAF milestone and criticality by reference, whatever the row status.

    Feed rows whose AAF time does not read are skipped. Fill mode touches rows
    with no AAF yet and takes the first feed row of the reference; overwrite
    mode touches every row of the reference and takes the last. With ``now``
    the update time ``aaf_updated_at`` is stamped too. Adds ``aaf_set``.
    """
    values = _aaf_values(feed, overwrite)
    joined = target.join(values, target["reference"] == F.col("_ref"), "left")
    hit = F.col("_ref").isNotNull() if overwrite else (F.col("_ref").isNotNull() & F.col("aaf").isNull())
    out = joined.withColumn("aaf_set", hit)
    hit = F.col("aaf_set")
    out = (
        out.withColumn("aaf", F.when(hit, F.col("_aaf")).otherwise(F.col("aaf")))
        .withColumn("criticality", F.when(hit, F.col("_crit")).otherwise(F.col("criticality")))
    )
    if now is not None:
        out = out.withColumn("aaf_updated_at", F.when(hit, ntz(now))
                             .otherwise(F.col("aaf_updated_at")))
    return out.drop("_ref", "_aaf", "_crit")


def reconcile_aaf(staged: DataFrame, lines: DataFrame, today: dt.date) -> DataFrame:
    """Compare staged AAF dates with the lines of their reference.

    One row per (staged row, line with exactly that reference), or one row with
    NULL line fields when no line matches: 'ATUALIZADO' when the line's AAF was
    updated today, else 'DIVERGENTE' when the dates differ (NULL-safe), else 'OK'.
    """
    side = lines.select(F.col("id").alias("line_id"), F.col("reference").alias("_lref"),
                        F.col("aaf").alias("line_aaf"), "aaf_updated_at")
    pairs = staged.join(side, staged["reference"] == F.col("_lref"), "left")
    staged_aaf = iso_timestamp("aaf")
    updated_today = true_or_false(F.to_date("aaf_updated_at") == F.lit(today))
    differs = ~staged_aaf.eqNullSafe(F.col("line_aaf"))
    return pairs.select(
        "seq", "line_id", "reference", staged_aaf.alias("staged_aaf"), "line_aaf",
        F.col("import_ref_code").alias("imported_criticality"),
        F.when(updated_today, "ATUALIZADO").when(differs, "DIVERGENTE").otherwise("OK").alias("result"),
        F.when(updated_today, "AAF atualizado hoje").when(differs, "AAF diferente").otherwise("").alias("note"),
    )


def _patch_value(field: str) -> Column:
    text = F.col(field)
    if field in ("grn1", "grn3", "process_date"):
        return day_first_date(text)
    if field == "aaf":
        return day_first_date(text).cast(schemas.TS)
    return F.when(~blank_after_trim(text), text)


def patch_receipt_fields(lines: DataFrame, patches: DataFrame, order_col: str = "patch_order"
                         ) -> tuple[DataFrame, DataFrame]:
    """Apply manual document patches by line key to every line with the key, deleted ones too.

    A patch carries the key and optional text values of ``grn1``, ``grn3``,
    ``process_date``, ``aaf`` (day-first dates), ``rnc`` and ``grn``. Empty
    values and invalid dates leave a field alone; per key and field the last
    usable value in ``order_col`` order wins. A patch with every field empty
    is rejected. Returns ``(next_lines, rejected_patches)``.
    """
    present = [f for f in PATCH_FIELDS if f in patches.columns]
    all_empty = F.lit(True)
    for f in present:
        all_empty = all_empty & blank_after_trim(f)
    rejected = patches.filter(all_empty)
    usable = patches.filter(~all_empty)
    per_key = usable.groupBy("reference", "waybill", "pn").agg(*[
        F.max_by(_patch_value(f), F.when(_patch_value(f).isNotNull(), F.col(order_col))).alias(f"_p_{f}")
        for f in present
    ])
    joined = lines.join(per_key, ["reference", "waybill", "pn"], "left")
    out = joined
    for f in present:
        out = out.withColumn(f, F.coalesce(F.col(f"_p_{f}"), F.col(f)))
    return out.select(*lines.columns), rejected
