"""The receiving ledger: allocate physical counts ("scans") against expected
quantities, write label rows, post balances, open undeclared lines, and
cancel or restore posted label rows.

Allocation of one scan depends only on the line's expectation ``P``, the
quantity counted before it ``B`` and its own quantity ``q``. ``B`` is the
opening balance plus the running sum of earlier accepted scans of the line,
because the balance grows by ``q`` in every branch. So no sequential fold is
needed: a running sum per line (computed per block of arrival order, see
``functions.sequencing``) gives every scan its ``B`` at once, and the rest is
row-local arithmetic.

With ``d = B + q - P`` the first true case applies:

=====================  ========  ===========  ==========  ======
case                   standard  excess       undeclared  labels
=====================  ========  ===========  ==========  ======
``P <= 0``             0         0            ``q``       F
``d <= 0``             ``q``     0            0           N
``d >= q`` (full)      0         ``d``        0           L
otherwise (split)      ``q - d`` ``d``        0           NL
=====================  ========  ===========  ==========  ======

On an already full line the excess is the cumulative overage ``d`` by
default (``excess='cumulative'``); ``excess='incremental'`` books ``q``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard import schemas
from dockyard.functions.predicates import is_live, not_deleted, ntz, true_or_false
from dockyard.functions.sequencing import assign_consecutive_ids, running_aggregates
from dockyard.functions.text import strip_ws
from dockyard.operators.inbound import Materialize, as_is

LINE_KEY = ["reference", "waybill", "pn"]
QUANTITIES = ["revised_qty", "standard_qty", "excess_qty", "undeclared_qty", "damaged_qty"]
# Words of 64 bits in which `join_few` marks keys; a power of two.
KEY_WORDS = 1 << 17
# Columns of a posted line.
POSTED_LINE = [
    "id", "reference", "waybill", "pn", "description", "position", "class_code", "qty", "revised_qty", "standard_qty",
    "excess_qty", "undeclared_qty", "damaged_qty", "volume", "operator_id", "process_lines", "criticality",
    "print_flag", "label_type", "grn", "grn1", "grn3", "aaf", "rnc", "process_date", "created_at", "started_at",
    "ended_at", "user_ids", "input_type", "aaf_updated_at", "status", "updated_at",
]


def _zero() -> Column:
    return F.lit(0).cast(schemas.QTY)


def _q(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast(schemas.QTY)


def classify_scans(scans: DataFrame, lines: DataFrame) -> DataFrame:
    """Tag each scan with its outcome and, for rejects, the reason.

    A scan with ``line_id`` 0 opens a new line and never meets the line
    table, so those scans (however many) add nothing to the join. Any other
    scan is accepted only when a line has that id, is not deleted (NULL status
    is live) and has the same reference, waybill and part (exact text);
    otherwise it is rejected as 'unknown_id', 'deleted_line' or
    'key_mismatch', in that order. Accepted scans carry the line's
    expectation ``_p``, opening balance ``_b0`` and stored volume ``_v0``.
    """
    target = lines.select(
        F.col("id").alias("line_id"),
        F.col("reference").alias("_l_reference"), F.col("waybill").alias("_l_waybill"),
        F.col("pn").alias("_l_pn"), F.col("status").alias("_l_status"),
        F.coalesce(F.col("qty"), _zero()).alias("_p"),
        F.coalesce(F.col("revised_qty"), _zero()).alias("_b0"),
        F.coalesce(F.col("volume"), F.lit(0)).alias("_v0"),
        F.lit(True).alias("_found"),
    )
    known = scans.filter(F.col("line_id") != 0).join(target, "line_id", "left")
    same_key = (
        (F.col("reference") == F.col("_l_reference"))
        & (F.col("waybill") == F.col("_l_waybill"))
        & (F.col("pn") == F.col("_l_pn"))
    )
    reason = (
        F.when(F.col("_found").isNull(), F.lit("unknown_id"))
        .when(true_or_false(F.col("_l_status") == "E"), F.lit("deleted_line"))
        .when(~true_or_false(same_key), F.lit("key_mismatch"))
    )
    known = known.withColumn("reason", reason).withColumn(
        "outcome", F.when(F.col("reason").isNotNull(), F.lit("rejected")).otherwise(F.lit("allocated"))
    ).drop("_l_reference", "_l_waybill", "_l_pn", "_l_status", "_found")
    new = scans.filter(F.col("line_id") == 0).select(
        "*",
        F.lit(None).cast(schemas.QTY).alias("_p"), F.lit(None).cast(schemas.QTY).alias("_b0"),
        F.lit(None).cast("int").alias("_v0"),
        F.lit(None).cast("string").alias("reason"), F.lit("new_line").alias("outcome"),
    )
    return known.unionByName(new)


def scan_rejects(scans: DataFrame, lines: DataFrame) -> DataFrame:
    """Scans that cannot be posted, with their full input row and the reason."""
    return classify_scans(scans, lines).filter(F.col("outcome") == "rejected").select(
        *scans.columns, "reason"
    )


def allocate_scans(scans: DataFrame, lines: DataFrame, excess: str = "cumulative") -> DataFrame:
    """Split each scan into standard, excess and undeclared quantities in arrival order.

    Returns every input scan column plus ``outcome``, ``reason``,
    ``counted_before`` (B), the three shares, ``labels`` ('F', 'N', 'L' or
    'NL') and ``running_volume`` (the line's stored volume and scan volumes up
    to this scan). Rejected scans carry NULL quantities and labels; new-line
    scans are undeclared in full.
    """
    return allocate_classified(classify_scans(scans, lines), excess)


def allocate_classified(tagged: DataFrame, excess: str = "cumulative", lowered: DataFrame | None = None) -> DataFrame:
    """``allocate_scans`` over the output of ``classify_scans``.

    ``lowered`` (``line_id``, ``_less``) takes quantities off the opening balances of its lines.

    The classified scans are read twice (rows and per-block totals); a job
    that publishes them first reads a written table twice instead of
    repeating the join with the line table.
    """
    if excess not in ("cumulative", "incremental"):
        raise ValueError("excess must be 'cumulative' or 'incremental'")
    accepted = F.col("outcome") == "allocated"
    counted = tagged.withColumn("_acc_qty", F.when(accepted, F.col("qty"))).withColumn(
        "_acc_vol", F.when(accepted, F.col("volume")))
    running = running_aggregates(
        counted, ["line_id"], "seq",
        [("_acc_qty", "_earlier", "sum", False), ("_acc_vol", "_vol", "max", True)], per_key=lowered,
    )
    opening = F.col("_b0") if lowered is None else F.col("_b0") - F.coalesce(F.col("_less"), _zero())
    is_new = F.col("outcome") == "new_line"
    q, p = F.col("qty"), F.col("_p")
    b = (opening + F.coalesce(F.col("_earlier"), _zero())).cast(schemas.QTY)
    d = b + q - p
    undeclared_case, standard_case, full_case = p <= 0, d <= 0, d >= q
    full_excess = d if excess == "cumulative" else q

    def share(allocated_value: Column, new_value: Column) -> Column:
        return F.when(accepted, allocated_value).when(is_new, new_value).cast(schemas.QTY)

    return running.select(
        *tagged.columns,
        share(b, _zero()).alias("counted_before"),
        share(F.when(undeclared_case | full_case, _zero()).when(standard_case, q).otherwise(q - d), _zero())
        .alias("standard_qty"),
        share(F.when(undeclared_case | standard_case, _zero()).when(full_case, full_excess).otherwise(d), _zero())
        .alias("excess_qty"),
        share(F.when(undeclared_case, q).otherwise(_zero()), q).alias("undeclared_qty"),
        F.when(accepted, F.when(undeclared_case, "F").when(standard_case, "N").when(full_case, "L")
               .otherwise("NL")).when(is_new, F.lit("F")).alias("labels"),
        F.when(accepted, F.greatest(F.col("_v0"), F.coalesce(F.col("_vol"), F.lit(0))))
        .when(is_new, F.col("volume")).alias("running_volume"),
    ).drop("_acc_qty", "_acc_vol")


def allocation_report(allocated: DataFrame) -> DataFrame:
    """The per-scan allocation columns of ``allocate_scans``."""
    return allocated.select(
        "seq", "line_id", "outcome", "counted_before", "standard_qty", "excess_qty", "undeclared_qty", "labels"
    )


def _user_token() -> Column:
    return strip_ws(F.col("user_id"))


def undeclared_lines(scans: DataFrame, start_id: int, now: dt.datetime) -> DataFrame:
    """One new line per scan with ``line_id`` 0, even when its key exists or repeats.

    Ids run consecutively after ``start_id`` in arrival order. The line expects
    nothing and has counted the scan as undeclared; its label is 'F' even
    when damaged, and its class is not stored.
    """
    now_col = ntz(now)
    new = scans.filter(F.col("line_id") == 0)
    numbered = assign_consecutive_ids(new, "seq", start_id, "id")
    q = _q("qty")
    token = _user_token()
    return numbered.select(
        "seq", "id",
        strip_ws("reference").alias("reference"), strip_ws("waybill").alias("waybill"), "pn",
        "description", "position", F.lit(None).cast("string").alias("class_code"),
        _zero().alias("qty"), q.alias("revised_qty"), _zero().alias("standard_qty"), _zero().alias("excess_qty"),
        q.alias("undeclared_qty"),
        F.when(true_or_false(F.col("damaged")), q).otherwise(_zero()).alias("damaged_qty"),
        "volume", "operator_id",
        F.lit("F").alias("print_flag"), F.lit("F").alias("label_type"),
        F.when(F.coalesce(token, F.lit("")) != "", F.array(token)).otherwise(F.array().cast("array<string>"))
        .alias("user_ids"),
        F.lit("I").alias("status"), now_col.alias("started_at"), now_col.alias("created_at"),
        now_col.alias("updated_at"),
    )


def scan_log_rows(allocated: DataFrame, new_lines: DataFrame, now: dt.datetime) -> DataFrame:
    """Label rows for a batch of allocated scans: one per scan, two for a split.

    A split gives part 1 'N' (its standard share) and part 2 'L' (the excess);
    every row of a damaged scan is labelled 'A' and carries the whole scan as
    damage. New-line scans point at the lines ``undeclared_lines`` opened.
    """
    now_col = ntz(now)
    # Only counts that opened a line look for its id; all others stay where they are.
    opened = allocated.filter(F.col("outcome") == "new_line").join(
        new_lines.select("seq", F.col("id").alias("_new_id")), "seq", "left")
    posted = allocated.filter(F.col("outcome") == "allocated").withColumn(
        "_new_id", F.lit(None).cast("long")).unionByName(opened)
    q = _q("qty")
    damaged = true_or_false(F.col("damaged"))

    def part(n: int, label: Column, revised: Column, std: Column, exc: Column, und: Column) -> Column:
        return F.struct(
            F.lit(n).alias("part"), label.alias("_label"), revised.cast(schemas.QTY).alias("revised_qty"),
            std.cast(schemas.QTY).alias("standard_qty"), exc.cast(schemas.QTY).alias("excess_qty"),
            und.cast(schemas.QTY).alias("undeclared_qty"),
        )

    split = F.col("labels") == "NL"
    single_label = F.col("labels")
    parts = F.when(
        split,
        F.array(
            part(1, F.lit("N"), F.col("standard_qty"), F.col("standard_qty"), _zero(), _zero()),
            part(2, F.lit("L"), F.col("excess_qty"), _zero(), F.col("excess_qty"), _zero()),
        ),
    ).otherwise(
        F.array(part(1, single_label, q, F.col("standard_qty"), F.col("excess_qty"), F.col("undeclared_qty")))
    )
    exploded = posted.select("*", F.inline(parts).alias(
        "part", "_label", "_rev", "_std", "_exc", "_und"))
    return exploded.select(
        "seq", "part",
        F.coalesce(F.col("_new_id"), F.col("line_id")).alias("line_id"),
        strip_ws("reference").alias("reference"), strip_ws("waybill").alias("waybill"),
        strip_ws("pn").alias("pn"), "description", "position", "class_code",
        F.when(damaged, F.lit("A")).otherwise(F.col("_label")).alias("label_type"),
        q.alias("qty"), F.col("_rev").alias("revised_qty"), q.alias("released_qty"),
        F.col("_std").alias("standard_qty"), F.col("_exc").alias("excess_qty"),
        F.col("_und").alias("undeclared_qty"),
        F.when(damaged, q).otherwise(_zero()).alias("damaged_qty"),
        F.col("running_volume").cast("int").alias("volume"),
        "operator_id",
        _user_token().try_cast("bigint").alias("user_id"),
        F.lit("F").alias("print_flag"), F.lit(0).alias("print_qty"), F.lit("I").alias("status"),
        now_col.alias("created_at"), now_col.alias("started_at"), now_col.alias("updated_at"),
    )


def post_scans(lines: DataFrame, allocated: DataFrame, now: dt.datetime, every: bool = False) -> DataFrame:
    """Posted state of every line with at least one accepted scan.

    Balances grow by the scans' sums; damage grows only when a scan is damaged;
    volume keeps the maximum and the start time the first stamp. The latest
    scan sets description, bin, class and label ('A' if damaged, else 'N').
    New operator tokens are appended to ``user_ids`` in arrival order after the
    stored tokens (without the placeholder '0').

    With ``every`` the other lines come too, as they are, and ``posted`` tells
    them apart. That gives the next line table in one pass over the lines.

    ``allocated`` is read twice (balances and tokens); pass a written table
    (as the posting job does) rather than an unmaterialized allocation plan.
    """
    now_col = ntz(now)
    acc = allocated.filter(F.col("outcome") == "allocated")
    damaged = true_or_false(F.col("damaged"))
    sums = acc.groupBy("line_id").agg(
        F.sum("qty").alias("_add_rev"),
        F.sum("standard_qty").alias("_add_std"),
        F.sum("excess_qty").alias("_add_exc"),
        F.sum("undeclared_qty").alias("_add_und"),
        F.sum(F.when(damaged, F.col("qty"))).alias("_add_dmg"),
        F.max("volume").alias("_max_vol"),
        F.max_by(F.struct("description", "position", "class_code", damaged.alias("_dmg")), "seq").alias("_last"),
    )
    # New user tokens, reduced to one row per (line, token) before gathering,
    # so a line's list is bounded by its distinct users.
    tokens = (
        acc.select("line_id", "seq", _user_token().alias("_tok"))
        .filter(F.col("_tok").isNotNull() & (F.col("_tok") != ""))
        .groupBy("line_id", "_tok").agg(F.min("seq").alias("_first"))
        .groupBy("line_id").agg(F.sort_array(F.collect_list(F.struct("_first", "_tok"))).alias("_toks"))
    )
    joined = lines.join(sums.withColumnRenamed("line_id", "id"), "id", "left" if every else "inner") \
        .join(tokens.withColumnRenamed("line_id", "id"), "id", "left")
    stored = F.filter(F.coalesce(F.col("user_ids"), F.array().cast("array<string>")), lambda t: t != "0")
    new_tokens = F.transform(F.coalesce(F.col("_toks"), F.array()), lambda s: s["_tok"])

    def plus(c: str, add: str) -> Column:
        return (F.coalesce(F.col(c), _zero()) + F.coalesce(F.col(add), _zero())).cast(schemas.QTY)

    new = {
        "description": F.col("_last.description"),
        "position": F.col("_last.position"),
        "class_code": F.col("_last.class_code"),
        "revised_qty": plus("revised_qty", "_add_rev"),
        "standard_qty": plus("standard_qty", "_add_std"),
        "excess_qty": plus("excess_qty", "_add_exc"),
        "undeclared_qty": plus("undeclared_qty", "_add_und"),
        "damaged_qty": F.when(F.col("_add_dmg").isNotNull(), plus("damaged_qty", "_add_dmg"))
        .otherwise(F.col("damaged_qty")),
        "volume": F.greatest(F.coalesce(F.col("volume"), F.lit(0)), F.col("_max_vol")).cast("int"),
        "print_flag": F.lit("F"),
        "label_type": F.when(F.col("_last._dmg"), F.lit("A")).otherwise(F.lit("N")),
        "started_at": F.coalesce(F.col("started_at"), now_col),
        "user_ids": F.concat(stored, F.array_except(new_tokens, stored)),
        "status": F.lit("A"),
        "updated_at": now_col,
    }
    if not every:
        return joined.select(*[new[c].alias(c) if c in new else F.col(c) for c in POSTED_LINE])
    posted = F.col("_last").isNotNull()
    return joined.select(*[F.when(posted, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c)
                           for c in lines.columns], posted.alias("posted"))


def replace_rows(table: DataFrame, changed: DataFrame, key: str = "id") -> DataFrame:
    """The table with the rows of ``changed`` (same columns) replacing those with the same key.

    One left join reads each side once. Keys of ``changed`` are unique and stand in the table.
    """
    row = F.struct(*[c for c in table.columns if c != key]).alias("_row")
    joined = table.join(changed.select(key, row), key, "left")
    return joined.select(*[
        F.col(c) if c == key else F.when(F.col("_row").isNotNull(), F.col("_row")[c]).otherwise(F.col(c)).alias(c)
        for c in table.columns])


def join_few(table: DataFrame, few: DataFrame, key: str = "id") -> DataFrame:
    """Left join of a large table with ``few``, which has rows for a small part of its keys.

    The hashes of those keys set bits in a broadcast table of bounded size. Rows
    whose bit is not set have no match and are not shuffled; the others are
    joined by key. With very many keys most bits are set and most rows are joined.
    """
    place = F.xxhash64(F.col(key).try_cast(table.schema[key].dataType))
    word, bit = place.bitwiseAND(F.lit(KEY_WORDS - 1)), F.shiftrightunsigned(place, 58).cast("int")
    marks = few.groupBy(word.alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_marks"))
    looked_up = table.withColumn("_word", word).join(F.broadcast(marks), "_word", "left")
    may_match = F.coalesce(F.bit_get("_marks", bit) == 1, F.lit(False))
    joined = looked_up.filter(may_match).select(*table.columns).join(few, key, "left")
    return looked_up.filter(~may_match).select(*table.columns).unionByName(joined, allowMissingColumns=True)


def cancel_scans(lines: DataFrame, scan_log: DataFrame, log_ids: DataFrame, now: dt.datetime,
                 materialize: Materialize = as_is) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cancel listed label rows (column ``log_id``).

    A listed live row subtracts its five quantities (NULL as 0) from its line;
    several rows of one line subtract their sum. Every listed row, deleted ones
    included, is marked 'E' with the timestamp, so a repeat only refreshes it.
    Later scans are not reallocated. Returns ``(next_lines, next_scan_log,
    changed_lines)``. ``materialize`` may write what several outputs read: the
    listed ids, the changes per line, and the next lines. The first two are
    mostly small; once written their size is known, so Spark need not shuffle
    the tables that they are joined to.
    """
    now_col = ntz(now)
    listed = materialize(log_ids.select(F.col("log_id").alias("id")).distinct(), "listed_labels").withColumn(
        "_listed", F.lit(True))
    marked = join_few(scan_log, listed)
    live_listed = marked.filter(F.col("_listed").isNotNull() & is_live("status"))
    delta = live_listed.groupBy(F.col("line_id").alias("id")).agg(
        *[F.sum(F.coalesce(F.col(c), _zero())).alias(f"_d_{c}") for c in QUANTITIES]
    )
    next_lines, changed = _apply_delta(lines, materialize(delta, "line_changes"), -1, materialize)
    next_log = marked.select(
        *[F.when(F.col("_listed").isNotNull(), F.lit("E")).otherwise(F.col("status")).alias("status")
          if c == "status" else
          F.when(F.col("_listed").isNotNull(), now_col).otherwise(F.col("updated_at")).alias("updated_at")
          if c == "updated_at" else F.col(c) for c in scan_log.columns]
    )
    return next_lines, next_log, changed


def _apply_delta(lines: DataFrame, delta: DataFrame, sign: int, materialize: Materialize
                 ) -> tuple[DataFrame, DataFrame]:
    """All lines with the quantities moved by ``delta`` (NULL as 0) where it has the line, and those lines alone."""
    touched = F.col(f"_d_{QUANTITIES[0]}").isNotNull()
    moved = materialize(lines.join(delta, "id", "left").select(*[
        F.when(touched, F.coalesce(F.col(c), _zero()) + F.lit(sign) * F.col(f"_d_{c}")).otherwise(F.col(c))
        .cast(schemas.QTY).alias(c) if c in QUANTITIES else F.col(c) for c in lines.columns],
        touched.alias("_touched")), "receipt_lines")
    return moved.select(*lines.columns), moved.filter("_touched").select(*lines.columns)


def recounted_labels(scan_log: DataFrame, classified: DataFrame) -> DataFrame:
    """``scan_log`` with a flag ``cancelled`` on the live label rows of every shipment that a batch of counts names.

    ``classified`` is the output of ``classify_scans``; rejected counts name no shipment.
    """
    named = classified.filter(F.col("outcome") != "rejected").select("reference", "waybill").distinct().withColumn(
        "_named", F.lit(True))
    return scan_log.join(named, ["reference", "waybill"], "left").select(
        *scan_log.columns, (F.col("_named").isNotNull() & is_live("status")).alias("cancelled"))


def cancelled_changes(flagged: DataFrame) -> DataFrame:
    """Per line, the number of cancelled label rows and the quantities that they take off it (``_d_`` columns)."""
    return flagged.filter("cancelled").groupBy(F.col("line_id").alias("id")).agg(
        F.count(F.lit(1)).alias("cancelled_rows"),
        *[F.sum(F.coalesce(F.col(c), _zero())).alias(f"_d_{c}") for c in QUANTITIES])


def after_cancelling(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """All lines, with the quantities of ``cancelled_changes`` taken off (NULL as 0) where there are any."""
    return lines.join(changes.drop("cancelled_rows"), "id", "left").select(*[
        F.when(F.col(f"_d_{c}").isNull(), F.col(c)).otherwise(
            F.coalesce(F.col(c), _zero()) - F.col(f"_d_{c}")).cast(schemas.QTY).alias(c)
        if c in QUANTITIES else F.col(c) for c in lines.columns])


def restore_scans(lines: DataFrame, scan_log: DataFrame, log_ids: DataFrame, now: dt.datetime,
                  materialize: Materialize = as_is) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Restore cancelled label rows (column ``log_id``).

    A listed row succeeds when it is marked 'E' and its line exists: its five
    quantities go back onto the line and it is marked 'A' with the timestamp.
    Live, NULL-status, unknown or orphaned rows fail and change nothing.
    Returns ``(next_lines, next_scan_log, changed_lines, results)`` where
    results has ``log_id``, ``restored`` and ``line_id`` (NULL on failure).
    ``materialize`` may write what several outputs read, as in ``cancel_scans``.
    """
    now_col = ntz(now)
    commands = log_ids.select("log_id").distinct()
    candidates = (
        scan_log.filter(F.col("status") == "E")
        .join(lines.select(F.col("id").alias("line_id")), "line_id", "left_semi")
        .select(F.col("id").alias("log_id"), "line_id", *QUANTITIES)
    )
    ok = materialize(commands.join(candidates, "log_id"), "restored_labels")
    results = commands.join(ok.select("log_id", "line_id"), "log_id", "left").select(
        "log_id", F.col("line_id").isNotNull().alias("restored"), "line_id"
    )
    delta = ok.groupBy(F.col("line_id").alias("id")).agg(
        *[F.sum(F.coalesce(F.col(c), _zero())).alias(f"_d_{c}") for c in QUANTITIES]
    )
    next_lines, changed = _apply_delta(lines, materialize(delta, "line_changes"), 1, materialize)
    flags = ok.select(F.col("log_id").alias("id"), F.lit(True).alias("_ok"))
    next_log = join_few(scan_log, flags).select(
        *[F.when(F.col("_ok").isNotNull(), F.lit("A")).otherwise(F.col("status")).alias("status")
          if c == "status" else
          F.when(F.col("_ok").isNotNull(), now_col).otherwise(F.col("updated_at")).alias("updated_at")
          if c == "updated_at" else F.col(c) for c in scan_log.columns]
    )
    return next_lines, next_log, changed, results


def rebuild_balances(lines: DataFrame, scan_log: DataFrame) -> DataFrame:
    """The five quantities of every line that is not deleted, recounted from its live labels in order of their ids.

    Each label acts as one accepted count from an empty line, so the split
    between standard and excess no longer remembers cancelled labels. Lines
    without labels get zeros. ``changed`` tells whether a stored value differs.
    """
    kept = lines.filter(not_deleted("status")).select(
        F.col("id").alias("line_id"), F.coalesce(F.col("qty"), _zero()).alias("_p"))
    counts = scan_log.filter(is_live("status")).select(
        "line_id", F.col("id").alias("seq"), F.coalesce(F.col("revised_qty"), _zero()).alias("qty"),
        (F.col("label_type") == "A").alias("damaged"), F.lit(0).alias("volume"), _zero().alias("_b0"), F.lit(0).alias("_v0"),
        F.lit("allocated").alias("outcome")).join(kept, "line_id")
    shares = allocate_classified(counts).groupBy(F.col("line_id").alias("id")).agg(
        F.sum("qty").alias("_revised_qty"), *[F.sum(c).alias(f"_{c}") for c in QUANTITIES[1:4]],
        F.sum(F.when(F.col("damaged"), F.col("qty"))).alias("_damaged_qty"))
    stored = lines.filter(not_deleted("status")).select("id", *QUANTITIES).join(shares, "id", "left")
    differs = [F.coalesce(F.col(c), _zero()) != _q(F.coalesce(F.col(f"_{c}"), _zero())) for c in QUANTITIES]
    return stored.select("id", *[_q(F.coalesce(F.col(f"_{c}"), _zero())).alias(c) for c in QUANTITIES],
                         reduce(or_, differs).alias("changed"))


def with_balances(lines: DataFrame, balances: DataFrame) -> DataFrame:
    """``lines`` with the quantities of ``balances`` where it has the line."""
    new = balances.select("id", F.struct(*QUANTITIES).alias("_new"))
    return lines.join(new, "id", "left").select(*[
        F.coalesce(F.col("_new")[c], F.col(c)).alias(c) if c in QUANTITIES else F.col(c) for c in lines.columns])
