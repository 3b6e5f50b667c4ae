"""Streaming jobs over folders of arriving Parquet files.

Each job reads its source folder as a file stream with a declared schema,
checkpoints to a folder of its own and runs until the available input is
processed (``availableNow``), so a stop and restart from the checkpoint
neither loses nor repeats input.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard import schemas
from dockyard.functions.predicates import as_timestamp, between, is_live
from dockyard.operators import ledger
from dockyard.operators.movements import normalize_movements


def _source(spark: SparkSession, schema, path: str, files_per_batch: int | None) -> DataFrame:
    # By default Spark skips files dated over a week before the newest one it has seen; late uploads must arrive too.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(writer, available_now: bool = True):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    query.awaitTermination()
    return query


def ingest_movements_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, now: dt.datetime,
                            files_per_batch: int | None = 1):
    """Append arriving placement events to the movement table with defaults filled.

    The sink is a Parquet folder written exactly once per micro-batch through
    the checkpointed file sink; nothing is deduplicated.
    """
    events = _source(spark, schemas.MOVEMENTS_RAW, source, files_per_batch)
    writer = (normalize_movements(events, now).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    return _run(writer)


def productivity_stream(spark: SparkSession, source: str, result: str, checkpoint: str, start, end,
                        files_per_batch: int | None = 1):
    """Keep per-user productivity current as label rows arrive.

    The streaming state holds one row per (user, part) with its row count and
    pieces, so distinct parts stay exact. After every micro-batch ``n`` the
    complete per-user table is written to ``result/batch_id=n``; a replayed
    micro-batch rewrites only its own folder. ``latest_result`` reads the
    newest complete table.
    """
    rows = _source(spark, schemas.SCAN_LOG, source, files_per_batch).filter(
        is_live("status") & between("created_at", as_timestamp(start), as_timestamp(end)))
    per_part = rows.groupBy("user_id", "pn").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("revised_qty").alias("_pieces"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("user_id").agg(
            F.sum("_rows").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_parts"),
            F.sum("_pieces").cast(schemas.SUM_QTY).alias("pieces"),
        ).write.mode("overwrite").parquet(f"{result.rstrip('/')}/batch_id={batch_id}")

    writer = (per_part.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    return _run(writer)


def latest_result(spark: SparkSession, result: str) -> DataFrame:
    """The newest complete table written by ``productivity_stream`` under ``result``."""
    versions = spark.read.parquet(result)
    newest = versions.agg(F.max("batch_id")).first()[0]
    return versions.filter(F.col("batch_id") == newest).drop("batch_id")


# Every so many micro-batches the balances of all lines are written, otherwise those of changed lines only.
FULL_BALANCES_EVERY = 50


def _balance_path(state: str, batch_id: int) -> str:
    return f"{state.rstrip('/')}/batch_id={batch_id}"


def _balances_before(spark: SparkSession, state: str, batch_id: int) -> DataFrame:
    """Each line's latest balance from before a micro-batch, since the last full table."""
    if not batch_id:
        return spark.createDataFrame([], "id long, counted decimal(18,4)")
    full = (batch_id - 1) // FULL_BALANCES_EVERY * FULL_BALANCES_EVERY
    changes = spark.read.option("basePath", state).parquet(*[_balance_path(state, k) for k in range(full, batch_id)])
    return changes.groupBy("id").agg(F.max_by("counted", "batch_id").alias("counted"))


def scan_allocation_stream(spark: SparkSession, source: str, lines: DataFrame, sink: str, checkpoint: str,
                           files_per_batch: int | None = 1, state: str | None = None):
    """Allocate counts arriving in ``seq`` order against static receipt lines.

    Every micro-batch runs the batch allocation (``ledger.allocate_scans``),
    so a hot line is split over blocks of arrival order just as in a batch
    job. Each line's counted balance is carried between micro-batches as
    changes: micro-batch ``n`` writes the lines it moved under
    ``state/batch_id=n``, and a line's latest change is its balance. Now and then
    all balances are written, so a batch reads a bounded number of folders.
    Allocations go to
    ``sink/batch_id=n``. Both writes overwrite their folder, so a micro-batch
    replayed after a failure replaces its output instead of repeating it, and
    the query checkpoint decides which batches still have to run.
    """
    state = state or f"{checkpoint.rstrip('/')}_line_balances"
    base_lines = lines.select("id", "reference", "waybill", "pn", "status", "qty", "revised_qty", "volume")

    def process(batch: DataFrame, batch_id: int) -> None:
        prior = _balances_before(spark, state, batch_id)
        # Only the lines this micro-batch names take part; their balance is the
        # carried one when the stream has counted them before.
        named = batch.select(F.col("line_id").alias("id")).filter(F.col("id") != 0).distinct()
        opening = base_lines.join(named, "id", "left_semi").join(prior, "id", "left").withColumn(
            "revised_qty", F.coalesce(F.col("counted"), F.col("revised_qty"))).drop("counted")
        out = f"{sink.rstrip('/')}/batch_id={batch_id}"
        ledger.allocation_report(ledger.allocate_scans(batch, opening)).write.mode("overwrite").parquet(out)
        accepted = spark.read.parquet(out).filter(F.col("outcome") == "allocated").select("seq", "line_id")
        moved = (
            batch.select("seq", "qty").join(accepted, "seq")
            .groupBy(F.col("line_id").alias("id")).agg(F.sum("qty").alias("_add"))
        )
        touched = moved.join(opening.select("id", F.coalesce("revised_qty", F.lit(0)).alias("_open")), "id").select(
            "id", (F.col("_open") + F.col("_add")).cast(schemas.QTY).alias("counted"))
        if batch_id and batch_id % FULL_BALANCES_EVERY == 0:
            touched = prior.join(touched.select("id"), "id", "left_anti").unionByName(touched)
        touched.write.mode("overwrite").parquet(_balance_path(state, batch_id))

    writer = (_source(spark, schemas.SCANS, source, files_per_batch).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(process))
    return _run(writer)
