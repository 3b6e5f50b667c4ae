"""The user dimension: listings, lookups, saves and blocks.

No credential is ever carried: the dimension holds a ``has_password`` flag.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockyard.functions.predicates import is_live, ntz, true_or_false
from dockyard.functions.sequencing import assign_consecutive_ids


def list_users(users: DataFrame) -> DataFrame:
    """Id, name and type of live users, by name."""
    return users.filter(is_live("status")).select("id", "name", "user_type").orderBy("name")


def export_sync_users(users: DataFrame) -> DataFrame:
    """Live users with a password set, for synchronisation; no credential is output."""
    return users.filter(is_live("status") & true_or_false(F.col("has_password"))).select(
        "id", "name", "user_type"
    )


def lookup_users(names: DataFrame, users: DataFrame) -> DataFrame:
    """Per requested name (column ``name``): the lowest-id live user of exactly that name.

    ``found`` tells whether a save would update an existing user rather than insert.
    """
    live = users.filter(is_live("status")).groupBy("name").agg(
        F.min_by(F.struct(F.col("id").alias("user_id"), "user_type"), F.col("id")).alias("_u")
    )
    return (
        names.select("name").distinct()
        .join(live, "name", "left")
        .select("name", F.col("_u").isNotNull().alias("found"), "_u.user_id", "_u.user_type")
    )


def save_users(users: DataFrame, commands: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Apply save commands (``cmd``, ``mode``, ``id``, ``name``, ``user_type``) in ``cmd`` order.

    ``insert`` appends a user with status 'I' and a new id, without a duplicate
    check; ``update`` sets the type where both id and name match (any status);
    other modes are rejected. Returns ``(next_users, actions)`` where actions
    has one row per command: ``cmd`` and ``action``.
    """
    now_col = ntz(now)
    updates = commands.filter(F.col("mode") == "update")
    matched = (
        updates.alias("c")
        .join(users.select("id", "name").alias("u"),
              (F.col("c.id") == F.col("u.id")) & (F.col("c.name") == F.col("u.name")), "left_semi")
    )
    # The last matching update command per user sets its type.
    last_update = matched.groupBy("id", "name").agg(F.max_by("user_type", "cmd").alias("_new_type"))
    updated = (
        users.join(last_update, ["id", "name"], "left")
        .withColumn("_hit", F.col("_new_type").isNotNull())
        .select(
            "id", "name",
            F.when(F.col("_hit"), F.col("_new_type")).otherwise(F.col("user_type")).alias("user_type"),
            "has_password", "status",
            F.when(F.col("_hit"), now_col).otherwise(F.col("updated_at")).alias("updated_at"),
        )
    )
    inserts = commands.filter(F.col("mode") == "insert")
    start = users.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    new_users = assign_consecutive_ids(inserts, "cmd", int(start), "new_id").select(
        F.col("new_id").alias("id"), "name", "user_type", F.lit(False).alias("has_password"),
        F.lit("I").alias("status"), now_col.alias("updated_at"),
    )
    next_users = updated.unionByName(new_users)
    actions = (
        commands.join(matched.select("cmd", F.lit(True).alias("_m")), "cmd", "left")
        .select(
            "cmd",
            F.when(F.col("mode") == "insert", "inserted")
            .when((F.col("mode") == "update") & F.col("_m").isNotNull(), "updated")
            .when(F.col("mode") == "update", "no_match")
            .otherwise("rejected").alias("action"),
        )
    )
    return next_users, actions


def block_users(users: DataFrame, ids: DataFrame, now: dt.datetime) -> DataFrame:
    """Mark the listed users (column ``id``) deleted with the timestamp; unknown ids change nothing."""
    listed = ids.select("id").distinct().withColumn("_hit", F.lit(True))
    return (
        users.join(listed, "id", "left")
        .withColumn("status", F.when(F.col("_hit"), F.lit("E")).otherwise(F.col("status")))
        .withColumn("updated_at", F.when(F.col("_hit"), ntz(now))
                    .otherwise(F.col("updated_at")))
        .drop("_hit")
    )


def upkeep_users(users: DataFrame, commands: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply a day's user commands in ``seq`` order and keep a change history.

    Commands (``seq``, ``mode``, ``id``, ``name``, ``user_type``): 'insert'
    appends a user ('I', new id, no duplicate check); 'update' sets the type
    where id and name match; 'block' marks the user deleted. Other modes are
    rejected. Returns ``(next_users, actions, history)``; history has one row
    per changed field: ``id``, ``seq``, ``field``, ``old_value``,
    ``new_value``, ``changed_at``.
    """
    now_col = ntz(now)
    known = users.select("id", F.col("name").alias("_stored_name"))
    cmds = commands.join(known, "id", "left")
    matched = (F.col("mode") == "update") & true_or_false(F.col("name") == F.col("_stored_name"))
    blocked = (F.col("mode") == "block") & F.col("_stored_name").isNotNull()
    actions = cmds.select(
        "seq", "mode", "id",
        F.when(F.col("mode") == "insert", "inserted").when(matched, "updated").when(blocked, "blocked")
        .when(F.col("mode").isin("update", "block"), "no_match").otherwise("rejected").alias("action"),
        "user_type",
    )
    effective = actions.filter(F.col("action").isin("updated", "blocked"))
    # Per user and field, the changes in order; the old value is the previous change or the stored value.
    changes = effective.select(
        "id", "seq",
        F.when(F.col("action") == "updated", F.lit("user_type")).otherwise(F.lit("status")).alias("field"),
        F.when(F.col("action") == "updated", F.col("user_type")).otherwise(F.lit("E")).alias("new_value"),
    )
    stored = users.select("id", F.col("user_type").alias("_type0"), F.col("status").alias("_status0"))
    ordered = Window.partitionBy("id", "field").orderBy("seq")
    history = (
        changes.join(stored, "id")
        .withColumn("_prev", F.lag("new_value").over(ordered))
        .select(
            "id", "seq", "field",
            F.coalesce(F.col("_prev"), F.when(F.col("field") == "user_type", F.col("_type0"))
                       .otherwise(F.col("_status0"))).alias("old_value"),
            "new_value", now_col.alias("changed_at"),
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )
    final = changes.groupBy("id", "field").agg(F.max_by("new_value", "seq").alias("_v")).groupBy("id").agg(
        F.max(F.when(F.col("field") == "user_type", F.col("_v"))).alias("_type"),
        F.max(F.when(F.col("field") == "status", F.col("_v"))).alias("_status"),
    )
    touched = F.col("_type").isNotNull() | F.col("_status").isNotNull()
    updated = users.join(final, "id", "left").select(
        "id", "name", F.coalesce("_type", "user_type").alias("user_type"), "has_password",
        F.coalesce("_status", "status").alias("status"),
        F.when(touched, now_col).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    start = users.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    inserted = assign_consecutive_ids(commands.filter(F.col("mode") == "insert"), "seq", int(start), "new_id").select(
        F.col("new_id").alias("id"), "name", "user_type", F.lit(False).alias("has_password"),
        F.lit("I").alias("status"), now_col.alias("updated_at"),
    )
    return updated.unionByName(inserted), actions.select("seq", "id", "mode", "action"), history
