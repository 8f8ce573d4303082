"""Keyed changes to interaction snapshots: upserts, first-write-wins lists and deletes.

Plain Parquet has no MERGE, so a batch of changes and the old snapshot are
combined per key into a new snapshot that is written to a new path. Changes
are replayed per key with aggregates, not row by row: the latest change
decides presence and value, and the creation time is the first add after the
latest removal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def epoch_to_ntz(c: str) -> F.Column:
    """Epoch seconds to a timestamp without time zone, independent of the session zone."""
    return F.expr(f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, {c})")


def replay(changes: DataFrame, keys: list[str], at: str, tie: str, is_add: F.Column, value: str | None = None) -> DataFrame:
    """Final state per key of a log of adds and removals, ordered by ``(at, tie)``.

    Returns ``keys, present, value, last_at, first_add_at, first_add_after_removal_at, removed``:
    ``present`` is whether the latest change is an add; ``removed`` whether
    any removal happened.
    """
    ch = changes.withColumn("_add", is_add)
    w = Window.partitionBy(*keys)
    last_removal = F.max(F.when(~F.col("_add"), F.struct(F.col(at).alias("a"), F.col(tie).alias("t")))).over(w)
    ch = ch.withColumn("_lr", last_removal)
    after = F.col("_add") & (F.col("_lr").isNull() | (F.struct(F.col(at).alias("a"), F.col(tie).alias("t")) > F.col("_lr")))
    vcol = F.col(value) if value else F.lit(None)
    agg = ch.groupBy(*keys).agg(
        F.max(F.struct(F.col(at).alias("a"), F.col(tie).alias("t"), F.col("_add").alias("add"), vcol.alias("v"))).alias("_last"),
        F.min(F.when(after, F.struct(F.col(at).alias("a"), F.col(tie).alias("t")))).alias("_first_after"),
        F.max(F.col("_lr").isNotNull()).alias("removed"),
    )
    return agg.select(
        *keys, F.col("_last.add").alias("present"), F.col("_last.v").alias("value"), F.col("_last.a").alias("last_at"),
        F.col("_first_after.a").alias("created_at"), "removed",
    )


def upsert_ratings(old: DataFrame, changes: DataFrame) -> DataFrame:
    """New ratings snapshot from old rows and rate/unrate changes.

    ``old``: ``user_id, movie_id, rating, created_at, updated_at``.
    ``changes``: ``user_id, movie_id, action, rating, acted_at, action_id``.
    Latest change wins; an unrate removes the pair; ``created_at`` is kept
    unless an unrate came since, then it is the first rate after it.
    """
    keys = ["user_id", "movie_id"]
    state = replay(changes, keys, "acted_at", "action_id", F.col("action") == "rate", "rating").withColumnRenamed(
        "created_at", "_created"
    )
    j = old.join(state, keys, "full_outer")
    changed = F.col("present").isNotNull()
    created = F.when(F.col("removed"), F.col("_created")).otherwise(F.coalesce(F.col("created_at"), F.col("_created")))
    return j.where(~changed | F.col("present")).select(
        *keys,
        F.when(changed, F.col("value")).otherwise(F.col("rating")).alias("rating"),
        F.when(changed, created).otherwise(F.col("created_at")).alias("created_at"),
        F.when(changed, F.col("last_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def list_snapshot(changes: DataFrame, keys: list[str], is_add: F.Column) -> DataFrame:
    """Pairs present after replaying adds and removals from an empty list, with ``added_at``."""
    state = replay(changes, keys, "acted_at", "action_id", is_add)
    return state.where(F.col("present")).select(*keys, F.col("created_at").alias("added_at"))
