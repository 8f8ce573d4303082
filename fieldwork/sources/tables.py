"""Declared schemas of the raw tables and a checked Parquet reader.

Each raw table is one Parquet dataset named ``<table>.parquet`` inside a folder.
Reading checks the stored schema against the declared one before any data is
scanned, so a missing or mistyped column fails the job with its name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

V_COLS = [f"v{i}" for i in range(1, 29)]
FEATURES = V_COLS + ["amount"]

_TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "transactions": T.StructType(
        [
            T.StructField("txn_id", T.LongType()),
            T.StructField("card_id", T.LongType()),
            T.StructField("event_time", _TS),
            T.StructField("ingested_at", _TS),
            T.StructField("time_s", T.DoubleType()),
            T.StructField("clock", T.StringType()),
            *[T.StructField(c, T.DoubleType()) for c in V_COLS],
            T.StructField("amount", T.DoubleType()),
            T.StructField("class", T.IntegerType()),
        ]
    ),
    "grid_readings": T.StructType(
        [
            T.StructField("area", T.StringType()),
            T.StructField("valid_time", _TS),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("t2m", T.DoubleType()),
            T.StructField("loaded_at", _TS),
        ]
    ),
    "food_counts": T.StructType(
        [
            T.StructField("entry_id", T.LongType()),
            T.StructField("date_text", T.StringType()),
            T.StructField("food_item", T.StringType()),
            T.StructField("n_items", T.StringType()),
        ]
    ),
    "movies": T.StructType(
        [
            T.StructField("movie_id", T.LongType()),
            T.StructField("title", T.StringType()),
            T.StructField("genres", T.StringType()),
        ]
    ),
    "movie_factors": T.StructType(
        [
            T.StructField("movie_id", T.LongType()),
            T.StructField("factors", T.ArrayType(T.FloatType())),
            T.StructField("bias", T.FloatType()),
        ]
    ),
    "ratings": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("movie_id", T.LongType()),
            T.StructField("rating", T.DoubleType()),
            T.StructField("rated_at", T.LongType()),
        ]
    ),
    "user_actions": T.StructType(
        [
            T.StructField("action_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("movie_id", T.LongType()),
            T.StructField("action", T.StringType()),
            T.StructField("rating", T.DoubleType()),
            T.StructField("acted_at", _TS),
        ]
    ),
    "model_versions": T.StructType(
        [
            T.StructField("version_id", T.LongType()),
            T.StructField("model", T.StringType()),
            T.StructField("version", T.IntegerType()),
            T.StructField("stage", T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("created_at", _TS),
            T.StructField("source_run", T.StringType()),
        ]
    ),
    "metric_log": T.StructType(
        [
            T.StructField("log_id", T.LongType()),
            T.StructField("model", T.StringType()),
            T.StructField("version", T.IntegerType()),
            T.StructField("run_kind", T.StringType()),
            T.StructField("trial", T.IntegerType()),
            T.StructField("fold", T.IntegerType()),
            T.StructField("params", T.StringType()),
            T.StructField("metric", T.StringType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("logged_at", _TS),
        ]
    ),
    "report_drafts": T.StructType(
        [
            T.StructField("draft_id", T.LongType()),
            T.StructField("topic", T.StringType()),
            T.StructField("attempt", T.IntegerType()),
            T.StructField("created_at", _TS),
            T.StructField("text", T.StringType()),
        ]
    ),
    "agent_responses": T.StructType(
        [
            T.StructField("response_id", T.LongType()),
            T.StructField("draft_id", T.LongType()),
            T.StructField("kind", T.StringType()),
            T.StructField("created_at", _TS),
            T.StructField("text", T.StringType()),
        ]
    ),
    "search_results": T.StructType(
        [
            T.StructField("result_id", T.LongType()),
            T.StructField("draft_id", T.LongType()),
            T.StructField("engine", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("link", T.StringType()),
            T.StructField("content", T.StringType()),
            T.StructField("fetched_at", _TS),
        ]
    ),
}


class SchemaMismatch(ValueError):
    """A stored table lacks a required column or holds it with another type."""


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def check_schema(actual: T.StructType, required: T.StructType, table: str, columns: list[str] | None = None) -> None:
    """Fail naming every required column that is absent or has another type."""
    have = {f.name: f.dataType for f in actual.fields}
    wanted = [f for f in required.fields if columns is None or f.name in columns]
    problems = []
    for f in wanted:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_table(spark: SparkSession, folder: str, name: str, required: list[str] | None = None) -> DataFrame:
    """Read one raw table, checking the declared schema first.

    Parquet reads only the footer to resolve the schema, so the check runs
    before any row is scanned. ``required`` limits the check to some columns;
    later projections are pruned down to the scan by the optimizer.
    """
    df = spark.read.parquet(table_path(folder, name))
    if name in SCHEMAS:
        check_schema(df.schema, SCHEMAS[name], name, required)
    return df


def from_records(spark: SparkSession, rows: list[tuple], name: str) -> DataFrame:
    """A literal table with the declared schema of raw table ``name``."""
    return spark.createDataFrame(rows, SCHEMAS[name])
