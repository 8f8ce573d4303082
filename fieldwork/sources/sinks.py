"""Writers for job output: Parquet tables, headed CSV and new snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (replacing that path) and return the table read back.

    Reading back cuts the lineage: later steps start from the written files, so a
    lost executor costs a re-read instead of a recomputation of the whole plan.
    The path must not be one the plan of ``df`` reads from.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV, no index column; values with commas or quotes are quoted, quotes doubled."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )
