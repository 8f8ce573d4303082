"""Data-quality checks that report and never stop a run.

A check is a name and a Boolean column that is true on a violating row. All
checks of one table are counted in a single aggregate, so the table is scanned
once however many checks it has; the wide result is then unpivoted into one
row per check.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class TooFewRows(ValueError):
    """A step needs more rows, classes or features than it was given."""


def check_table(df: DataFrame, table_name: str, checks: Mapping[str, Column]) -> DataFrame:
    """One row per check: ``table_name, check_name, n_rows, violations, passed``."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}") for i, cond in enumerate(checks.values())]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{name}', c{i}" for i, name in enumerate(checks))
    long = wide.selectExpr("n_rows", f"stack({len(checks)}, {pairs}) as (check_name, violations)")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "check_name",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("violations").cast("bigint").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


def run_checks(tables: Mapping[str, tuple[DataFrame, Mapping[str, Column]]]) -> DataFrame:
    """Checks over several tables, one scan per table, one result row per check."""
    out = None
    for name, (df, checks) in tables.items():
        part = check_table(df, name, checks)
        out = part if out is None else out.unionByName(part)
    return out


def not_null(*cols: str) -> Column:
    """Violation when any listed column is null."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def below(col: str, lo: float) -> Column:
    """Violation when the value is under ``lo``; null is not a violation."""
    return F.col(col) < F.lit(lo)


def not_allowed(col: str, values: list) -> Column:
    """Violation when the value is null or outside ``values``."""
    return F.col(col).isNull() | ~F.col(col).isin(values)


def require_min_rows(df: DataFrame, n: int, label: str | None = None, classes: int = 2) -> int:
    """Raise unless ``df`` has ``n`` rows (and ``classes`` labels); returns the row count."""
    aggs = [F.count(F.lit(1)).alias("n")]
    if label:
        aggs.append(F.count_distinct(label).alias("k"))
    row = df.agg(*aggs).first()
    if row["n"] < n:
        raise TooFewRows(f"need at least {n} rows, got {row['n']}")
    if label and row["k"] < classes:
        raise TooFewRows(f"need {classes} classes of {label}, got {row['k']}")
    return row["n"]
