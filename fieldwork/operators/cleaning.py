"""Table cleaning: the food tallies, exact-duplicate audits, imputation and schema conforming."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.cleaning import (
    FOOD_NAME_RECODES,
    NUMBER_WORD_RECODES,
    coerce_numeric,
    is_alphabetic,
    missing,
    nan_to_null,
    parse_mixed_dates,
    recode_values,
)
from . import quality


def clean_food_tallies(raw: DataFrame) -> DataFrame:
    """Typed tallies: parsed ``sale_date``, recoded ``food_item``, numeric ``n_items``.

    One output row per input row; values outside the recodes pass unchanged.
    """
    return raw.select(
        F.col("entry_id").cast("bigint").alias("entry_id"),
        parse_mixed_dates("date_text").alias("sale_date"),
        recode_values("food_item", FOOD_NAME_RECODES).alias("food_item"),
        coerce_numeric(recode_values("n_items", NUMBER_WORD_RECODES)).alias("n_items"),
    )


def food_checks(clean: DataFrame) -> DataFrame:
    """The three checks on cleaned tallies: dates present, names alphabetic, counts non-negative."""
    return quality.check_table(
        clean,
        "food_counts",
        {
            "sale_date_not_null": F.col("sale_date").isNull(),
            "food_item_alphabetic": ~is_alphabetic("food_item"),
            "n_items_non_negative": quality.below("n_items", 0),
        },
    )


def total_by_item(clean: DataFrame, key: str = "food_item", value: str = "n_items", date: str = "sale_date") -> DataFrame:
    """Rows with a date and a key, summed per exact key; an all-null group totals 0."""
    return (
        clean.where(F.col(date).isNotNull() & F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.coalesce(F.sum(value), F.lit(0.0)).cast("double").alias("total"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One whole row for each value of ``key``, null included.

    ``dropDuplicates`` picks every column by an aggregate of its own. With dozens of
    columns that code is too long for the JVM to compile, and takes many times longer.
    """
    place = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return df.withColumn("_place", place).where("_place = 1").drop("_place")


def dedupe_audit(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drop exact duplicate rows, then incomplete ones, with counts at each stage.

    Returns ``(clean_rows, audit)``; the audit is one row of ``rows_in,
    duplicates, missing_cells, incomplete, rows_out``. NaN counts as missing and
    equals NaN when comparing rows (Spark's grouping already treats NaN = NaN).
    """
    cols = df.columns
    float_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}

    def cell_missing(c):
        return missing(c) if c in float_cols else F.col(c).isNull()

    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    n_missing = sum((cell_missing(c).cast("int") for c in cols), F.lit(0))
    per_row = distinct.select("*", n_missing.alias("_missing"))
    audit = per_row.agg(
        F.sum("_copies").cast("bigint").alias("rows_in"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("duplicates"),
        F.coalesce(F.sum("_missing"), F.lit(0)).cast("bigint").alias("missing_cells"),
        F.count_if(F.col("_missing") > 0).cast("bigint").alias("incomplete"),
        F.count_if(F.col("_missing") == 0).cast("bigint").alias("rows_out"),
    )
    clean = per_row.where(F.col("_missing") == 0).select(*cols)
    return clean, audit


def impute_mean(df: DataFrame, cols: list[str], key: str) -> tuple[DataFrame, DataFrame]:
    """Fill null and NaN with each column's mean of present values.

    The means are one aggregate row, cross-joined as a single broadcast row.
    Returns ``(filled, report)``, the report holding missing counts per column
    before and after.
    """
    stats = df.agg(
        *[F.avg(nan_to_null(c)).alias(f"mean_{c}") for c in cols],
        *[F.count_if(missing(c)).alias(f"miss_{c}") for c in cols],
    )
    joined = df.crossJoin(F.broadcast(stats))
    filled = joined.select(
        key, *[F.coalesce(nan_to_null(c), F.col(f"mean_{c}")).alias(c) for c in cols]
    )
    after = filled.agg(*[F.count_if(missing(c)).alias(f"after_{c}") for c in cols])
    pairs = ", ".join(f"'{c}', miss_{c}, after_{c}" for c in cols)
    report = stats.crossJoin(after).selectExpr(
        f"stack({len(cols)}, {pairs}) as (column_name, missing_before, missing_after)"
    )
    return filled, report


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns with no present value (null, or NaN for floating columns), found in one aggregate."""
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    present = df.agg(*[F.count(nan_to_null(c) if c in floats else F.col(c)).alias(c) for c in df.columns]).first()
    return df.select(*[c for c in df.columns if present[c] > 0])


def project(df: DataFrame, keep: list[str] | None = None, rename: dict[str, str] | None = None, drop: list[str] | None = None) -> DataFrame:
    """Select ``keep`` (all when None), then rename and drop columns; unknown names fail naming them."""
    wanted = [*(keep or []), *(rename or {}), *(drop or [])]
    absent = [c for c in wanted if c not in df.columns]
    if absent:
        raise ValueError("unknown columns: " + ", ".join(absent))
    out = df.select(*keep) if keep else df
    out = out.withColumnsRenamed(rename) if rename else out
    return out.drop(*drop) if drop else out
