"""Exact interpolated quantiles without gathering a group into one task.

Equal values are counted first, so ties cost nothing. The counts are range-sorted once
by group and value. Totals per group and partition show in which partition each wanted
rank lies, and only there are the counts summed row by row. Every group, whatever its
size, takes this one path.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.session import work_dir


def kth_values(df: DataFrame, keys: list[str], targets: DataFrame) -> DataFrame:
    """Value at 0-based rank ``_k`` of ``_x`` within each group of ``keys``.

    ``df`` holds ``keys`` and ``_x``; ``targets`` holds ``keys``, ``_t`` (a target
    id) and ``_k``. Returns ``keys, _t, _v``.
    """
    counts = df.groupBy(*keys, "_x").agg(F.count(F.lit(1)).alias("_c"))
    path = work_dir(df.sparkSession, "quantiles")
    counts.repartitionByRange(*keys, "_x").withColumn("_part", F.spark_partition_id()).write.parquet(path)
    counts = df.sparkSession.read.parquet(path)
    parts = counts.groupBy(*keys, "_part").agg(F.sum("_c").alias("_in"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_in").over(earlier), F.lit(0)))
    placed = targets.join(parts, keys).where((F.col("_k") >= F.col("_before")) & (F.col("_k") < F.col("_before") + F.col("_in")))
    placed = placed.select(*keys, "_part", "_t", (F.col("_k") - F.col("_before")).alias("_r"))
    upto = F.sum("_c").over(Window.partitionBy(*keys, "_part").orderBy("_x"))
    found = counts.withColumn("_upto", upto).join(placed, [*keys, "_part"])
    return found.where((F.col("_r") < F.col("_upto")) & (F.col("_r") >= F.col("_upto") - F.col("_c"))).select(*keys, "_t", F.col("_x").alias("_v"))


def exact_quantiles(df: DataFrame, value: str, probs: list[float], by: list[str] | None = None) -> DataFrame:
    """Quantiles by linear interpolation at position ``(n - 1) p`` per group.

    Returns ``by..., n, q0, q1, ...`` (one ``q`` per probability); NaN and null
    values are left out; ``n`` is 0 and the quantiles null for an empty group.
    """
    user_by = list(by or [])
    by = user_by + ["_all"]
    df = df.withColumn("_all", F.lit(0))
    base = df.select(*by, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    n = base.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).cache()
    tgt = []
    for i, p in enumerate(probs):
        pos = (F.col("n") - 1) * F.lit(p)
        tgt.append(n.select(*by, F.lit(2 * i).alias("_t"), F.floor(pos).cast("long").alias("_k")))
        tgt.append(n.select(*by, F.lit(2 * i + 1).alias("_t"), F.ceil(pos).cast("long").alias("_k")))
    targets = tgt[0]
    for t in tgt[1:]:
        targets = targets.unionByName(t)
    vals = kth_values(base, by, targets)
    wide = vals.groupBy(*by).pivot("_t", list(range(2 * len(probs)))).agg(F.first("_v"))
    out = n.join(wide, by, "left")
    if not user_by:
        # an empty table still gives one row with n = 0
        out = df.sparkSession.range(1).select(F.lit(0).alias("_all")).join(out, "_all", "left")
    cols = [*user_by, F.coalesce(F.col("n"), F.lit(0)).alias("n")]
    for i, p in enumerate(probs):
        frac = (F.col("n") - 1) * F.lit(p) - F.floor((F.col("n") - 1) * F.lit(p))
        lo, hi = F.col(str(2 * i)), F.col(str(2 * i + 1))
        cols.append((lo + (hi - lo) * frac).alias(f"q{i}"))
    return out.select(*cols)


def interpolated_position(n: int, p: float) -> tuple[int, int, float]:
    """Lower rank, upper rank and fraction of the interpolation at ``(n - 1) p``."""
    pos = (n - 1) * p
    return math.floor(pos), math.ceil(pos), pos - math.floor(pos)
