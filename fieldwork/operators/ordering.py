"""Running sums in one global order without a single-partition window.

A window with no ``partitionBy`` moves every row to one task. Instead the rows are
range-sorted once and written. Each partition's totals are summed (one small row per
partition), the partitions' offsets come from a window over those few rows, and rows
are ranked only inside their partition. Spark picks the number of partitions, so tasks
keep their size as the table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.session import work_dir


def running_sums(df: DataFrame, order: str, values: list[str], descending: bool = False, inclusive: bool = True) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows up to this one in ``order``.

    ``order`` must be unique per row (aggregate ties first). ``inclusive``
    includes the row itself. Also adds ``_seq``, the 0-based position.
    """
    key = F.col(order).desc() if descending else F.col(order).asc()
    path = work_dir(df.sparkSession, "ordering")
    df.repartitionByRange(key).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    tot = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_cnt"), *[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offs = tot.select(
        "_range", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_o_cnt"),
        *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values],
    )
    j = ranged.join(F.broadcast(offs), "_range")
    w_seq = Window.partitionBy("_range").orderBy(key)
    w = w_seq.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    out = j.withColumn("_seq", F.col("_o_cnt") + F.row_number().over(w_seq) - 1)
    for v in values:
        out = out.withColumn(f"cum_{v}", F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(w), F.lit(0)))
    return out.drop("_range", "_o_cnt", *[f"_o_{v}" for v in values])
