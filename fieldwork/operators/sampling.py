"""Seeded, partition-independent sampling and splitting by hash order.

Hash order ranks rows by the lowercase hexadecimal md5 of ``"{seed}:{id}"``,
ties by id. It depends only on the id and the seed, never on partitioning or
arrival order, so every split, sample and fold is reproducible and survives a
lost executor or a repartition.

Exact ranks are computed without a window over a whole class: rows are
bucketed by the first hex digits of their hash (uniform by construction), the
bucket counts (at most ``16**prefix`` rows per stratum) give each bucket's
offset, and rows are ranked only inside their bucket.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HASH = "_hash"
RANK = "_rank"
LISTED = 10_000
"""Rows among which the last one of a quota is looked up."""


def hash_order(id_col: str, seed: int) -> F.Column:
    """The hash-order key of a row: md5 of ``seed:id`` as lowercase hex."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def hash_rank(df: DataFrame, id_col: str, seed: int, strata: list[str] | None = None, prefix: int = 3) -> DataFrame:
    """Add ``_rank``: the 0-based position of each row in hash order within its stratum.

    The broadcast offset table holds at most ``16**prefix`` rows per stratum
    (4,096 by default), independent of the data size.
    """
    strata = list(strata or [])
    keyed = df.withColumn(HASH, hash_order(id_col, seed)).withColumn("_bucket", F.substring(HASH, 1, prefix))
    counts = keyed.groupBy(*strata, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*strata).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*strata, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    cond = [keyed[c].eqNullSafe(offsets[c]) for c in strata] + [keyed["_bucket"] == offsets["_bucket"]]
    joined = keyed.join(F.broadcast(offsets), cond).select(keyed["*"], offsets["_offset"])
    inner = Window.partitionBy(*[joined[c] for c in strata], joined["_bucket"]).orderBy(HASH, id_col)
    return joined.withColumn(RANK, F.col("_offset") + F.row_number().over(inner) - 1).drop("_bucket", "_offset")


def shuffle_rows(df: DataFrame, id_col: str, path: str, seed: int = 42) -> DataFrame:
    """Write ``df`` to ``path`` in hash order and return it with ``position``, 1 to n without gaps.

    The rows are sorted by range, one file per partition, so a row's place is its
    place in its file plus the rows of the files before. Those file counts are
    all that is numbered together; no task sees more than its own range.
    """
    ordered = df.withColumn(HASH, hash_order(id_col, seed)).repartitionByRange(HASH, id_col).sortWithinPartitions(HASH, id_col)
    ordered.withColumn("_part", F.spark_partition_id()).drop(HASH).write.parquet(path)
    written = df.sparkSession.read.parquet(path)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = written.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = written.select("*", F.col("_metadata.row_index").alias("_row")).join(F.broadcast(offsets), "_part")
    return numbered.select((F.col("_offset") + F.col("_row") + 1).alias("position"), *df.columns)


def class_counts(df: DataFrame, label: str) -> dict:
    """Row count per label value; the result has one entry per class."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def first_rows(df: DataFrame, id_col: str, label: str, seed: int, quotas: Callable[[dict], dict], prefix: int = 3) -> F.Column:
    """Whether a row is among the first of its class in hash order, as many as ``quotas`` makes of the class counts.

    Only the last row of each quota is looked up: counts per leading hash digits
    tell which few rows it is among, however many there are in all. Rows are then
    compared with it where they stand, without ranking or moving them.
    """
    keyed = df.select(F.col(label).alias("label"), F.col(id_col).alias("id"), hash_order(id_col, seed).alias(HASH))

    def starts(rows: DataFrame, digits: int) -> list:
        return rows.groupBy("label", F.left(HASH, F.lit(digits)).alias("start")).agg(F.count(F.lit(1)).alias("n")).orderBy("start").collect()

    counts, sizes = starts(keyed, prefix), {}
    for r in counts:
        sizes[r["label"]] = sizes.get(r["label"], 0) + r["n"]
    own_hash, first = hash_order(id_col, seed), F.lit(False)
    for value, left in quotas(sizes).items():
        if left >= sizes.get(value, 0):
            first = first | (F.col(label) == value)
        elif left > 0:
            found, digits = [r for r in counts if r["label"] == value], prefix
            while True:
                for r in found:
                    if left <= r["n"]:
                        break
                    left -= r["n"]
                rows = keyed.where((F.col("label") == value) & F.col(HASH).startswith(r["start"]))
                if r["n"] <= LISTED or digits >= 32:
                    break
                digits += prefix
                found = starts(rows, digits)
            last = rows.orderBy(HASH, "id").offset(left - 1).limit(1).first()
            before = (own_hash < last[HASH]) | ((own_hash == last[HASH]) & (F.col(id_col) <= last["id"]))
            first = first | ((F.col(label) == value) & before)
    return F.coalesce(first, F.lit(False))


def largest_remainder(total: int, counts: dict, share: Fraction) -> dict:
    """Split ``ceil(share * n)`` between strata in proportion, by largest remainder.

    Ties in the remainder go to the larger label value.
    """
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    target = -(-share.numerator * total // share.denominator)
    exact = {k: Fraction(target * c, n) for k, c in counts.items()}
    alloc = {k: int(v) for k, v in exact.items()}
    left = target - sum(alloc.values())
    order = sorted(counts, key=lambda k: (-(exact[k] - alloc[k]), -k if isinstance(k, (int, float)) else 0))
    for k in order[:left]:
        alloc[k] += 1
    return alloc


def stratified_split(df: DataFrame, id_col: str, label: str, seed: int = 42, test: float = 0.2) -> DataFrame:
    """Add ``split`` (train or test): the first rows of each class in hash order are test.

    The test set has ``ceil(test * n)`` rows shared by largest remainder.
    """
    share = Fraction(str(test))
    first = first_rows(df, id_col, label, seed, lambda counts: largest_remainder(sum(counts.values()), counts, share))
    return df.withColumn("split", F.when(first, "test").otherwise("train"))


def assign_folds(df: DataFrame, id_col: str, label: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1: ranks in hash order per class, class 1 shifted by ``n0 mod k``.

    Fold sizes overall and within each class differ by at most one.
    """
    counts = class_counts(df, label)
    offset = counts.get(0, 0) % k
    ranked = hash_rank(df, id_col, seed, [label])
    shift = F.when(F.col(label) == 1, F.lit(offset)).otherwise(F.lit(0))
    return ranked.withColumn("fold", F.pmod(F.col(RANK) + shift, F.lit(k)).cast("int")).drop(HASH, RANK)


def undersample(df: DataFrame, id_col: str, label: str, seed: int = 42) -> DataFrame:
    """All class-1 rows and as many class-0 rows, the first in hash order."""
    first = first_rows(df, id_col, label, seed, lambda counts: {0: counts.get(1, 0), 1: counts.get(1, 0)})
    return df.where(first)


def sample_to_size(df: DataFrame, id_col: str, label: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """All class-1 rows topped up with class-0 rows in hash order to ``n`` rows."""
    first = first_rows(df, id_col, label, seed, lambda counts: {0: n - counts.get(1, 0), 1: counts.get(1, 0)})
    return df.where(first)


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Add ``weight = n / (classes * n_c)`` from one grouped count broadcast back."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    totals = counts.agg(F.sum("_nc").alias("_n"), F.count(F.lit(1)).alias("_k"))
    w = counts.crossJoin(totals).select(label, (F.col("_n") / (F.col("_k") * F.col("_nc"))).alias("weight"))
    return df.join(F.broadcast(w), label)
