"""Helpers shared by the corpus operators: stored intermediate tables and running sums over skewed groups."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.session import work_dir

BLANKS = " \t\n\x0b\f\r"
"""The characters that separate words: space and tab to carriage return."""

WORD = r"[^\x20\x09-\x0D]+"
"""One word: a run of characters other than the blanks above."""

Result = TypeVar("Result")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The stored table ends the lineage, so a lost executor costs one re-read, and
    values such as row tags or partition numbers stay the same for every later use.
    """
    spark = df.sparkSession
    path = work_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def in_task(spark: SparkSession, work: Callable[[], Result]) -> Result:
    """What ``work`` returns, computed in a task of its own.

    Meant for dense algebra on small matrices. NumPy's thread pool can block for good in
    a driver that has started a JVM; Python workers calculate with one thread.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"result": [pickle.dumps(work())]})

    return pickle.loads(spark.range(0, 1, 1, 1).mapInArrow(run, "result binary").first()["result"])


def running_sum(df: DataFrame, group: list[str], ticket: str, value: Column, rows: int, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over a group's rows in ``ticket`` order, this row included.

    ``ticket`` is a 64-bit hash. A group is cut into about sqrt(rows) slices of the
    hash range; each slice is summed on its own and offset by the total of the
    slices before it, so no task ever holds a whole group. Rows with the same ticket
    share one sum. Null group keys form a group of their own. ``df`` must be stored
    or otherwise repeatable, as it is read twice.
    """
    slices = max(1, math.isqrt(rows))
    width = 2**64 // slices + 1
    cut = (F.col(ticket) / F.lit(float(width))).cast("double")
    sliced = df.withColumns({"_slice": F.floor(cut), "_value": value})
    keys = [F.col(g) for g in group]
    totals = sliced.groupBy(*group, "_slice").agg(F.sum("_value").alias("_total"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_before", F.coalesce(F.sum("_total").over(before), F.lit(0)))
    totals = totals.select(*[F.col(g).alias(f"_{g}") for g in group], F.col("_slice").alias("_s"), "_before")
    inside = Window.partitionBy(*keys, F.col("_slice")).orderBy(ticket)
    summed = sliced.withColumn("_inside", F.sum("_value").over(inside))
    match = F.col("_slice") == F.col("_s")
    for g in group:
        match = match & F.col(g).eqNullSafe(F.col(f"_{g}"))
    return summed.join(totals, match).withColumn(out, F.col("_before") + F.col("_inside")).select(*df.columns, out)


def slices(batch: pa.RecordBatch, text: int, chars: int) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows with about ``chars`` characters in column ``text``."""
    before = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)) // chars
    edges = [0, *(np.flatnonzero(np.diff(before)) + 1), batch.num_rows]
    for first, last in zip(edges, edges[1:]):
        if last > first:
            yield batch.slice(first, last - first)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all ids by checksum; a null id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``most`` labelled documents that are not held out.

    The documents are drawn by a hash of their id. Ids with several labels count by
    their mean. Of equal texts one is used, so that copies do not outweigh the rest.
    """
    mean = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.avg(label).alias("_mean"))
    drawn = mean.where("_mean IS NOT NULL").orderBy(F.xxhash64(F.lit(5), "doc_id")).limit(most)
    chosen = drawn.select(F.col("doc_id").alias("_id"), (F.col("_mean") >= 0.5).cast("int").alias("label"))
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    whole = F.xxhash64(F.coalesce("text", F.lit("")))
    first = F.min(F.struct("doc_id", "text", "label")).alias("first")
    return found.groupBy(whole).agg(first).select("first.text", "first.label")
