"""Exact deduplication that keeps very large groups of copies out of the shuffle.

Every text is reduced to a digest. A Misra-Gries pass finds the few digests that may
be frequent, one aggregate verifies them and picks their winners, and the winners are
broadcast: rows of frequent texts are settled where they are read. All other digests
have small groups and go through an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.llm.tables import BLANKS, documents, stored

SUPPORT = 0.001
"""Share of all rows from which a digest counts as frequent; at most 1/SUPPORT digests can reach it."""

REFERENCE_SQL = r"""
WITH d AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER w = 1 AS kept,
       text_sha256
FROM d
WINDOW w AS (PARTITION BY text_sha256 ORDER BY n DESC, doc_id NULLS LAST)
"""


def digest(text: Column) -> Column:
    """SHA-256 of the text without blanks, as lowercase hex; a null text counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), BLANKS, "").cast("binary"), 256)


def mark_copies(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """Mark the copy that stays in every group of rows with the same ``text_sha256``.

    ``docs`` has ``doc_id``, ``text_sha256`` and ``code_points`` (length of the original
    text) and any further columns, which are kept. Adds ``keep_id``, ``group_size`` and
    ``kept``. The row with the most code points stays, then the smallest ``doc_id``, a
    null id last; of wholly repeated rows exactly one stays. An empty table gives an
    empty result. Columns whose names start with ``_copy`` are reserved.
    """
    rows = stored(docs.withColumn("_copy_row", F.monotonically_increasing_id()), "exact_copies")
    candidates = rows.stat.freqItems(["text_sha256"], support).select(
        F.explode("text_sha256_freqItems").alias("text_sha256")
    )
    best = F.struct(-F.col("code_points"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("_copy_row"))
    winners = (
        rows.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.min(best).alias("_copy_best"), F.count(F.lit(1)).alias("group_size"))
    )
    frequent = winners.select(
        "text_sha256",
        F.col("_copy_best.doc_id").alias("keep_id"),
        "group_size",
        F.col("_copy_best._copy_row").alias("_copy_kept"),
    )
    settled = rows.join(F.broadcast(frequent), "text_sha256").withColumn(
        "kept", F.col("_copy_row") == F.col("_copy_kept")
    )
    group = Window.partitionBy("text_sha256")
    ranked = group.orderBy(F.desc("code_points"), F.asc_nulls_last("doc_id"), "_copy_row")
    rest = rows.join(F.broadcast(frequent.select("text_sha256")), "text_sha256", "left_anti").withColumns(
        {
            "keep_id": F.first("doc_id").over(ranked),
            "group_size": F.count(F.lit(1)).over(group),
            "kept": F.row_number().over(ranked) == 1,
        }
    )
    columns = [*docs.columns, "keep_id", "group_size", "kept"]
    return settled.select(columns).unionByName(rest.select(columns))


def with_digest(docs: DataFrame) -> DataFrame:
    """``docs`` with the two columns that :func:`mark_copies` compares."""
    return docs.withColumns(
        {"text_sha256": digest(F.col("text")), "code_points": F.length(F.coalesce("text", F.lit("")))}
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the copy that stays in its place, its group's size and its text's digest."""
    small = with_digest(documents(spark, sf_dir)).select("doc_id", "text_sha256", "code_points")
    return mark_copies(small).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    marked = mark_copies(
        docs.select(
            F.col("doc_id"),
            digest(F.col("text")).alias("text_sha256"),
            F.length(F.coalesce("text", F.lit(""))).alias("code_points"),
            F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
        )
    )
    return marked.where("kept").select("document.*")
