"""Evaluation jobs over a fixed rule score of the payments.

The rule ``s = 1 / (1 + exp(3 + (v10 + v12 + v14 + v17) / 2))`` stands for a
model's class-1 probability, so the metrics, curves, bands and summaries can
be checked exactly. Any scored table with a label and a probability column
can be passed to the operators in ``fieldwork.operators.evaluation``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import nan_to_null
from ..operators import evaluation as ev
from ..sources.tables import read_table

SCORE_COLS = ["v10", "v12", "v14", "v17"]
FLAG_AT = 0.5
HIGH_ALERT_PCT = 5.0


def rule_score() -> F.Column:
    z = sum((nan_to_null(c) for c in SCORE_COLS[1:]), nan_to_null(SCORE_COLS[0]))
    return 1.0 / (1.0 + F.exp(3.0 + z / 2.0))


def scored_payments(spark: SparkSession, sf_dir: str, labelled_only: bool = True) -> DataFrame:
    """One row per txn_id with all four score inputs present: ``txn_id, class, amount, s, pred``."""
    cond = F.lit(True)
    for c in SCORE_COLS:
        cond = cond & nan_to_null(c).isNotNull()
    if labelled_only:
        cond = cond & F.col("class").isin(0, 1)
    # copies of a payment are identical, so filtering before the dedupe is exact and prunes the shuffle
    p = read_table(spark, sf_dir, "transactions").where(cond).dropDuplicates(["txn_id"])
    s = p.select("txn_id", "class", "amount", rule_score().alias("s"))
    return s.withColumn("pred", (F.col("s") >= FLAG_AT).cast("int"))


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and shares of actual against predicted class, all four cells."""
    return ev.confusion_matrix(scored_payments(spark, sf_dir), "class", "pred")


def binary_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and false positive rate for class 1."""
    return ev.binary_metrics(scored_payments(spark, sf_dir), "class", "pred")


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-class precision, recall, F1, support; macro and weighted averages; accuracy."""
    return ev.classification_report(scored_payments(spark, sf_dir), "class", "pred")


def roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ROC points at every distinct score, from the origin."""
    return ev.roc_curve(scored_payments(spark, sf_dir), "class", "s")


def roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Area under the ROC curve, ties counted one half."""
    return ev.roc_auc(scored_payments(spark, sf_dir), "class", "s")


def risk_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each payment's probability under the five-band and both three-band presets."""
    s = scored_payments(spark, sf_dir, labelled_only=False)
    p = F.col("s")
    return s.select("txn_id", p.alias("p"), *[ev.risk_band(p, k).alias(k) for k in ("five", "three_a", "three_b")])


def scoring_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Totals, flagged share, band counts, mean probability and amount statistics: all and per class."""
    s = scored_payments(spark, sf_dir, labelled_only=False)
    band = ev.risk_band(F.col("s"), "five")
    amt = nan_to_null("amount")
    grouped = s.withColumn("_band", band).withColumn("_amt", amt).rollup("class").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("n"), F.count_if(F.col("s") >= FLAG_AT).alias("n_flagged"),
        *[F.count_if(F.col("_band") == b).alias(f"n_{b.lower().replace(' ', '_')}") for b in ("Very Low", "Low", "Medium", "High", "Very High")],
        F.avg("s").alias("mean_p"), F.sum("_amt").alias("amount_total"), F.avg("_amt").alias("amount_mean"),
        F.min("_amt").alias("amount_min"), F.max("_amt").alias("amount_max"),
    )
    name = F.when(F.col("_g") == 1, F.lit("all")).when(F.col("class").isNull(), F.lit("null")).otherwise(F.col("class").cast("string"))
    pct = 100.0 * F.col("n_flagged") / F.col("n")
    return grouped.select(
        name.alias("group_name"), F.col("n").cast("bigint"), F.col("n_flagged").cast("bigint"), pct.alias("flagged_pct"),
        *[F.col(c).cast("bigint") for c in ("n_very_low", "n_low", "n_medium", "n_high", "n_very_high")],
        "mean_p", "amount_total", "amount_mean", "amount_min", "amount_max", (pct > HIGH_ALERT_PCT).alias("high_alert"),
    )


_SCORED_SQL = """
WITH p AS (SELECT DISTINCT ON (txn_id) txn_id, class, amount,
  CASE WHEN (CAST(v10 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE v10 END v10, CASE WHEN (CAST(v12 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE v12 END v12,
  CASE WHEN (CAST(v14 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE v14 END v14, CASE WHEN (CAST(v17 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE v17 END v17 FROM transactions),
allp AS (SELECT txn_id, class, amount, 1 / (1 + exp(3 + (v10 + v12 + v14 + v17) / 2)) AS s FROM p
         WHERE v10 IS NOT NULL AND v12 IS NOT NULL AND v14 IS NOT NULL AND v17 IS NOT NULL),
sc AS (SELECT *, (s >= 0.5)::INT AS pred FROM allp WHERE class IN (0, 1))
"""

_COUNTS_SQL = _SCORED_SQL + """,
c AS (SELECT count(*) n, count(*) FILTER (WHERE class = 1 AND pred = 1) tp, count(*) FILTER (WHERE class = 0 AND pred = 1) fp,
             count(*) FILTER (WHERE class = 0 AND pred = 0) tn, count(*) FILTER (WHERE class = 1 AND pred = 0) fn FROM sc)
"""

CONFUSION_MATRIX_SQL = _COUNTS_SQL + """
SELECT a.actual, a.predicted, a.n::BIGINT AS n, CASE WHEN c.n > 0 THEN 100.0 * a.n / c.n END AS pct
FROM c, (SELECT 0 actual, 0 predicted, tn n FROM c UNION ALL SELECT 0, 1, fp FROM c
         UNION ALL SELECT 1, 0, fn FROM c UNION ALL SELECT 1, 1, tp FROM c) a
"""

BINARY_METRICS_SQL = _COUNTS_SQL + """,
m AS (SELECT *, CASE WHEN n = 0 THEN 0 ELSE (tp + tn) / n END acc,
        CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END pr, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END rc FROM c)
SELECT n::BIGINT n, tp::BIGINT tp, fp::BIGINT fp, tn::BIGINT tn, fn::BIGINT fn, acc::DOUBLE accuracy, pr::DOUBLE "precision",
  rc::DOUBLE recall, (CASE WHEN pr + rc = 0 THEN 0 ELSE 2 * pr * rc / (pr + rc) END)::DOUBLE f1,
  (CASE WHEN fp + tn = 0 THEN 0 ELSE fp / (fp + tn) END)::DOUBLE fpr
FROM m
"""

CLASSIFICATION_REPORT_SQL = _COUNTS_SQL + """,
m AS (SELECT n, tn + fp s0, tp + fn s1, CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END p0, CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END r0,
        CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END p1, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END r1,
        CASE WHEN n = 0 THEN 0 ELSE (tp + tn) / n END acc FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END f0, CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END f1 FROM m)
SELECT label, "precision"::DOUBLE "precision", recall::DOUBLE recall, f1::DOUBLE f1, support::BIGINT support FROM (
  SELECT '0' label, p0 "precision", r0 recall, f0 f1, s0 support FROM f
  UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
  UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
  UNION ALL SELECT 'weighted avg', CASE WHEN n = 0 THEN 0 ELSE (p0 * s0 + p1 * s1) / n END, CASE WHEN n = 0 THEN 0 ELSE (r0 * s0 + r1 * s1) / n END,
                   CASE WHEN n = 0 THEN 0 ELSE (f0 * s0 + f1 * s1) / n END, n FROM f
  UNION ALL SELECT 'accuracy', NULL, NULL, acc, n FROM f)
"""

ROC_CURVE_SQL = _SCORED_SQL + """,
d AS (SELECT s, count(*) FILTER (WHERE class = 1) pos, count(*) FILTER (WHERE class = 0) neg FROM sc GROUP BY s),
t AS (SELECT sum(pos) P, sum(neg) N FROM d),
cum AS (SELECT s, row_number() OVER (ORDER BY s DESC) AS point, sum(pos) OVER (ORDER BY s DESC) cp, sum(neg) OVER (ORDER BY s DESC) cn FROM d)
SELECT 0::BIGINT AS point, NULL::DOUBLE AS threshold, CASE WHEN N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 THEN 0.0 END AS tpr FROM t
UNION ALL
SELECT point::BIGINT, s, CASE WHEN N > 0 THEN cn / N END, CASE WHEN P > 0 THEN cp / P END FROM cum, t
"""

ROC_AUC_SQL = _SCORED_SQL + """,
pos AS (SELECT s FROM sc WHERE class = 1), neg AS (SELECT s FROM sc WHERE class = 0),
u AS (SELECT sum(CASE WHEN pos.s > neg.s THEN 1.0 WHEN pos.s = neg.s THEN 0.5 ELSE 0 END) AS u FROM pos, neg)
SELECT (SELECT count(*) FROM pos)::BIGINT n_pos, (SELECT count(*) FROM neg)::BIGINT n_neg,
  CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0
       THEN u / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc FROM u
"""

_BANDS = """
CASE WHEN s < 0.2 THEN 'Very Low' WHEN s < 0.4 THEN 'Low' WHEN s < 0.6 THEN 'Medium' WHEN s < 0.8 THEN 'High' ELSE 'Very High' END
"""

RISK_BANDS_SQL = _SCORED_SQL + f"""
SELECT txn_id, s AS p, {_BANDS} AS five,
  CASE WHEN s < 0.33 THEN 'Low' WHEN s < 0.66 THEN 'Medium' ELSE 'High' END AS three_a,
  CASE WHEN s <= 0.3 THEN 'Low' WHEN s <= 0.7 THEN 'Medium' ELSE 'High' END AS three_b
FROM allp
"""

SCORING_SUMMARY_SQL = _SCORED_SQL + f""",
b AS (SELECT *, {_BANDS} AS band, CASE WHEN (CAST(amount AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE amount END AS amt FROM allp),
g AS (SELECT 'all' AS group_name, * FROM b UNION ALL SELECT coalesce(class::VARCHAR, 'null'), * FROM b)
SELECT group_name, count(*)::BIGINT n, count(*) FILTER (WHERE s >= 0.5)::BIGINT n_flagged,
  100.0 * count(*) FILTER (WHERE s >= 0.5) / count(*) AS flagged_pct,
  count(*) FILTER (WHERE band = 'Very Low')::BIGINT n_very_low, count(*) FILTER (WHERE band = 'Low')::BIGINT n_low,
  count(*) FILTER (WHERE band = 'Medium')::BIGINT n_medium, count(*) FILTER (WHERE band = 'High')::BIGINT n_high,
  count(*) FILTER (WHERE band = 'Very High')::BIGINT n_very_high, avg(s) mean_p, sum(amt) amount_total, avg(amt) amount_mean,
  min(amt) amount_min, max(amt) amount_max, 100.0 * count(*) FILTER (WHERE s >= 0.5) / count(*) > 5 AS high_alert
FROM g GROUP BY group_name
"""

WITH_SQL = ["confusion_matrix", "binary_metrics", "classification_report", "roc_curve", "roc_auc", "risk_bands", "scoring_summary"]
