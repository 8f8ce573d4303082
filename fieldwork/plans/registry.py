"""Model registry jobs: tuning leaderboards, promotion rules, champion/challenger and stage moves.

Tracking records are plain tables keyed by model and version, so every
decision is a grouped aggregate or a join over them and many models are
decided in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.cleaning import nan_to_null
from ..session import work_dir
from ..sources.sinks import write_parquet
from ..sources.tables import read_table

# Promotion rules per model kind: (metric, comparison, threshold).
FORECAST_RULES = [("test_r2", ">=", 0.8)]
CLASSIFIER_RULES = [("f1", ">=", 0.75), ("roc_auc", ">=", 0.8)]
# Named rule sets the project uses besides the per-kind default.
PROMOTION_PRESETS = {
    "forecast": FORECAST_RULES,
    "classifier": CLASSIFIER_RULES,
    "balanced": [("accuracy", ">=", 0.7), ("recall", ">=", 0.5), ("fpr", "<", 0.2)],
    "staging": [("accuracy", ">=", 0.65)],
    "production": [("accuracy", ">=", 0.8)],
}
PROMOTE_MARGIN = 0.02


def is_forecast(model: F.Column) -> F.Column:
    return model.startswith("t2m_")


def trial_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per (model, version, trial): folds, mean and population sd of the score, and its rank."""
    log = read_table(spark, sf_dir, "metric_log").where(F.col("run_kind") == "tuning")
    trials = log.groupBy("model", "version", "trial").agg(
        F.min("metric").alias("metric"), F.min("params").alias("params"), F.count_distinct("fold").alias("n_folds"),
        F.avg(nan_to_null("value")).alias("mean_score"), F.stddev_pop(nan_to_null("value")).alias("sd_score"),
    )
    signed = F.when(F.col("metric") == "mse", F.col("mean_score")).otherwise(-F.col("mean_score"))
    w = Window.partitionBy("model", "version").orderBy(signed.asc_nulls_last(), F.col("trial"))
    return trials.select(
        "model", "version", "trial", "metric", "params", F.col("n_folds").cast("bigint"), "mean_score", "sd_score",
        F.row_number().over(w).cast("int").alias("rank"),
    )


TRIAL_LEADERBOARD_SQL = """
WITH t AS (SELECT model, version, trial, min(metric) metric, min(params) params, count(DISTINCT fold)::BIGINT n_folds,
             avg(CASE WHEN (CAST(value AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE value END) mean_score,
             stddev_pop(CASE WHEN (CAST(value AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE value END) sd_score
           FROM metric_log WHERE run_kind = 'tuning' GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY model, version
  ORDER BY CASE WHEN metric = 'mse' THEN mean_score ELSE -mean_score END ASC NULLS LAST, trial)::INT AS rank FROM t
"""


def latest_metrics(log: DataFrame) -> DataFrame:
    """Per (model, version, metric) of evaluation rows: the latest value (then larger log_id), NaN as null."""
    ev = log.where(F.col("run_kind") == "evaluation")
    best = F.max(F.struct("logged_at", "log_id", nan_to_null("value").alias("v")))
    return ev.groupBy("model", "version", "metric").agg(best.alias("_b")).select("model", "version", "metric", F.col("_b.v").alias("value"))


def _rules(spark: SparkSession, preset: str | None = None) -> DataFrame:
    """Rules keyed by model kind (forecast or not); a named preset applies to both kinds."""
    if preset is None:
        rows = [(True, m, op, t) for m, op, t in FORECAST_RULES] + [(False, m, op, t) for m, op, t in CLASSIFIER_RULES]
    else:
        rows = [(kind, m, op, t) for kind in (True, False) for m, op, t in PROMOTION_PRESETS[preset]]
    return spark.createDataFrame(rows, "forecast boolean, metric string, op string, threshold double")


def promotion_gate(spark: SparkSession, sf_dir: str, preset: str | None = None) -> DataFrame:
    """Per registered version: rules applied, failed metric names (sorted) and the verdict.

    By default forecast models (``t2m_`` names) need the R-squared rule and
    classifiers the F1 and AUC rules; ``preset`` names one rule set of
    ``PROMOTION_PRESETS`` for every version instead.
    """
    versions = read_table(spark, sf_dir, "model_versions")
    metrics = latest_metrics(read_table(spark, sf_dir, "metric_log"))
    rules = _rules(spark, preset)
    checks = versions.select("model", "version", "status", is_forecast(F.col("model")).alias("forecast")).join(
        F.broadcast(rules), "forecast"
    )
    checks = checks.join(metrics, ["model", "version", "metric"], "left")
    ok = F.when(F.col("op") == ">=", F.col("value") >= F.col("threshold")).when(F.col("op") == ">", F.col("value") > F.col("threshold")).when(
        F.col("op") == "<", F.col("value") < F.col("threshold")
    )
    checks = checks.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    agg = checks.groupBy("model", "version", "status").agg(
        F.count(F.lit(1)).alias("n_rules"), F.count_if(~F.col("_ok")).alias("n_failed"),
        F.array_sort(F.collect_list(F.when(~F.col("_ok"), F.col("metric")))).alias("failed"),
    )
    return agg.select(
        "model", "version", F.col("n_rules").cast("int"), F.col("n_failed").cast("int"), "failed",
        ((F.col("n_failed") == 0) & (F.col("status") != "FAILED_REGISTRATION")).alias("passed"),
    )


_LATEST_SQL = """
SELECT model, version, metric, CASE WHEN (CAST(value AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE value END AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY model, version, metric ORDER BY logged_at DESC, log_id DESC) rn
  FROM metric_log WHERE run_kind = 'evaluation') WHERE rn = 1
"""

PROMOTION_GATE_SQL = f"""
WITH m AS ({_LATEST_SQL}),
rules AS (SELECT * FROM (VALUES (true, 'test_r2', 0.8), (false, 'f1', 0.75), (false, 'roc_auc', 0.8)) r(forecast, metric, threshold)),
c AS (SELECT v.model, v.version, v.status, r.metric, coalesce(m.value >= r.threshold, false) AS ok
      FROM model_versions v JOIN rules r ON starts_with(v.model, 't2m_') = r.forecast
      LEFT JOIN m ON m.model = v.model AND m.version = v.version AND m.metric = r.metric)
SELECT model, version, count(*)::INT n_rules, count(*) FILTER (WHERE NOT ok)::INT n_failed,
  coalesce(list_sort(list(metric) FILTER (WHERE NOT ok)), []) AS failed,
  count(*) FILTER (WHERE NOT ok) = 0 AND status <> 'FAILED_REGISTRATION' AS passed
FROM c GROUP BY model, version, status
"""


def champion_challenger(spark: SparkSession, sf_dir: str, margin: float = PROMOTE_MARGIN) -> DataFrame:
    """Per classifier model: newest ready non-production version against the production one on F1."""
    versions = read_table(spark, sf_dir, "model_versions").where(~is_forecast(F.col("model")))
    f1 = latest_metrics(read_table(spark, sf_dir, "metric_log")).where(F.col("metric") == "f1").select("model", "version", F.col("value").alias("f1"))
    is_challenger = F.col("stage").isin("None", "Staging") & (F.col("status") == "READY")
    picks = versions.groupBy("model").agg(
        F.max(F.when(is_challenger, F.col("version"))).alias("challenger"),
        F.max(F.when(F.col("stage") == "Production", F.col("version"))).alias("champion"),
    ).where(F.col("challenger").isNotNull())
    ch = f1.select("model", F.col("version").alias("challenger"), F.col("f1").alias("challenger_f1"))
    cp = f1.select("model", F.col("version").alias("champion"), F.col("f1").alias("champion_f1"))
    j = picks.join(ch, ["model", "challenger"], "left").join(cp, ["model", "champion"], "left")
    gain = F.col("challenger_f1") - F.col("champion_f1")
    promote = F.col("challenger_f1").isNotNull() & (F.col("champion").isNull() | F.coalesce(gain > margin, F.lit(False)))
    return j.select("model", "challenger", "champion", "challenger_f1", "champion_f1", gain.alias("gain"), promote.alias("promote"))


CHAMPION_CHALLENGER_SQL = f"""
WITH m AS ({_LATEST_SQL}),
f AS (SELECT model, version, value AS f1 FROM m WHERE metric = 'f1'),
p AS (SELECT model, max(version) FILTER (WHERE stage IN ('None', 'Staging') AND status = 'READY') challenger,
             max(version) FILTER (WHERE stage = 'Production') champion
      FROM model_versions WHERE NOT starts_with(model, 't2m_') GROUP BY model)
SELECT p.model, challenger, champion, a.f1 AS challenger_f1, b.f1 AS champion_f1, a.f1 - b.f1 AS gain,
  a.f1 IS NOT NULL AND (champion IS NULL OR coalesce(a.f1 - b.f1 > 0.02, false)) AS promote
FROM p LEFT JOIN f a ON a.model = p.model AND a.version = challenger LEFT JOIN f b ON b.model = p.model AND b.version = champion
WHERE challenger IS NOT NULL
"""


def next_stages(versions: DataFrame, approved: bool = True) -> DataFrame:
    """``new_stage`` per version: the highest Staging version to Production, lower Production to Archived."""
    w = Window.partitionBy("model")
    top = F.max(F.when(F.col("stage") == "Staging", F.col("version"))).over(w)
    v = versions.withColumn("_s", top)
    if not approved:
        return v.withColumn("new_stage", F.col("stage")).drop("_s")
    new = (
        F.when(F.col("_s").isNull(), F.col("stage"))
        .when(F.col("version") == F.col("_s"), F.lit("Production"))
        .when((F.col("stage") == "Production") & (F.col("version") < F.col("_s")), F.lit("Archived"))
        .otherwise(F.col("stage"))
    )
    return v.withColumn("new_stage", new).drop("_s")


def advance_stages(spark: SparkSession, sf_dir: str, approved: bool = True, out_dir: str | None = None) -> DataFrame:
    """Old and new stage of every registered version; the new registry is written as a fresh snapshot."""
    out_dir = out_dir or work_dir(spark, "advance_stages")
    moved = next_stages(read_table(spark, sf_dir, "model_versions"), approved)
    snapshot = write_parquet(moved.withColumn("stage", F.col("new_stage")).drop("new_stage"), f"{out_dir}/model_versions")
    old = moved.select("model", "version", F.col("stage").alias("old_stage"), "new_stage")
    return old.join(snapshot.select("model", "version"), ["model", "version"])


ADVANCE_STAGES_SQL = """
WITH s AS (SELECT *, max(version) FILTER (WHERE stage = 'Staging') OVER (PARTITION BY model) AS top FROM model_versions)
SELECT model, version, stage AS old_stage,
  CASE WHEN top IS NULL THEN stage WHEN version = top THEN 'Production'
       WHEN stage = 'Production' AND version < top THEN 'Archived' ELSE stage END AS new_stage
FROM s
"""

WITH_SQL = ["trial_leaderboard", "promotion_gate", "champion_challenger", "advance_stages"]
