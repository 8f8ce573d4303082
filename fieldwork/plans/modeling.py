"""Fraud model jobs: forest fitting, importances, feature selection, PCA, tuning, training, scoring.

Training rows are the train split of the stratified hash-order split (test
rows are held out before anything is fitted), with incomplete rows left out.
Every fitted model is saved under the job's work folder with its ordered
feature list, so scoring jobs load it instead of refitting.
"""

from __future__ import annotations

import os
import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import evaluation as ev
from ..operators import modeling as md
from ..operators import sampling
from ..session import work_dir
from ..sources.sinks import write_csv, write_parquet
from ..sources.tables import FEATURES, read_table
from . import payments

GRID = [(t, d) for t in (50, 100, 200) for d in (5, 10, 20)]
TRAINING_GRID = [(t, d) for t in (50, 100) for d in (10,)]
IMPORTANCE_THRESHOLD, IMPORTANCE_TOP, FORCED = 0.02, 10, ["amount"]
CORRELATION_THRESHOLD = 0.2
CUMULATIVE_SHARE = 0.8
F1_GATE, AUC_GATE = 0.75, 0.80


def split_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Labelled payments with ``split``, features NaN-free, incomplete rows left out."""
    s = payments.with_splits(spark, sf_dir)
    return s.where(md.complete(s, FEATURES))


def fit_fraud_forest(spark: SparkSession, sf_dir: str, weighted: bool = False, out_dir: str | None = None, **params) -> DataFrame:
    """Forest fitted on the training rows and its class-1 probability on every complete test row; the model is saved."""
    out_dir = out_dir or work_dir(spark, "fit_fraud_forest")
    rows = split_rows(spark, sf_dir).cache()
    train = rows.where(F.col("split") == "train")
    if weighted:
        train = sampling.balanced_weights(train, "class")
    model = md.fit_forest(train, FEATURES, weight="weight" if weighted else None, **params)
    md.save_model(model, FEATURES, os.path.join(out_dir, "model"))
    test = rows.where(F.col("split") == "test")
    return md.class1_probability(model, test).select("txn_id", "class", "prob_fraud", "prediction")


def feature_importance(spark: SparkSession, sf_dir: str, top: int | None = None) -> DataFrame:
    """Impurity importances of the default forest, descending; optional top k."""
    train = split_rows(spark, sf_dir).where(F.col("split") == "train")
    imp = md.importances(spark, md.fit_forest(train, FEATURES), FEATURES)
    return imp.where(F.col("rank") <= top) if top else imp


def write_selected(spark: SparkSession, sf_dir: str, judged: DataFrame, out_dir: str) -> DataFrame:
    """Write which features are ``selected`` and all payments with only those columns.

    The table ``payments`` has ``txn_id``, ``class`` and the selected features, one row per ``txn_id``, values as stored.
    """
    features = write_parquet(judged, f"{out_dir}/features")
    chosen = {r["feature"] for r in features.where("selected").collect()}
    table = payments.payments(spark, sf_dir).select("txn_id", "class", *[c for c in FEATURES if c in chosen])
    write_parquet(table, f"{out_dir}/payments")
    return features


def select_by_importance(spark: SparkSession, sf_dir: str, threshold: float = IMPORTANCE_THRESHOLD, keep: list[str] | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Features above the importance threshold of a 200-tree forest, plus forced ones; top ten when none pass.

    All payments are written with the selected columns.
    """
    out_dir = out_dir or work_dir(spark, "select_by_importance")
    keep = FORCED if keep is None else keep
    train = split_rows(spark, sf_dir).where(F.col("split") == "train")
    imp = md.importances(spark, md.fit_forest(train, FEATURES, n_trees=200), FEATURES).cache()
    any_pass = imp.where(F.col("importance") > threshold).limit(1).count() > 0
    chosen = (F.col("importance") > threshold) if any_pass else (F.col("rank") <= IMPORTANCE_TOP)
    judged = imp.select("feature", "importance", (chosen | F.col("feature").isin(keep)).alias("selected"))
    return write_selected(spark, sf_dir, judged, out_dir)


def select_by_cumulative_importance(spark: SparkSession, sf_dir: str, share: float = CUMULATIVE_SHARE) -> DataFrame:
    """Most important features until their importances reach the share of the total, the crossing one included."""
    imp = feature_importance(spark, sf_dir)
    w = Window.orderBy(F.col("importance").desc(), "feature")
    before = F.coalesce(F.sum("importance").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    total = F.sum("importance").over(Window.partitionBy())
    return imp.select("feature", "importance", F.sum("importance").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative"),
                      (before < share * total).alias("kept"))


def select_by_correlation(spark: SparkSession, sf_dir: str, threshold: float = CORRELATION_THRESHOLD, out_dir: str | None = None) -> DataFrame:
    """Label correlation of each feature on a balanced sample of training rows, selected above the threshold.

    All payments, not only the sample, are written with the selected columns.
    """
    out_dir = out_dir or work_dir(spark, "select_by_correlation")
    s = payments.with_splits(spark, sf_dir).where(F.col("split") == "train")
    bal = sampling.undersample(s.select("txn_id", "class"), "txn_id", "class", 42)
    rows = bal.join(s.drop("class"), "txn_id")
    aggs = []
    for c in FEATURES:
        x = F.when(~md.missing(c), F.col(c))
        y = F.when(x.isNotNull(), F.col("class").cast("double"))
        aggs += [F.covar_samp(x, y).alias(f"c_{c}"), F.stddev_samp(x).alias(f"sx_{c}"), F.stddev_samp(y).alias(f"sy_{c}")]
    wide = rows.agg(*aggs)
    parts = ", ".join(f"'{c}', c_{c}, sx_{c}, sy_{c}" for c in FEATURES)
    long = wide.selectExpr(f"stack({len(FEATURES)}, {parts}) as (feature, cv, sx, sy)")
    corr = F.when((F.col("sx") > 0) & (F.col("sy") > 0), F.col("cv") / (F.col("sx") * F.col("sy")))
    judged = long.select("feature", corr.alias("corr"), F.coalesce(F.abs(corr) > threshold, F.lit(False)).alias("selected"))
    return write_selected(spark, sf_dir, judged, out_dir)


SELECT_BY_CORRELATION_SQL = f"""
WITH s AS ({payments.SPLIT_SQL}),
t AS (SELECT txn_id, class FROM s WHERE split = 'train'),
k AS (SELECT count(*) AS k FROM t WHERE class = 1),
r AS (SELECT txn_id, row_number() OVER (ORDER BY md5('42:' || txn_id::VARCHAR), txn_id) AS rk FROM t WHERE class = 0),
b AS (SELECT txn_id FROM t WHERE class = 1 UNION ALL SELECT txn_id FROM r, k WHERE rk <= k.k),
p AS (SELECT DISTINCT ON (txn_id) transactions.* FROM transactions JOIN b USING (txn_id) WHERE class IN (0, 1)),
l AS (UNPIVOT (SELECT class, {', '.join(f"CASE WHEN {payments.sql_isnan(c)} THEN NULL ELSE {c} END AS {c}" for c in FEATURES)} FROM p)
      ON {', '.join(FEATURES)} INTO NAME feature VALUE x),
c AS (SELECT feature, CASE WHEN stddev_samp(x) > 0 THEN corr(x, class) END AS corr FROM l GROUP BY feature)
SELECT feature, corr, coalesce(abs(corr) > 0.2, false) AS selected FROM c
"""


def pca_projection(spark: SparkSession, sf_dir: str, k: int = 2, out_dir: str | None = None) -> DataFrame:
    """Every complete payment projected on the two leading principal components of the standardised features."""
    out_dir = out_dir or work_dir(spark, "pca_projection")
    p = payments.payments(spark, sf_dir)
    rows = p.where(md.complete(p, FEATURES)).select("txn_id", "class", *FEATURES)
    proj, shares = md.pca(rows, FEATURES, ["txn_id", "class"], k)
    write_parquet(spark.createDataFrame([(i + 1, s) for i, s in enumerate(shares)], "component int, variance_share double"), f"{out_dir}/explained")
    return proj


def _leaderboard(scores: DataFrame, points: list[dict], cols: list[str]) -> DataFrame:
    spark = scores.sparkSession
    pdf = spark.createDataFrame([(i, *[p[c] for c in cols]) for i, p in enumerate(points)], "point int, " + ", ".join(f"{c} int" for c in cols))
    mean = scores.groupBy("point").agg(F.avg("score").alias("mean_score"))
    best = mean.orderBy(F.col("mean_score").desc(), "point").limit(1).select("point", F.lit(True).alias("best"))
    j = scores.join(mean, "point").join(pdf, "point").join(best, "point", "left")
    return j.select("point", *cols, F.col("fold").cast("int"), "score", "mean_score", F.coalesce("best", F.lit(False)).alias("best"))


def grid_search_forest(spark: SparkSession, sf_dir: str, metric: str = "f1", out_dir: str | None = None) -> DataFrame:
    """Three-fold cross-validated class-1 F1 of every grid point; the first best is refitted on all training rows."""
    out_dir = out_dir or work_dir(spark, "grid_search_forest")
    train = payments.training_folds(spark, sf_dir, k=3).select("txn_id", "class", "fold")
    train = train.join(split_rows(spark, sf_dir).select("txn_id", *FEATURES), "txn_id").cache()
    points = [dict(n_trees=t, max_depth=d) for t, d in GRID]
    board = _leaderboard(_cv_scores(train, points, FEATURES, None, metric), points, ["n_trees", "max_depth"]).select(
        "point", F.col("n_trees"), F.col("max_depth"), "fold", "score", "mean_score", "best"
    )
    board = write_parquet(board, f"{out_dir}/trials")
    best = board.where("best").first()
    model = md.fit_forest(train, FEATURES, n_trees=best["n_trees"], max_depth=best["max_depth"])
    md.save_model(model, FEATURES, os.path.join(out_dir, "model"))
    return board


def fraud_model_training(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checked, deduplicated payments; held-out test split; weighted, scaled, selected, tuned forest; test metrics and gate.

    Writes the raw checks, the splits, the trials, the model with its feature
    list, the metrics and a registry version staged only when it passes.
    """
    out_dir = out_dir or work_dir(spark, "fraud_model_training")
    write_parquet(payments.raw_quality_report(spark, sf_dir), f"{out_dir}/checks")
    clean = payments.clean_payments(spark, sf_dir).select("txn_id", "class", *FEATURES)
    split = sampling.stratified_split(clean, "txn_id", "class", seed=42, test=0.2)
    split = write_parquet(split, f"{out_dir}/splits", partition_by=["split"])
    train = split.where(F.col("split") == "train")
    stats = payments.fit_standardizer(train, FEATURES).first().asDict()
    scaled = split.select(
        "txn_id", "class", "split",
        *[F.when(F.lit(stats[f"sd_{c}"] or 0.0) == 0, F.lit(0.0)).otherwise((F.col(c) - stats[f"mean_{c}"]) / F.lit(stats[f"sd_{c}"] or 1.0)).alias(c)
          for c in FEATURES],
    )
    tr = sampling.balanced_weights(scaled.where(F.col("split") == "train"), "class")
    imp = md.importances(spark, md.fit_forest(tr, FEATURES, weight="weight", n_trees=50), FEATURES).collect()
    chosen = [r["feature"] for r in imp if r["importance"] > IMPORTANCE_THRESHOLD] or [r["feature"] for r in imp[:IMPORTANCE_TOP]]
    chosen = [c for c in FEATURES if c in set(chosen) | set(FORCED)]
    folded = sampling.assign_folds(tr, "txn_id", "class", 3, 42).cache()
    points = [dict(n_trees=t, max_depth=d) for t, d in TRAINING_GRID]
    scores = _cv_scores(folded, points, chosen, "weight")
    board = write_parquet(_leaderboard(scores, points, ["n_trees", "max_depth"]), f"{out_dir}/trials")
    best = board.where("best").first()
    model = md.fit_forest(tr, chosen, weight="weight", n_trees=best["n_trees"], max_depth=best["max_depth"])
    md.save_model(model, chosen, os.path.join(out_dir, "model"), scaler={c: [stats[f"mean_{c}"], stats[f"sd_{c}"]] for c in FEATURES})
    test = md.class1_probability(model, scaled.where(F.col("split") == "test"))
    m = ev.binary_metrics(test, "class", "prediction").crossJoin(ev.roc_auc(test, "class", "prob_fraud").select("auc"))
    m = m.crossJoin(test.agg(F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("class") == 1).alias("n_test_fraud")))
    names = ["accuracy", "precision", "recall", "f1", "fpr", "roc_auc", "n_test", "n_test_fraud"]
    long = m.withColumnRenamed("auc", "roc_auc").selectExpr(
        f"stack({len(names)}, " + ", ".join(f"'{n}', cast({n} as double)" for n in names) + ") as (metric, value)",
        f"f1 >= {F1_GATE} and roc_auc >= {AUC_GATE} as passed",
    )
    out = write_parquet(long, f"{out_dir}/metrics")
    passed = out.where("metric = 'f1'").first()["passed"]
    write_parquet(spark.createDataFrame([("fraud_forest", 1, "Staging" if passed else "None", "READY")], "model string, version int, stage string, status string"),
                  f"{out_dir}/registry")
    return out


def _cv_scores(train: DataFrame, points: list[dict], features: list[str], weight: str | None, metric: str = "f1") -> DataFrame:
    """Score of every (point, fold) when fitted on the other folds.

    Features are assembled and cached once. Points share trees: a smaller or shallower
    forest is part of the larger one with the same leaf size, so that one is grown for both.
    """
    row = F.xxhash64(*[c for c in train.columns if c != "fold"]).alias("_row")
    cols = ["fold", F.col("class").cast("double").alias("class"), row, *features] + ([weight] if weight else [])
    vec = md.assemble(train.select(*cols), features).select("fold", "class", "_row", "_features", *([weight] if weight else [])).cache()
    counts = md.fold_counts(vec, points, "class", weight)
    vec.unpersist()
    return ev.metrics_from_counts(counts, ["point", "fold"]).select("point", "fold", F.col(metric).alias("score"))


def random_points(n: int = 20, seed: int = 42) -> list[dict]:
    """``n`` seeded draws from trees 50..300, depth 3..20 and leaf size 1..10."""
    rng = random.Random(seed)
    return [dict(n_trees=rng.randint(50, 300), max_depth=rng.randint(3, 20), min_leaf=rng.randint(1, 10)) for _ in range(n)]


def random_search_forest(spark: SparkSession, sf_dir: str, n: int = 20, k: int = 5, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Twenty seeded forest points scored by five-fold cross-validated class-1 recall; the first best is marked."""
    out_dir = out_dir or work_dir(spark, "random_search_forest")
    train = payments.training_folds(spark, sf_dir, k=k).select("txn_id", "class", "fold")
    train = train.join(split_rows(spark, sf_dir).select("txn_id", *FEATURES), "txn_id")
    points = random_points(n, seed)
    board = _leaderboard(_cv_scores(train, points, FEATURES, None, "recall"), points, ["n_trees", "max_depth", "min_leaf"])
    return write_parquet(board, f"{out_dir}/trials")


def nested_cv_forest(spark: SparkSession, sf_dir: str, outer: int = 3, inner: int = 3, seed: int = 42) -> DataFrame:
    """Grid search with inner folds inside each outer fold; outer-fold metrics, their means and the winner."""
    p = payments.labelled(spark, sf_dir)
    rows = p.where(md.complete(p, FEATURES)).select("txn_id", "class", *FEATURES)
    folded = sampling.assign_folds(rows, "txn_id", "class", outer, seed).withColumnRenamed("fold", "outer").cache()
    points = [dict(n_trees=t, max_depth=d) for t, d in GRID]
    out = []
    for o in sorted(r[0] for r in folded.select("outer").distinct().collect()):
        rest = folded.where(F.col("outer") != o).drop("outer")
        inner_rows = sampling.assign_folds(rest, "txn_id", "class", inner, seed)
        board = _leaderboard(_cv_scores(inner_rows, points, FEATURES, None, "f1"), points, ["n_trees", "max_depth"])
        best = board.where("best").first()
        model = md.fit_forest(rest, FEATURES, n_trees=best["n_trees"], max_depth=best["max_depth"])
        held = md.class1_probability(model, folded.where(F.col("outer") == o))
        m = ev.binary_metrics(held, "class", "prediction").select(
            F.lit(o).cast("int").alias("fold"), F.lit(best["n_trees"]).alias("n_trees"), F.lit(best["max_depth"]).alias("max_depth"),
            "accuracy", "precision", "recall", "f1", *[F.col(c).cast("double").alias(c) for c in ("tp", "fp", "tn", "fn")],
        )
        out.append(m)
    folds = out[0]
    for m in out[1:]:
        folds = folds.unionByName(m)
    folds = folds.cache()
    metrics = ["accuracy", "precision", "recall", "f1", "tp", "fp", "tn", "fn"]
    means = folds.agg(*[F.avg(c).alias(c) for c in metrics]).select(
        F.lit(None).cast("int").alias("fold"), F.lit(None).cast("int").alias("n_trees"), F.lit(None).cast("int").alias("max_depth"), *metrics
    )
    win = folds.orderBy(F.col("accuracy").desc(), "fold").limit(1).select("fold", F.lit(True).alias("winner"))
    both = folds.unionByName(means).join(win, "fold", "left")
    return both.select("fold", F.col("n_trees").cast("int"), F.col("max_depth").cast("int"), *metrics,
                       F.coalesce("winner", F.lit(False)).alias("winner"))


def trained_model_path(spark: SparkSession, sf_dir: str) -> str:
    """Folder of a model saved by ``fraud_model_training`` for the tables in ``sf_dir`` (trained now if absent)."""
    import hashlib

    run = "model-" + hashlib.md5(sf_dir.rstrip("/").encode()).hexdigest()[:12]
    out_dir = work_dir(spark, "fraud_model_training", run)
    path = os.path.join(out_dir, "model")
    try:
        md.load_model(spark, path)
    except Exception:  # no readable model yet: train one
        fraud_model_training(spark, sf_dir, out_dir)
    return path


def scaled_features(df: DataFrame, features: list[str], scaler: dict) -> DataFrame:
    cols = []
    for c in features:
        mean, sd = scaler.get(c, [0.0, 1.0])
        x = F.when(~md.missing(c), F.col(c)) if c in df.columns else F.lit(None)
        cols.append(F.when(F.lit(sd or 0.0) == 0, F.when(x.isNotNull(), F.lit(0.0))).otherwise((x - mean) / F.lit(sd or 1.0)).alias(c))
    return df.select(*[c for c in df.columns if c not in features], *cols)


def fraud_batch_scoring(spark: SparkSession, sf_dir: str, model_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score every payment row with the saved model; unscorable rows are kept as Error; exported as CSV."""
    out_dir = out_dir or work_dir(spark, "fraud_batch_scoring")
    model, features, scaler = md.load_model(spark, model_path or trained_model_path(spark, sf_dir))
    rows = scaled_features(read_table(spark, sf_dir, "transactions").select("txn_id", *FEATURES), features, scaler)
    scored = md.score_with_errors(model, features, rows, ["txn_id"])
    scored = write_parquet(scored, f"{out_dir}/scored")
    write_csv(scored, f"{out_dir}/scored_csv")
    return scored


def save_load_model(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit, save with its feature list and scaler, reload, and compare test-row probabilities before and after."""
    out_dir = out_dir or work_dir(spark, "save_load_model")
    rows = split_rows(spark, sf_dir).cache()
    train = rows.where(F.col("split") == "train")
    stats = payments.fit_standardizer(train, FEATURES).first().asDict()
    scaler = {c: [stats[f"mean_{c}"], stats[f"sd_{c}"]] for c in FEATURES}
    scaled = scaled_features(rows.select("txn_id", "split", "class", *FEATURES), FEATURES, scaler)
    model = md.fit_forest(scaled.where(F.col("split") == "train"), FEATURES)
    test = scaled.where(F.col("split") == "test")
    before = md.class1_probability(model, test).select("txn_id", F.col("prob_fraud").alias("prob_before"))
    before = write_parquet(before, f"{out_dir}/before")
    path = os.path.join(out_dir, "model")
    md.save_model(model, FEATURES, path, scaler)
    loaded, feats, sc = md.load_model(spark, path)
    again = scaled_features(rows.where(F.col("split") == "test").select("txn_id", *FEATURES), feats, sc)
    after = md.class1_probability(loaded, again).select("txn_id", F.col("prob_fraud").alias("prob_after"))
    j = before.join(after, "txn_id")
    return j.select("txn_id", "prob_before", "prob_after", (F.col("prob_before") == F.col("prob_after")).alias("same"))
