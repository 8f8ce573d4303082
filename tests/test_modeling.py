"""Fraud model jobs: quality on the planted signal, importances, reload equality and scoring that keeps every row."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import fieldwork
from fieldwork.plans import modeling
from fieldwork.sources.tables import FEATURES


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_cumulative_selection_keeps_crossing_feature(spark, folder):
    rows = sorted(modeling.select_by_cumulative_importance(spark, folder).collect(), key=lambda r: r.cumulative)
    kept = [r for r in rows if r.kept]
    assert kept and kept[-1].cumulative >= 0.8 * rows[-1].cumulative
    assert len(kept) == 1 or kept[-2].cumulative < 0.8 * rows[-1].cumulative


@pytest.mark.parametrize("threshold", [0.02, 2.0])
def test_selected_columns_are_written(spark, folder, tmp_path, threshold):
    rows = modeling.select_by_importance(spark, folder, threshold, keep=["v3"], out_dir=str(tmp_path)).collect()
    best = {r.feature for r in sorted(rows, key=lambda r: (-r.importance, r.feature))[:10]}
    above = {r.feature for r in rows if r.importance > threshold}
    selected = {r.feature for r in rows if r.selected}
    assert len(rows) == 29 and selected == (above or best) | {"v3"}
    table = spark.read.parquet(str(tmp_path / "payments"))
    source = spark.read.parquet(os.path.join(folder, "transactions.parquet"))
    assert set(table.columns) == {"txn_id", "class"} | selected
    assert table.exceptAll(source.select(table.columns).distinct()).count() == 0
    assert table.count() == source.select("txn_id").distinct().count()


def test_training_gate_and_scoring(spark, folder):
    metrics = {r.metric: (r.value, r.passed) for r in modeling.fraud_model_training(spark, folder).collect()}
    assert metrics["roc_auc"][0] >= 0.9 and all(0 <= metrics[m][0] <= 1 for m in ("accuracy", "precision", "recall", "f1", "fpr"))
    assert metrics["f1"][1] == (metrics["f1"][0] >= 0.75 and metrics["roc_auc"][0] >= 0.8)
    scored = modeling.fraud_batch_scoring(spark, folder)
    n_in = spark.read.parquet(os.path.join(folder, "transactions.parquet")).count()
    assert scored.count() == n_in
    bad = scored.where(F.col("prediction") == -1)
    assert bad.where((F.col("label") != "Error") | F.col("prob_fraud").isNotNull()).count() == 0
    good = scored.where(F.col("prediction") >= 0)
    assert good.where((F.col("prediction") != (F.col("prob_fraud") >= 0.5).cast("int"))
                      | (F.abs(F.col("confidence") - F.greatest("prob_fraud", 1 - F.col("prob_fraud"))) > 1e-12)).count() == 0


def test_reload_gives_same_probabilities(spark, folder):
    rows = modeling.save_load_model(spark, folder).collect()
    assert rows and all(r.same for r in rows)


LOAD_AND_SCORE = """
import sys
from fieldwork.operators import modeling
from fieldwork.plans.modeling import scaled_features
from fieldwork.session import build_session

spark = build_session("local[2]", shuffle_partitions=2)
model, features, scaler = modeling.load_model(spark, sys.argv[1] + "/model")
rows = scaled_features(spark.read.parquet(sys.argv[1] + "/rows"), features, scaler)
modeling.class1_probability(model, rows).select("txn_id", "prob_fraud").write.parquet(sys.argv[1] + "/again")
"""


def test_a_new_process_gives_same_probabilities(spark, folder, tmp_path):
    before = modeling.save_load_model(spark, folder, out_dir=str(tmp_path)).select("txn_id", "prob_before")
    rows = spark.read.parquet(os.path.join(folder, "transactions.parquet")).dropDuplicates(["txn_id"])
    rows.join(before, "txn_id").select("txn_id", *FEATURES).write.parquet(str(tmp_path / "rows"))
    subprocess.run([sys.executable, "-c", LOAD_AND_SCORE, str(tmp_path)], check=True, timeout=200, cwd=Path(fieldwork.__file__).parents[1])
    again = {r.txn_id: r.prob_fraud for r in spark.read.parquet(str(tmp_path / "again")).collect()}
    assert again and again == {r.txn_id: r.prob_before for r in before.collect()}


def test_random_search_scores_every_point_and_fold(spark, folder, monkeypatch):
    monkeypatch.setattr(modeling, "random_points", lambda n, seed: [dict(n_trees=3, max_depth=d, min_leaf=2) for d in (1, 5)[:n]])
    rows = modeling.random_search_forest(spark, folder, n=2, k=2).collect()
    assert sorted((r.point, r.fold) for r in rows) == [(p, f) for p in (0, 1) for f in sorted({r.fold for r in rows})]
    means = {p: np.mean([r.score for r in rows if r.point == p]) for p in (0, 1)}
    assert all(r.mean_score == pytest.approx(means[r.point]) for r in rows)
    assert {r.point for r in rows if r.best} == {0 if means[0] >= means[1] else 1}


def test_projection_matches_numpy(spark, folder):
    got = modeling.pca_projection(spark, folder).toPandas().sort_values("txn_id")
    rows = spark.read.parquet(os.path.join(folder, "transactions.parquet")).dropDuplicates(["txn_id"]).toPandas()
    rows = rows.dropna(subset=FEATURES).sort_values("txn_id")
    x = rows[FEATURES].to_numpy()
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    _, axes = np.linalg.eigh(np.cov(z.T))
    assert got.txn_id.tolist() == rows.txn_id.tolist()
    for k in (1, 2):
        assert np.allclose(np.abs(got[f"pc{k}"]), np.abs(z @ axes[:, -k]), atol=1e-6)
