"""Properties: splits survive repartitioning, folds are balanced, merges are idempotent, rated films are never recommended."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldwork.operators import interactions as ix
from fieldwork.operators import sampling
from fieldwork.plans import movies, payments


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_split_and_folds_ignore_partitioning(spark, folder):
    rows = payments.labelled(spark, folder).select("txn_id", "class")
    a = {r.txn_id: r.split for r in sampling.stratified_split(rows, "txn_id", "class").collect()}
    b = {r.txn_id: r.split for r in sampling.stratified_split(rows.repartition(7, "class"), "txn_id", "class").collect()}
    assert a == b
    folds = sampling.assign_folds(rows.repartition(5), "txn_id", "class", 3, 42).collect()
    overall = Counter(r.fold for r in folds)
    assert max(overall.values()) - min(overall.values()) <= 1
    for c in (0, 1):
        per = Counter(r.fold for r in folds if r["class"] == c)
        assert max(per.values()) - min(per.values()) <= 1


def test_quotas_are_cut_within_crowded_hashes(spark, monkeypatch):
    """The last row of a quota is found however few rows may be listed."""
    monkeypatch.setattr(sampling, "LISTED", 2)
    rows = spark.range(3000).selectExpr("id", "CAST(id % 3 = 0 AS int) AS class").union(spark.sql("SELECT 3000L, CAST(NULL AS int)"))
    for quota in (0, 1, 700, 1000, 5000):
        first = sampling.first_rows(rows, "id", "class", 9, lambda counts: {0: quota, 1: quota // 2}, prefix=1)
        found = {r.id for r in rows.where(first).collect()}
        ranked = [(r.id, r["class"]) for r in rows.orderBy(sampling.hash_order("id", 9), "id").collect()]
        expected = [i for i, c in ranked if c == 0][:quota] + [i for i, c in ranked if c == 1][: quota // 2]
        assert found == set(expected)


def test_rating_merge_is_idempotent(spark, folder):
    snap = movies.ratings_snapshot(spark, folder).cache()
    valid = (F.col("action") == "rate") & F.col("rating").between(0.5, 5.0)
    ch = movies.changes(spark, folder).where(valid | (F.col("action") == "unrate"))
    again = ix.upsert_ratings(snap, ch)
    key = ["user_id", "movie_id", "rating", "created_at", "updated_at"]
    assert sorted(tuple(r) for r in snap.select(*key).collect()) == sorted(tuple(r) for r in again.select(*key).collect())


def test_recommendations_skip_rated_films(spark, folder):
    recs = movies.recommend_for_users(spark, folder)
    hist = movies.history(spark, folder).select("user_id", "movie_id")
    assert recs.join(hist, ["user_id", "movie_id"]).count() == 0
    per_user = Counter(r.user_id for r in recs.select("user_id").collect())
    assert per_user and max(per_user.values()) <= 18
