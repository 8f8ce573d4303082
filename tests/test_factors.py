"""Fold-in, top-N and explanations against NumPy on small made-up factors, and blocked scoring against one block."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldwork.operators import factors as fx


@pytest.fixture(scope="module")
def small(spark):
    rng = np.random.default_rng(7)
    items = [(int(i), [float(x) for x in rng.normal(size=2)], float(rng.normal() * 0.1)) for i in range(1, 41)]
    ratings = [(int(u), int(m), float(rng.integers(1, 11)) / 2) for u in range(1, 9) for m in rng.choice(range(1, 41), size=6, replace=False)]
    idf = spark.createDataFrame(items, "movie_id long, v array<double>, b double")
    rdf = spark.createDataFrame(ratings, "user_id long, movie_id long, r double")
    return items, ratings, idf, rdf


def test_fold_in_matches_numpy(spark, small):
    items, ratings, idf, rdf = small
    hist = rdf.join(idf, "movie_id").select("user_id", "r", "v", "b")
    got = {r.user_id: r for r in fx.fold_in(fx.user_moments(hist, 2), 2).collect()}
    vec = {i: (np.array(v), b) for i, v, b in items}
    for u in {x[0] for x in ratings}:
        rows = [(vec[m][0], r, vec[m][1]) for uu, m, r in ratings if uu == u]
        a = fx.LAM * sum(np.outer(v, v) for v, _, _ in rows) + fx.TAU * np.eye(2)
        rhs = fx.LAM * sum(v * (r - b) for v, r, b in rows)
        uvec = np.linalg.solve(a, rhs)
        bias = fx.LAM * sum(r - uvec @ v - b for v, r, b in rows) / (fx.LAM * len(rows) + fx.GAMMA)
        assert np.allclose(got[u].factors, uvec) and abs(got[u].user_bias - bias) < 1e-9


def test_one_set_of_moments_serves_vectors_and_explanations(spark, small):
    """Weighted moments hold the plain sums too, also where a user's ratings come in several batches and some come twice."""
    items, ratings, idf, rdf = small
    hist = rdf.unionByName(rdf.where("user_id < 3")).join(idf, "movie_id").select("user_id", "r", "v", "b")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        moments = fx.user_moments(hist, 2, weighted=True)
        vectors = {r.user_id: r for r in fx.fold_in(moments, 2).collect()}
        inverses = {r.user_id: r.a_inv for r in fx.inverse_systems(moments, 2, fx.LAM, fx.TAU).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    vec = {i: (np.array(v), b) for i, v, b in items}
    assert len(vectors) == len(inverses) == 8
    for u in range(1, 9):
        rows = [(*vec[m], r) for uu, m, r in ratings if uu == u] * (2 if u < 3 else 1)
        plain = fx.LAM * sum(np.outer(v, v) for v, _, _ in rows) + fx.TAU * np.eye(2)
        weighted = fx.LAM * sum(r * np.outer(v, v) for v, _, r in rows) + fx.TAU * np.eye(2)
        assert vectors[u].n == len(rows)
        assert np.allclose(vectors[u].factors, np.linalg.solve(plain, fx.LAM * sum(v * (r - b) for v, b, r in rows)))
        assert np.allclose(inverses[u], np.linalg.inv(weighted).ravel())


@pytest.mark.parametrize("row", [(1, None, [1.0, 0.0], 0.0), (1, 5.0, None, 0.0), (1, 5.0, [1.0, None], 0.0), (1, 5.0, [1.0, 0.0], None), (1, 5.0, [1.0], 0.0)])
def test_moments_refuse_ratings_without_value_or_factors(spark, row):
    rows = spark.createDataFrame([row, (2, 3.0, [0.5, 0.5], 0.1)], "user_id long, r double, v array<double>, b double")
    with pytest.raises(Exception, match="a rating lacks|other than 2 factors"):
        fx.user_moments(rows, 2).collect()


def test_no_ratings_give_no_moments(spark):
    assert fx.user_moments(spark.createDataFrame([], "user_id long, r double, v array<double>, b double"), 2).collect() == []


def test_single_rating_example(spark):
    items = spark.createDataFrame([(1, [1.0, 0.0], 0.0)], "movie_id long, v array<double>, b double")
    hist = spark.createDataFrame([(1, 5.0)], "user_id long, r double").crossJoin(items).select("user_id", "r", "v", "b")
    row = fx.fold_in(fx.user_moments(hist, 2), 2).first()
    assert np.allclose(row.factors, [0.25, 0.0]) and abs(row.user_bias - 0.475 / 0.14) < 1e-9


def test_blocked_top_n_equals_single_block(spark, small, monkeypatch):
    items, ratings, idf, rdf = small
    hist = rdf.join(idf, "movie_id").select("user_id", "movie_id", "r", "v", "b")
    users = fx.fold_in(fx.user_moments(hist, 2), 2).join(hist.groupBy("user_id").agg(F.collect_list("movie_id").alias("seen")), "user_id")
    one = sorted(tuple(r) for r in fx.top_n(users, idf, 2, 5).collect())
    many = sorted(tuple(r) for r in fx.top_n(users, idf, 2, 5, max_cells=16).collect())
    assert [r[:3] for r in one] == [r[:3] for r in many] and len(one) == 8 * 5
    assert np.allclose([r[3] for r in one], [r[3] for r in many])
    monkeypatch.setattr(fx, "MAX_SCORES", 1)  # one user at a time
    single = sorted(tuple(r) for r in fx.top_n(users, idf, 2, 5).collect())
    assert [r[:3] for r in one] == [r[:3] for r in single] and np.allclose([r[3] for r in one], [r[3] for r in single])
    seen = {(u, m) for u, m, _ in ratings}
    assert not any((u, m) in seen for u, _, m, _ in one)


@pytest.mark.parametrize("heavy", [fx.HEAVY, 2])
def test_contributions_match_numpy(spark, small, monkeypatch, heavy):
    """Also with histories dealt to parts of two ratings."""
    monkeypatch.setattr(fx, "HEAVY", heavy)
    items, ratings, idf, rdf = small
    hist = rdf.join(idf, "movie_id")
    inverses = fx.inverse_systems(fx.user_moments(hist.select("user_id", "r", "v", "b"), 2, weighted=True), 2, fx.LAM, fx.TAU)
    recs = spark.createDataFrame([(u, m) for u in range(1, 9) for m in (1, 2, 3)], "user_id long, movie_id long")
    past = hist.select("user_id", F.col("movie_id").alias("past_movie_id"), "r", "v")
    got = {(r.user_id, r.movie_id, r.position): (r.past_movie_id, r.contribution) for r in fx.contributions(recs, inverses, past, idf, 2).collect()}
    vec = {i: np.array(v) for i, v, _ in items}
    assert len(got) == 8 * 3 * 3
    for u in range(1, 9):
        own = [(m, r) for uu, m, r in ratings if uu == u]
        a = fx.LAM * sum(r * np.outer(vec[m], vec[m]) for m, r in own) + fx.TAU * np.eye(2)
        for i in (1, 2, 3):
            best = sorted((-r * (np.linalg.inv(a) @ vec[i]) @ vec[m], m) for m, r in own)[:3]
            for place, (c, m) in enumerate(best, 1):
                assert got[u, i, place][0] == m and got[u, i, place][1] == pytest.approx(-c)


def test_history_moves_once_to_meet_recommendations(spark, small):
    """Long histories are looked up without a shuffle, also where Spark would not choose that by itself."""
    items, ratings, idf, rdf = small
    past = rdf.join(idf, "movie_id").select("user_id", F.col("movie_id").alias("past_movie_id"), "r", "v")
    inverses = spark.createDataFrame([(1, [1.0, 0.0, 0.0, 1.0])], "user_id long, a_inv array<double>")
    recs = spark.createDataFrame([(1, 1)], "user_id long, movie_id long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = fx.contributions(recs, inverses, past, idf, 2)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    lookups = [line for line in plan.splitlines() if "Join" in line and "LeftOuter" in line]
    assert len(lookups) == 2 and all("BroadcastHashJoin" in line for line in lookups)
    inner = [line[line.index("Join"):].split(",")[0] for line in plan.splitlines() if "Join [" in line and "Inner" in line]
    assert "user_id" in inner[1] and "movie_id" in inner[2], "films join the recommendations before the larger inverses do"


def test_membership_flags(spark):
    from fieldwork.plans import movies

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    listed = {(r.list, r.user_id, r.movie_id) for r in movies.apply_list_actions(spark, folder).collect()}
    recommended = {(r.user_id, r.movie_id) for r in movies.recommend_for_users(spark, folder).collect()}
    rows = movies.membership_flags(spark, folder).collect()
    assert {(r.user_id, r.movie_id) for r in rows} == recommended and len(rows) == len(recommended)
    assert all(r.liked == (("likes", r.user_id, r.movie_id) in listed) for r in rows)
    assert all(r.on_watchlist == (("watchlist", r.user_id, r.movie_id) in listed) for r in rows)


def test_trained_factors_beat_bias_baseline_on_held_out_ratings(spark):
    from fieldwork.plans import movies

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    r = spark.read.parquet(os.path.join(folder, "ratings.parquet")).select("user_id", "movie_id", "rating")
    h = F.md5(F.concat_ws(":", F.col("user_id").cast("string"), F.col("movie_id").cast("string")))
    ranked = r.withColumn("_h", h)
    cut = ranked.orderBy("_h").select("_h").collect()[ranked.count() // 10 - 1]["_h"]
    test, train = ranked.where(F.col("_h") <= cut), ranked.where(F.col("_h") > cut)
    f = movies.train_factors(train.drop("_h")).cache()
    mu = f.first()["mu"]
    hist = train.join(f, "movie_id").select("user_id", (F.col("rating") - F.lit(mu)).alias("r"), F.col("factors").alias("v"), F.col("bias").alias("b"))
    users = fx.fold_in(fx.user_moments(hist, movies.RANK), movies.RANK).withColumnRenamed("factors", "u")
    j = test.join(f, "movie_id").join(users, "user_id")
    dot = F.aggregate(F.zip_with("u", "factors", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    res = j.agg(
        F.sqrt(F.avg((F.col("rating") - F.lit(mu) - F.col("bias") - dot) ** 2)).alias("model"),
        F.sqrt(F.avg((F.col("rating") - F.lit(mu) - F.col("bias")) ** 2)).alias("baseline"),
    ).first()
    assert res["model"] < res["baseline"]
    rows = movies.train_item_factors(spark, folder).collect()
    assert rows and all(len(x.factors) == 15 and all(np.isfinite(x.factors)) and np.isfinite(x.bias) for x in rows)


def test_film_factors_are_read_once(spark, small_dir):
    """The scan that joins the history also serves scoring and explanations."""
    from fieldwork.plans import movies

    spark.catalog.clearCache()
    explained = movies.explain_recommendations(spark, small_dir)
    assert movies.item_factors(spark, small_dir).storageLevel.useMemory
    plan = explained._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Relation [" in line and "factors#" in line]
    assert explained.where("position > 3 or contribution is null").count() == 0 < explained.count()
