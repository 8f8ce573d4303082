"""Small table helpers and the named promotion presets."""

from __future__ import annotations

import math
import os

import pytest
from conftest import duck_for

from fieldwork.operators import cleaning
from fieldwork.plans import payments, registry
from fieldwork.sources.tables import from_records


def test_drop_empty_and_project(spark):
    # made-up rows: column c is empty (null or NaN everywhere)
    df = spark.createDataFrame([(1, "a", None), (2, None, float("nan"))], "id long, s string, c double")
    assert cleaning.drop_empty_columns(df).columns == ["id", "s"]
    out = cleaning.project(df, keep=["id", "s"], rename={"s": "name"})
    assert out.columns == ["id", "name"]
    with pytest.raises(ValueError, match="unknown columns: zz"):
        cleaning.project(df, keep=["zz"])


def test_from_records_uses_declared_schema(spark):
    df = from_records(spark, [(1, "2024-01-15", "Apple", "3")], "food_counts")
    assert [f.name for f in df.schema.fields] == ["entry_id", "date_text", "food_item", "n_items"]


@pytest.mark.parametrize("preset", ["balanced", "staging", "production"])
def test_named_presets(spark, preset):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {(r.model, r.version): r for r in registry.promotion_gate(spark, folder, preset).collect()}
    con = duck_for(folder)
    latest = {}
    for model, version, metric, value in con.execute(
        "SELECT model, version, metric, value FROM metric_log WHERE run_kind = 'evaluation' ORDER BY logged_at, log_id"
    ).fetchall():
        latest[(model, version, metric)] = value
    ops = {">=": lambda a, b: a >= b, "<": lambda a, b: a < b}
    for model, version, status in con.execute("SELECT model, version, status FROM model_versions").fetchall():
        failed = sorted(m for m, op, t in registry.PROMOTION_PRESETS[preset]
                        if (v := latest.get((model, version, m))) is None or math.isnan(v) or not ops[op](v, t))
        r = got[(model, version)]
        assert list(r.failed) == failed and r.passed == (not failed and status != "FAILED_REGISTRATION")


def test_enrich_from_cache(spark):
    from fieldwork.plans import movies

    # made-up films and cache entries
    films = spark.createDataFrame([(1, "Alpha (1999)"), (2, "Beta Gamma (2001) (re-cut)"), (3, "Delta")], "movie_id long, title string")
    cache = spark.createDataFrame([(1, "p1.jpg", "about alpha"), (2, "p2.jpg", " ")], "movie_id long, poster string, description string")
    got = {r.movie_id: r for r in movies.enrich_from_cache(films, cache).collect()}
    assert (got[1].missing, got[1].search_title) == (False, None)
    assert (got[2].missing, got[2].search_title) == (True, "Beta Gamma")
    assert (got[3].missing, got[3].search_title, got[3].poster) == (True, "Delta", None)


def test_one_row_per_key_without_an_aggregate_per_column(spark, small_dir):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "b"), (None, "b")], "id int, x string")
    assert sorted(map(tuple, cleaning.one_per_key(rows, "id").collect()), key=str) == [(1, "a"), (2, None), (None, "b")]
    for table in (payments.payments(spark, small_dir), payments.labelled(spark, small_dir), payments.clean_payments(spark, small_dir)):
        assert "Aggregate" not in table._jdf.queryExecution().executedPlan().toString()
