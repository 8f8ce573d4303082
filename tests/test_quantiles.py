"""Exact quantiles match NumPy, also where one value fills most of a large group."""

from __future__ import annotations

import numpy as np

from fieldwork.operators.quantiles import exact_quantiles


def test_quantiles_with_a_hot_group_and_ties(spark):
    rng = np.random.default_rng(3)
    # made-up values: a hot group, one in which a single value holds 98 percent of the rows, and a one-row group
    rows = [(0, float(v)) for v in rng.normal(size=3000).round(2)]
    rows += [(1, float(v > 0.98)) for v in rng.random(5000)] + [(2, 7.0)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r.g: r for r in exact_quantiles(df, "x", [0.25, 0.5, 0.75, 0.99], by=["g"]).collect()}
    for g in (0, 1, 2):
        xs = np.array([x for gg, x in rows if gg == g])
        assert got[g].n == len(xs)
        assert np.allclose([got[g].q0, got[g].q1, got[g].q2, got[g].q3], np.percentile(xs, [25, 50, 75, 99]))
