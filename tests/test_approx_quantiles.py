"""Sketch quantiles per card are amounts whose rank is within 0.01 n of the exact rank, hot card included."""

from __future__ import annotations

import math
import os
from bisect import bisect_left, bisect_right

import pytest

from fieldwork.plans import payments


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_amount_quantile_ranks(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = spark.read.parquet(os.path.join(path, "transactions.parquet")).dropDuplicates(["txn_id"]).select("card_id", "amount").collect()
    amounts = {}
    for r in rows:
        if r.amount is not None and not math.isnan(r.amount):
            amounts.setdefault(r.card_id, []).append(r.amount)
            amounts.setdefault(None, []).append(r.amount)
    got = {r.card_id: r for r in payments.approx_amount_quantiles(spark, path).collect()}
    assert set(got) == set(amounts)
    for card, xs in amounts.items():
        xs.sort()
        n = len(xs)
        g = got[card]
        assert g.n == n
        for p, q in ((0.25, g.q25), (0.5, g.q50), (0.75, g.q75), (0.99, g.q99)):
            lo, hi = bisect_left(xs, q) + 1, bisect_right(xs, q)
            assert hi >= lo, "not one of the group's amounts"
            target = p * n
            assert min(abs(lo - target), abs(hi - target)) <= max(0.01 * n, 1) or lo <= target <= hi
