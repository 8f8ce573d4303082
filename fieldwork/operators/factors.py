"""Latent factor operators: user fold-in, top-N recommendation and score explanations.

Per-user normal equations are summed in two steps. Ratings are brought together
by user and NumPy adds up each user's share of an Arrow record batch, then
``Summarizer.sum`` adds these shares, so a user with millions of ratings costs
one fixed-size row per batch. The k-by-k solves also run in NumPy, per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LAM, TAU, GAMMA = 0.1, 1.9, 0.04
UNWEIGHTED_TAU = 0.1
BIAS_SCALE = 0.05
# Largest item factor table sent whole to every task (rows x rank doubles).
MAX_BROADCAST_CELLS = 50_000_000
# Scores (users x items) a task holds at a time.
MAX_SCORES = 10_000_000
# Ratings of one user that a task explains recommendations from.
HEAVY = 20_000


def user_moments(history: DataFrame, k: int, weighted: bool = False) -> DataFrame:
    """Per user the summed moments of its ratings against item factors.

    ``history``: ``user_id, r, b, v`` (v an array of k doubles), without nulls. Returns
    ``user_id, m`` where ``m`` is ``[n, sum r, sum b, sum v, sum v (r - b), sum v v']``,
    followed by ``sum r v v'`` when ``weighted``.

    The rebalance sends a user's ratings to one task, or to several where they are too many for one.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            values = batch.column("v").flatten()
            if values.null_count or any(c.null_count for c in batch.columns):
                raise ValueError("a rating lacks its user, its value or a film factor")
            if pc.any(pc.not_equal(pc.list_value_length(batch.column("v")), k)).as_py():
                raise ValueError(f"a film has other than {k} factors")
            user, r, b = (batch.column(c).to_numpy() for c in ("user_id", "r", "b"))
            v = values.to_numpy().reshape(-1, k)
            vv = (v[:, :, None] * v[:, None, :]).reshape(-1, k * k)
            parts = [np.column_stack([np.ones(len(r)), r, b]), v, v * (r - b)[:, None], vv]
            if weighted:
                parts.append(vv * r[:, None])
            first = np.flatnonzero(np.append(True, user[1:] != user[:-1]))
            m = np.hstack([np.add.reduceat(part, first) for part in parts])
            yield pa.RecordBatch.from_pydict({"user_id": user[first], "m": pa.array(list(m))})

    by_user = history.select("user_id", "r", "b", "v").hint("rebalance", "user_id").sortWithinPartitions("user_id")
    shares = by_user.mapInArrow(add_up, "user_id long, m array<double>").select("user_id", array_to_vector("m").alias("_m"))
    return shares.groupBy("user_id").agg(Summarizer.sum(F.col("_m")).alias("_s")).select("user_id", vector_to_array("_s").alias("m"))


def _solve_batch(m: np.ndarray, k: int, lam: float, tau: float) -> np.ndarray:
    """Solve ``(lam S_vv + tau I) u = lam S_v(r-b)`` for a batch; zeros where singular."""
    n = m.shape[0]
    svrb = m[:, 3 + k: 3 + 2 * k]
    svv = m[:, 3 + 2 * k: 3 + 2 * k + k * k].reshape(n, k, k)
    a = lam * svv + tau * np.eye(k)[None, :, :]
    rhs = lam * svrb
    u = np.zeros((n, k))
    ok = np.abs(np.linalg.det(a)) > 1e-300
    if ok.any():
        u[ok] = np.linalg.solve(a[ok], rhs[ok][:, :, None])[:, :, 0]
    return u


def fold_in(moments: DataFrame, k: int, lam: float = LAM, tau: float = TAU, gamma: float = GAMMA) -> DataFrame:
    """Closed-form user vectors and biases from summed moments.

    ``u = (lam sum v v' + tau I)^-1 lam sum v (r - b)`` and
    ``bias = lam (sum r - u . sum v - sum b) / (lam n + gamma)``.
    """
    schema = "user_id long, n long, factors array<double>, user_bias double"

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            m = np.stack(pdf["m"].to_numpy())
            u = _solve_batch(m, k, lam, tau)
            n = m[:, 0]
            sv = m[:, 3: 3 + k]
            bias = lam * (m[:, 1] - np.einsum("ij,ij->i", u, sv) - m[:, 2]) / (lam * n + gamma)
            yield pd.DataFrame({"user_id": pdf["user_id"].to_numpy(), "n": n.astype("int64"), "factors": list(u), "user_bias": bias})

    return moments.mapInPandas(solve, schema)


def inverse_systems(moments: DataFrame, k: int, lam: float, tau: float) -> DataFrame:
    """Per user the flattened inverse of ``lam sum w v v' + tau I``; ``w`` is ``r`` for weighted moments, else 1."""
    schema = "user_id long, a_inv array<double>"

    def inv(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            m = np.stack(pdf["m"].to_numpy())
            a = lam * m[:, -k * k:].reshape(-1, k, k) + tau * np.eye(k)
            yield pd.DataFrame({"user_id": pdf["user_id"].to_numpy(), "a_inv": list(np.linalg.inv(a).reshape(len(pdf), k * k))})

    return moments.mapInPandas(inv, schema)


def item_matrix(items: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Item ids, factor matrix and biases of a block already checked to be within the broadcast bound."""
    pdf = items.select("movie_id", "v", "b").toPandas().sort_values("movie_id")
    ids = pdf["movie_id"].to_numpy(dtype="int64")
    mat = np.stack(pdf["v"].to_numpy()) if len(pdf) else np.zeros((0, k))
    return ids, mat.astype("float64"), pdf["b"].to_numpy(dtype="float64")


def _block_top_n(users: DataFrame, items: DataFrame, k: int, n: int, bias_scale: float) -> DataFrame:
    """Local top ``n`` of each user against one broadcast block of items."""
    spark = users.sparkSession
    bc = spark.sparkContext.broadcast(item_matrix(items, k))
    schema = "user_id long, rank int, movie_id long, score double"

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_, mat_, bias_ = bc.value
        step = max(1, MAX_SCORES // max(1, len(ids_)))
        for pdf in (batch.iloc[at: at + step] for batch in batches for at in range(0, len(batch), step)):
            if len(ids_) == 0:
                continue
            u = np.stack(pdf["factors"].to_numpy())
            s = u @ mat_.T + bias_scale * bias_[None, :]
            seen = np.concatenate(pdf["seen"].to_list()).astype("int64")
            row = np.repeat(np.arange(len(pdf)), pdf["seen"].map(len))
            col = np.minimum(np.searchsorted(ids_, seen), len(ids_) - 1)
            known = ids_[col] == seen
            s[row[known], col[known]] = -np.inf
            out_u, out_r, out_m, out_s = [], [], [], []
            for uid, sc in zip(pdf["user_id"].to_numpy(), s):
                take = min(n, int(np.isfinite(sc).sum()))
                if take == 0:
                    continue
                cut = np.partition(sc, len(sc) - take)[len(sc) - take]
                cand = np.nonzero(sc >= cut)[0]
                order = cand[np.lexsort((ids_[cand], -sc[cand]))][:take]
                out_u += [uid] * take
                out_r += list(range(1, take + 1))
                out_m += list(ids_[order])
                out_s += list(sc[order])
            yield pd.DataFrame({"user_id": np.array(out_u, dtype="int64"), "rank": np.array(out_r, dtype="int32"),
                                "movie_id": np.array(out_m, dtype="int64"), "score": np.array(out_s, dtype="float64")})

    return users.mapInPandas(score, schema)


def top_n(users: DataFrame, items: DataFrame, k: int, n: int = 18, bias_scale: float = BIAS_SCALE,
          max_cells: int = MAX_BROADCAST_CELLS) -> DataFrame:
    """Top ``n`` unseen items per user by ``u . v + bias_scale * b``, ties to the smaller item id.

    ``users``: ``user_id, factors, seen`` (array of rated item ids);
    ``items``: ``movie_id, v, b``. Items are cut into blocks of at most
    ``max_cells`` factor values; each block is broadcast once and every task
    scores its users against it in NumPy, keeping a local top-n. With more
    than one block the per-block winners (at most ``n`` per user and block)
    are merged by a per-user window, so users x items is never shuffled.
    """
    n_items = items.count()
    blocks = max(1, -(-n_items * k // max_cells))
    if blocks == 1:
        return _block_top_n(users, items, k, n, bias_scale)
    keyed = items.withColumn("_block", F.pmod(F.xxhash64("movie_id"), F.lit(blocks)))
    parts = [_block_top_n(users, keyed.where(F.col("_block") == b).drop("_block"), k, n, bias_scale) for b in range(blocks)]
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("movie_id"))
    return merged.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def contributions(recs: DataFrame, inverses: DataFrame, history: DataFrame, items: DataFrame, k: int, top: int = 3) -> DataFrame:
    """Per recommended item the ``top`` past items contributing most, ``c = r_j (A^-1 v_i) . v_j``.

    ``recs``: ``user_id, movie_id``; ``inverses``: ``user_id, a_inv``;
    ``history``: ``user_id, past_movie_id, r, v``; ``items``: ``movie_id, v``.
    A history of more than ``HEAVY`` ratings is dealt to parts, which meet the user's
    recommendations in different tasks; each part's best are then merged.
    """
    counts = history.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / HEAVY).cast("int").alias("parts"))
    # Counted once for both joins; never more than one user for every HEAVY ratings, so no join has to shuffle for it.
    heavy = F.broadcast(counts.where(F.col("parts") > 1).cache())
    parts = F.coalesce("parts", F.lit(1))
    # Films first: an inverse has k times as many numbers as a film and would be repeated for each recommendation.
    w = recs.join(items.select("movie_id", F.col("v").alias("vi")), "movie_id").join(inverses, "user_id")
    rows = F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.slice("a_inv", i * k + 1, k))
    wi = w.select(
        "user_id", "movie_id",
        F.transform(rows, lambda row: F.aggregate(F.zip_with(row, F.col("vi"), lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)).alias("wv"),
    )
    wanted = wi.join(heavy, "user_id", "left").select("user_id", "movie_id", "wv", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    past = history.join(heavy, "user_id", "left").withColumn("part", F.pmod(F.xxhash64("past_movie_id"), parts).cast("int"))
    dot = F.aggregate(F.zip_with("wv", "v", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    c = wanted.join(past, ["user_id", "part"]).select("user_id", "movie_id", "part", "past_movie_id", (F.col("r") * dot).alias("contribution"))
    order = [F.col("contribution").desc(), F.col("past_movie_id")]
    for keys in (["user_id", "movie_id", "part"], ["user_id", "movie_id"]):
        c = c.withColumn("position", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("int")).where(F.col("position") <= top)
    return c.drop("part")
