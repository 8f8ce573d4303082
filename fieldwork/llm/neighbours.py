"""Nearest neighbours by inner product with one navigable small-world graph per shard.

Vectors are dealt to shards of some ten thousand. Each shard becomes one row: its
vectors, and for every level of its graph a flat array of neighbour positions. Nodes are
linked by searching the graph as it stands, so building takes about as long per node as
answering a query. Every query is sent to every shard, where it walks the graph and
scores a small part of the nodes; the shards' results are merged. Shards never move after
they are built but once, to the task that answers on them.

A shard has one graph for each range of lengths, as a graph leads astray among vectors of
very different lengths. Graphs of longer vectors are walked first; one whose vectors are
too short to better what a query has found is left out for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.llm.tables import stored

SHARD = 32_768
"""Vectors in a shard, about."""
LINKS = 32
"""Places for a node's links; it chooses 24 itself when it is added."""
CHOSEN = 24
LEVEL = 16
"""One node in so many is also on the next level."""
REACH = 96
"""Nodes among which a new node chooses its links."""
ADDED = 2048
"""Nodes added to a graph at once."""
TOGETHER = 512
"""Queries that walk a graph at once."""
ENTRIES = 32
"""Nodes that a search keeps on the upper levels."""
RANGE = 1.1
"""How many times as long as its shortest vector a graph's longest may be."""
FEWEST = 128
"""Vectors in a graph at least, whatever their lengths; the last graph of a shard may have fewer."""


def product(points: np.ndarray, near: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Inner product of each query with the points in its row of ``near``; -inf where that is -1."""
    return np.where(near >= 0, np.matmul(points[near], queries[:, :, None])[:, :, 0], -np.inf)


def best_first(near: np.ndarray, value: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-value, axis=1, kind="stable")[:, :most]
    return np.take_along_axis(near, order, 1), np.take_along_axis(value, order, 1)


def walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` best nodes each query meets, best first, and their products.

    Every query follows the links of its four best nodes that it has not left yet,
    until all of its best ``width`` have been left.
    """
    count, step = len(queries), 4
    seen = np.zeros((count, len(links) + 1), bool)  # the last place stands for -1
    best, value = np.full((count, width), -1, np.int32), np.full((count, width), -np.inf, np.float32)
    waiting = np.zeros((count, width), bool)
    live, fresh = np.arange(count), entry
    seen[live[:, None], fresh] = True
    seen[:, -1] = False
    while len(live):
        nodes, score = np.hstack([best[live], fresh]), np.hstack([value[live], product(points, fresh, queries[live])])
        open_now = np.hstack([waiting[live], fresh >= 0])
        keep = np.argpartition(-score, width - 1, axis=1)[:, :width]
        nodes, score, open_now = (np.take_along_axis(x, keep, 1) for x in (nodes, score, open_now))
        turn = np.argpartition(np.where(open_now, -score, np.inf), step - 1, axis=1)[:, :step]
        leave = np.where(np.take_along_axis(open_now, turn, 1), np.take_along_axis(nodes, turn, 1), -1)
        np.put_along_axis(open_now, turn, False, 1)
        best[live], value[live], waiting[live] = nodes, score, open_now
        going = (leave >= 0).any(axis=1)
        live, leave = live[going], leave[going]
        fresh = np.where(leave[:, :, None] >= 0, links[leave], -1).reshape(len(live), step * LINKS)
        fresh.sort(axis=1)
        again = seen[live[:, None], fresh]
        again[:, 1:] |= fresh[:, 1:] == fresh[:, :-1]
        fresh[again] = -1
        seen[live[:, None], fresh] = True
        seen[:, -1] = False
    return best_first(best, value, width)


def search(points: np.ndarray, levels: list[np.ndarray], queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the ``width`` best nodes found for each query, -1 where there are fewer, and their products."""
    found = []
    for k in range(0, len(queries), TOGETHER):
        own = queries[k : k + TOGETHER]
        entry = np.tile(np.arange(min(len(levels[-1]), LEVEL), dtype=np.int32), (len(own), 1))
        for depth in range(len(levels) - 1, -1, -1):
            entry, value = walk(points, levels[depth], own, entry, width if depth == 0 else ENTRIES)
        found.append((entry, value))
    return np.vstack([f for f, _ in found]), np.vstack([v for _, v in found])


def spread(points: np.ndarray, near: np.ndarray, value: np.ndarray, most: int) -> np.ndarray:
    """Which of its near nodes, nearest first, each node links to: those nearer to it than to any chosen before."""
    own = points[near]
    alike = np.matmul(own, own.transpose(0, 2, 1))
    chosen, count = np.zeros(near.shape, bool), np.zeros(len(near), np.int64)
    for k in range(near.shape[1]):
        rival = np.where(chosen, alike[:, k], -np.inf).max(axis=1)
        chosen[:, k] = (count < most) & (near[:, k] >= 0) & (value[:, k] > rival)
        count += chosen[:, k]
    return chosen


def add_nodes(points: np.ndarray, links: np.ndarray, upper: list[np.ndarray], first: int, last: int) -> None:
    """Link the nodes from ``first`` to ``last`` to those before them and to each other, and those back to them."""
    new = points[first:last]
    value = new @ new.T
    np.fill_diagonal(value, -np.inf)
    near = np.tile(np.arange(first, last, dtype=np.int32), (len(new), 1))
    near, value = best_first(near, value, min(len(new) - 1, REACH))
    if first:
        levels = [links[:first], *upper] if upper and first >= len(upper[0]) else [links[:first]]
        old, old_value = search(points, levels, new, REACH)
        near, value = np.hstack([near, old]), np.hstack([value, old_value])
    near, value = best_first(near, value, REACH)
    edges = []
    for k in range(0, len(near), TOGETHER):
        own, own_value = near[k : k + TOGETHER], value[k : k + TOGETHER]
        row, place = np.nonzero(spread(points, own, own_value, CHOSEN))
        edges.append((row + first + k, own[row, place], own_value[row, place]))
    a, b, alike = (np.concatenate(x) for x in zip(*edges))
    a, b, alike = np.concatenate([a, b]), np.concatenate([b, a]).astype(np.int32), np.concatenate([alike, alike])
    order = np.lexsort((-alike, a))
    a, b = a[order], b[order]
    nodes, start, row = np.unique(a, return_index=True, return_inverse=True)
    place = np.arange(len(a)) - start[row]
    keep = place < LINKS
    more = np.full((len(nodes), LINKS), -1, np.int32)
    more[row[keep], place[keep]] = b[keep]
    for k in range(0, len(nodes), TOGETHER):
        own = nodes[k : k + TOGETHER]
        near = np.hstack([links[own], more[k : k + TOGETHER]])
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        full = (near >= 0).sum(axis=1) > LINKS
        links[own[~full]] = np.sort(near[~full], axis=1)[:, -LINKS:]
        if full.any():
            own, near = own[full], near[full]
            near, value = best_first(near, product(points, near, points[own]), LINKS + LINKS // 2)
            chosen = spread(points, near, value, LINKS)
            order = np.argsort(~chosen, axis=1, kind="stable")[:, :LINKS]
            links[own] = np.take_along_axis(np.where(chosen, near, -1), order, 1)


def build(points: np.ndarray) -> list[np.ndarray]:
    """The links of each level, lowest first. The first nodes, one in ``LEVEL``, are also on the next level."""
    sizes, levels = [len(points)], []
    while sizes[-1] > LEVEL * LEVEL:
        sizes.append(sizes[-1] // LEVEL)
    for n in reversed(sizes):
        links = np.full((n, LINKS), -1, np.int32)
        for first in range(0, n, ADDED):
            add_nodes(points, links, levels, first, min(n, first + ADDED))
        levels.insert(0, links)
    return levels


def lifted(vectors: np.ndarray) -> np.ndarray:
    """The vectors in units of the longest one's length, with one more entry that gives all of them length 1.

    The largest inner product with a query, whose own entry is 0, is then the nearest point.
    """
    vectors = vectors / np.linalg.norm(vectors, axis=1).max()
    rest = np.sqrt(np.maximum(1 - (vectors * vectors).sum(axis=1), 0))
    return np.hstack([vectors, rest[:, None]]).astype(np.float32)


def length_ranges(length: np.ndarray) -> list[int]:
    """Where the graphs of a shard begin and end, whose vectors are sorted from long to short."""
    cuts = [0]
    while cuts[-1] < len(length):
        alike = np.searchsorted(-length, -length[cuts[-1]] / RANGE, side="right")
        cuts.append(min(len(length), max(int(alike), cuts[-1] + FEWEST)))
    return cuts


def build_ranges(vectors: np.ndarray) -> tuple[np.ndarray, list[list[np.ndarray]]]:
    """An order of the vectors and the levels of one graph for each range of lengths in that order."""
    length = np.linalg.norm(vectors, axis=1)
    order, chance, graphs = np.argsort(-length, kind="stable"), np.random.default_rng(0), []
    cuts = length_ranges(length[order])
    for first, last in zip(cuts, cuts[1:]):
        order[first:last] = chance.permutation(order[first:last])
        graphs.append(build(lifted(vectors[order[first:last]])))
    return order, graphs


def open_ranges(vectors: np.ndarray, graphs: list[list[np.ndarray]]) -> list[tuple]:
    """First position, greatest length, points and levels of each graph; ``vectors`` are in the order of their graphs."""
    length, first, opened = np.linalg.norm(vectors, axis=1), 0, []
    for levels in graphs:
        last = first + len(levels[0])
        opened.append((first, length[first:last].max(), lifted(vectors[first:last]), levels))
        first = last
    return opened


def search_ranges(opened: list[tuple], queries: np.ndarray, k: int, width: int) -> np.ndarray:
    """Positions of the ``width`` best vectors found for each query, of which ``k`` and the query itself matter."""
    queries = queries / np.linalg.norm(queries, axis=1)[:, None]
    queries = np.pad(queries, ((0, 0), (0, 1))).astype(np.float32)
    near, value = np.full((len(queries), width), -1), np.full((len(queries), width), -np.inf)
    for first, longest, points, levels in opened:
        ask = np.flatnonzero(longest * (1 + 1e-6) >= value[:, k])
        if len(ask):
            found, score = search(points, levels, queries[ask], width)
            found = np.where(found >= 0, found + first, -1)
            near[ask], value[ask] = best_first(np.hstack([near[ask], found]), np.hstack([value[ask], score * longest]), width)
    return near


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, width: int = 128) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for every row of ``queries``.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the product in double precision; ties go to the smaller id
    and a row is never its own neighbour. Vectors that are null, all zero, hold a null or
    non-finite component or are not as long as most take no part. ``width`` is how many
    nodes a search keeps in each shard; more find more. Equal vectors are indexed once and
    stand for their ``k + 1`` smallest ids, more of which no answer can hold.
    """

    def clean(df: DataFrame) -> DataFrame:
        fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        some = F.exists("embedding", lambda x: x != 0)
        return df.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & fine & some).select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
        )

    width = max(width, k + 1)
    sizes = clean(vectors).groupBy(F.size("embedding").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    usual = F.size("embedding") == (common["size"] if common else 0)
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    few = clean(vectors).where(usual).distinct().withColumn("place", place).where(F.col("place") <= k + 1)
    points = stored(few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "neighbours")
    shards = max(1, round(points.count() / SHARD))

    def index(table: pa.Table) -> pa.Table:
        ids = table.column("ids").combine_chunks()
        x = table.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        smallest = ids.values.to_numpy()[ids.offsets.to_numpy()[:-1]]
        order = np.argsort(smallest)
        ranked, graphs = build_ranges(x[order])
        order = order[ranked]
        return pa.table(
            {
                "shard": table.column("shard")[:1].cast(pa.int32()),
                "points": pa.array([x[order].tobytes()], pa.binary()),
                "ids": pa.array([ids.take(pa.array(order)).to_pylist()], pa.list_(pa.list_(pa.int64()))),
                "links": pa.array([[[level.tobytes() for level in levels] for levels in graphs]], pa.list_(pa.list_(pa.binary()))),
            }
        )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A shard's row comes first, then all queries, some at a time."""
        for batch in batches:
            built = np.flatnonzero(batch.column("points").is_valid())
            for first, last in zip([0, *built], [*built, batch.num_rows]):
                part = batch.slice(first, last - first)
                if part.num_rows and part.column("points")[0].is_valid:
                    points, ids, links = (part.column(c)[0].as_py() for c in ("points", "ids", "links"))
                    x = np.frombuffer(points).reshape(len(ids), -1)
                    opened = open_ranges(x, [[np.frombuffer(level, np.int32).reshape(-1, LINKS) for level in levels] for levels in links])
                    part = part.slice(1)
                if not part.num_rows:
                    continue
                query_ids = part.column("query_id").to_pylist()
                q = part.column("query").flatten().to_numpy().reshape(len(query_ids), -1)
                found = search_ranges(opened, q, k, width)
                out = []
                for query_id, own, near in zip(query_ids, q, found):
                    near = near[near >= 0]
                    score = x[near] @ own
                    hits = [(-s, i) for n in np.argsort(-score, kind="stable")[: 2 * k] for s in (score[n],) for i in ids[near[n]] if i != query_id]
                    out += [(query_id, i, -s) for s, i in sorted(hits)[:k]]
                if out:
                    a, b, c = zip(*out)
                    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(c, pa.float64())], names)

    names = ["query_id", "vec_id", "score"]
    shard = F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).cast("int").alias("shard")
    schema = "shard int, points binary, ids array<array<bigint>>, links array<array<binary>>"
    graphs = stored(points.select("*", shard).groupBy("shard").applyInArrow(index, schema), "neighbours")
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    asked = clean(queries).where(usual).distinct().select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"), every)
    met = graphs.unionByName(asked, allowMissingColumns=True).repartition(shards, "shard")
    hits = met.sortWithinPartitions("shard", F.col("query_id").asc_nulls_first()).mapInArrow(answer, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
