"""Find every window of a text that an earlier document holds too, without comparing documents.

Each window of consecutive items (bytes or words) has an anchor: the smallest hash among
its shorter runs. Equal windows have equal anchors wherever they stand. Neighbouring
windows with one anchor form a segment, a few percent as many as there are items, and
only segment hashes travel:

1. Segments meet by anchor. A segment whose anchor occurs once in the corpus is done. One
   that an earlier document holds in full is covered in full.
2. The first holder of each remaining segment sends its items to a resolver, which finds
   those that stand in a smaller document's segments of the same anchors. A passage that
   very many documents hold in different surroundings gives one anchor as many different
   segments; those are sent window by window instead, spread by the windows' own hashes.
3. Both answers return to the documents, where the covered items are removed.

Documents get their answers by a part number made of their id and a salt from their text,
so nothing is broadcast or collected, whatever the corpus holds, and rows without an id or
with the same one do not all meet in one part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.tables import slices, stored
from fieldwork.llm.words import scatter

SLICE_CHARS = 1_500_000
PART_DOCS = 1000
"""About how many documents are finished together."""
CROWD = 10_000
"""Most different segments of one anchor that are resolved together."""
OPEN, CROWDED = 1, 2
SALTS = 256
ANSWER = "part long, keys binary, first binary, open binary"


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = a * np.uint64(0x9E3779B97F4A7C15) + b
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out


def doubled(x: np.ndarray, length: int, join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Join every run of ``length`` items by prefix doubling: pairs at offsets 1, 2, 4 ... and a last, overlapping one."""
    if len(x) < length:
        return x[:0]
    reach = 1
    while 2 * reach <= length:
        x, reach = join(x[:-reach], x[reach:]), 2 * reach
    return join(x[: len(x) - length + reach], x[length - reach :]) if reach < length else x


@dataclass
class Segments:
    """Windows of a slice of texts, grouped into segments."""

    start: np.ndarray
    name: np.ndarray
    owner: np.ndarray
    first: np.ndarray
    anchor: np.ndarray
    content: np.ndarray

    @classmethod
    def of(cls, items: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> Segments:
        name = doubled(items, window, combine)
        low = doubled(doubled(items, gram, combine), window - gram + 1, np.minimum)
        count = np.maximum(np.diff(bounds) - window + 1, 0)
        owner = np.repeat(np.arange(len(count)), count)
        start = np.arange(len(owner)) + np.repeat(bounds[:-1] - np.cumsum(count) + count, count)
        name, low = name[start], low[start]
        new = np.ones(len(start), bool)
        new[1:] = (low[1:] != low[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)
        if not len(first):
            return cls(start, name, owner, first, low, name)
        place = np.arange(len(start), dtype=np.uint64) - np.repeat(first, np.diff(first, append=len(start))).astype(np.uint64)
        content = np.add.reduceat(name * (place * np.uint64(0xA0761D6478BD642F) | np.uint64(1)), first)
        return cls(start, name, owner, first, scatter(low[first]), scatter(content))

    def spread(self, flags: np.ndarray) -> np.ndarray:
        """One value per window from one per segment."""
        return np.repeat(flags, np.diff(self.first, append=len(self.start)))


class Answers:
    """The smallest document known for each key, and whether the key is still open for it."""

    def __init__(self, table: pa.Table):
        read = lambda c, kind: np.frombuffer(b"".join(table.column(c).to_pylist()), kind)
        keys, first, still = read("keys", np.uint64), read("first", np.int64), read("open", np.uint8)
        order = np.lexsort((first, keys))
        new = np.ones(len(keys), bool)
        new[1:] = keys[order][1:] != keys[order][:-1]
        order = order[new]
        self.keys, self.first, self.open = keys[order], first[order], still[order]

    def find(self, keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key of a document: does a smaller one hold it, and is it open (or crowded) for this one."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.uint8)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return known & (docs > self.first[at]), self.open[at] * (known & (docs == self.first[at]))


def part_of(docs: np.ndarray, salts: np.ndarray, parts: int) -> np.ndarray:
    return ((docs ^ (docs >> 7)) % parts + salts) % parts


def two_holders(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Where each key stands with its smallest document and with the next one: enough to tell who holds it later."""
    order = np.lexsort((docs, keys))
    new = np.ones(len(order), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    other = new.copy()
    other[1:] |= docs[order][1:] != docs[order][:-1]
    order, new = order[other], new[other]
    new[1:] |= new[:-1].copy()
    return order[new]


def pack(group: np.ndarray, columns: list[np.ndarray]) -> list[pa.Array]:
    """One row per group: its number, and each column's values as bytes."""
    order = np.argsort(group, kind="stable")
    group = group[order]
    edges = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
    columns = [x[order] for x in columns]
    packed = [pa.array([x[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()) for x in columns]
    return [pa.array(group[edges[:-1]].astype(np.int64)), *packed]


def pack_runs(group: np.ndarray, begin: np.ndarray, size: np.ndarray, data: np.ndarray, docs: np.ndarray, part: int) -> list[pa.Array]:
    """One row per group: its number, its runs of ``data`` in a row, and each run's document, size and ``part``."""
    order = np.argsort(group, kind="stable")
    group, begin, size, docs = (x[order] for x in (group, begin, size, docs))
    ends = np.cumsum(size)
    runs = data[np.repeat(begin - ends + size, size) + np.arange(ends[-1])]
    edges = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
    cuts, heads = np.append(0, ends)[edges], np.stack([docs, size | part << 32], axis=1)
    return [
        pa.array(group[edges[:-1]].astype(np.int64)),
        pa.array([runs[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
        pa.array([heads[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
    ]


def read_runs(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The data, documents, sizes and parts that :func:`pack_runs` packed."""
    heads = np.frombuffer(b"".join(table.column("docs").to_pylist()), np.int64).reshape(-1, 2)
    return np.frombuffer(b"".join(table.column("keys").to_pylist()), kind), heads[:, 0], heads[:, 1] & 0xFFFFFFFF, heads[:, 1] >> 32


def answers(keys: np.ndarray, first: np.ndarray, still: np.ndarray, part: np.ndarray) -> pa.Table:
    """Address each answer to the part that asked, which gets each key once."""
    order = np.lexsort((keys, part))
    new = np.ones(len(order), bool)
    new[1:] = (keys[order][1:] != keys[order][:-1]) | (part[order][1:] != part[order][:-1])
    order = order[new]
    return pa.Table.from_arrays(pack(part[order], [keys[order], first[order], still[order]]), ["part", "keys", "first", "open"])


def meet(table: pa.Table, parts: int, crowd: int) -> pa.Table:
    """Settle the segments of some anchors."""
    read = lambda c, kind: np.frombuffer(b"".join(table.column(c).to_pylist()), kind)
    anchor, content, doc, salt = read("anchors", np.uint32), read("contents", np.uint64), read("docs", np.int64), read("salts", np.uint8)
    order = np.lexsort((doc, content, anchor))
    anchor, content, doc, salt = anchor[order], content[order], doc[order], salt[order]
    other = np.concatenate([[True], anchor[1:] != anchor[:-1]])
    new = other | np.concatenate([[True], content[1:] != content[:-1]])
    group = np.cumsum(new) - 1
    first = doc[new][group]
    contents = np.bincount((np.cumsum(other) - 1)[new])
    still = np.where(contents > crowd, CROWDED, np.where(contents > 1, OPEN, 0)).astype(np.uint8)[np.cumsum(other) - 1]
    keep = (still > 0) | (doc > first)
    return answers(content[keep], first[keep], still[keep], part_of(doc[keep], salt[keep], parts))


Items = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
Data = Callable[[pa.Array, np.ndarray], np.ndarray]
Finish = Callable[[pa.Array, np.ndarray, np.ndarray], list[pa.Array]]


def strip_repeats(
    docs: DataFrame, items: Items, window: int, gram: int, data: Data, resolve: Callable[[pa.Table], pa.Table], finish: Finish, schema: str,
    crowd: int = CROWD, each: bool = False,
) -> DataFrame:
    """Remove the items of every window that also starts in a document with a smaller id.

    ``items`` gives the items' hashes of a column of texts, and ``data`` what is sent of
    each item, given the texts and hashes. ``resolve`` answers a bucket of open segments. ``finish`` gets texts, a removal flag per item and the texts' bounds, and
    returns the columns of ``schema`` that follow ``doc_id``. Rows with a null id come last.
    ``crowd`` bounds what is resolved together, and with ``each`` a segment that an earlier
    document holds in full is resolved like all others; neither changes results.
    """
    spark = docs.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.count() // PART_DOCS)
    last = np.iinfo(np.int64).max
    known = F.coalesce(F.col("doc_id").cast("long"), F.lit(last))
    salt = F.pmod(F.xxhash64(F.col("text").cast("string")), F.lit(SALTS))
    part = F.pmod(F.pmod(known.bitwiseXOR(F.shiftright(known, 7)), F.lit(parts)) + salt, F.lit(parts))
    plain = docs.select(known.alias("doc_id"), F.col("text").cast("string").alias("text"), salt.alias("salt"), part.alias("part"))

    def contents(own: Segments, docs: np.ndarray) -> np.ndarray:
        """The key of each segment: its content's hash, with ``each`` mixed with its document."""
        return combine(own.content, docs[own.owner[own.first]].astype(np.uint64)) if each else own.content

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for piece in slices(batch, 1, SLICE_CHARS):
                own = Segments.of(*items(piece.column(1)), window, gram)
                owner = own.owner[own.first]
                doc = piece.column(0).to_numpy()
                found.append((own.anchor, contents(own, doc), doc[owner], piece.column(2).to_numpy().astype(np.uint8)[owner]))
            anchor, content, doc, salt = (np.concatenate(x) for x in zip(*found))
            if len(anchor):
                bucket = (anchor % np.uint64(parts)).astype(np.int64)
                columns = [(anchor >> np.uint64(32)).astype(np.uint32), content, doc, salt]
                yield pa.RecordBatch.from_arrays(pack(bucket, columns), ["bucket", "anchors", "contents", "docs", "salts"])

    def inquire(texts: pa.Table, known: pa.Table) -> pa.Table:
        found, answer = [], Answers(known)
        part = texts.column("part")[0].as_py() if len(texts) else 0
        for batch in texts.combine_chunks().to_batches():
            for piece in slices(batch, 1, SLICE_CHARS):
                hashes, bounds = items(piece.column(1))
                own = Segments.of(hashes, bounds, window, gram)
                doc = piece.column(0).to_numpy()
                _, still = answer.find(contents(own, doc), doc[own.owner[own.first]])
                if still.any():
                    whole, single = still == OPEN, np.flatnonzero(own.spread(still == CROWDED))
                    single = single[two_holders(own.name[single], doc[own.owner[single]])]
                    first = np.concatenate([own.first[whole], single])
                    size = np.concatenate([np.diff(own.first, append=len(own.start))[whole] + window - 1, np.full(len(single), window)])
                    bucket = (np.concatenate([own.anchor[whole], scatter(own.name[single])]) % np.uint64(parts)).astype(np.int64)
                    sent = pack_runs(bucket, own.start[first], size, data(piece.column(1), hashes), doc[own.owner[first]], part)
                    found.append(pa.Table.from_arrays(sent, ["bucket", "keys", "docs"]))
        return pa.concat_tables(found) if found else pa.table({"bucket": pa.array([], pa.int64()), "keys": pa.array([], pa.binary()), "docs": pa.array([], pa.binary())})

    def remove(texts: pa.Table, known: pa.Table) -> pa.Table:
        found, answer = [], Answers(known)
        for batch in texts.combine_chunks().to_batches():
            for piece in slices(batch, 1, SLICE_CHARS):
                hashes, bounds = items(piece.column(1))
                own = Segments.of(hashes, bounds, window, gram)
                doc = piece.column(0).to_numpy()
                whole, still = answer.find(contents(own, doc), doc[own.owner[own.first]])
                covered, check = own.spread(whole), own.spread(still > 0)
                covered[check] |= answer.find(own.name[check], doc[own.owner[check]])[0]
                edge = np.zeros(len(hashes) + 1, np.int32)
                edge[own.start[covered]] += 1
                np.subtract.at(edge, own.start[covered] + window, 1)
                found.append(pa.Table.from_arrays([piece.column(0), *finish(piece.column(1), np.cumsum(edge[:-1]) > 0, bounds)], names))
        return pa.concat_tables(found) if found else pa.table({n: [] for n in names}).cast(empty)

    offered = plain.select("doc_id", "text", "salt").mapInArrow(offer, "bucket long, anchors binary, contents binary, docs binary, salts binary")
    settled = stored(offered.groupBy("bucket").applyInArrow(lambda t: meet(t, parts, crowd), ANSWER), "repeats")
    grouped = plain.drop("salt").groupBy("part")
    opened = grouped.cogroup(settled.groupBy("part")).applyInArrow(inquire, "bucket long, keys binary, docs binary")
    resolved = opened.groupBy("bucket").applyInArrow(resolve, ANSWER)  # not stored: both uses of the texts then share one shuffle
    columns = spark.createDataFrame([], f"doc_id long, {schema}").schema
    names = columns.names
    kinds = {"long": pa.int64(), "string": pa.string()}
    empty = pa.schema([(f.name, kinds["long" if f.dataType.simpleString() == "bigint" else "string"]) for f in columns])
    done = grouped.cogroup(settled.unionByName(resolved).groupBy("part")).applyInArrow(remove, columns)
    return done.withColumn("doc_id", F.when(F.col("doc_id") != last, F.col("doc_id")))
