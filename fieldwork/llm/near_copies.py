"""Near copies by exact Jaccard similarity of word shingles, with a token-group matrix.

Two sets can only be similar enough if they agree on one of a few parts of the hash
range, so documents that agree nowhere are never compared. Unrelated documents agree by
chance too, the more the larger the corpus, and would chain up most of it. So each set
has a mark, the parities of its tokens over a few hundred cells, and agreements of sets
whose marks differ in more cells than similar sets differ in tokens are dropped.
Documents chained by the other agreements are compared in blocks. In a block, similar documents form small groups
whose tokens are united. The share of a document's tokens in that union bounds its
similarity to each member, and only groups that could qualify are opened.

A chain too large for one block is first compared within its blocks, which a few of its
documents visit all. That joins most of a large group of copies in one pass; only
documents still apart from the largest group are then compared with the other blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.links import components
from fieldwork.llm.repeats import pack
from fieldwork.llm.tables import documents, slices, stored
from fieldwork.llm.words import scatter, sequence_hashes, word_hashes

SLICE_CHARS = 500_000
GROUP = 16
"""Documents in a group of the matrix."""
BLOCK_TOKENS = 500_000
"""About how many tokens a block holds."""
ANCHORS = 8
"""About how many documents of a large chain visit all its blocks."""
CLASS = 1.25
"""Sizes of sets are classed in steps of this factor."""
SPLITS, FEW_PARTS = 8, 16
"""Ways to split a set of at most so many parts when one of its parts is empty."""
CELLS = 512
"""Cells of a mark."""
MARK = [f"mark{k}" for k in range(CELLS // 64)]
FEW_SETS = 32
"""Most sets that share a part and have all their marks compared in pairs."""
MISS = 1e-10
"""Greatest chance that a pair just similar enough shares only parts with too few tokens to be keyed."""


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, and where each text's begin and end.

    A shingle is ``width`` consecutive words, A to Z in lower case. A text with fewer
    words has its whole sequence as its only one; a text without words has none.
    """
    words, bounds = word_hashes(texts, fold=True)
    count = np.diff(bounds)
    runs = sequence_hashes(words, width)
    own = np.repeat(np.arange(len(count)), np.maximum(count - width + 1, 0))
    at = np.arange(len(own)) + np.repeat(bounds[:-1] - np.cumsum(np.maximum(count - width + 1, 0)) + np.maximum(count - width + 1, 0), np.maximum(count - width + 1, 0))
    short = np.flatnonzero((count > 0) & (count < width))
    whole = [sequence_hashes(words[bounds[k] : bounds[k + 1]], count[k])[0] ^ np.uint64(count[k]) for k in short]
    keys = np.concatenate([runs[at], np.array(whole, np.uint64)])
    own = np.concatenate([own, short])
    order = np.lexsort((keys, own))
    keys, own = keys[order], own[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (own[1:] != own[:-1])
    return keys[new], np.searchsorted(own[new], np.arange(len(count) + 1))


def set_digests(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One signed 64-bit digest per set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scatter(keys + np.uint64(1)), dtype=np.uint64)])
    sums = total[bounds[1:]] - total[bounds[:-1]]
    return scatter(sums + np.diff(bounds).astype(np.uint64)).view(np.int64)


def set_marks(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each set, whether the number of its tokens in each cell is odd, as 64-bit words.

    Every token that only one of two sets has changes one cell, so marks never differ in
    more cells than their sets do in tokens.
    """
    sets = len(bounds) - 1
    cell = np.repeat(np.arange(sets) * CELLS, np.diff(bounds)) + (scatter(keys) % np.uint64(CELLS)).astype(np.int64)
    odd = np.bincount(cell, minlength=sets * CELLS).reshape(sets, CELLS) & 1
    return np.packbits(odd.astype(np.uint8), axis=1).view(np.int64)


def link_marks(group: np.ndarray, size: np.ndarray, marks: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that chain all sets of a group which could reach the similarity ``least``, by their marks.

    ``group`` is sorted. In a large group, each set in turn is chained with all sets up to
    twice the greatest distance of similar ones. Sets within that distance need no turn of
    their own, as whatever is similar to them has just been chained too.
    """
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    count = np.diff(first, append=len(group))
    most = np.floor(2 * np.maximum.reduceat(size, first) * (1 - least) / (1 + least) + 1e-9).astype(np.int64)
    distance = lambda a, b: np.bitwise_count((marks[a] ^ marks[b]).view(np.uint64)).sum(axis=1, dtype=np.int64)
    left, right = [], []
    few, limit = np.repeat(count <= FEW_SETS, count), np.repeat(most, count)
    for step in range(1, min(FEW_SETS, len(group))):
        at = np.flatnonzero(few[step:] & (group[step:] == group[:-step]))
        at = at[distance(at, at + step) <= limit[at]]
        left.append(at)
        right.append(at + step)
    for k in np.flatnonzero(count > FEW_SETS):
        rest, chain = np.arange(count[k]), np.arange(count[k])
        while len(rest) > 1 and chain.any():
            apart = distance(first[k] + rest[:1], first[k] + rest[1:])
            near = rest[1:][apart <= 2 * most[k]]
            others, at = np.unique(chain[near], return_index=True)
            left.append(np.full(len(at), first[k] + rest[0]))
            right.append(first[k] + near[at])
            others = np.append(others, chain[rest[0]])
            chain[np.isin(chain, others)] = others.min()
            rest = rest[1:][apart > most[k]]
    return np.concatenate([np.empty(0, np.int64), *left]), np.concatenate([np.empty(0, np.int64), *right])


def chain_roots(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` places, the smallest one that links between ``left`` and ``right`` chain it to."""
    root = np.arange(size)
    while (root[left] != root[right]).any():
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, np.concatenate([root[left], root[right]]), np.concatenate([low, low]))
        while (root[root] != root).any():
            root = root[root]
    return root


def size_class(size: np.ndarray) -> np.ndarray:
    return np.floor(np.log(size) / np.log(CLASS) + 1e-9).astype(np.int64)


def split_keys(token: np.ndarray, owner: np.ndarray, parts: np.ndarray, level: np.ndarray, fill: np.ndarray, way: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for each part of the hash range with at least ``fill`` tokens, and its set; each ``way`` deals the tokens anew."""
    place = scatter(token ^ np.uint64(way)) if way else token
    part = ((place >> np.uint64(32)) * parts[owner].astype(np.uint64)) >> np.uint64(32)
    if way:
        order = np.lexsort((part, owner))
        token, owner, part = token[order], owner[order], part[order]
    first = np.flatnonzero(np.diff(part.astype(np.int64), prepend=-1) | np.diff(owner, prepend=-1))
    if not len(first):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.add.reduceat(scatter(token + np.uint64(1)), first)
    name = part[first] + (level[owner[first]].astype(np.uint64) << np.uint64(40)) + (np.uint64(way) << np.uint64(56))
    enough = np.diff(first, append=len(token)) >= fill[owner[first]]
    return scatter(total ^ scatter(name + np.uint64(1)))[enough], owner[first][enough]


def least_fill(most: float, parts: int, least: float) -> int:
    """How many tokens a part must hold to be keyed, for sets of at most ``most`` tokens.

    Parts with one or two tokens agree by any common passage. Large sets have so many
    parts that a similar pair shares fuller ones too, but for a chance below ``MISS``.
    """
    same = math.exp(-2 * most * (1 - least) / (1 + least) / parts)
    mean = least * most / CLASS / parts
    fill, term, fuller = 1, math.exp(-mean) * mean, 1 - math.exp(-mean) * (1 + mean)
    while parts * math.log1p(-same * max(fuller, 0)) <= math.log(MISS):
        fill += 1
        term *= mean / fill
        fuller -= term
    return fill


def part_keys(keys: np.ndarray, bounds: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the parts of each set's hash range, and the index of their set.

    Sets of at most m tokens each that reach the similarity ``least`` differ in at most
    2 m (1 - least) / (1 + least) tokens. With one part more than that, one part is the
    same in both. A set is keyed for the class of its own size and of the largest
    partner it can have, so each pair meets in the class of its larger set.

    The part that two sets share may be empty, which tells nothing. Where the differences
    could reach all other parts of a small set, it is split in several more ways. In a
    large set they would have to fall into as many different parts, which is as unlikely
    as two hashes being equal. Large sets are keyed by their fuller parts alone.
    """
    size = np.diff(bounds)
    some = np.flatnonzero(size)
    own, partner = size_class(size[some]), size_class(np.floor(size[some] / least + 1e-9))
    apart = (1 - least) / (1 + least)
    found, sets = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for step in range(int((partner - own).max(initial=0)) + 1):
        chosen = some[own + step <= partner]
        level = (own + step)[own + step <= partner]
        most = np.floor(CLASS ** (level + 1) + 1e-6)
        parts = np.floor(2 * most * apart + 1e-9).astype(np.int64) + 1
        levels, at_level = np.unique(level, return_index=True)
        fills = np.array([least_fill(most[k], parts[k], least) for k in at_level], np.int64)
        fill = fills[np.searchsorted(levels, level)]
        for way in range(SPLITS):
            each = size[chosen]
            at = np.repeat(bounds[chosen] - np.cumsum(each) + each, each) + np.arange(each.sum())
            key, owner = split_keys(keys[at], np.repeat(np.arange(len(chosen)), each), parts, level, fill, way)
            found.append(key)
            sets.append(chosen[owner])
            if way == 0:
                differ = np.floor((each + np.minimum(most, np.floor(each / least + 1e-9))) * apart + 1e-9)
                open_ = (parts <= FEW_PARTS) & (differ > 0) & (np.bincount(owner, minlength=len(chosen)) <= differ)
                chosen, level, parts, fill = chosen[open_], level[open_], parts[open_], fill[open_]
    return np.concatenate(found), np.concatenate(sets)


def link_block(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, least: int) -> np.ndarray:
    """Roots that join linked sets of a block pair: each set is compared with those of the other side.

    ``left`` and ``right`` say on which side a set stands; in a block compared with
    itself it stands on both. Links when ``100 * shared >= least * united``.
    """
    size = np.array([len(s) for s in sets])
    order = np.lexsort((size, [s[0] for s in sets]))
    tokens, owner = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)[1], np.repeat(np.arange(len(sets)), size[order])
    bounds = np.append(0, np.cumsum(size[order]))
    groups = -(-len(sets) // GROUP)
    # the matrix keeps only its filled cells, row by row: small sets make many groups, most of them without a given token
    cells = np.unique(tokens * groups + owner // GROUP)
    rows = np.searchsorted(cells, np.arange(tokens.max() + 2) * groups)
    filled = (cells % groups).astype(np.int32)
    ordered, on_left, on_right = size[order], left[order], right[order]
    root = np.arange(len(sets))
    mark = np.zeros(len(rows) - 1, np.int64)
    for q in np.flatnonzero(on_left):
        own = tokens[bounds[q] : bounds[q + 1]]
        mark[own] = 1
        each = rows[own + 1] - rows[own]
        at = np.repeat(rows[own] - np.cumsum(each) + each, each) + np.arange(each.sum())
        for g in np.flatnonzero(100 * np.bincount(filled[at], minlength=groups) >= least * len(own)):
            first, last = g * GROUP, min((g + 1) * GROUP, len(sets))
            shared = np.add.reduceat(mark[tokens[bounds[first] : bounds[last]]], bounds[first:last] - bounds[first])
            linked = 100 * shared >= least * (len(own) + ordered[first:last] - shared)
            joined = np.flatnonzero(linked & on_right[first:last]) + first
            if len(joined):
                roots = np.unique(np.append(root[joined], root[q]))
                if len(roots) > 1:
                    root[np.isin(root, roots)] = roots[0]
        mark[own] = 0
    out = np.empty(len(sets), np.int64)
    out[order] = order[root]
    return out


def spot(low: Column, high: Column, left: Column, right: Column) -> Column:
    """A block pair that a document visits, and on which sides it stands there."""
    return F.struct(low.alias("low"), high.alias("high"), left.alias("left"), right.alias("right"))


def first_spots() -> Column:
    """Each document visits its own block of the chain; anchors visit all of them."""
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    yes = F.lit(True)
    anchor = (F.col("blocks") > 1) & (F.pmod(F.xxhash64(F.lit(1), "node"), F.col("members")) < ANCHORS)
    everywhere = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: spot(b, b, b == own, yes))
    return F.when(anchor, everywhere).otherwise(F.array(spot(own, own, yes, yes)))


def second_spots() -> Column:
    """Documents outside the largest group (``apart``) meet all blocks of that group and all of their own."""
    yes, no, zero = F.lit(True), F.lit(False), F.lit(0).cast("long")
    own = F.pmod(F.xxhash64("node"), F.when(F.col("apart"), F.col("more")).otherwise(F.col("blocks")))
    main, rest = F.sequence(zero, F.col("blocks") - 1), F.sequence(zero, F.col("more") - 1)
    there = F.transform(main, lambda b: spot(b, F.col("blocks") + own, yes, no))
    among = F.transform(rest, lambda b: spot(F.col("blocks") + F.least(b, own), F.col("blocks") + F.greatest(b, own), own <= b, own >= b))
    return F.when(F.col("apart"), F.concat(there, among)).otherwise(F.transform(rest, lambda b: spot(own, F.col("blocks") + b, no, yes)))


def near_copies(docs: DataFrame, width: int = 5, least: int = 80, block: int = BLOCK_TOKENS) -> DataFrame:
    """Groups of documents chained by a Jaccard similarity of at least ``least`` percent.

    ``docs`` has ``doc_id`` and ``text``. Returns per row ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that can be reached by links, its own included.
    Texts without words are linked with nothing; equal sets are always linked. Rows with
    a null id are linked like others but never name a group, unless it has no other id.
    Nothing is sampled: every pair that is similar enough shares a part and has marks that
    are close, and in a chain of such agreements only documents already known to be in one group are not compared.
    ``block`` is about how many tokens are compared at a time; it does not change results.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, SLICE_CHARS):
                keys, bounds = shingle_sets(part.column(1), width)
                columns = [part.column(0), pa.array(np.diff(bounds)), pa.array(set_digests(keys, bounds)), part.column(2)]
                marks = [pa.array(word) for word in set_marks(keys, bounds).T]
                yield pa.RecordBatch.from_arrays([*columns, *marks], ["doc_id", "size", "digest", "tag", *MARK])

    def key_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # a task keys each set once, however many copies it reads
        for batch in batches:
            for part in slices(batch, 1, SLICE_CHARS):
                keys, bounds = shingle_sets(part.column(1), width)
                digest, size = set_digests(keys, bounds), np.diff(bounds)
                new = np.array([not (d in seen or seen.add(d)) for d in digest.tolist()], bool)
                keys, digest, bounds = keys[np.repeat(new, size)], digest[new], np.append(0, np.cumsum(size[new]))
                key, owner = part_keys(keys, bounds, least / 100)
                if len(key):
                    bucket = (key % np.uint64(buckets)).astype(np.int64)
                    # half a key is enough within a bucket: a false agreement only adds a comparison of marks
                    columns = [(key >> np.uint64(32)).astype(np.uint32), digest[owner]]
                    yield pa.RecordBatch.from_arrays(pack(bucket, columns), ["bucket", "keys", "nodes"])

    def agree(table: pa.Table) -> pa.Table:
        """The sets that share a part; sets that share several parts with the same others stand there once."""
        key = np.concatenate([np.frombuffer(x, np.uint32) for x in table.column("keys").to_pylist()])
        node = np.concatenate([np.frombuffer(x, np.int64) for x in table.column("nodes").to_pylist()])
        order = np.lexsort((node, key))
        key, node = key[order], node[order]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (node[1:] != node[:-1])])
        key, node = key[new], node[new]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        count = np.diff(first, append=len(key))
        name = np.add.reduceat(scatter(node.view(np.uint64)), first).view(np.int64)
        chosen = np.zeros(len(first), bool)
        chosen[np.unique(name, return_index=True)[1]] = True
        chosen = np.repeat(chosen & (count > 1), count)
        return pa.table({"party": pa.array(np.repeat(name, count)[chosen]), "node": pa.array(node[chosen])})

    def sift(table: pa.Table) -> pa.Table:
        """Star-shaped links that chain the sets of each party whose marks are close enough."""
        party, node, size = (table.column(c).to_numpy() for c in ("party", "node", "size"))
        marks = np.stack([table.column(c).to_numpy() for c in MARK], axis=1)
        order = np.argsort(party, kind="stable")
        left, right = link_marks(party[order], size[order], marks[order], least / 100)
        nodes, place = np.unique(node[order], return_inverse=True)
        root = chain_roots(place[left], place[right], len(nodes))
        linked = root != np.arange(len(nodes))
        return pa.table({"a": pa.array(nodes[linked]), "b": pa.array(nodes[root[linked]])})

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0, SLICE_CHARS):
                keys, bounds = shingle_sets(part.column(0), width)
                packed = pa.array([keys[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[1:], packed], ["node", "chain", "size", "blocks", "members", "tokens"])

    def compare(table: pa.Table) -> pa.Table:
        node, left, right = (table.column(c).to_numpy() for c in ("node", "left", "right"))
        sets = [np.frombuffer(x, np.uint64) for x in table.column("tokens").to_pylist()]
        root = link_block(sets, left, right, least)
        return pa.table({"a": pa.array(node), "b": pa.array(node[root])})

    def compared(visits: DataFrame) -> DataFrame:
        """Links found when the sets of ``visits`` meet at their ``spots``."""
        dealt = visits.select("node", "chain", F.explode("spots").alias("spot"), "tokens").select("node", "chain", "spot.*", "tokens")
        return dealt.groupBy("chain", "low", "high").applyInArrow(compare, "a long, b long")

    spark = docs.sparkSession
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.count() // 2000)
    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    plain = plain.withColumn("tag", F.xxhash64("doc_id", "text"))  # an id, or none, may have many texts
    marks = ", ".join(f"{c} long" for c in MARK)
    rows = stored(plain.mapInArrow(summarise, f"doc_id long, size long, digest long, tag long, {marks}"), "near_copies")
    keyed = plain.mapInArrow(key_parts, "bucket long, keys binary, nodes binary")
    parties = keyed.groupBy("bucket").applyInArrow(agree, "party long, node long").distinct()
    marked = rows.where("size > 0").groupBy("digest").agg(*[F.first(c).alias(c) for c in ["size", *MARK]])
    marked = parties.join(marked, F.col("node") == F.col("digest")).drop("digest")
    shared = marked.groupBy(F.pmod("party", F.lit(8 * buckets)).alias("bucket")).applyInArrow(sift, "a long, b long")
    chains = stored(components(shared), "near_copies")
    sizes = rows.where("size > 0").groupBy("digest").agg(F.min("tag").alias("tag"), F.first("size").alias("size"))
    chained = chains.join(sizes, F.col("node") == F.col("digest")).select("node", F.col("root").alias("chain"), "tag", "size")
    weight = chained.groupBy(F.col("chain").alias("_chain")).agg(F.ceil(F.sum("size") / block).alias("blocks"), F.count("*").alias("members"))
    wanted = chained.join(weight, F.col("chain") == F.col("_chain")).select(F.col("tag").alias("_tag"), "node", "chain", "size", "blocks", "members")
    texts = plain.join(wanted, F.col("tag") == F.col("_tag")).dropDuplicates(["tag"]).select("text", "node", "chain", "size", "blocks", "members")
    full = stored(texts.mapInArrow(tokens, "node long, chain long, size long, blocks long, members long, tokens binary"), "near_copies")
    linked = stored(components(compared(full.select("node", "chain", first_spots().alias("spots"), "tokens"))), "near_copies")

    large = full.where("blocks > 1").select("node", "chain", "size", "blocks").distinct()
    large = large.join(linked.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left")
    large = large.withColumn("group", F.coalesce("root", "node"))
    heavy = large.groupBy("chain", "group").agg(F.sum("size").alias("weight")).groupBy(F.col("chain").alias("_chain"))
    heavy = heavy.agg(F.max(F.struct("weight", "group")).alias("main"), F.sum("weight").alias("total")).where("total > main.weight")
    split = large.join(heavy, F.col("chain") == F.col("_chain")).withColumns({
        "apart": F.col("group") != F.col("main.group"), "more": F.ceil((F.col("total") - F.col("main.weight")) / block),
    })
    visits = split.select(F.col("node").alias("_node"), second_spots().alias("spots"))
    visits = full.where("blocks > 1").join(visits, F.col("node") == F.col("_node"))
    known = linked.select(F.col("node").alias("a"), F.col("root").alias("b"))
    linked = stored(components(known.unionByName(compared(visits))), "near_copies")
    grouped = rows.join(linked, F.col("digest") == F.col("node"), "left").withColumn("group", F.coalesce("root", "digest"))
    grouped = grouped.select("doc_id", "size", "group")
    named = grouped.where("size > 0").groupBy(F.col("group").alias("_group")).agg(F.min("doc_id").alias("first"))
    joined = grouped.join(named, (F.col("group") == F.col("_group")) & (F.col("size") > 0), "left")
    return joined.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id"))


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's near-copy group at 90 percent of distinct three-word shingles."""
    return near_copies(documents(spark, sf_dir), width=3, least=90)


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of the smallest id of each near-copy group, columns unchanged.

    An id that stands for several texts stays if one of them names its own group.
    """
    groups = near_copies(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.max("component_id").alias("_first"))
    dropped = stored(groups.where("_first < _id").select("_id"), "near_copies")
    return docs.join(dropped, docs["doc_id"] == dropped["_id"], "left_anti")
