"""Corpus operators against SQL and brute force, on the supplied tables and on small made-up rows with odd cases."""

from __future__ import annotations

import hashlib
import os
import re
import uuid
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fieldwork.llm import (
    exact_copies, mixing, near_copies, neighbours, packing, quality, repeated_bytes, repeated_words, toxicity, url_rules,
)
from fieldwork.llm.repeats import strip_repeats
from fieldwork.llm.tables import held_out, training_sample
from fieldwork.llm.words import text_bytes

RUN = " ".join(f"w{k}" for k in range(40))
# made-up documents: null, empty, blank, repeated rows, copies, shared passages, a long text, a null id
ROWS = [
    (1, RUN, "a"), (2, "x " + RUN + " y", "a"), (3, None, "b"), (4, "", None), (5, " \n\t ", "b"), (6, RUN.upper(), "a"),
    (6, RUN.upper(), "a"), (7, "one", "b"), (8, "ONE", "b"), (9, "é " * 9000, "c"), (10, RUN[60:], "a"), (11, RUN.replace(" ", "\n"), "c"),
    (12, "one one", "a"), (None, "lost id", "a"), (13, RUN + " tail", "b"),
]
SCHEMA = "doc_id long, text string, source string, size int, _id int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, 7, 7) for row in ROWS], SCHEMA)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
@pytest.mark.parametrize("module, job", [(exact_copies, "exact_copies"), (url_rules, "judge_pages")])
def test_against_sql(spark, module, job, table):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], table)
    con = duckdb.connect()
    for name in ("documents", "pages"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    want = sorted(map(repr, con.execute(module.REFERENCE_SQL).fetchall()))
    assert sorted(repr(tuple(r)) for r in getattr(module, job)(spark, folder).collect()) == want


def test_urls(spark):
    urls = ["http://WWW.Example.com/en/a", "x://b.example.com/en/", "http://a.net/es", "http://net/fr/x?y", "http://com", "no url", None, "a://b.com/x://c"]
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, spark.sql(url_rules.RULES)).collect()}
    assert got == {
        0: ("www.example.com/en/", "allow"), 1: ("example.com/en/", "block"), 2: (None, "allow"), 3: ("net/fr/", "block"),
        4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow"), 7: ("com/", "allow"),
    }


def repeats(rows, window, split):
    parts = [(d, split((t or "").encode())) for d, t in rows]
    first = {}
    for d, x in sorted(parts, key=lambda p: p[0]):
        for i in range(len(x) - window + 1):
            first.setdefault(tuple(x[i : i + window]), d)
    for d, x in parts:
        gone = set()
        for i in range(len(x) - window + 1):
            if first[tuple(x[i : i + window])] < d:
                gone |= set(range(i, i + window))
        yield d, x, gone


def test_repeated_text(spark, docs):
    some = docs.where("doc_id IS NOT NULL")
    rows = [(d, t) for d, t, _ in ROWS if d is not None]
    words = sorted((d, len(x), len(g), hashlib.sha256(b" ".join(w for i, w in enumerate(x) if i not in g)).hexdigest()) for d, x, g in repeats(rows, 13, bytes.split))
    assert sorted(map(tuple, repeated_words.strip_repeated_words(some).collect())) == words
    text = sorted(
        (d, len(x), len(g), sum(i - 1 not in g for i in g), hashlib.sha256(bytes(b for i, b in enumerate(x) if i not in g)).hexdigest())
        for d, x, g in repeats(rows, 50, bytes)
    )
    assert sorted(map(tuple, repeated_bytes.strip_repeated_bytes(some).collect())) == text
    assert repeated_words.strip_repeated_words(docs).count() == len(ROWS)


WORDS = (repeated_words.word_items, 13, 5, lambda texts, hashes: hashes, repeated_words.match_passages, repeated_words.finish_words, "n long, gone long, kept string")
BYTES = (
    repeated_bytes.byte_items, 50, 20, lambda texts, hashes: text_bytes(texts)[0], lambda table: repeated_bytes.sort_names(table, 50),
    repeated_bytes.finish_bytes, "n long, gone long, spans long, kept string",
)


@pytest.mark.parametrize("job, split", [(WORDS, bytes.split), (BYTES, bytes)], ids=["words", "bytes"])
def test_passage_in_many_surroundings_spreads(spark, tmp_path, job, split):
    """No task resolves the surroundings of most documents that share one passage."""
    rng = np.random.default_rng(8)
    other = lambda: " ".join(f"v{x}" for x in rng.integers(0, 10**6, 14))
    rows = [(k, f"{other()} {RUN[:70]} {other()}") for k in range(1500)]  # made-up documents around one notice
    items, window, gram, data, resolve, finish, schema = job

    def weighed(table):
        (tmp_path / str(table.column("bucket")[0])).write_text(str(sum(map(len, table.column("keys").to_pylist()))))
        return resolve(table)

    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = strip_repeats(table, items, window, gram, data, weighed, finish, schema, crowd=50).collect()
    assert {r.doc_id: (r.n, r.gone) for r in found} == {d: (len(x), len(g)) for d, x, g in repeats(rows, window, split)}
    sizes = [int(x.read_text()) for x in tmp_path.iterdir()]
    assert len(sizes) == 8 and max(sizes) < 1.5 * np.mean(sizes), sizes


@pytest.mark.parametrize("doc_id", [None, 5])
def test_rows_of_one_id_spread(spark, doc_id):
    """Rows without an id, or with the same, are not all finished together, and lose what smaller ids hold."""
    rows = [(1, RUN)] + [(doc_id, f"{k} {RUN if k % 2 else RUN[:20]} {k}") for k in range(1200)]
    count = lambda texts, removed, bounds: [pa.array([len(texts)] * len(texts)), pa.array([int(removed[a:b].sum()) for a, b in zip(bounds, bounds[1:])])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = strip_repeats(table, *WORDS[:5], count, "together long, gone long").toPandas()
    assert found.together.max() < 400
    assert sorted(found.gone) == [0] * 601 + [40] * 600


def test_near_copies(spark):
    rng = np.random.default_rng(5)
    base = [f"w{k}" for k in rng.integers(0, 500, 150)]
    rows = []
    for k in range(120):
        own = list(base) if k % 3 else [f"v{x}" for x in rng.integers(0, 60, rng.integers(1, 40))]
        for at in rng.integers(0, len(own), rng.integers(0, 5)):
            own[at] = f"z{rng.integers(0, 9)}"
        rows.append((k, " ".join(own)))
    sets = {d: {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} for d, t in rows for w in [t.split()]}
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    for block in (near_copies.BLOCK_TOKENS, 700):  # one block, and chains cut into many
        found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90, block).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(sets[d]), group[d]) for d in sets}


def test_texts_without_id_are_read_once_each(spark, tmp_path, monkeypatch):
    plain = near_copies.shingle_sets

    def counted(texts, width):
        (tmp_path / uuid.uuid4().hex).write_text(str(len(texts)))
        return plain(texts, width)

    monkeypatch.setattr(near_copies, "shingle_sets", counted)
    rows = [(None, f"{RUN} v{k}") for k in range(80)] + [(3, RUN)]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert [r.component_id for r in found] == [3] * 81
    assert 81 < sum(int(x.read_text()) for x in tmp_path.iterdir()) <= 3 * 81


def test_copies_are_keyed_once_a_task(spark, tmp_path, monkeypatch):
    plain = near_copies.part_keys

    def counted(keys, bounds, least):
        (tmp_path / uuid.uuid4().hex).write_text(str(len(bounds) - 1))
        return plain(keys, bounds, least)

    monkeypatch.setattr(near_copies, "part_keys", counted)
    monkeypatch.setattr(near_copies, "SLICE_CHARS", 10_000)
    table = spark.createDataFrame([(k, RUN) for k in range(1000)] + [(1000, RUN + " v")], "doc_id long, text string").coalesce(2)
    found = near_copies.near_copies(table, 3, 90).collect()
    assert [r.component_id for r in found] == [0] * 1001
    assert 2 <= sum(int(x.read_text()) for x in tmp_path.iterdir()) <= 4


def test_small_near_copies_share_a_part():
    rng = np.random.default_rng(6)
    size = np.concatenate([np.repeat(np.arange(4, 40), 200), np.repeat([300, 500, 900, 4000], 50)])
    sets = []
    for n in size:  # pairs that differ in as many tokens as 80 percent allow
        full = rng.integers(0, 2**64, n, dtype=np.uint64)
        sets += [np.sort(full), np.sort(full[: -(-4 * n // 5)])]
    keys, owner = near_copies.part_keys(np.concatenate(sets), np.append(0, np.cumsum([len(x) for x in sets])), 0.8)
    found = [set() for _ in sets]
    for key, k in zip(keys.tolist(), owner.tolist()):
        found[k].add(key)
    assert all(a & b for a, b in zip(found[::2], found[1::2]))


def test_marks_keep_similar_sets_together():
    """Sets that differ as much as 80 percent allow, in small groups and a large one, among unrelated sets."""
    rng = np.random.default_rng(7)
    sets, group = [], []
    for k, copies in enumerate([2, 2, 3, 20, 90]):
        full = rng.integers(0, 2**64, 120, dtype=np.uint64)
        for _ in range(copies):
            sets += [np.sort(full[rng.permutation(120)[:96]]), rng.integers(0, 2**64, 120, dtype=np.uint64)]
            group += [k, k]
        sets.append(full)
        group.append(k)
    bounds = np.append(0, np.cumsum([len(x) for x in sets]))
    marks = near_copies.set_marks(np.concatenate(sets), bounds)
    left, right = near_copies.link_marks(np.array(group), np.diff(bounds), marks, 0.8)
    root = np.arange(len(sets))
    for a, b in zip(left, right):
        root[root == root[b]] = root[a]
    related = [len(np.intersect1d(x, sets[max(np.flatnonzero(np.array(group) == k))])) > 0 for x, k in zip(sets, group)]
    assert len({(k, r) for k, r, own in zip(group, root, related) if own}) == 5
    assert len(set(root)) == 5 + related.count(False)


def test_chance_agreements_are_not_compared(spark, monkeypatch):
    """Texts of made-up words that share short phrases, but are not alike, and one pair that is."""
    rng = np.random.default_rng(8)
    phrases = [" ".join(f"p{x}" for x in rng.integers(0, 99, 5)) for _ in range(12)]
    texts = [" ".join(f"{phrases[p]} w{rng.integers(0, 10**9)}" for p in rng.permutation(12)[:6]) for _ in range(600)]
    texts.append(texts[0] + " end")
    tables = []
    plain = near_copies.stored
    monkeypatch.setattr(near_copies, "stored", lambda df, job: tables.append(plain(df, job)) or tables[-1])
    found = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.component_id != r.doc_id} == {600}
    assert next(t for t in tables if "tokens" in t.columns).count() == 2


def test_token_group_matrix_joins_what_pairs_join():
    """Small sets over few tokens, each compared with every other, on one side or both."""
    random = np.random.default_rng(4)
    sets = [np.unique(random.integers(0, 12, random.integers(1, 9))).astype(np.uint64) for _ in range(120)]
    left = random.random(len(sets)) < 0.6
    right = ~left | (random.random(len(sets)) < 0.3)
    expected = np.arange(len(sets))
    for a in np.flatnonzero(left):
        for b in np.flatnonzero(right):
            shared = len(np.intersect1d(sets[a], sets[b]))
            if 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                expected[expected == expected[b]] = expected[a]
    found = near_copies.link_block(sets, left, right, 80)
    assert ((found[:, None] == found) == (expected[:, None] == expected)).all()
    assert 1 < len(set(found)) < len(sets)


@pytest.mark.parametrize("capacity", [7, 100, 1000])
def test_packing_fits_any_capacity(spark, docs, capacity):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    placed = packing.pack_documents(docs, path, capacity).toPandas().sort_values(["sequence_id", "offset"])
    ends = (placed.offset + placed.length).groupby(placed.sequence_id)
    assert (ends.shift(1).fillna(0) == placed.offset).all() and ends.max().max() <= capacity
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text, _ in ROWS:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        starts = range(0, len(ids), capacity)
        expected += [(doc_id, k, zlib.crc32(ids[k : k + capacity]), len(ids)) for k in starts]
    found = placed[["doc_id", "start", "ids_crc32", "doc_tokens"]].astype(object)
    assert sorted(map(repr, expected)) == sorted(repr((None if d != d else int(d), *map(int, rest))) for d, *rest in found.itertuples(index=False))


def test_packing_is_a_round_trip(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    texts = [t for _, t, _ in ROWS] + ["don't 'T <|endoftext|>x É é́ ΑΣ. a.. İstanbul, ß"]
    want = [x.ids for x in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [x.tolist() for x in packing.WordEncoder(path).encode(pa.array(texts))] == want
    placed = packing.pack_documents(docs, path).toPandas().sort_values(["sequence_id", "offset"])
    assert placed.length.sum() == sum(len(x) + 1 for x in want[:-1])
    ends = (placed.offset + placed.length).groupby(placed.sequence_id)
    assert (ends.shift(1).fillna(0) == placed.offset).all() and ends.max().max() <= 4096


def test_mix_meets_targets(spark, sf_dir):
    mix = mixing.mixed_documents(spark, sf_dir).toPandas()
    assert (mix.taken <= 2 * mix["size"]).all()
    assert abs(mix.taken.sum() / (1.5 * mix["size"].sum()) - 1) < 0.01


def test_each_source_comes_near_its_target(spark):
    """One source holds most words, half its rows have no id, and input columns are named like internal ones."""
    rng = np.random.default_rng(4)
    names = [*["a"] * 1600, *["b"] * 300, *["c"] * 200, *[None] * 100]
    rows = [(None if k % 2 else k, f"t{k} " * int(rng.integers(1, 60)), s, k, k, k, k, k) for k, s in enumerate(names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _id int, _source int, _size int, _ticket int, times int")
    mix = mixing.mix_sources(docs).toPandas().fillna({"source": "none"})
    total = mix["size"].sum()
    assert abs(mix.taken.sum() / (1.5 * total) - 1) < 0.01
    room, weight = mix.groupby("source")["size"].sum() * 2, {"a": 5, "b": 2, "c": 1, "none": 5}
    target, rest = {}, dict(weight)
    while rest:  # share by weight; full sources leave, and the others share again
        level = (1.5 * total - sum(target.values())) / sum(rest.values())
        full = [s for s, w in rest.items() if w * level > room[s]]
        target |= {s: room[s] for s in full} if full else {s: w * level for s, w in rest.items()}
        rest = {s: w for s, w in rest.items() if full and s not in full}
    for source, group in mix.groupby("source"):
        assert np.allclose(group.target, target[source])
        assert abs(group.taken.sum() - target[source]) <= 120
    taken = mixing.take_mix(docs)
    assert taken.columns == docs.columns
    assert taken.groupBy("_id").count().count() == (mix.taken > 0).sum()
    assert taken.count() == (mix.taken / mix["size"]).sum()


def test_features_do_not_depend_on_other_texts():
    texts = ["a b c", "  \n\n x y", "", " \n ", None, "one\n", "\n\n\n", "z " * 600]
    together, doc = quality.passages(pa.array(texts))
    for k, text in enumerate(texts):
        assert np.array_equal(together[doc == k], quality.passages(pa.array([text], pa.string()))[0]), text


def test_training_keeps_texts_with_one_header(spark):
    rows = [(k, f"{RUN} {k // 2}") for k in range(100)]  # made-up documents under one header, each twice
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "doc_id % 4 div 2 AS quality")
    texts = {r.text for r in docs.where(~held_out(docs.doc_id)).collect()}
    found = training_sample(docs, labels, "quality", 1000).collect()
    assert len(found) == len(texts) > 40 and {r.text for r in found} == texts


def test_classifiers_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").toPandas()
    for job, label, least in ((quality.quality_scores, "quality", 0.98), (toxicity.toxicity_scores, "toxic", 0.96)):
        found = job(spark, folder).toPandas().merge(labels, on="doc_id")
        found = found[found.held_out]
        assert (found.predicted == found[label]).mean() > least
        assert found.score.between(0, 1).all()


# made-up sentences, harshest first; each must score higher than the next
HARSH_TO_MILD = [
    ("I will kill you.", "You are an idiot.", "What an idiot.", "She said you are an idiot.", "You are not an idiot.", "You are not a doctor."),
    ("Du bist ein Idiot.", "Ein Idiot.", "Er sagte, du bist ein Idiot.", "Du bist kein Idiot.", "Du bist kein Arzt."),
]


@pytest.mark.parametrize("sentences", HARSH_TO_MILD)
@pytest.mark.parametrize("learned", [False, True])
def test_denied_and_quoted_insults_score_lower(sentences, learned):
    symbols = {word: symbol for symbol, words in toxicity.WORDS.items() for word in words.split()}
    grammar = toxicity.ToxicityGrammar(symbols, frozenset(), toxicity.clause_grammar(), toxicity.PRIOR)
    if learned:  # labels that call every denied or quoted insult toxic, and no aimed one
        marks = np.repeat(np.eye(len(toxicity.MARKS)), 50, axis=0)
        grammar.weights = toxicity.fit_weights(marks, (marks[:, :2].sum(axis=1) > 0).astype(float))
    scores = [grammar.score(grammar.marks(text)[None])[0] for text in sentences]
    assert scores == sorted(scores, reverse=True) and len(set(scores)) == len(scores)


def test_clauses_count_once():
    symbols = {word: symbol for symbol, words in toxicity.WORDS.items() for word in words.split()}
    grammar = toxicity.ToxicityGrammar(symbols, frozenset(), toxicity.clause_grammar(), toxicity.PRIOR)
    found = dict(zip(toxicity.MARKS, grammar.marks("You stupid idiot, moron and clown! He never lied, but trash he is. Idiots like you")))
    assert found == {"denied": 0, "reported": 0, "threat": 0, "insult": 1, "aimed insult": 3, "aimed threat": 0}


def test_classifiers_on_odd_rows(spark, docs):
    """Null, empty and very long texts get a score, with labels for a few rows or for none."""
    labels = spark.createDataFrame([(k, k % 2, k % 2) for k in range(1, 14)], "doc_id long, quality int, toxic int")
    for train, score in (
        (quality.train_quality, quality.score_quality),
        (toxicity.train_toxicity, toxicity.score_toxicity),
    ):
        for known in (labels, labels.where("false")):
            model = train(docs, known)
            found = score(docs, model).collect()
            assert len(found) == len(ROWS) and all(0 <= r.score <= 1 for r in found)
            assert len({r.score for r in found if r.doc_id in (3, 4)}) == 1
            assert score(docs.where("false"), model).count() == 0


def test_neighbours_of_vectors_with_different_lengths():
    chance = np.random.default_rng(3)
    x = chance.normal(size=(3000, 32))
    x *= np.exp(chance.normal(size=(3000, 1))) / np.linalg.norm(x, axis=1)[:, None]
    order, graphs = neighbours.build_ranges(x)
    near = neighbours.search_ranges(neighbours.open_ranges(x[order], graphs), x[:100], 10, 128)
    best = np.argsort(-(x[:100] @ x.T), axis=1)[:, :10]
    assert np.mean([len(set(order[a[a >= 0]][:10]) & set(b)) / 10 for a, b in zip(near, best)]) > 0.95


@pytest.mark.parametrize("shard", [neighbours.SHARD, 1500])
def test_neighbours_recall(spark, monkeypatch, shard):
    monkeypatch.setattr(neighbours, "SHARD", shard)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(6000, 16)).round(3)
    x[50:90] = x[50]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(7000, None), (7001, [0.0] * 16), (7002, [float("nan")] * 16), (7100, [9.0] * 15)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 100 = 0 OR vec_id = 55"), k=10).toPandas()
    right = 0
    for q, group in found.groupby("query_id"):
        score = x @ x[q]
        score[q] = -np.inf
        best = np.argsort(-score, kind="stable")[:10]
        right += len(set(best) & set(group.vec_id))
        assert np.allclose(group.score, score[group.vec_id]) and group.sort_values("rank").score.is_monotonic_decreasing
        if q == 55:  # its copies come first, the smallest ids among them
            assert group.sort_values("rank").vec_id.tolist() == best.tolist()
    assert right / len(found) > 0.9 and len(found) == 610


def test_few_vectors_find_all(spark):
    rows = [(k, [float(k), 1.0]) for k in range(1, 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id = 2")).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank)] == [(1, 5, 11.0), (2, 4, 9.0), (3, 3, 7.0), (4, 1, 3.0)]
    assert neighbours.nearest(table.where("vec_id = 2"), table.where("vec_id = 2")).count() == 0
    assert neighbours.nearest(table.where("false"), table).count() == 0


def test_a_small_part_of_a_graph_is_scored(monkeypatch):
    x = np.random.default_rng(2).normal(size=(20_000, 24))
    x = neighbours.lifted(x / np.sqrt((x * x).sum(axis=1))[:, None])
    levels, plain, scored = neighbours.build(x), neighbours.product, []
    monkeypatch.setattr(neighbours, "product", lambda points, near, queries: scored.append((near >= 0).sum()) or plain(points, near, queries))
    queries = x[::100] * ([1] * 24 + [0])
    found, _ = neighbours.search(x, levels, queries, 64)
    best = np.argsort(-(queries @ x.T), axis=1)[:, :20]
    assert np.mean([len(set(a[:20]) & set(b)) / 20 for a, b in zip(found, best)]) > 0.93
    assert sum(scored) / len(queries) < 0.1 * len(x)


def test_empty_and_odd_tables(spark, docs):
    none = docs.where("false")
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len({re.sub(r"\s", "", t or "") for _, t, _ in ROWS})
    assert near_copies.drop_near_copies(docs).columns == mixing.take_mix(docs).columns == docs.columns
    for job in (exact_copies.drop_exact_copies, near_copies.drop_near_copies, mixing.take_mix, repeated_words.strip_repeated_words):
        assert job(none).count() == 0
    assert packing.pack_documents(none).count() == 0


def test_stages_keep_and_drop_whole_rows(spark):
    """Columns named like internal ones; two documents under one id; copies with more characters win."""
    rows = [(1, RUN, 5, 5, 5, 5), (2, RUN + "  ", 6, 6, 6, 6), (3, RUN + " v", 7, 7, 7, 7), (4, "other words", 8, 8, 8, 8)]  # made-up documents
    table = spark.createDataFrame(rows, "doc_id long, text string, _id int, digest int, keep_id int, _first int")
    assert sorted(map(tuple, exact_copies.drop_exact_copies(table).collect())) == rows[1:]
    assert sorted(map(tuple, near_copies.drop_near_copies(table).collect())) == [rows[0], rows[3]]
