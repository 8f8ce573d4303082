"""Quality classifier: gated attention over a document's passages.

A label says whether a document is good, not which part of it decides. Every passage
is encoded on its own, an attention layer learns from the document labels how much
each counts, and the weighted mean of the encoded passages is scored. Long texts are
judged whole: each of their passages takes part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.tables import documents, held_out, slices, training_sample

PASSAGE = 64
"""Words in a passage."""
SAMPLE = 6000
"""Labelled documents used for training at most."""
SLICE_CHARS = 1_000_000
THRESHOLD = 0.3

MARKS = b".,;:!?'\"()[]{}<>|#$%&*+-/=@\\^_~`"
CLASS = np.zeros(256, np.int64)
"""What a byte counts as: other control, blank, lower, upper, digit, beyond ASCII, or one of the marks."""
CLASS[list(b" \t\n\v\f\r")] = 1
CLASS[97:123], CLASS[65:91], CLASS[48:58], CLASS[128:] = 2, 3, 4, 5
CLASS[list(MARKS)] = 6 + np.arange(len(MARKS))
CLASSES = 6 + len(MARKS)
FEATURES = CLASSES + 6


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage and the index of its text.

    They are shares of byte classes, newlines and long words, and how often a word
    repeats the one before it, a pair of words its document's earlier text, or any word
    of the document. A text without words has one passage like
    that of a single word without letters. Features don't depend on the texts around.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data, bounds = data[bounds[0] : bounds[-1]], bounds - bounds[0]
    solid = CLASS[data] != 1
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    inner = bounds[:-1][bounds[:-1] < bounds[1:]]
    starts[inner] = solid[inner]
    first = np.flatnonzero(starts)
    own = np.searchsorted(bounds, first, side="right") - 1
    count = np.bincount(own, minlength=len(texts))
    groups = np.maximum(1, -(-count // PASSAGE))
    base = np.cumsum(groups) - groups
    total = int(groups.sum())
    out = np.zeros((total, FEATURES), np.float32)
    doc = np.repeat(np.arange(len(texts)), groups)
    out[:, CLASSES + 5] = 1 / PASSAGE
    if not len(first):
        return out, doc
    place = np.arange(len(first)) - np.repeat(np.cumsum(count) - count, count)
    passage = base[own] + place // PASSAGE
    ends = np.minimum(np.append(first[1:], len(data)), bounds[own + 1])
    # blanks before a text's first word belong to an extra passage, not to the text before
    parts = np.stack([passage, np.full(len(first), total)], axis=1).ravel()
    byte_passage = np.repeat(parts, np.diff(np.append(np.stack([first, ends], axis=1).ravel(), len(data))))
    seen = np.bincount(byte_passage * CLASSES + CLASS[data[first[0] :]], minlength=(total + 1) * CLASSES)
    size = np.maximum(1, np.bincount(byte_passage, minlength=total)[:total])
    out[:, :CLASSES] = seen[: total * CLASSES].reshape(total, CLASSES) / size[:, None]
    words = np.maximum(1, np.bincount(passage, minlength=total))
    mixed = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    spot = (np.arange(len(data)) - np.repeat(np.append(0, first), np.diff(np.concatenate([[0], first, [len(data)]])))).astype(np.uint64)
    mixed = np.where(solid, (mixed ^ (mixed >> np.uint64(31))) * (spot * np.uint64(0xD6E8FEB86659FD93) | np.uint64(1)), 0)
    word = np.add.reduceat(mixed, first)
    keyed = word ^ (own.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    same = np.zeros(len(word), bool)
    same[1:] = keyed[1:] == keyed[:-1]
    pair = keyed.copy()
    pair[1:] += keyed[:-1] * np.uint64(0xA0761D6478BD642F)

    def repeated(keys: np.ndarray) -> np.ndarray:
        again = np.ones(len(keys), bool)
        again[np.unique(keys, return_index=True)[1]] = False
        return again

    share = lambda flags: np.bincount(passage, weights=flags, minlength=total) / words
    out[:, CLASSES] = share(same)
    out[:, CLASSES + 1] = share(repeated(pair))
    out[:, CLASSES + 2] = share(repeated(keyed))
    out[:, CLASSES + 3] = share(ends - first > 13)
    out[:, CLASSES + 4] = np.bincount(byte_passage, weights=data[first[0] :] == 10, minlength=total)[:total] / words
    out[:, CLASSES + 5] = np.minimum(words, PASSAGE) / PASSAGE
    return out, doc


@dataclass
class AttentionModel:
    """Encoder, gated attention and output weights, with the features' mean and spread."""

    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, doc: np.ndarray) -> dict[str, np.ndarray]:
        """``doc`` numbers the passages' documents from 0 without gaps, in order."""
        p = self.weights
        x = np.clip((x - self.mean) / self.spread, -8, 8)
        h = np.tanh(x @ p["encode"] + p["shift"])
        t, g = np.tanh(h @ p["look"]), 1 / (1 + np.exp(-(h @ p["gate"])))
        e = (t * g) @ p["attend"]
        starts = np.flatnonzero(np.diff(doc, prepend=-1))
        a = np.exp(e - np.maximum.reduceat(e, starts)[doc])
        a /= np.add.reduceat(a, starts)[doc]
        z = np.add.reduceat(a[:, None] * h, starts)
        score = 1 / (1 + np.exp(-np.clip(z @ p["out"] + p["bias"], -30, 30)))
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "score": score}

    def gradient(self, x: np.ndarray, doc: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.weights, self.forward(x, doc)
        x, h, t, g, a, z = (f[k] for k in ("x", "h", "t", "g", "a", "z"))
        error = (f["score"] - label) * weight / len(label)
        back = error[:, None] * p["out"]
        pull = (back[doc] * h).sum(axis=1)
        starts = np.flatnonzero(np.diff(doc, prepend=-1))
        e = a * (pull - np.add.reduceat(a * pull, starts)[doc])
        look, gate = e[:, None] * p["attend"] * g * (1 - t * t), e[:, None] * p["attend"] * t * g * (1 - g)
        inner = (a[:, None] * back[doc] + look @ p["look"].T + gate @ p["gate"].T) * (1 - h * h)
        return {
            "encode": x.T @ inner, "shift": inner.sum(axis=0), "look": h.T @ look, "gate": h.T @ gate,
            "attend": (t * g).T @ e, "out": z.T @ error, "bias": error.sum(keepdims=True),
        }


def fit_attention(x: np.ndarray, doc: np.ndarray, label: np.ndarray, hidden: int = 24, epochs: int = 30, seed: int = 3) -> AttentionModel:
    """Train on passages ``x`` of documents ``doc`` with 0/1 labels; both labels weigh the same in all."""
    random = np.random.default_rng(seed)
    scale = {"encode": (x.shape[1], hidden), "look": (hidden, hidden // 2), "gate": (hidden, hidden // 2)}
    weights = {k: random.normal(0, 1 / np.sqrt(shape[0]), shape) for k, shape in scale.items()}
    weights |= {"shift": np.zeros(hidden), "attend": np.zeros(hidden // 2), "out": np.zeros(hidden), "bias": np.zeros(1)}
    model = AttentionModel(x.mean(axis=0), x.std(axis=0) + 1e-3, weights)
    share = np.clip(label.mean(), 0.02, 0.98)
    weight = np.where(label == 1, 0.5 / share, 0.5 / (1 - share))
    first = np.searchsorted(doc, np.arange(len(label) + 1))
    moment = {k: np.zeros_like(v) for k, v in weights.items()}
    square, step = {k: np.zeros_like(v) for k, v in weights.items()}, 0
    for _ in range(epochs):
        order = random.permutation(len(label))
        for batch in np.array_split(order, max(1, len(order) // 128)):
            rows = np.concatenate([np.arange(first[d], first[d + 1]) for d in batch])
            inside = np.repeat(np.arange(len(batch)), np.diff(first)[batch])
            step += 1
            for k, slope in model.gradient(x[rows], inside, label[batch], weight[batch]).items():
                slope = slope + 1e-4 * weights[k]
                moment[k] = 0.9 * moment[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope * slope
                weights[k] -= 0.01 * (moment[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return model


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = SAMPLE) -> AttentionModel | None:
    """Fit on the passages of at most ``most`` labelled documents; None if there are none."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0, SLICE_CHARS):
                x, doc = passages(part.column(0))
                edges = np.searchsorted(doc, np.arange(part.num_rows + 1))
                packed = [x[a:b].tobytes() for a, b in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), part.column(1)], ["passages", "label"])

    rows = training_sample(docs, labels, label, most).mapInArrow(encode, "passages binary, label int").collect()
    if not rows:
        return None
    rows.sort(key=lambda row: bytes(row["passages"]))
    found = [np.frombuffer(row["passages"], np.float32).reshape(-1, FEATURES) for row in rows]
    return fit_attention(
        np.concatenate(found), np.repeat(np.arange(len(found)), [len(f) for f in found]), np.array([r["label"] for r in rows])
    )


def score_quality(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """``doc_id`` and ``score`` of every row: 0 to 1, higher for better texts.

    Null and empty texts are scored as one empty passage. Without a model, as no
    document was labelled, each score is 0.5.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, SLICE_CHARS):
                scores = model.forward(*passages(part.column(1)))["score"] if model else np.full(part.num_rows, 0.5)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score and class."""
    docs = documents(spark, sf_dir)
    scored = score_quality(docs, train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the classifier rejects, columns unchanged."""
    model = train_quality(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for part in slices(batch, at, SLICE_CHARS):
                good = model.forward(*passages(part.column(at)))["score"] >= THRESHOLD
                yield part.filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema) if model else docs
