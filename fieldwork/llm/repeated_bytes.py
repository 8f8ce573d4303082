"""Remove byte strings that an earlier document holds too, by sorting their names.

Equal strings get equal names, made within each text by doubling: names of longer strings
join two shorter ones at growing offsets. Strings whose anchor is unique in the corpus drop
out first. Those left open are dealt to buckets, and each bucket sorts its names once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fieldwork.llm.repeats import answers, combine, doubled, read_runs, strip_repeats
from fieldwork.llm.tables import documents
from fieldwork.llm.words import BYTE, text_bytes

GRAM = 20
"""Bytes in an anchor."""


def byte_items(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = text_bytes(texts)
    return BYTE[data], bounds


def sort_names(table: pa.Table, length: int) -> pa.Table:
    """Name all positions by doubling and rank them by name and document; all but the first document's are repeats."""
    data, doc, size, part = read_runs(table, np.uint8)
    count = size - length + 1
    start = np.arange(count.sum()) + np.repeat(np.cumsum(size) - size - np.cumsum(count) + count, count)
    name, doc = doubled(BYTE[data], length, combine)[start], np.repeat(doc, count)
    part = np.repeat(part, count)
    order = np.lexsort((doc, name))
    name, doc, part = name[order], doc[order], part[order]
    new = np.concatenate([[True], name[1:] != name[:-1]])
    first = doc[new][np.cumsum(new) - 1]
    later = doc > first
    return answers(name[later], first[later], np.zeros(later.sum(), np.uint8), part[later])


def finish_bytes(texts: pa.Array, removed: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    data, _ = text_bytes(texts)
    found = []
    for a, b in zip(bounds, bounds[1:]):
        gone = removed[a:b]
        spans = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
        found.append((b - a, int(gone.sum()), spans, hashlib.sha256(data[a:b][~gone]).hexdigest()))
    size, count, spans, digest = zip(*found)
    return [*(pa.array(x, pa.int64()) for x in (size, count, spans)), pa.array(digest)]


def strip_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    Texts are judged whole, as UTF-8 and on the input; null counts as empty. Returns per
    row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept_sha256`` of what is left. Rows that share an id do not shorten each other.
    """
    schema = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    raw = lambda texts, hashes: text_bytes(texts)[0]
    resolve = lambda table: sort_names(table, length)
    return strip_repeats(docs, byte_items, length, min(GRAM, length), raw, resolve, finish_bytes, schema)


def unrepeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 50-byte strings of earlier ones."""
    return strip_repeated_bytes(documents(spark, sf_dir))
