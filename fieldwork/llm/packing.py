"""Pack tokenised documents into fixed-length training sequences by column generation.

Every document becomes pieces of one full sequence each and one shorter rest. Packing
the rests is a cutting-stock problem over their length histogram: a linear program
chooses how often to use each pattern of lengths, and a knapsack prices new patterns
until none helps. Only the histogram reaches the driver. Spark then ranks the pieces
of each length and gives each its place in a pattern.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from fieldwork.llm.tables import documents, in_task, running_sum, slices, stored

CAPACITY = 4096
UNIT = 16
"""Lengths are rounded up to this many tokens in the histogram; it bounds the program's size."""
END_ID = 2
VOCABULARY = "word_bpe_49k.json"
SLICE_CHARS = 5_000_000
"""About how much text is tokenised together, to bound a worker's memory."""
JOINED = 500
"""Distinct words that are encoded as one text."""


class WordEncoder:
    """Token ids of whole texts from a vocabulary that never joins words across blanks.

    Each distinct word of a slice is encoded once and its ids are copied to all places
    where it occurs. Plain words are letters with at most one mark behind them. Their
    letters are joined by spaces and encoded many at a time; tokens that end a word
    show where each stops.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.stops = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.stops[number] = token.endswith("</w>")
        self.marks = dict(zip(".,;:!?", self.ids_of(list(".,;:!?"))[0].tolist()))

    def ids_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and their number in each."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A pool of ids, and where in it the ids of each word begin and how many they are."""
        plain = pc.match_substring_regex(words, r"^\p{L}+[.,;:!?]?$").to_numpy(zero_copy_only=False)
        chosen = words.filter(pa.array(plain))
        letters = pc.utf8_rtrim(chosen, ".,;:!?")
        marked = pc.not_equal(letters, chosen).to_numpy(zero_copy_only=False)
        stems = pc.ascii_lower(letters).dictionary_encode()
        listed = stems.dictionary.to_pylist()
        ids, _ = self.ids_of([" ".join(listed[k : k + JOINED]) for k in range(0, len(listed), JOINED)])
        stops = np.flatnonzero(self.stops[ids]) + 1
        if len(stops) != len(listed):  # a letter that falls apart in lower case
            ids, count = self.ids_of(words.to_pylist())
            return ids, np.cumsum(count) - count, count
        each = np.diff(stops, prepend=0)
        code = stems.indices.to_numpy(zero_copy_only=False)
        closing = pc.utf8_slice_codeunits(chosen.filter(pa.array(marked)), -1).to_pylist()
        size = each[code] + marked
        own = spread(np.append(ids, np.uint32(0)), (stops - each)[code], size)
        own[np.cumsum(size)[marked] - 1] = [self.marks[m] for m in closing]
        other, other_size = self.ids_of(words.filter(pa.array(~plain)).to_pylist())
        count = np.empty(len(words), np.int64)
        count[plain], count[~plain] = size, other_size
        begin = np.empty(len(words), np.int64)
        begin[plain], begin[~plain] = np.cumsum(size) - size, len(own) + np.cumsum(other_size) - other_size
        return np.concatenate([own, other]), begin, count

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null text has none."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
        bounds = words.offsets.to_numpy()
        flat = words.values.slice(bounds[0], bounds[-1] - bounds[0]).dictionary_encode()
        code = flat.indices.to_numpy(zero_copy_only=False)
        pool, begin, count = self.encode_words(flat.dictionary)
        for first, last in zip(bounds - bounds[0], bounds[1:] - bounds[0]):
            own = code[first:last]
            yield spread(pool, begin[own], count[own])


def spread(pool: np.ndarray, begins: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The runs of ``pool`` that start at ``begins`` and have ``count`` items, one after the other."""
    ends = np.cumsum(count)
    return pool[np.repeat(begins - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)]


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenise every text and cut it at multiples of ``capacity``.

    A document is its text's ids followed by ``end_id``; a null text has that id alone.
    Returns per piece ``doc_id``, ``start``, ``length``, ``ids_crc32`` and ``doc_tokens``.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs a task on each core; the tokenizer's own threads would each keep memory of their own
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = WordEncoder(vocabulary)
        for batch in batches:
            for part in slices(batch, 1, SLICE_CHARS):
                found = []
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1))):
                    own = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(own), capacity):
                        piece = own[start : start + capacity]
                        found.append((doc_id, start, len(piece), zlib.crc32(piece), len(own)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*found)],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
                )
            pa.default_memory_pool().release_unused()

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, schema)


def price(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern that fits: how often it holds each size (unbounded knapsack)."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    order = np.argsort(sizes, kind="stable")
    ordered, worth = sizes[order], values[order]
    fitting = np.searchsorted(ordered, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if n := fitting[room]:
            total = worth[:n] + best[room - ordered[:n]]
            k = int(np.argmax(total))
            if total[k] > best[room] + 1e-12:
                best[room], last[room] = total[k], order[k]
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return float(values @ pattern), pattern


def relax(counts: np.ndarray, sizes: np.ndarray, capacity: int, gap: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Solve the linear program: patterns as columns, and how often to use each (not whole).

    Starts from patterns of one size each. A priced pattern enters the basis as long as
    the solution may be more than ``gap`` above the lower bound that prices give.
    """
    patterns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    used = inverse @ counts
    for step in range(1, 20 * len(sizes) + 200):
        values = inverse.sum(axis=0)
        worth, pattern = price(values, sizes, capacity)
        if worth <= 1 + 1e-9 or used.sum() * (1 - gap) <= values @ counts / worth:
            break
        change = inverse @ pattern
        able = change > 1e-9
        ratio = np.where(able, used / np.where(able, change, 1), np.inf)
        out = int(np.argmin(ratio))
        patterns[:, out] = pattern
        if step % 100:
            row = inverse[out] / change[out]
            inverse = inverse - np.outer(change, row)
            inverse[out] = row
        else:
            inverse = np.linalg.inv(patterns)
        used = np.maximum(inverse @ counts, 0)
    return patterns.astype(np.int64), used


def plan_patterns(counts: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns as rows and whole numbers of uses that hold every piece exactly once.

    The program's solution is rounded down. Its largest fractions are used once more
    where enough pieces remain, and first-fit decreasing places the rest; that rest is
    a few pieces a pattern, whatever the number of documents.
    """
    columns, used = relax(counts.astype(float), sizes, capacity)
    rows, times = list(columns.T), list(np.floor(used + 1e-9).astype(np.int64))
    left = counts - columns @ np.array(times)
    for k in range(len(times)):
        while (left < 0).any() and times[k] and (rows[k][left < 0] > 0).any():
            times[k] -= 1
            left = left + rows[k]
    for k in np.argsort(-(used - np.floor(used)), kind="stable"):
        if (rows[k] <= left).all():
            times[k] += 1
            left = left - rows[k]
    while left.any():
        room, pattern = capacity, np.zeros(len(sizes), np.int64)
        for k in np.argsort(-sizes, kind="stable"):
            n = min(left[k], room // sizes[k])
            pattern[k], room = n, room - n * sizes[k]
        again = int((left[pattern > 0] // pattern[pattern > 0]).min())
        rows.append(pattern)
        times.append(again)
        left = left - again * pattern
    keep = np.array(times) > 0
    return np.array(rows)[keep], np.array(times)[keep]


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, unit: int = UNIT) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it, without gaps from 0.

    ``pieces`` has a ``length`` from 1 to ``capacity`` in each row, and ``doc_id`` and
    ``start``; it must be stored, as it is read more than once.
    """
    spark = pieces.sparkSession
    unit = min(unit, capacity)
    units = F.least(F.ceil(F.col("length") / unit), F.lit(capacity // unit))  # the longest fill a sequence alone
    ticketed = pieces.withColumns({"_units": units.cast("long"), "_ticket": F.monotonically_increasing_id()})
    ticketed = stored(ticketed.withColumn("_ticket", F.xxhash64("_ticket", "doc_id", "start")), "packing")
    histogram = sorted(ticketed.groupBy("_units").count().collect())
    if not histogram:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    sizes, counts = np.array(histogram, np.int64).T
    rows, times = in_task(spark, lambda: plan_patterns(counts, sizes, capacity // unit))
    first = np.cumsum(times) - times
    places = []
    for k, size in enumerate(sizes.tolist()):
        holds = np.flatnonzero(rows[:, k])
        taken = rows[holds, k] * times[holds]
        begins = np.cumsum(taken) - taken
        places += zip([size] * len(holds), begins.tolist(), rows[holds, k].tolist(), first[holds].tolist())
    by_size = {}
    for size, begin, each, sequence in places:
        by_size.setdefault(size, []).append((begin, each, sequence))
    tables = {size: np.array(found).T for size, found in by_size.items()}

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, rank = (batch.column(n).to_numpy() for n in ("_units", "_rank"))
            sequence = np.empty(len(units), np.int64)
            for size in np.unique(units):
                own = units == size
                begins, each, start = tables[int(size)]
                k = np.searchsorted(begins, rank[own] - 1, side="right") - 1
                sequence[own] = start[k] + (rank[own] - 1 - begins[k]) // each[k]
            yield batch.append_column("sequence_id", pa.array(sequence))

    ranked = running_sum(ticketed, ["_units"], "_ticket", F.lit(1), int(counts.sum()), "_rank")
    schema = StructType([*ranked.schema, StructField("sequence_id", LongType())])
    placed = ranked.mapInArrow(locate, schema)
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("_units"), "_ticket")
    offset = F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("length")
    return placed.withColumn("offset", offset).select(*pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pack the whole texts of ``docs`` into sequences of at most ``capacity`` tokens.

    ``vocabulary`` is the tokenizer's file, by default the one in TOKENIZER_DIR. Returns
    the columns of :func:`cut_documents` with ``sequence_id`` and ``offset``. Repeated
    rows are packed as often as they occur; an empty table gives an empty result.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_pieces(stored(cut_documents(docs, vocabulary, capacity), "packing"), capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces with their places in the training sequences."""
    return pack_documents(documents(spark, sf_dir))
