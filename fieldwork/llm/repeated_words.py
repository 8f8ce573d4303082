"""Remove passages that an earlier document holds too, with suffix automata of reference shards.

Passages with common anchors come to one shard. There the shard's automaton grows in
document order: each document is streamed through it for matching statistics, the length
of the longest match that ends at each word, before its own passages are added. Shards
are keyed by anchor instead of being broadcast, since together they grow with the corpus.
"""

from __future__ import annotations

import hashlib
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fieldwork.llm.repeats import answers, combine, doubled, read_runs, strip_repeats
from fieldwork.llm.tables import documents
from fieldwork.llm.words import text_bytes, word_hashes

GRAM = 5
"""Words in an anchor."""
WINDOW = 13


class SuffixAutomaton:
    """All substrings of the passages added so far."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def split(self, state: int, word: int, following: int) -> int:
        """A state of its own for the shorter strings of ``following``, reached from ``state``."""
        self.next.append(dict(self.next[following]))
        self.length.append(self.length[state] + 1)
        self.link.append(self.link[following])
        self.link[following] = copy = len(self.link) - 1
        while state >= 0 and self.next[state].get(word) == following:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, passage: list[int]) -> None:
        follow, link, length = self.next, self.link, self.length
        last = 0
        for word in passage:
            following = follow[last].get(word)
            if following is not None:
                last = following if length[following] == length[last] + 1 else self.split(last, word, following)
                continue
            new, state = len(link), last
            follow.append({})
            length.append(length[last] + 1)
            link.append(0)
            while state >= 0:
                following = follow[state].setdefault(word, new)
                if following != new:
                    exact = length[following] == length[state] + 1
                    link[new] = following if exact else self.split(state, word, following)
                    break
                state = link[state]
            last = new

    def matches(self, passage: list[int]) -> list[int]:
        """At each word, the length of the longest added string that ends there."""
        follow, link, length = self.next, self.link, self.length
        state, size, found = 0, 0, []
        for word in passage:
            following = follow[state].get(word)
            while following is None and state:
                state = link[state]
                size = length[state]
                following = follow[state].get(word)
            if following is None:
                size = 0
            else:
                state, size = following, size + 1
            found.append(size)
        return found


def word_items(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(texts, fold=False)


def match_passages(table: pa.Table) -> pa.Table:
    """The windows of a shard's passages that smaller documents hold.

    Of equal passages the first is added and the second matched; the others share its answer.
    """
    words, docs, size, parts = read_runs(table, np.uint64)
    codes = np.unique(words, return_inverse=True)[1]  # small numbers are looked up faster than hashes
    ends = np.cumsum(size)
    passages = zip(docs.tolist(), (ends - size).tolist(), ends.tolist(), parts.tolist())
    automaton, places, asked = SuffixAutomaton(), [np.empty(0, np.int64)], [(0, 0, 0)]
    known: dict[bytes, np.ndarray | None] = {}
    for doc, group in groupby(sorted(passages), key=lambda p: p[0]):
        own = [(codes[a:b], codes[a:b].tobytes(), a, part) for _, a, b, part in group]
        for passage, name, at, part in own:
            held = known.get(name)
            if held is None:
                held = np.array([k for k, size in enumerate(automaton.matches(passage.tolist())[WINDOW - 1 :]) if size >= WINDOW], np.int64)
                if name in known:
                    known[name] = held
            if len(held):
                places.append(held + at)
                asked.append((len(held), doc, part))
        for passage, name, *_ in own:
            if name not in known:
                known[name] = None
                automaton.add(passage.tolist())
    count, holders, askers = np.array(asked, np.int64).T
    keys, holders, askers = doubled(words, WINDOW, combine)[np.concatenate(places)], np.repeat(holders, count), np.repeat(askers, count)
    order = np.lexsort((holders, keys))
    keys, holders, askers = keys[order], holders[order], askers[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    first = holders[new][np.cumsum(new) - 1] if len(keys) else holders
    return answers(keys, first - 1, np.zeros(len(keys), np.uint8), askers)


def finish_words(texts: pa.Array, removed: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    data, edges = text_bytes(texts)
    data, found = data.tobytes(), []
    for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
        words, gone = data[edges[k] : edges[k + 1]].split(), removed[a:b]
        kept = compress(words, (~gone).tolist()) if gone.any() else words
        found.append((b - a, int(gone.sum()), hashlib.sha256(b" ".join(kept)).hexdigest()))
    size, count, digest = zip(*found)
    return [pa.array(size, pa.int64()), pa.array(count, pa.int64()), pa.array(digest)]


def strip_repeated_words(docs: DataFrame) -> DataFrame:
    """Remove each word covered by 13 consecutive words that also start in a document with a smaller id.

    Texts are judged whole and on the input; null has no words. Returns per row
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` of the kept words joined by
    one space. Rows that share an id do not shorten each other.
    """
    schema = "n_words long, n_removed long, kept_sha256 string"
    return strip_repeats(docs, word_items, WINDOW, GRAM, lambda texts, hashes: hashes, match_passages, finish_words, schema, each=True)


def unrepeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 13-word passages of earlier ones."""
    return strip_repeated_words(documents(spark, sf_dir))
