"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are read as a few symbols: insult, threat, target, negation, reported speech,
pause or other. Three small transducers rewrite the symbols in turn: one marks what is
denied, one what is reported, one what is aimed at somebody. They are composed into a
single table, so a sentence is read once. Each clause counts once, by its strongest mark,
and a document is scored by its clauses. The marks' weights and further insults are
learned from labels; a stronger mark always weighs more than a weaker one, so an insult
that is denied or quoted scores lower than the same insult aimed at somebody.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.tables import documents, held_out, stored, training_sample

SAMPLE = 8000
"""Labelled documents used for training at most."""
LEARNED = 5000
"""Beginnings of words that are considered as insults at most."""
THRESHOLD = 0.5

WORDS = {
    "insult": "bastard clown coward creep disgusting dumb fool garbage idiot imbecile jerk loser moron pathetic pig "
    "scum stupid trash ugly vermin worthless",
    "threat": "beat burn destroy hang hurt kill murder shoot stab strangle",
    "target": "he her him she them they you you're your yours "
    "dich dir du euch ihn ihnen ihr sie "
    "elle elles eux ils lui toi tu vous "
    "ella ellas ellos te ti tú usted ustedes",
    "negation": "ain't aren't hardly isn't neither never no none nor not wasn't weren't without "
    "kein keine keinen nicht nie niemals ohne "
    "aucun jamais ne ni pas sans "
    "jamás ningún nunca sin",
    "report": "alleged called claimed quoted said says shouted wrote "
    "behauptete nannte rief sagte schrieb zitierte "
    "affirmait cria disait écrivait prétendait "
    "afirmó dijo escribió gritó llamó",
    "pause": "but aber sondern mais pero sino",
}
"""Built-in words of each symbol: English, and for all but insults and threats also German, French and Spanish."""

Table = dict[tuple[object, str], tuple[object, str]]
"""A transducer: (state, symbol) to (next state, rewritten symbol); its first state is 0."""


def within(opener: str, reach: int, rewrites: dict[str, str], symbols: set[str], end: str | None = None) -> Table:
    """Rewrite symbols that follow ``opener`` by at most ``reach`` words, with no ``end`` between."""
    table: Table = {}
    for left in range(reach + 1):
        for s in symbols:
            after = reach if s == opener else 0 if s == end else max(0, left - 1)
            table[left, s] = (after, rewrites.get(s, s) if left else s)
    return table


def aim(symbols: set[str], before: int = 5, after: int = 3) -> Table:
    """Mark insults near a target on either side, and threats soon followed by one.

    A mark is written where the pattern is complete: at the target in "stupid like you".
    """
    table: Table = {}
    start = ("nothing", 0)
    reach = {"target": before, "insult": after, "threat": after}
    states = [start, *((kind, left) for kind, most in reach.items() for left in range(1, most + 1))]
    for kind, left in states:
        for s in symbols:
            aimed = (kind == "target" and s == "insult") or (kind in ("insult", "threat") and s == "target")
            ended = left < 2 or (s == "pause" and kind != "target")
            following = (s, reach[s]) if s in reach else start if ended else (kind, left - 1)
            mark = "aimed threat" if kind == "threat" else "aimed insult"
            table[0 if (kind, left) == start else (kind, left), s] = (0 if following == start else following, mark if aimed else s)
    return table


def compose(first: Table, second: Table, symbols: set[str]) -> Table:
    """One transducer that writes what ``second`` makes of the output of ``first``."""
    table, todo, seen = {}, [(0, 0)], {(0, 0)}
    name = {(0, 0): 0}
    while todo:
        a, b = state = todo.pop()
        for s in symbols:
            next_a, middle = first[a, s]
            next_b, out = second[b, middle]
            following = (next_a, next_b)
            name.setdefault(following, len(name))
            table[name[state], s] = (name[following], out)
            if following not in seen:
                seen.add(following)
                todo.append(following)
    return table


def clause_grammar() -> Table:
    """The composed grammar: denied, then reported, then aimed insults and threats."""
    read = {*WORDS, "other"}
    denied = within("negation", 3, {"insult": "denied", "threat": "denied"}, read, "pause")
    reported = within("report", 12, {"insult": "reported", "threat": "reported"}, read | {"denied"})
    return compose(compose(denied, reported, read), aim(read | {"denied", "reported"}), read)


MARKS = ("denied", "reported", "threat", "insult", "aimed insult", "aimed threat")
"""What a clause can count as, weakest first."""
PRIOR = np.array([0.2, 0.5, 0.8, 3.0, 4.0, 4.5, -3.0])
"""Weights of the marks, and a constant, before any label is seen."""
STEP = 0.1
"""A mark weighs more than the one before it by at least this much."""
RANK = {mark: k for k, mark in enumerate(MARKS)}
SENTENCE = re.compile(r"[.!?\n|]+(?:\s|$)")
TERM = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[,;:]")


@dataclass
class ToxicityGrammar:
    """Symbols of words, beginnings of further insults, the clause table, and each mark's weight with a constant."""

    symbols: dict[str, str]
    stems: frozenset[str]
    table: Table
    weights: np.ndarray

    def trigger(self) -> str:
        """A pattern that every text with an insult or threat matches."""
        words = {w for w, s in self.symbols.items() if s in ("insult", "threat")} | self.stems
        return r"(?i)(" + "|".join(map(re.escape, sorted(words))) + ")"

    def symbol(self, word: str) -> str:
        """The symbol that ``word``, in lower case, is read as; a plural is read as its singular."""
        if word in ",;:":
            return "pause"
        known = self.symbols.get(word) or self.symbols.get(word.removesuffix("s"))
        return known or ("insult" if any(word[:n] in self.stems for n in range(4, len(word) + 1)) else "other")

    def marks(self, text: str) -> np.ndarray:
        """How many clauses of ``text`` have each mark as their strongest."""
        count = np.zeros(len(MARKS))
        for sentence in SENTENCE.split(text.lower().replace("\u2019", "'")):
            state, strongest = 0, -1
            for word in TERM.findall(sentence):
                symbol = self.symbol(word)
                state, out = self.table[state, symbol]
                if symbol == "pause" and strongest >= 0:
                    count[strongest] += 1
                    strongest = -1
                strongest = max(strongest, RANK.get(out, -1))
            if strongest >= 0:
                count[strongest] += 1
        return count

    def all_marks(self, texts: pa.Array) -> np.ndarray:
        """:meth:`marks` of every text; those without any trigger word are not read by the grammar."""
        found = np.zeros((len(texts), len(MARKS)))
        hit = pc.match_substring_regex(pc.fill_null(texts, ""), self.trigger())
        for k in np.flatnonzero(hit.to_numpy(zero_copy_only=False)):
            found[k] = self.marks(texts[int(k)].as_py())
        return found

    def score(self, marks: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(np.minimum(marks, 3) @ self.weights[:-1] + self.weights[-1])))


def learn_insults(sample: DataFrame, least: int = 8, odds: float = 20.0) -> list[str]:
    """Beginnings of words that are typical of toxic texts.

    Inflected insults share a stem, so whole words and their first 4 to 8 letters are
    counted alike. One is learned if at least ``least`` toxic texts hold it and it is
    ``odds`` times as common there as in clean ones; by chance alone that happens to
    about one word in a million. A longer form of a learned beginning is left out.
    """
    total = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if not total.get(0) or not total.get(1):
        return []
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{4,})")))
    stems = F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(w, *[F.left(w, F.lit(n)) for n in range(4, 9)]))))
    counted = sample.select("label", F.explode(stems).alias("stem")).groupBy("stem")
    seen = counted.agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all"))
    clean = (F.col("all") - F.col("toxic") + 0.5) / total[0]
    typical = (F.col("toxic") >= least) & (F.col("toxic") / total[1] >= odds * clean)
    found = seen.where(typical).orderBy(F.desc("toxic"), F.length("stem"), "stem").limit(LEARNED).collect()
    kept: list[str] = []
    for stem in sorted((r["stem"] for r in found), key=lambda s: (len(s), s)):
        if not any(stem.startswith(k) for k in kept):
            kept.append(stem)
    return kept


def fit_weights(marks: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Ridge logistic regression drawn towards ``PRIOR``, one weight at a time, each kept between its neighbours."""
    x = np.column_stack([np.minimum(marks, 3), np.ones(len(marks))])
    w, last = PRIOR.copy(), len(MARKS) - 1
    for _ in range(100):
        for k in range(len(w)):
            p = 1 / (1 + np.exp(-(x * w).sum(axis=1)))
            slope = (x[:, k] * (p - label)).sum() + w[k] - PRIOR[k]
            w[k] -= slope / ((x[:, k] ** 2 * p * (1 - p)).sum() + 1)
            if k <= last:
                w[k] = max(w[k], w[k - 1] + STEP if k else 0.0)
                w[k] = min(w[k], w[k + 1] - STEP) if k < last else w[k]
    return w


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = SAMPLE) -> ToxicityGrammar:
    """The grammar with insults and weights learned from labelled documents, or the built-in ones if there are none."""
    sample = stored(training_sample(docs, labels, label, most), "toxicity")
    symbols = {word: symbol for symbol, words in WORDS.items() for word in words.split()}
    grammar = ToxicityGrammar(symbols, frozenset(learn_insults(sample)), clause_grammar(), np.zeros(len(MARKS) + 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = grammar.all_marks(batch.column(0))
            yield pa.RecordBatch.from_arrays([*map(pa.array, found.T), batch.column(1)], [*names, "label"])

    names = [f"m{k}" for k in range(len(MARKS))]
    schema = ", ".join(f"{n} double" for n in names) + ", label int"
    tally = sample.mapInArrow(count, schema).collect()
    found = np.array(sorted(map(tuple, tally)), float).reshape(-1, len(MARKS) + 1)
    grammar.weights = fit_weights(found[:, :-1], found[:, -1])
    return grammar


def score_toxicity(docs: DataFrame, grammar: ToxicityGrammar) -> DataFrame:
    """``doc_id`` and ``score`` of every row: 0 to 1, higher for toxic texts; null counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = grammar.score(grammar.all_marks(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity score and class."""
    docs = documents(spark, sf_dir)
    scored = score_toxicity(docs, train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
