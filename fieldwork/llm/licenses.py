"""Find license notices in documents by an exact set-similarity join.

Short phrases name the commonest licenses outright. Reworded, reordered or interrupted
notices are found by their words: a block of text matches a notice when it holds enough
of the notice's distinct words. Words are put in one order, rarest in the corpus first.
A block that matches must then share one of a notice's first few words, so blocks meet
notices through an equi-join on those words and almost all pairs never arise.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.tables import documents
from fieldwork.llm.url_rules import LOWER, UPPER

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
"""What parts words, once A to Z are lower-cased: all ASCII but digits and letters."""

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
"""Words that name a license when they stand together, and its label."""

NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under the gnu general public license version 2": "gpl-2",
    "licensed under the gnu general public license version 3": "gpl-3",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2",
}
"""Usual notices in lower case, and the label of each."""

SHARE = 0.9
"""The part of a notice's distinct words that a block must hold."""
WIDTH = 64
"""Words in a block. Each starts half a block after the last, so a run of half a block is never cut."""


def words_of(text: Column) -> Column:
    """The words of a text in order, A to Z lower-cased; none for a null text."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def texts(words: list[str]) -> Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


def phrase_places(words: Column, phrases: dict[str, str]) -> Column:
    """Every place where the words of a phrase stand together: ``at`` (from 0) and ``label``."""

    def places(phrase: str, label: str) -> Column:
        own = phrase.split()
        here = lambda i: reduce(Column.__and__, [F.get(words, i + k) == w for k, w in enumerate(own)])
        found = F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)
        held = reduce(Column.__and__, [F.array_contains(words, w) for w in own])
        none = F.array().cast("array<int>")
        return F.transform(F.when(held, found).otherwise(none), lambda i: F.struct(i.alias("at"), F.lit(label).alias("label")))

    return F.concat(*[places(phrase, label) for phrase, label in phrases.items()])


def matching_blocks(
    docs: DataFrame, notices: dict[str, str] = NOTICES, share: float = SHARE, width: int = WIDTH
) -> DataFrame:
    """Every block of text that holds at least ``share`` of a notice's distinct words.

    Returns ``doc_id``, ``text_key`` (a hash of the whole text), ``start`` (the block's
    first word, from 0), ``block`` (its words), ``notice``, ``label`` and ``held``, the
    part of the notice's words found. A text shorter than a block is one block; texts
    without words have none. Repeated rows give repeated results.
    """
    sets = {notice: set(notice.split()) for notice in notices}
    vocabulary = sorted(set().union(*sets.values()))
    wordy = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words_of(F.col("text")).alias("words"))
    counted = wordy.select(F.explode(F.array_intersect(texts(vocabulary), "words")).alias("word")).groupBy("word").count()
    count = {row["word"]: row["count"] for row in counted.collect()}  # at most one row for each word of the notices
    order = sorted(vocabulary, key=lambda w: (count.get(w, 0), w))

    index, leading = [], set()
    for notice, own in sets.items():
        need = math.ceil(share * len(own) - 1e-9)
        ranked = [w for w in order if w in own]
        for place, word in enumerate(ranked[: len(ranked) - need + 1]):
            fields = {"word": word, "place": place, "need": need, "notice": notice, "label": notices[notice]}
            index.append(F.struct(*[F.lit(v).alias(k) for k, v in fields.items()], texts(ranked).alias("own")))
            leading.add(word)
    listed = docs.sparkSession.range(1).select(F.inline(F.array(*index)))

    half = width // 2
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - half - 1, F.lit(0)), F.lit(half))
    cut = F.transform(starts, lambda i: F.struct(i.alias("start"), F.slice("words", i + 1, width).alias("block")))
    blocks = wordy.where(F.arrays_overlap("words", texts(sorted(leading)))).select("doc_id", "text_key", F.inline(cut))
    ranked = blocks.withColumn("known", F.array_intersect(texts(order), "block"))
    met = ranked.select("*", F.posexplode("known").alias("rank", "word")).join(F.broadcast(listed), "word")
    able = F.least(F.size("own") - F.col("place"), F.size("known") - F.col("rank")) >= F.col("need")
    shared = F.array_intersect("own", "known")
    first = F.get(shared, F.lit(0)) == F.col("word")  # a pair that meets on several words counts once
    matched = met.where(able).where(first & (F.size(shared) >= F.col("need")))
    return matched.select(
        "doc_id", "text_key", "start", "block", "notice", "label", (F.size(shared) / F.size("own")).alias("held")
    )


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    share: float = SHARE,
    width: int = WIDTH,
) -> DataFrame:
    """Which licenses every document names, one row per row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places where a phrase stands),
    ``first_word`` and ``last_word`` (the first and last of them, null without any),
    ``base_labels``, ``labels`` (with those of matching blocks; both sorted and joined by
    commas, empty without any) and ``score``: 1 with a phrase, else the largest part of a
    notice found, 0 below ``share``. Null and empty texts have no words. Rows without id
    and repeated rows are judged like all others; other columns are not read.
    """
    found = matching_blocks(docs, notices, share, width)
    found = found.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.collect_set("label").alias("_labels"), F.max("held").alias("_held")
    )
    words = F.col("words")
    base = docs.select("doc_id", F.xxhash64("text").alias("_text"), words_of(F.col("text")).alias("words")).select(
        "doc_id", "_text", F.size(words).cast("long").alias("n_words"), phrase_places(words, phrases).alias("_places")
    )
    joined = base.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_key")), "left")
    at, label = F.col("_places.at"), F.col("_places.label")
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return joined.select(
        "doc_id",
        "n_words",
        F.size("_places").cast("long").alias("n_base"),
        F.array_min(at).cast("long").alias("first_word"),
        F.array_max(at).cast("long").alias("last_word"),
        listed(label).alias("base_labels"),
        listed(F.concat(label, F.coalesce("_labels", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("_places") > 0, 1.0).otherwise(F.coalesce("_held", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licenses named in every document."""
    return scan_licenses(documents(spark, sf_dir))
