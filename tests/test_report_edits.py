"""Report editing jobs on short made-up texts, with results worked out by hand, and their invariants."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from fieldwork.plans import reports, searches


def corrected(spark, text):
    texts = spark.createDataFrame([(1, text)], "draft_id long, text string")
    words = spark.createDataFrame([("teh", "the"), ("recieve", "receive")], "word string, correction string")
    return reports.correct_text_of(texts, words).first().text


def test_correction(spark):
    assert corrected(spark, "teh cat , sat.we recieve it") == "The cat, sat. we receive it."
    assert corrected(spark, "see http://a.example.org/b.html or write a.b@c.org") == "See http://a.example.org/b.html or write a.b@c.org."
    assert corrected(spark, "done! next") == "Done! Next."


def test_claim_terms(spark):
    found = F.regexp_extract_all(F.lit("In Paris 79% came 3rd of 12.5"), F.lit(searches.TERM_PATTERN), 0)
    assert spark.range(1).select(found).first()[0] == ["In Paris", "79", "12.5"]


def test_shortened_reports_keep_their_budget(spark, sf_dir):
    before = {r.draft_id: r.text for r in reports.drafts(spark, sf_dir).collect()}
    for job in (reports.reduce_sentences, reports.truncate_lines):
        for r in job(spark, sf_dir).collect():
            old = len(re.findall(r"\S+", before[r.draft_id] or ""))
            if old <= 1000:
                assert r.text == before[r.draft_id]
            elif job is reports.reduce_sentences:
                assert r.words <= max(1000, reports.LENGTH_HI)
            assert r.words <= old
