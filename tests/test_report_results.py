"""Report, source and response jobs on short made-up tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from fieldwork.plans import reports, searches
from fieldwork.sources.tables import from_records

AT = dt.datetime(2025, 1, 1)
PLAN = """# Rain in Spain
Opening words [Source: http://a.example].
## 1. Introduction
Rain fell on **Madrid** in [March](http://m.example), by 12%!
```
code here
```
##Notes
### Deeper
![map](m.png) rain rain
## CONCLUSION
Rain ends."""
DRAFTS = [
    (1, "rain", 1, AT, PLAN),
    (2, "rain", 2, AT, "sun Sun rain"),
    (3, "sun", 1, AT, None),
    (4, "facts", 1, AT, "An agent uses 3 tools via plain text so that it works on every machine. " * 2
        + "This much longer sentence talks about nothing at all of any interest. Agents provide a framework through which 40 tools are used daily."),
]
HITS = [
    (1, 1, "e", "t", "http://a.example", "Madrid: RAIN fell, March!", AT),
    (2, 1, "e", "t", "http://b.example", "", AT),
    (3, 2, "e", "t", "http://c.example", "nothing", AT),
]
ANSWERS = [
    (1, 1, "outline", AT, 'Sure: ["One", "Two"] and more'),
    (2, 1, "outline", AT, "See [5]\n1. First part here\n- 'Second part here'\n* Third part here\nshort"),
    (3, 1, "outline", AT, "too\nlittle"),
    (4, 1, "outline", AT, "[]"),
    (5, None, "facts", AT, "# Facts\n- one\n• two\n* three\n\n four "),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("reports")
    for name, rows in (("report_drafts", DRAFTS), ("search_results", HITS), ("agent_responses", ANSWERS)):
        from_records(spark, rows, name).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_word_counts_without_markup(spark, folder):
    # of 33 pieces between white space, six are nothing but marks, thirteen go with headings and the source, five with code and image
    assert rows(reports.markdown_word_count(spark, folder), "draft_id", "strip_marks", "strip_heads", "strip_code")[:3] == [
        (1, 27, 20, 28), (2, 3, 3, 3), (3, 0, 0, 0),
    ]


def test_frequent_words_and_vocabulary(spark, folder):
    top = rows(reports.top_words(spark, folder, 2), "topic", "rank", "word", "n", "weight")
    assert [r for r in top if r[0] == "rain"] == [("rain", 1, "rain", 6, 48.0), ("rain", 2, "in", 2, 12.0)]
    sizes = rows(reports.vocabulary_size(spark, folder), "topic", "draft_id", "n_distinct")
    assert ("rain", 2, 2) in sizes and ("sun", 3, 0) in sizes and ("sun", None, 0) in sizes
    found = {r[1:]: r[0] for r in rows(reports.length_and_char_frequencies(spark, folder), "n", "topic", "kind", "item")}
    assert found["rain", "char", "!"] == 2 and found["rain", "char", "*"] == 4 and ("rain", "char", " ") not in found
    assert found["rain", "length", "26"] == 1  # the link and its comma


def test_sections(spark, folder):
    assert rows(reports.split_sections(spark, folder), "draft_id", "title", "position", "heading", "type", "words") == [
        (1, "Rain in Spain", 1, "1. Introduction", "introduction", 18), (1, "Rain in Spain", 2, "CONCLUSION", "conclusion", 2),
    ]


def test_ranked_claims(spark, folder):
    assert [r[:3] for r in rows(reports.rank_claims(spark, folder), "draft_id", "rank", "score")] == [
        (1, 1, 2), (4, 1, 4), (4, 2, 4), (4, 3, 4),
    ]


def test_quality_gate(spark, folder):
    found = {r[0]: r[1:] for r in rows(reports.report_quality_gate(spark, folder), "draft_id", "length_ok", "missing", "citations", "valid", "advice")}
    assert found[1] == (False, [], 1, False, "expand")
    assert found[3] == (False, ["Introduction", "Conclusion"], 0, False, "expand")


def test_terms_found_in_context(spark, folder):
    # introduction: rain, fell, **madrid**, [march](http://m.example, ```, code, here, ##notes, deeper, ...
    found = {r[1]: r[2:] for r in rows(searches.context_alignment(spark, folder), "draft_id", "position", "n_terms", "n_common", "score", "grade")}
    assert found[2] == (2, 1, 50.0, "moderate")
    assert found[1][1] == 2 and found[1][2] == 200 / found[1][0] and found[1][3] == "low"


def test_verified_claims(spark, sf_dir):
    hits = {}
    quality = {r.result_id: r.score for r in searches.source_quality(spark, sf_dir).collect()}
    for r in spark.read.parquet(f"{sf_dir}/search_results.parquet").where("content != ''").collect():
        hits.setdefault(r.draft_id, []).append((r.result_id, r.content.lower()))
    expected = {}
    for r in reports.claims(reports.drafts(spark, sf_dir)).collect():
        terms = re.findall(r"\b[A-Z][a-z]+(?:\s+[A-Z][a-z]+)*\b|\b\d+(?:\.\d+)?%?\b", r.claim) or r.claim.lower().split()[:5]
        found = [(sum(t.lower() in text for t in terms) / len(terms), i) for i, text in hits.get(r.draft_id, [])]
        found = sorted((-ratio * quality[i], i, ratio) for ratio, i in found if ratio)
        best = found[0][2] if found else 0
        sure = best >= 0.5
        expected[r.draft_id, r.position] = (sure, -found[0][0] if sure else best / 2, [i for _, i, _ in found[:3]] if sure else [], len(found))
    got = {(r.draft_id, r.position): tuple(r)[2:] for r in searches.verify_claims(spark, sf_dir).collect()}
    assert got.keys() == expected.keys() and len({v[0] for v in got.values()}) == 2
    for key, (sure, confidence, sources, count) in expected.items():
        assert (got[key][0], *got[key][2:]) == (sure, sources, count) and got[key][1] == pytest.approx(confidence), key


def test_trimmed_sections_keep_their_budget(spark, sf_dir):
    total = {r.draft_id: r.ws for r in reports.word_counts(spark, sf_dir).collect()}
    cut = 0
    for r in reports.trim_by_section(spark, sf_dir).collect():
        if total[r.draft_id] <= reports.TRIM_TARGET:
            assert r.budget == r.words == r.text_words
        else:
            excess = total[r.draft_id] - reports.TRIM_TARGET
            if r.type != "body":
                assert r.budget == max(80, r.words - int(excess * 0.15))
            assert r.text_words <= max(r.budget, 0) or r.words <= r.budget
            cut += r.text_words < r.words
    assert cut > 20
