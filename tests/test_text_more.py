"""More report text jobs compared with plain-Python versions of the same rules."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest

from fieldwork.plans import reports

WS = re.compile(r"[^ \t\n\r\f\x0B]+")
ALNUM = re.compile(r"[^\W_]+")


@pytest.fixture(scope="module")
def drafts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = spark.read.parquet(os.path.join(folder, "report_drafts.parquet")).collect()
    return folder, {r.draft_id: r for r in rows}


def by_id(df, key="draft_id"):
    return {r[key]: r for r in df.collect()}


def test_text_stats(spark, drafts):
    folder, src = drafts
    got = by_id(reports.text_stats(spark, folder))
    for i, d in src.items():
        t = d.text or ""
        words = WS.findall(t)
        toks = ALNUM.findall(t.lower())
        r = got[i]
        assert r.chars == len(t) and r.chars_no_spaces == len(t.replace(" ", "")) and r.words == len(words)
        assert r.sentences_marks == sum(t.count(c) for c in ".!?")
        assert r.sentences_segments == sum(1 for p in re.split(r"[.!?]+", t) if WS.search(p))
        if toks:
            counts = Counter(toks)
            best = max(counts.values())
            assert r.top_word == next(w for w in toks if counts[w] == best)
        else:
            assert r.top_word is None


def test_slugs(spark, drafts):
    folder, src = drafts
    got = by_id(reports.slugify_titles(spark, folder))
    for i, d in src.items():
        m = re.search(r"(?m)^# (.*)$", d.text or "")
        source = m.group(1) if m else d.topic
        slug = re.sub(r"[\W_]+", "_", source.lower())[:50]
        assert (got[i].source, got[i].slug) == (source, slug)


def test_truncate(spark, drafts):
    folder, src = drafts
    got = by_id(reports.truncate_words(spark, folder))
    for i, d in src.items():
        if d.text is None:
            assert got[i].hard is None
            continue
        words = WS.findall(d.text)
        hard = d.text if len(words) <= 1000 else " ".join(words[:1000]) + "..."
        sents = re.split(r"(?<=[.!?])[ \t\n\r\f\x0B]+", d.text.strip(" \t\n\r\f\x0B"))
        kept, total = [], 0
        for s in sents:
            n = len(WS.findall(s))
            if total + n > 1000:
                break
            kept.append(s)
            total += n
        assert got[i].hard == hard and got[i].sentences == " ".join(kept)


def test_structure(spark, drafts):
    folder, src = drafts
    got = by_id(reports.validate_structure(spark, folder))
    for i, d in src.items():
        t = d.text or ""
        intro = bool(re.search(r"#\s*introduction|\*\*introduction\*\*", t, re.I))
        concl = bool(re.search(r"#\s*conclusion|\*\*conclusion\*\*", t, re.I))
        headers = len(re.findall(r"^#\s+.+$", t, re.M)) + len(re.findall(r"^##\s+.+$", t, re.M)) + len(re.findall(r"\*\*.+\*\*", t))
        sections = len(re.split(r"\n(?=#|\*\*)", t))
        r = got[i]
        assert (r.has_intro, r.has_conclusion, r.headers, r.sections) == (intro, concl, headers, sections)


CLAIMS = [r"\d+%", r"\d{4}", r"\d+\s+(million|billion|thousand)", r"(approximately|about|over|under|nearly)\s+\d+",
          r"(increase|decrease|grow|decline)d?\s+(by|to)", r"according to|research shows|studies indicate"]


def test_claims(spark, drafts):
    folder, src = drafts
    got = {}
    for r in reports.extract_claims(spark, folder).collect():
        got.setdefault(r.draft_id, []).append((r.position, r.section, r.claim))
    for i, d in src.items():
        if d.text is None:
            assert i not in got
            continue
        parts = re.split(r"(?m)^(?=##\s)", d.text)
        want = []
        for p in parts:
            if re.match(r"##\s", p):
                first, _, rest = p.partition("\n")
                name = re.sub(r"^##[ \t]*", "", first).strip()
            else:
                name, rest = "Introduction", p
            for piece in re.split(r"[.!?]+", rest):
                c = piece.strip(" \t\n\r\f\x0B")
                if len(c) >= 20 and any(re.search(x, c, re.I) for x in CLAIMS):
                    want.append((len(want), name, c))
        assert sorted(got.get(i, [])) == want


def test_layout_and_punctuation(spark, drafts):
    folder, src = drafts
    norm = by_id(reports.normalize_text(spark, folder))
    punct = by_id(reports.remove_punctuation(spark, folder))
    for i, d in src.items():
        if d.text is None:
            continue
        t = re.sub(r"[ \t]+", " ", d.text)
        t = re.sub(r" +(\n|$)", r"\1", t)
        t = re.sub(r"\n{3,}", "\n\n", t).strip(" \t\n\r\f\x0B")
        assert norm[i].layout == t
        assert punct[i].text == "".join(c for c in d.text if c.isalnum() or c in " \t\n\r\f\x0B")


def test_word_frequencies(spark, drafts):
    folder, src = drafts
    got = {(r.topic, r.word): (r.n, r.rank) for r in reports.word_frequencies(spark, folder).collect()}
    topics = {}
    for i in sorted(src):
        d = src[i]
        for pos, w in enumerate(ALNUM.findall((d.text or "").lower())):
            t = topics.setdefault(d.topic, {})
            n, first = t.get(w, (0, (i, pos)))
            t[w] = (n + 1, min(first, (i, pos)))
    for topic, words in topics.items():
        order = sorted(words, key=lambda w: (-words[w][0], words[w][1]))
        for rank, w in enumerate(order, 1):
            assert got[(topic, w)] == (words[w][0], rank)


def test_structure_presets(spark, drafts):
    folder, src = drafts
    outline = by_id(reports.validate_structure(spark, folder, "outline"))
    opening = by_id(reports.validate_structure(spark, folder, "opening"))
    for i, d in src.items():
        t = d.text or ""
        h2 = len(re.findall(r"^##\s+(.+)$", t, re.M))
        ok = bool(re.search(r"^#\s+(.+)$", t, re.M)) and bool(re.search(r"^##\s+Introduction\s*$", t, re.M)) \
            and bool(re.search(r"^##\s+Conclusion\s*$", t, re.M)) and h2 == 6
        assert (outline[i].sections, outline[i].valid) == (h2, ok)
        heads = len(re.findall(r"^#{1,3}\s+(.+)$", t, re.M))
        has = any(w in t.lower()[:500] for w in ("introduction", "overview", "abstract"))
        assert (opening[i].headers, opening[i].valid) == (heads, heads >= 3 and has)


def test_length_bounds():
    assert reports.length_bounds(1000, 50) == (950, 1050)
    assert reports.length_bounds(1000, 0.05) == (950, 1050)
