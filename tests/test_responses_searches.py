"""Logged-response parsing and search-hit jobs compared with plain-Python versions of their rules."""

from __future__ import annotations

import json
import os
import re

import pytest

from fieldwork.plans import searches

STRIP = " \t\n\r\f\x0B"


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def logged(spark, folder):
    return {r.response_id: r for r in spark.read.parquet(os.path.join(folder, "agent_responses.parquet")).collect()}


def _plan(text):
    t = text.strip(STRIP)
    t = re.sub(r"^```(?:json)?", "", t)
    t = re.sub(r"```$", "", t).strip(STRIP)
    for cand in (t, (re.search(r"(?s)(\{.*\})", text.strip(STRIP)) or [None, None])[1]):
        if cand is None:
            continue
        try:
            v = json.loads(cand)
        except ValueError:
            continue
        if isinstance(v, dict):
            ok = isinstance(v.get("title"), str) and isinstance(v.get("sections"), list) and isinstance(v.get("target_words"), int)
            return ok, v
        return False, None
    return False, None


def _pieces(s, sep):
    return [p.strip(STRIP) for p in s.split(sep) if p.strip(STRIP)]


@pytest.fixture(scope="module")
def hits(spark, folder):
    return spark.read.parquet(os.path.join(folder, "search_results.parquet")).collect()


AUTH = [".edu", ".gov", ".org", "wikipedia.org", "britannica.com", "nature.com", "science.org", "sciencedirect.com",
        "nytimes.com", "bbc.com", "reuters.com"]


def test_source_quality(spark, folder, hits):
    got = {r.result_id: r for r in searches.source_quality(spark, folder).collect()}
    for h in hits:
        link, content = (h.link or "").lower(), h.content or ""
        score, reasons = 0.5, []
        if any(d in link for d in AUTH):
            score += 0.2
            reasons.append("authoritative")
        if len(content) > 2000:
            score += 0.15
            reasons.append("comprehensive")
        elif len(content) < 500:
            score -= 0.1
            reasons.append("limited")
        if any(w in content.lower() for w in ["retrieved", "reference", "citation", "source:", "according to"]):
            score += 0.1
            reasons.append("citations")
        if re.search(r"\d+%|\d+\s+(million|billion|thousand)", content):
            score += 0.05
            reasons.append("statistics")
        g = got[h.result_id]
        assert abs(g.score - max(0.0, min(1.0, score))) < 1e-9 and list(g.reasons) == reasons and g.content_length == len(content)
