"""License scans against a comparison of every block with every notice, on made-up texts."""

from __future__ import annotations

import re

import numpy as np

from fieldwork.llm import licenses

SEPARATORS = r"[\x00-\x2f\x3a-\x60\x7b-\x7f]+"


def split(text):
    return [w for w in re.split(SEPARATORS, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


def blocks_by_hand(words, share, width):
    for start in range(0, max(len(words) - width // 2 - 1, 0) + 1, width // 2):
        block = set(words[start : start + width])
        for notice, label in licenses.NOTICES.items():
            own = set(notice.split())
            if len(own & block) >= share * len(own) - 1e-9:
                yield start, notice, label, len(own & block) / len(own)


def made_up_texts():
    random = np.random.default_rng(5)
    common = sorted({w for notice in licenses.NOTICES for w in notice.split()}) + ["é", "x", "y"] * 5
    found = [" ".join(random.choice(common, random.integers(1, 150))) for _ in range(150)]
    for notice in licenses.NOTICES:
        words = notice.split()
        found += [notice.upper(), "x, " * 40 + notice + "." + " y" * 40, " ".join(words[1:]), " ".join(words[::-1]), "z\n".join(words)]
    return found + [None, "", " .\n", "under the MIT-License", "CC BY-NC", "cc by nc cc by nc", "É under the mit licenseé", "a " * 30000 + "cc by nc"]


def test_every_matching_block_is_found(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for share, width in ((0.9, 64), (0.6, 20)):
        found = licenses.matching_blocks(docs, share=share, width=width).drop("text_key", "block").collect()
        expected = [(d, *hit) for d, text in enumerate(texts) for hit in blocks_by_hand(split(text), share, width)]
        assert sorted(map(tuple, found)) == sorted(expected) and len(expected) > 60


def test_scan(spark):
    texts = made_up_texts()
    rows = [(d, text, 1) for d, text in enumerate(texts)] + [(3, texts[3], 1), (3, "mit", 1), (None, "Under the MIT License", 1), (None, None, 1)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, n_words int")).collect()
    expected = []
    for doc_id, text, _ in rows:
        words = split(text)
        at = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        hits = list(blocks_by_hand(words, licenses.SHARE, licenses.WIDTH))
        places, base = [i for i, _ in at], {label for _, label in at}
        score = 1.0 if at else max((held for *_, held in hits), default=0.0)
        every = base | {label for _, _, label, _ in hits}
        expected.append((doc_id, len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(every)), score))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
