"""Similarity digests: equal texts, edited texts, unrelated texts and odd ones."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from renewlens.llm.digests import LEVELS, WINDOW, compare_texts, digests, entropy_levels, level_ranks, likeness


def text_of(rng, words):
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(1, 9))) for _ in range(words))


def test_entropy_of_every_window():
    rng = np.random.default_rng(1)
    data = np.concatenate([rng.integers(0, k, 200) for k in (2, 256, 1, 20)]).astype(np.uint8)
    for start, level in enumerate(entropy_levels(data)):
        counts = Counter(data[start : start + WINDOW].tolist()).values()
        entropy = sum(c / WINDOW * math.log2(WINDOW / c) for c in counts) / math.log2(WINDOW)
        assert abs(level - entropy * (LEVELS - 1)) <= 1


def test_likeness_falls_with_edits(spark):
    rng = random.Random(2)
    texts = [text_of(rng, 400) for _ in range(20)] + [None, "", "short", "short", "x" * 100, "é" * 70]
    rows = [(i, t, (t or "")[: len(t or "") * 3 // 4] + text_of(rng, 80), texts[i - 1], 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string, ranks int")
    ranks = level_ranks(docs)
    found = {r["doc_id"]: r for r in compare_texts(docs, "text", ["edited", "other"], ranks).collect()}
    assert len(found) == len(rows)
    assert min(found[i]["edited_likeness"] for i in range(20)) > 0.4
    assert max(found[i]["other_likeness"] for i in range(1, 20)) < 0.2
    assert found[20]["text_fingerprint"] == found[21]["text_fingerprint"] == ""
    assert found[21]["other_likeness"] == 1 and found[22]["other_likeness"] == 0 and found[23]["other_likeness"] == 1
    assert all(0 <= r[c] <= 1 for r in found.values() for c in ("edited_likeness", "other_likeness"))


def test_digests_do_not_depend_on_neighbours():
    rng = random.Random(3)
    texts = [text_of(rng, n).encode() for n in (3, 12, 13, 300, 2000)] + [b"", b"a"]
    ranks = np.arange(LEVELS)
    for text, chain in zip(texts, digests(texts, ranks)):
        (alone,) = digests([text], ranks)
        assert np.array_equal(alone, chain) and likeness(alone, chain) == 1
