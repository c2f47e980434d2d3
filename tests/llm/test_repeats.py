"""Repeated strings against a brute-force search over every start."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from renewlens.llm.repeats import COVER, COVER_PERIOD, remove_repeats

LENGTH = 400


def brute_force(texts):
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    result = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - LENGTH + 1):
            if times[d[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = [True] * LENGTH
        result.append(bytes(b for b, g in zip(d, gone) if not g))
    return result


def made_up_texts():
    rng = random.Random(7)
    word = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    shared, long = word(900), word(3000)
    texts = [word(rng.randrange(0, 2000)) for _ in range(30)]
    texts += [word(rng.randrange(300)) + shared[a : a + n] + word(rng.randrange(300)) for a, n in [(0, 400), (1, 420), (7, 399), (100, 500), (333, 410), (0, 900)]]
    texts += [long, long, long[:1500] + "X" + long[1501:], long[5:1000], "ab" * 600, "z" * 401, "z" * 400, "y" * 400]
    texts += [None, "", "short", "short", shared[:200] * 3]
    return texts


def test_cover_has_every_distance():
    assert {(a - b) % COVER_PERIOD for a in COVER for b in COVER} == set(range(COVER_PERIOD))


@pytest.mark.parametrize("part_bytes,bucket_keys", [(4000, 500), (8 << 20, 4 << 20)])
def test_equals_brute_force(spark, part_bytes, bucket_keys):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, part string, keys int")
    rows = {r["doc_id"]: r for r in remove_repeats(docs, LENGTH, part_bytes, bucket_keys).collect()}
    assert len(rows) == len(texts)
    for i, kept in enumerate(brute_force(texts)):
        assert bytes(rows[i]["kept"]) == kept, i
        assert rows[i]["n_bytes"] - sum(r["end"] - r["start"] for r in rows[i]["removed"]) == len(kept)
        assert all(a["end"] < b["start"] for a, b in zip(rows[i]["removed"], rows[i]["removed"][1:]))


def test_empty_table_and_repeated_null_ids(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    twice = spark.createDataFrame([(None, "q" * 500)] * 2, "doc_id long, text string")
    assert [r["kept"] for r in remove_repeats(twice).collect()] == [b"", b""]
    with pytest.raises(ValueError):
        remove_repeats(twice, 100)
