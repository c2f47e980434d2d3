"""Packing documents into sequences, against the tokenizer's library and by brute force."""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from renewlens.llm.packing import PackingPlan, assemble_sequences, cut_pieces, least_squares, length_patterns, pack_pieces
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ids_of(tokenizer: str, texts: list[str | None]) -> list[list[int]]:
    found = Tokenizer.from_file(tokenizer).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [[*e.ids, 1] for e in found]


def test_sequences_hold_every_document_whole(spark, tokenizer):
    # Texts made up for the test, odd characters, repeated rows and a special token's name included.
    rng = random.Random(4)
    texts = ["".join(rng.choice("abcéÉÀİKß \n\t.,'’-<|>1½ſΣς́🙂") for _ in range(rng.randrange(90))) for _ in range(400)]
    texts += [None, "", "word " * 700, "x<|endoftext|>. A", "<|ENDOFTEXT|>", "don't.'s they'LL", "same", "same"]
    ids = ids_of(tokenizer, texts)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, offset string").repartition(5)
    packed = pack_pieces(cut_pieces(docs, tokenizer, capacity=64), capacity=64)
    rows = packed.collect()
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset"]

    joined: dict[int, list[int]] = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert row["start"] == 64 * row["piece"] and row["length"] == len(row["ids"])
        assert row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4").tobytes())
        joined.setdefault(row["doc_id"], []).extend(row["ids"])
    assert [joined[i] for i in range(len(texts))] == ids

    ends: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 64 and sorted(ends) == list(range(len(ends)))
    assert len(ends) <= 1 + 1.01 * sum(map(len, ids)) / 64

    whole = {r["sequence_id"]: r for r in assemble_sequences(packed).collect()}
    assert {s: len(r["ids"]) for s, r in whole.items()} == ends
    some = min(rows, key=lambda r: r["sequence_id"])
    assert whole[0]["ids"][some["offset"] :][: some["length"]] == some["ids"]


def test_documents_of_the_sample_match_the_library(spark, tokenizer):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    lengths = {i: len(t) for i, t in zip(texts, ids_of(tokenizer, list(texts.values())))}
    rows = pack_pieces(cut_pieces(docs, tokenizer, ids=False)).collect()
    found: dict[int, int] = {}
    for row in rows:
        found[row["doc_id"]] = found.get(row["doc_id"], 0) + row["length"]
    assert found == lengths
    assert len({r["sequence_id"] for r in rows}) <= sum(lengths.values()) // 4096 + 2


def test_empty_table(spark, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_pieces(cut_pieces(docs, tokenizer)).collect() == []


def test_plans_need_about_as_few_sequences_as_possible():
    rng = np.random.default_rng(2)
    for capacity, most in ((4096, 4000), (4096, 300), (1000, 990), (50, 50), (97, 30), (7, 7)):
        lengths, counts = np.unique(rng.integers(1, most + 1, 3000), return_counts=True)
        plan = PackingPlan(dict(zip(lengths.tolist(), counts.tolist())), capacity)
        used: dict[int, int] = {}
        for times, held in plan.groups:
            assert sum(held) <= capacity
            for length in held:
                used[length] = used.get(length, 0) + times
        assert used == dict(zip(lengths.tolist(), counts.tolist()))
        fewest = max(-(-int(lengths @ counts) // capacity), int(counts[lengths > capacity / 2].sum()))
        assert plan.sequences <= 1 + 1.02 * fewest


def test_patterns_and_least_squares_by_brute_force():
    every = {tuple(sorted(p, reverse=True)) for n in range(1, 5) for p in itertools.product(range(1, 13), repeat=n) if sum(p) == 12}
    assert set(length_patterns(12)) == every and len(length_patterns(12)) == len(every)
    rng = np.random.default_rng(7)
    for _ in range(20):
        a, b = rng.normal(size=(6, 5)), rng.normal(size=6)
        solutions = []
        for n in range(6):
            for some in map(list, itertools.combinations(range(5), n)):
                x = np.zeros(5)
                x[some] = np.linalg.lstsq(a[:, some], b, rcond=None)[0] if some else []
                if (x >= 0).all():
                    solutions.append(np.linalg.norm(a @ x - b))
        assert np.linalg.norm(a @ least_squares(a, b) - b) == pytest.approx(min(solutions), abs=1e-9)
