"""The text operators against plain single-machine versions, over the smallest tables and odd rows."""

from __future__ import annotations

import hashlib
import os
import re

import pytest
import sentencepiece
import xxhash

from renewlens.llm import reports
from renewlens.llm.pieces import encode_texts
from renewlens.llm.private_data import LOOSE_EMAIL, find_private_data, find_spans, learn_tagger, mask_private_data
from renewlens.llm.quality import judge_quality, text_counts
from renewlens.llm.simhash import close_fingerprints, near_duplicates
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t", "one", "One two", "a b c d\na b c d\na b c d", "漢字 é\x85x", "x" * 5000, "*#* a|b <c>\n\n*#* a|b <c>", "İ K ß"]


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, twice each, with nulls and columns named like the operators' own."""
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else "s", 0, "k", 1) for i, t in enumerate(ODD_TEXTS * 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, spans string, anchor int")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def simhash(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, max_bits=2):
    """Smallest id reachable over fingerprints at most ``max_bits`` apart."""
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(prints)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            if (prints[a] ^ prints[b]).bit_count() <= max_bits:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: root(i) for i in ids}


def test_near_duplicates(spark, folder, documents, odd):
    prints = {i: simhash(r["text"]) for i, r in documents.items()}
    found = {r["doc_id"]: r for r in reports.near_duplicate_groups(spark, folder).collect()}
    assert {i: int(r["fingerprint"], 16) for i, r in found.items()} == prints
    assert {i: r["component_id"] for i, r in found.items()} == groups(prints)
    expected = groups({i: simhash(t) for i, t in enumerate(ODD_TEXTS * 2)})
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(odd).collect()} == expected


def test_fingerprints_to_compare_are_never_broadcast(spark):
    # Each becomes dozens of rows, so a small table of them says nothing about what the join holds.
    pairs = close_fingerprints(spark.range(100).withColumnRenamed("id", "simhash"))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def quality_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = text.split("\n")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    duplicate = sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), duplicate, len(repeated)


def test_quality(spark, folder, documents, odd):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in text_counts(odd).collect():
        assert tuple(row[n] for n in names) == quality_counts(ODD_TEXTS[row["doc_id"] % len(ODD_TEXTS)])
    short = {i: r for i, r in documents.items() if len(r["text"] or "") < 4000}
    rows = reports.document_quality(spark, folder).collect()
    assert len(rows) == len(documents)
    for row in rows:
        assert row["base_failed"] == (row["n_words"] < 50 or 100 * row["n_repeat_words"] > 50 * row["n_words"])
        assert not (row["base_failed"] and row["kept"])
        if row["doc_id"] in short:
            assert tuple(row[n] for n in names) == quality_counts(short[row["doc_id"]]["text"])
    clean = [r for r in rows if not r["base_failed"]]
    assert sum(r["kept"] for r in clean) > 0.8 * len(clean)
    assert not any(r["kept"] for r in judge_quality(odd).collect())


def test_tokens(spark, folder, documents, odd):
    library = sentencepiece.SentencePieceProcessor(model_file=reports.piece_model())
    for row in reports.token_digests(spark, folder).collect():
        ids = library.encode(documents[row["doc_id"]]["text"] or "")
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids), sha(",".join(map(str, ids))))
        assert row["decoded_sha256"] == sha(library.decode(ids))
    encoded = encode_texts(odd.withColumnRenamed("anchor", "ids"), reports.piece_model(), decode=True)
    assert encoded.columns == ["doc_id", "text", "lang", "source", "n_chars", "spans", "ids", "decoded"]
    for row in encoded.collect():
        assert row["ids"] == library.encode(row["text"] or "")
        assert row["decoded"] == library.decode(row["ids"])


# Addresses and numbers made up for the test.
PERSONAL = [
    ("mail jo.do@mail.example.com now", [("email", 5, 27, True)]),
    ("from 10.2.3.4, not 1.2.3.999", [("ip", 5, 13, True)]),
    ("pay 4111 1111 1111 1111.", [("card", 4, 23, True)]),
    ("call +1 (555) 555-0100", [("phone", 5, 22, True)]),
    ("version 4.0.", []),
]


def test_personal_data(spark, odd):
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(PERSONAL)], "doc_id long, text string")
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in find_private_data(docs, None).collect()}
    assert found == {i: spans for i, (_, spans) in enumerate(PERSONAL)}
    masked = [r["text"] for r in mask_private_data(docs, None).orderBy("doc_id").collect()]
    assert masked == ["mail [EMAIL] now", "from [IP], not 1.2.3.999", "pay [CARD].", "call [PHONE]", "version 4.0."]
    assert learn_tagger(odd) is None
    assert all(r["spans"] == [] for r in find_private_data(odd, None).collect())
    assert mask_private_data(odd, None).columns == odd.columns


def test_tagger_separates_what_runs_together(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    tagger = learn_tagger(docs)
    text = "and the thing +1 (555) 555-0100 4111111111111111 of the and"  # made up for the test
    one = spark.createDataFrame([(1, text)], "doc_id long, text string")
    (row,) = find_private_data(one, tagger).collect()
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in row["spans"]] == [
        ("card", "4111111111111111"), ("phone", "+1 (555) 555-0100")
    ]


def test_tagger_learns_from_the_only_text_with_personal_data(spark):
    # Texts made up for the test: many with plain numbers, one with a phone number.
    rows = [(i, f"page {i} of 9000") for i in range(6000)] + [(None, "call +1 (555) 555-0100 now")]
    assert learn_tagger(spark.createDataFrame(rows, "doc_id long, text string"), windows=32) is not None


def test_tagger_finds_what_is_written_loosely(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    tagger = learn_tagger(docs)
    # Numbers and addresses made up for the test.
    texts = {
        "call me on 612 345 678 tomorrow": ("phone", "612 345 678"),
        "or on 6 12 34 56 78 now": ("phone", "6 12 34 56 78"),
        "the number 0612345678 is mine": ("phone", "0612345678"),
        "you can write to jo at mail dot com for more": ("email", "jo at mail dot com"),
    }
    for text, (_, added) in zip(texts, find_spans(list(texts), tagger)):
        assert [(kind, text[start:end]) for kind, start, end in added] == [texts[text]]
    plain = ["In 1984 there were 12,000 people", "look at page 12 of 2024-05-06", "she was at home and the dot was red"]
    assert [added for _, added in find_spans(plain, tagger)] == [[], [], []]


def test_end_of_a_sentence_is_no_loose_email():
    assert LOOSE_EMAIL.search("they looked at home. A dog barked") is None
    for email in ("jo at mail dot com", "ann.lee(at)example.org", "ann[at]example[dot]org", "ann @ example.org"):
        assert LOOSE_EMAIL.fullmatch(email)
