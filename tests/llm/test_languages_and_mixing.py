"""Language tagging on held-out labels, the fairness of source mixes, page rules and preference examples."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from renewlens.llm import reports
from renewlens.llm.languages import LanguageModel, identify_languages, posteriors
from renewlens.llm.mixing import fair_schedule, mix_sources, whole_shares
from renewlens.llm.preferences import format_preferences
from renewlens.llm.url_filter import filter_urls
from tests.conftest import data_dir


def test_posteriors_equal_plain_forward_backward():
    rng = np.random.default_rng(0)
    scores, switch, first = rng.normal(size=(300, 3)), rng.normal(size=(3, 3)), np.zeros(300, bool)
    first[[0, 1, 40, 41, 200]] = True
    ahead, behind, pair = np.zeros((300, 3)), np.ones((300, 3)), np.exp(switch)
    for i in range(300):
        ahead[i] = (1 if first[i] else ahead[i - 1] @ pair) * np.exp(scores[i])
        ahead[i] /= ahead[i].sum()
    for i in range(298, -1, -1):
        behind[i] = 1 if first[i + 1] else pair @ (behind[i + 1] * np.exp(scores[i + 1]))
        behind[i] /= behind[i].sum()
    expected = ahead * behind
    found, links = posteriors(scores, switch, first)
    assert np.allclose(found, expected / expected.sum(1, keepdims=True))
    assert links.sum() == pytest.approx(295)


def test_languages_on_held_out_documents(spark):
    folder = data_dir("sf0.01")
    labels = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = [r for r in reports.document_languages(spark, folder).collect() if r["held_out"] and labels[r["doc_id"]]]
    assert len(rows) > 100
    assert sum(r["lang_pred"] == labels[r["doc_id"]] for r in rows) > 0.97 * len(rows)


def test_languages_of_odd_and_mixed_texts(spark):
    words = {"xx": "aba bab abba", "yy": "öxö xoö öxox"}
    model = LanguageModel.learn([(lang, " ".join([text] * 5)) for lang, text in words.items()] * 5)
    texts = [None, "", "12 -- !", f"{words['xx']} {words['xx']} {words['yy']}", "ABA"]
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    rows = identify_languages(docs, model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == ["und", "und", "und", "xx", "xx"]
    assert [r["score"] for r in rows[:3]] == [0, 0, 0] and all(0 <= r["score"] <= 1 for r in rows)
    assert [tuple(r) for r in rows[3]["runs"]] == [("xx", 6), ("yy", 3)]
    nothing = identify_languages(docs, LanguageModel.learn([])).collect()
    assert {r["lang_pred"] for r in nothing} == {"und"}


def test_schedule_stays_within_a_block():
    shares = {"a": 50, "b": 7, None: 1, "c": 30}
    done, slots = Counter(), sum(shares.values())
    for slot, (source, nth) in enumerate(fair_schedule(shares), 1):
        assert nth == done[source]
        done[source] += 1
        assert all(abs(done[s] - slot * n / slots) < 1 for s, n in shares.items())
    assert done == shares


def test_long_mix_stays_within_a_block_of_the_weights(spark):
    # Sizes of 6000, 37 and 1 blocks; no weight is a whole number of thousandths.
    rows = [(i, "x" * 10, "big") for i in range(6000)] + [(i, "x" * 10, "small") for i in range(37)] + [(0, "x" * 10, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = {"big": 0.98765, "small": 0.01189, None: 0.00046}
    mixed = mix_sources(docs, weights, block_chars=10).select("slot", "source").orderBy("slot").collect()
    assert [r["slot"] for r in mixed] == list(range(len(mixed)))
    done = Counter()
    for slot, row in enumerate(mixed, 1):
        done[row["source"]] += 1
        assert all(abs(done[s] - slot * w) < 1 for s, w in weights.items())


def test_tiny_source_does_not_prolong_the_mix(spark):
    rows = [(i, "x" * 100, "big") for i in range(500)] + [(0, "x", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert mix_sources(docs, {"big": 1.0, "tiny": 1e-6}, block_chars=100).count() <= 502


def test_mix_follows_weights_and_loses_nothing(spark):
    rows = [(i, "x" * 10, "big" if i % 3 else None) for i in range(600)] + [(None, None, "odd"), (None, None, "odd"), (7, "", "odd")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, slot int")
    weights = {"big": 2.0, None: 1.0, "odd": 0.1}
    mixed = mix_sources(docs, weights, block_chars=50, bucket_chars=900).orderBy("slot", "place").collect()
    first = [r for r in mixed if r["epoch"] == 0]
    assert Counter((r["doc_id"], r["text"], r["source"]) for r in first) == Counter(rows)
    slots = defaultdict(set)
    for r in mixed:
        slots[r["source"]].add(r["slot"])
    assert not slots["big"] & slots[None]
    assert len(slots["big"]) == pytest.approx(2 * len(slots[None]), abs=3)
    assert mix_sources(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        mix_sources(docs, {"big": 1.0})


def test_source_mix_returns_whole_documents_in_order(spark):
    folder = data_dir("sf0.001")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = reports.source_mix(spark, folder).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == texts
    assert [(r["slot"], r["place"]) for r in rows] == sorted((r["slot"], r["place"]) for r in rows)


def test_mix_equals_a_plain_walk_through_the_schedule(spark):
    # Texts made up for the test, of very different lengths, with rows that share an id or have none.
    rng = random.Random(3)
    rows = [(rng.choice([None, 5, i]), "y" * rng.choice([0, 1, 7, 40, 400]), rng.choice(["a", "a", "a", "b", None])) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)
    docs = spark.createDataFrame(docs.toArrow())
    for weights in ({"a": 1, "b": 1, None: 1}, {"a": 0.2, "b": 0.7, None: 0.1}, None):
        mixed = mix_sources(docs, weights, block_chars=100, bucket_chars=500, in_order=True, partition_chars=3000)
        found = mixed.withColumn("part", F.spark_partition_id()).collect()
        assert [(r["slot"], r["place"]) for r in found] == sorted((r["slot"], r["place"]) for r in found)
        assert len({r["part"] for r in found}) > 3
        order = {s: sorted({(r["place"], len(r["text"]) or 1) for r in found if r["source"] == s}) for s in ("a", "b", None)}
        blocks, ends = {}, {}
        for s, texts in order.items():
            start = 0
            for place, size in texts:
                blocks[s, place] = start // 100
                start += size
            ends[s] = -(-start // 100)
        held = {s: sum(size for _, size in texts) for s, texts in order.items()}
        shares = whole_shares(weights or {s: n**0.7 for s, n in held.items()}, ends)
        expected = []
        for slot, (s, nth) in enumerate(fair_schedule(shares, ends)):
            expected += [(slot, place, nth // ends[s], s) for place, _ in order[s] if blocks[s, place] == nth % ends[s]]
        assert [(r["slot"], r["place"], r["epoch"], r["source"]) for r in found] == expected
        assert Counter((r["doc_id"], r["text"], r["source"]) for r in found if r["epoch"] == 0) == Counter(rows)


def test_page_rules(spark):
    rules = spark.createDataFrame(reports.ADDRESS_RULES, "host string, path string, verdict string")
    pages = [
        ("http://a.EXAMPLE.com/en/1?x=1", "a.example.com", "/en/1", "example.com/en/", "block"),
        ("http://b.www.example.com/en/1", "b.www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("x://example.net/es/#y", "example.net", "/es/", "net/es/", "block"),
        ("x://example.net/en", "example.net", "/en", None, "allow"),
        ("no address", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("http://one.org/a/?utm_source=f", "one.org", "/a/", None, "allow"),
    ]
    table = spark.createDataFrame([(i, p[0], None, "?") for i, p in enumerate(pages)], "page_id long, url string, html string, rule string")
    found = filter_urls(table, rules).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in found] == [p[1:] for p in pages]


def test_aliases_take_over_decisions(spark):
    rules = spark.createDataFrame([("bad.org", "/", "block"), ("good.org", "/", "allow")], "host string, path string, verdict string")
    link = '<link href="http://{}" rel=canonical>'
    rows = [
        (1, "http://x.org/1", link.format("bad.org/1")),
        (2, "http://y.org/2#top", '<meta http-equiv="refresh" content="0; url=http://x.org/1">'),
        (3, "http://z.org/3", link.format("bad.org/3")),
        (4, "http://z.org/3?ref=q", link.format("good.org/3")),
        (5, "http://w.org/", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: (r["verdict"], r["by_alias"]) for r in filter_urls(pages, rules).collect()}
    assert found[5] == ("allow", False)
    # Pages 1 and 2 lead to an address that only rules know, not a page; 3 and 4 to an allowed one as well.
    assert found[1] == found[2] == ("block", True)
    assert found[3] == found[4] == ("allow", True)


def test_preference_examples(spark):
    # Conversations made up for the test.
    shared = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "sum?")]
    chosen = shared + [(1, 3, "assistant", "two"), (2, 0, "user", None), (None, 0, "user", "x"), (3, 0, "user", "only here")]
    rejected = shared + [(1, 3, "assistant", "three"), (1, 4, "user", "no"), (2, 0, "user", None)]
    schema = "pair_id long, turn long, role string, text string"
    rows = {r["pair_id"]: r for r in format_preferences(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["prompt_turns"] == 3 and rows[1]["prompt"].count("<|end|>") == 3
    assert [s["text"] for s in rows[1]["chosen"] if s["learn"]] == ["two\n<|end|>\n"]
    assert [s["text"] for s in rows[1]["rejected"] if s["learn"]] == ["three\n<|end|>\n"]
    assert "".join(s["text"] for s in rows[1]["rejected"]).endswith("<|user|>\nno\n<|end|>\n")
    assert rows[2]["prompt_turns"] == 1 and rows[2]["chosen"] == rows[2]["rejected"] == []
