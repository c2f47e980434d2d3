"""Stages of the corpus preparation on rows whose ids are missing or repeated."""

from __future__ import annotations

from collections import Counter

import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from renewlens.llm import simhash
from renewlens.llm.private_data import KINDS
from renewlens.llm.reports import piece_model
from tests.conftest import data_dir


def test_one_row_of_each_group_stays(spark):
    # Documents made up for the test: a delivery loaded twice, copies without an id, and one id for two texts.
    texts = {name: " ".join(f"{name}{i * i % 97}" for i in range(80)) for name in ("apple", "pear", "plum", "fig")}
    rows = [(1, "apple"), (1, "apple"), (None, "pear"), (None, "pear"), (2, "plum"), (3, "plum"), (3, "fig"), (None, "fig")]
    docs = spark.createDataFrame([(i, texts[name], name) for i, name in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r["doc_id"], r["source"]) for r in kept.collect()) == Counter([(1, "apple"), (None, "pear"), (2, "plum"), (3, "fig")])


def test_near_duplicate_removal_never_broadcasts_the_fingerprints_to_compare(spark, monkeypatch):
    # Each becomes dozens of rows, so however small their table is, the join may not fit the driver.
    plans, components = [], simhash.connected_components

    def watched(links):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return components(links)

    monkeypatch.setattr(simhash, "connected_components", watched)
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    assert 0 < corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").count() <= docs.count()
    assert len(plans) == 1 and "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]


def test_texts_in_several_or_unlabelled_languages_stay(spark):
    # Languages made up for the test.
    words = {"aa": "aba bab abba", "bb": "oxo xoo oxox", "cc": "pipi ipip piip", "dd": "mumu umum muum"}
    rows = [(i, f"{text} " * 5, lang) for i, (lang, text) in enumerate([*words.items()] * 5)]
    rows += [(100, " ".join(words.values()), None), (101, "12 -- !", None), (102, None, None), (103, "где же кот", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {*range(20), 100}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, unlabelled, "").collect()} == {*range(20), 100, 103}


def test_the_whole_pipeline(spark):
    docs = {r["doc_id"]: r for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").collect()}
    found = corpus_pipeline.run(spark, data_dir("sf0.001")).collect()
    kept = {r["doc_id"] for r in found}
    assert len(found) >= len(kept) and kept <= set(docs)
    # Most of the sample's texts are clean and differ, so most stay, each once per round of its source.
    assert len({docs[i]["text"] for i in kept}) == len(kept) > 0.9 * len(docs)
    decode = sentencepiece.SentencePieceProcessor(model_file=piece_model()).decode
    for row in found:
        text = decode(row["ids"])
        assert text == docs[row["doc_id"]]["text"] or any(f"[{kind.upper()}]" in text for kind in KINDS)
        assert row["n_tokens"] == len(row["ids"]) > 0 and row["source"] == docs[row["doc_id"]]["source"]
