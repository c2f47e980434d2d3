"""Jobs that apply the text operators to the tables of a folder, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewlens.llm.centroids import cluster_vectors
from renewlens.llm.languages import identify_languages, learn_languages
from renewlens.llm.mixing import mixed_in_order
from renewlens.llm.packing import cut_pieces, pack_pieces
from renewlens.llm.pieces import encode_texts
from renewlens.llm.private_data import KINDS, find_private_data, learn_tagger
from renewlens.llm.quality import judge_quality
from renewlens.llm.repeats import remove_repeats
from renewlens.llm.simhash import near_duplicates
from renewlens.llm.url_filter import filter_urls
from renewlens.llm.whitening import learn_whitening, whiten

#: Standing address rules: host, beginning of the path, verdict.
ADDRESS_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def piece_model() -> str:
    """Path of the SentencePiece model, in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones; the rest tests the model."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _documents(spark, folder).select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = learn_languages(docs.where("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "runs"
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once every string of 400 bytes that occurs again is cut."""
    return remove_repeats(_documents(spark, folder), length=400).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the standing rules, and by its aliases where no rule fits."""
    rules = spark.createDataFrame(ADDRESS_RULES, "host string, path string, verdict string")
    return filter_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document; groups link three-word SimHashes at most two bits apart."""
    return near_duplicates(_documents(spark, folder), shingle_words=3, max_bits=2).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document, with limits that follow its language and source."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge_quality(_documents(spark, folder)).select("doc_id", *counts, "base_failed", "kept")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text they decode to."""
    encoded = encode_texts(_documents(spark, folder).select("doc_id", "text"), piece_model(), decode=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in the order of a mix in which large sources weigh less than their size."""
    return mixed_in_order(_documents(spark, folder))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts by kind and a digest of what fixed patterns find in every document, and all spans with the tagger's."""
    docs = _documents(spark, folder).select("doc_id", "text")
    fixed = F.filter("spans", lambda s: s["fixed"])

    def count(kind: str) -> Column:
        return F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def as_text(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return find_private_data(docs, learn_tagger(docs)).select(
        "doc_id", *map(count, KINDS), F.sha2(as_text(fixed).cast("binary"), 256).alias("base_sha256"), as_text("spans").alias("spans")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(cut_pieces(_documents(spark, folder), tokenizer, ids=False))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector of 64 components after ten rounds with eight centroids."""
    found = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's whitened components, up to 32, a row for each."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    fitted = learn_whitening(vectors)
    if fitted is None:
        columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], columns)
    explained = F.array(*[F.lit(float(v)) for v in fitted.variances / fitted.trace]) if fitted.trace else F.lit(None).cast("array<double>")
    return whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )
