"""Preparation of a training corpus: from raw documents to mixed, tokenised text.

Each stage takes (spark, docs, folder) and all documents that the stage before
kept; ``run`` writes every stage's result to the shared checkpoint folder and
gives it to the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewlens.llm.languages import identify_languages, learn_languages
from renewlens.llm.mixing import mixed_in_order
from renewlens.llm.pieces import encode_texts
from renewlens.llm.private_data import learn_tagger, mask_private_data
from renewlens.llm.reports import piece_model
from renewlens.llm.simhash import near_duplicates
from renewlens.llm.storage import checkpointed
from renewlens.sources.store import checkpoint_dir


#: Number of each row, written with the first stage's result, as ids may be missing or repeated.
ROW = "_row"


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and unlabelled ones of which no word fits a known language; label the others.

    If no document has a label, no language is known and all with a letter stay, labelled ``und``.
    Adds the column ``_row``, by which the next stage tells rows apart.
    """
    model = learn_languages(docs)
    kept = identify_languages(docs.where(F.col("text").rlike(r"\p{L}")), model, fit=True)
    if model.languages:
        kept = kept.where("lang IS NOT NULL OR fit > 0")
    labelled = kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)
    return labelled.withColumn(ROW, F.monotonically_increasing_id())


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep exactly one row of each group of near duplicates: the one with the smallest id, if any has one."""
    if ROW not in docs.columns:
        docs = checkpointed(docs.withColumn(ROW, F.monotonically_increasing_id()))
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(ROW).alias("row"))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle_words=3, max_bits=2)
    kept = groups.where("doc_id.row = component_id.row").select(F.col("doc_id.row").alias(ROW))
    return docs.join(kept, ROW, "semi").drop(ROW)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in all texts by its kind."""
    masked = mask_private_data(docs, learn_tagger(docs))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in the order of the mix, short sources repeated as their weight asks."""
    return mixed_in_order(docs).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, piece_model()).select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_by_weight),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
