"""The training corpus from end to end: language, exact and near copies, source mix, tokens.

`STAGES` lists the steps in order. Each takes the documents that the one before it kept; `run` writes
every result to the cluster's shared folder and hands on the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm import bpe, exact_dedup, language_id, mixing, simhash_dedup
from docweave.llm.jobs import tokenizer_file
from docweave.llm.shared import columns_of, stored, table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the corpus's languages; those without any letter go. Where no document has a
    language to learn from, all those with a letter stay."""
    model = language_id.fit(docs, language_id.vocabulary_pieces(tokenizer_file("piece_bpe_32k.model")))
    if not model.langs:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language_id.predict(docs.select(F.struct(*columns_of(docs)).alias("doc")), model, "doc.text")
    return judged.where(F.col("lang_pred") != language_id.UNDETERMINED).select("doc.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash_dedup.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take sources at their target weights: some documents go, others are repeated."""
    return mixing.repeat_documents(docs, mixing.plan_mix(docs))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; the result has the token ids in place of the text."""
    encoded = bpe.encode(docs, tokenizer_file("byte_bpe_50k.json"))
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
