"""The operators applied to a folder of tables, with the settings used in production.

Every job takes the session and the folder, reads its whole table and returns one row per item with
digests of the real outputs, so that runs can be compared without moving texts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm import bpe, chat_format, exact_dedup, language_id, license_scan, mixing, quality_rules, secret_scan, simhash_dedup, source_divergence, url_filter, vector_codes
from docweave.llm.shared import stored, table

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_dedup.group_copies(table(spark, tables_dir, "documents"))


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return url_filter.judge(table(spark, tables_dir, "pages"), URL_RULES)


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again."""
    vocabulary = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    encoded = bpe.encode(table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary)
    decoded = bpe.decode(encoded, vocabulary)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: digests of the turns and of what the loss mask covers."""
    chats = chat_format.format_chats(turns).select(
        "conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_loss(F.col("segments")).alias("loss"), F.length("formatted").alias("n"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), F.col("n").cast("long").alias("formatted_chars"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return license_scan.scan(table(spark, tables_dir, "documents"))


def held_out(doc_id: str = "doc_id"):
    """A quarter of the documents, by a checksum of the id, is kept from fitting."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Predict the language of every document from a model fitted on those not held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out())
    pieces = language_id.vocabulary_pieces(tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    model = language_id.fit(docs.where("not held_out"), pieces)
    return language_id.predict(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mixing.take_mix(docs, mixing.plan_mix(docs)).select("doc_id", "size", "source_size", "target", "taken")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return simhash_dedup.group_near_copies(table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    judged = quality_rules.judge(table(spark, tables_dir, "documents").select("doc_id", "text", "lang"), lang_col="lang")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                         (F.col("kept") & ~failed).alias("kept"), "stop_word_ratio", "symbol_ratio")


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all vectors with their errors, also summed over the vectors of one label."""
    codes, books = vector_codes.compress(table(spark, tables_dir, "embeddings"), keep=["label"])
    codes = stored(codes, "codes")
    by_label = stored(codes.groupBy("label").agg(F.sum(F.col("error").cast("decimal(38,0)")).try_cast("long").alias("label_error")), "label-errors")
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label.withColumnRenamed("label", "same"), F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_divergence.audit(table(spark, tables_dir, "documents"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of those in known forms, and all spans as text."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan(docs, secret_scan.fit(secret_scan.labelled_samples(docs)))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("spans", lambda s: s["kind"] != secret_scan.RANDOM)

    def number_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number_of(kind) for kind, _, _ in secret_scan.FORMS]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
