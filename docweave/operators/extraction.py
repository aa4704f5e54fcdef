"""Operators over text extractions: the current table, validation, consolidation and work lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.functions.text import is_blank
from docweave.operators.current import latest_rows

PART_SEPARATOR = "\n\n"


def merge_latest(stored: DataFrame | None, incoming: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Upsert: the union of the stored table and incoming rows, newest per key.

    Idempotent: merging the same rows again yields the same table, and an older row arriving
    late never replaces a newer one.
    """
    candidates = incoming if stored is None else stored.unionByName(incoming)
    return latest_rows(candidates, keys, order)


def as_current_extractions(raw: DataFrame) -> DataFrame:
    """Landed extraction rows in the current-table layout (`applican` renamed `applicant`)."""
    return raw.withColumnRenamed("applican", "applicant")


def with_problems(current: DataFrame) -> DataFrame:
    """Add `problems`: which apply of failed extraction, missing text and missing applicant."""
    problems = F.array(
        F.when(F.col("error").isNotNull(), F.lit("error")),
        F.when(is_blank("text"), F.lit("no_text")),
        F.when(is_blank("applicant"), F.lit("no_applicant")),
    )
    return current.withColumn("problems", F.filter(problems, lambda p: p.isNotNull()))


def consolidate_text(current: DataFrame) -> DataFrame:
    """Title, abstract, body text and diagram descriptions joined into one text per good extraction.

    Parts that are null or empty are left out; the rest appear whole, in that order, separated
    by a blank line.
    """
    parts = F.concat(
        F.array("title", "abstract", "text"),
        F.coalesce(F.col("diagram_descriptions"), F.array().cast("array<string>")),
    )
    kept = F.filter(parts, lambda p: p.isNotNull() & (F.length(p) > 0))
    return current.filter(F.col("error").isNull()).select("uri", F.array_join(kept, PART_SEPARATOR).alias("consolidated_text"))


def pending_graphs(current: DataFrame, graphs: DataFrame, valid_responses: DataFrame) -> DataFrame:
    """Good extractions with text but neither a good graph nor a valid graph response yet."""
    ready = current.filter(F.col("error").isNull() & ~is_blank("text")).select("uri", "extracted_at")
    done_graphs = graphs.filter(F.col("error").isNull()).select("uri")
    return ready.join(done_graphs, "uri", "left_anti").join(valid_responses.select("uri"), "uri", "left_anti")


def stage_error_summary(extractions: DataFrame, graphs: DataFrame, responses: DataFrame) -> DataFrame:
    """Failures of the model stages per stage and exact message: rows, uris, last seen."""

    def errors(df: DataFrame, stage: str, msg: str, at: str) -> DataFrame:
        return (
            df.select("uri", F.col(msg).alias("message"), F.col(at).alias("at"))
            .filter(F.col("message").isNotNull())
            .dropDuplicates(["uri", "at"])
            .withColumn("stage", F.lit(stage))
        )

    rows = (
        errors(extractions, "extraction", "error", "extracted_at")
        .unionByName(errors(graphs, "graph", "error", "generated_at"))
        .unionByName(errors(responses, "graph_response", "status", "responded_at"))
    )
    return rows.groupBy("stage", "message").agg(
        F.count("*").alias("rows"), F.count_distinct("uri").alias("uris"), F.max("at").alias("last_seen")
    )
