"""Build monitoring: how long files wait for extraction and what each stage produces per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.operators.files import register_pdf_objects, utc_month


def extraction_lag(files: DataFrame, extractions: DataFrame) -> DataFrame:
    """Per UTC month of upload: readable PDFs, how many have a successful extraction, and the
    median and maximum hours from upload to the first successful extraction.

    Extraction times are reduced to the first success per uri (map-side combined) before the
    join with the registered files, so the join is one row per uri on both sides.
    """
    ok = register_pdf_objects(files).filter(F.col("status") == "ok").select("uri", "modified")
    first = (
        extractions.filter(F.col("error").isNull())
        .groupBy("uri")
        .agg(F.min("extracted_at").alias("first_extracted"))
    )
    hours = (F.unix_micros("first_extracted") - F.unix_micros("modified")) / F.lit(3_600_000_000.0)
    joined = ok.join(first, "uri", "left").select(utc_month(F.col("modified")).alias("month"), hours.alias("lag_hours"))
    counted = joined.groupBy("month", "lag_hours").agg(F.count("*").alias("files"))
    return counted.groupBy("month").agg(
        F.sum("files").alias("pdfs"),
        F.sum(F.when(F.col("lag_hours").isNotNull(), F.col("files")).otherwise(0)).alias("extracted"),
        F.percentile("lag_hours", 0.5, F.col("files")).alias("median_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"),
    )


def daily_stage_throughput(extractions: DataFrame, graphs: DataFrame, responses: DataFrame,
                           component_vectors: DataFrame, context_vectors: DataFrame) -> DataFrame:
    """Per UTC day and stage: distinct rows produced, failures among them and distinct uris."""

    def stage(df: DataFrame, name: str, at: str, keys: list[str], failed) -> DataFrame:
        return (
            df.select(*keys, F.col(at).alias("at"), failed.alias("failed"))
            .dropDuplicates([*keys, "at"])
            .select(F.lit(name).alias("stage"), F.to_date(F.to_utc_timestamp("at", F.current_timezone())).alias("day"),
                    "uri", "failed")
        )

    rows = (
        stage(extractions, "extraction", "extracted_at", ["uri"], F.col("error").isNotNull())
        .unionByName(stage(graphs, "graph", "generated_at", ["uri"], F.col("error").isNotNull()))
        .unionByName(stage(responses, "graph_response", "responded_at", ["uri"],
                           F.col("status").isNotNull() | F.col("response").isNull()))
        .unionByName(stage(component_vectors, "component_embedding", "embedded_at", ["uri", "component_pos"],
                           F.col("function_vector").isNull()))
        .unionByName(stage(context_vectors, "context_embedding", "embedded_at", ["uri"], F.col("context_vector").isNull()))
    )
    return rows.groupBy("stage", "day").agg(
        F.count("*").alias("rows"), F.count_if("failed").alias("failures"), F.count_distinct("uri").alias("uris")
    )
