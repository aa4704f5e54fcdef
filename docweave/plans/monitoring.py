"""Monitoring jobs for the build stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docweave.operators import monitoring as MO
from docweave.plans.ingest import _REGISTER
from docweave.plans.tables import Dataset


def extraction_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of upload: readable PDFs, extracted ones and hours waited for extraction."""
    ds = Dataset(spark, tables_dir)
    return MO.extraction_lag(ds.table("patent_files"), ds.table("text_extractions"))


EXTRACTION_LAG_SQL = f"""
WITH {_REGISTER},
f AS (SELECT uri, min(extracted_at) AS first_extracted FROM text_extractions WHERE error IS NULL GROUP BY uri),
j AS (SELECT strftime(r.modified AT TIME ZONE 'UTC', '%Y-%m') AS month,
             (epoch_us(f.first_extracted) - epoch_us(r.modified)) / 3600000000.0 AS lag_hours
      FROM reg r LEFT JOIN f ON r.uri = f.uri WHERE r.status = 'ok')
SELECT month, count(*)::BIGINT AS pdfs, count(lag_hours)::BIGINT AS extracted,
       quantile_cont(lag_hours, 0.5) AS median_lag_hours, max(lag_hours) AS max_lag_hours
FROM j GROUP BY month
"""


def daily_stage_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and model stage: rows produced, failures and distinct documents."""
    ds = Dataset(spark, tables_dir)
    return MO.daily_stage_throughput(ds.table("text_extractions"), ds.table("knowledge_graphs"), ds.table("graph_responses"),
                                     ds.table("component_embeddings"), ds.table("context_embeddings"))


DAILY_STAGE_THROUGHPUT_SQL = """
WITH r AS (
  SELECT DISTINCT 'extraction' AS stage, uri, NULL::INTEGER AS pos, extracted_at AS seen_at, error IS NOT NULL AS failed FROM text_extractions
  UNION ALL SELECT DISTINCT 'graph', uri, NULL, generated_at, error IS NOT NULL FROM knowledge_graphs
  UNION ALL SELECT DISTINCT 'graph_response', uri, NULL, responded_at, status IS NOT NULL OR response IS NULL FROM graph_responses
  UNION ALL SELECT DISTINCT 'component_embedding', uri, component_pos, embedded_at, function_vector IS NULL FROM component_embeddings
  UNION ALL SELECT DISTINCT 'context_embedding', uri, NULL, embedded_at, context_vector IS NULL FROM context_embeddings
)
SELECT stage, CAST(seen_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE failed)::BIGINT AS failures, count(DISTINCT uri)::BIGINT AS uris
FROM r GROUP BY 1, 2
"""
