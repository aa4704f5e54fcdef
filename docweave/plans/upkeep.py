"""Jobs that keep the stored tables in order: missing query verdicts, withdrawn documents, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions.providers import KeywordTextModel
from docweave.functions.text import file_name, name_key
from docweave.operators import models as M
from docweave.operators.current import latest_rows
from docweave.operators.files import is_pdf_name, pdf_status
from docweave.operators.search import prepare_queries
from docweave.operators.topics import predict_labels
from docweave.plans.sql_common import CURRENT_EXTRACTIONS, CURRENT_GRAPHS
from docweave.plans.tables import Dataset
from docweave.schemas import QUERY_VERDICTS
from docweave.sources.store import StageTable, dataset_workspace

DERIVED_TABLES = ["text_extractions", "knowledge_graphs", "graph_responses", "component_embeddings", "context_embeddings", "search_index"]


def _usable(verdicts: DataFrame) -> DataFrame:
    """The latest answer per query, where it is one: `query_id` and `says_yes`."""
    latest = latest_rows(verdicts, ["query_id"], ["answered_at"])
    return latest.filter(F.col("response").isNotNull() & F.col("error").isNull()).select(
        "query_id", F.lower("response").contains("yes").alias("says_yes"))


def fill_query_verdicts(spark: SparkSession, tables_dir: str, workspace: str | None = None, model=None) -> DataFrame:
    """Ask the text model about every query without a usable stored verdict.

    Its answers are kept, so a rerun asks only about queries that still have none, and are stored together
    with the landed ones as the complete verdict table.
    """
    ds = Dataset(spark, tables_dir)
    ws = workspace or dataset_workspace(spark, tables_dir)
    answers = StageTable(spark, f"{ws}/model_verdicts")
    landed = ds.table("query_verdicts")
    queries = prepare_queries(ds.table("search_queries").select("query_id", "query"))
    earlier = answers.read(QUERY_VERDICTS)
    if earlier is None:
        earlier = spark.createDataFrame([], QUERY_VERDICTS)
    stored = _usable(landed)
    unanswered = queries.join(stored, "query_id", "left_anti").join(_usable(earlier), "query_id", "left_anti")
    asked = M.classify_technical(unanswered, "query", model or KeywordTextModel())
    asked = asked.select("query_id", "response", "error", F.current_timestamp().alias("answered_at"))
    answered = answers.write(earlier.unionByName(asked))
    StageTable(spark, f"{ws}/query_verdicts").write(landed.unionByName(answered))
    latest = latest_rows(answered, ["query_id"], ["answered_at"]).select(
        "query_id", F.lower("response").contains("yes").alias("answer"), F.col("error").alias("failure"))
    known = F.col("says_yes").isNotNull()
    return queries.join(stored, "query_id", "left").join(latest, "query_id", "left").select(
        "query_id", F.col("says_yes").alias("stored_verdict"),
        F.coalesce("says_yes", F.col("answer") & F.col("failure").isNull(), F.lit(False)).alias("is_technical"),
        F.when(~known, F.col("failure")).alias("error"))


def purge_withdrawn_documents(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Store every derived table without the documents whose file is no longer listed; report what went."""
    ds = Dataset(spark, tables_dir)
    ws = workspace or dataset_workspace(spark, tables_dir)
    listed = ds.table("patent_files").select("uri").distinct()
    for name in DERIVED_TABLES:
        StageTable(spark, f"{ws}/purged/{name}").write(ds.table(name).join(listed, "uri", "left_semi"))
    # The report reads nothing but uris.
    names = spark.createDataFrame([(name,) for name in DERIVED_TABLES], "table_name string")
    uris = None
    for name in DERIVED_TABLES:
        part = ds.table(name).select(F.lit(name).alias("table_name"), "uri")
        uris = part if uris is None else uris.unionByName(part)
    documents = uris.groupBy("table_name", "uri").agg(F.count("*").alias("rows"))
    judged = documents.join(listed.withColumn("listed", F.lit(True)), "uri", "left").withColumn("gone", F.col("listed").isNull())
    counts = judged.groupBy("table_name").agg(
        F.sum("rows").alias("rows_before"), F.sum(F.when(F.col("gone"), F.col("rows")).otherwise(0)).alias("rows_removed"),
        F.count_if("gone").alias("documents_removed"))
    return names.join(counts, "table_name", "left").fillna(0)


PURGE_WITHDRAWN_DOCUMENTS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*)::BIGINT AS rows_before, count(*) FILTER (WHERE gone)::BIGINT AS rows_removed,
       count(DISTINCT uri) FILTER (WHERE gone)::BIGINT AS documents_removed
FROM (SELECT uri, uri NOT IN (SELECT uri FROM patent_files) AS gone FROM {t})""" for t in DERIVED_TABLES
)


def export_patent_records(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """One complete record per listed PDF, with the first build stage that it still lacks, written as JSON
    lines and as a stored table."""
    ds = Dataset(spark, tables_dir)
    ws = workspace or dataset_workspace(spark, tables_dir)
    # The status is taken in the scan, so that no file content is shuffled.
    files = ds.table("patent_files").filter(is_pdf_name(F.col("uri"))).select(
        "uri", file_name("uri").alias("file_name"), (pdf_status(require_gs=False) == "ok").alias("readable"))
    extractions = ds.current_extractions("applican", "title", "abstract", "error").select(
        "uri", "applicant", "title", "abstract", F.col("error").isNull().alias("extracted"))
    graphs = ds.current_graphs("invention_domain", "components", "error").select(
        "uri", "invention_domain", "components", F.col("error").isNull().alias("drawn"))
    indexed = ds.table("search_index").select("uri").distinct().withColumn("indexed", F.lit(True))
    joined = files.join(extractions, "uri", "left").join(graphs, "uri", "left").join(indexed, "uri", "left")
    gap = (
        F.when(~F.col("readable"), "file")
        .when(~F.coalesce("extracted", F.lit(False)), "extraction")
        .when(~F.coalesce("drawn", F.lit(False)) | F.col("components").isNull(), "graph")
        .when((F.size("components") > 0) & F.col("indexed").isNull(), "index")
    )
    records = StageTable(spark, f"{ws}/patent_records").write(joined.select(
        "uri", "file_name", "applicant", "title", "abstract", "invention_domain", "components", gap.alias("gap")))
    StageTable(spark, f"{ws}/patent_records_export", "json").write(records)
    return records


EXPORT_PATENT_RECORDS_SQL = f"""
WITH {CURRENT_EXTRACTIONS}, {CURRENT_GRAPHS}
SELECT f.uri, regexp_extract(f.uri, '[^/]*$') AS file_name, e.applican AS applicant, e.title, e.abstract, g.invention_domain, g.components,
       CASE WHEN f.content IS NULL OR octet_length(f.content) = 0 OR f.content[1:5] <> '%PDF-'::BLOB THEN 'file'
            WHEN e.uri IS NULL OR e.error IS NOT NULL THEN 'extraction'
            WHEN g.uri IS NULL OR g.error IS NOT NULL OR g.components IS NULL THEN 'graph'
            WHEN len(g.components) > 0 AND f.uri NOT IN (SELECT uri FROM search_index) THEN 'index' END AS gap
FROM patent_files f LEFT JOIN current_extractions e ON f.uri = e.uri LEFT JOIN current_graphs g ON f.uri = g.uri
WHERE lower(regexp_extract(f.uri, '[^/]*$')) LIKE '%.pdf'
"""


def predict_invention_domains(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Predict every document's invention domain from its text, so that analytics can count patents without one.

    Also stores each document's domain: the known one, or else the predicted one.
    """
    ds = Dataset(spark, tables_dir)
    ws = workspace or dataset_workspace(spark, tables_dir)
    docs = ds.current_extractions("title", "abstract", "text", "error").filter(F.col("error").isNull())
    domains = ds.current_graphs("invention_domain").select("uri", name_key("invention_domain").alias("known_domain"))
    texts = docs.select("uri", F.concat_ws("\n", "title", "abstract", "text").alias("words")).join(domains, "uri", "left")
    texts = StageTable(spark, f"{ws}/domain_texts").write(texts)
    judged = StageTable(spark, f"{ws}/predicted_domains").write(
        predict_labels(texts, "uri", F.col("words"), "known_domain").select("uri", "known_domain", F.col("predicted").alias("predicted_domain")))
    StageTable(spark, f"{ws}/document_domains").write(judged.select("uri", F.coalesce("known_domain", "predicted_domain").alias("invention_domain")))
    return judged
