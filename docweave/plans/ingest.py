"""Jobs over the landed files, extractions, graph replies and vectors: registration, upserts,
validation and work lists for the model stages."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions.text import patent_id_from_uri
from docweave.operators import extraction as X
from docweave.operators import files as FL
from docweave.operators import responses as R
from docweave.operators import vector_checks as V
from docweave.operators.current import current_component_vectors
from docweave.plans.sql_common import CURRENT_EXTRACTIONS, CURRENT_GRAPHS, FLAT, WS
from docweave.plans.tables import Dataset
from docweave.schemas import CURRENT_EXTRACTIONS as CURRENT_EXTRACTIONS_SCHEMA
from docweave.schemas import KNOWLEDGE_GRAPHS
from docweave.sources.objects import scan_objects
from docweave.sources.store import StageTable, dataset_workspace


def _ws(spark: SparkSession, tables_dir: str, workspace: str | None) -> str:
    return workspace or dataset_workspace(spark, tables_dir)


def register_pdf_objects(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Register listed PDFs with patent id, bucket, object name and status.

    The registration is written once; the object table (status 'ok') and the quarantine table
    (every other status) are cut from the stored registration, so the content column is
    scanned a single time.
    """
    ws = _ws(spark, tables_dir, workspace)
    registered = StageTable(spark, f"{ws}/registered_files").write(FL.register_pdf_objects(Dataset(spark, tables_dir).table("patent_files")))
    StageTable(spark, f"{ws}/patent_documents_object_table").write(registered.filter(F.col("status") == "ok"))
    StageTable(spark, f"{ws}/quarantine_files").write(registered.filter(F.col("status") != "ok"))
    return registered


_REGISTER = f"""
reg AS (
  SELECT uri, regexp_replace(regexp_extract(uri, '[^/]*$'), '\\.[^.]*$', '') AS patent_id,
         CASE WHEN ok THEN b END AS bucket, CASE WHEN ok THEN o END AS object_name, size, modified,
         CASE WHEN NOT ok THEN 'bad_uri' WHEN content IS NULL THEN 'unreadable' WHEN octet_length(content) = 0 THEN 'empty'
              WHEN content[1:5] <> '%PDF-'::BLOB THEN 'not_pdf' ELSE 'ok' END AS status
  FROM (
    SELECT *, starts_with(uri, 'gs://') AND b <> '' AND o <> '' AND strpos(substr(uri, 6), '/') > 0 AS ok
    FROM (SELECT *, split_part(substr(uri, 6), '/', 1) AS b,
                 substr(substr(uri, 6), strpos(substr(uri, 6), '/') + 1) AS o
          FROM patent_files)
  )
  WHERE lower(regexp_extract(uri, '[^/]*$')) LIKE '%.pdf'
)"""

REGISTER_PDF_OBJECTS_SQL = f"WITH {_REGISTER} SELECT * FROM reg"


def parse_object_uris(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed object uri checked for the gs scheme and split into bucket and object."""
    return FL.parse_object_uris(Dataset(spark, tables_dir).table("patent_files"))


def duplicate_file_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of listed files with byte-identical content."""
    return FL.duplicate_file_groups(Dataset(spark, tables_dir).table("patent_files"))


DUPLICATE_FILE_GROUPS_SQL = """
SELECT list_sort(list(uri))[1] AS first_uri, list_sort(list(uri)) AS uris, count(*)::BIGINT AS copies,
       octet_length(content)::BIGINT AS size
FROM patent_files WHERE content IS NOT NULL AND octet_length(content) > 0
GROUP BY content HAVING count(*) >= 2
"""


def monthly_file_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PDF files, bytes and unreadable files per month of modification."""
    return FL.monthly_file_volume(Dataset(spark, tables_dir).table("patent_files"))


MONTHLY_FILE_VOLUME_SQL = """
SELECT strftime(modified AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*)::BIGINT AS files, sum(size)::BIGINT AS bytes,
       count(*) FILTER (WHERE content IS NULL)::BIGINT AS unreadable
FROM patent_files WHERE lower(regexp_extract(uri, '[^/]*$')) LIKE '%.pdf' GROUP BY 1
"""


def pending_extractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered readable PDFs still without a successful extraction."""
    ds = Dataset(spark, tables_dir)
    return FL.pending_extractions(FL.register_pdf_objects(ds.table("patent_files")), ds.table("text_extractions"))


PENDING_EXTRACTIONS_SQL = f"""
WITH {_REGISTER}
SELECT uri, patent_id, size, modified FROM reg
WHERE status = 'ok' AND uri NOT IN (SELECT uri FROM text_extractions WHERE error IS NULL)
"""


_DERIVED = ["text_extractions", "knowledge_graphs", "graph_responses", "component_embeddings", "context_embeddings"]


def orphan_uris(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uris of derived tables that no listed file carries."""
    ds = Dataset(spark, tables_dir)
    return FL.orphan_uris(ds.table("patent_files"), {name: ds.table(name) for name in _DERIVED})


ORPHAN_URIS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{t}' AS table_name, uri FROM {t} WHERE uri NOT IN (SELECT uri FROM patent_files)" for t in _DERIVED
)


def upsert_extractions(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Merge landed extraction rows into the stored current-extraction table (latest wins)."""
    table = StageTable(spark, f"{_ws(spark, tables_dir, workspace)}/ai_text_extraction")
    incoming = X.as_current_extractions(Dataset(spark, tables_dir).table("text_extractions"))
    merged = X.merge_latest(table.read(CURRENT_EXTRACTIONS_SCHEMA), incoming, ["uri"], ["extracted_at"])
    return table.write(merged)


UPSERT_EXTRACTIONS_SQL = f"""
WITH {CURRENT_EXTRACTIONS}
SELECT uri, applican AS applicant, title, abstract, text, diagram_descriptions, error, extracted_at FROM current_extractions
"""


def quarantine_extractions(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Problems of the current extractions; clean rows and problem rows are stored apart."""
    ws = _ws(spark, tables_dir, workspace)
    current = StageTable(spark, f"{ws}/extractions_checked").write(X.with_problems(Dataset(spark, tables_dir).current_extractions()))
    StageTable(spark, f"{ws}/clean_extractions").write(current.filter(F.size("problems") == 0).drop("problems"))
    return StageTable(spark, f"{ws}/quarantine_extractions").write(current.select("uri", F.explode("problems").alias("problem")))


QUARANTINE_EXTRACTIONS_SQL = f"""
WITH {CURRENT_EXTRACTIONS}
SELECT uri, 'error' AS problem FROM current_extractions WHERE error IS NOT NULL
UNION ALL SELECT uri, 'no_text' FROM current_extractions WHERE text IS NULL OR trim(text, {WS}) = ''
UNION ALL SELECT uri, 'no_applicant' FROM current_extractions WHERE applican IS NULL OR trim(applican, {WS}) = ''
"""


def consolidate_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text per good current extraction: title, abstract, body and diagram descriptions."""
    return X.consolidate_text(Dataset(spark, tables_dir).current_extractions())


def _checked_replies(ds: Dataset) -> DataFrame:
    return R.check_graph_responses(ds.table("graph_responses"))


def parse_graph_responses(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Valid graph replies as graph rows; invalid ones are stored in a quarantine table."""
    ws = _ws(spark, tables_dir, workspace)
    checked = StageTable(spark, f"{ws}/graph_responses_checked").write(_checked_replies(Dataset(spark, tables_dir)))
    StageTable(spark, f"{ws}/quarantine_graph_responses").write(R.invalid_replies(checked))
    return R.valid_graphs(checked)


def upsert_knowledge_graphs(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Merge valid graph replies into the stored graph table: per uri the newest graph."""
    ws = _ws(spark, tables_dir, workspace)
    ds = Dataset(spark, tables_dir)
    checked = StageTable(spark, f"{ws}/graph_responses_checked").write(_checked_replies(ds))
    StageTable(spark, f"{ws}/quarantine_graph_responses").write(R.invalid_replies(checked))
    table = StageTable(spark, f"{ws}/patent_knowledge_graph")
    merged = R.upsert_graphs(table.read(KNOWLEDGE_GRAPHS), ds.table("knowledge_graphs"), R.valid_graphs(checked))
    return table.write(merged)


def pending_graphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good extractions with text that have neither a good graph nor a valid reply yet."""
    ds = Dataset(spark, tables_dir)
    return X.pending_graphs(ds.current_extractions("text", "error"), ds.table("knowledge_graphs"),
                            R.valid_graphs(_checked_replies(ds)))


def stage_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures of the model stages per stage and message."""
    ds = Dataset(spark, tables_dir)
    return X.stage_error_summary(ds.table("text_extractions"), ds.table("knowledge_graphs"), ds.table("graph_responses"))


STAGE_ERROR_SUMMARY_SQL = """
WITH r AS (
  SELECT DISTINCT 'extraction' AS stage, error AS message, uri, extracted_at AS seen_at FROM text_extractions WHERE error IS NOT NULL
  UNION ALL SELECT DISTINCT 'graph', error, uri, generated_at FROM knowledge_graphs WHERE error IS NOT NULL
  UNION ALL SELECT DISTINCT 'graph_response', status, uri, responded_at FROM graph_responses WHERE status IS NOT NULL
)
SELECT stage, message, count(*)::BIGINT AS rows, count(DISTINCT uri)::BIGINT AS uris, max(seen_at) AS last_seen FROM r GROUP BY 1, 2
"""


def vector_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, wrong-length, non-finite, zero and non-unit vectors per stored vector column."""
    ds = Dataset(spark, tables_dir)
    comp = ds.table("component_embeddings").select("uri", "component_pos", "embedded_at", "function_vector")
    ctx = ds.table("context_embeddings").select("uri", "embedded_at", "context_vector")
    return (
        V.vector_quality(comp.dropDuplicates(["uri", "component_pos", "embedded_at"]), "component_embeddings", "function_vector")
        .unionByName(V.vector_quality(ctx.dropDuplicates(["uri", "embedded_at"]), "context_embeddings", "context_vector"))
        .unionByName(V.vector_quality(ds.table("search_queries"), "search_queries", "query_vector"))
    )


def _vclass(v: str) -> str:
    return f"""CASE WHEN {v} IS NULL THEN 'null_vectors' WHEN len({v}) <> 64 THEN 'wrong_length'
      WHEN NOT list_bool_and(list_transform({v}, lambda e: e IS NOT NULL AND isfinite(e))) THEN 'nonfinite'
      WHEN list_bool_and(list_transform({v}, lambda e: e = 0)) THEN 'zero_vectors'
      WHEN abs(sqrt(list_sum(list_transform({v}, lambda e: e * e))) - 1) > 1e-6 THEN 'non_unit' END"""


def _vq(source: str, rel: str, v: str) -> str:
    return f"""SELECT '{source}' AS source, count(*)::BIGINT AS rows,
      count(*) FILTER (WHERE c = 'null_vectors')::BIGINT AS null_vectors, count(*) FILTER (WHERE c = 'wrong_length')::BIGINT AS wrong_length,
      count(*) FILTER (WHERE c = 'nonfinite')::BIGINT AS nonfinite, count(*) FILTER (WHERE c = 'zero_vectors')::BIGINT AS zero_vectors,
      count(*) FILTER (WHERE c = 'non_unit')::BIGINT AS non_unit
    FROM (SELECT {_vclass(v)} AS c FROM {rel})"""


VECTOR_QUALITY_REPORT_SQL = " UNION ALL ".join([
    _vq("component_embeddings", "(SELECT DISTINCT ON (uri, component_pos, embedded_at) * FROM component_embeddings)", "function_vector"),
    _vq("context_embeddings", "(SELECT DISTINCT ON (uri, embedded_at) * FROM context_embeddings)", "context_vector"),
    _vq("search_queries", "search_queries", "query_vector"),
])


def stale_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current components whose stored vector is missing, stale or unusable."""
    ds = Dataset(spark, tables_dir)
    return V.stale_embeddings(ds.current_flat(), current_component_vectors(ds.table("component_embeddings")))


STALE_EMBEDDINGS_SQL = f"""
WITH {CURRENT_GRAPHS}, {FLAT},
v AS (SELECT * FROM component_embeddings QUALIFY row_number() OVER (PARTITION BY uri, component_pos ORDER BY embedded_at DESC) = 1)
SELECT f.uri, f.component_pos, f.component_name, f.component_function,
       CASE WHEN v.uri IS NULL THEN 'missing'
            WHEN NOT coalesce(f.component_function = v.component_function, false) THEN 'changed'
            WHEN v.function_vector IS NULL OR len(v.function_vector) <> 64 THEN 'bad_vector' END AS reason
FROM flat f LEFT JOIN v ON f.uri = v.uri AND f.component_pos = v.component_pos
WHERE reason IS NOT NULL
"""



def register_folder(spark: SparkSession, folder: str, workspace: str, uri_of: Callable[[Column], Column] = lambda path: path) -> DataFrame:
    """Build the object table from a folder of files: `uri`, `patent_id`, `size` and `status` of every PDF in it.

    The files are read once. Those with status `ok` are stored with their content under `folder_objects/status=ok`, the
    others without it beside them, as a quarantine. `uri_of` tells a document's uri from its file's path.
    """
    files = scan_objects(spark, folder).withColumn("uri", uri_of(F.col("uri")))
    status = FL.pdf_status(require_gs=False)
    rows = files.select("uri", patent_id_from_uri("uri").alias("patent_id"), F.length("content").cast("long").alias("size"), "modified",
                        F.when(status == "ok", F.col("content")).alias("content"), status.alias("status"))
    target = f"{workspace}/folder_objects/{uuid.uuid4().hex}"
    rows.write.partitionBy("status").parquet(target)
    return spark.read.schema(rows.schema).parquet(target).select("uri", "patent_id", "size", "status")
