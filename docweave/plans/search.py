"""Search jobs: the index, flat/grouped/detail search, their summaries and the gated search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docweave.operators import search as S
from docweave.operators.index import build_search_index as _build_index
from docweave.plans.sql_common import WS
from docweave.plans.tables import Dataset
from docweave.sources.store import StageTable, dataset_workspace

BLEND_WEIGHT = 0.7


def search_index(ds: Dataset, weight: float = BLEND_WEIGHT) -> DataFrame:
    """The blended component index of a dataset (not stored)."""
    return _build_index(ds.table("component_embeddings"), ds.table("context_embeddings"), weight)


def prepared_queries(ds: Dataset) -> DataFrame:
    return S.prepare_queries(ds.table("search_queries"))


def _hits(ds: Dataset) -> DataFrame:
    return S.semantic_search(search_index(ds), prepared_queries(ds))


def build_search_index(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Blend component and context vectors into the search index and store it."""
    ws = workspace or dataset_workspace(spark, tables_dir)
    return StageTable(spark, f"{ws}/component_search_index").write(search_index(Dataset(spark, tables_dir)))


_INDEX = f"""
comps AS (SELECT * FROM component_embeddings
          QUALIFY row_number() OVER (PARTITION BY uri, component_pos ORDER BY embedded_at DESC) = 1),
ctx AS (SELECT * FROM context_embeddings QUALIFY row_number() OVER (PARTITION BY uri ORDER BY embedded_at DESC) = 1),
idx AS (
  SELECT c.uri, c.component_pos, c.component_name, c.component_function,
         CASE WHEN c.function_vector IS NOT NULL AND x.context_vector IS NOT NULL
                   AND len(c.function_vector) = len(x.context_vector)
              THEN list_transform(list_zip(c.function_vector, x.context_vector),
                                  lambda p: {BLEND_WEIGHT} * p[1] + (1 - {BLEND_WEIGHT}) * p[2]) END AS combined_vector
  FROM comps c JOIN ctx x ON c.uri = x.uri
)"""

BUILD_SEARCH_INDEX_SQL = f"WITH {_INDEX} SELECT * FROM idx"

_QUERIES = f"""
q AS (
  SELECT query_id, trim(query, {WS}) AS query, query_vector FROM search_queries
  WHERE query IS NOT NULL AND trim(query, {WS}) <> ''
)"""


def _dot(a: str, b: str) -> str:
    return f"list_sum(list_transform(list_zip({a}, {b}), lambda p: p[1] * p[2]))"


def _ok(v: str) -> str:
    return (f"({v} IS NOT NULL AND list_bool_and(list_transform({v}, lambda e: e IS NOT NULL AND isfinite(e))) "
            f"AND {_dot(v, v)} > 0)")


_PAIRS = f"""
pairs AS (
  SELECT q.query_id, i.uri, i.component_pos, i.component_name, i.component_function,
         CASE WHEN {_ok('q.query_vector')} AND {_ok('i.combined_vector')} AND len(q.query_vector) = len(i.combined_vector)
              THEN 1 - {_dot('q.query_vector', 'i.combined_vector')}
                       / (sqrt({_dot('q.query_vector', 'q.query_vector')}) * sqrt({_dot('i.combined_vector', 'i.combined_vector')}))
         END AS distance
  FROM q CROSS JOIN idx i
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, uri, component_pos)::BIGINT AS rank
  FROM pairs WHERE distance IS NOT NULL
),
hits AS (SELECT query_id, uri, component_pos, component_name, component_function, distance
         FROM ranked WHERE rank <= 70 AND distance < 0.8)"""

_SEARCH = f"WITH {_INDEX}, {_QUERIES}, {_PAIRS}"


def prepare_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted queries with surrounding white space stripped and empty ones rejected."""
    return prepared_queries(Dataset(spark, tables_dir))


PREPARE_QUERIES_SQL = f"WITH {_QUERIES} SELECT * FROM q"


def vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 70 nearest index rows per prepared query vector, by cosine distance."""
    ds = Dataset(spark, tables_dir)
    return S.vector_search(search_index(ds), prepared_queries(ds))


VECTOR_SEARCH_SQL = _SEARCH + " SELECT query_id, uri, component_pos, distance, rank FROM ranked WHERE rank <= 70"


def semantic_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat semantic search: global top 70 per query, then distance below 0.8."""
    return _hits(Dataset(spark, tables_dir))


SEMANTIC_SEARCH_SQL = _SEARCH + " SELECT * FROM hits"


def grouped_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per query the 20 best documents with best distance, hit count and five nearest components."""
    return S.grouped_search(_hits(Dataset(spark, tables_dir)))


_GROUPS = """,
g AS (
  SELECT query_id, uri, min(distance) AS best_distance, count(*)::BIGINT AS hit_count,
         list(struct_pack(component_name := component_name, component_function := component_function, distance := distance)
              ORDER BY distance, component_pos)[1:5] AS top_components
  FROM hits GROUP BY query_id, uri
),
gr AS (SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY best_distance, uri)::BIGINT AS doc_rank,
              uri, best_distance, hit_count, top_components FROM g)
"""

GROUPED_SEARCH_SQL = _SEARCH + _GROUPS + " SELECT * FROM gr WHERE doc_rank <= 20"


def document_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hit of each document a grouped search returns, nearest first."""
    return S.document_hits(_hits(Dataset(spark, tables_dir)))


DOCUMENT_HITS_SQL = _SEARCH + _GROUPS + """
SELECT h.*, row_number() OVER (PARTITION BY h.query_id, h.uri ORDER BY distance, component_pos)::BIGINT AS hit_rank
FROM hits h SEMI JOIN (SELECT * FROM gr WHERE doc_rank <= 20) d ON h.query_id = d.query_id AND h.uri = d.uri
"""


def format_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat hits as display rows with file name and integer similarity percent."""
    return S.format_hits(_hits(Dataset(spark, tables_dir)))


FORMAT_HITS_SQL = _SEARCH + """
SELECT query_id, uri, component_pos, regexp_extract(uri, '[^/]*$') AS file_name, component_name, component_function,
       round_even((1 - distance) * 100, 0)::BIGINT AS similarity
FROM hits
"""


def classify_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Technical-topic verdict per query from the text model's latest stored answer."""
    ds = Dataset(spark, tables_dir)
    return S.classify_queries(ds.table("search_queries"), ds.table("query_verdicts"))


CLASSIFY_QUERIES_SQL = """
WITH v AS (SELECT * FROM query_verdicts QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY answered_at DESC) = 1)
SELECT s.query_id, coalesce(contains(lower(v.response), 'yes'), false) AS is_technical,
       CASE WHEN v.query_id IS NULL THEN 'no verdict' ELSE v.error END AS error
FROM search_queries s LEFT JOIN v ON s.query_id = v.query_id
"""


def technical_query_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat search answered only for queries the text model judged technical."""
    ds = Dataset(spark, tables_dir)
    verdicts = S.classify_queries(ds.table("search_queries"), ds.table("query_verdicts"))
    technical = verdicts.filter("is_technical").select("query_id")
    queries = prepared_queries(ds).join(technical, "query_id", "left_semi")
    return S.semantic_search(search_index(ds), queries)


def query_result_summary(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Per query: candidates, matches, hits, documents hit and whether the top-70 cut truncated.

    Hits and pair counts come from one scan of the index, whose small output is stored once.
    """
    ds = Dataset(spark, tables_dir)
    ws = workspace or dataset_workspace(spark, tables_dir)
    index, queries = search_index(ds), prepared_queries(ds)
    hits, counts = S.search_with_counts(index, queries, StageTable(spark, f"{ws}/search/summary_scan").write)
    return S.query_result_summary(index, queries, hits, counts=counts)


QUERY_RESULT_SUMMARY_SQL = _SEARCH + """,
c AS (SELECT query_id, count(*) FILTER (WHERE distance IS NOT NULL)::BIGINT AS valid_pairs,
             count(*) FILTER (WHERE distance < 0.8)::BIGINT AS qualifying FROM pairs GROUP BY 1),
h AS (SELECT query_id, count(*)::BIGINT AS hit_count, count(DISTINCT uri)::BIGINT AS documents_hit,
             min(distance) AS best_distance FROM hits GROUP BY 1)
SELECT q.query_id, coalesce(valid_pairs, 0)::BIGINT AS valid_pairs, coalesce(qualifying, 0)::BIGINT AS qualifying,
       coalesce(hit_count, 0)::BIGINT AS hit_count, coalesce(documents_hit, 0)::BIGINT AS documents_hit, best_distance,
       coalesce(qualifying, 0) > coalesce(hit_count, 0) AS truncated
FROM q LEFT JOIN c USING (query_id) LEFT JOIN h USING (query_id)
"""


def _stored_hits(ds: Dataset, workspace: str | None, name: str) -> DataFrame:
    """The flat hits, stored once: they are read twice (to narrow the owner table, then joined)."""
    ws = workspace or dataset_workspace(ds.spark, ds.dir)
    return StageTable(ds.spark, f"{ws}/search/{name}").write(_hits(ds))


def search_hits_by_applicant(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Hits, documents and best distance per query and applicant of the hit documents.

    Only the hit documents' extraction rows enter the current-row aggregation.
    """
    ds = Dataset(spark, tables_dir)
    hits = _stored_hits(ds, workspace, "hits_for_applicants")
    return S.hits_by(hits, ds.current_extractions("applican", only=hits), "applicant")


SEARCH_HITS_BY_APPLICANT_SQL = _SEARCH + """,
e AS (SELECT * FROM text_extractions QUALIFY row_number() OVER (PARTITION BY uri ORDER BY extracted_at DESC) = 1)
SELECT h.query_id, e.applican AS applicant, count(*)::BIGINT AS hit_count, count(DISTINCT h.uri)::BIGINT AS documents,
       min(distance) AS best_distance
FROM hits h JOIN e ON h.uri = e.uri WHERE e.applican IS NOT NULL GROUP BY 1, 2
"""


def search_hits_by_domain(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Hits, documents and best distance per query and invention domain of the hit documents.

    Only the hit documents' graph rows enter the current-row aggregation.
    """
    ds = Dataset(spark, tables_dir)
    hits = _stored_hits(ds, workspace, "hits_for_domains")
    return S.hits_by(hits, ds.current_graphs("invention_domain", only=hits), "invention_domain")


SEARCH_HITS_BY_DOMAIN_SQL = _SEARCH + """,
g AS (SELECT * FROM knowledge_graphs QUALIFY row_number() OVER (PARTITION BY uri ORDER BY generated_at DESC) = 1)
SELECT h.query_id, g.invention_domain, count(*)::BIGINT AS hit_count, count(DISTINCT h.uri)::BIGINT AS documents,
       min(distance) AS best_distance
FROM hits h JOIN g ON h.uri = g.uri WHERE g.invention_domain IS NOT NULL GROUP BY 1, 2
"""


def search_view(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """The search entry point: flat hits, grouped results and per-document details, stored together.

    Hits are computed once and stored; the grouped and detail tables derive from the stored hits,
    so one view costs one scan of the index however many documents it shows.
    """
    ds = Dataset(spark, tables_dir)
    ws = workspace or dataset_workspace(spark, tables_dir)
    hits = StageTable(spark, f"{ws}/search/hits").write(_hits(ds))
    groups = StageTable(spark, f"{ws}/search/grouped").write(S.grouped_search(hits))
    StageTable(spark, f"{ws}/search/document_hits").write(S.document_hits(hits, groups))
    return groups


SEARCH_VIEW_SQL = GROUPED_SEARCH_SQL
