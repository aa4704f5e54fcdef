"""Search over the index as it is stored: query hits, requested documents, typed text and freshness."""

from __future__ import annotations

import math
import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.functions.providers import QUERY_INSTRUCTION, HashingEmbedder
from docweave.functions.text import is_blank
from docweave.functions.vectors import unit_vector, usable_vector
from docweave.operators import models as M
from docweave.operators import search as S
from docweave.operators.compressed import compress_vectors, undecided
from docweave.operators.current import latest_rows
from docweave.operators.index import build_search_index
from docweave.plans.search import _PAIRS, _QUERIES, BLEND_WEIGHT, prepared_queries
from docweave.plans.sql_common import WS
from docweave.plans.tables import Dataset
from docweave.sources.store import StageTable, dataset_workspace


def stored_index_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat semantic search over the stored index, without reading the embedding tables."""
    ds = Dataset(spark, tables_dir)
    return S.semantic_search(ds.table("search_index"), prepared_queries(ds))


_STORED = f"WITH idx AS (SELECT * FROM search_index), {_QUERIES}, {_PAIRS}"
STORED_INDEX_SEARCH_SQL = _STORED + " SELECT * FROM hits"


def requested_document_hits(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """For each valid request, the named document's components among its query's hits, nearest first.

    Requests without a document or for no usable query are stored with a reason.
    """
    ds = Dataset(spark, tables_dir)
    ws = workspace or dataset_workspace(spark, tables_dir)
    usable = prepared_queries(ds).select("query_id", F.lit(True).alias("usable"))
    reason = F.when(is_blank("uri"), "no document named").when(F.col("usable").isNull(), "no such query, or it is empty")
    judged = ds.table("detail_requests").join(usable, "query_id", "left").withColumn("reason", reason).drop("usable")
    StageTable(spark, f"{ws}/invalid_detail_requests").write(judged.filter(F.col("reason").isNotNull()))
    hits = S.semantic_search(ds.table("search_index"), prepared_queries(ds))
    found = judged.filter(F.col("reason").isNull()).select("request_id", "query_id", "uri").join(hits, ["query_id", "uri"])
    nearest_first = Window.partitionBy("request_id").orderBy("distance", "component_pos")
    return found.select("request_id", "component_pos", "component_name", "component_function", "distance",
                        F.row_number().over(nearest_first).cast("long").alias("hit_rank"))


REQUESTED_DOCUMENT_HITS_SQL = _STORED + f"""
SELECT r.request_id, h.component_pos, h.component_name, h.component_function, h.distance,
       row_number() OVER (PARTITION BY r.request_id ORDER BY h.distance, h.component_pos)::BIGINT AS hit_rank
FROM detail_requests r JOIN hits h ON r.query_id = h.query_id AND r.uri = h.uri
WHERE trim(r.uri, {WS}) <> ''
"""


def search_index_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how its stored index rows compare with its current component and context vectors.

    Only keys and times are read; the vectors stay in storage.
    """
    ds = Dataset(spark, tables_dir)
    comps = ds.table("component_embeddings").groupBy("uri", "component_pos").agg(F.max("embedded_at").alias("component_at"))
    contexts = ds.table("context_embeddings").groupBy("uri").agg(F.max("embedded_at").alias("context_at"))
    due = comps.join(contexts, "uri").withColumn("due", F.lit(True))
    rows = ds.table("search_index").select("uri", "component_pos", "component_embedded_at", "context_embedded_at", F.lit(True).alias("stored"))
    both = rows.join(due, ["uri", "component_pos"], "full")
    current = F.col("component_embedded_at").eqNullSafe(F.col("component_at")) & F.col("context_embedded_at").eqNullSafe(F.col("context_at"))
    stored, wanted = F.col("stored").isNotNull(), F.col("due").isNotNull()
    counted = both.groupBy("uri").agg(
        F.count_if(stored).alias("index_rows"), F.count_if(~stored).alias("missing_rows"),
        F.count_if(~wanted).alias("obsolete_rows"), F.count_if(stored & wanted & ~current).alias("stale_rows"))
    return counted.withColumn("is_fresh", (F.col("missing_rows") + F.col("obsolete_rows") + F.col("stale_rows")) == 0)


SEARCH_INDEX_FRESHNESS_SQL = """
WITH due AS (
  SELECT c.uri, c.component_pos, c.at AS component_at, x.at AS context_at
  FROM (SELECT uri, component_pos, max(embedded_at) AS at FROM component_embeddings GROUP BY ALL) c
  JOIN (SELECT uri, max(embedded_at) AS at FROM context_embeddings GROUP BY uri) x ON c.uri = x.uri
),
per_uri AS (
  SELECT coalesce(i.uri, d.uri) AS uri, count(i.uri) AS index_rows, count(*) - count(i.uri) AS missing_rows,
         count(*) - count(d.uri) AS obsolete_rows,
         count(*) FILTER (i.uri IS NOT NULL AND d.uri IS NOT NULL
                          AND (i.component_embedded_at IS DISTINCT FROM d.component_at
                               OR i.context_embedded_at IS DISTINCT FROM d.context_at)) AS stale_rows
  FROM search_index i FULL JOIN due d ON i.uri = d.uri AND i.component_pos = d.component_pos GROUP BY 1
)
SELECT *, missing_rows + obsolete_rows + stale_rows = 0 AS is_fresh FROM per_uri
"""


def text_search(spark: SparkSession, tables_dir: str, workspace: str | None = None, embedder=None) -> DataFrame:
    """Search from the words users typed: one model embeds component functions, document contexts and
    query texts. The index it builds is stored, so that a later search can start from it."""
    ds = Dataset(spark, tables_dir)
    ws = workspace or dataset_workspace(spark, tables_dir)
    embedder = embedder or HashingEmbedder()
    flat = ds.current_flat().select("uri", "component_pos", "component_name", "component_function").filter(~is_blank("component_function"))
    good = latest_rows(ds.table("text_extractions").select("uri", "title", "abstract", "error", "extracted_at"), ["uri"], ["extracted_at"])
    good = good.filter(F.col("error").isNull()).select("uri", F.concat_ws("\n\n", "title", "abstract").alias("context"))
    now = F.current_timestamp().alias("embedded_at")
    comps = M.embed_text(flat, "component_function", embedder, "function_vector").select("*", now)
    contexts = M.embed_text(good, "context", embedder, "context_vector").select("*", now)
    index = StageTable(spark, f"{ws}/text_search_index").write(build_search_index(comps.drop("error"), contexts.drop("error"), BLEND_WEIGHT))
    return search_text(index, ds.table("search_queries"), embedder)


def search_text(index: DataFrame, queries: DataFrame, embedder, instruction: str = QUERY_INSTRUCTION) -> DataFrame:
    """Hits of query texts in an index built with the same embedder."""
    texts = S.prepare_queries(queries.select("query_id", "query"))
    embedded = M.embed_text(texts, F.concat(F.lit(instruction), F.col("query")), embedder, "query_vector")
    return S.semantic_search(index, embedded.select("query_id", "query", "query_vector"))


def search_relevance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often, and how high up, a search returns the document that its user then asked to see."""
    ds = Dataset(spark, tables_dir)
    queries = prepared_queries(ds)
    results = S.grouped_search(S.semantic_search(ds.table("search_index"), queries)).select("query_id", "uri", "best_distance")
    ranked = results.withColumn("place", F.row_number().over(Window.partitionBy("query_id").orderBy("best_distance", "uri")))
    # Requests for one document are counted first, so that a popular one is a single row from here on.
    asked = ds.table("detail_requests").where(~is_blank("uri")).groupBy("query_id", "uri").agg(F.count("*").alias("n"))
    judged = asked.join(queries.select("query_id"), "query_id", "left_semi").join(ranked, ["query_id", "uri"], "left")
    found = F.coalesce(F.sum(F.when(F.col("place").isNotNull(), F.col("n"))), F.lit(0))
    reciprocal = F.sum(F.coalesce(F.col("n") / F.col("place"), F.lit(0.0))) / F.sum("n")
    return judged.groupBy("query_id").agg(F.sum("n").alias("requests"), found.alias("found"), reciprocal.alias("mean_reciprocal_rank"))


SEARCH_RELEVANCE_SQL = _STORED + f""",
results AS (
  SELECT query_id, uri, row_number() OVER (PARTITION BY query_id ORDER BY min(distance), uri) AS place FROM hits GROUP BY query_id, uri QUALIFY place <= 20
)
SELECT r.query_id, count(*)::BIGINT AS requests, count(s.place)::BIGINT AS found, avg(coalesce(1.0::DOUBLE / s.place, 0)) AS mean_reciprocal_rank
FROM detail_requests r JOIN q USING (query_id) LEFT JOIN results s ON r.query_id = s.query_id AND r.uri = s.uri
WHERE trim(r.uri, {WS}) <> '' GROUP BY r.query_id
"""


CONTEXT_DIM = 64
# Rows of the stored index that lie in one folder, and so are read together.
FOLDER_ROWS = 20_000


def compress_search_index(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Store the search index at about an eighth of its size, and answer the search queries from it.

    Also writes the full rows in folders by document, and the hits: the same as those of `stored_index_search`.
    """
    ds = Dataset(spark, tables_dir)
    ws = workspace or dataset_workspace(spark, tables_dir)
    index = ds.table("search_index")
    whole = index.where(usable_vector("combined_vector", CONTEXT_DIM))
    compressed = StageTable(spark, f"{ws}/compressed_index").write(compress_vectors(whole, ["uri", "component_pos"], "combined_vector"))
    folders = max(1, math.ceil(index.count() / FOLDER_ROWS))
    full = f"{ws}/index_by_document/{uuid.uuid4().hex}"
    placed = index.withColumn("folder", folder_of(folders))
    placed.repartition("folder").write.partitionBy("folder").parquet(full)
    hits = search_compressed(compressed, spark.read.schema(placed.schema).parquet(full), prepared_queries(ds), folders, ws)
    StageTable(spark, f"{ws}/compressed_index_hits").write(hits)
    return compressed


def folder_of(folders: int) -> Column:
    return F.pmod(F.xxhash64("uri"), F.lit(folders)).cast("int")


def search_compressed(compressed: DataFrame, full: DataFrame, queries: DataFrame, folders: int, workspace: str) -> DataFrame:
    """The hits of `semantic_search` over `full`, read only where the compressed vectors leave the answer open.

    The queries are few (they are held by every task). Vectors of another length aren't compressed and are always read.
    """
    units = queries.select("query_id", unit_vector("query_vector").alias("unit")).where(F.size("unit") == CONTEXT_DIM).toPandas()
    if units.empty:
        return S.semantic_search(full, queries)
    open_rows = undecided(compressed, ["uri", "component_pos"], units["query_id"].tolist(), np.vstack(units["unit"]), S.TOP_K, S.DISTANCE_THRESHOLD, "query_id")
    open_rows = StageTable(full.sparkSession, f"{workspace}/undecided_rows").write(
        open_rows.select("uri", "component_pos").distinct().withColumn("folder", folder_of(folders)))
    named = [r.folder for r in open_rows.select("folder").distinct().collect()]
    needed = full.where(F.col("folder").isin(named)).join(open_rows, ["folder", "uri", "component_pos"], "left_semi")
    others = full.where(F.size("combined_vector") != CONTEXT_DIM)
    return S.semantic_search(needed.unionByName(others), queries)
