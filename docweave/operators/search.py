"""Semantic search over the component index: flat, grouped by document and per-document detail.

The global top k is taken over the whole index first; threshold, grouping and document filters
come after it, so a document's components outside a query's top k never appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.functions.text import file_name, strip_ws
from docweave.operators.current import latest_rows
from docweave.operators.knn import nearest, nearest_with_counts, pair_counts
from docweave.schemas import HIT
from docweave.sources.tables import require_columns

TOP_K = 70
DISTANCE_THRESHOLD = 0.8
PATENTS_LIMIT = 20
PER_URI_LIMIT = 5

HIT_COLUMNS = ["query_id", "uri", "component_pos", "component_name", "component_function", "distance"]


def prepare_queries(queries: DataFrame) -> DataFrame:
    """Queries with surrounding white space stripped; null and empty ones are dropped."""
    q = strip_ws(F.col("query"))
    cols = ["query_id", q.alias("query")] + (["query_vector"] if "query_vector" in queries.columns else [])
    return queries.select(*cols).filter(F.col("query").isNotNull() & (F.length("query") > 0))


def vector_search(index: DataFrame, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    """Exact k nearest index rows per query vector, ranked by (distance, uri, component_pos)."""
    found = nearest(
        queries, index, query_key="query_id", query_vector="query_vector", item_vector="combined_vector",
        item_cols=["uri", "component_pos"], tie_cols=["uri", "component_pos"], k=k,
    )
    return found.select("query_id", "uri", "component_pos", "distance", "rank")


def semantic_search(index: DataFrame, queries: DataFrame, top_k: int = TOP_K,
                    distance_threshold: float = DISTANCE_THRESHOLD) -> DataFrame:
    """The global top_k nearest components per query, then only distances below the threshold."""
    require_columns(index, ["uri", "component_pos", "component_name", "component_function", "combined_vector"], "search index")
    require_columns(queries, ["query_id", "query_vector"], "queries")
    found = nearest(
        queries, index, query_key="query_id", query_vector="query_vector", item_vector="combined_vector",
        item_cols=["uri", "component_pos", "component_name", "component_function"],
        tie_cols=["uri", "component_pos"], k=top_k, threshold=distance_threshold,
    )
    return found.select(*HIT_COLUMNS)


def grouped_search(hits: DataFrame, patents_limit: int = PATENTS_LIMIT, per_uri_limit: int = PER_URI_LIMIT) -> DataFrame:
    """Hits grouped per (query, document): best distance, hit count and the nearest few components.

    A group holds at most top_k rows (the hits of one query), so collecting it is bounded.
    """
    ordered = F.array_sort(F.collect_list(F.struct("distance", "component_pos", "component_name", "component_function")))
    groups = hits.groupBy("query_id", "uri").agg(
        F.min("distance").alias("best_distance"), F.count("*").alias("hit_count"), ordered.alias("_hits")
    )
    top = F.transform(
        F.slice("_hits", 1, per_uri_limit),
        lambda h: F.struct(h["component_name"].alias("component_name"), h["component_function"].alias("component_function"),
                           h["distance"].alias("distance")),
    ).cast(f"array<{HIT.simpleString()}>")
    w = Window.partitionBy("query_id").orderBy("best_distance", "uri")
    return (
        groups.withColumn("doc_rank", F.row_number().over(w).cast("long"))
        .filter(F.col("doc_rank") <= patents_limit)
        .select("query_id", "doc_rank", "uri", "best_distance", "hit_count", top.alias("top_components"))
    )


def document_hits(hits: DataFrame, groups: DataFrame | None = None, patents_limit: int = PATENTS_LIMIT) -> DataFrame:
    """All hits of each (query, document) that a grouped search returns, nearest first.

    With `groups` given (a stored grouped result), hits are kept by a semi-join on it. Without,
    the same documents are found from the hits alone with windows (per-document best distance,
    then the document's dense rank by best distance and uri), so the hits plan is evaluated
    once. A query has at most top_k hits, so every window partition is small.
    """
    if groups is not None:
        kept = hits.join(groups.select("query_id", "uri"), ["query_id", "uri"], "left_semi")
    else:
        best = F.min("distance").over(Window.partitionBy("query_id", "uri"))
        doc_rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy("_best", "uri"))
        kept = hits.withColumn("_best", best).withColumn("_doc", doc_rank).filter(F.col("_doc") <= patents_limit)
    w = Window.partitionBy("query_id", "uri").orderBy("distance", "component_pos")
    return kept.withColumn("hit_rank", F.row_number().over(w).cast("long")).select(*HIT_COLUMNS, "hit_rank")


def format_hits(hits: DataFrame) -> DataFrame:
    """Display rows: file name and integer similarity (1 - distance) * 100, halves to even."""
    similarity = F.bround((F.lit(1.0) - F.col("distance")) * F.lit(100.0), 0).cast("long")
    return hits.select(
        "query_id", "uri", "component_pos", file_name("uri").alias("file_name"), "component_name",
        "component_function", similarity.alias("similarity"),
    )


def classify_queries(queries: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Technical-topic verdict per query from the text model's latest stored answer.

    True when that answer is non-null and contains 'yes' once lower-cased (so 'Eyes' counts);
    error is the answer's error, or 'no verdict' when the query was never answered.
    """
    latest = latest_rows(verdicts.select("query_id", "response", "error", "answered_at"), ["query_id"], ["answered_at"])
    joined = queries.select("query_id").join(latest.withColumn("_has", F.lit(True)), "query_id", "left")
    return joined.select(
        "query_id",
        F.coalesce(F.lower("response").contains("yes"), F.lit(False)).alias("is_technical"),
        F.when(F.col("_has").isNull(), F.lit("no verdict")).otherwise(F.col("error")).alias("error"),
    )


def search_with_counts(index: DataFrame, queries: DataFrame, store, top_k: int = TOP_K,
                       distance_threshold: float = DISTANCE_THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """(hits, per-query pair counts) from one scan of the index when the queries can be broadcast.

    `store` persists the scan's small output (a DataFrame -> DataFrame function such as a stage
    table write), so the two results are cut from it without scanning the index again.
    """
    args = dict(query_key="query_id", query_vector="query_vector", item_vector="combined_vector")
    scanned = nearest_with_counts(queries, index, item_cols=["uri", "component_pos", "component_name", "component_function"],
                                  tie_cols=["uri", "component_pos"], k=top_k, threshold=distance_threshold, **args)
    if scanned is None:
        return (semantic_search(index, queries, top_k, distance_threshold),
                pair_counts(queries, index, threshold=distance_threshold, **args))
    stored = store(scanned)
    w = Window.partitionBy("query_id").orderBy("distance", "uri", "component_pos")
    hits = (stored.filter(F.col("distance").isNotNull()).withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") <= top_k).select(*HIT_COLUMNS))
    counts = stored.filter(F.col("valid_pairs").isNotNull()).groupBy("query_id").agg(
        F.sum("valid_pairs").alias("valid_pairs"), F.sum("qualifying").alias("qualifying"))
    return hits, counts


def query_result_summary(index: DataFrame, queries: DataFrame, hits: DataFrame,
                         distance_threshold: float = DISTANCE_THRESHOLD, counts: DataFrame | None = None) -> DataFrame:
    """Per prepared query: valid candidates, matches below threshold, hits kept, documents hit,
    best distance and whether the top-k cut truncated the matches."""
    if counts is None:
        counts = pair_counts(queries, index, query_key="query_id", query_vector="query_vector",
                             item_vector="combined_vector", threshold=distance_threshold)
    hit_stats = hits.groupBy("query_id").agg(
        F.count("*").alias("hit_count"), F.count_distinct("uri").alias("documents_hit"), F.min("distance").alias("best_distance")
    )
    out = queries.select("query_id").join(counts, "query_id", "left").join(hit_stats, "query_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "query_id",
        F.coalesce("valid_pairs", zero).alias("valid_pairs"),
        F.coalesce("qualifying", zero).alias("qualifying"),
        F.coalesce("hit_count", zero).alias("hit_count"),
        F.coalesce("documents_hit", zero).alias("documents_hit"),
        "best_distance",
        (F.coalesce("qualifying", zero) > F.coalesce("hit_count", zero)).alias("truncated"),
    )


def hits_by(hits: DataFrame, owners: DataFrame, owner_col: str) -> DataFrame:
    """Hits, documents and best distance per query and owner value (applicant, domain, ...)."""
    owned = hits.join(owners.select("uri", owner_col).filter(F.col(owner_col).isNotNull()), "uri")
    return owned.groupBy("query_id", owner_col).agg(
        F.count("*").alias("hit_count"), F.count_distinct("uri").alias("documents"), F.min("distance").alias("best_distance")
    )
