"""Laws the jobs must obey, checked on the sample tables."""

from collections import defaultdict

from pyspark.sql import functions as F

from docweave.operators import analytics as A
from docweave.operators import search as S
from docweave.operators.current import current_graphs
from docweave.operators.index import build_search_index
from docweave.plans import analytics
from docweave.plans import search as SP
from docweave.plans.tables import Dataset
from tests.conftest import data_dir, spark_rows


def test_histogram_sums_to_counts(spark):
    d = data_dir("sf0.01")
    total = analytics.component_histogram(spark, d).agg(F.sum("documents")).first()[0]
    assert total == analytics.component_counts(spark, d).count()


def test_detail_is_within_flat_hits_and_counts_add_up(spark):
    ds = Dataset(spark, data_dir("sf0.01"))
    index, queries = SP.search_index(ds), SP.prepared_queries(ds)
    hits = S.semantic_search(index, queries)
    flat = {(r["query_id"], r["uri"], r["component_pos"]) for r in hits.collect()}
    detail = {(r["query_id"], r["uri"], r["component_pos"]) for r in S.document_hits(hits).collect()}
    assert detail <= flat
    everything = S.grouped_search(hits, patents_limit=10**6)
    assert everything.agg(F.sum("hit_count")).first()[0] == len(flat)


def test_weight_one_returns_the_function_vector(spark):
    ds = Dataset(spark, data_dir("sf0.01"))
    comps = ds.table("component_embeddings")
    index = build_search_index(comps, ds.table("context_embeddings"), weight=1.0)
    joined = index.join(comps.select("uri", "component_pos", "function_vector", "embedded_at"), ["uri", "component_pos"])
    latest = joined.groupBy("uri", "component_pos").agg(F.max_by("function_vector", "embedded_at").alias("f"),
                                                        F.first("combined_vector").alias("c"))
    for r in latest.collect():
        if r["c"] is not None:
            assert r["c"] == r["f"]


def test_shares_sum_to_one(spark):
    totals = defaultdict(float)
    for r in analytics.applicant_domain_matrix(spark, data_dir("odd")).collect():
        totals[r["applicant"]] += r["share"]
    assert all(abs(t - 1.0) < 1e-9 for t in totals.values())


def test_raising_k_only_adds_rows(spark):
    ds = Dataset(spark, data_dir("sf0.01"))
    index, queries = SP.search_index(ds), SP.prepared_queries(ds)
    small = {tuple(r) for r in S.vector_search(index, queries, k=10).select("query_id", "uri", "component_pos", "rank").collect()}
    large = {tuple(r) for r in S.vector_search(index, queries, k=40).select("query_id", "uri", "component_pos", "rank").collect()}
    assert small <= large


def test_upper_casing_applicants_changes_no_normalised_portfolio(spark):
    ds = Dataset(spark, data_dir("odd"))
    counts = A.connection_counts(ds.current_extractions("applican"), ds.current_graph_measures("total_connections"))
    shouted = counts.withColumn("applicant", F.upper("applicant"))
    assert spark_rows(A.portfolio_analysis_normalized(counts)) == spark_rows(A.portfolio_analysis_normalized(shouted))


def test_repartitioning_changes_nothing(spark):
    ds = Dataset(spark, data_dir("sf0.01"))
    index, queries = SP.search_index(ds), SP.prepared_queries(ds)
    assert spark_rows(S.semantic_search(index, queries)) == spark_rows(S.semantic_search(index.repartition(7), queries))
    graphs_ = ds.table("knowledge_graphs")
    a = A.component_outliers(current_graphs(graphs_, ["components"]))
    b = A.component_outliers(current_graphs(graphs_.repartition(5), ["components"]))
    assert spark_rows(a) == spark_rows(b)
