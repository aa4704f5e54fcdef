"""Figures refreshed from new graphs alone equal those of a full run over the merged graphs."""

import pytest
from pyspark.sql import functions as F

from docweave.operators import analytics as A
from docweave.operators.responses import check_graph_responses, valid_graphs
from docweave.plans import analytics, ingest
from docweave.plans.tables import Dataset
from docweave.sources.store import StageTable
from tests.conftest import data_dir, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_refreshed_figures_equal_a_full_run(spark, workspace, scale):
    d = data_dir(scale)
    got = analytics.refresh_portfolios(spark, d, workspace)
    assert got.columns == ["applicant", "innovation_breadth", "average_connection_density", "total_patents", "changed"]
    graphs = ingest.upsert_knowledge_graphs(spark, d, workspace=f"{workspace}/full")
    want = spark_rows(A.portfolio_analysis(A.connection_counts(Dataset(spark, d).current_extractions("applican"), graphs)))
    before = set(spark_rows(analytics.portfolio_analysis(spark, d)))
    rows = spark_rows(got)
    assert [r[:4] for r in rows] == want and all(r[4] == (r[:4] not in before) for r in rows)
    assert scale == "sf0.01" or {r[4] for r in rows} == {True, False}
    assert spark_rows(StageTable(spark, f"{workspace}/component_outliers").read()) == spark_rows(A.component_outliers(graphs))
    measured = graphs.select("patent_id", F.array_size("components").cast("long").alias("num_components"))
    assert spark_rows(StageTable(spark, f"{workspace}/corpus_stats").read()) == spark_rows(A.corpus_stats(measured))

    # The same graphs once more change nothing.
    ds = Dataset(spark, d)
    stored = {name: StageTable(spark, f"{workspace}/figures/{name}").read() for name in ("portfolios", "sizes", "patents", "documents")}
    same = valid_graphs(check_graph_responses(ds.table("graph_responses"))).withColumnRenamed("responded_at", "generated_at")
    documents = stored.pop("documents")
    again, now = analytics.merge_arrived(spark, f"{workspace}/again", documents, stored, same, ds)
    assert all(spark_rows(again[name]) == spark_rows(stored[name]) for name in stored) and spark_rows(now) == spark_rows(documents.select(*now.columns))
