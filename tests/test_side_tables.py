"""Tables that jobs store beside the one they return."""

import numpy as np
import pytest

from docweave.plans import analytics, ingest, search
from docweave.sources.store import StageTable
from tests.conftest import assert_same, data_dir, duck


def stored(spark, path):
    return StageTable(spark, path).read()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_registered_files_are_parted_by_status(spark, workspace, scale):
    con = duck(data_dir(scale))
    ingest.register_pdf_objects(spark, data_dir(scale), workspace=workspace)
    every = f"SELECT * FROM ({ingest.REGISTER_PDF_OBJECTS_SQL})"
    assert_same(stored(spark, f"{workspace}/patent_documents_object_table"), con, f"{every} WHERE status = 'ok'")
    assert_same(stored(spark, f"{workspace}/quarantine_files"), con, f"{every} WHERE status <> 'ok'")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_extractions_have_no_problem(spark, workspace, scale):
    con = duck(data_dir(scale))
    ingest.quarantine_extractions(spark, data_dir(scale), workspace=workspace)
    problems = f"SELECT uri FROM ({ingest.QUARANTINE_EXTRACTIONS_SQL})"
    clean = f"SELECT DISTINCT uri FROM text_extractions WHERE uri NOT IN ({problems})"
    assert_same(stored(spark, f"{workspace}/clean_extractions").select("uri"), con, clean)
    assert_same(stored(spark, f"{workspace}/quarantine_extractions"), con, ingest.QUARANTINE_EXTRACTIONS_SQL)


def test_each_reply_is_either_a_graph_or_quarantined_with_a_reason(spark, workspace):
    graphs = ingest.parse_graph_responses(spark, data_dir("odd"), workspace=workspace)
    invalid = stored(spark, f"{workspace}/quarantine_graph_responses")
    assert invalid.where("reason IS NULL").count() == 0
    both = graphs.select("uri", "responded_at").union(invalid.select("uri", "responded_at"))
    assert_same(both, duck(data_dir("odd")), "SELECT DISTINCT uri, responded_at FROM graph_responses")


def test_refresh_stores_histogram_and_outliers(spark, workspace):
    con = duck(data_dir("sf0.01"))
    analytics.analytics_refresh(spark, data_dir("sf0.01"), workspace=workspace)
    for name, sql in [("portfolio", analytics.PORTFOLIO_ANALYSIS_SQL), ("component_histogram", analytics.COMPONENT_HISTOGRAM_SQL),
                      ("outlier_report", analytics.OUTLIER_REPORT_SQL)]:
        assert_same(stored(spark, f"{workspace}/analytics/{name}"), con, sql)


def test_search_view_stores_hits_and_details(spark, workspace):
    con = duck(data_dir("sf0.01"))
    search.search_view(spark, data_dir("sf0.01"), workspace=workspace)
    for name, sql in [("hits", search.SEMANTIC_SEARCH_SQL), ("grouped", search.GROUPED_SEARCH_SQL), ("document_hits", search.DOCUMENT_HITS_SQL)]:
        columns = con.sql(sql).columns
        assert_same(stored(spark, f"{workspace}/search/{name}").select(*columns), con, sql)
