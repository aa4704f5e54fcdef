"""Physical plans: the shapes the jobs are written to produce."""

import pytest

from docweave.plans import analytics, search
from tests.conftest import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted") and \
        df._jdf.queryExecution().explainString(df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_outliers_use_no_global_window(spark):
    """Statistics come from partial aggregates merged in one task, never from a window over all rows."""
    p = analytics.component_outliers(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "windowspecdefinition" not in p
    lines = p.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "partial_" in lines[i + 1]


@pytest.mark.parametrize("job", [analytics.component_counts, analytics.component_histogram, analytics.component_outliers,
                                 analytics.connection_counts, analytics.portfolio_analysis, analytics.domain_summary,
                                 analytics.domain_connection_density
                                 ])
def test_analytics_stay_in_the_jvm(spark, job):
    p = plan(job(spark, data_dir("sf0.01")))
    assert not any(node in p for node in PYTHON_NODES)


def test_counts_read_only_the_name_leaf(spark):
    text = formatted(analytics.component_counts(spark, data_dir("sf0.01")))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "component_name" in schema and "connected_to" not in schema and "component_function" not in schema


@pytest.mark.parametrize("job", [analytics.corpus_stats])
def test_name_counts_read_no_function_texts(spark, job):
    schemas = [line for line in formatted(job(spark, data_dir("sf0.01"))).splitlines() if "ReadSchema" in line]
    assert schemas and not any("component_function" in s or "connected_to" in s for s in schemas)


def test_connections_read_only_the_adjacency_leaf(spark):
    text = formatted(analytics.connection_counts(spark, data_dir("sf0.01")))
    graph_scan = [line for line in text.splitlines() if "ReadSchema" in line and "components" in line][0]
    assert "connected_to" in graph_scan and "component_name" not in graph_scan


def test_search_scans_the_index_without_pair_joins(spark):
    p = plan(search.semantic_search(spark, data_dir("sf0.01")))
    assert "MapInPandas" in p
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "WindowGroupLimit" in p
