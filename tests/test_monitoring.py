"""Monitoring jobs agree with their DuckDB restatements and with answers worked out by hand."""

import datetime as dt

import pytest

from docweave.operators.analytics import portfolio_trend
from docweave.operators.monitoring import daily_stage_throughput, extraction_lag
from docweave.plans import monitoring as MO
from tests.conftest import assert_same, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(MO.extraction_lag, MO.EXTRACTION_LAG_SQL),
                                     (MO.daily_stage_throughput, MO.DAILY_STAGE_THROUGHPUT_SQL)],
                         ids=["extraction_lag", "daily_stage_throughput"])
def test_matches_sql(spark, job, sql, scale):
    d = data_dir(scale)
    assert_same(job(spark, d), duck(d), sql)


def day(d, hour=0):
    return dt.datetime(2024, 1, d, hour, tzinfo=dt.timezone.utc)


def test_lag_of_a_few_files(spark):
    pdf = bytearray(b"%PDF-1")
    files = spark.createDataFrame(
        [(f"gs://b/{k}.pdf", pdf, 6, day(1)) for k in "abcd"] + [("gs://b/broken.pdf", None, 0, day(1))],
        "uri string, content binary, size long, modified timestamp")
    extractions = spark.createDataFrame(
        [("gs://b/a.pdf", None, day(1, 2)), ("gs://b/a.pdf", None, day(9)), ("gs://b/b.pdf", "failed", day(1, 1)), ("gs://b/b.pdf", None, day(1, 4)),
         ("gs://b/c.pdf", None, day(1, 10)), ("gs://b/d.pdf", "failed", day(1, 1))],
        "uri string, error string, extracted_at timestamp")
    assert [tuple(r) for r in extraction_lag(files, extractions).collect()] == [("2024-01", 4, 3, 4.0, 10.0)]


def test_throughput_of_a_few_rows(spark):
    extractions = spark.createDataFrame([("a", None, day(1)), ("a", None, day(1)), ("a", "failed", day(1, 5)), ("b", None, day(2))],
                                        "uri string, error string, extracted_at timestamp")
    graphs = spark.createDataFrame([("a", "failed", day(2))], "uri string, error string, generated_at timestamp")
    replies = spark.createDataFrame([("a", None, "{}", day(2)), ("b", None, None, day(2))], "uri string, status string, response string, responded_at timestamp")
    components = spark.createDataFrame([("a", 0, [1.0], day(3)), ("a", 1, None, day(3))], "uri string, component_pos int, function_vector array<double>, embedded_at timestamp")
    contexts = spark.createDataFrame([], "uri string, context_vector array<double>, embedded_at timestamp")
    got = {(r.stage, r.day.day): (r.rows, r.failures, r.uris) for r in daily_stage_throughput(extractions, graphs, replies, components, contexts).collect()}
    assert got == {("extraction", 1): (2, 1, 1), ("extraction", 2): (1, 0, 1), ("graph", 2): (1, 1, 1),
                   ("graph_response", 2): (2, 1, 2), ("component_embedding", 3): (2, 1, 1)}


def test_portfolio_trend_of_a_few_patents(spark):
    counts = spark.createDataFrame([("a", "X", "d", 1), ("b", "X", "d", 2), ("c", "X", "e", 0), ("d", "X", "e", 5)],
                                   "uri string, applicant string, invention_domain string, total_connections long")
    at = spark.createDataFrame([("a", day(1)), ("b", day(2)), ("c", day(2)), ("d", dt.datetime(2023, 12, 31, 23, tzinfo=dt.timezone.utc))],
                               "uri string, extracted_at timestamp")
    assert sorted(tuple(r) for r in portfolio_trend(counts, at).collect()) == [("X", 2023, 1, 5.0), ("X", 2024, 2, 1.5)]
