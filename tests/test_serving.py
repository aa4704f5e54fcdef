"""Search over the stored index, and search from typed text."""

import re

import pytest

from docweave.plans import serving
from docweave.plans.tables import Dataset
from tests.conftest import assert_same, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job, sql", [
    (serving.stored_index_search, serving.STORED_INDEX_SEARCH_SQL),
    (serving.requested_document_hits, serving.REQUESTED_DOCUMENT_HITS_SQL),
    (serving.search_index_freshness, serving.SEARCH_INDEX_FRESHNESS_SQL),
    (serving.search_relevance, serving.SEARCH_RELEVANCE_SQL),
])
def test_jobs_equal_their_sql(spark, scale, job, sql):
    assert_same(job(spark, data_dir(scale)), duck(data_dir(scale)), sql)


def test_invalid_requests_are_stored_with_a_reason(spark, workspace):
    from docweave.sources.store import StageTable

    d = data_dir("sf0.01")
    serving.requested_document_hits(spark, d, workspace=workspace)
    invalid = StageTable(spark, f"{workspace}/invalid_detail_requests").read().collect()
    queries = {r.query_id for r in Dataset(spark, d).table("search_queries").collect() if r["query"] and r["query"].strip()}
    want = {r.request_id for r in Dataset(spark, d).table("detail_requests").collect() if not (r.uri and r.uri.strip()) or r.query_id not in queries}
    assert {r.request_id for r in invalid} == want and all(r.reason for r in invalid)


def test_text_search_finds_functions_that_share_words(spark, workspace):
    d = data_dir("sf0.01")
    hits = serving.text_search(spark, d, workspace=workspace).collect()
    texts = {r.query_id: r["query"] for r in Dataset(spark, d).table("search_queries").collect()}
    index = [r.component_function for r in Dataset(spark, d).current_flat().collect() if r.component_function]

    def long_words(text):
        return set(re.findall(r"[^\W\d_]{4,}", text.lower()))

    def share(query, functions):
        return sum(bool(long_words(query) & long_words(f)) for f in functions) / len(functions)

    nearest = {}
    for h in sorted(hits, key=lambda h: h.distance):
        nearest.setdefault(h.query_id, []).append(h.component_function)
    found = [share(texts[q], f[:5]) for q, f in nearest.items()]
    usual = [share(texts[q], index) for q in nearest]
    assert found and sum(found) >= 2 * sum(usual)
