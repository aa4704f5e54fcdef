"""Upkeep of the stored tables, and the jobs that compare applicants, names and components."""

import math
import unicodedata

import numpy as np
import pytest

from docweave.operators import network
from docweave.plans import upkeep
from docweave.plans.tables import Dataset
from docweave.schemas import KNOWLEDGE_GRAPHS
from docweave.sources.store import StageTable
from tests.conftest import assert_same, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job, sql", [
    (upkeep.purge_withdrawn_documents, upkeep.PURGE_WITHDRAWN_DOCUMENTS_SQL),
    (upkeep.export_patent_records, upkeep.EXPORT_PATENT_RECORDS_SQL),
])
def test_jobs_equal_their_sql(spark, workspace, scale, job, sql):
    assert_same(job(spark, data_dir(scale), workspace=workspace), duck(data_dir(scale)), sql)


def test_purged_tables_hold_the_listed_documents_only(spark, workspace):
    d = data_dir("sf0.01")
    report = {r.table_name: r for r in upkeep.purge_withdrawn_documents(spark, d, workspace=workspace).collect()}
    listed = {r.uri for r in Dataset(spark, d).table("patent_files").select("uri").collect()}
    assert set(report) == set(upkeep.DERIVED_TABLES)
    for name, row in report.items():
        left = [r.uri for r in StageTable(spark, f"{workspace}/purged/{name}").read().select("uri").collect()]
        assert len(left) == row.rows_before - row.rows_removed and set(left) <= listed


def test_export_files_hold_the_records(spark, workspace):
    records = upkeep.export_patent_records(spark, data_dir("sf0.001"), workspace=workspace)
    exported = StageTable(spark, f"{workspace}/patent_records_export", "json").read(records.schema)
    assert sorted(r.uri for r in exported.collect()) == sorted(r.uri for r in records.collect())


class Recorder:
    """Answers by a word and notes what it was asked; fails on request."""

    def __init__(self, folder, failing=False):
        self.folder, self.failing = folder, failing

    def generate(self, prompts, temperature, max_output_tokens):
        with open(f"{self.folder}/asked", "a", encoding="utf-8") as f:
            f.writelines(p.rsplit("Request:", 1)[-1].strip().replace("\n", " ") + "\n" for p in prompts)
        if self.failing:
            raise TimeoutError("no answer")
        return ["YES, it is"] * len(prompts)

    def asked(self):
        try:
            with open(f"{self.folder}/asked", encoding="utf-8") as f:
                return set(f.read().splitlines())
        except FileNotFoundError:
            return set()


def test_only_queries_without_a_verdict_are_asked_until_they_have_one(spark, workspace, tmp_path):
    d = data_dir("sf0.01")
    ds = Dataset(spark, d)
    latest = {}
    for r in sorted(ds.table("query_verdicts").collect(), key=lambda r: r.answered_at):
        latest[r.query_id] = r
    texts = {r.query_id: r["query"].strip() for r in ds.table("search_queries").collect() if r["query"] and r["query"].strip()}
    stored = {q: "yes" in latest[q].response.lower() for q in texts if q in latest and latest[q].response is not None and latest[q].error is None}
    runs = []
    for k, failing in enumerate([True, False, False]):
        folder = tmp_path / str(k)
        folder.mkdir()
        model = Recorder(str(folder), failing)
        rows = upkeep.fill_query_verdicts(spark, d, workspace=workspace, model=model).collect()
        assert {r.query_id: r.stored_verdict for r in rows} == {q: stored.get(q) for q in texts}
        runs.append(({r.query_id: r for r in rows}, model.asked()))
    open_queries = set(texts) - set(stored)
    assert open_queries
    (failed, asked), (filled, again), (_, never) = runs
    assert asked == again == {" ".join(texts[q].splitlines()) for q in open_queries} and not never
    assert all("no answer" in failed[q].error and not failed[q].is_technical for q in open_queries)
    assert all(filled[q].error is None and filled[q].is_technical for q in open_queries)
    assert all(filled[q].is_technical == v and filled[q].error is None for q, v in stored.items())


def _latest(rows, at):
    out = {}
    for r in sorted(rows, key=lambda r: r[at]):
        out[r.uri] = r
    return out


def _distance(a, b):
    return 1 - float(a @ b) / (np.linalg.norm(a) * np.linalg.norm(b))


def test_central_names_of_a_small_network(spark, workspace):
    def part(name, *targets):
        return {"component_name": name, "component_function": None, "connected_to": list(targets)}

    # Made-up graphs with blank names, self-connections, repeats and targets that name nothing.
    made = [[part(" Valve", "PUMP", "pump ", "valve", None, "ghost"), part("pump", "Lens")],
            [part("valve", "pump"), part("pump", "valve", "lens"), part("lens"), part(" "), part(None, "valve")], None, []]
    rows = [{"uri": f"u{k}", "components": c} for k, c in enumerate(made)]
    df = spark.createDataFrame(rows, KNOWLEDGE_GRAPHS.__class__([KNOWLEDGE_GRAPHS["uri"], KNOWLEDGE_GRAPHS["components"]]))
    names, links = network.component_names(df), network.name_connections(df)
    assert {tuple(r) for r in links.collect()} == {("valve", "pump", 2), ("pump", "valve", 1), ("pump", "lens", 1)}
    got = {r.name_key: r.importance for r in network.central_names(names, links, StageTable(spark, f"{workspace}/steps").write).collect()}
    rank = {n: 1 / 3 for n in ("valve", "pump", "lens")}
    for _ in range(300):
        even = 0.15 / 3 + 0.85 * rank["lens"] / 3
        rank = {"valve": even + 0.85 * rank["pump"] / 2, "pump": even + 0.85 * rank["valve"], "lens": even + 0.85 * rank["pump"] / 2}
    assert got == pytest.approx(rank, abs=1e-10)
