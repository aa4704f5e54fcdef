"""Hand-made rows for the rules that are easy to get wrong. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from docweave.functions.providers import HashingEmbedder, KeywordTextModel
from docweave.functions.text import applicant_key, strip_ws
from docweave.functions.vectors import blend_vectors
from docweave.operators import analytics as A
from docweave.operators import graph as G
from docweave.operators import models as M
from docweave.operators import search as S
from docweave.operators.files import parse_object_uris, register_pdf_objects
from docweave.operators.formatting import parse_hit_json
from docweave.operators.responses import parse_graph_reply, upsert_graphs
from docweave.schemas import COMPONENTS, KNOWLEDGE_GRAPHS

INDEX = [
    ("a.pdf", 0, "valve", [1.0, 0.0]),
    ("a.pdf", 1, "pump", [4.0, 3.0]),
    ("a.pdf", 2, "seal", [3.0, 4.0]),
    ("b.pdf", 0, "nozzle", [8.0, 6.0]),
    ("b.pdf", 1, "hose", [7.0, 24.0]),
    ("c.pdf", 0, "frame", [0.0, 1.0]),
    ("c.pdf", 1, "lid", [-1.0, 0.0]),
    ("d.pdf", 0, "zero", [0.0, 0.0]),
    ("d.pdf", 1, "short", [1.0]),
    ("d.pdf", 2, "missing", None),
]


@pytest.fixture(scope="module")
def index(spark):
    rows = [(u, p, n, f"{n} function", v) for u, p, n, v in INDEX]
    return spark.createDataFrame(rows, "uri string, component_pos int, component_name string, component_function string, combined_vector array<double>")


@pytest.fixture(scope="module")
def queries(spark):
    return spark.createDataFrame([(1, "q", [1.0, 0.0])], "query_id long, query string, query_vector array<double>")


def names(df):
    return [r["component_name"] for r in df.orderBy("distance", "uri", "component_pos").collect()]


def test_search_defaults(index, queries):
    assert names(S.semantic_search(index, queries)) == ["valve", "pump", "nozzle", "seal", "hose"]


def test_threshold_is_strict(index, queries):
    assert names(S.semantic_search(index, queries, distance_threshold=1.0)) == ["valve", "pump", "nozzle", "seal", "hose"]


def test_top_k_tie_breaks_on_uri(index, queries):
    assert names(S.semantic_search(index, queries, top_k=2)) == ["valve", "pump"]


def test_empty_result_keeps_schema(index, queries):
    out = S.semantic_search(index, queries, distance_threshold=0.0)
    assert out.count() == 0 and out.columns == S.HIT_COLUMNS


def test_grouped_and_detail(index, queries):
    hits = S.semantic_search(index, queries)
    groups = {r["uri"]: r for r in S.grouped_search(hits, per_uri_limit=2).collect()}
    assert groups["a.pdf"]["best_distance"] == 0 and groups["a.pdf"]["hit_count"] == 3
    assert [h["component_name"] for h in groups["a.pdf"]["top_components"]] == ["valve", "pump"]
    assert [h["component_name"] for h in groups["b.pdf"]["top_components"]] == ["nozzle", "hose"]
    top3 = S.semantic_search(index, queries, top_k=3)
    detail = S.document_hits(top3, S.grouped_search(top3)).filter(F.col("uri") == "b.pdf")
    assert names(detail) == ["nozzle"]


def test_similarity_rounds_half_to_even(spark):
    hits = spark.createDataFrame([(1, "gs://b/x/a.pdf", 0, "n", "f", 0.375)], ", ".join(
        ["query_id long", "uri string", "component_pos int", "component_name string", "component_function string", "distance double"]))
    row = S.format_hits(hits).first()
    assert row["similarity"] == 62 and row["file_name"] == "a.pdf"


def _graphs(spark, counts):
    rows = []
    for i, n in enumerate(counts):
        comps = None if n is None else [(f"c{j}", "f", []) for j in range(n)]
        rows.append((f"u{i:03d}", f"p{i}", "d", comps, None, dt.datetime(2025, 1, 1)))
    return spark.createDataFrame(rows, KNOWLEDGE_GRAPHS)


def test_outliers_count_empty_graphs_and_ignore_null(spark):
    g = _graphs(spark, [2] * 19 + [40, 0, None])
    assert [r["num_components"] for r in A.component_outliers(g).collect()] == [40]
    assert A.component_counts(g).count() == 20
    hist = {r["bin_start"]: r for r in A.component_histogram(g).collect()}
    assert hist[40]["outlier_documents"] == 1 and hist[2]["documents"] == 19


def test_no_outlier_below_eleven_rows(spark):
    assert A.component_outliers(_graphs(spark, [2] * 9 + [1000])).count() == 0
    assert A.component_outliers(_graphs(spark, [5])).count() == 0


def test_portfolio_drops_unconnected_documents(spark):
    ext = spark.createDataFrame(
        [("p1", "Acme"), ("p2", "Acme"), ("p3", "Acme"), ("p4", "Acme"), ("p5", "Bolt"), ("p6", "Bolt"), ("p7", None)],
        "uri string, applicant string")
    def comp(links):
        return [("n", "f", l) for l in links]
    graphs = spark.createDataFrame(
        [("p1", "energy", comp([["b", "c"], ["a"]])), ("p2", "optics", comp([["b"], None])), ("p3", "medical", comp([[]])),
         ("p4", None, comp([["b"]])), ("p5", "energy", comp([["b"]])), ("p6", "energy", []), ("p7", "energy", comp([["b"]]))],
        f"uri string, invention_domain string, components {COMPONENTS.simpleString()}")
    counts = {r["uri"]: r["total_connections"] for r in A.connection_counts(ext, graphs).collect()}
    assert counts == {"p1": 3, "p2": 1, "p3": 0, "p5": 1, "p6": None}
    rows = A.portfolio_analysis(A.connection_counts(ext, graphs)).collect()
    assert [(r["applicant"], r["innovation_breadth"], r["average_connection_density"], r["total_patents"]) for r in rows] == [
        ("Acme", 2, 2.0, 2)]


def test_density_rounds_halves_up(spark):
    counts = spark.createDataFrame([("a", "d", 2), ("a", "d", 1)] + [("b", "d", 1)] * 199 + [("b", "d", 2)],
                                   "applicant string, invention_domain string, total_connections long")
    got = {r["applicant"]: r["average_connection_density"] for r in A.portfolio_analysis(counts).collect()}
    assert got == {"a": 1.5, "b": 1.01}


def test_uri_parsing(spark):
    uris = ["gs://b/x/y #1.pdf", "gs://b", "gs://b/", "gs:///x", "http://b/x", None, "GS://b/x"]
    files = spark.createDataFrame([(u,) for u in uris], "uri string")
    rows = {r["uri"]: r for r in parse_object_uris(files).collect()}
    assert rows["gs://b/x/y #1.pdf"]["bucket"] == "b" and rows["gs://b/x/y #1.pdf"]["object_name"] == "x/y #1.pdf"
    assert all(not rows[u]["is_valid"] and rows[u]["error"] for u in uris[1:])


def test_registration_status_order(spark):
    rows = [("gs://b/ok.PDF", b"%PDF-1.7 x"), ("gs://b/none.pdf", None), ("gs://b/empty.pdf", b""),
            ("gs://b/junk.pdf", b"\x00\x01garbage"), ("gs:///bad.pdf", b"%PDF-"), ("gs://b/pic.png", b"%PDF-")]
    files = spark.createDataFrame([(u, "t", 1, dt.datetime(2025, 1, 1), c) for u, c in rows],
                                  "uri string, content_type string, size long, modified timestamp, content binary")
    got = {r["uri"]: (r["status"], r["patent_id"]) for r in register_pdf_objects(files).collect()}
    assert got == {"gs://b/ok.PDF": ("ok", "ok"), "gs://b/none.pdf": ("unreadable", "none"),
                   "gs://b/empty.pdf": ("empty", "empty"), "gs://b/junk.pdf": ("not_pdf", "junk"),
                   "gs:///bad.pdf": ("bad_uri", "bad")}


def test_hit_json_skips_malformed(spark):
    df = spark.createDataFrame([(['{"component_name": "valve", "component_function": "f", "distance": 0.1}', "{oops"],)],
                               "j array<string>")
    hits = parse_hit_json(df, "j").first()["hits"]
    assert [(h["component_name"], h["distance"]) for h in hits] == [("valve", 0.1)]


def test_classifier_reads_answers(spark):
    class Answers:
        def generate(self, prompts, temperature, max_output_tokens):
            out = []
            for p in prompts:
                if p.endswith("boom"):
                    raise RuntimeError("endpoint unavailable")
                out.append({"a": "Yes.", "b": "eyes", "c": "No"}[p[-1]])
            return out

    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "boom")], "id long, text string")
    got = {r["id"]: (r["is_technical"], r["error"]) for r in M.classify_technical(df, "text", Answers()).collect()}
    assert [got[i][0] for i in (1, 2, 3, 4)] == [True, True, False, False]
    assert got[4][1] and got[1][1] is None


def test_prepare_queries(spark):
    q = spark.createDataFrame([(1, ""), (2, " \t\n "), (3, None), (4, "  valve 'x' back\\slash 　")], "query_id long, query string")
    assert [(r["query_id"], r["query"]) for r in S.prepare_queries(q).collect()] == [(4, "valve 'x' back\\slash")]


def test_blend(spark):
    df = spark.createDataFrame([([1.0, 0.0], [0.0, 1.0]), ([1.0], [0.0, 1.0])], "a array<double>, b array<double>")
    got = [r[0] for r in df.select(blend_vectors("a", "b", 0.75)).collect()]
    assert got == [[0.75, 0.25], None]


def test_graph_structure(spark):
    comps = [("Pump ", "f", ["valve", "ghost", None, "pump"]), ("valve", "f", ["PUMP"]), ("  ", "f", None),
             ("valve", "f", []), ("seal", "f", None)]
    g = spark.createDataFrame([("u", comps, None)], f"uri string, components {COMPONENTS.simpleString()}, error string")
    edges = [(r["source_pos"], r["edge_index"], r["target_pos"]) for r in G.component_edges(g).orderBy("source_pos", "edge_index").collect()]
    assert edges == [(0, 0, 1), (0, 1, None), (0, 3, 0), (1, 0, 0)]
    deg = {r["component_pos"]: (r["out_degree"], r["in_degree"]) for r in G.component_degrees(g).collect()}
    assert deg == {0: (3, 2), 1: (1, 1), 2: (0, 0), 3: (0, 1), 4: (0, 0)}
    groups = G.patent_graph_groups(g).first()
    assert (groups["num_components"], groups["num_groups"], groups["largest_group"], groups["isolated"]) == (5, 3, 3, 2)
    problems = {r["problem"]: r["occurrences"] for r in G.graph_quality_report(g).collect()}
    assert problems == {"blank_name": 1, "duplicate_name": 1, "null_target": 1, "self_target": 1, "dangling_target": 1}


def test_version_changes(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    a = [("Pump", "f", None), ("valve", "f", None), ("valve", "f", None)]
    b = [("pump ", "f", None), ("seal", "f", None), ("valve", "f", None)]
    rows = [("u", "p", "d", a, None, t1), ("u", "p", "d", b, None, t2), ("u", "p", "d", b, None, t2),
            ("v", "p", "d", a, None, t1), ("v", "p", "d", list(reversed(a)), None, t2)]
    out = {r["uri"]: r for r in G.graph_version_changes(spark.createDataFrame(rows, KNOWLEDGE_GRAPHS)).collect()}
    assert (out["u"]["versions"], out["u"]["added"], out["u"]["removed"], out["u"]["reordered"]) == (2, ["seal"], ["valve"], False)
    assert (out["v"]["added"], out["v"]["removed"], out["v"]["reordered"]) == ([], [], True)


@pytest.mark.parametrize("reply,valid", [
    ('{"components": []}', True),
    ('  {"invention_domain": "optics", "components": [{"component_name": "a", "connected_to": ["b", null]}], "x": 1}\n', True),
    ('```json\n{"components": []}\n```', False),
    ('{"components": [{"component_name": "a"', False),
    ('{"invention_domain": "optics"}', False),
    ('{"components": [{"connected_to": "b"}]}', False),
    ('{"components": [{"component_name": 5}]}', False),
    ('{"components": [1]}', False),
    ('[{"components": []}]', False),
    (None, False),
])
def test_reply_validation(reply, valid):
    assert (parse_graph_reply(reply, None)["reason"] is None) == valid


def test_reply_wins_tie_and_late_error_wins(spark):
    t = dt.datetime(2025, 1, 1)
    stored = spark.createDataFrame([("u", "p", "d", [("old", None, None)], None, t),
                                    ("v", "p", "d", [("good", None, None)], None, t),
                                    ("v", "p", None, None, "failed", t + dt.timedelta(days=1))], KNOWLEDGE_GRAPHS)
    parsed = spark.createDataFrame([("u", "p", "d2", [("new", None, None)], t)],
                                   f"uri string, patent_id string, invention_domain string, components {COMPONENTS.simpleString()}, responded_at timestamp")
    got = {r["uri"]: r for r in upsert_graphs(None, stored, parsed).collect()}
    assert got["u"]["components"][0]["component_name"] == "new" and got["v"]["error"] == "failed"


def test_applicant_key(spark):
    names_ = ["Straße  GmbH", " STRASSE GMBH", "Straße gmbh", "Café Ltd", "Café LTD", "   ", None]
    df = spark.createDataFrame([(n,) for n in names_], "a string")
    keys = [r[0] for r in df.select(applicant_key("a")).collect()]
    assert keys[:3] == ["strasse gmbh"] * 3 and keys[3] == keys[4] == "café ltd" and keys[5] is None and keys[6] is None


def test_strip_unicode_space(spark):
    assert spark.range(1).select(strip_ws(F.lit(" \t x y \n "))).first()[0] == "x y"


def test_offline_providers_are_deterministic():
    e = HashingEmbedder(64)
    v1, v2 = e.embed(["cooling plate"])[0], HashingEmbedder(64).embed(["Cooling  plate!"])[0]
    assert v1 == v2 and abs(sum(x * x for x in v1) - 1) < 1e-12 and e.embed([""]) == [None]
    assert KeywordTextModel().generate(["Is it technical? Request: thermal valve"]) == ["Yes"]
    assert KeywordTextModel().generate(["Is it technical, scientific or engineering? Request: banana bread"]) == ["No"]


def test_sql_functions(spark):
    from docweave.functions.sql import register_sql_functions

    register_sql_functions(spark)
    row = spark.sql("SELECT blend_vectors(array(1D, 0D), array(0D, 1D), 0.75D) AS b, cosine_distance(array(1D, 0D), array(4D, 3D)) AS d,"
                    " cosine_distance(array(0D, 0D), array(1D, 0D)) AS z, cosine_distance(array(1D), array(1D, 0D)) AS s").first()
    assert row["b"] == [0.75, 0.25] and abs(row["d"] - 0.2) < 1e-12 and row["z"] is None and row["s"] is None


def test_column_cosine_distance(spark):
    from docweave.functions.vectors import cosine_distance

    df = spark.createDataFrame([([1.0, 0.0], [4.0, 3.0]), ([0.0, 0.0], [1.0, 0.0]), ([1.0], [1.0, 0.0]), (None, [1.0]),
                                ([float("nan"), 1.0], [1.0, 1.0])], "a array<double>, b array<double>")
    got = [r[0] for r in df.select(cosine_distance("a", "b")).collect()]
    assert abs(got[0] - 0.2) < 1e-12 and got[1:] == [None, None, None, None]


def test_identical_vectors_tie_exactly(spark):
    """Copies of one vector at many positions must score identically, so ties break on uri."""
    rows = [(f"u{i:04d}.pdf", 0, "n", "f", [0.3, -0.2, 0.5, 0.1] if i % 7 == 0 else [float(i % 5) + 1.0, 0.5, -1.0, 0.25])
            for i in range(700)]
    index = spark.createDataFrame(rows, "uri string, component_pos int, component_name string, component_function string, combined_vector array<double>")
    queries = spark.createDataFrame([(1, "q", [0.3, -0.2, 0.5, 0.1])], "query_id long, query string, query_vector array<double>")
    hits = S.semantic_search(index, queries, top_k=30).orderBy("distance", "uri").collect()
    copies = sorted(u for u, *_ in rows if int(u[1:5]) % 7 == 0)
    assert [h["uri"] for h in hits] == copies[:30]
    assert len({h["distance"] for h in hits}) == 1
