"""Jobs without a SQL restatement, checked against plain-Python brute force over the same files."""

import json
import os
import unicodedata

import pyarrow.parquet as pq
import pytest

from docweave.plans import analytics, ingest
from tests.conftest import data_dir, spark_rows

SCALES = ["sf0.01", "odd"]


def table(d, name):
    return pq.read_table(os.path.join(d, f"{name}.parquet")).to_pylist()


def latest(rows, key, ts):
    best = {}
    for r in rows:
        k = tuple(r[c] for c in key)
        if k not in best or r[ts] > best[k][ts]:
            best[k] = r
    return list(best.values())


WS = "".join(c for c in map(chr, range(0x110000)) if c.isspace())


def nkey(s):
    if s is None:
        return None
    k = s.strip(WS).lower()
    return k or None


def _valid_reply(r):
    if r["status"] is not None or r["response"] is None:
        return None
    try:
        obj = json.loads(r["response"].strip())
    except ValueError:
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("components"), list):
        return None
    if obj.get("invention_domain") is not None and not isinstance(obj["invention_domain"], str):
        return None
    comps = []
    for c in obj["components"]:
        if not isinstance(c, dict):
            return None
        for f in ("component_name", "component_function"):
            if c.get(f) is not None and not isinstance(c[f], str):
                return None
        ct = c.get("connected_to")
        if ct is not None and (not isinstance(ct, list) or any(t is not None and not isinstance(t, str) for t in ct)):
            return None
        comps.append((c.get("component_name"), c.get("component_function"), None if ct is None else tuple(ct)))
    return obj.get("invention_domain"), tuple(comps)


@pytest.mark.parametrize("scale", SCALES)
def test_parse_graph_responses(spark, workspace, scale):
    d = data_dir(scale)
    want = []
    for r in {(r["uri"], r["responded_at"]): r for r in table(d, "graph_responses")}.values():
        parsed = _valid_reply(r)
        if parsed is not None:
            fname = r["uri"].rsplit("/", 1)[-1]
            pid = fname.rsplit(".", 1)[0] if "." in fname else fname
            want.append((r["uri"], pid, parsed[0], parsed[1], r["responded_at"]))
    got = ingest.parse_graph_responses(spark, d, workspace=workspace)
    rows = [(r["uri"], r["patent_id"], r["invention_domain"],
             tuple((c["component_name"], c["component_function"], None if c["connected_to"] is None else tuple(c["connected_to"]))
                   for c in r["components"]), r["responded_at"].replace(tzinfo=None))
            for r in got.collect()]
    want = [(a, b, c, e, t.replace(tzinfo=None)) for a, b, c, e, t in want]
    assert sorted(rows, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_consolidate_text(spark, scale):
    d = data_dir(scale)
    want = {}
    for e in latest(table(d, "text_extractions"), ["uri"], "extracted_at"):
        if e["error"] is None:
            parts = [e["title"], e["abstract"], e["text"], *(e["diagram_descriptions"] or [])]
            want[e["uri"]] = [p for p in parts if p]
    got = {r["uri"]: r["consolidated_text"] for r in ingest.consolidate_text(spark, d).collect()}
    assert set(got) == set(want)
    for uri, parts in want.items():
        text, pos = got[uri], 0
        for p in parts:
            at = text.find(p, pos)
            assert at >= 0 and text[pos:at].strip() == ""
            pos = at + len(p)
        assert text[pos:].strip() == ""


def _akey(s):
    k = " ".join(unicodedata.normalize("NFC", s).casefold().split())
    return k or None


@pytest.mark.parametrize("scale", SCALES)
def test_applicant_variants(spark, scale):
    d = data_dir(scale)
    groups = {}
    for e in latest(table(d, "text_extractions"), ["uri"], "extracted_at"):
        if e["applican"] is not None and _akey(e["applican"]):
            g = groups.setdefault(_akey(e["applican"]), [set(), set()])
            g[0].add(e["applican"])
            g[1].add(e["uri"])
    want = [(k, tuple(sorted(v)), len(v), len(u)) for k, (v, u) in groups.items()]
    assert spark_rows(analytics.applicant_variants(spark, d)) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_portfolio_normalized(spark, scale):
    d = data_dir(scale)
    ext = {e["uri"]: e for e in latest(table(d, "text_extractions"), ["uri"], "extracted_at")}
    per = {}
    for g in latest(table(d, "knowledge_graphs"), ["uri"], "generated_at"):
        e = ext.get(g["uri"])
        if e is None or e["applican"] is None or g["invention_domain"] is None:
            continue
        lists = [c["connected_to"] for c in (g["components"] or []) if c["connected_to"] is not None]
        total = sum(len(x) for x in lists) if lists else None
        key = _akey(e["applican"])
        if total and total > 0 and key:
            per.setdefault(key, []).append((g["invention_domain"], total))
    want = []
    for k, rows in per.items():
        if len(rows) > 1:
            s, n = sum(t for _, t in rows), len(rows)
            want.append((k, len({dm for dm, _ in rows}), round(((200 * s + n) // (2 * n)) / 100.0, 9), n))
    assert spark_rows(analytics.portfolio_analysis_normalized(spark, d)) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_pending_graphs(spark, scale):
    d = data_dir(scale)
    good_graph = {g["uri"] for g in table(d, "knowledge_graphs") if g["error"] is None}
    good_reply = {r["uri"] for r in table(d, "graph_responses") if _valid_reply(r) is not None}
    want = [(e["uri"], e["extracted_at"]) for e in latest(table(d, "text_extractions"), ["uri"], "extracted_at")
            if e["error"] is None and e["text"] is not None and e["text"].strip(WS)
            and e["uri"] not in good_graph and e["uri"] not in good_reply]
    got = sorted((r["uri"], r["extracted_at"].replace(tzinfo=None)) for r in ingest.pending_graphs(spark, d).collect())
    assert got == sorted((u, t.replace(tzinfo=None)) for u, t in want)


@pytest.mark.parametrize("scale", SCALES)
def test_parse_object_uris(spark, scale):
    d = data_dir(scale)
    got = {r["uri"]: (r["bucket"], r["object_name"], r["is_valid"]) for r in ingest.parse_object_uris(spark, d).collect()}
    for f in table(d, "patent_files"):
        u = f["uri"]
        rest = u[5:] if u.startswith("gs://") else None
        ok = rest is not None and "/" in rest and rest.split("/", 1)[0] != "" and rest.split("/", 1)[1] != ""
        assert got[u] == ((rest.split("/", 1)[0], rest.split("/", 1)[1], True) if ok else (None, None, False))
