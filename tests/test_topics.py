"""Domains predicted from texts: agreement with known ones, and that a document's own never counts."""

import pytest
from pyspark.sql import functions as F

from docweave.operators.topics import predict_labels
from docweave.plans import upkeep
from docweave.sources.store import StageTable
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_predictions_agree_with_known_domains(spark, workspace, scale):
    rows = upkeep.predict_invention_domains(spark, data_dir(scale), workspace).toPandas()
    known = rows.dropna(subset=["known_domain"])
    assert set(rows.predicted_domain) <= set(known.known_domain) and rows.uri.is_unique and len(known) < len(rows)
    large = known[known.groupby("known_domain").uri.transform("size") >= 20]
    assert scale == "sf0.01" or len(large) > 500
    assert not len(large) or (large.known_domain == large.predicted_domain).mean() >= 0.8
    filled = StageTable(spark, f"{workspace}/document_domains").read()
    assert filled.count() == len(rows) and filled.where("invention_domain is null").count() == 0


def predicted(spark, rows):
    docs = spark.createDataFrame(rows, "uri string, words string, domain string")
    return {r.uri: r.predicted for r in predict_labels(docs, "uri", F.col("words"), "domain").collect()}


def test_a_documents_own_label_plays_no_part(spark):
    rows = [(f"u{k}", "wheel brake" if k % 2 else "leaf root", "cars" if k % 2 else "plants") for k in range(60)]
    before = predicted(spark, rows)
    assert before == {u: d for u, _, d in rows}
    changed = [(u, w, "plants" if u == "u7" else d) for u, w, d in rows]
    assert predicted(spark, changed)["u7"] == "cars"


def test_few_labels(spark):
    assert predicted(spark, [("a", "x", "only"), ("b", None, None), ("c", "", None)]) == {"a": None, "b": "only", "c": "only"}
    assert predicted(spark, [("a", "x", None)]) == {"a": None}
    assert predicted(spark, [("a", "x", "p"), ("b", "y", "q")]) == {"a": "q", "b": "p"}
