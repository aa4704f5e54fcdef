"""Learned text vectors: how much of the corpus they hold, and search without shared words."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from docweave.operators import text_vectors as V
from docweave.plans import build, serving
from docweave.plans.tables import Dataset
from tests.conftest import data_dir


def weights(texts):
    """Documents by words, from the definition."""
    counts = [Counter(w.lower() for w in re.findall(r"[^\W\d_]+", t) if w.isalpha()) for t in texts]
    words = sorted(set().union(*counts))
    n = np.array([[c[w] for w in words] for c in counts], float)
    a = n * np.log(len(texts) / (n > 0).sum(0))
    length = np.linalg.norm(a, axis=1, keepdims=True)
    return np.divide(a, length, out=np.zeros_like(a), where=length > 0), words


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_vectors_hold_what_the_best_directions_can(spark, workspace, scale):
    got = {r.uri: np.array(r.vector) for r in build.learn_text_vectors(spark, data_dir(scale), workspace).collect()}
    docs = Dataset(spark, data_dir(scale)).current_extractions("title", "abstract", "text", "error").where("error is null").toPandas().set_index("uri")
    assert set(got) == set(docs.index)
    texts = ["\n".join(t for t in (r.title, r.abstract, r.text) if t) for r in docs.itertuples()]
    a, words = weights(texts)
    most = (np.linalg.svd(a, compute_uv=False)[:64] ** 2).sum()
    held = sum((v ** 2).sum() for v in got.values())
    assert 0.97 * most <= held <= most * (1 + 1e-9)
    directions = build.stored_directions(spark, workspace)
    assert np.allclose(directions.basis.T @ directions.basis, np.eye(64), atol=1e-9)
    basis = np.zeros((len(words), 64))
    basis[[words.index(w) for w in directions.words]] = directions.basis
    assert np.allclose(a @ basis, np.stack([got[u] for u in docs.index]), atol=1e-9)
    same = directions.embed([texts[3], None, "", "0 ?"])
    assert np.allclose(same[0], got[docs.index[3]], atol=1e-9) and same[1:] == [None] * 3


def test_words_are_counted_in_their_documents_row(spark):
    # Texts made up for the test; keys repeat or are missing.
    texts = [("a", "Pump pump, VALVE2valve"), ("a", "pump"), (None, "Été été-x"), ("b", None), ("c", "1 2"), ("d", "İç gear"), *((str(k), f"gear {'cog ' * k}") for k in range(700))]
    counted = V.counted_words(spark.createDataFrame(texts, "uri string, text string").coalesce(1), "uri", F.col("text"))
    assert "Exchange" not in counted._jdf.queryExecution().executedPlan().toString()
    got = [(r.uri, {e.word: e.n for e in r.entries}) for r in counted.orderBy("row").collect()]
    assert got == [(k, dict(Counter(w.lower() for w in re.findall(r"[^\W\d_]+", t or "")))) for k, t in texts]


def test_directions_are_stored_without_arrow(spark, workspace):
    setting = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        vectors = build.learn_text_vectors(spark, data_dir("sf0.001"), workspace)
        assert vectors.count() > 0 and build.stored_directions(spark, workspace).basis.shape[1] == 64
    finally:
        spark.conf.set(setting, before)


def test_singular_values_of_a_small_matrix(spark, workspace):
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice([f"w{chr(97 + i)}{chr(97 + j)}" for i in range(8) for j in range(5)], 20)) for _ in range(60)]
    docs = spark.createDataFrame([(str(k), t) for k, t in enumerate(texts)], "uri string, text string")
    vectors, _ = V.learn(docs, "uri", F.col("text"), workspace, dim=10, passes=12)
    got = np.linalg.svd(np.array([r.vector for r in vectors.collect()]), compute_uv=False)
    assert np.allclose(got, np.linalg.svd(weights(texts)[0], compute_uv=False)[:10], rtol=0.01)
    assert V.learn(docs.limit(0), "uri", F.col("text"), f"{workspace}/none")[0].count() == 0


def test_search_finds_a_subject_without_a_shared_word(spark, workspace):
    # Made-up corpus: cars are written about with "motor" or "engine", never both, but with the same other words.
    other = ["wheel brake fuel", "petal leaf root", "note chord tune"]
    texts = [f"{name} {' '.join(np.random.default_rng(k).permutation(o.split()))} part" for k in range(40) for name, o in zip(("motor" if k % 2 else "engine", "flower", "song"), other)]
    docs = spark.createDataFrame([(str(k), t) for k, t in enumerate(texts)], "uri string, text string")
    _, embedder = V.learn(docs, "uri", F.col("text"), workspace, dim=3)
    parts = [("a", "engine"), ("b", "flower"), ("c", "song")]
    index = spark.createDataFrame([(u, 0, u, f, v) for (u, f), v in zip(parts, embedder.embed([f for _, f in parts]))],
                                  "uri string, component_pos int, component_name string, component_function string, combined_vector array<double>")
    hits = serving.search_text(index, spark.createDataFrame([(1, "motor")], "query_id long, query string"), embedder).collect()
    assert min(hits, key=lambda h: h.distance).component_function == "engine" and min(h.distance for h in hits) < 0.1
