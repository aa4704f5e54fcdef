"""Compressed vectors: their error, the distances they allow, and exact answers from few full vectors."""

import numpy as np
import pytest

from docweave.operators import compressed as C
from docweave.plans import serving
from docweave.plans.tables import Dataset
from docweave.sources.store import StageTable
from tests.conftest import data_dir, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_compressed_index_answers_like_the_full_one(spark, workspace, scale, monkeypatch):
    monkeypatch.setattr(serving, "FOLDER_ROWS", 50)
    d = data_dir(scale)
    rows = serving.compress_search_index(spark, d, workspace).toPandas()
    index = Dataset(spark, d).table("search_index").toPandas()
    vectors = {(r.uri, r.component_pos): np.array(r.combined_vector, float) for r in index.itertuples() if r.combined_vector is not None}
    for r in rows.itertuples():
        v = vectors.pop((r.uri, r.component_pos))
        error = np.abs(r.low + r.step * (np.asarray(r.codes, int) + 128) - v).max()
        assert error <= r.max_error <= np.ptp(v) / 500 + 1e-12 * np.abs(v).max()
    assert not any(len(v) == 64 and np.isfinite(v).all() and v.any() for v in vectors.values())
    got = spark_rows(StageTable(spark, f"{workspace}/compressed_index_hits").read())
    assert got == spark_rows(serving.stored_index_search(spark, d)) and got


def test_bounds_hold_the_true_distance():
    rng = np.random.default_rng(3)
    v = np.vstack([rng.normal(size=(300, 64)), rng.normal(0, 1e-9, (5, 64)) + 5, np.full((1, 64), 3.0), rng.normal(size=(5, 64)) * 1e9])
    units = np.vstack([rng.normal(size=(7, 64)), v[:2]])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    low, step = v.min(1), np.ptp(v, axis=1) / 255
    codes = np.where(step[:, None] > 0, np.rint((v - low[:, None]) / np.where(step > 0, step, 1)[:, None]), 0) - 128
    error = np.abs(low[:, None] + step[:, None] * (codes + 128) - v).max(1)
    near, far = C.distance_bounds(codes, low, step, error, units)
    true = 1 - v @ units.T / np.linalg.norm(v, axis=1, keepdims=True)
    assert (near <= true).all() and (true <= far).all()
    assert (far - near)[:300].mean() < 0.05


def test_few_rows_stay_undecided(spark, workspace):
    # Made-up vectors in 3,000 rows; each of the queries has 70 rows near it.
    rng = np.random.default_rng(4)
    v = rng.normal(size=(3000, 64))
    units = np.eye(64)[:3]
    v[:210] = np.repeat(units, 70, axis=0) * 20 + rng.normal(size=(210, 64))
    rows = spark.createDataFrame([(f"p{k}", k, x.tolist()) for k, x in enumerate(v)], "uri string, component_pos int, combined_vector array<double>")
    small = C.compress_vectors(rows, ["uri", "component_pos"], "combined_vector")
    left = C.undecided(small, ["uri", "component_pos"], [5, 6, 7], units, 70, 0.8, "query_id").collect()
    assert {(r.query_id, r.component_pos) for r in left} >= {(5 + k // 70, k) for k in range(210)} and len(left) <= 230
