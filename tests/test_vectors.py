"""Related patents, the cell index and approximate search: exactness, fixed point and recall."""

import numpy as np
import pytest

from docweave.operators import analytics as A
from docweave.plans import search as S
from docweave.plans.tables import Dataset
from tests.conftest import data_dir


def _sets(pdf, key, cols):
    return {k: set(zip(*(g[c] for c in cols))) for k, g in pdf.groupby(key)}


def test_outliers_are_ranked_by_size(spark):
    graphs = Dataset(spark, data_dir("sf0.1")).current_graphs("components")
    want = sorted(A.component_outliers(graphs).collect(), key=lambda r: (-r["num_components"], r["uri"]))
    ranked = A.outlier_report(graphs).orderBy("rank").collect()
    assert [(r["rank"], r["uri"]) for r in ranked] == [(k, r["uri"]) for k, r in enumerate(want, 1)]


def test_tiled_path_equals_broadcast_path(spark):
    from docweave.operators.knn import nearest, pair_counts

    ds = Dataset(spark, data_dir("sf0.01"))
    index, queries = S.search_index(ds), S.prepared_queries(ds)
    args = dict(query_key="query_id", query_vector="query_vector", item_vector="combined_vector",
                item_cols=["uri", "component_pos"], tie_cols=["uri", "component_pos"], k=70, threshold=0.8)
    broadcast = nearest(queries, index, **args).collect()
    tiled = nearest(queries, index, broadcast_limit=0, tile_rows=50, **args).collect()
    key = lambda r: (r["query_id"], r["uri"], r["component_pos"])
    assert sorted(map(key, broadcast)) == sorted(map(key, tiled)) and broadcast
    counts = dict(query_key="query_id", query_vector="query_vector", item_vector="combined_vector", threshold=0.8)
    a = sorted(tuple(r) for r in pair_counts(queries, index, **counts).collect())
    b = sorted(tuple(r) for r in pair_counts(queries, index, broadcast_limit=0, tile_rows=50, **counts).collect())
    assert a == b


def test_nearest_in_a_block_match_brute_force():
    """Single precision only narrows the choice: copies and distances that differ by 1e-9 come in their true order."""
    from docweave.operators.knn import _top

    rng = np.random.default_rng(3)
    items = rng.normal(size=(3000, 8))
    items[1000:1400] = items[0] + rng.normal(size=(400, 8)) * 1e-5
    items[2000:2100] = items[1]
    codes = np.arange(3000) // 5
    norms = np.linalg.norm(items, axis=1)
    for n in (3000, 700, 4):
        q, i, d = _top(items[:50], norms[:50], codes[:50], items[:n], norms[:n], codes[:n], 10, None)
        want = 1 - np.einsum("ij,kj->ik", items[:50], items[:n]) / (norms[:50, None] * norms[None, :n])
        want[codes[:50, None] == codes[None, :n]] = np.inf
        for k in range(50):
            best = np.sort(want[k])[:10]
            assert np.allclose(d[q == k], best[np.isfinite(best)], atol=1e-14, rtol=0)
            assert len(set(i[q == k])) == (q == k).sum() and np.allclose(want[k, i[q == k]], d[q == k], atol=1e-14, rtol=0)
    q, i, d = _top(items[1:2], norms[1:2], None, items, norms, None, 10, None)
    assert i.tolist() == [1, *range(2000, 2009)]
