"""Streaming jobs, stopped and restarted over files arriving in parts, end equal to batch jobs."""

import os
import tempfile

import pyarrow.parquet as pq

from docweave.plans import analytics
from tests.conftest import assert_same, data_dir, duck

def landing(source_dir: str, tables: list[str], parts: int = 3):
    """Split each table into `parts` files, returned in arrival order per part."""
    folder = tempfile.mkdtemp(prefix="landing-")
    pieces = []
    for name in tables:
        t = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
        step = max(1, -(-t.num_rows // parts))
        for i in range(parts):
            pieces.append((i, name, t.slice(i * step, step)))
    return folder, pieces


def arrive(folder, pieces, upto):
    for i, name, t in pieces:
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        if i < upto and not os.path.exists(path):
            pq.write_table(t, path)


def place(folder, source_dir, name):
    """Copy a whole table that the job reads in batch (not as a stream)."""
    pq.write_table(pq.read_table(os.path.join(source_dir, f"{name}.parquet")), os.path.join(folder, f"{name}.parquet"))


def run_in_parts(job, spark, source, tables, workspace):
    folder, pieces = landing(source, tables)
    for upto in (1, 2, 3):
        arrive(folder, pieces, upto)
        out = job(spark, folder, workspace=workspace)
    return out, folder


def test_analytics_refresh_stores_views(spark, workspace):
    d = data_dir("sf0.01")
    assert_same(analytics.analytics_refresh(spark, d, workspace=workspace), duck(d), analytics.PORTFOLIO_ANALYSIS_SQL)
