"""Stage tables: snapshots, incomplete writes and idempotent upserts."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.plans import ingest
from docweave.sources.store import KeyedTable, StageTable
from tests.conftest import data_dir, spark_rows


def test_incomplete_snapshot_is_skipped(spark, workspace):
    path = os.path.join(workspace, "t")
    os.makedirs(os.path.join(path, "v=00000001"))
    table = StageTable(spark, path)
    assert table.read() is None
    table.write(spark.range(3))
    assert table.snapshots() == [2] and table.read().count() == 3
    table.write(spark.range(5))
    assert table.read().count() == 5


def test_graph_upsert_twice_gives_same_table(spark, workspace):
    d = data_dir("odd")
    first = spark_rows(ingest.upsert_knowledge_graphs(spark, d, workspace=workspace))
    second = spark_rows(ingest.upsert_knowledge_graphs(spark, d, workspace=workspace))
    assert first == second and len(first) == len({r[0] for r in first})


def test_keyed_table_merge_and_replace(spark, workspace):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("t", T.LongType()), T.StructField("v", T.StringType())])
    table = KeyedTable(spark, os.path.join(workspace, "b"), "k", buckets=4)
    rows = {}
    for step in range(7):
        batch = [(f"k{(step * 3 + i) % 10}", step, f"v{step}-{i}") for i in range(4)]
        for k, t, v in batch:
            if k not in rows or t >= rows[k][0]:
                rows[k] = (t, v)
        table.merge_latest(spark.createDataFrame(batch, schema), ["k"], ["t"], schema)
        got = {r["k"]: (r["t"], r["v"]) for r in table.read(schema).collect()}
        assert got == rows
    table.replace(spark.createDataFrame([("k1", 99, "new")], schema), schema)
    got = {r["k"]: (r["t"], r["v"]) for r in table.read(schema).collect()}
    assert got["k1"] == (99, "new") and len(got) == len(rows)
    gone = spark.createDataFrame([("k2", 0, "x")], schema)
    table.rewrite(schema, gone, lambda stored, new: stored.join(new.select("k"), "k", "left_anti").filter("false"))
    assert "k2" not in {r["k"] for r in table.read(schema).collect()}


def test_bucket_count_belongs_to_the_table(spark, workspace):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    rows = spark.createDataFrame([(f"k{i}", i) for i in range(20)], schema)
    KeyedTable(spark, f"{workspace}/counted", "k", 4).replace(rows, schema)
    assert KeyedTable(spark, f"{workspace}/counted", "k", 4).read(schema).count() == 20
    with pytest.raises(ValueError, match="bucket_of_4"):
        KeyedTable(spark, f"{workspace}/counted", "k", 8)


def test_an_update_leaves_other_buckets_alone_and_can_be_repeated(spark, workspace):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("t", T.LongType())])
    path = f"{workspace}/inplace"
    table = KeyedTable(spark, path, "k", 8)
    table.replace(spark.createDataFrame([(f"k{i}", 0) for i in range(50)], schema), schema)
    files = {b: set(os.listdir(f"{path}/{b}")) for b in os.listdir(path) if b.startswith("bucket_of_8=")}
    update = spark.createDataFrame([("k7", 1)], schema)
    changed = {f"bucket_of_8={b}" for b in table.buckets_of(update)}
    for _ in range(2):
        table.merge_latest(update, ["k"], ["t"], schema)
        assert {(r.k, r.t) for r in table.read(schema).collect()} == {(f"k{i}", int(i == 7)) for i in range(50)}
    assert {b for b, names in files.items() if set(os.listdir(f"{path}/{b}")) != names} == changed
