"""The network of component names over all documents, and how central each name is in it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.functions.text import name_key
from docweave.operators.graph import per_graph

DAMPING = 0.85
#: Change within one job, as a share of the total, at which the ranking counts as settled.
PRECISION = 1e-10
#: Steps planned as one job; the result of each job is stored.
STEPS_PER_JOB = 4


def component_names(graphs: DataFrame) -> DataFrame:
    """Every name key (`name_key`) of the graphs' components, once."""
    names = graphs.select(F.explode("components.component_name").alias("name")).select(name_key("name").alias("name_key"))
    return names.filter(F.col("name_key").isNotNull()).distinct()


def name_connections(graphs: DataFrame) -> DataFrame:
    """(`name_a`, `name_b`, `documents`): in how many documents a component of the first name connects to one of
    the second. Targets that name no component of their own document are left out.

    `graphs` has one row per document. Each is reduced to its distinct connections inside the row.
    """
    names = F.transform("components", lambda c: name_key(c["component_name"]))
    links = F.flatten(F.transform("components", lambda c: F.transform(
        F.coalesce(c["connected_to"], F.array().cast("array<string>")),
        lambda t: F.struct(name_key(c["component_name"]).alias("a"), name_key(t).alias("b")))))
    distinct = F.array_distinct(F.filter(links, lambda e: e["a"] != e["b"]))
    graph = F.struct(F.array_distinct(names).alias("names"), distinct.alias("links"))
    known = per_graph(graph, lambda g: F.filter(g["links"], lambda e: F.coalesce(F.array_contains(g["names"], e["b"]), F.lit(False))))
    return (
        graphs.select(F.explode(known).alias("e"))
        .groupBy(F.col("e.a").alias("name_a"), F.col("e.b").alias("name_b")).agg(F.count("*").alias("documents"))
    )


def central_names(names: DataFrame, connections: DataFrame, keep: Callable[[DataFrame], DataFrame], damping: float = DAMPING) -> DataFrame:
    """PageRank of every name: `name_key` and `importance`, which sum to 1.

    Names without a target hand their importance out evenly, as the random restart does. Both only
    scale the result, so a step is one join and one aggregation, and the total is divided out at the end.
    After each job the values are scaled to the total that the settled ones will have, which
    leaves the steps only the differences between names to settle. `keep` stores a frame and returns it for reading.
    """
    totals = keep(connections.groupBy(F.col("name_a").alias("name_key")).agg(F.sum("documents").alias("total")))
    shares = keep(connections.join(totals, F.col("name_a") == F.col("name_key")).select(
        "name_a", "name_b", (damping * F.col("documents") / F.col("total")).alias("share")))
    start = keep(names.join(totals, "name_key", "left").select("name_key", F.col("total").isNotNull().alias("sends"), F.lit(1.0).alias("value")))
    count = start.count()
    value, total = start, 1.0
    while count:
        before = value.select("name_key", F.col("value").alias("before"))
        for _ in range(STEPS_PER_JOB):
            received = value.join(shares, F.col("name_key") == F.col("name_a")).select(
                F.col("name_b").alias("name_key"), F.lit(None).cast("boolean").alias("sends"), (F.col("value") * F.col("share")).alias("value"))
            value = start.unionByName(received).groupBy("name_key").agg(F.max("sends").alias("sends"), F.sum("value").alias("value"))
        value = keep(value)
        total, sent, moved = value.join(before, "name_key").agg(
            F.sum("value"), F.sum(F.when(F.col("sends"), F.col("value")).otherwise(0.0)), F.sum(F.abs(F.col("value") - F.col("before")))).first()
        if moved <= PRECISION * total:
            break
        value = value.withColumn("value", F.col("value") * F.lit(count / (total - damping * sent)))
    return value.select("name_key", (F.col("value") / F.lit(total)).alias("importance"))
