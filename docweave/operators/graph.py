"""Operators over the nested component graphs.

A graph is one row per document: `components` is an array of (name, function, connected_to)
structs and edges are names inside `connected_to`. Everything that only needs one document's
graph is computed inside its row with higher-order array functions, so it needs no shuffle;
only corpus-wide counts group across rows.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions.text import name_key, patent_id_from_uri, strip_ws


def _key(c: Column) -> Column:
    """Name as matched inside a graph: trimmed, lower-cased, null when blank."""
    k = F.lower(strip_ws(c))
    return F.when(F.length(k) > 0, k)


def flatten_components(graphs: DataFrame) -> DataFrame:
    """One row per component of each graph row, with its 0-based `component_pos`.

    Null or empty component arrays give no rows. Values are copied unchanged.
    """
    exploded = graphs.select("uri", "patent_id", "invention_domain", F.posexplode("components").alias("pos", "c"))
    return exploded.select(
        "uri",
        "patent_id",
        "invention_domain",
        F.col("pos").cast("int").alias("component_pos"),
        F.col("c.component_name").alias("component_name"),
        F.col("c.component_function").alias("component_function"),
        F.col("c.connected_to").alias("connected_to"),
    )


def component_count(components: Column) -> Column:
    """Number of components; reads only the name leaf of the nested array (nested pruning)."""
    return F.array_size(components.getField("component_name")).cast("long")


def total_connections(components: Column) -> Column:
    """Sum of the lengths of the non-null `connected_to` lists; null when there is none.

    Null elements inside a list, repeated targets and mutual edges all count.
    """
    lists = F.filter(components.getField("connected_to"), lambda x: x.isNotNull())
    total = F.aggregate(lists, F.lit(0).cast("long"), lambda acc, x: acc + F.size(x))
    return F.when(F.size(lists) > 0, total)


def per_graph(graph: Column, body: Callable[[Column], Column]) -> Column:
    """`body(graph)` with `graph` computed once per row, however many elements refer to it."""
    return F.transform(F.array(graph), body)[0]


def component_edges(graphs: DataFrame) -> DataFrame:
    """One row per non-null adjacency element, with its target resolved to a component position.

    `target_pos` is the smallest position whose name matches the target (trimmed, case-blind);
    null for a dangling target. Targets are resolved inside the graph's row, so no list is copied to
    the edges and nothing is joined.
    """
    graph = F.struct(F.transform("components", lambda c: _key(c["component_name"])).alias("keys"), F.col("components"))

    def edges(g: Column) -> Column:
        def of_component(c: Column, i: Column) -> Column:
            def edge(t: Column, j: Column) -> Column:
                hit = F.array_position(g["keys"], _key(t))
                return F.struct(i.cast("int").alias("source_pos"), j.cast("int").alias("edge_index"), c["component_name"].alias("source_name"),
                                t.alias("target_name"), F.when(hit > 0, hit - 1).cast("int").alias("target_pos"))

            return F.transform(F.coalesce(c["connected_to"], F.array().cast("array<string>")), edge)

        return F.flatten(F.transform(g["components"], of_component))

    return graphs.select("uri", F.explode(per_graph(graph, edges)).alias("e")).select("uri", "e.*").filter(F.col("target_name").isNotNull())


def component_degrees(graphs: DataFrame) -> DataFrame:
    """Out-degree (non-null targets) and in-degree (matching targets across the graph) per component."""
    all_targets = F.flatten(F.transform("components", lambda c: F.coalesce(c["connected_to"], F.array().cast("array<string>"))))
    targets = F.filter(F.transform(all_targets, lambda t: _key(t)), lambda t: t.isNotNull())
    graph = F.struct(targets.alias("targets"), F.col("components"))

    def degrees(g: Column) -> Column:
        def of_component(c: Column, i: Column) -> Column:
            own = _key(c["component_name"])
            return F.struct(
                i.cast("int").alias("component_pos"), c["component_name"].alias("component_name"),
                F.coalesce(F.size(F.filter(c["connected_to"], lambda x: x.isNotNull())), F.lit(0)).cast("long").alias("out_degree"),
                F.when(own.isNull(), F.lit(0)).otherwise(F.size(g["targets"]) - F.size(F.array_remove(g["targets"], own))).cast("long").alias("in_degree"),
            )

        return F.transform(g["components"], of_component)

    return graphs.select("uri", F.explode(per_graph(graph, degrees)).alias("d")).select("uri", "d.*")


_GROUPS = T.StructType(
    [
        T.StructField("num_components", T.LongType()),
        T.StructField("num_groups", T.LongType()),
        T.StructField("largest_group", T.LongType()),
        T.StructField("isolated", T.LongType()),
    ]
)


def _graph_groups(names, targets) -> dict:
    """Connected groups of one graph (union-find over at most a few hundred nodes)."""
    n = len(names)
    parent = list(range(n))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    positions: dict[str, list[int]] = {}
    for i, nm in enumerate(names):
        if nm is not None:
            positions.setdefault(nm, []).append(i)
    has_edge = [False] * n
    for i, tl in enumerate(targets):
        if tl is None:
            continue
        for t in tl:
            if t is None:
                continue
            for j in positions.get(t, ()):
                if j != i:
                    has_edge[i] = has_edge[j] = True
                    ri, rj = find(i), find(j)
                    if ri != rj:
                        parent[ri] = rj
    sizes: dict[int, int] = {}
    for i in range(n):
        r = find(i)
        sizes[r] = sizes.get(r, 0) + 1
    return {
        "num_components": n,
        "num_groups": len(sizes),
        "largest_group": max(sizes.values()) if sizes else 0,
        "isolated": sum(1 for e in has_edge if not e),
    }


@F.pandas_udf(_GROUPS)
def _groups_udf(names: pd.Series, targets: pd.Series) -> pd.DataFrame:
    rows = [_graph_groups(list(nm), [None if t is None else list(t) for t in tl]) for nm, tl in zip(names, targets)]
    return pd.DataFrame(rows, columns=[f.name for f in _GROUPS])


def patent_graph_groups(graphs: DataFrame) -> DataFrame:
    """Connected groups of each graph with at least one component.

    Names are matched (trimmed, case-blind) inside the row first, so the Python step only sees
    name keys and target keys; union-find per row is a small helper over Arrow batches.
    """
    g = graphs.filter(F.array_size("components") > 0).select(
        "uri",
        F.transform("components", lambda c: _key(c["component_name"])).alias("names"),
        F.transform("components", lambda c: F.transform(c["connected_to"], lambda t: _key(t))).alias("targets"),
    )
    return g.select("uri", _groups_udf("names", "targets").alias("s")).select("uri", "s.*")


def graph_quality_report(graphs: DataFrame) -> DataFrame:
    """One row per uri and defect kind present, with its number of occurrences.

    The graph's name keys are computed once per row and handed to the per-target lambdas as
    zipped arrays, so a large graph costs one pass over its targets, not one per target.
    """
    comps = F.coalesce(F.col("components"), F.array().cast(graphs.schema["components"].dataType))
    keys = F.transform(comps, lambda c: _key(c["component_name"]))
    nonblank = F.filter(keys, lambda k: k.isNotNull())
    blank = F.size(comps) - F.size(nonblank)
    duplicate = F.size(nonblank) - F.size(F.array_distinct(nonblank))
    lists = F.transform(comps, lambda c: F.coalesce(c["connected_to"], F.array().cast("array<string>")))
    null_target = F.aggregate(lists, F.lit(0), lambda acc, l: acc + F.size(F.filter(l, lambda t: t.isNull())))
    per_component = F.arrays_zip(lists.alias("targets"), keys.alias("own"), F.array_repeat(nonblank, F.size(comps)).alias("names"))

    def count(pred):
        return F.aggregate(
            F.transform(per_component, lambda e: F.size(F.filter(e["targets"], lambda t: t.isNotNull() & pred(e, t)))),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    def is_self(e, t):
        return F.coalesce(e["own"].isNotNull() & (_key(t) == e["own"]), F.lit(False))

    def is_dangling(e, t):
        return ~is_self(e, t) & ~F.coalesce(F.array_contains(e["names"], _key(t)), F.lit(False))

    problems = F.array(
        F.struct(F.lit("error").alias("problem"), F.when(F.col("error").isNotNull(), 1).otherwise(0).alias("n")),
        F.struct(F.lit("no_components").alias("problem"), F.when(F.size(comps) == 0, 1).otherwise(0).alias("n")),
        F.struct(F.lit("blank_name").alias("problem"), blank.alias("n")),
        F.struct(F.lit("duplicate_name").alias("problem"), duplicate.alias("n")),
        F.struct(F.lit("null_target").alias("problem"), null_target.alias("n")),
        F.struct(F.lit("self_target").alias("problem"), count(is_self).alias("n")),
        F.struct(F.lit("dangling_target").alias("problem"), count(is_dangling).alias("n")),
    )
    return (
        graphs.select("uri", F.explode(problems).alias("p"))
        .filter(F.col("p.n") > 0)
        .select("uri", F.col("p.problem").alias("problem"), F.col("p.n").cast("long").alias("occurrences"))
    )


def graph_versions(graphs: DataFrame) -> DataFrame:
    """Distinct good versions (uri, generated_at) with their normalised component names."""
    return (
        graphs.filter(F.col("error").isNull() & F.col("components").isNotNull())
        .select(
            "uri",
            "generated_at",
            F.filter(F.transform("components", lambda c: F.lower(strip_ws(c["component_name"]))), lambda x: x.isNotNull()).alias("names"),
        )
        .dropDuplicates(["uri", "generated_at"])
    )


def graph_version_changes(graphs: DataFrame, versions_table: DataFrame | None = None) -> DataFrame:
    """For uris with two or more good versions, names the latest version added or removed.

    Versions are distinct (uri, generated_at) among rows without error and with components. The
    two newest versions per uri are picked with a per-uri top-2 window (partial limit before the
    shuffle); the name multisets are compared inside the row. Pass `versions_table` (the output
    of `graph_versions`, stored) to read the versions once for both the count and the pick.
    """
    v = versions_table if versions_table is not None else graph_versions(graphs)
    versions = v.groupBy("uri").agg(F.count("*").alias("versions")).filter(F.col("versions") >= 2)
    ranked = v.withColumn("rn", F.row_number().over(Window.partitionBy("uri").orderBy(F.desc("generated_at")))).filter("rn <= 2")
    pair = ranked.groupBy("uri").agg(
        F.max_by(F.when(F.col("rn") == 1, F.col("names")), F.when(F.col("rn") == 1, 1).otherwise(0)).alias("latest"),
        F.max_by(F.when(F.col("rn") == 2, F.col("names")), F.when(F.col("rn") == 2, 1).otherwise(0)).alias("previous"),
    )

    def surplus(a: Column, b: Column) -> Column:
        per_name = F.transform(
            F.array_distinct(a),
            lambda n: F.array_repeat(n, F.greatest(F.lit(0), F.size(F.filter(a, lambda x: x == n)) - F.size(F.filter(b, lambda x: x == n)))),
        )
        return F.array_sort(F.flatten(per_name))

    out = pair.join(versions, "uri").select(
        "uri",
        F.col("versions").cast("long"),
        surplus(F.col("latest"), F.col("previous")).alias("added"),
        surplus(F.col("previous"), F.col("latest")).alias("removed"),
        "latest",
        "previous",
    )
    return out.select(
        "uri",
        "versions",
        "added",
        "removed",
        ((F.size("added") == 0) & (F.size("removed") == 0) & (F.col("latest") != F.col("previous"))).alias("reordered"),
    )


def component_cooccurrence(graphs: DataFrame, min_documents: int = 2) -> DataFrame:
    """Pairs of component names held together by at least `min_documents` documents.

    A pair can only reach the threshold if both names do, so names below it are dropped from
    each document's name set before pairs are formed (the a-priori rule). Pair counts are then
    summed with map-side combine, so common pairs shrink before the shuffle.
    """
    sets = graphs.select(
        "uri",
        F.array_distinct(F.filter(F.transform("components", lambda c: _key(c["component_name"])), lambda k: k.isNotNull())).alias("names"),
    )
    per_doc = sets.select("uri", F.explode("names").alias("name"))
    frequent = per_doc.groupBy("name").agg(F.count("*").alias("docs")).filter(F.col("docs") >= min_documents).select("name")
    kept = per_doc.join(frequent, "name", "left_semi")
    doc_sets = kept.groupBy("uri").agg(F.array_sort(F.collect_list("name")).alias("names"))
    pairs = doc_sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    "names",
                    lambda a, i: F.transform(F.slice("names", i + 2, F.size("names")), lambda b: F.struct(a.alias("name_a"), b.alias("name_b"))),
                )
            )
        ).alias("p")
    )
    return (
        pairs.groupBy(F.col("p.name_a").alias("name_a"), F.col("p.name_b").alias("name_b"))
        .agg(F.count("*").alias("documents"))
        .filter(F.col("documents") >= min_documents)
    )


def component_name_frequency(names: DataFrame) -> DataFrame:
    """Per name key: component rows, distinct documents and distinct domains holding it."""
    return (
        names.select(name_key("component_name").alias("name_key"), "uri", "invention_domain")
        .filter(F.col("name_key").isNotNull())
        .groupBy("name_key")
        .agg(
            F.count("*").alias("components"),
            F.count_distinct("uri").alias("documents"),
            F.count_distinct("invention_domain").alias("domains"),
        )
    )


def top_components_by_domain(names: DataFrame, top: int = 10) -> DataFrame:
    """The `top` name keys held by the most documents within each domain (ties by name key)."""
    counts = (
        names.filter(F.col("invention_domain").isNotNull())
        .select("invention_domain", name_key("component_name").alias("name_key"), "uri")
        .filter(F.col("name_key").isNotNull())
        .groupBy("invention_domain", "name_key")
        .agg(F.count_distinct("uri").alias("documents"))
    )
    w = Window.partitionBy("invention_domain").orderBy(F.desc("documents"), F.asc("name_key"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("long"))
        .filter(F.col("rank") <= top)
        .select("invention_domain", "rank", "name_key", "documents")
    )


def patent_id_mismatches(graphs: DataFrame) -> DataFrame:
    """Graphs whose patent_id differs (exactly) from the id their file name implies."""
    expected = patent_id_from_uri("uri")
    return graphs.select("uri", "patent_id", expected.alias("expected_patent_id")).filter(
        ~F.col("patent_id").eqNullSafe(F.col("expected_patent_id"))
    )
