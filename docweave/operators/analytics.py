"""Corpus analytics: complexity distribution, outliers, portfolios and domain summaries.

Corpus-wide statistics (mean and deviation) are computed by one aggregation and used as a
scalar subquery, never through a window without partition, which would move every row into
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.functions.text import applicant_key, file_name, thousands
from docweave.operators.graph import component_count, total_connections
from docweave.operators.ranking import global_rank
from docweave.sources.tables import require_columns


def graph_sizes(graphs: DataFrame) -> DataFrame:
    """(uri, invention_domain, num_components) per graph row; null arrays give a null count.

    Accepts graph rows with `components` or rows that already carry `num_components`.
    """
    if "num_components" in graphs.columns:
        return graphs.select("uri", "invention_domain", "num_components")
    domain = F.col("invention_domain") if "invention_domain" in graphs.columns else F.lit(None).cast("string")
    return graphs.select("uri", domain.alias("invention_domain"), component_count(F.col("components")).alias("num_components"))


def component_counts(graphs: DataFrame) -> DataFrame:
    """The component count of every graph that has components (no uri: a multiset of counts)."""
    return graph_sizes(graphs).filter(F.col("num_components") > 0).select("num_components")


def outlier_cutoff(sizes: DataFrame, sigmas: float = 3.0) -> Column:
    """Scalar: mean + sigmas * sample deviation of the non-null counts (empty graphs count as 0)."""
    stats = sizes.filter(F.col("num_components").isNotNull()).agg(
        (F.avg("num_components") + F.lit(sigmas) * F.stddev_samp("num_components")).alias("cutoff")
    )
    return stats.scalar()


def component_outliers(graphs: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Graphs with strictly more components than the corpus mean plus `sigmas` sample deviations."""
    sizes = graph_sizes(graphs)
    return sizes.filter(F.col("num_components") > outlier_cutoff(sizes, sigmas)).select("uri", "num_components")


def outlier_report(graphs: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """The outliers as a ranked display list, largest first (ties by uri)."""
    out = component_outliers(graphs, sigmas).select(file_name("uri").alias("file_name"), "uri", "num_components")
    return global_rank(out, [F.desc("num_components"), F.asc("uri")]).select("rank", "file_name", "uri", "num_components")


def component_histogram(graphs: DataFrame, bin_width: int = 1, sigmas: float = 3.0) -> DataFrame:
    """Documents per component-count bin, with how many of them are outliers and the bin maximum."""
    sizes = graph_sizes(graphs)
    cutoff = outlier_cutoff(sizes, sigmas)
    n = F.col("num_components")
    return (
        sizes.filter(n > 0)
        .groupBy((F.floor(n / F.lit(bin_width)) * F.lit(bin_width)).cast("long").alias("bin_start"))
        .agg(
            F.count("*").alias("documents"),
            F.count_if(F.coalesce(n > cutoff, F.lit(False))).alias("outlier_documents"),
            F.max(n).alias("max_in_bin"),
        )
    )


def component_histogram_by_domain(graphs: DataFrame, bin_width: int = 1) -> DataFrame:
    """Documents per (domain, component-count bin) for graphs with a domain and components."""
    n = F.col("num_components")
    return (
        graph_sizes(graphs)
        .filter(F.col("invention_domain").isNotNull() & (n > 0))
        .groupBy("invention_domain", (F.floor(n / F.lit(bin_width)) * F.lit(bin_width)).cast("long").alias("bin_start"))
        .agg(F.count("*").alias("documents"))
    )


def outliers_by_domain(graphs: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Outliers judged against their own domain's mean and sample deviation.

    Per-domain statistics are an aggregation (partial per partition, so a large domain is no
    hot spot) joined back on the domain; the statistics table has one row per domain.
    """
    sizes = graph_sizes(graphs).filter(F.col("invention_domain").isNotNull() & F.col("num_components").isNotNull())
    stats = sizes.groupBy("invention_domain").agg(
        F.avg("num_components").alias("domain_mean"), F.stddev_samp("num_components").alias("domain_sd")
    )
    return (
        sizes.join(stats, "invention_domain")
        .filter(F.col("num_components") > F.col("domain_mean") + F.lit(sigmas) * F.col("domain_sd"))
        .select("invention_domain", "uri", "num_components", "domain_mean", "domain_sd")
    )


def connection_counts(current_extractions: DataFrame, current_graphs: DataFrame) -> DataFrame:
    """Per document with known applicant and domain, its total number of connections.

    Both inputs have one row per uri and are already hash-partitioned by uri when they come from
    the current-row aggregation, so the join adds no exchange. Only the `connected_to` leaf of
    the nested graph is read.
    """
    require_columns(current_extractions, ["uri", "applicant"], "current extractions")
    require_columns(current_graphs, ["uri", "invention_domain"], "current graphs")
    ext = current_extractions.select("uri", "applicant").filter(F.col("applicant").isNotNull())
    total = F.col("total_connections") if "total_connections" in current_graphs.columns else total_connections(F.col("components"))
    grp = current_graphs.select("uri", "invention_domain", total.alias("total_connections")).filter(
        F.col("invention_domain").isNotNull())
    return ext.join(grp, "uri").select("uri", "applicant", "invention_domain", "total_connections")


def _round2_half_up(total: Column, n: Column) -> Column:
    """sum / n rounded to 2 decimals, halves away from zero, computed exactly in integers."""
    return F.floor((F.lit(200) * total + n) / (F.lit(2) * n)) / F.lit(100.0)


def _portfolios(counts: DataFrame, key: Column, key_name: str, min_patents: int) -> DataFrame:
    connected = counts.filter(F.col("total_connections") > 0).withColumn(key_name, key)
    connected = connected.filter(F.col(key_name).isNotNull())
    agg = connected.groupBy(key_name).agg(
        F.count_distinct("invention_domain").alias("innovation_breadth"),
        F.sum("total_connections").alias("_sum"),
        F.count("*").alias("total_patents"),
    )
    return agg.filter(F.col("total_patents") >= min_patents).select(
        key_name,
        "innovation_breadth",
        _round2_half_up(F.col("_sum"), F.col("total_patents")).alias("average_connection_density"),
        "total_patents",
    )


def portfolio_analysis(counts: DataFrame, min_patents: int = 2) -> DataFrame:
    """Per exact applicant with at least `min_patents` connected documents: distinct domains,
    mean connections (2 decimals, halves up) and document count. Zero- or null-connection
    documents are dropped before every measure."""
    return _portfolios(counts, F.col("applicant"), "applicant", min_patents)


def portfolio_trend(counts: DataFrame, extracted_at: DataFrame) -> DataFrame:
    """Per applicant and UTC year of the current extraction: connected documents and their mean
    connection count (2 decimals, halves up). Zero- or null-connection documents are left out."""
    year = F.year(F.to_utc_timestamp("extracted_at", F.current_timezone())).alias("year")
    rows = counts.filter(F.col("total_connections") > 0).join(extracted_at.select("uri", year), "uri")
    agg = rows.groupBy("applicant", "year").agg(F.count("*").alias("patents"), F.sum("total_connections").alias("_sum"))
    return agg.select("applicant", "year", "patents",
                      _round2_half_up(F.col("_sum"), F.col("patents")).alias("average_connection_density"))


def portfolio_analysis_normalized(counts: DataFrame, min_patents: int = 2) -> DataFrame:
    """As portfolio_analysis, grouped by the spelling-insensitive applicant key."""
    return _portfolios(counts, applicant_key(F.col("applicant")), "applicant_key", min_patents)


def applicant_domain_matrix(counts: DataFrame) -> DataFrame:
    """Documents per applicant and domain, with the domain's share of the applicant's documents."""
    cells = counts.groupBy("applicant", "invention_domain").agg(F.count("*").alias("patents"))
    # One row per (applicant, domain) after the aggregation, so an applicant's window holds at
    # most one row per domain however many documents it has.
    total = F.sum("patents").over(Window.partitionBy("applicant"))
    return cells.select("applicant", "invention_domain", "patents", (F.col("patents") / total).alias("share"))


def applicant_variants(current_extractions: DataFrame) -> DataFrame:
    """Spelling variants per applicant key: distinct raw names (code-point order) and documents."""
    named = current_extractions.filter(F.col("applicant").isNotNull()).select(
        "uri", "applicant", applicant_key(F.col("applicant")).alias("applicant_key")
    )
    return (
        named.filter(F.col("applicant_key").isNotNull())
        .groupBy("applicant_key")
        .agg(F.array_sort(F.collect_set("applicant")).alias("variants"), F.count_distinct("uri").alias("documents"))
        .select("applicant_key", "variants", F.size("variants").cast("long").alias("variant_count"), "documents")
    )


def corpus_stats(graphs: DataFrame, id_col: str = "patent_id") -> DataFrame:
    """Distinct ids of the graphs with components, and the number of components, also as grouped-digit text.

    `graphs` carries `num_components`; the components themselves are not needed.
    """
    agg = graphs.filter(F.col("num_components") > 0).agg(
        F.count_distinct(id_col).alias("patent_count"), F.coalesce(F.sum("num_components"), F.lit(0)).alias("component_count"))
    return agg.select(
        "patent_count",
        "component_count",
        thousands("patent_count").alias("patent_count_text"),
        thousands("component_count").alias("component_count_text"),
    )


def domain_summary(graphs: DataFrame) -> DataFrame:
    """Per domain: documents with components, their components, and components per document.

    Computed from each graph's component count rather than the exploded table: the same numbers
    without materialising one row per component.
    """
    n = F.col("num_components")
    return (
        graph_sizes(graphs)
        .filter(F.col("invention_domain").isNotNull() & (n > 0))
        .groupBy("invention_domain")
        .agg(F.count("*").alias("documents"), F.sum(n).alias("total_components"))
        .withColumn("mean_components", F.col("total_components") / F.col("documents"))
    )


def domain_connection_density(graphs: DataFrame) -> DataFrame:
    """Per domain: graphs, graphs with connections, and their mean connection count."""
    t = F.col("total_connections") if "total_connections" in graphs.columns else total_connections(F.col("components"))
    g = graphs.filter(F.col("invention_domain").isNotNull()).select("invention_domain", t.alias("t"))
    return g.groupBy("invention_domain").agg(
        F.count("*").alias("documents"),
        F.count_if(F.coalesce(F.col("t") > 0, F.lit(False))).alias("connected_documents"),
        F.avg(F.when(F.col("t") > 0, F.col("t"))).alias("average_connection_density"),
    )
