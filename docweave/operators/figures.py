"""Corpus figures that newly arrived graphs are merged into.

One short row per document holds what its graph adds to the figures. The figures themselves are sums over small
groups: documents and connections per applicant and domain, documents per component count, and components per patent. When a
document gets a new graph, its old row is taken off these sums and its new row added. Nothing else is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.functions.text import thousands
from docweave.operators.analytics import _round2_half_up
from docweave.operators.current import latest_rows
from docweave.operators.graph import component_count, total_connections

#: Name of each set of sums, the columns it is grouped by, which documents count, and the value that is summed besides their number.
SUMS = {
    "portfolios": (["applicant", "invention_domain"], "applicant is not null and invention_domain is not null and total_connections > 0", "total_connections"),
    "sizes": (["num_components"], "num_components is not null", "num_components"),
    "patents": (["patent_id"], "num_components > 0", "num_components"),
}


def document_figures(graphs: DataFrame, extractions: DataFrame) -> DataFrame:
    """What the latest graph of each uri adds to the figures. `graphs` may hold several rows per uri, `extractions` one."""
    measured = graphs.select("uri", "patent_id", "invention_domain", component_count(F.col("components")).alias("num_components"),
                             total_connections(F.col("components")).alias("total_connections"), "generated_at")
    return latest_rows(measured, ["uri"], ["generated_at"]).join(extractions.select("uri", "applicant"), "uri", "left")


def summed(figures: DataFrame, name: str) -> DataFrame:
    """One set of sums, of documents or of `documents` counted before."""
    keys, counted, value = SUMS[name]
    return figures.where(counted).groupBy(*keys).agg(F.count("*").alias("documents"), F.sum(value).alias("total"))


def merged(sums: DataFrame, old: DataFrame, new: DataFrame, name: str) -> DataFrame:
    """The sums after the documents of `old` have been replaced by those of `new`."""
    keys = SUMS[name][0]
    off = summed(old, name).withColumns({"documents": -F.col("documents"), "total": -F.col("total")})
    added = sums.unionByName(off).unionByName(summed(new, name)).groupBy(*keys).agg(F.sum("documents").alias("documents"), F.sum("total").alias("total"))
    return added.where("documents > 0")


def newer_graphs(old: DataFrame, arrived: DataFrame) -> DataFrame:
    """Of the arrived documents' figures, those that are at least as new as the stored ones."""
    before = old.select("uri", F.col("generated_at").alias("before"))
    return arrived.join(before, "uri", "left").where("before is null or generated_at >= before").drop("before")


def portfolios(sums: DataFrame, min_patents: int = 2) -> DataFrame:
    """Applicant portfolios from the sums per applicant and domain."""
    by_applicant = sums.groupBy("applicant").agg(F.count("*").alias("innovation_breadth"), F.sum("documents").alias("total_patents"), F.sum("total").alias("total"))
    return by_applicant.where(F.col("total_patents") >= min_patents).select(
        "applicant", "innovation_breadth", _round2_half_up(F.col("total"), F.col("total_patents")).alias("average_connection_density"), "total_patents")


def outliers(sizes: DataFrame, figures: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Documents with more components than the mean plus `sigmas` deviations."""
    n, x = F.sum("documents"), F.sum("total")
    squares = F.sum(F.col("num_components") * F.col("total"))
    deviation = F.sqrt((squares - x * x / n) / F.nullif(n - 1, F.lit(0)))
    limit = sizes.agg((x / n + sigmas * deviation).alias("limit")).first()["limit"]
    return figures.where(F.col("num_components") > F.lit(limit)).select("uri", "num_components")


def headline(patents: DataFrame) -> DataFrame:
    """Patents and components of the corpus, as numbers and as text."""
    counts = patents.agg(F.count("patent_id").alias("patent_count"), F.coalesce(F.sum("total"), F.lit(0)).alias("component_count"))
    return counts.select("*", thousands("patent_count").alias("patent_count_text"), thousands("component_count").alias("component_count_text"))
