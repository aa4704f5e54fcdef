"""Typed access to the stored tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators import current
from docweave.operators.graph import component_count, flatten_components, total_connections
from docweave.sources.shipping import ship_package
from docweave.sources.tables import read_table


class Dataset:
    """The landed tables of one dataset folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir
        ship_package(spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)

    def current_graphs(self, *columns: str, only: DataFrame | None = None) -> DataFrame:
        """Current graph per uri; with `only` (a frame of uris), just for those documents.

        Restricting the landed rows before the current-row aggregation gives the same rows for
        those uris while the aggregation touches only them.
        """
        graphs = self.table("knowledge_graphs")
        if only is not None:
            graphs = graphs.join(only.select("uri").distinct(), "uri", "left_semi")
        return current.current_graphs(graphs, list(columns) or None)

    def current_graph_measures(self, *measures: str) -> DataFrame:
        """(uri, invention_domain, *measures) of the current graph per uri.

        The measures (`num_components`, `total_connections`, `patent_id`) are computed on every landed row
        before the current row is chosen (copies share their timestamp, so this is the same
        result); the scan then reads only the nested leaves they need.
        """
        exprs = {
            "patent_id": F.col("patent_id"),
            "num_components": component_count(F.col("components")),
            "total_connections": total_connections(F.col("components")),
        }
        kg = self.table("knowledge_graphs")
        cols = [F.col("uri"), F.col("generated_at"), F.col("invention_domain")] + [exprs[m].alias(m) for m in measures]
        return current.latest_rows(kg.select(*cols), ["uri"], ["generated_at"]).drop("generated_at")

    def current_extractions(self, *columns: str, only: DataFrame | None = None) -> DataFrame:
        """Current extraction per uri; with `only` (a frame of uris), just for those documents."""
        extractions = self.table("text_extractions")
        if only is not None:
            extractions = extractions.join(only.select("uri").distinct(), "uri", "left_semi")
        return current.current_extractions(extractions, list(columns) or None)

    def current_component_names(self) -> DataFrame:
        """(uri, invention_domain, component_name): one row per component of the current graphs.

        Only names are read and carried through the current-row aggregation, no function texts.
        """
        names = self.table("knowledge_graphs").select("uri", "generated_at", "invention_domain", F.col("components.component_name").alias("names"))
        return current.latest_rows(names, ["uri"], ["generated_at"]).select("uri", "invention_domain", F.explode("names").alias("component_name"))

    def current_flat(self) -> DataFrame:
        return flatten_components(self.current_graphs("patent_id", "invention_domain", "components"))
