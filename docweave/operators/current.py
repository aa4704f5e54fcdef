"""Current rows: the newest row per key of an append-only stage table.

Model outputs are landed as they come back, so a document can have repeats and later
regenerations. Every downstream job works on the current row per key. The choice uses one
aggregation with map-side combine (`max_by` over a struct of the needed columns), so a key that
holds a large share of the rows is reduced within each partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per `keys`: the row with the greatest `order` (compared left to right).

    Rows that tie on keys and order must be equal for the result to be unique; the stage tables
    guarantee that (copies share their timestamp).
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*[F.col(c) for c in df.columns]), F.struct(*order_cols)).alias("_latest"))
        .select("_latest.*")
    )


def current_graphs(graphs: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The current graph per uri: the knowledge-graph row with the greatest generated_at."""
    cols = list(dict.fromkeys(["uri", *(columns or graphs.columns), "generated_at"]))
    return latest_rows(graphs.select(*cols), ["uri"], ["generated_at"])


def current_extractions(extractions: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The current extraction per uri (greatest extracted_at), with `applican` renamed `applicant`."""
    cols = list(dict.fromkeys(["uri", *(columns or extractions.columns), "extracted_at"]))
    cur = latest_rows(extractions.select(*cols), ["uri"], ["extracted_at"])
    return cur.withColumnRenamed("applican", "applicant") if "applican" in cur.columns else cur


def current_component_vectors(component_vectors: DataFrame) -> DataFrame:
    """Per (uri, component_pos) the component-embedding row with the greatest embedded_at."""
    return latest_rows(component_vectors, ["uri", "component_pos"], ["embedded_at"])


def current_context_vectors(context_vectors: DataFrame) -> DataFrame:
    """Per uri the context-embedding row with the greatest embedded_at."""
    return latest_rows(context_vectors, ["uri"], ["embedded_at"])
