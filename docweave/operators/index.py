"""The search index: each component's function vector blended with its document's context vector."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.functions.vectors import blend_vectors
from docweave.operators.current import current_context_vectors, latest_rows
from docweave.sources.tables import require_columns


def build_search_index(component_vectors: DataFrame, context_vectors: DataFrame, weight: float = 0.7) -> DataFrame:
    """One row per current component vector whose document has a current context vector.

    combined_vector = weight * function_vector + (1 - weight) * context_vector, not normalised;
    null (row kept) when either is null or lengths differ. Repeated component rows are reduced
    within each partition before any shuffle; a document holding a large share of the rows is
    then split across tasks by adaptive skew-join handling rather than landing in one task.
    """
    require_columns(component_vectors, ["uri", "component_pos", "component_name", "component_function",
                                        "function_vector", "embedded_at"], "component vectors")
    require_columns(context_vectors, ["uri", "context_vector", "embedded_at"], "context vectors")
    comps = latest_rows(component_vectors, ["uri", "component_pos"], ["embedded_at"])
    ctx = current_context_vectors(context_vectors).select("uri", "context_vector")
    return comps.join(ctx, "uri").select(
        "uri",
        "component_pos",
        "component_name",
        "component_function",
        blend_vectors(F.col("function_vector"), F.col("context_vector"), weight).alias("combined_vector"),
    )
