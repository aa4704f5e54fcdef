"""Checks over stored vectors: quality classes and components needing re-embedding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.functions.vectors import all_finite, norm

EXPECTED_DIM = 64


def vector_class(v: Column, dim: int = EXPECTED_DIM) -> Column:
    """First class that applies: null, wrong_length, nonfinite, zero, non_unit; null when good."""
    return (
        F.when(v.isNull(), "null_vectors")
        .when(F.size(v) != dim, "wrong_length")
        .when(~all_finite(v), "nonfinite")
        .when(F.forall(v, lambda x: x == 0), "zero_vectors")
        .when(F.abs(norm(v) - 1.0) > 1e-6, "non_unit")
    )


def vector_quality(df: DataFrame, source: str, vector_col: str, dim: int = EXPECTED_DIM) -> DataFrame:
    cls = vector_class(F.col(vector_col), dim)
    return df.select(cls.alias("c")).agg(
        F.lit(source).alias("source"),
        F.count("*").alias("rows"),
        *[F.count_if(F.col("c") == name).alias(name) for name in
          ("null_vectors", "wrong_length", "nonfinite", "zero_vectors", "non_unit")],
    )


def stale_embeddings(flat: DataFrame, current_vectors: DataFrame, dim: int = EXPECTED_DIM) -> DataFrame:
    """Current components whose stored vector is missing, from another text, or unusable."""
    vec = current_vectors.select("uri", "component_pos", F.col("component_function").alias("_f"), "function_vector",
                                 F.lit(True).alias("_has"))
    j = flat.join(vec, ["uri", "component_pos"], "left")
    same = F.coalesce(F.col("component_function") == F.col("_f"), F.lit(False))
    reason = (
        F.when(F.col("_has").isNull(), "missing")
        .when(~same, "changed")
        .when(F.col("function_vector").isNull() | (F.size("function_vector") != dim), "bad_vector")
    )
    return j.select("uri", "component_pos", "component_name", "component_function", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )
