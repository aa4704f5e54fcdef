"""The vector functions as SQL functions, for users who query the stored tables with `spark.sql`."""

from __future__ import annotations

from pyspark.sql import SparkSession

_FUNCTIONS = [
    """CREATE OR REPLACE TEMPORARY FUNCTION blend_vectors(a ARRAY<DOUBLE>, b ARRAY<DOUBLE>, w DOUBLE)
RETURNS ARRAY<DOUBLE>
COMMENT 'Element-wise w * a + (1 - w) * b; null when either is null or their lengths differ'
RETURN CASE WHEN a IS NOT NULL AND b IS NOT NULL AND size(a) = size(b)
            THEN zip_with(a, b, (x, y) -> w * x + (1 - w) * y) END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION vector_norm(a ARRAY<DOUBLE>)
RETURNS DOUBLE
COMMENT 'Euclidean length'
RETURN sqrt(aggregate(a, 0D, (acc, x) -> acc + x * x))""",
    """CREATE OR REPLACE TEMPORARY FUNCTION cosine_distance(a ARRAY<DOUBLE>, b ARRAY<DOUBLE>)
RETURNS DOUBLE
COMMENT '1 - a.b / (|a| |b|); null for null, unequal-length, non-finite or zero-norm vectors'
RETURN CASE WHEN a IS NOT NULL AND b IS NOT NULL AND size(a) = size(b)
                 AND forall(a, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))
                 AND forall(b, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))
                 AND vector_norm(a) > 0 AND vector_norm(b) > 0
            THEN 1D - aggregate(zip_with(a, b, (x, y) -> x * y), 0D, (acc, v) -> acc + v) / (vector_norm(a) * vector_norm(b)) END""",
]


def register_sql_functions(spark: SparkSession) -> None:
    """Create `blend_vectors`, `vector_norm` and `cosine_distance` as session SQL functions."""
    for statement in _FUNCTIONS:
        spark.sql(statement)
