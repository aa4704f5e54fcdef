"""Display helpers re-aimed as table operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_HIT_TEXT = T.StructType(
    [
        T.StructField("component_name", T.StringType()),
        T.StructField("component_function", T.StringType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("_corrupt", T.StringType()),
    ]
)


def parse_hit_json(df: DataFrame, col: str, out_col: str = "hits") -> DataFrame:
    """Parse an array of JSON hit objects into an array of (name, function, distance) records.

    Items that are not a well-formed JSON object of that shape are skipped, not turned into
    rows of nulls; null arrays stay null. Parsing happens inside the row, with no Python.
    """
    parsed = F.transform(
        F.col(col), lambda s: F.from_json(s, _HIT_TEXT, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    )
    good = F.filter(parsed, lambda h: h.isNotNull() & h["_corrupt"].isNull()
                    & (h["component_name"].isNotNull() | h["component_function"].isNotNull() | h["distance"].isNotNull()))
    hits = F.transform(
        good,
        lambda h: F.struct(h["component_name"].alias("component_name"), h["component_function"].alias("component_function"),
                           h["distance"].alias("distance")),
    )
    return df.withColumn(out_col, hits)
