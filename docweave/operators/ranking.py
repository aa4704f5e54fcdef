"""A global 1-based rank without funnelling rows through one task.

A window with no partition moves every row to a single task. Here the rows are range-partitioned
on the sort key, numbered inside each partition, and shifted by the sizes of the partitions
before them; only one count per partition (a table of partition-count rows) is gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add `rank_col`, the 1-based position of each row in `order` (which must be a total order)."""
    parts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ordered = df.repartitionByRange(int(parts), *order).sortWithinPartitions(*order)
    ordered = ordered.withColumn("_part", F.spark_partition_id())
    schema = T.StructType(ordered.schema.fields + [T.StructField("_local", T.LongType())])

    def number(batches):
        seen = 0
        for pdf in batches:
            pdf["_local"] = pd.RangeIndex(seen + 1, seen + 1 + len(pdf))
            seen += len(pdf)
            yield pdf

    numbered = ordered.mapInPandas(number, schema)
    sizes = numbered.groupBy("_part").agg(F.max("_local").alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset")
    )
