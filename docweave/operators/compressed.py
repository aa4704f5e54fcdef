"""Vectors in an eighth of their size, and exact search that reads few full vectors.

Each element becomes one byte between the vector's smallest and greatest element. With the largest rounding
error of a row, a search knows between which two values a distance lies. A row whose nearest possible distance is
beyond the k-th farthest possible one can't be among the k nearest. Only the others are scored with their full
vectors, so the answer is exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LEVELS = 255
_CODES = [T.StructField("codes", T.ArrayType(T.ByteType())), *(T.StructField(n, T.DoubleType()) for n in ("low", "step", "max_error"))]


def compress_vectors(rows: DataFrame, keys: list[str], vector_col: str) -> DataFrame:
    """`codes`, `low`, `step` and `max_error` for each row. Element i is restored as low + step * (codes[i] + 128).

    All vectors must be finite and of one length.
    """
    def coded(batches):
        for pdf in batches:
            if len(pdf):
                v = np.vstack(pdf.pop(vector_col)).astype(np.float64)
                low = v.min(axis=1)
                step = v.max(axis=1) / _LEVELS - low / _LEVELS
                with np.errstate(invalid="ignore", divide="ignore"):
                    codes = np.where(step[:, None] > 0, np.rint((v - low[:, None]) / step[:, None]), 0).clip(0, _LEVELS)
                error = np.abs(v - (low[:, None] + step[:, None] * codes)).max(axis=1)
                yield pdf.assign(codes=list((codes - 128).astype(np.int8)), low=low, step=step, max_error=error * (1 + 1e-12))

    return rows.select(*keys, vector_col).mapInPandas(coded, T.StructType([*(rows.schema[k] for k in keys), *_CODES]))


def distance_bounds(codes: np.ndarray, low: np.ndarray, step: np.ndarray, max_error: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest cosine distance that each row can have to each unit vector, as rows x units."""
    restored = low[:, None] + step[:, None] * (codes + 128.0)
    # The full vector lies within this length of the restored one. The margin covers rounding.
    off = (max_error * np.sqrt(codes.shape[1]) + 1e-12 * np.abs(restored).max(axis=1))[:, None]
    length, dots = np.linalg.norm(restored, axis=1)[:, None], restored @ units.T
    shortest = np.maximum(length - off, 1e-300)
    most, least = dots + off, dots - off
    nearest_possible = 1 - most / np.where(most > 0, shortest, length + off)
    farthest_possible = 1 - least / np.where(least > 0, length + off, shortest)
    unknown = length <= off
    return np.where(unknown, 0.0, nearest_possible.clip(0, 2)) - 1e-12, np.where(unknown, 2.0, farthest_possible.clip(0, 2)) + 1e-12


def undecided(compressed: DataFrame, keys: list[str], query_ids: list, units: np.ndarray, k: int, threshold: float, query_key: str) -> DataFrame:
    """(query, keys) of the rows that may be among a query's `k` nearest and nearer than `threshold`.

    `units` holds the queries' unit vectors. One scan. A task drops a row as soon as `k` others of its own are surely nearer.
    """
    fields = [T.StructField(query_key, T.LongType()), *(compressed.schema[c] for c in keys), T.StructField("near", T.DoubleType()), T.StructField("far", T.DoubleType())]

    def kept(batches):
        surely = np.full((k, len(units)), np.inf)
        for pdf in batches:
            if pdf.empty:
                continue
            near, far = distance_bounds(np.vstack(pdf["codes"]), *(pdf[c].to_numpy() for c in ("low", "step", "max_error")), units)
            surely = np.sort(np.vstack([surely, far]), axis=0)[:k]
            row, query = np.nonzero((near <= surely[-1]) & (near < threshold))
            found = pdf[keys].iloc[row]
            yield found.assign(**{query_key: np.asarray(query_ids)[query], "near": near[row, query], "far": far[row, query]})[[f.name for f in fields]]

    found = compressed.mapInPandas(kept, T.StructType(fields))
    by_far = Window.partitionBy(query_key).orderBy("far")
    last = found.withColumn("place", F.row_number().over(by_far)).where(F.col("place") == k).select(query_key, F.col("far").alias("last"))
    return found.join(last, query_key, "left").where(F.col("last").isNull() | (F.col("near") <= F.col("last"))).select(query_key, *keys)
