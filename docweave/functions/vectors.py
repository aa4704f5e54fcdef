"""Vector arithmetic as Spark higher-order expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def dot(a: Column | str, b: Column | str) -> Column:
    return F.aggregate(F.zip_with(_c(a), _c(b), lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def norm(a: Column | str) -> Column:
    return F.sqrt(F.aggregate(_c(a), F.lit(0.0), lambda acc, v: acc + v * v))


def all_finite(a: Column | str) -> Column:
    """True when no element is null, NaN or infinite."""
    return F.forall(_c(a), lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))


def cosine_distance(a: Column | str, b: Column | str) -> Column:
    """1 - a.b / (|a| |b|); null when either is null, lengths differ, an element is not finite or a
    norm is zero. For one-off pairs; searches score vectors in batches (`operators.knn`)."""
    a, b = _c(a), _c(b)
    na, nb = norm(a), norm(b)
    ok = a.isNotNull() & b.isNotNull() & (F.size(a) == F.size(b)) & all_finite(a) & all_finite(b)
    return F.when(ok & (na > 0) & (nb > 0), F.lit(1.0) - dot(a, b) / (na * nb))


def blend_vectors(a: Column | str, b: Column | str, weight: float) -> Column:
    """Element-wise weight * a + (1 - weight) * b; null when either is null or lengths differ."""
    a, b = _c(a), _c(b)
    w = float(weight)
    mixed = F.zip_with(a, b, lambda x, y: F.lit(w) * x + F.lit(1.0 - w) * y)
    return F.when(a.isNotNull() & b.isNotNull() & (F.size(a) == F.size(b)), mixed)


def unit_vector(a: Column | str) -> Column:
    """a scaled to length 1; null when a is null, holds a non-finite element or has zero norm.

    The norm enters the element lambda as a second array, so it is computed once per row; a
    column referenced inside the lambda would be evaluated again for every element.
    """
    a = _c(a)
    n = norm(a)
    scaled = F.zip_with(a, F.array_repeat(n, F.size(a)), lambda v, length: v / length)
    return F.when(a.isNotNull() & all_finite(a) & (n > 0), scaled)


def usable_vector(a: Column | str, dim: int) -> Column:
    """True when a has `dim` finite elements and a length other than zero."""
    a = _c(a)
    return a.isNotNull() & (F.size(a) == dim) & all_finite(a) & (norm(a) > 0)
