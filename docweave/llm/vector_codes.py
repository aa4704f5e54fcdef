"""Vector compression: each vector becomes a few bytes, one for each of its parts.

A vector is cut into equal parts, and each part is replaced by the number of the nearest entry in that
part's codebook. The codebooks are refined in rounds: every part goes to its nearest entry, and every entry
moves to the mean of its parts.

Most comparisons of later rounds are avoided by bounds. The entries of a codebook form groups. For each
part and group the table keeps a lower bound on the distance to the group's entries, with the number of
the round in which it was measured. All codebooks so far are kept. An entry has moved, since that round, by the
distance between its place then and now, which is never more than the sum of its single moves. So the old
bound less the largest such distance in the group still holds, and only groups that may contain a nearer
entry are measured again. The result is the same as if every entry had been compared.

All arithmetic is on whole numbers: a component x counts as floor(`SCALE` * x), and means are rounded down.
Ties go to the lower entry.

Rows are left out when the vector is null, or holds a null, infinite or NaN component, or has another length
than most vectors (of equally frequent lengths the smallest counts; it must divide into the parts). Components beyond
`LARGEST` count as that value. Where ids repeat, each row has a code of its own. With fewer rows than entries, a
codebook has one entry per row. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.shared import stored
from docweave.sources.shipping import ship_package

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Largest component, times SCALE, that squared distances can be computed of in 64 bits.
LARGEST = 1 << 27
#: Entries whose distances share one bound.
GROUP_ENTRIES = 8
# Up to this size, sums of squared components are exact as floating-point numbers too, which multiply faster.
_EXACT_FLOAT = 1 << 20


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between all rows of two integer arrays."""
    if max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)) <= _EXACT_FLOAT:
        p, e = points.astype(np.float64), entries.astype(np.float64)
        return ((p * p).sum(1)[:, None] - 2 * (p @ e.T) + (e * e).sum(1)).astype(np.int64)
    return np.stack([((points - e) ** 2).sum(1) for e in entries], axis=1)


class Bounds:
    """Per row and group of entries: a lower bound on the distance, and the round it was measured in."""

    def __init__(self, low: np.ndarray, stamp: np.ndarray):
        self.low, self.stamp = low, stamp

    @staticmethod
    def none(rows: int, entries: int) -> Bounds:
        groups = -(-entries // GROUP_ENTRIES)
        return Bounds(np.zeros((rows, groups), np.int64), np.full((rows, groups), -1, np.int64))


def nearest(points: np.ndarray, history: list[np.ndarray], codes: np.ndarray | None, bounds: Bounds) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest entry of the last codebook in `history` and its squared distance, for each point.

    `codes` are the entries chosen in the round before. Updates `bounds`. Also returns how many distances were computed.
    """
    book, now = history[-1], len(history) - 1
    best = np.full(len(points), np.iinfo(np.int64).max)
    chosen = np.zeros(len(points), np.int64)
    groups = range(bounds.low.shape[1])
    measured = 0

    def measure(rows: np.ndarray, g: int) -> None:
        nonlocal measured
        first = g * GROUP_ENTRIES
        distances = squared_distances(points[rows], book[first:first + GROUP_ENTRIES])
        measured += distances.size
        entry = distances.argmin(1)
        least = distances[np.arange(len(rows)), entry]
        entry += first
        closer = (least < best[rows]) | ((least == best[rows]) & (entry < chosen[rows]))
        best[rows[closer]], chosen[rows[closer]] = least[closer], entry[closer]
        # Rounded down, with room for the square root's own error.
        bounds.low[rows, g] = np.maximum(np.floor(np.sqrt(least.astype(np.float64)) * (1 - 1e-12)), 0)
        bounds.stamp[rows, g] = now

    own = codes // GROUP_ENTRIES if codes is not None else np.full(len(points), -1)
    for g in groups:
        rows = np.nonzero(own == g)[0]
        if len(rows):
            measure(rows, g)
    for g in groups:
        entries = slice(g * GROUP_ENTRIES, (g + 1) * GROUP_ENTRIES)
        moved = [np.sqrt(((book[entries] - old[entries]) ** 2).sum(1).max().astype(np.float64)) for old in history]
        moved = np.ceil(np.array(moved) * (1 + 1e-12)).astype(np.int64)
        still = bounds.low[:, g] - moved[bounds.stamp[:, g]]
        ruled_out = (bounds.stamp[:, g] >= 0) & (still > 0) & (still * still > best)
        rows = np.nonzero(~ruled_out & (own != g))[0]
        if len(rows):
            measure(rows, g)
    return chosen, best, measured


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    flat = values.reshape(len(values), -1)
    offsets = np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.ravel(), kind))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.int64)


def _assign(history: list[np.ndarray], first: bool):
    """One round: `history[t][part]` is the part's codebook in round t. Input ends in point, codes, low, stamp."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, _ = history[0].shape
        for b in (x for x in batches if len(x)):
            *others, points, codes, low, stamp = b.columns
            cut = np.split(_matrix(points), parts, axis=1)
            before = None if first else _matrix(codes)
            state = [Bounds.none(len(b), entries) for _ in cut] if first else [
                Bounds(*x) for x in zip(np.split(_matrix(low), parts, axis=1), np.split(_matrix(stamp), parts, axis=1))]
            found = [nearest(x, [h[p] for h in history], None if first else before[:, p], state[p]) for p, x in enumerate(cut)]
            yield pa.RecordBatch.from_arrays([
                *others, points, _lists(np.stack([f[0] for f in found], 1), pa.int32()),
                _lists(np.concatenate([s.low for s in state], 1), pa.int32()), _lists(np.concatenate([s.stamp for s in state], 1), pa.int32()),
                pa.array(sum(f[1] for f in found), pa.int64()),
            ], names=[*b.schema.names, "error"])

    return run


def _sums(parts: int, entries: int, width: int):
    """Sums of the parts at each entry, by place in the flattened codebooks; counts follow behind."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for b in (x for x in batches if len(x)):
            points, codes = _matrix(b.column(0)).reshape(len(b), parts, width), _matrix(b.column(1))
            for p in range(parts):
                # Exact: a batch's sums stay far below 2^53.
                for k in range(width):
                    total[p, :, k] += np.bincount(codes[:, p], points[:, p, k], entries).astype(np.int64)
                total[p, :, width] += np.bincount(codes[:, p], minlength=entries)
        flat = total.ravel()
        at = np.nonzero(flat)[0]
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(flat[at])], names=["place", "total"])

    return run


def whole_numbers(vectors: DataFrame, vector_col: str, parts: int = PARTS) -> DataFrame:
    """The usable rows of `vectors` with `point`, the vector as whole numbers."""
    values = F.col(vector_col)
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.where(values.isNotNull() & sound & (F.size(values) > 0))
    length = (usable.groupBy(F.size(vector_col).alias("n")).count().where(F.col("n") % parts == 0)
              .orderBy(F.desc("count"), "n").select("n").first())
    usable = usable.where(F.size(vector_col) == (length.n if length else 0))
    limit = float(LARGEST)
    return usable.withColumn("point", F.transform(values, lambda x: F.floor(F.greatest(F.lit(-limit), F.least(F.lit(limit), x.cast("double") * SCALE))).cast("int")))


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: Sequence[str] = (),
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Returns the codes and the final codebooks (part, entry, component), in whole numbers.

    The codes have one row per usable vector: the id, the columns named in `keep`, `codes` (one entry number per
    part) and `error`, the squared distance between the vector and what its codes stand for. The codebooks start as the
    vectors with the smallest ids (nulls last). Only the codebooks and sums of their size reach the driver.
    """
    ship_package(vectors.sparkSession)
    empty = F.array().cast("array<int>")
    named = [F.col(id_col).alias("id"), *(F.col(c).alias(f"keep{k}") for k, c in enumerate(keep))]
    state = whole_numbers(vectors.select(*named, F.col(vector_col).alias("vector")), "vector", parts).drop("vector")
    state = state.select("*", empty.alias("codes"), empty.alias("low"), empty.alias("stamp"))
    start = state.select("point", "id").orderBy(F.col("id").asc_nulls_last(), "point").limit(entries).collect()
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in state.schema) + ", error long"
    names = [id_col, *keep]

    def result(rows: DataFrame) -> DataFrame:
        return rows.select(*(F.col(f"`{f.name}`").alias(n) for f, n in zip(state.schema, names)), "codes", "error")

    if not start:
        return result(vectors.sparkSession.createDataFrame([], schema)), np.zeros((parts, 0, 0), np.int64)
    book = np.array([r.point for r in start], np.int64).reshape(len(start), parts, -1).transpose(1, 0, 2)
    history = [book]
    for number in range(rounds):
        state = stored(state.drop("error").mapInArrow(_assign(history, number == 0), schema), "vector-codes")
        book = book.copy()
        sums = state.select("point", "codes").mapInArrow(_sums(*book.shape), "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect()
        total = np.zeros(book.size + book.shape[0] * book.shape[1], np.int64)
        for place, value in sums:
            total[place] = value
        total = total.reshape(*book.shape[:2], -1)
        used = total[:, :, -1] > 0
        book[used] = total[used][:, :-1] // total[used][:, -1:]
        history.append(book)
    return result(state.drop("error").mapInArrow(_assign(history, rounds == 0), schema)), book
