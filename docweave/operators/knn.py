"""Exact k-nearest-neighbour search by cosine distance.

Distances are scored with NumPy inside Spark tasks over Arrow batches; no (query, item) pair is
ever materialised as a row. Each task keeps only its best k items per query, so at most
k x partitions rows per query cross the shuffle that merges them into the global top k.

Two ways to bring queries and items together:

* broadcast: when the query side is small (its row count is checked against `broadcast_limit`),
  its vectors are shipped to every task and the item table is scanned once, in place;
* tiles: otherwise both sides are hashed into blocks and every (query block, item block) tile
  is scored by one task via `cogroup`, so no task holds more than about `tile_rows` rows of
  either side (60,000 by default: about 30 MB of 64-long vectors per side). Each side is
  replicated once per block of the other, so larger tiles mean less shuffle.

Searches for the top k first compare unit vectors in single precision by matrix multiplication. Only pairs
that can be among the k nearest, given the rounding of single precision, get their distance in double precision.

The distance is 1 - a.b / (|a| |b|). A pair has no distance (and is never returned) when either
vector is null, their lengths differ, an element is not finite or a norm is zero. Ties are broken
by the caller's tie columns, so the top k is deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _groups_by_length(vectors: pd.Series) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Valid vectors grouped by length: {length: (row positions, matrix, norms)}."""
    lengths = np.fromiter((-1 if v is None else len(v) for v in vectors), dtype=np.int64, count=len(vectors))
    held = vectors.to_numpy()
    out = {}
    for length in np.unique(lengths):
        if length <= 0:
            continue
        rows = np.flatnonzero(lengths == length)
        mat = np.vstack(list(held[rows])).astype(np.float64, copy=False)
        with np.errstate(over="ignore", invalid="ignore"):
            norms = np.sqrt((mat * mat).sum(axis=1))
        ok = np.isfinite(mat).all(axis=1) & np.isfinite(norms) & (norms > 0)
        if ok.any():
            out[int(length)] = (rows[ok], mat[ok], norms[ok])
    return out


# Queries scored together in one einsum call; bounds the distance block to rows x 256 doubles.
QUERY_BLOCK = 256


def _select(d: np.ndarray, k: int, block: pd.DataFrame, tie_cols: Sequence[str]) -> np.ndarray:
    """Positions of the k smallest finite distances; ties at the k-th value broken by tie columns."""
    finite = np.flatnonzero(np.isfinite(d))
    if finite.size <= k:
        return finite
    kth = np.partition(d[finite], k - 1)[k - 1]
    strict = finite[d[finite] < kth]
    tied = finite[d[finite] == kth]
    need = k - strict.size
    if tied.size > need:
        order = block.iloc[tied].sort_values(list(tie_cols), kind="mergesort").index.to_numpy() if tie_cols else tied
        tied = np.sort(order[:need])
    return np.concatenate([strict, tied])


class _Best:
    """Running top-k per query over the blocks a task sees, compacted with one vectorised sort."""

    def __init__(self, k: int, key_name: str, tie_cols: Sequence[str]):
        self.k = k
        self.key = key_name
        self.order = [key_name, "distance", *tie_cols]
        self.frames: list[pd.DataFrame] = []
        self.rows = 0
        self.queries = 1

    def add(self, frame: pd.DataFrame, queries: int) -> None:
        self.frames.append(frame)
        self.rows += len(frame)
        self.queries = max(self.queries, queries)
        if self.rows > 4 * self.k * self.queries + 10000:
            self.compact()

    def compact(self) -> pd.DataFrame | None:
        if not self.frames:
            return None
        if len(self.frames) == 1:  # each frame holds at most k rows per query
            return self.frames[0]
        df = pd.concat(self.frames, ignore_index=True)
        df = df.sort_values(self.order, kind="mergesort").groupby(self.key, sort=False).head(self.k)
        self.frames, self.rows = [df.reset_index(drop=True)], len(df)
        return self.frames[0]


# Similarities held at once while queries are compared with a block of items.
_SIMS_AT_ONCE = 4_000_000
# Items per group whose greatest similarity counts towards the bound on the k-th nearest.
_GROUPED = 32


def _candidates(sims: np.ndarray, k: int, margin: float) -> tuple[np.ndarray, np.ndarray]:
    """Query and item positions of all pairs that may be among a query's k most similar, up to `margin`.

    The k-th greatest of the groups' maxima is a similarity that at least k items reach.
    """
    n = sims.shape[1]
    if n < 4 * k * _GROUPED:
        least = np.partition(sims, n - k, axis=1)[:, n - k, None] - np.float32(margin) if n > k else -np.inf
        return np.nonzero((sims >= least) & (sims > -np.inf))
    groups = n // _GROUPED
    whole = n // groups * groups
    tops = sims[:, :whole].reshape(len(sims), -1, groups).max(axis=1)
    least = np.partition(tops, groups - k, axis=1)[:, groups - k] - np.float32(margin)
    # Only groups whose maximum reaches the bound are searched, and the few items that are in no group.
    q, g = np.nonzero(tops >= least[:, None])
    q, i = np.repeat(q, whole // groups), (g[:, None] + np.arange(0, whole, groups)).ravel()
    rest = np.nonzero(sims[:, whole:] > -np.inf)
    q, i = np.concatenate([q, rest[0]]), np.concatenate([i, rest[1] + whole])
    near = sims[q, i]
    ok = (near >= least[q]) & (near > -np.inf)
    return q[ok], i[ok]


def _top(q_mat: np.ndarray, q_norms: np.ndarray, q_codes: np.ndarray | None, i_mat: np.ndarray, i_norms: np.ndarray, i_codes: np.ndarray | None,
         k: int, threshold: float | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query position, item position and distance of each query's k nearest items; of equal distances the first items.

    Items whose code equals the query's are skipped.
    """
    q_unit, i_unit = (q_mat / q_norms[:, None]).astype(np.float32), (i_mat / i_norms[:, None]).astype(np.float32)
    margin = 4 * (q_mat.shape[1] + 4) * 2.0 ** -24
    if i_codes is not None:
        by_code = np.argsort(i_codes, kind="stable")
        first, last = (np.searchsorted(i_codes[by_code], q_codes, side) for side in ("left", "right"))
    step = max(1, _SIMS_AT_ONCE // len(i_mat))
    found = []
    for start in range(0, len(q_mat), step):
        sims = q_unit[start:start + step] @ i_unit.T
        if i_codes is not None:
            begin, size = first[start:start + step], (last - first)[start:start + step]
            at = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
            sims[np.repeat(np.arange(len(sims)), size), by_code[at]] = -np.inf
        q, i = _candidates(sims, k, margin)
        q += start
        # A row's product depends on its two vectors only, so equal vectors get equal distances, which tie columns order.
        d = np.concatenate([1.0 - np.einsum("ij,ij->i", i_mat[i[c:c + 100_000]], q_mat[q[c:c + 100_000]]) / (i_norms[i[c:c + 100_000]] * q_norms[q[c:c + 100_000]])
                            for c in range(0, max(1, len(q)), 100_000)])
        if threshold is not None:
            q, i, d = (x[d < threshold] for x in (q, i, d))
        order = np.lexsort((i, d, q))
        q, i, d = q[order], i[order], d[order]
        kept = np.arange(len(q)) - np.searchsorted(q, q) < k
        found.append((q[kept], i[kept], d[kept]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _score_best(q_keys, q_groups, items: pd.DataFrame, item_vectors: pd.Series, best: _Best, threshold: float | None,
                exclude_col: str | None, tie_cols: Sequence[str], q_excluded) -> None:
    """Feed each query's k nearest items of one block to `best`."""
    i_groups = _groups_by_length(item_vectors)
    named = ~pd.isna(q_keys)
    for length, (q_rows, q_mat, q_norms) in q_groups.items():
        ok = named[q_rows]
        if length not in i_groups or not ok.any():
            continue
        q_rows, q_mat, q_norms = (q_rows, q_mat, q_norms) if ok.all() else (q_rows[ok], q_mat[ok], q_norms[ok])
        i_rows, i_mat, i_norms = i_groups[length]
        block = items.iloc[i_rows].reset_index(drop=True)
        if tie_cols:
            block = block.sort_values(list(tie_cols), kind="mergesort")
            order = block.index.to_numpy()
            i_mat, i_norms = i_mat[order], i_norms[order]
        q_codes = i_codes = None
        if exclude_col:
            codes = pd.factorize(np.concatenate([block[exclude_col].to_numpy(), np.asarray(q_excluded)[q_rows]]))[0]
            i_codes, q_codes = codes[:len(block)], np.where(codes[len(block):] < 0, -2, codes[len(block):])
        q, i, d = _top(q_mat, q_norms, q_codes, i_mat, i_norms, i_codes, best.k, threshold)
        if len(q):
            frame = block.iloc[i].reset_index(drop=True)
            frame.insert(0, best.key, np.asarray(q_keys)[q_rows[q]])
            frame["distance"] = d
            best.add(frame, len(q_rows))


def _score(q_keys, q_groups, items: pd.DataFrame, item_vectors: pd.Series, *, best: _Best | None, counts: dict | None,
           threshold: float | None, exclude_col: str | None, tie_cols: Sequence[str] = (), q_excluded=None) -> None:
    """Score one block of items against a block of queries, feeding a top-k or pair counts.

    Items whose `exclude_col` equals the query's key, or its value in `q_excluded`, are skipped.
    """
    q_excluded = q_keys if q_excluded is None else q_excluded
    if counts is None:
        return _score_best(q_keys, q_groups, items, item_vectors, best, threshold, exclude_col, tie_cols, q_excluded)
    i_groups = _groups_by_length(item_vectors)
    for length, (q_rows, q_mat, q_norms) in q_groups.items():
        if length not in i_groups:
            continue
        i_rows, i_mat, i_norms = i_groups[length]
        block = items.iloc[i_rows].reset_index(drop=True)
        excl = block[exclude_col].to_numpy() if exclude_col else None
        picked_rows, picked_d, picked_keys = [], [], []
        for start in range(0, len(q_rows), QUERY_BLOCK):
            stop = min(start + QUERY_BLOCK, len(q_rows))
            # einsum keeps identical item vectors bit-identical in every position (BLAS matmul
            # does not), so exact ties stay ties and are broken by the tie columns.
            block_d = 1.0 - np.einsum("ij,kj->ik", i_mat, q_mat[start:stop]) / (i_norms[:, None] * q_norms[None, start:stop])
            for jj, qi in enumerate(q_rows[start:stop]):
                qkey = q_keys[qi]
                d = block_d[:, jj]
                if excl is not None:
                    d = np.where(excl == q_excluded[qi], np.inf, d)
                if counts is not None:
                    valid, below = counts.get(qkey, (0, 0))
                    counts[qkey] = (valid + int(np.isfinite(d).sum()), below + int((d < threshold).sum()))
                    if best is None:
                        continue
                if threshold is not None:
                    d = np.where(d < threshold, d, np.inf)
                idx = _select(d, best.k, block, tie_cols)
                if idx.size:
                    picked_rows.append(idx)
                    picked_d.append(d[idx])
                    picked_keys.append(np.repeat(np.asarray([qkey], dtype=object), idx.size))
        if picked_rows:
            rows = np.concatenate(picked_rows)
            frame = block.iloc[rows].reset_index(drop=True)
            frame.insert(0, best.key, np.concatenate(picked_keys))
            frame["distance"] = np.concatenate(picked_d)
            best.add(frame, len(q_rows))


TILE_ROWS = 60_000
# A side is cut into about this many blocks even when fewer would do, so that all cores have tiles to score.
_LEAST_BLOCKS, _LEAST_ROWS = 6, 2_000


def _blocks(rows: int, tile_rows: int) -> int:
    return max(1, math.ceil(rows / min(tile_rows, max(_LEAST_ROWS, math.ceil(rows / _LEAST_BLOCKS)))))


def _bounded_local(q: DataFrame, limit: int) -> pd.DataFrame | None:
    """The query side as a local frame when it has at most `limit` rows, else None.

    One job fetches at most limit + 1 rows, which both proves the bound and delivers the data.
    """
    if limit <= 0:
        return None
    local = q.limit(limit + 1).toPandas()
    return local if len(local) <= limit else None


def _result_schema(items_schema: T.StructType, key_field: T.StructField, item_cols: Sequence[str]) -> T.StructType:
    fields = [T.StructField(key_field.name, key_field.dataType)]
    fields += [T.StructField(c, items_schema[c].dataType) for c in item_cols]
    fields.append(T.StructField("distance", T.DoubleType()))
    return T.StructType(fields)


def _empty(schema: T.StructType) -> pd.DataFrame:
    return pd.DataFrame({f.name: pd.Series(dtype="object") for f in schema.fields})


def nearest(
    queries: DataFrame,
    items: DataFrame,
    *,
    query_key: str,
    query_vector: str,
    item_vector: str,
    item_cols: Sequence[str],
    tie_cols: Sequence[str],
    k: int,
    threshold: float | None = None,
    exclude_key: str | None = None,
    broadcast_limit: int = 20000,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """The k nearest items per query: (query_key, *item_cols, distance, rank).

    `threshold` keeps only distances strictly below it. Because rows at or above the threshold
    sort after every row below it, dropping them early yields exactly the top k followed by
    the threshold. `exclude_key` names an item column that must differ from the query key
    (a document is not its own neighbour).
    """
    spark = queries.sparkSession
    q = queries.select(query_key, query_vector)
    it = items.select(*item_cols, item_vector)
    schema = _result_schema(it.schema, q.schema[query_key], item_cols)
    local = _bounded_local(q, broadcast_limit)
    if local is not None:
        q_keys = local[query_key].to_numpy()
        shipped = spark.sparkContext.broadcast((q_keys, _groups_by_length(local[query_vector])))
        cols = list(item_cols)

        def scan(batches):
            keys, groups = shipped.value
            best = _Best(k, query_key, tie_cols)
            for pdf in batches:
                _score(keys, groups, pdf[cols], pdf[item_vector], best=best, counts=None,
                       threshold=threshold, exclude_col=exclude_key, tie_cols=tie_cols)
            found = best.compact()
            if found is not None:
                yield found[schema.fieldNames()]

        partial = it.mapInPandas(scan, schema)
    else:
        partial = _tiled(q, it, schema, query_key, query_vector, item_vector, item_cols, tie_cols, k, threshold,
                         exclude_key, q.count(), tile_rows, counts=False)
    w = Window.partitionBy(query_key).orderBy(F.col("distance"), *[F.col(c) for c in tie_cols])
    return partial.withColumn("rank", F.row_number().over(w).cast("long")).filter(F.col("rank") <= k)


def pair_counts(
    queries: DataFrame,
    items: DataFrame,
    *,
    query_key: str,
    query_vector: str,
    item_vector: str,
    threshold: float,
    broadcast_limit: int = 20000,
    tile_rows: int = 20000,
) -> DataFrame:
    """Per query: items with a defined distance (`valid_pairs`) and with distance below threshold."""
    spark = queries.sparkSession
    q = queries.select(query_key, query_vector)
    it = items.select(item_vector)
    key_type = q.schema[query_key].dataType
    schema = T.StructType([T.StructField(query_key, key_type), T.StructField("valid_pairs", T.LongType()),
                           T.StructField("qualifying", T.LongType())])
    def emit(counts: dict) -> pd.DataFrame:
        return pd.DataFrame(
            {query_key: list(counts), "valid_pairs": [v[0] for v in counts.values()],
             "qualifying": [v[1] for v in counts.values()]}
        )

    local = _bounded_local(q, broadcast_limit)
    if local is not None:
        shipped = spark.sparkContext.broadcast((local[query_key].to_numpy(), _groups_by_length(local[query_vector])))

        def scan(batches):
            keys, groups = shipped.value
            counts: dict = {}
            for pdf in batches:
                _score(keys, groups, pdf.iloc[:, :0], pdf[item_vector], best=None, counts=counts,
                       threshold=threshold, exclude_col=None)
            if counts:
                yield emit(counts)

        partial = it.mapInPandas(scan, schema)
    else:
        partial = _tiled(q, it, schema, query_key, query_vector, item_vector, [], [], 0, threshold, None,
                         q.count(), tile_rows, counts=True)
    return partial.groupBy(query_key).agg(F.sum("valid_pairs").alias("valid_pairs"), F.sum("qualifying").alias("qualifying"))


def _tiled(q, it, schema, query_key, query_vector, item_vector, item_cols, tie_cols, k, threshold, exclude_key,
           n_queries, tile_rows, counts):
    """Score every (query block, item block) tile in its own task via cogroup."""
    n_items = it.count()
    q_blocks, i_blocks = _blocks(n_queries, tile_rows), _blocks(n_items, tile_rows)
    qh = F.pmod(F.xxhash64(query_key), F.lit(q_blocks))
    ih = F.pmod(F.xxhash64(*(item_cols or [item_vector])), F.lit(i_blocks))
    q_tiles = q.withColumn("_qb", qh).withColumn("_ib", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(i_blocks - 1).cast("long"))))
    i_tiles = it.withColumn("_ib", ih).withColumn("_qb", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(q_blocks - 1).cast("long"))))
    cols = list(item_cols)

    def tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return _empty(schema)
        keys = left[query_key].to_numpy()
        groups = _groups_by_length(left[query_vector].reset_index(drop=True))
        right = right.reset_index(drop=True)
        if counts:
            acc: dict = {}
            _score(keys, groups, right.iloc[:, :0], right[item_vector], best=None, counts=acc,
                   threshold=threshold, exclude_col=None)
            return pd.DataFrame({query_key: list(acc), "valid_pairs": [v[0] for v in acc.values()],
                                 "qualifying": [v[1] for v in acc.values()]})
        best = _Best(k, query_key, tie_cols)
        _score(keys, groups, right[cols], right[item_vector], best=best, counts=None, threshold=threshold,
               exclude_col=exclude_key, tie_cols=tie_cols)
        found = best.compact()
        return found[schema.fieldNames()] if found is not None else _empty(schema)

    return q_tiles.groupBy("_qb", "_ib").cogroup(i_tiles.groupBy("_qb", "_ib")).applyInPandas(tile, schema)


def nearest_with_counts(
    queries: DataFrame,
    items: DataFrame,
    *,
    query_key: str,
    query_vector: str,
    item_vector: str,
    item_cols: Sequence[str],
    tie_cols: Sequence[str],
    k: int,
    threshold: float,
    broadcast_limit: int = 20000,
) -> DataFrame | None:
    """One scan of the items yielding both the per-task top k (below threshold) and pair counts.

    Rows with a `distance` are candidate hits (merge them with a per-query top-k window); rows
    with `valid_pairs` carry one task's counts for one query (sum them). Returns None when the
    query side is too large to broadcast; callers then run `nearest` and `pair_counts`.
    """
    spark = queries.sparkSession
    q = queries.select(query_key, query_vector)
    it = items.select(*item_cols, item_vector)
    local = _bounded_local(q, broadcast_limit)
    if local is None:
        return None
    hit_schema = _result_schema(it.schema, q.schema[query_key], item_cols)
    schema = T.StructType(hit_schema.fields + [T.StructField("valid_pairs", T.LongType()), T.StructField("qualifying", T.LongType())])
    shipped = spark.sparkContext.broadcast((local[query_key].to_numpy(), _groups_by_length(local[query_vector])))
    cols = list(item_cols)

    def scan(batches):
        keys, groups = shipped.value
        best = _Best(k, query_key, tie_cols)
        counts: dict = {}
        for pdf in batches:
            _score(keys, groups, pdf[cols], pdf[item_vector], best=best, counts=counts, threshold=threshold,
                   exclude_col=None, tie_cols=tie_cols)
        found = best.compact()
        parts = []
        if found is not None:
            parts.append(found.assign(valid_pairs=None, qualifying=None))
        if counts:
            parts.append(pd.DataFrame({query_key: list(counts), "valid_pairs": [v[0] for v in counts.values()],
                                       "qualifying": [v[1] for v in counts.values()]}))
        if parts:
            yield pd.concat(parts, ignore_index=True).reindex(columns=schema.fieldNames())

    return it.mapInPandas(scan, schema)
