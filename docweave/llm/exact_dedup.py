"""Exact deduplication by Grace hashing.

Texts count as equal when they agree after every run of ASCII white space is replaced by one space.
Documents are partitioned by a hash of that text, and each partition goes through a hash table that
compares complete contents (Python's dict is an open-addressing table with full key comparison). A
partition whose distinct contents outgrow the memory allowance is split into spill files by another
hash, and each file is treated the same way, until every part fits.

Every task first merges the copies among its own rows, so a text that a third of the corpus repeats
crosses the shuffle once per task instead of once per document.

Null texts count as empty, so null and blank texts of no words form groups like any other. Rows with
a null id take part; they are kept only when the whole group has no id.
"""

from __future__ import annotations

import hashlib
import pickle
import re
import tempfile
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from docweave.llm.shared import BLANKS, stored
from docweave.sources.shipping import ship_package

#: Distinct contents one task holds in memory before it splits its rows into spill files.
TABLE_BYTES = 192 << 20
SPILL_FILES = 16
_ENTRY_BYTES = 200
_OUTPUT_BYTES = 8 << 20
# Runs that are not a single space already.
_UNEVEN = re.compile(rb"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+")


def normalized(text: str | None) -> bytes:
    return _UNEVEN.sub(b" ", (text or "").encode("utf-8", "surrogatepass"))


def merge_equal(records: Iterable[tuple[bytes, object]], merge: Callable, table_bytes: int = TABLE_BYTES,
                depth: int = 0) -> Iterator[tuple[bytes, object]]:
    """Yield each distinct content once, with the values of its records merged."""
    records = iter(records)
    table: dict[bytes, object] = {}
    held = 0
    for content, value in records:
        if content in table:
            table[content] = merge(table[content], value)
            continue
        table[content] = value
        held += len(content) + _ENTRY_BYTES
        if held > table_bytes and len(table) > 1:
            break
    else:
        yield from table.items()
        return
    with_files = [tempfile.TemporaryFile() for _ in range(SPILL_FILES)]
    for record in chain(table.items(), records):
        part = xxhash.xxh3_64_intdigest(record[0], seed=depth + 1) % SPILL_FILES
        pickle.dump(record, with_files[part], pickle.HIGHEST_PROTOCOL)
    table.clear()
    for file in with_files:
        file.seek(0)
        yield from merge_equal(_spilled(file), merge, table_bytes, depth + 1)
        file.close()


def _spilled(file) -> Iterator[tuple[bytes, object]]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _batches(rows: Iterable[tuple], schema: pa.Schema, weight: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about `_OUTPUT_BYTES` each."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += weight(row)
        if size >= _OUTPUT_BYTES:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


_LOCAL = pa.schema([("slot", pa.int64()), ("members", pa.list_(pa.int64())), ("content", pa.binary())])
_GROUPS = pa.schema([("slot", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64()), ("text_sha256", pa.string())])


def _first_id(ids: Iterable[int | None]) -> int | None:
    return min((i for i in ids if i is not None), default=None)


def _copies_in_task(table_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((normalized(t), [i]) for b in batches for i, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        base = TaskContext.get().partitionId() << 36
        merged = merge_equal(rows, lambda a, b: a.extend(b) or a, table_bytes)
        numbered = ((base + k, ids, content) for k, (content, ids) in enumerate(merged))
        yield from _batches(numbered, _LOCAL, lambda r: len(r[2]) + 8 * len(r[1]) + 40)

    return run


def _copies_across_tasks(table_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((c, [(s, i, n)]) for b in batches for s, i, n, c in zip(*(x.to_pylist() for x in b.columns)))

        def groups():
            for content, parts in merge_equal(rows, lambda a, b: a.extend(b) or a, table_bytes):
                keep, size = _first_id(p[1] for p in parts), sum(p[2] for p in parts)
                digest = hashlib.sha256(content).hexdigest()
                for slot, _, _ in parts:
                    yield slot, keep, size, digest

        yield from _batches(groups(), _GROUPS, lambda r: 120)

    return run


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per document: `doc_id`, `keep_id` (smallest id among its copies), `group_size`, `kept`
    and `text_sha256` (of the text with white space runs replaced by one space).

    Rows that repeat an id count as documents of their own; all rows with the smallest id are kept.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    local = stored(rows.mapInArrow(_copies_in_task(table_bytes), "slot long, members array<long>, content binary"), "copies")
    first = F.array_min("members")
    groups = (
        local.select("slot", first.alias("first"), F.size("members").cast("long").alias("n"), "content")
        .repartition(F.xxhash64("content"))
        .mapInArrow(_copies_across_tasks(table_bytes), "slot long, keep_id long, group_size long, text_sha256 string")
    )
    members = local.select("slot", F.explode("members").alias("doc_id"))
    return members.join(groups, "slot").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def _survivors(schema: pa.Schema, id_at: int, text_at: int, table_bytes: int):
    def earlier(a: tuple, b: tuple) -> tuple:
        x, y = a[id_at], b[id_at]
        if x == y:
            return min(a, b, key=repr)
        return b if x is None or (y is not None and y < x) else a

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((normalized(r[text_at]), r) for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        kept = (row for _, row in merge_equal(rows, earlier, table_bytes // 2))
        yield from _batches(kept, schema, lambda r: len(r[text_at] or "") + 100)

    return run


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """The rows of `docs`, all columns unchanged, with one row left of each group of equal texts: the
    one with the smallest id. Rows cross the shuffle once, after copies within a task are gone."""
    ship_package(docs.sparkSession)
    arrow = to_arrow_schema(docs.schema)
    run = _survivors(arrow, docs.columns.index(id_col), docs.columns.index(text_col), table_bytes)
    content = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), BLANKS, " ")
    return docs.mapInArrow(run, docs.schema).repartition(F.xxhash64(content)).mapInArrow(run, docs.schema)
