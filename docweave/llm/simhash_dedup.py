"""Near-duplicate groups by SimHash with covering locality-sensitive hashing.

Two documents are linked when their 64-bit fingerprints differ in at most `radius` bits; a group is
everything reachable over links. To find the links, the bits are laid out on the points of a finite
projective space, and each table hides the bits on one of its hyperplanes. Any `radius` points lie on
some hyperplane, so two fingerprints within the radius agree on all visible bits of at least one
table: no pair is missed. With radius 2 there are 13 tables that show 44 bits each.

Copies are collapsed to distinct fingerprints first. Fingerprints that meet in a table differ only in
its hidden bits, which bounds the size of a bucket by construction (2^20), and inside a bucket
neighbours are looked up bit by bit rather than compared pair by pair when it is crowded. A bucket
passes on one link per fingerprint, not all pairs.

Null texts count as empty. Texts without a word have fingerprint zero and are linked like any other.
Rows with a null id take part in groups, whose name is the smallest id that is not null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.shared import free_name, stored
from docweave.sources.shipping import ship_package

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
_BITS = 64
#: Largest bucket whose fingerprints are compared pair by pair.
_PAIRWISE = 256
# Row v holds the eight bits of the byte v.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACES = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit b is set when more than half of the shingles' XXH64 hashes have it set."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in shingles), dtype="<u8")
    # Counts of each byte value at each of the eight places, then of each bit.
    values = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACES).ravel(), minlength=2048).reshape(8, 256)
    ones = (values @ _BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = np.array([fingerprint(t, shingle_words) for t in b.column(2).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(values.view(np.int64))], names=["doc_id", "text_hash", "bits"])

    return run


def hidden_bits(radius: int = RADIUS) -> list[list[int]]:
    """For each table the bits it hides: those on one hyperplane of the projective space over {0, 1, 2}."""
    # One vector for each point: those whose first entry other than 0 is 1.
    points = [v for v in product(range(3), repeat=radius + 1) if next((x for x in v if x), 0) == 1]
    on = [[sum(a * b for a, b in zip(p, h)) % 3 == 0 for p in points] for h in points]
    return [[b for b in range(_BITS) if plane[b % len(points)]] for plane in on]


def near_links(prints: np.ndarray, hidden: list[int], radius: int) -> np.ndarray:
    """Link each fingerprint of one bucket to the smallest one of its group within the bucket.

    `prints` are distinct, and differ only in the hidden bits. Returns rows of two fingerprints.
    """
    prints = np.sort(prints)
    n = len(prints)
    if n <= _PAIRWISE:
        a, b = np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius, 1))
        pairs = [(a, b)]
    else:
        pairs = []
        for k in range(1, radius + 1):
            for bits in combinations(hidden, k):
                near = prints ^ np.uint64(sum(1 << x for x in bits))
                at = np.minimum(np.searchsorted(prints, near), n - 1)
                a = np.nonzero((prints[at] == near) & (at > np.arange(n)))[0]
                if len(a):
                    pairs.append((a, at[a]))
    label = np.arange(n)
    while pairs:
        before = label.copy()
        for a, b in pairs:
            low = np.minimum(label[a], label[b])
            np.minimum.at(label, label[a], low)
            np.minimum.at(label, label[b], low)
            np.minimum.at(label, a, low)
            np.minimum.at(label, b, low)
        label = label[label]
        if np.array_equal(before, label):
            break
    moved = np.nonzero(label != np.arange(n))[0]
    return np.stack([prints[moved], prints[label[moved]]], axis=1)


def _bucket_links(planes: list[list[int]], radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [np.empty((0, 2), dtype=np.uint64)]
            for table, prints in zip(b.column(0).to_pylist(), b.column(1)):
                found.append(near_links(prints.values.to_numpy(zero_copy_only=False).view(np.uint64), planes[table], radius))
            links = np.concatenate(found).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    return run


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (`a`, `b`) that connect all fingerprints within the radius. `prints` has one column, `bits`,
    without repeats."""
    planes = hidden_bits(radius)
    everything = (1 << _BITS) - 1
    visible = [everything & ~sum(1 << x for x in hidden) for hidden in planes]
    signed = [v - (1 << _BITS) if v >> (_BITS - 1) else v for v in visible]
    keys = F.array(*(F.struct(F.lit(t).alias("t"), F.col("bits").bitwiseAND(F.lit(v).cast("long")).alias("key")) for t, v in enumerate(signed)))
    buckets = (
        prints.select("bits", F.explode(keys).alias("k")).groupBy("k.t", "k.key").agg(F.collect_list("bits").alias("prints"))
        .where(F.size("prints") > 1).select("t", "prints")
    )
    return buckets.mapInArrow(_bucket_links(planes, radius), "a long, b long").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(`node`, `root`) for every node of an undirected graph that has a link; the root is the group's
    smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its smallest
    one, then its smaller neighbours too. Links never grow in number, and long chains shrink by a
    constant factor each time.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        # After the first step every link already points from the larger node to the smaller.
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        links = stored(small.select("l.a", "l.b").where("a != b").distinct(), "links")
        now = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s")).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now


def _placed(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, radius: int) -> DataFrame:
    """One row per document: `doc_id`, `text_hash`, `bits` and `first`, the document that its group is named after.

    That is the one with the smallest id, null ids last; of different texts under one id, a hash of the text decides.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    marked = stored(rows.mapInArrow(_fingerprints(shingle_words), "doc_id long, text_hash long, bits long"), "fingerprints")
    prints = stored(marked.groupBy("bits").agg(F.min(_precedence()).alias("first")), "prints")
    roots = connected(fingerprint_links(prints.select("bits"), radius))
    rooted = prints.join(roots, prints["bits"] == roots["node"], "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first").alias("first"))
    return marked.join(rooted.select("bits", "root").join(names, "root").drop("root"), "bits")


def _precedence() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                      radius: int = RADIUS) -> DataFrame:
    """One row per document: `doc_id`, `fingerprint` (16 hexadecimal digits) and `component_id`, the
    smallest id in its group."""
    return _placed(docs, id_col, text_col, shingle_words, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                     radius: int = RADIUS) -> DataFrame:
    """The rows of `docs`, all columns unchanged, with one document left of each group: that of the smallest id.

    Rows with the same id and text are one document and stay or go together. Different texts under one id
    are documents of their own.
    """
    placed = _placed(docs, id_col, text_col, shingle_words, radius)
    id_name, text_name = free_name(docs, "id"), free_name(docs, "text_hash")
    dropped = placed.where(_precedence() != F.col("first")).select(F.col("doc_id").alias(id_name), F.col("text_hash").alias(text_name)).distinct()
    return docs.join(dropped, F.col(id_col).eqNullSafe(F.col(id_name)) & (F.xxhash64(text_col) == F.col(text_name)), "left_anti")
