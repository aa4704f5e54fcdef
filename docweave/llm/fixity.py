"""Fixity audit of web archives with Merkle trees.

An archive is a set of files, each a run of records at ascending offsets. Every record is hashed once.
A tree over each file then hashes ordered ranges of offsets: 1 MiB at the bottom, then 1 GiB, then
the whole file. Two replicas are compared from their roots down, and only ranges
whose digests differ are opened, until the damaged records are left.

Ranges are fixed by offset, so damage stays in its own branch, and a range holds no more records than
fit into its bytes, whatever the size of the file. Null contents count as empty records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.shared import stored

#: Bits of an offset that the lowest ranges cover, and that each level adds.
LEAF_BITS = 20
LEVEL_BITS = 10
#: Levels of ranges: the top one covers 2^40 bytes, more than any archive file has.
LEVELS = 3


def warc_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", content_col: str = "html", pages_per_file: int = 500) -> DataFrame:
    """Lay out pages as WARC files: `file`, `offset`, `length`, `record_id`, `record`, the record's bytes
    with its header, and their SHA-256 as `digest`. Null URLs and contents count as empty.

    Records are hashed before they are put in order: where only digests are asked for, only digests are shuffled."""
    body = F.encode(F.coalesce(F.col(content_col), F.lit("")), "UTF-8")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(F.col(url_col), F.lit("")),
        F.lit("\r\nWARC-Block-Digest: sha256:"), F.sha2(body, 256),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    record = F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))
    file = F.format_string("part-%08d.warc", F.floor(F.coalesce(F.col(id_col), F.lit(-1)) / pages_per_file))
    placed = pages.select(file.alias("file"), F.col(id_col).alias("record_id"), record.alias("record"))
    placed = placed.withColumns({"length": F.octet_length("record").cast("long"), "digest": F.sha2("record", 256)})
    so_far = Window.partitionBy("file").orderBy("record_id", "length", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("file", F.coalesce(F.sum("length").over(so_far), F.lit(0)).alias("offset"), "length", "record_id", "record", "digest")


def _range(level: int) -> Column:
    return F.shiftright("offset", LEAF_BITS + level * LEVEL_BITS)


def record_digests(records: DataFrame) -> DataFrame:
    """The leaves of the trees: `file`, `offset`, `length`, `record_id` and the record's SHA-256. Records that
    come with a `length` and a `digest` are not hashed again."""
    if {"length", "digest"} <= set(records.columns):
        return records.select("file", "offset", "length", "record_id", "digest")
    content = F.coalesce(F.col("record").cast("binary"), F.lit(b""))
    return records.select("file", "offset", F.octet_length(content).cast("long").alias("length"), "record_id", F.sha2(content, 256).alias("digest"))


def _digest_of(parts: Column) -> Column:
    return F.sha2(F.array_join(F.transform(F.sort_array(parts), lambda p: F.concat_ws(":", p["at"].cast("string"), p["digest"])), "\n"), 256)


def build_tree(leaves: DataFrame) -> list[DataFrame]:
    """Levels of the trees from the lowest ranges to the root: `file`, `node`, `digest`."""
    level = leaves.groupBy("file", _range(0).alias("node")).agg(_digest_of(F.collect_list(F.struct(F.col("offset").alias("at"), F.col("length"), "digest"))).alias("digest"))
    levels = [stored(level, "merkle")]
    for _ in range(1, LEVELS):
        parts = F.collect_list(F.struct(F.col("node").alias("at"), "digest"))
        level = levels[-1].groupBy("file", F.shiftright("node", LEVEL_BITS).alias("up")).agg(_digest_of(parts).alias("digest"))
        levels.append(level.select("file", F.col("up").alias("node"), "digest"))
    return levels


def _differing(a: DataFrame, b: DataFrame) -> DataFrame:
    both = a.withColumnRenamed("digest", "a").join(b.withColumnRenamed("digest", "b"), ["file", "node"], "full")
    return both.where(~F.col("a").eqNullSafe(F.col("b"))).select("file", "node")


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records on which two replicas disagree: `file`, `offset`, `record_id`, `status` and both digests.

    Both frames have `file`, `offset`, `record_id` and `record`. The status is `changed`, `missing` (not in the
    replica) or `extra` (only there).
    """
    leaves = [stored(record_digests(x), "leaves") for x in (original, replica)]
    trees = [build_tree(x) for x in leaves]
    suspect = _differing(trees[0][-1], trees[1][-1])
    for level in range(LEVELS - 2, -1, -1):
        opened = suspect.select("file", F.col("node").alias("up"))
        children = [
            t[level].withColumn("up", F.shiftright("node", LEVEL_BITS)).join(opened, ["file", "up"], "left_semi").drop("up") for t in trees
        ]
        suspect = _differing(*children)
    a, b = (x.withColumn("node", _range(0)).join(suspect, ["file", "node"], "left_semi").drop("node") for x in leaves)
    # Repeated rows of one offset are told apart by their number.
    again = Window.partitionBy("file", "offset").orderBy("digest", "record_id")
    a, b = (
        x.select("file", "offset", F.row_number().over(again).alias("n"), F.struct("record_id", "digest").alias(side)) for x, side in ((a, "a"), (b, "b"))
    )
    status = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("changed")
    return a.join(b, ["file", "offset", "n"], "full").where(~F.col("a.digest").eqNullSafe(F.col("b.digest"))).select(
        "file", "offset", F.coalesce("a.record_id", "b.record_id").alias("record_id"), status.alias("status"),
        F.col("a.digest").alias("original_sha256"), F.col("b.digest").alias("replica_sha256"),
    )
