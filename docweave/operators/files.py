"""Operators over the raw file listing: registration, uri checks, duplicates and volumes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.functions.text import file_name, patent_id_from_uri
from docweave.functions.uris import gs_parts

PDF_MAGIC = bytearray(b"%PDF-")


def is_pdf_name(uri: Column) -> Column:
    """True when the file name (after the last '/') ends in '.pdf', ignoring case."""
    return F.lower(file_name(uri)).endswith(".pdf")


def pdf_status(require_gs: bool = True) -> Column:
    """Readability of a listed file, from its own row: the first that applies of 'bad_uri',
    'unreadable' (no content), 'empty', 'not_pdf' (content not starting with '%PDF-') and 'ok'."""
    valid = gs_parts(F.col("uri"))[0] if require_gs else F.lit(True)
    content = F.col("content")
    return (
        F.when(~valid, "bad_uri")
        .when(content.isNull(), "unreadable")
        .when(F.length(content) == 0, "empty")
        .when(F.substring(content, 1, 5) != F.lit(PDF_MAGIC), "not_pdf")
        .otherwise("ok")
    )


def register_pdf_objects(files: DataFrame, require_gs: bool = True) -> DataFrame:
    """One row per listed PDF with patent id, bucket, object name and a readability status.

    Only the first five bytes and the length of the content are inspected; the content itself is
    not carried further. With `require_gs=False` (files read from a folder of another file system)
    the scheme is not checked; bucket and object name are still filled for gs uris.
    """
    _, bucket, obj = gs_parts(F.col("uri"))
    return files.filter(is_pdf_name(F.col("uri"))).select(
        "uri",
        patent_id_from_uri("uri").alias("patent_id"),
        bucket.alias("bucket"),
        obj.alias("object_name"),
        "size",
        "modified",
        pdf_status(require_gs).alias("status"),
    )


def parse_object_uris(files: DataFrame) -> DataFrame:
    """Every listed uri checked for the gs scheme and split into bucket and object name."""
    valid, bucket, obj = gs_parts(F.col("uri"))
    error = (
        F.when(valid, None)
        .when(F.col("uri").isNull(), "uri is null")
        .when(~F.col("uri").startswith("gs://"), "uri does not start with gs://")
        .otherwise("uri lacks a bucket or an object name")
    )
    return files.select("uri", bucket.alias("bucket"), obj.alias("object_name"), valid.alias("is_valid"), error.alias("error"))


def duplicate_file_groups(files: DataFrame) -> DataFrame:
    """Groups of two or more listed files with byte-identical content.

    Content is reduced to (SHA-256, length) inside the scan tasks, so only 40 bytes per file
    cross the shuffle; the uris of a group are its output and are gathered per group.
    """
    keyed = files.filter(F.col("content").isNotNull() & (F.length("content") > 0)).select(
        "uri", F.sha2("content", 256).alias("digest"), F.length("content").cast("long").alias("size")
    )
    groups = keyed.groupBy("digest", "size").agg(F.array_sort(F.collect_list("uri")).alias("uris"))
    return groups.filter(F.size("uris") >= 2).select(
        F.element_at("uris", 1).alias("first_uri"), "uris", F.size("uris").cast("long").alias("copies"), "size"
    )


def utc_month(ts: Column) -> Column:
    """'YYYY-MM' of a timestamp in UTC, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM")


def monthly_file_volume(files: DataFrame) -> DataFrame:
    """PDF files, bytes and unreadable files per calendar month (UTC) of modification."""
    return (
        files.filter(is_pdf_name(F.col("uri")))
        .groupBy(utc_month(F.col("modified")).alias("month"))
        .agg(
            F.count("*").alias("files"),
            F.sum("size").cast("long").alias("bytes"),
            F.count_if(F.col("content").isNull()).alias("unreadable"),
        )
    )


def pending_extractions(registered: DataFrame, extractions: DataFrame) -> DataFrame:
    """Registered readable PDFs without a successful extraction: the resume list for extraction."""
    done = extractions.filter(F.col("error").isNull()).select("uri")
    return (
        registered.filter(F.col("status") == "ok")
        .join(done, "uri", "left_anti")
        .select("uri", "patent_id", "size", "modified")
    )


def orphan_uris(files: DataFrame, derived: dict[str, DataFrame]) -> DataFrame:
    """Distinct uris of each derived table that no listed file carries (exact comparison).

    All uris, the listing's included, go through one aggregation by uri that records whether the
    listing holds it and which derived tables do (at most one name per table, deduplicated within
    each partition first); unlisted uris are then expanded per table. One shuffle, no join.
    """
    parts = [files.select("uri", F.lit(None).cast("string").alias("table_name"))]
    parts += [df.select("uri", F.lit(name).alias("table_name")) for name, df in derived.items()]
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    per_uri = tagged.groupBy("uri").agg(
        F.max(F.col("table_name").isNull()).alias("listed"), F.collect_set("table_name").alias("tables")
    )
    return per_uri.filter(~F.col("listed")).select(F.explode("tables").alias("table_name"), "uri")
