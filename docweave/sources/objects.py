"""Raw objects (PDF files and the like) exposed as a table, one row per file."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_objects(spark: SparkSession, path: str, suffix: str = ".pdf", recursive: bool = True) -> DataFrame:
    """List the files under `path` as rows of (uri, content_type, size, modified, content).

    Uses Spark's binary-file source, which reads each file as one cell; files are split across
    tasks by Spark, never gathered on the driver. Files whose names end in `suffix`, in upper or
    lower case, are read; an empty suffix reads all. Spark's source leaves out files without a byte; they are
    added from its listing, with no time.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*" + "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in suffix))
        .option("recursiveFileLookup", str(recursive).lower())
        .load(path)
    )
    # The listing spells paths as URLs.
    listed = [(re.sub("^file:/+", "file:/", unquote(name)),) for name in files.inputFiles()]
    empty = spark.createDataFrame(listed, "path string").join(files.select("path"), "path", "left_anti").select(
        "path", F.lit(None).cast("timestamp").alias("modificationTime"), F.lit(0).cast("long").alias("length"), F.lit(b"").alias("content"))
    return files.unionByName(empty).select(
        F.col("path").alias("uri"),
        F.lit("application/octet-stream").alias("content_type"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified"),
        F.col("content"),
    )
