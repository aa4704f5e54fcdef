"""Stage tables: where jobs persist their outputs.

Stage tables live in a shared folder the cluster names in `spark.checkpoint.dir` (or a folder the
caller passes). Each table is a folder of snapshots `v=00000001`, `v=00000002`, ... and readers
take the newest complete snapshot. Writing a new snapshot instead of overwriting in place lets an
upsert read the current table and write its successor in one job, and a reader never sees a
half-written table. Old snapshots are kept; pruning them is a retention decision left to the
operator of the folder.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SNAPSHOT = re.compile(r"^v=(\d{8})(?:-([0-9a-f]{8}))?$")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints: `spark.checkpoint.dir`
    (or the folder given to `SparkContext.setCheckpointDir`).

    On a cluster it must be set to a folder every executor can reach. Only a local master
    without the setting gets a private folder of its own.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
            or spark.sparkContext.getCheckpointDir())
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="docweave-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def dataset_workspace(spark: SparkSession, dataset_dir: str, root: str | None = None) -> str:
    """Folder for the stage tables derived from one input dataset.

    The name carries a digest of the dataset's location, so jobs over different datasets never
    share a stage table while reruns over the same one find their earlier snapshots.
    """
    base = root or shared_root(spark)
    location = dataset_dir.rstrip("/")
    digest = hashlib.sha1(location.encode("utf-8")).hexdigest()[:10]
    label = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(location)) or "dataset"
    return f"{base}/docweave/{label}-{digest}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


class StageTable:
    """A stored table kept as numbered snapshots under one folder, in Parquet unless told otherwise."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.format = file_format

    def _numbered(self) -> list[tuple[int, str, bool]]:
        """(number, folder name, complete) of every snapshot folder, in reading order."""
        fs, jpath = _fs(self.spark, self.path)
        if not fs.exists(jpath):
            return []
        found = []
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            m = _SNAPSHOT.match(name)
            if m:
                found.append((int(m.group(1)), name, bool(fs.exists(status.getPath().suffix("/_SUCCESS")))))
        return sorted(found)

    def snapshots(self) -> list[int]:
        """Numbers of the complete snapshots (those with a `_SUCCESS` marker), ascending."""
        return [n for n, _, done in self._numbered() if done]

    def exists(self) -> bool:
        return bool(self.snapshots())

    def read(self, schema: T.StructType | None = None) -> DataFrame | None:
        """The newest complete snapshot, or None when the table was never written."""
        done = [name for _, name, complete in self._numbered() if complete]
        if not done:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.format(self.format).load(f"{self.path}/{done[-1]}")

    def write(self, df: DataFrame) -> DataFrame:
        """Write `df` as the next snapshot and return the re-read table (lineage cut here).

        A snapshot left incomplete by a failed run keeps its number and is never read; the next
        write takes the number after it. Folder names carry a random suffix, so two writers that
        pick the same number never share a folder (the later name in order wins on read).
        """
        numbered = self._numbered()
        number = (numbered[-1][0] + 1) if numbered else 1
        target = f"{self.path}/v={number:08d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").format(self.format).save(target)
        return self.spark.read.schema(df.schema).format(self.format).load(target)


def write_stage(df: DataFrame, path: str) -> DataFrame:
    """Persist a pipeline stage as a new snapshot of the table at `path`; return the stored frame.

    Writing model stages before reuse means later actions read stored rows instead of calling a
    model again, and a lost executor recomputes from the stored table, not from the whole lineage.
    """
    return StageTable(df.sparkSession, path).write(df)


class KeyedTable:
    """A table of rows by key that is brought up to date in place, partitioned by a hash bucket of one key column.

    An update rewrites the buckets that its rows fall in, with Spark's dynamic partition overwrite, and no others.
    The new rows are stored before they replace the old ones, so an update that stopped half way is made good by running it
    again. The number of buckets belongs to the stored table; opening it with another number is an error.
    """

    def __init__(self, spark: SparkSession, path: str, bucket_key: str, buckets: int = 64):
        self.spark, self.path, self.key, self.buckets = spark, path.rstrip("/"), bucket_key, buckets
        self.column = f"bucket_of_{buckets}"
        stored = {name.split("=")[0] for name in self._partitions()}
        if stored - {self.column}:
            raise ValueError(f"{self.path} is stored as {stored.pop()}, not {self.column}")

    def _partitions(self) -> list[str]:
        fs, path = _fs(self.spark, self.path)
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return [n for n in names if n.startswith("bucket_of_")]

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int")

    def read(self, schema: T.StructType, buckets: set[int] | None = None) -> DataFrame:
        """The current rows, or those of some buckets (an empty frame when nothing was written)."""
        if not self._partitions():
            return self.spark.createDataFrame([], schema)
        stored = T.StructType([*schema.fields, T.StructField("present", T.BooleanType()), T.StructField(self.column, T.IntegerType())])
        rows = self.spark.read.schema(stored).parquet(self.path).where("present")
        return (rows if buckets is None else rows.where(F.col(self.column).isin(buckets))).select(*schema.fieldNames())

    def buckets_of(self, keys: DataFrame) -> set[int]:
        """Bucket numbers of the key values in `keys` (at most `buckets` numbers)."""
        return {int(r[0]) for r in keys.select(self._bucket()).distinct().collect()}

    def read_for(self, keys: DataFrame, schema: T.StructType, touched: set[int] | None = None) -> DataFrame:
        """The stored rows whose bucket key appears in `keys` (only their buckets are read)."""
        wanted = self.buckets_of(keys) if touched is None else touched
        return self.read(schema, wanted).join(keys.select(self.key).distinct(), self.key, "left_semi").select(*schema.fieldNames())

    def rewrite(self, schema: T.StructType, incoming: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], touched: set[int] | None = None) -> None:
        """Put `combine(stored rows of the buckets that `incoming` falls in, incoming)` in place of those buckets.

        `touched` may pass the buckets when the caller already knows them (tables bucketed alike).
        """
        touched = self.buckets_of(incoming) if touched is None else touched
        if not touched:
            return
        rows = combine(self.read(schema, touched), incoming).select(*schema.fieldNames(), F.lit(True).alias("present"), self._bucket().alias(self.column))
        # Partitions that get no row would keep their old ones.
        marks = self.spark.createDataFrame([(False, b) for b in touched], f"present boolean, {self.column} int")
        staged = write_stage(rows.unionByName(marks, allowMissingColumns=True), f"{self.path}-staged")
        # Rebalancing lets Spark split a large bucket over several tasks.
        staged.hint("rebalance", F.col(self.column)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(self.column).parquet(self.path)

    def merge_latest(self, incoming: DataFrame, keys: list[str], order: list[str], schema: T.StructType, touched: set[int] | None = None) -> None:
        """Upsert: per key the newest row among the stored and incoming rows of the touched buckets."""
        from docweave.operators.current import latest_rows

        self.rewrite(schema, incoming, lambda stored, new: latest_rows(stored.unionByName(new), keys, order), touched)

    def replace(self, incoming: DataFrame, schema: T.StructType, keys: DataFrame | None = None, touched: set[int] | None = None) -> None:
        """Replace every stored row whose bucket key appears in `keys` (default: in `incoming`) by the incoming rows."""
        keys = incoming.select(self.key) if keys is None else keys.select(self.key)

        def combine(stored: DataFrame, new: DataFrame) -> DataFrame:
            return stored.join(keys.distinct(), self.key, "left_anti").unionByName(new)

        self.rewrite(schema, incoming, combine, self.buckets_of(keys) if touched is None else touched)
