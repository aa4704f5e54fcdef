"""Make the package importable in executor Python workers.

The Python steps (pandas UDFs, mapInPandas) are pickled by reference to this package, so the
workers must be able to import it. When the package is not installed on the executors, it is
zipped in memory once per SparkContext, written to the shared folder (`spark.checkpoint.dir`)
and added with `addPyFile`, the same mechanism as `--py-files`.
"""

from __future__ import annotations

import io
import os
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def _package_zip() -> bytes:
    package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    parent = os.path.dirname(package_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    from docweave.sources.store import shared_root

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    target = f"{shared_root(spark)}/docweave-pyfiles/{key}/docweave.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray(_package_zip()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(key)
