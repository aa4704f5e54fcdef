"""Scan a named table of a dataset folder with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from docweave.schemas import TABLES


def table_path(dataset_dir: str, name: str) -> str:
    """Location of table `name` inside a dataset folder (one Parquet file or folder per table)."""
    return f"{dataset_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, dataset_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table with a declared schema; never infers one.

    Column pruning and filters applied by callers reach the Parquet scan, so a job that needs
    two columns of a wide table reads only those two.
    """
    schema = schema or TABLES[name]
    return spark.read.schema(schema).parquet(table_path(dataset_dir, name))


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    """Fail early when an input frame lacks columns an operator needs."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing columns {missing}; has {df.columns}")
