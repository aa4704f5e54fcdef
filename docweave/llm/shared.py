"""Column helpers and stored intermediates used by several operators of this subpackage."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.sources.store import shared_root, write_stage

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
BLANKS = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text in order: its maximal runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once per row.

    A column that a lambda refers to may be inlined into the lambda by the optimizer and then be
    computed again for every element. A lambda's own variable never is.
    """
    return F.transform(F.array(value), body)[0]


def columns_of(df: DataFrame) -> list[Column]:
    """All columns of `df`, whatever characters their names hold."""
    return [F.col(f"`{c.replace('`', '``')}`") for c in df.columns]


def extended(df: DataFrame, fields: str) -> T.StructType:
    """The schema of `df` with more fields behind, written as in a table definition."""
    return T.StructType([*df.schema.fields, *T.StructType.fromDDL(fields).fields])


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until `df` has no column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the cluster's shared folder and read it back.

    Later steps then start from stored rows: a lost executor costs no recomputation, and steps that
    read the table twice see the same rows.
    """
    return write_stage(df, f"{shared_root(df.sparkSession)}/docweave/llm/{name}-{uuid.uuid4().hex}")
