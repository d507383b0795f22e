"""Intermediate tables and joins whose broadcast side is measured first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curvewise.session import new_run_folder

BROADCAST_BYTES = 32_000_000


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs the tasks it ran since, not the steps before.
    """
    path = f"{new_run_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_bytes(df: DataFrame) -> Column:
    """Approximate size of a row: its strings, binaries and arrays, and 16 bytes for each column."""
    size = F.lit(16 * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            size = size + F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, T.ArrayType):
            size = size + 16 * F.greatest(F.size(field.name), F.lit(0))
    return size.cast("long")


def measured(df: DataFrame, name: str, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` staged, and marked for broadcast only if all its rows fit in ``limit`` bytes.

    Beyond that the join shuffles both sides, where adaptive execution splits skewed keys.
    """
    table = stage(df, name)
    total = table.agg(F.sum(row_bytes(table))).first()[0] or 0
    return F.broadcast(table) if total <= limit else table


def text_key(text: str | Column) -> Column:
    """16 bytes that stand for a text; NULL counts as the empty text."""
    return F.unhex(F.md5(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
