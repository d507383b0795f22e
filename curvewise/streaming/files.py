"""Tables that arrive as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from curvewise.sources.tables import check_schema


def parquet_stream(spark: SparkSession, folder: str, file_glob: str, schema: T.StructType, name: str) -> DataFrame:
    """A stream of what matches ``file_glob`` in ``folder``: Parquet files, or tables that are folders of them."""
    # As a pattern, since a stream cannot start from the plain path of a single file.
    path = f"{folder.rstrip('/')}/{{{file_glob}}}"
    check_schema(spark.read.parquet(path), schema, name)
    return spark.readStream.schema(schema).parquet(path)
