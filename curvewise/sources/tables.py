"""Schema-checked reads and overwriting writes of Parquet and CSV tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curvewise import schemas
from curvewise.session import new_run_folder


class SchemaMismatchError(ValueError):
    """A table lacks a declared column or holds it with another type."""


def check_schema(df: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    """Select the declared columns of ``df``, failing if any is absent or mistyped.

    Extra columns are dropped, so later scans read only what the schema needs.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"table {name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType, name: str) -> DataFrame:
    """Read a Parquet table and check it against its declared schema.

    A missing path fails at once with Spark's path-not-found error.
    """
    return check_schema(spark.read.parquet(path), schema, name)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` as Parquet, replacing what was there."""
    df.write.mode("overwrite").parquet(path)


def write_and_reload(df: DataFrame, path: str, schema: T.StructType, name: str) -> DataFrame:
    """Write a stage table, then continue from the written copy.

    Reading back cuts the lineage: a lost executor later recomputes from the
    stored table, not from the raw input.
    """
    write_parquet(df, path)
    return read_parquet_table(df.sparkSession, path, schema, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in a new run folder, for what several steps read."""
    path = f"{new_run_folder(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Without these, spaces at the ends of a text and backslashes before a quote would not survive.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` as CSV with a header row, replacing what was there."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV table with a header row using its declared schema."""
    return spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST").schema(schema).csv(path)


class InputTables:
    """The desk's input tables in one folder, one Parquet file per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        return read_parquet_table(self.spark, f"{self.folder}/{name}.parquet", schema, name)

    def rate_quotes(self) -> DataFrame:
        return self._read("rate_quotes", schemas.RATE_QUOTES)

    def curves(self) -> DataFrame:
        return self._read("curves", schemas.CURVES)

    def tenor_grid(self) -> DataFrame:
        return self._read("tenor_grid", schemas.TENOR_GRID)

    def positions(self) -> DataFrame:
        return self._read("positions", schemas.POSITIONS)

    def books(self) -> DataFrame:
        return self._read("books", schemas.BOOKS)

    def market_events(self) -> DataFrame:
        return self._read("market_events", schemas.MARKET_EVENTS)
