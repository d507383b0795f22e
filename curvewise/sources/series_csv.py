"""Reading per-tenor series files (CSV) as raw quote lines.

A series file has a header row, the observation date in its first column and
the value, in percent, in its second, whatever the headers say; ``.`` or an
empty cell means no value. A file map names the curve and tenor of each file.
The lines come out in the raw feed's schema (``source_file`` is the file
path, ``loaded_at`` its modification time), so every downstream job applies.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curvewise import schemas
from curvewise.sources.quotes import load_quotes

# Files of the daily US Treasury constant-maturity series and their tenors.
TREASURY_SERIES_FILES: dict[str, str] = {
    "1M": "DGS1MO.csv",
    "3M": "DGS3MO.csv",
    "6M": "DGS6MO.csv",
    "1Y": "DGS1.csv",
    "2Y": "DGS2.csv",
    "5Y": "DGS5.csv",
    "10Y": "DGS10.csv",
    "20Y": "DGS20.csv",
    "30Y": "DGS30.csv",
}


def series_file_map(spark: SparkSession, folder: str, curve_id: str,
                    files: Mapping[str, str] = TREASURY_SERIES_FILES) -> DataFrame:
    """(curve_id, tenor, path) rows for one curve's series files in ``folder``."""
    rows = [(curve_id, tenor, f"{folder.rstrip('/')}/{name}") for tenor, name in files.items()]
    return spark.createDataFrame(rows, "curve_id string, tenor string, path string")


def read_series_files(spark: SparkSession, file_map: DataFrame) -> DataFrame:
    """Raw quote lines from the series files listed in ``file_map`` (curve_id, tenor, path).

    Only the listed files are read, in one scan; Spark plans a scan from its list of files, so the paths pass
    through the driver. A listed file that does not exist fails the read, and lines that can't be traced to a
    listed file fail the job, as does a date that does not parse (ANSI cast). The value text is kept as is, for the
    usual parsing of missing markers downstream.
    """
    listed = file_map.select("curve_id", "tenor", "path")
    paths = [r.path for r in listed.select("path").distinct().collect()]
    full = spark.createDataFrame([(p, _full_path(spark, p)) for p in paths], "path string, full string")
    owners = listed.join(full, "path").select("curve_id", "tenor", _plain_path(F.col("full")).alias("_path"))
    lines = (
        spark.read.option("header", True)
        .schema("obs_text string, raw_value string")
        # Reading takes patterns, so characters with a meaning there are escaped.
        .csv([re.sub(r"([\[\]{}*?\\])", r"\\\1", p) for p in paths])
        .select(
            F.col("obs_text").cast("date").alias("obs_date"),
            F.coalesce(F.col("raw_value"), F.lit("")).alias("raw_value"),
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_modification_time").alias("loaded_at"),
        )
    )
    # Spark gives the path as a URI, in which a plus sign stands for itself.
    read_from = _plain_path(F.url_decode(F.replace("source_file", F.lit("+"), F.lit("%2B"))))
    joined = lines.withColumn("_path", read_from).join(owners, "_path", "left")
    unknown = F.raise_error(F.concat(F.lit("no listed series file matches "), F.col("source_file")))
    joined = joined.withColumn("curve_id", F.when(F.col("curve_id").isNull(), unknown).otherwise(F.col("curve_id")))
    return joined.select(*[f.name for f in schemas.RATE_QUOTES.fields])


def load_series_files(spark: SparkSession, file_map: DataFrame) -> DataFrame:
    """Typed quotes, one row per listed file of a grid tenor and date; a value that is neither missing nor a number fails."""
    return load_quotes(read_series_files(spark, file_map)).select("curve_id", "obs_date", "tenor", "yield_pct")


def _full_path(spark: SparkSession, path: str) -> str:
    """The path with its file system and, if it is relative, the working folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()


def _plain_path(path: Column) -> Column:
    """A local file's path however it is written: with or without a scheme and doubled slashes."""
    return F.regexp_replace(F.regexp_replace(path, "^file:", ""), "(?<!:)/+", "/")
