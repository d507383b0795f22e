import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from curvewise.functions import parse_quote_value, utc_date


def test_quote_text_is_read_as_percent_or_missing(spark):
    df = spark.createDataFrame([(".",), ("",), (" 4.08 ",), ("-0.5",), ("+1.",), (".25",), ("\t3.1",), (None,)], "raw string")
    got = [r.v for r in df.select(parse_quote_value(F.col("raw")).alias("v")).collect()]
    assert got == [None, None, 4.08, -0.5, 1.0, 0.25, 3.1, None]


@pytest.mark.parametrize("junk", ["abc", "4.0.1", "1e5", "4,08", "--1"])
def test_junk_text_fails_the_job(spark, junk):
    df = spark.createDataFrame([(junk,)], "raw string")
    with pytest.raises(PySparkException):
        df.select(parse_quote_value(F.col("raw"))).collect()


def test_utc_date_ignores_the_session_time_zone(spark):
    # 23:30 UTC is already the next day in the Tokyo session zone of the tests.
    ts = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    assert df.select(utc_date(F.col("ts")).alias("d")).first().d == dt.date(2024, 3, 1)
