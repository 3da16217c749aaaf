"""Clock digits and UTC hours do not depend on the session's time zone."""

import pytest
from pyspark.sql import functions as F

from rowtide.functions import json as J
from rowtide.functions.times import format_clock_time, utc_hour


@pytest.fixture(params=["America/New_York", "Asia/Kolkata"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_clock_digits_stay(spark, zone):
    times = ["2025-03-09 02:30:00", "2025-03-05 10:00:07.179", "2025-11-02 01:30:00.5", None]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(
        format_clock_time(F.col("t").cast("timestamp_ntz")).alias("x"))
    assert [r.x for r in rows.collect()] == [
        "2025-03-09T02:30:00.000-0400", "2025-03-05T10:00:07.179-0400", "2025-11-02T01:30:00.500-0400", None]


def test_hours_are_utc(spark, zone):
    rows = spark.range(1).select(F.unix_millis(utc_hour(F.lit(1741500000123))).alias("ms"))
    assert rows.first().ms == 1741500000123 // 3_600_000 * 3_600_000


def test_repeated_field_names_are_json(spark):
    rows = spark.createDataFrame([(b'{"a":1,"a":2}',), (b'{"a":1,',)], "value binary").select(
        J.bad_json_reason(F.col("value")).alias("bad"), J.field_text(J.strict_json(F.col("value")), "a").alias("a"))
    assert [tuple(r) for r in rows.collect()] == [(None, "2"), ("not_json", "")]
