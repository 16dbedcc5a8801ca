import datetime as dt

from pyspark.sql import functions as F

from seatline.functions.columns import haversine_miles, iso_ts, lenient_url_decode, url_path


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_fraction_digits_beyond_micros_are_dropped(spark):
    assert one(spark, iso_ts(F.lit("2026-01-02T03:04:55.8066667Z"))) == dt.datetime(2026, 1, 2, 3, 4, 55, 806666)
    assert one(spark, iso_ts(F.lit("not a time"))) is None


def test_url_decode_keeps_stray_percent(spark):
    assert one(spark, lenient_url_decode(F.lit("caf%C3%A9"))) == "café"
    assert one(spark, lenient_url_decode(F.lit("100%"))) == "100%"
    assert one(spark, lenient_url_decode(F.lit("a+b"))) == "a b"


def test_url_path(spark):
    assert one(spark, url_path(F.lit("https://x.example/a/b?q=1#f"))) == "/a/b"
    assert one(spark, url_path(F.lit("https://x.example"))) is None
    assert one(spark, url_path(F.lit("https://x.example?q=1"), bare="/")) == "/"


def test_haversine_one_degree_of_latitude(spark):
    d = one(spark, haversine_miles(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(0.0)))
    assert abs(d - 69.09) < 0.05
