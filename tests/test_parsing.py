"""Tolerant typing of raw strings."""

import datetime as dt

from pyspark.sql import functions as F

from nightledger.functions.parsing import normalize_label, parse_date, parse_timestamp


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("v")).first()["v"]


def test_dates(spark):
    good = {"2024-03-05": dt.date(2024, 3, 5), "2024-3-5": dt.date(2024, 3, 5), "9999-12-31": dt.date(9999, 12, 31),
            "2024-02-29": dt.date(2024, 2, 29)}
    for s, want in good.items():
        assert _one(spark, parse_date, s) == want
    for s in ["2031", "2031-03", "2031-02-30", "2031-03-01 junk", " 2024-01-01", "03/01/2024", "2024/03/01",
              "", "2024-03-01T00:00:00Z", "0000-01-01", "2024-03-01\n", None]:
        assert _one(spark, parse_date, s) is None, s


def test_timestamps_are_utc(spark):
    cases = {
        "2024-03-01T10:00:00Z": dt.datetime(2024, 3, 1, 10),
        "2024-03-01 10:00:00": dt.datetime(2024, 3, 1, 10),
        "2024-03-01T10:00:00.123Z": dt.datetime(2024, 3, 1, 10, 0, 0, 123000),
        "2024-03-01T10:00:00+08:00": dt.datetime(2024, 3, 1, 2),
        "2024-03-01": dt.datetime(2024, 3, 1),
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string").select(
        "s", F.date_format(parse_timestamp(F.col("s")), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("v")
    )
    for row in df.collect():
        assert row["v"] == cases[row["s"]].strftime("%Y-%m-%d %H:%M:%S.%f"), row["s"]
    for s in ["10:00:00", "yesterday", "2025-13-01 00:00:00", "9999-99-99 00:00:00", "N/A", "", "01-12-2025",
              "2024-03-01T24:00:00Z", "0000-01-01T00:00:00Z", "2024-03-01T10:00:00Z\n"]:
        assert _one(spark, parse_timestamp, s) is None, s


def test_status_normalization(spark):
    for raw, want in [(" Active ", "active"), ("\tACTIVE\n", "active"), (" Cancelled ", "cancelled"),
                      ("", ""), (None, None), ("pending", "pending")]:
        assert _one(spark, normalize_label, raw) == want
