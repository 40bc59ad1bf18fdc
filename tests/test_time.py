"""Event-time arithmetic does not depend on the session time zone."""

import datetime as dt

from pyspark.sql import functions as F

from txnrisk.functions.timefn import micros


def test_micros_ignore_the_session_zone_and_its_daylight_saving_gap(spark):
    # 02:30 on 2026-03-08 does not exist in New York (clocks jump from 02:00 to 03:00).
    values = [dt.datetime(2026, 3, 8, 1, 59, 59, 999999), dt.datetime(2026, 3, 8, 2, 30),
              dt.datetime(2026, 3, 8, 3, 0, 0, 1)]
    df = spark.createDataFrame([(v,) for v in values], "ts timestamp_ntz")
    epoch = dt.datetime(1970, 1, 1)
    want = [(v - epoch) // dt.timedelta(microseconds=1) for v in values]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r.us for r in df.select(micros(F.col("ts")).alias("us")).collect()]
            assert got == want, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
