import datetime as dt

from pyspark.sql import functions as F

from meterflow.functions.parsing import parse_double, parse_long
from meterflow.functions.rounding import exact_mean, exact_sum, half_up_ratio
from meterflow.functions.timecols import (
    instant_date,
    instant_hour,
    instant_minute,
    instant_to_wall_clock,
    parse_wall_clock_text,
    wall_clock_to_instant,
)


def test_exact_mean_rounds_half_up_and_ignores_nulls(spark):
    df = spark.createDataFrame([(1.0,), (1.01,), (None,), (0.5,), (0.51,)], "x double")
    # (1.0 + 1.01 + 0.5 + 0.51) / 4 = 0.755 exactly, so half up gives 0.76
    row = df.agg(exact_mean("x").alias("m"), exact_sum("x").alias("s")).first()
    assert row["m"] == 0.76 and row["s"] == 3.02


def test_exact_mean_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert df.agg(exact_mean("x")).first()[0] is None


def test_half_up_ratio(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 8), (5, 0)], "a long, b long")
    got = [r[0] for r in df.select(half_up_ratio("a", "b", factor=100, scale=2)).collect()]
    assert got == [33.33, 66.67, 12.5, None]


def test_wall_clock_survives_daylight_saving_gap(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 7, 250000),)], "t timestamp_ntz")
        inst = df.select(wall_clock_to_instant("t").alias("i"))
        row = inst.select(
            F.unix_micros("i").alias("us"), instant_date("i").alias("d"), instant_hour("i").alias("h"),
            instant_minute("i").alias("m"), instant_to_wall_clock("i").alias("w"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row["us"] == 1710037807250000
    assert (row["d"], row["h"], row["m"]) == (dt.date(2024, 3, 10), 2, 30)
    assert row["w"] == dt.datetime(2024, 3, 10, 2, 30, 7, 250000)


def test_parse_wall_clock_text(spark):
    texts = ["2024-04-05 13:02:03", " 2024-04-05T13:02:03 ", "04/05/2024 01:02:03 PM", "2024-04-31 10:00:00",
             "0000-00-00 00:00:00", "NULL", "", None, "24-04-05 7:05"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(F.unix_seconds(parse_wall_clock_text("s"))).collect()]
    assert got[:2] == [1712322123, 1712322123]
    assert got[2:] == [None] * 7


def test_parse_numbers(spark):
    texts = ["1", " 2.5 ", "0.98", "NaN", "N/A", "-", "1,5", "abc", "", None, "1e3", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_double("s")).collect()]
    assert got[:3] == [1.0, 2.5, 0.98] and got[3] != got[3]
    assert got[4:10] == [None] * 6 and got[10:] == [1000.0, 0.5]
    longs = [r[0] for r in df.select(parse_long("s")).collect()]
    assert longs[0] == 1 and longs[1:] == [None] * 11


def test_text_times_parse_alike_in_any_session_zone(spark):
    texts = ["2024-03-10 02:30:00", "2024-03-10T02:30:00", " 2024-04-05 13:02:03 ", "2024-04-31 10:00:00",
             "2024-02-29 23:59:59", "2023-02-29 00:00:00", "2024-04-05 24:00:00", "2024-04-05 13:60:00",
             "2024-04-05 13:02:60", "0000-00-00 00:00:00", "+2024-04-05 13:02:03", "2024-4-5 13:02:03"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    fast = [r[0] for r in df.select(F.unix_micros(parse_wall_clock_text("s", utc_session=True))).collect()]
    exact = [r[0] for r in df.select(F.unix_micros(parse_wall_clock_text("s", utc_session=False))).collect()]
    assert fast == exact
    assert fast[0] == fast[1] == 1710037800000000 and fast[4] is not None
    assert fast[3] is None and fast[5:] == [None] * 7
