"""Hand-written cases for the column expressions and cleaning rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.functions import labels, measures, text
from tripwise.operators import cleaning
from tripwise.schema import TRIP_RECORD_SCHEMA


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def one_column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", dtype)]))


def test_whole_bucket_rounds_half_away_from_zero(spark):
    df = one_column(spark, [0.5, 2.5, -2.5, 1.49, None], T.DoubleType())
    got = [r[0] for r in df.select(measures.whole_bucket("v")).collect()]
    assert got == [1.0, 3.0, -3.0, 1.0, None]


def test_payment_label(spark):
    df = one_column(spark, [1, 5, 0, 6, 7, None], T.LongType())
    got = [r[0] for r in df.select(labels.payment_label("v")).collect()]
    assert got == ["Credit card", "Unknown", None, "Voided trip", None, None]


def test_zoning_class_rules(spark):
    codes = ["C4-2/R7", "M1-2/R6", "M1-1", "BPC", "PARKUS", "r6", " R6", None, "ZNA", "PARK", "R6"]
    df = one_column(spark, codes, T.StringType())
    got = [r[0] for r in df.select(labels.zoning_class("v")).collect()]
    assert got == [
        "Commercial", "Mixed", "Manufacturing", "Residential", "Park", "Unknown", "Unknown",
        "Unspecified", "Unknown", "Park", "Residential",
    ]


def test_final_zone_label_precedence(spark):
    rows = [(132, "ComArea", "Park"), (132, "ComArea", "Commercial"), (199, "ResArea", "Mixed"),
            (5, "ComArea", "Mixed"), (6, "ResArea", "Unknown"), (7, "OfficeArea", "Mixed"), (8, "Unknown", "Unknown")]
    df = spark.createDataFrame(rows, "lid long, zone string, zone2 string")
    got = [r[0] for r in df.select(labels.final_zone_label("lid", "zone", "zone2")).collect()]
    assert got == ["Park", "Airport", "Jail", "Commercial", "Residential", "OfficeArea", "Unknown"]


def test_ride_minutes_speed_and_tip_per_mile(spark):
    rows = [
        (ts("2020-01-01 10:00:00"), ts("2020-01-01 10:00:00"), 0.0, 1.0),
        (ts("2020-01-01 10:00:00.900"), ts("2020-01-01 10:01:00.100"), 2.0, 0.0),
        (ts("2020-01-01 10:00:00"), ts("2020-01-01 09:58:00"), 1.0, None),
    ]
    df = spark.createDataFrame(rows, "p timestamp_ntz, d timestamp_ntz, dist double, tip double")
    minutes = measures.ride_minutes("p", "d")
    got = df.select(
        minutes.alias("m"), measures.speed("dist", minutes).alias("s"), measures.tip_per_mile("tip", "dist").alias("t")
    ).collect()
    assert got[0]["m"] == 0.0 and got[0]["s"] is None and got[0]["t"] == 0.0
    assert got[1]["m"] == 1.0 and got[1]["s"] == 2.0 and got[1]["t"] == 0.0
    assert got[2]["m"] == -2.0 and got[2]["s"] == -0.5 and got[2]["t"] == 0.0


def test_ride_minutes_ignore_session_time_zone(spark):
    df = spark.createDataFrame([(ts("2019-03-10 01:30:00"), ts("2019-03-10 03:30:00"))], "p timestamp_ntz, d timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(measures.ride_minutes("p", "d"), measures.hour_of_day("d"), measures.pickup_date("p")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert tuple(got) == (120.0, 3, "2019-03-10")


def test_text_parsing_helpers(spark):
    # Made-up field values for the test, several of them deliberately malformed.
    df = one_column(spark, ["1", "1.0", "x", "-.5", "+7.9", "N/A", "--", "1e5", "12345678901234567890", None], T.StringType())
    got = df.select(text.integer_part_or_null("v").alias("i"), text.decimal_or_null("v").alias("d")).collect()
    assert [r["i"] for r in got] == [1, 1, None, 0, 7, None, None, None, None, None]
    assert [r["d"] for r in got][:5] == [1.0, 1.0, None, -0.5, 7.9]
    stamps = one_column(spark, ["2019-01-01 10:00:00", "01/21/2019 01:42", "2019-02-30 00:00:00", "2019-01-01 1:00:00"], T.StringType())
    got = [r[0] for r in stamps.select(text.timestamp_or_null("v")).collect()]
    assert got == [ts("2019-01-01 10:00:00"), None, None, None]


def test_strip_one_cr_and_file_month(spark):
    df = spark.createDataFrame([("a\r\r", "yellow_tripdata_2019-07_000.csv"), ("b\r", "other.csv")], "l string, f string")
    got = df.select(text.strip_one_cr("l"), text.file_month_from_name("f")).collect()
    assert tuple(got[0]) == ("a\r", dt.date(2019, 7, 1))
    assert tuple(got[1]) == ("b", None)


def _trip(spark, rows):
    cols = {f.name: None for f in TRIP_RECORD_SCHEMA.fields}
    data = []
    for r in rows:
        d = dict(cols)
        d.update(r)
        data.append(tuple(d[f.name] for f in TRIP_RECORD_SCHEMA.fields))
    return spark.createDataFrame(data, TRIP_RECORD_SCHEMA)


def _ok(**kw):
    base = {
        "tip_amount": 1.0, "trip_distance": 1.0, "file_month": dt.date(2020, 3, 1),
        "tpep_pickup_datetime": ts("2020-03-05 10:00:00"), "tpep_dropoff_datetime": ts("2020-03-05 10:10:00"),
    }
    base.update(kw)
    return base


def test_cleaning_bounds(spark):
    rows = [
        _ok(tip_amount=-0.01), _ok(tip_amount=0.0), _ok(tip_amount=100.0), _ok(tip_amount=100.01), _ok(tip_amount=None),
        _ok(trip_distance=-0.1), _ok(trip_distance=0.0), _ok(trip_distance=85.0), _ok(trip_distance=85.1),
        _ok(trip_distance=None),
        _ok(tpep_pickup_datetime=ts("2020-01-31 23:59:59")), _ok(tpep_pickup_datetime=ts("2020-02-01 00:00:00")),
        _ok(tpep_pickup_datetime=ts("2020-04-30 23:59:59")), _ok(tpep_pickup_datetime=ts("2020-05-01 00:00:00")),
        _ok(tpep_dropoff_datetime=ts("2020-05-01 00:00:00")), _ok(tpep_dropoff_datetime=None),
        _ok(tpep_dropoff_datetime=ts("2020-03-05 09:00:00")),
    ]
    df = _trip(spark, rows).withColumn("i", F.monotonically_increasing_id())
    kept = sorted(r["i"] for r in cleaning.clean_trips(df).collect())
    ids = [r["i"] for r in df.collect()]
    assert kept == [ids[i] for i in (1, 2, 6, 7, 11, 12, 16)]
    reasons = {r["i"]: r["reject_reason"] for r in cleaning.rejected_trips(df).collect()}
    assert [reasons.get(ids[i]) for i in (0, 4, 5, 10, 13, 15)] == ["tip", "tip", "distance", "pickup", "pickup", "dropoff"]
    # Cleaning is idempotent.
    once = cleaning.clean_trips(df)
    assert cleaning.clean_trips(once).count() == once.count()


def test_max_minutes_bound(spark):
    df = _trip(spark, [_ok(tpep_dropoff_datetime=ts("2020-03-05 09:00:00")), _ok()])
    rules = cleaning.CleaningRules(max_minutes=180)
    assert cleaning.clean_trips(df, rules).count() == 1
