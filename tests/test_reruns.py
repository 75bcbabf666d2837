"""Reruns, changed inputs and odd deliveries against rows worked out by hand.

All trips, zones, buildings and text lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.operators import conform, landuse, profile, tipping, traffic
from tripwise.plans import cleaning, flows, ingest, redelivery, zones
from tripwise.schema import TEXT_HEADER, TRIP_RECORD_SCHEMA
from tripwise.sources import text_delivery
from tripwise.sources.sinks import read_monthly, read_report, write_monthly

STORE = T.StructType([T.StructField("n", T.LongType()), T.StructField("file_month", T.DateType())])
JANUARY, FEBRUARY, MARCH = (dt.date(2020, m, 1) for m in (1, 2, 3))


def _trip(month: dt.date, tip: float = 1.0) -> tuple:
    at = dt.datetime(month.year, month.month, 5, 10)
    values = {"tpep_pickup_datetime": at, "tpep_dropoff_datetime": at + dt.timedelta(minutes=9), "trip_distance": 2.0,
              "tip_amount": tip, "PULocationID": 1, "DOLocationID": 1, "file_month": month}
    return tuple(values.get(c) for c in TRIP_RECORD_SCHEMA.fieldNames())


def _save(spark, rows, schema, root, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def _square(ordinal, location, x):
    ring = [(x, 0.0), (x + 10, 0.0), (x + 10, 10.0), (x, 10.0), (x, 0.0)]
    return ordinal, location, f"zone {ordinal}", "MN", [[{"x": a, "y": b} for a, b in ring]]


ZONES = "ordinal int, LocationID long, zone_name string, borough string, rings array<array<struct<x: double, y: double>>>"
LOTS = ("lot_id long, borough string, Address string, ZoneDist1 string, ComArea double, ResArea double, OfficeArea double, "
        "RetailArea double, FactryArea double, OtherArea double, XCoord double, YCoord double")


def _lot(lot_id, code, x):
    return lot_id, "MN", "1 Test Street", code, 5.0, 0.0, 0.0, 0.0, 0.0, 0.0, x, 5.0


def test_months_without_surviving_rows_are_emptied(spark, scratch):
    out = f"{scratch}/store"
    write_monthly(spark.createDataFrame([(1, JANUARY), (2, FEBRUARY), (3, MARCH)], STORE), out)
    write_monthly(spark.createDataFrame([(4, JANUARY)], STORE), out, months=["2020-01-01", "2020-02-01"])
    assert sorted(map(tuple, read_monthly(spark, out, STORE).collect())) == [(3, MARCH), (4, JANUARY)]
    write_monthly(spark.createDataFrame([(5, FEBRUARY)], STORE), out)
    assert [tuple(r) for r in read_monthly(spark, out, STORE).collect()] == [(5, FEBRUARY)]


def test_changed_buildings_give_a_new_lookup_and_keep_the_old_files(spark, scratch):
    _save(spark, [_square(0, 1, 0.0)], ZONES, scratch, "taxi_zones")
    _save(spark, [_lot(1, "C1", 5.0)], LOTS, scratch, "building_lots")
    waiting, built = zones.zone_lookup(spark, scratch), zones.build_zone_lookup(spark, scratch)
    _save(spark, [_lot(1, "PARK", 5.0), _lot(2, "PARK", 6.0)], LOTS, scratch, "building_lots")
    # Id 1 is the airport unless the zone is mostly park.
    assert [r["Zone"] for r in zones.build_zone_lookup(spark, scratch).collect()] == ["Park"]
    assert [r["Zone"] for r in zones.zone_lookup(spark, scratch).collect()] == ["Park"]
    assert [r["Zone"] for r in waiting.collect()] == [r["Zone"] for r in built.collect()] == ["Airport"]


def test_zone_records_without_id_vote_together(spark):
    records = spark.createDataFrame([_square(0, None, 0.0), _square(1, None, 20.0), _square(2, 7, 40.0)], ZONES)
    lots = spark.createDataFrame([_lot(1, "PARK", 5.0), _lot(2, "PARK", 25.0), _lot(3, "R2", 45.0)], LOTS)
    assert dict(landuse.zone_lookup_by_file_id(lots, records).collect()) == {None: "Park", 7: "Commercial"}


def test_incremental_load_keeps_finished_months_and_reloads_grown_ones(spark, scratch):
    out = f"{scratch}/store"

    def load(rows):
        _save(spark, rows, TRIP_RECORD_SCHEMA, scratch, "trip_records")
        spark.catalog.clearCache()
        return cleaning.incremental_month_load(spark, scratch, out).groupBy("file_month").count().collect()

    def written(month):
        return os.stat(f"{out}/file_month={month}/_SUCCESS").st_mtime_ns

    load([_trip(FEBRUARY), _trip(MARCH)])
    before = written(FEBRUARY), written(MARCH)
    found = load([_trip(JANUARY), _trip(FEBRUARY), _trip(MARCH), _trip(MARCH)])
    assert dict(map(tuple, found)) == {JANUARY: 1, FEBRUARY: 1, MARCH: 2}
    assert written(FEBRUARY) == before[0] and written(MARCH) > before[1]


def test_text_audit_lists_header_only_files_and_counts_stray_line_ends(spark, scratch):
    good = "1,2019-03-01 10:00:00,2019-03-01 10:05:00,1,2.5,1,N,1,2,1,9,0,0,1,0,0,10,0"
    rows = [("yellow_tripdata_2019-02_000.csv", 1, TEXT_HEADER), ("yellow_tripdata_2019-03_000.csv", 1, TEXT_HEADER),
            ("yellow_tripdata_2019-03_000.csv", 2, good), ("yellow_tripdata_2019-03_000.csv", 3, good.replace(",2.5,", ",2.5\r,"))]
    _save(spark, rows, "file_name string, line_no long, line string", scratch, "trip_lines")
    audit = {r["file_name"][16:23]: (r["data_lines"], r["corrupt_lines"]) for r in ingest.corrupt_line_audit(spark, scratch).collect()}
    assert audit == {"2019-02": (0, 0), "2019-03": (2, 1)}
    assert [r["trip_distance"] for r in ingest.cast_text_trips(spark, scratch).orderBy("line_no").collect()] == [2.5, None]


def test_conform_finds_columns_in_any_case_and_cuts_fractions(spark):
    row = conform.cast_canonical(spark.createDataFrame([("1.9999999", 2.5, 3.0)], "passenger_count string, Airport_fee double, TIP_AMT double")).first()
    assert (row["passenger_count"], row["airport_fee"], row["tip_amount"]) == (1, 2.5, 3.0)


def test_large_zone_shapes_are_not_broadcast(spark):
    records = spark.createDataFrame([_square(0, 1, 0.0), _square(1, 2, 20.0)], ZONES)
    hinted = [flows.broadcast_shapes(records, points)._jdf.queryExecution().logical().toString() for points in (10, 9)]
    assert "ResolvedHint" in hinted[0] or "UnresolvedHint" in hinted[0]
    assert "Hint" not in hinted[1]


def test_delivery_range_lists_every_month(spark, scratch):
    late = list(_trip(FEBRUARY))
    late[TRIP_RECORD_SCHEMA.fieldNames().index("tpep_pickup_datetime")] = dt.datetime(2020, 3, 1)
    _save(spark, [_trip(JANUARY), _trip(FEBRUARY), tuple(late), _trip(dt.date(2020, 4, 1))], TRIP_RECORD_SCHEMA, scratch, "trip_records")
    _save(spark, [], "file_name string, line_no long, line string", scratch, "trip_lines")
    found = ingest.delivery_range_check(spark, scratch, "2020-01", "2020-03").orderBy("file_month").collect()
    assert [tuple(r) for r in found] == [(JANUARY, 1, 1), (FEBRUARY, 2, 1), (MARCH, 0, 0)]


def test_legacy_rides_get_codes_and_strict_timestamps(spark):
    schema = ("Trip_Pickup_DateTime string, Trip_Dropoff_DateTime string, Passenger_Count long, Trip_Distance double, Payment_Type string, "
              "Fare_Amt double, surcharge double, mta_tax double, Tip_Amt double, Tolls_Amt double, Total_Amt double, file_month date")
    rest = (1, 2.0, 5.0, 0.5, None, 1.0, 0.0, 6.5, dt.date(2009, 1, 1))
    rows = [(" 2009-01-02 03:04:05", "01/02/2009 03:04", *rest[:2], " CREDIT ", *rest[2:]), (None, None, *rest[:2], "Cas", *rest[2:])]
    first, second = ingest.conform_legacy(spark.createDataFrame(rows, schema)).collect()
    assert (first["tpep_pickup_datetime"], first["tpep_dropoff_datetime"], first["payment_type"]) == (dt.datetime(2009, 1, 2, 3, 4, 5), None, 1)
    assert (second["payment_type"], second["tip_amount"], second["extra"], second["airport_fee"]) == (None, 1.0, 0.5, None)


def test_card_tips_by_year(spark, scratch):
    at = TRIP_RECORD_SCHEMA.fieldNames().index

    def ride(payment, tip, fare):
        row = list(_trip(JANUARY, tip))
        row[at("payment_type")], row[at("fare_amount")] = payment, fare
        return tuple(row)

    _save(spark, [ride(1, 2.0, 10.0), ride(1, 4.0, 0.0), ride(2, 0.0, 10.0), ride(None, 0.0, 1.0)], TRIP_RECORD_SCHEMA, scratch, "trip_records")
    _save(spark, [], "file_name string, line_no long, line string", scratch, "trip_lines")
    legacy = ", ".join(f"{c} {'date' if c == 'file_month' else 'string' if 'Date' in c or c == 'Payment_Type' else 'double'}" for c in ingest.LEGACY_COLUMNS)
    _save(spark, [], legacy, scratch, "legacy_trips")
    assert [tuple(r) for r in ingest.card_tip_trend(spark, scratch).collect()] == [(2020, 4, 0.5, 3.0, 0.2)]


def test_reports_lose_their_row_number_column(spark, scratch):
    schema = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("n", T.LongType())])
    with open(f"{scratch}/report.csv", "w") as file:
        file.write(",year,n\n0,2011,3\n1,2012,4\n")
    assert [tuple(r) for r in read_report(spark, f"{scratch}/report.csv", schema).collect()] == [(2011, 3), (2012, 4)]


def test_no_trips_mean_no_pickup_days(spark):
    assert traffic.distinct_pickup_days(spark.createDataFrame([], TRIP_RECORD_SCHEMA)).first()["days"] == 0


def test_quantiles_take_the_value_at_the_rank(spark):
    rows = [("a", float(v)) for v in (1, 1, 2, 5)] + [("b", 7.0), ("b", None)]
    found = profile.value_quantiles(spark.createDataFrame(rows, "k string, v double"), "v", (0.5, 0.75, 0.9), by=["k"])
    assert {r["k"]: (r["n"], r["q"]) for r in found.collect()} == {"a": (4, [1.0, 2.0, 5.0]), "b": (1, [7.0, 7.0, 7.0])}
    assert profile.large_tip_quartiles(spark.createDataFrame([], TRIP_RECORD_SCHEMA)).first() == (None, None, None)
    assert "percentile" not in found.select(F.col("q"))._jdf.queryExecution().toString()


def _lines(month: str, header: str, *rows: str) -> list[tuple]:
    return [(f"yellow_tripdata_{month}_000.csv", i + 1, line) for i, line in enumerate((header, *rows))]


LINES = "file_name string, line_no long, line string"


def test_each_file_is_read_by_its_own_header(spark):
    header = ",TIP_AMT, trip_distance ,Airport_fee,tip_amount,colour\r"
    rows = _lines("2021-05", header, "0,1.5,2,0.5,9,red\r", header, "\r", "1, 3 ,x", "2,1,1,1,1,1,1,1") + _lines("2021-06", "VendorID", "2")
    found = text_delivery.typed_by_own_header(spark.createDataFrame(rows, LINES)).orderBy("file_name", "line_no").collect()
    picked = [(r["line_no"], r["tip_amount"], r["trip_distance"], r["airport_fee"], r["VendorID"]) for r in found]
    assert picked == [(2, 1.5, 2.0, 0.5, None), (5, 3.0, None, None, None), (6, 1.0, 1.0, 1.0, None), (2, None, None, None, 2)]


def test_redelivered_months_are_replaced_whole(spark, scratch):
    header = "tpep_pickup_datetime,tpep_dropoff_datetime,trip_distance,tip_amount"
    _save(spark, [_trip(JANUARY), _trip(JANUARY), _trip(FEBRUARY), _trip(MARCH)], TRIP_RECORD_SCHEMA, scratch, "trip_records")
    _save(spark, [], LINES, scratch, "trip_lines")
    # February has no data left, January one good ride and one without a valid tip, and April is new.
    good = "2020-01-05 10:00:00,2020-01-05 10:05:00,1,7"
    rows = _lines("2020-01", header, good, good.replace(",7", ",-7")) + _lines("2020-02", header) + _lines("2020-04", header, good.replace("-01-", "-04-"))
    _save(spark, rows, LINES, scratch, "redelivered_lines")
    for _ in range(2):
        found = redelivery.replace_redelivered_months(spark, scratch, f"{scratch}/store").orderBy("file_month").collect()
        assert [(r["file_month"], r["tip_amount"]) for r in found] == [(JANUARY, 7.0), (MARCH, 1.0), (dt.date(2020, 4, 1), 7.0)]


def test_explained_share_of_tips(spark):
    at = dt.datetime(2020, 1, 5, 10)

    def report(*rides):
        rows = [(zone, at, at + dt.timedelta(minutes=m), 1.0, tip) for zone, m, tip in rides]
        schema = "Zone string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double, tip_amount double"
        return {r["factor"]: tuple(r)[1:] for r in tipping.explained_variation(spark.createDataFrame(rows, schema)).collect()}

    found = report(("Park", 10, 1.0), ("Park", 20, 1.0), ("Jail", 10, 3.0), ("Jail", 20, 3.0), ("Unknown", 10, 50.0), (None, 10, 50.0), ("Park", 0, 50.0))
    assert found == {"pickup_land_use": (4, 2, 1.0), "pickup_hour": (4, 1, 0.0), "distance": (4, 1, 0.0), "duration": (4, 2, 0.0), "speed": (4, 2, 0.0)}
    assert report(("Park", 10, 0.1), ("Jail", 20, 0.1), ("Jail", 20, 0.1))["pickup_land_use"] == (3, 2, None)
    assert set(report(("Unknown", 10, 1.0)).values()) == {(0, 0, None)}


def test_zone_labels_follow_the_releases(spark):
    records = spark.createDataFrame([_square(0, 1, 0.0), _square(1, 2, 20.0)], ZONES)
    lots = [(2012, *_lot(1, "R1", 25.0)), (2015, *_lot(1, "PARK", 25.0)), (2020, *_lot(2, "R1", 0.0))]
    lookups = landuse.zone_lookup_by_release(spark.createDataFrame(lots, f"file_year long, {LOTS}"), records)
    found = {(r["file_year"], r["LocationID"]): (r["Zone"], r["previous_zone"]) for r in landuse.with_previous_label(lookups).collect()}
    # Zone 1 is an airport whatever its buildings; the release of 2020 has no located building.
    assert found == {
        (2012, 1): ("Airport", None), (2015, 1): ("Airport", "Airport"), (2020, 1): ("Airport", "Airport"),
        (2012, 2): ("Commercial", None), (2015, 2): ("Park", "Commercial"), (2020, 2): ("Unknown", "Park"),
    }
