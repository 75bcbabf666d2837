"""Stored results: computed once, readable after reruns, and updated month by month.

All trips, zones, buildings and files here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.test_reruns import FEBRUARY, JANUARY, LINES, LOTS, MARCH, STORE, ZONES, _lines, _lot, _save, _square, _trip
from tripwise.plans import archive, cleaning, ingest, redelivery, tipping
from tripwise.schema import CONFORMED_SCHEMA, TRIP_RECORD_SCHEMA
from tripwise.sources.archive import schema_groups
from tripwise.sources.sinks import read_monthly, write_monthly


def test_a_rerun_of_a_store_computes_its_rows_once(spark, scratch):
    out, computed = f"{scratch}/store", spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(n):
        computed.add(1)
        return n

    rows = spark.createDataFrame([(1, JANUARY), (2, FEBRUARY), (3, FEBRUARY), (4, None)], STORE)
    write_monthly(rows, out)
    write_monthly(rows.where("n > 1 AND n < 4").select(counted.asNondeterministic()("n").alias("n"), "file_month"), out)
    assert computed.value == 2
    assert sorted(tuple(r) for r in read_monthly(spark, out, STORE).collect()) == [(2, FEBRUARY), (3, FEBRUARY)]


def test_results_stay_readable_when_their_job_runs_again(spark, scratch):
    _save(spark, [_trip(JANUARY), _trip(FEBRUARY)], TRIP_RECORD_SCHEMA, scratch, "trip_records")
    _save(spark, [], LINES, scratch, "trip_lines")
    jobs = [ingest.prepare_trips, ingest.conform_trip_schema, cleaning.clean_trip_months]
    first = [job(spark, scratch) for job in jobs]
    assert [job(spark, scratch).count() for job in jobs] == [2, 2, 2]
    assert [df.count() for df in first] == [2, 2, 2]


def test_a_current_lookup_is_used_without_reading_the_buildings(spark, scratch):
    _save(spark, [_trip(JANUARY, 3.0)], TRIP_RECORD_SCHEMA, scratch, "trip_records")
    _save(spark, [_square(0, 7, 0.0), _square(1, 8, 20.0)], ZONES, scratch, "taxi_zones")
    _save(spark, [_lot(1, "R1", 5.0)], LOTS, scratch, "building_lots")
    want = [("Airport", 3.0)]
    assert [tuple(r) for r in tipping.tip_by_land_use(spark, scratch).collect()] == want
    folder = f"{scratch}/building_lots.parquet"
    # Unreadable content of the same size and age: reading any of it would fail.
    for name in os.listdir(folder):
        path = f"{folder}/{name}"
        before = os.stat(path)
        with open(path, "wb") as file:
            file.write(b"x" * before.st_size)
        os.utime(path, ns=(before.st_atime_ns, before.st_mtime_ns))
    assert [tuple(r) for r in tipping.tip_by_land_use(spark, scratch).collect()] == want


def test_incremental_load_passes_empty_months_and_reloads_corrected_ones(spark, scratch):
    out = f"{scratch}/store"

    def load(rows, **options):
        _save(spark, rows, TRIP_RECORD_SCHEMA, scratch, "trip_records")
        spark.catalog.clearCache()
        found = cleaning.incremental_month_load(spark, scratch, out, **options)
        return sorted((r["file_month"], r["tip_amount"]) for r in found.collect())

    # No row of January has a valid tip, so its month stays empty for good.
    rows = [_trip(JANUARY, -1.0), _trip(FEBRUARY, 2.0), _trip(MARCH, 3.0), _trip(MARCH, 3.0)]
    assert [load(rows, stop_after=1) for _ in range(4)] == [
        [], [(FEBRUARY, 2.0)], [(FEBRUARY, 2.0), (MARCH, 3.0), (MARCH, 3.0)], [(FEBRUARY, 2.0), (MARCH, 3.0), (MARCH, 3.0)]]
    rows[1:3] = [_trip(FEBRUARY, 5.0), _trip(MARCH, 4.0)]
    assert load(rows) == [(FEBRUARY, 5.0), (MARCH, 3.0), (MARCH, 4.0)]


def test_a_value_that_moves_to_another_column_changes_the_content(spark):
    rows = spark.createDataFrame([(JANUARY, 1, None), (FEBRUARY, None, 1), (MARCH, 1, None), (MARCH, 1, None)], "file_month date, a int, b int")
    same_month = rows.withColumn("file_month", F.lit(JANUARY))
    found = [cleaning.delivered_content(same_month.where(condition)).first()["delivered"] for condition in ("a = 1", "b = 1")]
    assert found[0] != found[1] and found[0].startswith("3:")


def test_only_redelivered_months_are_counted_again(spark, scratch):
    trips = [_trip(JANUARY, 1.0), _trip(JANUARY, 2.0), _trip(FEBRUARY, 3.0), _trip(MARCH, 6.0)]
    store, flows = f"{scratch}/trips", f"{scratch}/flows"
    write_monthly(spark.createDataFrame(trips, TRIP_RECORD_SCHEMA), store)
    redelivery.update_flows(read_monthly(spark, store, TRIP_RECORD_SCHEMA), flows)
    kept = os.stat(f"{flows}/file_month=2020-03-01").st_mtime_ns
    header = "tpep_pickup_datetime,tpep_dropoff_datetime,trip_distance,tip_amount,PULocationID,DOLocationID"
    # February is withdrawn; January has one ride left.
    lines = spark.createDataFrame(_lines("2020-01", header, "2020-01-05 10:00:00,2020-01-05 10:05:00,1,8,1,1") + _lines("2020-02", header), LINES)
    for _ in range(2):
        months = redelivery.replace_months(store, lines)
        redelivery.update_flows(read_monthly(spark, store, CONFORMED_SCHEMA), flows, months)
        found = read_monthly(spark, flows, redelivery.FLOW_STORE_SCHEMA).orderBy("file_month").collect()
        assert [tuple(r) for r in found] == [(10, 1, 1, 1, 8.0, JANUARY), (10, 1, 1, 1, 6.0, MARCH)]
    assert os.stat(f"{flows}/file_month=2020-03-01").st_mtime_ns == kept
    assert [tuple(r) for r in redelivery.flows.od_cells_of_months(read_monthly(spark, flows, redelivery.FLOW_STORE_SCHEMA)).collect()] == [(10, 1, 1, 2, 7.0)]


def test_column_drift_between_months(spark, scratch):
    rows = _lines("2020-01", "VendorID, tip_amt ,\r") + _lines("2020-03", "vendorid, tip_amt ,fee") + _lines("2020-04", "fee,Tip_Amount,vendorid")
    _save(spark, rows, LINES, scratch, "redelivered_lines")
    found = {(r["file_month"].month, r["column_name"]): (r["written"], r["change"]) for r in redelivery.column_drift_by_month(spark, scratch).collect()}
    assert found == {
        (1, "vendorid"): ("VendorID", None), (1, "tip_amount"): (" tip_amt ", None), (1, ""): ("", None),
        (3, "vendorid"): ("vendorid", "renamed"), (3, "tip_amount"): (" tip_amt ", "same"), (3, ""): (None, "dropped"), (3, "fee"): ("fee", "added"),
        (4, "vendorid"): ("vendorid", "same"), (4, "tip_amount"): ("Tip_Amount", "renamed"), (4, "fee"): ("fee", "same"),
    }


def _archive_month(spark, scratch, month: str, select: list[str]) -> None:
    trip = spark.createDataFrame([_trip(dt.date.fromisoformat(f"{month}-01"))], TRIP_RECORD_SCHEMA)
    trip.selectExpr("tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "tip_amount", *select).coalesce(1).write.parquet(
        f"{scratch}/parquet/yellow_tripdata_{month}"
    )


def test_an_archive_of_many_layouts_becomes_one_store(spark, scratch):
    _archive_month(spark, scratch, "2020-01", ["2L AS passenger_count"])
    _archive_month(spark, scratch, "2020-02", ["3.0D AS passenger_count", "0.5D AS Airport_fee"])
    _archive_month(spark, scratch, "2020-03", ["4L AS passenger_count", "'Y' AS store_and_fwd_flag"])
    paths = [f"{scratch}/parquet/yellow_tripdata_2020-0{m}" for m in (1, 2, 3)]
    groups = schema_groups(spark, paths)
    assert [p for _, p in groups] == [[paths[0], paths[2]], [paths[1]]] and len(groups[0][0]) == 6
    os.makedirs(f"{scratch}/csv")
    with open(f"{scratch}/csv/yellow_tripdata_2019-12.csv", "w", newline="") as file:
        header = "tip_amount,trip_distance,tpep_dropoff_datetime,tpep_pickup_datetime,passenger_count\r\n"
        file.write(header + "7,1,2019-12-05 10:05:00,2019-12-05 10:00:00,5.0\r\n\r\n" + header + "-7,1,2019-12-05 10:05:00,2019-12-05 10:00:00,1\r\n")
    for _ in range(2):
        found = archive.ingest_archive(spark, f"{scratch}/parquet", f"{scratch}/csv", f"{scratch}/out").orderBy("file_month").collect()
        assert [(str(r["file_month"])[:7], r["passenger_count"], r["tip_amount"], r["airport_fee"], r["store_and_fwd_flag"]) for r in found] == [
            ("2019-12", 5, 7.0, None, None), ("2020-01", 2, 1.0, None, None), ("2020-02", 3, 1.0, 0.5, None), ("2020-03", 4, 1.0, None, "Y")]
    columns = {tuple(r) for r in spark.read.parquet(f"{scratch}/out/columns").collect()}
    assert {("2020", "parquet", "passenger_count", "bigint"), ("2020", "parquet", "passenger_count", "double"), ("2019", "csv", "tip_amount", "string")} <= columns
