"""Whole jobs: approximate answers within their bounds, stored outputs, restarts and streams."""

from __future__ import annotations

import glob
import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, duck
from tests.conftest import data_root
from tripwise import streaming
from tripwise.plans import cleaning, flows, ingest, profiling, tipping, traffic
from tripwise.plans.common import CLEANED_TRIPS_SQL, RIDE_MINUTES_SQL


def _rank_ok(values, q, p, slack):
    """True when q is one of the values and some rank of it lies within slack of ceil(p n)."""
    values = sorted(values)
    n = len(values)
    if q not in values:
        return False
    lo = values.index(q) + 1
    hi = n - values[::-1].index(q)
    target = math.ceil(p * n)
    return lo - slack <= target <= hi + slack


@pytest.mark.parametrize("root_name", ["odd", "sf0.01"])
def test_large_tip_quartiles_rank_bound(spark, root_name):
    root = data_root(root_name)
    tips = [r[0] for r in duck(root).execute("SELECT tip_amount FROM trip_records WHERE tip_amount > 10").fetchall()]
    got = profiling.large_tip_quartiles(spark, root).first()
    for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        assert _rank_ok(tips, got[name], p, len(tips) / 1_000_000), (name, got[name])


@pytest.mark.parametrize("root_name", ["odd", "sf0.01"])
def test_duration_percentiles_rank_bound(spark, root_name):
    root = data_root(root_name)
    sql = f"SELECT {RIDE_MINUTES_SQL} FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL"
    minutes = [r[0] for r in duck(root).execute(sql).fetchall()]
    got = {r["p"]: r["minutes"] for r in profiling.approx_duration_percentiles(spark, root).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for p, q in got.items():
        assert _rank_ok(minutes, q, p, 0.001 * len(minutes)), (p, q)


def test_tip_quantiles_by_land_use_rank_bound(spark):
    root = data_root("sf0.01")
    labelled = tipping.attach_pickup_land_use(spark, root)
    per_label = {}
    for r in labelled.select("Zone", "tip_amount").collect():
        if r["Zone"] not in (None, "Unknown"):
            per_label.setdefault(r["Zone"], []).append(r["tip_amount"])
    got = tipping.approx_tip_quantiles_by_land_use(spark, root).collect()
    assert sorted(r["Zone"] for r in got) == sorted(per_label)
    for r in got:
        tips = per_label[r["Zone"]]
        assert r["trips"] == len(tips)
        assert _rank_ok(tips, r["tip_p50"], 0.5, 0.01 * len(tips))
        assert _rank_ok(tips, r["tip_p90"], 0.9, 0.01 * len(tips))


def test_route_counts_within_five_percent(spark):
    root = data_root("sf0.01")
    sql = f"""SELECT hour(tpep_pickup_datetime), count(*),
                     count(DISTINCT CASE WHEN PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
                                         THEN (PULocationID, DOLocationID) END)
              FROM ({CLEANED_TRIPS_SQL}) GROUP BY 1"""
    want = {r[0]: (r[1], r[2]) for r in duck(root).execute(sql).fetchall()}
    got = {r["pickup_hour"]: (r["trips"], r["routes"]) for r in flows.approx_route_counts_by_hour(spark, root).collect()}
    assert sorted(got) == sorted(want)
    for h, (trips, routes) in got.items():
        assert trips == want[h][0]
        assert abs(routes - want[h][1]) <= 0.05 * want[h][1]


@pytest.mark.parametrize("root_name", ["odd", "sf0.01"])
def test_least_squares_matches_numpy(spark, root_name):
    root = data_root(root_name)
    rows = duck(root).execute(f"SELECT tip_amount, trip_distance, {RIDE_MINUTES_SQL} FROM ({CLEANED_TRIPS_SQL})").fetchall()
    y = np.array([r[0] for r in rows])
    x = np.array([[1.0, r[1], r[2]] for r in rows])
    want = np.linalg.lstsq(x, y, rcond=None)[0]
    got = {r["term"]: r["coefficient"] for r in tipping.tip_least_squares_fit(spark, root).collect()}
    assert np.allclose([got["intercept"], got["trip_distance"], got["minutes"]], want, rtol=1e-6, atol=1e-9)


@pytest.mark.parametrize("root_name", ["odd", "sf0.001"])
def test_schema_inventory_lists_footers_and_header(spark, root_name):
    root = data_root(root_name)
    got = {(r["source"], r["position"]): (r["column_name"], r["data_type"]) for r in ingest.schema_inventory(spark, root).collect()}
    for source in ("trip_records", "legacy_trips"):
        names = pq.ParquetFile(os.path.join(root, f"{source}.parquet")).schema_arrow.names
        assert [got[(source, i + 1)][0] for i in range(len(names))] == names
    assert got[("trip_records", 2)][1] == "timestamp_ntz" and got[("trip_records", 20)][1] == "date"
    header = [got[("trip_lines", i)] for i in range(1, 19)]
    assert header[0] == ("VendorID", "string") and header[-1] == ("congestion_surcharge", "string")
    assert ("trip_lines", 19) not in got


def _cleaned_rows(root):
    return duck(root).execute(CLEANED_TRIPS_SQL).fetchall()


def test_incremental_load_resumes_without_repeats(spark, scratch):
    root = data_root("odd")
    store = os.path.join(scratch, "store")
    first = cleaning.incremental_month_load(spark, root, store, stop_after=3)
    assert first.select("file_month").distinct().count() == 3
    # A month stopped midway: its folder holds a stray part and no commit marker.
    months = sorted(r[0] for r in spark.read.parquet(os.path.join(root, "trip_records.parquet")).select("file_month").distinct().collect())
    partial = os.path.join(store, f"file_month={months[3].isoformat()}")
    spark.read.parquet(os.path.join(root, "trip_records.parquet")).limit(5).drop("file_month").write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    done = cleaning.incremental_month_load(spark, root, store)
    assert_same_rows(done.collect(), _cleaned_rows(root))
    again = cleaning.incremental_month_load(spark, root, store)
    assert again.count() == len(_cleaned_rows(root))


def test_clean_trip_months_rerun_replaces_only_listed_months(spark, scratch):
    root = data_root("odd")
    out = os.path.join(scratch, "clean")
    full = cleaning.clean_trip_months(spark, root, out)
    n = full.count()
    months = full.select("file_month").distinct().count()
    columns = full.columns
    month = full.select("file_month").first()[0].isoformat()
    cleaning.clean_trip_months(spark, root, out, months=[month])
    assert cleaning.clean_trip_months(spark, root, out, months=[month]).count() == n
    assert_same_rows(spark.read.parquet(out).select(*columns).collect(), _cleaned_rows(root))
    assert len(glob.glob(os.path.join(out, "file_month=*"))) == months


def test_prepare_trips_rerun_is_idempotent(spark, scratch):
    root = data_root("odd")
    out = os.path.join(scratch, "prep")
    first = sorted(map(tuple, ingest.prepare_trips(spark, root, out).collect()), key=str)
    second = sorted(map(tuple, ingest.prepare_trips(spark, root, out, months=["2019-07-01"]).collect()), key=str)
    assert first == second
    assert os.path.isdir(os.path.join(out, "text_months", "file_month=2019-07-01"))


def test_single_csv_and_reports(spark, scratch):
    root = data_root("odd")
    od = os.path.join(scratch, "od")
    flows.od_hourly_flows(spark, root, od)
    parts = glob.glob(os.path.join(od, "part-*"))
    assert len(parts) == 1
    with open(parts[0]) as fh:
        assert not fh.readline().startswith("pickup_hour")
    rep = os.path.join(scratch, "hist")
    profiling.tip_histogram(spark, root, rep)
    (part,) = glob.glob(os.path.join(rep, "part-*"))
    with open(part) as fh:
        assert fh.readline().strip() == "tip_amount,count"
    prof = os.path.join(scratch, "profile")
    profiling.yearly_tip_profile(spark, root, prof)
    (part,) = glob.glob(os.path.join(prof, "part-*"))
    with open(part) as fh:
        assert fh.readline().strip() == "year total null_count non_zero_count non_zero_tip_avg tip_avg"


def _split_root(spark, scratch, parts=4):
    """A copy of the odd tables whose trips and text lines arrive as several files."""
    src = data_root("odd")
    root = os.path.join(scratch, "tables")
    os.makedirs(root)
    for name in ("taxi_zones", "building_lots", "legacy_trips"):
        os.symlink(os.path.join(src, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    for name in ("trip_records", "trip_lines"):
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        os.makedirs(os.path.join(root, f"{name}.parquet"))
        step = math.ceil(table.num_rows / parts)
        for i in range(parts):
            pq.write_table(table.slice(i * step, step), os.path.join(root, f"{name}.parquet", f"part-{i}.parquet"))
    return src, root


def test_streams_match_batch_over_several_batches(spark, scratch):
    src, root = _split_root(spark, scratch)
    con = duck(src)
    out = os.path.join(scratch, "streams")
    cases = [
        (streaming.stream_clean_months, streaming.STREAM_CLEAN_MONTHS_SQL),
        (streaming.stream_text_lines_ingest, streaming.STREAM_TEXT_LINES_INGEST_SQL),
        (streaming.stream_hourly_tip_speed, streaming.STREAM_HOURLY_TIP_SPEED_SQL),
        (streaming.stream_od_flows, streaming.STREAM_OD_FLOWS_SQL),
        (streaming.stream_cleaning_loss, streaming.STREAM_CLEANING_LOSS_SQL),
        (streaming.stream_tip_by_land_use, streaming.STREAM_TIP_BY_LAND_USE_SQL),
    ]
    for job, sql in cases:
        got = job(spark, root, os.path.join(out, job.__name__), max_files_per_trigger=1).collect()
        assert_same_rows(got, con.execute(sql).fetchall())


def test_stream_restart_adds_only_new_files(spark, scratch):
    src, root = _split_root(spark, scratch)
    folder = os.path.join(root, "trip_records.parquet")
    held = os.path.join(scratch, "held.parquet")
    os.rename(os.path.join(folder, "part-3.parquet"), held)
    out = os.path.join(scratch, "restart")
    streaming.stream_clean_months(spark, root, out, max_files_per_trigger=1)
    loss = os.path.join(scratch, "restart_loss")
    streaming.stream_cleaning_loss(spark, root, loss)
    os.rename(held, os.path.join(folder, "part-3.parquet"))
    got = streaming.stream_clean_months(spark, root, out, max_files_per_trigger=1).collect()
    assert_same_rows(got, duck(src).execute(streaming.STREAM_CLEAN_MONTHS_SQL).fetchall())
    got = streaming.stream_cleaning_loss(spark, root, loss).collect()
    assert_same_rows(got, duck(src).execute(streaming.STREAM_CLEANING_LOSS_SQL).fetchall())


def test_whole_table_invariants(spark):
    root = data_root("odd")
    cleaned = len(_cleaned_rows(root))
    relative = [r["relative"] for r in traffic.relative_hourly_activity(spark, root).collect()]
    assert abs(sum(relative) / len(relative) - 1.0) < 1e-9
    shares = {}
    for r in flows.destination_share_by_hour(spark, root).collect():
        shares[r["pickup_hour"]] = shares.get(r["pickup_hour"], 0.0) + r["share"]
    assert all(abs(v - 1.0) < 1e-9 for v in shares.values())
    assert sum(r["count"] for r in flows.od_hourly_flows(spark, root).collect()) == cleaned
    assert tipping.attach_pickup_land_use(spark, root).count() == cleaned


def test_report_append_and_lookup_reuse(spark, scratch):
    from pyspark.sql import types as T

    from tripwise.plans import zones
    from tripwise.sources.sinks import read_report, write_report

    schema = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("n", T.LongType())])
    out = os.path.join(scratch, "audit")
    write_report(spark.createDataFrame([(2011, 3)], schema), out, sep=" ")
    write_report(spark.createDataFrame([(2012, 4)], schema), out, sep=" ", mode="append")
    assert sorted(tuple(r) for r in read_report(spark, out, schema, sep=" ").collect()) == [(2011, 3), (2012, 4)]

    root = data_root("sf0.001")
    path = os.path.join(scratch, "lookup")
    first = zones.zone_lookup(spark, root, path).count()
    marker = os.path.join(path, "_SUCCESS")
    before = os.path.getmtime(marker)
    assert zones.zone_lookup(spark, root, path).count() == first and os.path.getmtime(marker) == before
