"""Physical plan checks: no Python evaluation, no nested-loop joins, filters at the scan."""

from __future__ import annotations

import pytest

from tests.conftest import data_root
from tripwise.plans import cleaning, common, flows, ingest, profiling, tipping, traffic, zones

JOBS = [
    profiling.trip_row_count, profiling.payment_type_counts, profiling.all_trip_histograms,
    profiling.repeated_trip_rows, profiling.first_months_per_file, profiling.cleaned_year_check,
    profiling.duration_tail_shares, profiling.duration_distribution, profiling.approx_duration_percentiles,
    profiling.trip_features, profiling.tipped_share_by_year, profiling.large_tip_quartiles,
    cleaning.cleaning_loss_by_month, ingest.cast_text_trips, ingest.corrupt_line_audit, ingest.legacy_tip_alias,
    ingest.schema_inventory, traffic.speed_by_origin, traffic.tip_by_speed, traffic.active_rides_by_hour,
    traffic.active_rides_stepped_hours, traffic.relative_hourly_activity, traffic.distinct_pickup_days,
    traffic.monthly_trip_volume, traffic.zone_hourly_speed, traffic.land_use_hourly_speed,
    flows.od_flows_by_origin, flows.od_flows_with_zone_shapes, flows.land_use_hourly_flows,
    flows.destination_share_by_hour, flows.top_routes_by_hour, flows.approx_route_counts_by_hour,
    tipping.tip_by_land_use, tipping.attach_pickup_land_use, tipping.tip_per_mile_by_land_use,
    tipping.tip_factor_correlations, tipping.tip_least_squares_fit, tipping.approx_tip_quantiles_by_land_use,
    tipping.unlabelled_trip_zones, tipping.tip_by_land_use_and_year,
    zones.located_buildings, zones.building_zoning_classes, zones.buildings_in_zones, zones.zone_floor_areas,
    zones.dominant_land_use, zones.modal_zoning_class, zones.zone_lookup_by_file_ids,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_or_nested_loops(spark, job):
    plan = _plan(job(spark, data_root("sf0.001")))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_cleaning_ranges_reach_the_scan(spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(common.cleaned_trips(spark, data_root("sf0.001")))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    for pushed in ("GreaterThanOrEqual(tip_amount,0.0)", "LessThanOrEqual(tip_amount,100.0)",
                   "GreaterThanOrEqual(trip_distance,0.0)", "LessThanOrEqual(trip_distance,85.0)"):
        assert pushed in plan


def test_label_join_reads_only_needed_trip_columns(spark):
    plan = _plan(tipping.tip_by_land_use(spark, data_root("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "trip_records" in line][0]
    assert "fare_amount" not in scan and "VendorID" not in scan
    assert "BroadcastHashJoin" in plan


def test_yearly_profile_scans_each_source_once(spark):
    plan = _plan(profiling.tipped_share_by_year(spark, data_root("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    for table in ("legacy_trips", "trip_records", "trip_lines"):
        assert sum(table in line for line in scans) == 1
