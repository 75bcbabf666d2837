"""Every job with oracle SQL must return the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from tests.comparison import assert_same_rows, duck
from tests.conftest import data_root
from tripwise import streaming
from tripwise.plans import cleaning, flows, ingest, profiling, redelivery, study, tipping, traffic, zones

CASES = [
    ("trip_row_count", profiling.trip_row_count, profiling.TRIP_ROW_COUNT_SQL),
    ("payment_type_counts", profiling.payment_type_counts, profiling.PAYMENT_TYPE_COUNTS_SQL),
    ("tipped_payment_type_counts", profiling.tipped_payment_type_counts, profiling.TIPPED_PAYMENT_TYPE_COUNTS_SQL),
    ("distance_histogram", profiling.distance_histogram, profiling.DISTANCE_HISTOGRAM_SQL),
    ("duration_histogram", profiling.duration_histogram, profiling.DURATION_HISTOGRAM_SQL),
    ("tip_histogram", profiling.tip_histogram, profiling.TIP_HISTOGRAM_SQL),
    ("pickup_zone_counts", profiling.pickup_zone_counts, profiling.PICKUP_ZONE_COUNTS_SQL),
    ("dropoff_zone_counts", profiling.dropoff_zone_counts, profiling.DROPOFF_ZONE_COUNTS_SQL),
    ("all_trip_histograms", profiling.all_trip_histograms, profiling.ALL_TRIP_HISTOGRAMS_SQL),
    ("repeated_trip_rows", profiling.repeated_trip_rows, profiling.REPEATED_TRIP_ROWS_SQL),
    ("file_month_audit", profiling.file_month_audit, profiling.FILE_MONTH_AUDIT_SQL),
    ("first_months_per_file", profiling.first_months_per_file, profiling.FIRST_MONTHS_PER_FILE_SQL),
    ("trips_per_year", profiling.trips_per_year, profiling.TRIPS_PER_YEAR_SQL),
    ("cleaned_year_check", profiling.cleaned_year_check, profiling.CLEANED_YEAR_CHECK_SQL),
    ("tip_quality_counts", profiling.tip_quality_counts, profiling.TIP_QUALITY_COUNTS_SQL),
    ("duration_tail_shares", profiling.duration_tail_shares, profiling.DURATION_TAIL_SHARES_SQL),
    ("tip_tail_shares", profiling.tip_tail_shares, profiling.TIP_TAIL_SHARES_SQL),
    ("distance_tail_shares", profiling.distance_tail_shares, profiling.DISTANCE_TAIL_SHARES_SQL),
    ("duration_distribution", profiling.duration_distribution, profiling.DURATION_DISTRIBUTION_SQL),
    ("tip_distribution", profiling.tip_distribution, profiling.TIP_DISTRIBUTION_SQL),
    ("distance_distribution", profiling.distance_distribution, profiling.DISTANCE_DISTRIBUTION_SQL),
    ("trip_features", profiling.trip_features, profiling.TRIP_FEATURES_SQL),
    ("yearly_tip_profile", profiling.yearly_tip_profile, profiling.YEARLY_TIP_PROFILE_SQL),
    ("tipped_share_by_year", profiling.tipped_share_by_year, profiling.TIPPED_SHARE_BY_YEAR_SQL),
    ("clean_trip_months", cleaning.clean_trip_months, cleaning.CLEAN_TRIP_MONTHS_SQL),
    ("trip_rejection_quarantine", cleaning.trip_rejection_quarantine, cleaning.TRIP_REJECTION_QUARANTINE_SQL),
    ("cleaning_loss_by_month", cleaning.cleaning_loss_by_month, cleaning.CLEANING_LOSS_BY_MONTH_SQL),
    ("incremental_month_load", cleaning.incremental_month_load, cleaning.INCREMENTAL_MONTH_LOAD_SQL),
    ("convert_text_months", ingest.convert_text_months, ingest.CONVERT_TEXT_MONTHS_SQL),
    ("cast_text_trips", ingest.cast_text_trips, ingest.CAST_TEXT_TRIPS_SQL),
    ("corrupt_line_audit", ingest.corrupt_line_audit, ingest.CORRUPT_LINE_AUDIT_SQL),
    ("legacy_tip_alias", ingest.legacy_tip_alias, ingest.LEGACY_TIP_ALIAS_SQL),
    ("conform_trip_schema", ingest.conform_trip_schema, ingest.CONFORM_TRIP_SCHEMA_SQL),
    ("prepare_trips", ingest.prepare_trips, ingest.PREPARE_TRIPS_SQL),
    ("hourly_tip_and_speed", traffic.hourly_tip_and_speed, traffic.HOURLY_TIP_AND_SPEED_SQL),
    ("speed_by_origin", traffic.speed_by_origin, traffic.SPEED_BY_ORIGIN_SQL),
    ("zone_hourly_speed", traffic.zone_hourly_speed, traffic.ZONE_HOURLY_SPEED_SQL),
    ("tip_by_speed", traffic.tip_by_speed, traffic.TIP_BY_SPEED_SQL),
    ("active_rides_by_hour", traffic.active_rides_by_hour, traffic.ACTIVE_RIDES_BY_HOUR_SQL),
    ("active_rides_stepped_hours", traffic.active_rides_stepped_hours, traffic.ACTIVE_RIDES_STEPPED_HOURS_SQL),
    ("relative_hourly_activity", traffic.relative_hourly_activity, traffic.RELATIVE_HOURLY_ACTIVITY_SQL),
    ("distinct_pickup_days", traffic.distinct_pickup_days, traffic.DISTINCT_PICKUP_DAYS_SQL),
    ("monthly_trip_volume", traffic.monthly_trip_volume, traffic.MONTHLY_TRIP_VOLUME_SQL),
    ("od_hourly_flows", flows.od_hourly_flows, flows.OD_HOURLY_FLOWS_SQL),
    ("od_flows_by_origin", flows.od_flows_by_origin, flows.OD_FLOWS_BY_ORIGIN_SQL),
    ("od_flows_by_origin_weighted", flows.od_flows_by_origin_weighted, flows.OD_FLOWS_BY_ORIGIN_WEIGHTED_SQL),
    ("od_flows_with_zone_shapes", flows.od_flows_with_zone_shapes, flows.OD_FLOWS_WITH_ZONE_SHAPES_SQL),
    ("land_use_hourly_flows", flows.land_use_hourly_flows, flows.LAND_USE_HOURLY_FLOWS_SQL),
    ("destination_share_by_hour", flows.destination_share_by_hour, flows.DESTINATION_SHARE_BY_HOUR_SQL),
    ("top_routes_by_hour", flows.top_routes_by_hour, flows.TOP_ROUTES_BY_HOUR_SQL),
    ("attach_pickup_land_use", tipping.attach_pickup_land_use, tipping.ATTACH_PICKUP_LAND_USE_SQL),
    ("tip_by_land_use", tipping.tip_by_land_use, tipping.TIP_BY_LAND_USE_SQL),
    ("tip_per_mile_by_land_use", tipping.tip_per_mile_by_land_use, tipping.TIP_PER_MILE_BY_LAND_USE_SQL),
    ("dropoff_tip_by_land_use", tipping.dropoff_tip_by_land_use, tipping.DROPOFF_TIP_BY_LAND_USE_SQL),
    ("tip_by_land_use_and_hour", tipping.tip_by_land_use_and_hour, tipping.TIP_BY_LAND_USE_AND_HOUR_SQL),
    ("tip_by_land_use_and_year", tipping.tip_by_land_use_and_year, tipping.TIP_BY_LAND_USE_AND_YEAR_SQL),
    ("land_use_hourly_speed", traffic.land_use_hourly_speed, traffic.LAND_USE_HOURLY_SPEED_SQL),
    ("tip_by_distance_band", tipping.tip_by_distance_band, tipping.TIP_BY_DISTANCE_BAND_SQL),
    ("tipped_share_by_payment", tipping.tipped_share_by_payment, tipping.TIPPED_SHARE_BY_PAYMENT_SQL),
    ("tip_factor_correlations", tipping.tip_factor_correlations, tipping.TIP_FACTOR_CORRELATIONS_SQL),
    ("unlabelled_trip_zones", tipping.unlabelled_trip_zones, tipping.UNLABELLED_TRIP_ZONES_SQL),
    ("located_buildings", zones.located_buildings, zones.LOCATED_BUILDINGS_SQL),
    ("building_zoning_classes", zones.building_zoning_classes, zones.BUILDING_ZONING_CLASSES_SQL),
    ("buildings_in_zones", zones.buildings_in_zones, zones.BUILDINGS_IN_ZONES_SQL),
    ("zone_floor_areas", zones.zone_floor_areas, zones.ZONE_FLOOR_AREAS_SQL),
    ("dominant_land_use", zones.dominant_land_use, zones.DOMINANT_LAND_USE_SQL),
    ("modal_zoning_class", zones.modal_zoning_class, zones.MODAL_ZONING_CLASS_SQL),
    ("build_zone_lookup", zones.build_zone_lookup, zones.BUILD_ZONE_LOOKUP_SQL),
    ("zone_lookup_by_file_ids", zones.zone_lookup_by_file_ids, zones.ZONE_LOOKUP_BY_FILE_IDS_SQL),
    ("zone_lookup_history", zones.zone_lookup_history, zones.ZONE_LOOKUP_HISTORY_SQL),
    ("conform_drifting_files", redelivery.conform_drifting_files, redelivery.CONFORM_DRIFTING_FILES_SQL),
    ("replace_redelivered_months", redelivery.replace_redelivered_months, redelivery.REPLACE_REDELIVERED_MONTHS_SQL),
    ("refresh_hourly_flows", redelivery.refresh_hourly_flows, redelivery.REFRESH_HOURLY_FLOWS_SQL),
    ("column_drift_by_month", redelivery.column_drift_by_month, redelivery.COLUMN_DRIFT_BY_MONTH_SQL),
    ("tip_study_report", study.tip_study_report, study.TIP_STUDY_REPORT_SQL),
    ("area_tips_like_for_like", study.area_tips_like_for_like, study.AREA_TIPS_LIKE_FOR_LIKE_SQL),
    ("tip_by_route_pace", study.tip_by_route_pace, study.TIP_BY_ROUTE_PACE_SQL),
    ("tip_by_land_use_at_ride_time", study.tip_by_land_use_at_ride_time, study.TIP_BY_LAND_USE_AT_RIDE_TIME_SQL),
    ("stream_clean_months", streaming.stream_clean_months, streaming.STREAM_CLEAN_MONTHS_SQL),
    ("stream_text_lines_ingest", streaming.stream_text_lines_ingest, streaming.STREAM_TEXT_LINES_INGEST_SQL),
    ("stream_hourly_tip_speed", streaming.stream_hourly_tip_speed, streaming.STREAM_HOURLY_TIP_SPEED_SQL),
    ("stream_od_flows", streaming.stream_od_flows, streaming.STREAM_OD_FLOWS_SQL),
    ("stream_cleaning_loss", streaming.stream_cleaning_loss, streaming.STREAM_CLEANING_LOSS_SQL),
    ("stream_tip_by_land_use", streaming.stream_tip_by_land_use, streaming.STREAM_TIP_BY_LAND_USE_SQL),
]

# Results whose row order is part of the answer.
ORDERED = {"tip_by_land_use", "tip_per_mile_by_land_use", "cleaned_year_check"}


@pytest.mark.parametrize("root_name", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle_sql(spark, root_name, name, job, sql):
    root = data_root(root_name)
    result = job(spark, root)
    if "rings" in result.columns:
        _assert_same_with_rings(spark, root, result, sql)
        return
    got = result.collect()
    want = duck(root).execute(sql).fetchall()
    assert_same_rows(got, want, ordered=name in ORDERED)


def _assert_same_with_rings(spark, root, result, sql):
    """Rows carrying zone rings: every other column row by row, rings once per zone record.

    Each row's rings must be the rings of its record; checking the distinct (ordinal, rings)
    pairs against the zone table proves that without converting every ring of every row.
    """
    from pyspark.sql import functions as F

    other = [c for c in result.columns if c != "rings"]
    got = result.select(*other).collect()
    want = duck(root).execute(f"SELECT * EXCLUDE (rings) FROM ({sql})").fetchall()
    assert_same_rows(got, want)
    rings_text = F.coalesce(F.to_json("rings"), F.lit("null"))
    per_record = result.groupBy("ordinal").agg(F.count_distinct(rings_text).alias("n"), F.first("rings").alias("rings"))
    assert per_record.where(F.col("n") != 1).count() == 0
    zones = spark.read.parquet(f"{root}/taxi_zones.parquet").select("ordinal", F.col("rings").alias("stored"))
    joined = per_record.join(zones, "ordinal", "left")
    assert joined.where(~F.col("rings").eqNullSafe(F.col("stored"))).count() == 0
