"""Hand-written cases for the operators, on small frames built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from tripwise.operators import flows, landuse, profile, spatial, traffic

RINGS = T.ArrayType(T.ArrayType(T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])))
ZONE_SCHEMA = T.StructType([T.StructField("ordinal", T.IntegerType()), T.StructField("LocationID", T.LongType()),
                            T.StructField("rings", RINGS)])


def box(x0, y0, x1, y1):
    return [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}, {"x": x0, "y": y0}]


def zone_frame(spark):
    # A square with a hole, a diamond, and a two-part zone; the last two share an id.
    diamond = [{"x": 1500.0, "y": 0.0}, {"x": 2000.0, "y": 500.0}, {"x": 1500.0, "y": 1000.0},
               {"x": 1000.0, "y": 500.0}, {"x": 1500.0, "y": 0.0}]
    rows = [
        (0, 1, [box(0.0, 0.0, 1000.0, 1000.0), box(400.0, 400.0, 600.0, 600.0)]),
        (1, 2, [diamond]),
        (2, 3, [box(0.0, 2000.0, 400.0, 3000.0), box(600.0, 2000.0, 1000.0, 3000.0)]),
        (3, 3, [box(2000.0, 2000.0, 2500.0, 2500.0)]),
    ]
    return spark.createDataFrame(rows, ZONE_SCHEMA)


POINTS = [
    (1, 100.0, 100.0),    # inside the square
    (2, 500.0, 500.0),    # in the hole
    (3, 400.0, 500.0),    # on the hole's edge
    (4, 0.0, 500.0),      # on the outer edge
    (5, 1000.0, 1000.0),  # on a vertex
    (6, 1500.0, 500.0),   # diamond centre
    (7, 1999.0, 500.0),   # diamond, near the right vertex
    (8, 1000.0, 500.0),   # diamond's left vertex (also the square's edge)
    (9, 500.0, 2500.0),   # gap between the two parts
    (10, 800.0, 2500.0),  # second part
    (11, 2100.0, 2100.0), # separate record with the same id
    (12, 5000.0, 5000.0), # off the map
    (1, 100.0, 100.0),    # a repeated row
]


def test_points_in_polygons_edges_holes_parts(spark):
    zones = zone_frame(spark)
    pts = spark.createDataFrame(POINTS, "pid long, XCoord double, YCoord double")
    for cell in (150.0, 700.0, 5000.0):
        got = sorted((r["pid"], r["ordinal"]) for r in spatial.points_in_polygons(pts, zones, cell_size=cell).collect())
        assert got == [(1, 0), (1, 0), (6, 1), (7, 1), (10, 2), (11, 3)], cell


def test_points_in_polygons_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    zones = zone_frame(spark)
    zone_rows = zones.collect()
    pts = [(i, float(rnd.randrange(-100, 2600, 50)), float(rnd.randrange(-100, 3100, 50))) for i in range(600)]

    def inside(px, py, rings):
        crossings, touch = 0, False
        for ring in rings:
            for a, b in zip(ring, ring[1:]):
                x1, y1, x2, y2 = a["x"], a["y"], b["x"], b["y"]
                cross = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
                if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                    touch = True
                if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
                    crossings += 1
        return crossings % 2 == 1 and not touch

    want = sorted((i, z["ordinal"]) for i, x, y in pts for z in zone_rows if inside(x, y, z["rings"]))
    df = spark.createDataFrame(pts, "pid long, XCoord double, YCoord double")
    got = sorted((r["pid"], r["ordinal"]) for r in spatial.points_in_polygons(df, zones, cell_size=300.0).collect())
    assert got == want


def test_spatial_plan_has_no_nested_loop_join(spark):
    zones = zone_frame(spark)
    pts = spark.createDataFrame(POINTS, "pid long, XCoord double, YCoord double")
    plan = spatial.points_in_polygons(pts, zones)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def _buildings(spark, rows):
    schema = ("lot_id long, borough string, ZoneDist1 string, ComArea double, ResArea double, OfficeArea double, "
              "RetailArea double, FactryArea double, OtherArea double, XCoord double, YCoord double")
    return spark.createDataFrame(rows, schema)


def test_land_use_votes_and_ties(spark):
    zones = zone_frame(spark)
    # Made-up building lots for the test.
    rows = [
        # zone 0: all areas zero -> ComArea; classes Park 2, Residential 2 -> Park (alphabetical)
        (1, "MN", "PARK", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 100.0, 100.0),
        (2, "MN", "PARKUS", None, None, None, None, None, None, 150.0, 100.0),
        (3, "MN", "R6", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 200.0, 100.0),
        (4, "MN", "BPC", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 250.0, 100.0),
        # zone 1: OtherArea wins; Park 3, Unknown 2, Unspecified 2 -> Park
        (5, "BK", "PARK", 1.0, 0.0, 0.0, 0.0, 0.0, 50.0, 1500.0, 500.0),
        (6, "BK", "PARK", 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1500.0, 400.0),
        (7, "BK", "PARK", 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1500.0, 300.0),
        (8, "BK", "ZNA", 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1500.0, 200.0),
        (9, "BK", "r6", 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1500.0, 600.0),
        (10, "BK", None, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1500.0, 700.0),
        (11, "BK", None, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1500.0, 800.0),
        # unusable coordinates
        (12, "QN", "R6", 9.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 100.0),
        (13, "QN", "R6", 9.0, 0.0, 0.0, 0.0, 0.0, 0.0, None, 100.0),
    ]
    b = _buildings(spark, rows)
    inside = landuse.buildings_in_zones(b, zones)
    dom = {r["LocationID"]: r["Zone"] for r in landuse.dominant_land_use(zones, inside).collect()}
    modal = {r["LocationID"]: r["Zone2"] for r in landuse.modal_zoning_class(zones, inside).collect()}
    assert dom == {1: "ComArea", 2: "OtherArea", 3: "Unknown", 4: "Unknown"}
    assert modal == {1: "Park", 2: "Park", 3: "Unknown", 4: "Unknown"}
    lookup = {r["LocationID"]: r["Zone"] for r in landuse.zone_lookup_by_position(zones, inside).collect()}
    assert lookup == {1: "Park", 2: "Park", 3: "Unknown", 4: "Unknown"}
    areas = {r["LocationID"]: r["buildings"] for r in landuse.zone_floor_areas(inside).collect()}
    assert areas == {1: 4, 2: 7}


def test_zone_lookup_by_file_id_counts_a_building_once(spark):
    # Two records share id 3 and overlap; a building inside both counts once for id 3.
    rows = [(0, 3, [box(0.0, 0.0, 100.0, 100.0)]), (1, 3, [box(50.0, 0.0, 150.0, 100.0)]),
            (2, 5, [box(500.0, 500.0, 600.0, 600.0)])]
    zones = spark.createDataFrame(rows, ZONE_SCHEMA)
    b = _buildings(spark, [
        (1, "MN", "R6", 0.0, 5.0, 0.0, 0.0, 0.0, 0.0, 75.0, 50.0),
        (2, "MN", "C6-4", 9.0, 0.0, 0.0, 0.0, 0.0, 0.0, 20.0, 50.0),
        (3, "MN", "C6-4", 0.0, 0.0, 0.0, 0.0, 0.0, 1.0, 550.0, 550.0),
    ])
    got = {r["LocationID"]: r["Zone"] for r in landuse.zone_lookup_by_file_id(b, zones).collect()}
    assert got == {3: "Commercial", 5: "OtherArea"}


def _rides(spark, pairs):
    rows = [(dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b)) for a, b in pairs]
    return spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")


def test_active_rides_overlap_mode(spark):
    cases = {
        ("2020-01-01 10:05:00", "2020-01-01 10:20:00"): {10: 1},
        ("2020-01-01 10:50:00", "2020-01-01 12:10:00"): {10: 1, 11: 1, 12: 1},
        ("2020-01-01 23:50:00", "2020-01-02 00:10:00"): {23: 1, 0: 1},
        ("2020-01-01 10:00:00", "2020-01-01 09:00:00"): {},
    }
    for pair, want in cases.items():
        got = {r["hours"]: r["active_rides"] for r in traffic.active_rides(_rides(spark, [pair])).collect()}
        assert got == want, pair
    two_days = traffic.active_rides(_rides(spark, [("2020-01-01 10:30:00", "2020-01-03 10:10:00")])).collect()
    got = {r["hours"]: r["active_rides"] for r in two_days}
    assert sum(got.values()) == 49 and got[10] == 3 and got[11] == 2


def test_active_rides_stepped_hours(spark):
    cases = {
        ("2020-01-01 10:05:00", "2020-01-01 10:20:00"): {10: 1, 9: 1},
        ("2020-01-01 10:50:00", "2020-01-01 12:10:00"): {10: 1, 11: 1},
        ("2020-01-01 23:50:00", "2020-01-02 00:10:00"): {h: 1 for h in range(-1, 24)},
    }
    for pair, want in cases.items():
        got = {r["hours"]: r["active_rides"] for r in traffic.active_rides_stepped_hours(_rides(spark, [pair])).collect()}
        assert got == want, pair


def test_relative_activity_averages_one(spark):
    active = spark.createDataFrame([(-1, 99), (0, 10), (1, 30)], "hours int, active_rides long")
    got = {r["hours"]: r["relative"] for r in traffic.relative_activity(active).collect()}
    assert got == {0: 0.5, 1: 1.5}


def test_distinct_days_counts_null_once(spark):
    df = _rides(spark, [("2020-01-01 10:00:00", "2020-01-01 11:00:00"), ("2020-01-02 10:00:00", "2020-01-02 11:00:00")])
    df = df.union(spark.createDataFrame([(None, None)], df.schema))
    assert traffic.distinct_pickup_days(df).first()["days"] == 3


def test_tail_shares_and_distribution(spark):
    hist = spark.createDataFrame([(150.0, 1), (151.0, 1), (-5.0, 1), (None, 1)], "delta_min double, count long")
    got = {r["threshold"]: r["pct"] for r in profile.tail_shares(hist, "delta_min", [150]).collect()}
    assert got == {150: 25.0}
    hist = spark.createDataFrame([(10.0, 3), (200.0, 1)], "delta_min double, count long")
    got = [tuple(r) for r in profile.distribution(hist, "delta_min", 0, 180).collect()]
    assert got == [(10.0, 75.0)]


def test_yearly_profile_and_quality(spark):
    tips = spark.createDataFrame([(2011, 4.0), (2011, 0.0), (2011, -1.0), (2011, None)], "year int, tip double")
    r = profile.yearly_tip_profile(tips).first()
    assert (r["total"], r["null_count"], r["non_zero_count"], r["non_zero_tip_avg"], r["tip_avg"]) == (4, 1, 2, 1.5, 1.0)
    q = profile.tip_quality(tips.withColumnRenamed("tip", "tip_amount")).first()
    assert (q["negative"], q["negative_or_null"]) == (1, 2)


def test_origin_rollups(spark):
    cells = spark.createDataFrame([(1, 7, 8, 1, 10.0), (2, 7, 9, 9, 0.0), (3, None, 9, 5, 4.0)],
                                  "pickup_hour int, PULocationID long, DOLocationID long, count long, avg_tip double")
    plain = {r["LocationID"]: (r["count"], r["avg_tip"]) for r in flows.od_by_origin(cells).collect()}
    weighted = {r["LocationID"]: (r["count"], r["avg_tip"]) for r in flows.od_by_origin(cells, True).collect()}
    assert plain == {7: (10, 5.0)} and weighted == {7: (10, 1.0)}


@pytest.mark.parametrize("n", [1, 2])
def test_tip_per_mile_drops_single_trip_labels(spark, n):
    from tripwise.operators import tipping

    rows = [("A", 1.0, 2.0)] * n + [("B", 1.0, 0.0), ("B", 3.0, 1.0), (None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "Zone string, tip_amount double, trip_distance double")
    got = {r["Zone"]: r["mean_tip_amount_by_dist"] for r in tipping.tip_per_mile_by_label(df).collect()}
    assert got == ({"B": 1.5} if n == 1 else {"A": 0.5, "B": 1.5})


def test_small_helpers(spark):
    from tripwise.operators import conform, landuse as lu, profile as pr

    tips = spark.createDataFrame([(4.0,), (0.0,), (-1.0,), (None,), (12.0,)], "tip_amount double")
    counts = {k: pr.filter_tips(tips, k).count() for k in pr.TIP_SUBSETS}
    assert counts == {"non_negative": 3, "null": 1, "non_zero": 3, "above_ten": 1}
    assert pr.drop_incomplete(spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (2.0, None)], "v double, s string")).count() == 1
    renamed = conform.project_rename(tips, {"tip_amount": "tip"})
    assert renamed.columns == ["tip"]
    zones = zone_frame(spark)
    assert [r["LocationID"] for r in lu.position_ids(zones).orderBy("ordinal").collect()] == [1, 2, 3, 4]
    pt = spark.createDataFrame([(1.0, 2.0)], "XCoord double, YCoord double").select(lu.make_point().alias("p")).first()["p"]
    assert (pt["x"], pt["y"]) == (1.0, 2.0)


def test_broadcast_check_falls_back_to_a_shuffle_join(spark):
    from tripwise.operators.joins import broadcast_if_small
    from tripwise.operators.trips import attach_label

    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        trips = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "PULocationID long")
        lookup = spark.createDataFrame([(1, "A"), (2, "B")], "LocationID long, Zone string")
        small = attach_label(trips, broadcast_if_small(lookup, max_rows=10))
        large = attach_label(trips, broadcast_if_small(lookup, max_rows=1))
        plan_small = small._jdf.queryExecution().executedPlan().toString()
        plan_large = large._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan_small and "BroadcastHashJoin" not in plan_large
        want = sorted([(1, "A"), (2, "B"), (2, "B"), (3, None), (None, None)], key=str)
        assert sorted(map(tuple, small.collect()), key=str) == want
        assert sorted(map(tuple, large.collect()), key=str) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_repeated_rows_are_dealt_out_before_they_are_counted(spark, capsys):
    rows = [("a", 0.0, None), ("a", -0.0, None), ("a", float("nan"), 1), ("a", float("nan"), 1), ("a", 0.0, 1), ("b", 0.0, None)]
    trips = spark.createDataFrame(rows, "file_month string, fare_amount double, VendorID long").repartition(3)
    found = profile.repeated_rows(trips)
    assert sorted(map(tuple, found.collect())) == [("a", 5, 3, 2), ("b", 1, 1, 0)]
    found.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[-1]
    assert plan.rindex("hashpartitioning(file_month") > plan.rindex("HashAggregate")
