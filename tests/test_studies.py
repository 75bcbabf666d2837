"""Tip comparisons and predictions against rows worked out by hand. All rides here are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.test_reruns import ZONES, _square
from tripwise.operators import comparison, prediction, spatial

RIDES = ("Zone string, PULocationID long, DOLocationID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
         "trip_distance double, payment_type long, fare_amount double, tip_amount double, file_month date")


def rides(spark, *rows):
    """Rides from dictionaries of what differs from a ride of ten minutes in 2020."""
    def ride(zone="Park", pickup=1, dropoff=2, hour=10, minutes=10, miles=1.0, payment=1, fare=10.0, tip=1.0, year=2020):
        at = dt.datetime(year, 3, 5, hour)
        return zone, pickup, dropoff, at, at + dt.timedelta(minutes=minutes), miles, payment, fare, tip, dt.date(year, 3, 1)

    return spark.createDataFrame([ride(**row) for row in rows], RIDES)


def test_areas_are_compared_with_alike_rides(spark):
    rows = [{"tip": 1.0}, {"tip": 2.0, "zone": "Jail", "miles": 1.4}, {"tip": 6.0, "zone": "Jail", "payment": None}, {"tip": 0.0, "zone": "Jail", "hour": 3},
            {"tip": 50.0, "zone": "Unknown"}, {"tip": 50.0, "zone": None}]
    found = {r["Zone"]: tuple(r)[1:] for r in comparison.tips_like_for_like(rides(spark, *rows)).collect()}
    assert found == {"Park": (1, 1.0, 1.5, pytest.approx(2 / 3)), "Jail": (3, pytest.approx(8 / 3), 2.5, pytest.approx(16 / 15))}
    assert comparison.tips_like_for_like(rides(spark, {"tip": 0.0})).first()["ratio"] is None


def test_pace_is_measured_against_the_own_route(spark):
    rows = [{"minutes": m, "tip": float(m), "fare": f} for m, f in ((10, 10.0), (20, 0.0), (30, 10.0), (50, 10.0))]
    rows += [{"pickup": 2, "dropoff": 1, "minutes": 90}, {"pickup": 264}, {"dropoff": None}, {"minutes": 0}]
    found = {r["pace"]: tuple(r)[1:] for r in comparison.tips_by_route_pace(rides(spark, *rows)).collect()}
    assert found == {"faster": (2, 15.0, 1.0), "slower": (2, 40.0, 4.0), "usual": (1, 1.0, pytest.approx(0.1))}


def test_rides_take_the_label_of_their_time(spark):
    lookups = [(2012, 1, "Park"), (2015, 1, "Unknown"), (2017, 1, "Jail"), (2012, 2, "Unknown"), (2017, 2, "Unknown")]
    periods = comparison.label_periods(spark.createDataFrame(lookups, "file_year long, LocationID long, Zone string"))
    rows = [{"year": year, "tip": float(year - 2000)} for year in (2011, 2016, 2017, 2023)] + [{"pickup": 2}, {"pickup": None}, {"pickup": 99}]
    found = comparison.tip_by_label_of_the_time(rides(spark, *rows).drop("Zone"), F.broadcast(periods))
    assert {tuple(r) for r in found.collect()} == {("Park", 2, 13.5, 2), ("Jail", 2, 20.0, 0)}


def test_predictions_fall_back_to_what_is_known(spark):
    past = rides(spark, *[{"tip": 4.0}] * 60, *[{"tip": 0.0, "payment": 2}] * 60, {"tip": 2.0, "payment": None, "fare": None})
    levels = prediction.learn_tips(past)
    later = rides(spark, {}, {"payment": 2}, {"payment": 2, "fare": 1e9, "pickup": 77}, {"payment": 5}, {"payment": None, "fare": None, "pickup": None})
    found = {(r["payment_type"], r["fare_amount"]): (r["predicted"], r["baseline"]) for r in prediction.predict_tips(later, levels).collect()}
    mean = 242 / 121
    assert len(found) == 5 and all(baseline == pytest.approx(mean) for _, baseline in found.values())
    assert found[1, 10.0][0] > 3.9 and found[2, 10.0][0] < 0.1 and found[2, 1e9][0] == pytest.approx(20 * mean / 80)
    assert found[5, 10.0][0] == pytest.approx(mean) and found[None, None][0] == pytest.approx(mean)


def test_prediction_errors_by_month(spark):
    later = rides(spark, {"tip": 1.0}, {"tip": 3.0})
    found = prediction.prediction_errors(prediction.predict_tips(later, prediction.learn_tips(rides(spark, {"tip": 2.0})))).first()
    assert tuple(found)[1:] == (2, 2.0, pytest.approx(2.0), pytest.approx(1.0), pytest.approx(1.0))
    untrained = prediction.prediction_errors(prediction.predict_tips(later, prediction.learn_tips(later.limit(0)))).first()
    assert tuple(untrained)[1:] == (2, 2.0, None, None, None)


def test_cells_without_an_edge_answer_alone(spark):
    hole = [(4.0, 4.0), (6.0, 4.0), (6.0, 6.0), (4.0, 6.0), (4.0, 4.0)]
    ordinal, location, name, borough, rings = _square(0, 1, 0.0)
    zones = spark.createDataFrame([(ordinal, location, name, borough, [*rings, [{"x": x, "y": y} for x, y in hole]])], ZONES)
    cells = {(r["cx"], r["cy"]): r["whole"] for r in spatial.zone_cells(zones, spatial.banded_edges(zones, 0.5), 0.5).collect()}
    assert sum(cells.values()) > len(cells) / 2 and (10, 10) not in cells
    for (cx, cy), whole in cells.items():
        x, y = cx / 2, cy / 2
        clear = 0 < x < 9.5 and 0 < y < 9.5 and not (3.5 <= x <= 6 and 3.5 <= y <= 6)
        assert not whole or clear, (x, y)
