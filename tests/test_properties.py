"""Property tests: generated rides and trips checked against plain-Python statements."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripwise.operators import cleaning, profile, traffic
from tripwise.schema import TRIP_RECORD_SCHEMA

BASE = dt.datetime(2020, 3, 1)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Generated rides and trips are made up for the test.
rides = st.lists(
    st.tuples(st.integers(0, 60 * 24 * 40), st.integers(-600, 60 * 24 * 5)),  # pickup minute, duration minutes
    min_size=1,
    max_size=40,
)


def _frame(spark, pairs):
    rows = [(BASE + dt.timedelta(minutes=a, seconds=7), BASE + dt.timedelta(minutes=a + d, seconds=7)) for a, d in pairs]
    return spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"), rows


@SETTINGS
@given(pairs=rides)
def test_active_rides_equal_hour_by_hour_expansion(spark, pairs):
    df, rows = _frame(spark, pairs)
    want = Counter()
    for p, d in rows:
        if d < p:
            continue
        h = p.replace(minute=0, second=0)
        while h <= d:
            want[h.hour] += 1
            h += dt.timedelta(hours=1)
    got = {r["hours"]: r["active_rides"] for r in traffic.active_rides(df).collect()}
    assert got == dict(want)


@SETTINGS
@given(pairs=rides)
def test_stepped_hours_equal_python_range(spark, pairs):
    df, rows = _frame(spark, pairs)
    want = Counter()
    for p, d in rows:
        a, b = p.hour, d.hour
        want.update(range(a, b) if a <= b - 1 else range(a, b - 2, -1))
    got = {r["hours"]: r["active_rides"] for r in traffic.active_rides_stepped_hours(df).collect()}
    assert got == dict(want)


trip_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.floats(-5, 120, allow_nan=False)),
        st.one_of(st.none(), st.floats(-2, 100, allow_nan=False)),
        st.integers(-70, 130),
        st.integers(-30, 600),
    ),
    min_size=1,
    max_size=60,
)


def _trips(spark, rows):
    data = []
    names = TRIP_RECORD_SCHEMA.fieldNames()
    for tip, dist, day, minutes in rows:
        pu = BASE + dt.timedelta(days=day)
        values = dict.fromkeys(names)
        values.update(tip_amount=tip, trip_distance=dist, tpep_pickup_datetime=pu,
                      tpep_dropoff_datetime=pu + dt.timedelta(minutes=minutes), file_month=BASE.date())
        data.append(tuple(values[n] for n in names))
    return spark.createDataFrame(data, TRIP_RECORD_SCHEMA)


@SETTINGS
@given(rows=trip_rows)
def test_cleaning_partitions_rows_and_is_idempotent(spark, rows):
    df = _trips(spark, rows)
    kept = cleaning.clean_trips(df)
    n_kept = kept.count()
    assert cleaning.clean_trips(kept).count() == n_kept
    assert n_kept + cleaning.rejected_trips(df).count() == len(rows)
    loss = cleaning.cleaning_loss(df).first()
    assert loss["total"] == len(rows) and loss["kept"] == n_kept


@SETTINGS
@given(rows=trip_rows)
def test_histograms_sum_to_rows_and_tails_never_rise(spark, rows):
    df = _trips(spark, rows)
    hist = profile.all_histograms(df).collect()
    for m in ("trip_distance", "tip_amount", "delta_min"):
        assert sum(r["count"] for r in hist if r["measure"] == m) == len(rows)
    tails = profile.tail_shares(profile.tip_histogram(df), "tip_amount", list(range(0, 121, 10))).collect()
    pcts = [r["pct"] for r in sorted(tails, key=lambda r: r["threshold"])]
    assert all(a >= b for a, b in zip(pcts, pcts[1:]))
