"""Round trips through the file readers, using files written from the test tables."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.conftest import data_root
from tripwise.operators import conform
from tripwise.schema import CONFORMED_SCHEMA, TRIP_COLUMNS
from tripwise.sources import files


def _records(spark):
    return spark.read.parquet(os.path.join(data_root("odd"), "trip_records.parquet"))


def test_monthly_files_carry_their_month(spark, scratch):
    trips = _records(spark)
    months = [r[0] for r in trips.select("file_month").distinct().orderBy("file_month").limit(3).collect()]
    for m in months:
        name = f"yellow_tripdata_{m.strftime('%Y-%m')}.parquet"
        trips.where(F.col("file_month") == m).drop("file_month").coalesce(1).write.parquet(os.path.join(scratch, name))
    got = files.scan_monthly_files(spark, os.path.join(scratch, "yellow_tripdata_*.parquet"))
    want = trips.where(F.col("file_month").isin(months))
    assert_same_rows(got.select(*trips.columns).collect(), want.collect())
    ranged = files.scan_month_range(got, months[1].strftime("%Y-%m"), months[2].strftime("%Y-%m"))
    assert ranged.count() == want.where(F.col("file_month") != months[0]).count()


def test_csv_files_to_monthly_parquet(spark, scratch):
    trips = _records(spark).where(F.col("file_month") < F.lit("2011-04-01").cast("date"))
    for m in [r[0] for r in trips.select("file_month").distinct().collect()]:
        name = f"yellow_tripdata_{m.strftime('%Y-%m')}.csv"
        part = trips.where(F.col("file_month") == m).drop("file_month").coalesce(1)
        part.write.option("header", True).csv(os.path.join(scratch, "csv", name))
    out = os.path.join(scratch, "store")
    stored = files.csv_to_monthly_parquet(spark, os.path.join(scratch, "csv", "*"), out)
    assert set(stored.columns) == set(trips.columns)
    assert dict(stored.dtypes)["tip_amount"] == "string"
    typed = conform.cast_canonical(stored)
    want = conform.cast_canonical(trips)
    assert_same_rows(typed.collect(), want.collect())


def test_building_files_by_borough(spark, scratch):
    lots = spark.read.parquet(os.path.join(data_root("odd"), "building_lots.parquet"))
    paths = {}
    for b in [r[0] for r in lots.select("borough").distinct().collect()]:
        path = os.path.join(scratch, f"{b}.csv")
        writer = lots.where(F.col("borough") == b).drop("borough").coalesce(1).write.option("header", True)
        writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        writer.csv(path)
        paths[b] = path
    got = files.read_building_files(spark, paths)
    cols = ["borough", *files.BUILDING_COLUMNS]
    # CSV turns empty strings into nulls, so compare after the same mapping.
    want = lots.select(*cols).withColumn("ZoneDist1", F.nullif("ZoneDist1", F.lit("")))
    assert_same_rows(got.select(*cols).collect(), want.collect())


def test_zone_geojson_polygons_and_multipolygons(spark, scratch):
    zones = spark.read.parquet(os.path.join(data_root("odd"), "taxi_zones.parquet")).orderBy("ordinal").collect()
    features = []
    for z in zones:
        rings = [[[p["x"], p["y"]] for p in ring] for ring in (z["rings"] or [])]
        if z["rings"] is None:
            geometry = None
        elif len(rings) > 1 and z["ordinal"] % 2:
            geometry = {"type": "MultiPolygon", "coordinates": [[r] for r in rings]}
        else:
            geometry = {"type": "Polygon", "coordinates": rings}
        props = {"LocationID": z["LocationID"], "zone": z["zone_name"], "borough": z["borough"]}
        features.append({"type": "Feature", "properties": props, "geometry": geometry})
    path = os.path.join(scratch, "zones.geojson")
    with open(path, "w") as fh:
        json.dump({"type": "FeatureCollection", "features": features}, fh)
    got = files.read_zone_geojson(spark, path)
    want = spark.read.parquet(os.path.join(data_root("odd"), "taxi_zones.parquet"))
    assert_same_rows(got.select(*want.columns).collect(), want.collect())


def test_conform_frames_with_drifting_types(spark):
    trips = _records(spark)
    as_text = trips.select(*[F.col(c).cast("string").alias(c) for c in trips.columns if c != "airport_fee"])
    legacy_names = trips.withColumnRenamed("tip_amount", "Tip_Amt")
    got = conform.conform_frames([trips, as_text, legacy_names])
    assert got.schema == CONFORMED_SCHEMA
    one = conform.cast_canonical(trips).collect()
    rows = got.collect()
    assert len(rows) == 3 * len(one)
    no_fee = conform.cast_canonical(trips).withColumn("airport_fee", F.lit(None).cast("double"))
    text_rows = conform.cast_canonical(as_text)
    assert_same_rows(text_rows.collect(), no_fee.collect())
    assert [c for c in got.columns] == [*TRIP_COLUMNS, "file_month"]
