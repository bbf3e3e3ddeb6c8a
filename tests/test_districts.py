"""Business districts of users' requests on a few made-up rows."""

from __future__ import annotations

from lumenlog.functions.ids import ID_COLUMNS
from lumenlog.plans.geo import geohash_index, user_districts


def test_requests_count_for_every_district_of_their_cell(spark):
    rows = [("a", "116.30", "39.90"), ("a", "116.30", "39.90"), ("a", "116.300001", "39.90"), ("b", "116.30", "39.90"),
            ("b", "100.0", "30.0"), (None, "116.30", "39.90"), ("c", "0.0", "0.0"), ("c", "x", None)]
    ids = ", ".join(f"{c} string" for c in ID_COLUMNS)
    ads = spark.createDataFrame([(lon, lat, imei, *[None] * (len(ID_COLUMNS) - 1)) for imei, lon, lat in rows], f"long string, lat string, {ids}")
    cell = geohash_index(ads.limit(1).select("long", "lat")).first()["geohash"]
    areas = spark.createDataFrame([(cell, "x;y;;x"), ("unused00", "z")], "geohash string, business string")
    assert sorted(map(tuple, user_districts(ads, areas).collect())) == [("IM:a", "x", 3), ("IM:a", "y", 3), ("IM:b", "x", 1), ("IM:b", "y", 1)]
