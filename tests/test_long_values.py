"""Long texts in database tables, and numbers that a DECIMAL can't hold."""

from __future__ import annotations

import uuid

import pytest

from lumenlog.functions.geohash import with_geohash
from lumenlog.plans.recharge import recharge_daily, recharge_overview, recharge_per_minute


def test_geohash_beside_a_midpoint_at_any_precision(spark):
    nines, zeros = "9" * 30, "0" * 30
    points = [("112.5", "22.5"), (f"112.4{nines}", f"22.4{nines}"), (f"112.5{zeros}1", "22.5"), ("112.49", "22.49"),
              ("-112.5", "-22.5"), (f"-112.5{zeros}1", f"-22.5{zeros}1"), ("-112.51", "-22.51")]
    found = with_geohash(spark.createDataFrame(points, "lon string, lat string").coalesce(1), "lon", "lat", precision=2)
    upper, lower, still_upper, below, west, further, far = [r["geohash"] for r in found.collect()]
    assert upper == still_upper != lower == below
    assert west != further == far


def test_huge_fees_stop_no_report(spark):
    # made-up orders: two fees of 32 digits on one day, ordinary ones on the next
    rows = [("20260301", "9" * 32), ("20260301", "9" * 32), ("20260302", "0.1"), ("20260302", "0.2")]
    base = spark.createDataFrame(rows, "day string, fee string").selectExpr(
        "day", "'10' AS hour", "'00' AS minute", "1L AS total", "1L AS success", "CAST(fee AS decimal(38,6)) AS money", "5L AS duration_ms")
    for report in (recharge_daily, recharge_overview, recharge_per_minute):
        found = {r["day"]: r["money"] for r in report(base).collect()}
        assert found == {"20260301": pytest.approx(2e32), "20260302": 0.3}
