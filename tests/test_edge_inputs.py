"""Inputs at the edges of each format; all rows are made up for the tests."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from lumenlog.functions.geohash import with_geohash
from lumenlog.functions.parsing import millis17, strip_trailing
from lumenlog.plans.ratings import top_rated_movies
from lumenlog.plans.teachers import teacher_hits
from lumenlog.sources.recharge import ingest_recharge_json


def _column(spark, values, column):
    return [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string").select(column).collect()]


def test_second_60_is_no_time(spark):
    assert _column(spark, ["20260301101559000", "20260301101560000"], millis17("v").isNotNull()) == [True, False]


def test_only_whole_json_objects_are_messages(spark):
    values = ['{"orderId":"1"}', '{"orderId":"2"} trailing', '{"orderId":"3"} {"orderId":"4"}',
              '{"orderId":"5"},{"orderId":"6"}', "{'orderId':'7'}", "", "8", None, '[{"orderId":"9"}]', ' {"orderId":"10"} ']
    rows = spark.createDataFrame([(v,) for v in values], "value string")
    assert [r["orderId"] for r in ingest_recharge_json(rows, keep=[]).collect()] == ["1", "10"]


def test_the_host_of_a_url_ends_before_its_query(spark):
    lines = ["http://localhost?x=a.b/t", "http://me.x@bigdata.learn.example/t", "http://java.example/p/t?q"]
    hits = teacher_hits(spark.createDataFrame([(v,) for v in lines], "line string"))
    assert [tuple(r) for r in hits.collect()] == [("bigdata", "t"), ("java", "t?q")]


def test_means_that_differ_late_are_ranked_exactly(spark):
    sums = [(1, 1499749), (2, 1499750), (3, 1499751)]
    rows = [(m, s) for m, s in sums] + [(m, 0) for m, _ in sums for _ in range(2)]
    found = top_rated_movies(spark.createDataFrame(rows, "movie_id int, rating int"), 2)
    assert [r["movie_id"] for r in found.collect()] == [3, 2]


def test_points_next_to_a_cell_border_keep_their_cell(spark):
    points = spark.createDataFrame([("89.999999999999", "1"), ("90", "1")], "lon string, lat string")
    a, b = (r["geohash"] for r in with_geohash(points, "lon", "lat").collect())
    assert a != b


def test_long_runs_of_separators_are_stripped_in_one_pass(spark):
    began = time.time()
    assert _column(spark, ["a" + "," * 200_000 + "b" + "," * 200_000], F.length(strip_trailing("v", ","))) == [200_002]
    assert _column(spark, ["a" + "||" * 50_000 + "b||||"], F.length(strip_trailing("v", "||"))) == [100_002]
    assert time.time() - began < 30
