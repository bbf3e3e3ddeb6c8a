"""Request coordinates: in-box points, geohash cells, and business-area labels
from cached reverse-geocoder replies.

Points are distinct (long, lat) strings of the ad log inside the mainland box,
kept verbatim.  A cell's label comes from the cell's westernmost (then
southernmost) point that has a usable reply: business districts if the reply
names any, else its distinct nearby place tags.  The distinct points and the
replies are both keyed by the coordinate strings, so labelling is one equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.functions.geohash import with_geohash
from lumenlog.functions.ids import ID_COLUMNS, primary_uid
from lumenlog.functions.parsing import DECIMAL_PATTERN, json_object
from lumenlog.session import bounded_broadcast, scratch_path
from lumenlog.sources.tables import read_table

MAINLAND_BOX = {"lon": (73, 136), "lat": (3, 54)}
REPLY_PREFIX = "renderReverse&&renderReverse("
REPLY_SCHEMA = ("status: int, result: struct<business: string, pois: array<struct<tag: string>>>,"
                " _corrupt_record: string")


def _number(c: Column) -> Column:
    return F.when(F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False)), c.try_cast("double"))


def geo_distinct_points(ads: DataFrame, box: dict = MAINLAND_BOX) -> DataFrame:
    """Distinct ``(long, lat)`` strings that read as decimal numbers inside the box."""
    lon, lat = _number(F.col("long")), _number(F.col("lat"))
    return (ads.select("long", "lat")
            .where(lon.between(*box["lon"]) & lat.between(*box["lat"]))
            .distinct())


def geohash_index(points: DataFrame, precision: int = 8) -> DataFrame:
    return with_geohash(points, "long", "lat", "geohash", precision)


def reply_labels(replies: DataFrame) -> DataFrame:
    """``(lng, lat, label)`` for usable replies: HTTP 200, a JSON body (optionally
    wrapped in the callback) with status 0, and a non-empty label."""
    body = F.col("body")
    wrapped = body.startswith(REPLY_PREFIX)
    inner = F.when(wrapped, F.regexp_replace(F.substring(body, len(REPLY_PREFIX) + 1, 1 << 30),
                                             r"\)$", "")).otherwise(body)
    j = json_object(inner, REPLY_SCHEMA)
    business = F.replace(j["result"]["business"], F.lit(","), F.lit(";"))
    tags = F.array_sort(F.array_distinct(F.filter(
        F.transform(F.coalesce(j["result"]["pois"], F.array()), lambda p: p["tag"]),
        lambda t: t.isNotNull() & (t != ""))))
    label = F.when(F.coalesce(business, F.lit("")) != "", business) \
        .otherwise(F.array_join(tags, ";"))
    return (replies.where(F.col("http_status") == 200)
            .select("lng", "lat", j.alias("j"), label.alias("label"))
            .where(F.col("j").isNotNull() & F.col("j._corrupt_record").isNull()
                   & (F.col("j.status") == 0) & (F.col("label") != ""))
            .select("lng", "lat", "label"))


def business_areas(cells: DataFrame, replies: DataFrame) -> DataFrame:
    """``(geohash, business)``: per cell, the smallest label of its westernmost,
    then southernmost, point with a usable reply."""
    labels = reply_labels(replies).withColumnRenamed("lat", "_rlat")
    joined = cells.join(labels, (F.col("long") == F.col("lng")) & (F.col("lat") == F.col("_rlat")))
    best = F.min(F.struct(F.col("long").cast("double").alias("x"),
                          F.col("lat").cast("double").alias("y"), F.col("label").alias("label")))
    return joined.groupBy("geohash").agg(best["label"].alias("business"))


def user_districts(ads: DataFrame, areas: DataFrame) -> DataFrame:
    """``(uid, district, weight)``: in how many of a user's requests their point lay in a cell
    of that business district.  ``areas`` is ``(geohash, business)``; a cell's label may name
    several districts between semicolons, each of which counts once.  Requests are summed per
    user and cell before any label is looked up."""
    lon, lat = _number(F.col("long")), _number(F.col("lat"))
    placed = ads.select(primary_uid().alias("uid"), "long", "lat") \
        .where(F.col("uid").isNotNull() & lon.between(*MAINLAND_BOX["lon"]) & lat.between(*MAINLAND_BOX["lat"])) \
        .groupBy("uid", "long", "lat").agg(F.count(F.lit(1)).alias("weight"))
    per_cell = geohash_index(placed).groupBy("uid", "geohash").agg(F.sum("weight").alias("weight"))
    districts = areas.select("geohash", F.explode(F.array_distinct(F.split("business", ";"))).alias("district")).where("district <> ''")
    return per_cell.join(bounded_broadcast(districts), "geohash").groupBy("uid", "district").agg(F.sum("weight").alias("weight"))


# ---------------------------------------------------------------- entry points

def points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo_distinct_points(read_table(spark, tables_dir, "ad_log", ["long", "lat"]))


def cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geohash_index(points(spark, tables_dir))


def cell_business(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label cells and write the cell-to-business table (replacing it)."""
    out = out_dir or scratch_path(spark, "cell_business")
    replies = read_table(spark, tables_dir, "geo_responses", ["lng", "lat", "http_status", "body"])
    business_areas(cells(spark, tables_dir), replies).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def user_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    ads = read_table(spark, tables_dir, "ad_log", ["long", "lat", *ID_COLUMNS])
    return user_districts(ads, cell_business(spark, tables_dir))


# ------------------------------------------------- reference SQL (DuckDB dialect)

GEO_DISTINCT_POINTS_SQL = r"""SELECT DISTINCT long, lat FROM ad_log
WHERE regexp_matches(long, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AND regexp_matches(lat, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
  AND long::DOUBLE BETWEEN 73 AND 136 AND lat::DOUBLE BETWEEN 3 AND 54"""
