"""User tag profiles from the ad log.

Each request with at least one device ID is attributed to its primary user ID
and yields weight-1 tags:

* slot and channel (``LC<nn>``, ``CN<id>``),
* area (``ZP<province>``, ``ZC<city>``),
* device: exactly three codes for OS, network and carrier,
* app: the resolved app name, unprefixed,
* keywords: ``K<word>`` for '|'-separated words of 3 to 8 UTF-16 units that are
  not stop words.

A profile sums the weights per (uid, tag).  All taggers work from one scan: a
row turns into an array of tag candidates, which is exploded once, stop words are
removed with a broadcast anti-join, and a partial aggregate sums the weights so
the shuffle carries distinct (uid, tag) pairs, not raw tag occurrences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.functions.ids import ID_COLUMNS, all_uids, has_any_id, present, primary_uid
from lumenlog.session import bounded_broadcast, scratch_path
from lumenlog.sources.appdict import load_app_dict
from lumenlog.sources.files import write_text
from lumenlog.sources.tables import read_table

# Tag vocabularies (input value -> tag code).
CLIENT_TAGS = {1: "D00010001", 2: "D00010002", 3: "D00010003"}
CLIENT_OTHER = "D00010004"
NETWORK_TAGS = {"WIFI": "D00020001", "4G": "D00020002", "3G": "D00020003", "2G": "D00020004"}
NETWORK_OTHER = "D00020005"
CARRIER_TAGS = {"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}
CARRIER_OTHER = "D00030004"

TAGGERS = ("ad", "area", "device", "app", "keyword")

TAG_INPUTS = ["adspacetype", "adplatformproviderid", "provincename", "cityname", "client",
              "networkmannername", "ispname", "appname", "appid", "keywords"]

_TAG = "struct<tag:string,word:string>"


def _fixed(tag: Column) -> Column:
    return F.struct(tag.alias("tag"), F.lit(None).cast("string").alias("word"))


def _map_or(value: Column, mapping: dict, other: str) -> Column:
    out = None
    for key, code in mapping.items():
        out = (F.when(value == F.lit(key), F.lit(code)) if out is None
               else out.when(value == F.lit(key), F.lit(code)))
    return out.otherwise(F.lit(other))


def slot_channel_tags() -> list[Column]:
    slot = F.coalesce(F.col("adspacetype"), F.lit(0))
    chan = F.coalesce(F.col("adplatformproviderid"), F.lit(0))
    return [
        F.when(slot > 0, _fixed(F.format_string("LC%02d", slot))),
        F.when(chan != 0, _fixed(F.concat(F.lit("CN"), chan.cast("string")))),
    ]


def area_tag_exprs() -> list[Column]:
    return [
        F.when(present("provincename"), _fixed(F.concat(F.lit("ZP"), F.col("provincename")))),
        F.when(present("cityname"), _fixed(F.concat(F.lit("ZC"), F.col("cityname")))),
    ]


def device_tag_exprs() -> list[Column]:
    return [
        _fixed(_map_or(F.col("client"), CLIENT_TAGS, CLIENT_OTHER)),
        _fixed(_map_or(F.upper(F.col("networkmannername")), NETWORK_TAGS, NETWORK_OTHER)),
        _fixed(_map_or(F.col("ispname"), CARRIER_TAGS, CARRIER_OTHER)),
    ]


def app_tag_exprs() -> list[Column]:
    """Needs ``_dict_name`` from the dictionary join (NULL when missing)."""
    name = F.when(present("appname"), F.col("appname")) \
        .when(present("appid") & F.col("_dict_name").isNotNull(), F.col("_dict_name")) \
        .when(present("appid"), F.col("appid"))
    return [F.when(name.isNotNull(), _fixed(name))]


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units (a character outside the BMP counts 2)."""
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def keyword_tag_array() -> Column:
    """Candidate keyword tags of a row (stop words are removed later)."""
    words = F.split(F.coalesce(F.col("keywords"), F.lit("")), r"\|")
    keep = F.filter(words, lambda w: utf16_length(w).between(3, 8))
    return F.transform(keep, lambda w: F.struct(F.concat(F.lit("K"), w).alias("tag"),
                                                w.alias("word")))


def _tag_array(taggers: tuple[str, ...]) -> Column:
    fixed: list[Column] = []
    if "ad" in taggers:
        fixed += slot_channel_tags()
    if "area" in taggers:
        fixed += area_tag_exprs()
    if "device" in taggers:
        fixed += device_tag_exprs()
    if "app" in taggers:
        fixed += app_tag_exprs()
    arr = F.array_compact(F.array(*[f.cast(_TAG) for f in fixed])) if fixed \
        else F.array().cast(f"array<{_TAG}>")
    if "keyword" in taggers:
        arr = F.concat(arr, keyword_tag_array())
    return arr


def tag_occurrences(ads: DataFrame, apps: DataFrame | None, stop_words: DataFrame | None,
                    taggers: tuple[str, ...] = TAGGERS) -> DataFrame:
    """``(uid, tag, weight=1)`` per tag occurrence of identified requests."""
    rows = ads.where(has_any_id())
    if "app" in taggers:
        dim = bounded_broadcast(apps.select(F.col("appid").alias("_dict_id"),
                                            F.col("appname").alias("_dict_name")))
        rows = rows.join(dim, (F.col("appid") == F.col("_dict_id")) & present("appid"), "left")
    tags = rows.select(primary_uid().alias("uid"), F.explode(_tag_array(taggers)).alias("t")) \
        .select("uid", "t.tag", "t.word")
    if "keyword" in taggers:
        stops = bounded_broadcast(stop_words.select(F.col("word").alias("_stop")).distinct())
        tags = tags.join(stops, F.col("word") == F.col("_stop"), "left_anti")
    return tags.select("uid", "tag", F.lit(1).cast("bigint").alias("weight"))


def user_profiles(ads: DataFrame, apps: DataFrame, stop_words: DataFrame,
                  taggers: tuple[str, ...] = TAGGERS, extra: list[DataFrame] | None = None
                  ) -> DataFrame:
    """Summed tag weights per (uid, tag).  ``extra`` accepts more taggers'
    outputs, each ``(uid, tag, weight)``."""
    occ = tag_occurrences(ads, apps, stop_words, taggers)
    for more in extra or []:
        occ = occ.unionByName(more.select("uid", "tag", F.col("weight").cast("bigint")))
    return occ.groupBy("uid", "tag").agg(F.sum("weight").alias("weight"))


def export_profiles(profiles: DataFrame) -> DataFrame:
    """One text line per uid: ``uid<TAB>tag:weight,...`` with tags sorted.

    A user's line holds one entry per distinct tag, so its size is bounded by
    the tag vocabulary, not by the number of requests."""
    per_user = profiles.groupBy("uid").agg(
        F.array_sort(F.collect_list(F.struct("tag", "weight"))).alias("tw"))
    return per_user.select(F.concat(
        F.col("uid"), F.lit("\t"),
        F.array_join(F.transform("tw", lambda x: F.concat(x["tag"], F.lit(":"),
                                                          x["weight"].cast("string"))), ","),
    ).alias("line"))


# ---------------------------------------------------------------- entry points

def _inputs(spark: SparkSession, tables_dir: str, taggers: tuple[str, ...]):
    ads = read_table(spark, tables_dir, "ad_log", ID_COLUMNS + TAG_INPUTS)
    apps = load_app_dict(read_table(spark, tables_dir, "app_dict")) if "app" in taggers else None
    stops = read_table(spark, tables_dir, "stop_words") if "keyword" in taggers else None
    return ads, apps, stops


def tagger_query(taggers: tuple[str, ...]):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return tag_occurrences(*_inputs(spark, tables_dir, taggers), taggers=taggers)
    return run


def ad_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot-type and channel tags of each identified request."""
    return tagger_query(("ad",))(spark, tables_dir)


def area_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province and city tags of each identified request."""
    return tagger_query(("area",))(spark, tables_dir)


def device_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OS, network and carrier tags: three per identified request."""
    return tagger_query(("device",))(spark, tables_dir)


def app_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resolved app name of each identified request."""
    return tagger_query(("app",))(spark, tables_dir)


def keyword_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword tags of each identified request, stop words removed."""
    return tagger_query(("keyword",))(spark, tables_dir)


def profiles_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All taggers summed per (uid, tag)."""
    return user_profiles(*_inputs(spark, tables_dir, TAGGERS))


def daily_user_profiles(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Build the day's profiles, store them as a table, and write their export
    text lines to ``out_dir/lines``; returns the stored profile table.

    Storing the profiles once both cuts the lineage and lets the export reuse
    them instead of recomputing every tag."""
    out = out_dir or scratch_path(spark, "daily_profiles")
    profiles_table(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/profiles")
    stored = spark.read.parquet(f"{out}/profiles")
    write_text(export_profiles(stored), f"{out}/lines")
    return stored


def exported_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_profiles(profiles_table(spark, tables_dir))


def primary_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's sessionid and primary uid (NULL when it has no ID)."""
    ads = read_table(spark, tables_dir, "ad_log", ["sessionid"] + ID_COLUMNS)
    return ads.select("sessionid", primary_uid().alias("uid"))


def all_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's sessionid and every present prefixed ID in priority order."""
    ads = read_table(spark, tables_dir, "ad_log", ["sessionid"] + ID_COLUMNS)
    return ads.select("sessionid", all_uids().alias("uids"))


# ------------------------------------------------- reference SQL (DuckDB dialect)
# The same tags and profiles stated over the stored tables, used by the tests.

_SQL_PRESENT = "coalesce({c}, '') <> ''"
PRIMARY_UID_SQL_EXPR = "coalesce(" + ", ".join(
    f"CASE WHEN coalesce({c}, '') <> '' THEN '{p}' || {c} END" for c, p in
    __import__("lumenlog.functions.ids", fromlist=["ID_PREFIXES"]).ID_PREFIXES) + ")"
ALL_UIDS_SQL_EXPR = "list_filter([" + ", ".join(
    f"CASE WHEN coalesce({c}, '') <> '' THEN '{p}' || {c} END" for c, p in
    __import__("lumenlog.functions.ids", fromlist=["ID_PREFIXES"]).ID_PREFIXES) + "], lambda x: x IS NOT NULL)"

PRIMARY_USER_ID_SQL = f"SELECT sessionid, {PRIMARY_UID_SQL_EXPR} AS uid FROM ad_log"
ALL_USER_IDS_SQL = f"SELECT sessionid, {ALL_UIDS_SQL_EXPR} AS uids FROM ad_log"

_SQL_BASE = f"base AS (SELECT {PRIMARY_UID_SQL_EXPR} AS uid, * FROM ad_log WHERE {PRIMARY_UID_SQL_EXPR} IS NOT NULL)"

_SQL_AD = """
  SELECT uid, CASE WHEN adspacetype < 10 THEN 'LC0' || adspacetype ELSE 'LC' || adspacetype END AS tag
  FROM base WHERE coalesce(adspacetype, 0) > 0
  UNION ALL SELECT uid, 'CN' || adplatformproviderid FROM base WHERE coalesce(adplatformproviderid, 0) <> 0"""
_SQL_AREA = """
  SELECT uid, 'ZP' || provincename FROM base WHERE coalesce(provincename, '') <> ''
  UNION ALL SELECT uid, 'ZC' || cityname FROM base WHERE coalesce(cityname, '') <> ''"""
_SQL_DEVICE = """
  SELECT uid, CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003'
              ELSE 'D00010004' END FROM base
  UNION ALL SELECT uid, CASE upper(networkmannername) WHEN 'WIFI' THEN 'D00020001' WHEN '4G' THEN 'D00020002'
              WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END FROM base
  UNION ALL SELECT uid, CASE ispname WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002'
              WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END FROM base"""
_SQL_APP = """
  SELECT b.uid, CASE WHEN coalesce(b.appname, '') <> '' THEN b.appname
                     WHEN d.appid IS NOT NULL THEN d.appname ELSE b.appid END
  FROM base b LEFT JOIN dict d ON b.appid = d.appid AND b.appid <> ''
  WHERE coalesce(b.appname, '') <> '' OR coalesce(b.appid, '') <> ''"""
_SQL_KEYWORD = r"""
  SELECT uid, 'K' || w FROM (SELECT uid, unnest(string_split(keywords, '|')) AS w FROM base WHERE keywords IS NOT NULL)
  WHERE length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g')) BETWEEN 3 AND 8
    AND NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.word = w)"""


def _dict_cte() -> str:
    from lumenlog.plans.ads import APP_DICT_SQL
    return f"dict AS ({APP_DICT_SQL})"


def _tags_sql(parts: list[str]) -> str:
    body = "\n  UNION ALL\n".join(f"SELECT * FROM ({p}) t{i}" for i, p in enumerate(parts))
    return f"WITH {_SQL_BASE}, {_dict_cte()}\nSELECT uid, tag, 1::BIGINT AS weight FROM (\n{body}) AS x(uid, tag)"


AD_TAGS_SQL = _tags_sql([_SQL_AD])
AREA_TAGS_SQL = _tags_sql([_SQL_AREA])
DEVICE_TAGS_SQL = _tags_sql([_SQL_DEVICE])
APP_TAGS_SQL = _tags_sql([_SQL_APP])
KEYWORD_TAGS_SQL = _tags_sql([_SQL_KEYWORD])
USER_PROFILES_SQL = f"""
SELECT uid, tag, sum(weight)::BIGINT AS weight FROM ({_tags_sql([_SQL_AD, _SQL_AREA, _SQL_DEVICE, _SQL_APP, _SQL_KEYWORD])})
GROUP BY uid, tag"""
EXPORT_PROFILES_SQL = f"""
SELECT uid || chr(9) || string_agg(tag || ':' || weight, ',' ORDER BY tag COLLATE "C") AS line
FROM ({USER_PROFILES_SQL}) GROUP BY uid"""
