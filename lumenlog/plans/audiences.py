"""Advertisers' audiences: their size and overlap, what sets clickers apart, and who resembles them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.functions.ids import ID_COLUMNS, ID_PREFIXES, primary_uid
from lumenlog.functions.parsing import seconds19
from lumenlog.operators.hot_keys import HOT_ROWS, join_by_key
from lumenlog.operators.shared import shared_centres
from lumenlog.plans.profiles import TAG_INPUTS, USER_PROFILES_SQL, user_profiles
from lumenlog.session import bounded_broadcast, materialize
from lumenlog.sources.appdict import load_app_dict
from lumenlog.sources.tables import read_table

SHOW, CLICK = 2, 3


def reached_users(ads: DataFrame, mode: int) -> DataFrame:
    """Distinct ``(advertisersid, uid)`` of effective shows or clicks of known advertisers."""
    reached = ads.where((F.col("requestmode") == mode) & (F.col("iseffective") == 1) & (F.col("advertisersid") != 0))
    return reached.select("advertisersid", primary_uid().alias("uid")).where("uid IS NOT NULL").distinct()


def audience_overlap(ads: DataFrame) -> DataFrame:
    """One row per two advertisers whose ads were shown to a common user: the sizes of both
    audiences, the number of common users, and their share of all users of the two."""
    audiences = materialize(reached_users(ads, SHOW))
    sizes = bounded_broadcast(audiences.groupBy("advertisersid").agg(F.count("uid").alias("users")))
    pairs = shared_centres(audiences, "uid", "advertisersid")
    both = pairs.join(sizes.select(F.col("advertisersid").alias("a"), F.col("users").alias("users_a")), "a") \
        .join(sizes.select(F.col("advertisersid").alias("b"), F.col("users").alias("users_b")), "b")
    return both.select(F.col("a").alias("advertiser_a"), F.col("b").alias("advertiser_b"), "users_a", "users_b",
                       F.col("shared").alias("common_users"),
                       (F.col("shared") / (F.col("users_a") + F.col("users_b") - F.col("shared"))).alias("jaccard"))


def campaign_reach(ads: DataFrame) -> DataFrame:
    """Shows and distinct users per advertiser, day and province, with every subtotal.

    A column left out of a subtotal is NULL.  Users who saw an advertiser on two days count
    once over both, so subtotals are counted anew, not added up: each distinct user of a group
    is one row before the last count, which sums parts of a group before the shuffle."""
    keys = ["advertisersid", "day", "provincename"]
    day = F.when(seconds19("requestdate").isNotNull(), F.substring("requestdate", 1, 10))
    shows = ads.where((F.col("requestmode") == SHOW) & (F.col("iseffective") == 1) & (F.col("advertisersid") != 0)).select(
        "advertisersid", F.coalesce(day, F.lit("")).alias("day"), F.coalesce("provincename", F.lit("")).alias("provincename"),
        primary_uid().alias("uid"))
    users = shows.groupBy(*keys, "uid").agg(F.count(F.lit(1)).alias("shows"))
    subsets = [[k for i, k in enumerate(keys) if n >> i & 1] + ["uid"] for n in range(1 << len(keys))]
    in_groups = users.groupingSets(subsets, *keys, "uid").agg(F.grouping_id().alias("subset"), F.sum("shows").alias("shows"))
    return in_groups.groupBy(*keys, "subset").agg(F.sum("shows").alias("shows"), F.count("uid").alias("users")).drop("subset")


#: Pairs of an advertiser and a tag of its clickers that a task counts, about.
BLOCK_PAIRS = 1_000_000


def audience_insights(profiles: DataFrame, clickers: DataFrame, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """Per advertiser and tag of its clickers: how many clickers have the tag, how many users
    have it, and ``affinity``, the share among clickers over the share among all users.

    ``profiles`` has one row per uid and tag, ``clickers`` one per advertisersid and uid.  An
    ID shared by many devices may have clicked most advertisers and have most tags; its tags
    are dealt into blocks, and there are as many tasks as the number of pairs calls for."""
    profiles, clickers = materialize(profiles.select("uid", "tag")), materialize(clickers)
    pairs = F.col("n_advertisers") * F.col("n_tags")
    sizes = materialize(clickers.groupBy("uid").agg(F.count("uid").alias("n_advertisers"))
                        .join(profiles.groupBy("uid").agg(F.count("tag").alias("n_tags")), "uid")
                        .select("uid", pairs.alias("pairs"), F.least(F.ceil(pairs / block_pairs), "n_tags").cast("int").alias("blocks")))
    total = sizes.agg(F.sum("pairs")).first()[0] or 0
    tasks = max(profiles.sparkSession.sparkContext.defaultParallelism, -(-total // block_pairs))
    clicked = clickers.join(sizes, "uid").select("uid", "advertisersid", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    tagged = profiles.join(sizes, "uid").select("uid", "tag", F.pmod(F.xxhash64("tag"), "blocks").cast("int").alias("block"))
    clicked, tagged = (side.repartition(tasks, "uid", "block") for side in (clicked, tagged))
    found = clicked.join(tagged, ["uid", "block"]).groupBy("advertisersid", "tag").agg(F.count(F.lit(1)).alias("tag_clickers"))
    audiences = bounded_broadcast(clickers.groupBy("advertisersid").agg(F.count("uid").alias("clickers")))
    tags = bounded_broadcast(profiles.groupBy("tag").agg(F.count("uid").alias("tag_users")))
    users = profiles.select("uid").distinct().count()
    return found.join(audiences, "advertisersid").join(tags, "tag").select(
        "advertisersid", "tag", "clickers", "tag_clickers", "tag_users",
        (F.col("tag_clickers") / F.col("clickers") / (F.col("tag_users") / F.lit(users))).alias("affinity"))


def lookalikes(profiles: DataFrame, clickers: DataFrame, advertisersid: int | None = None) -> DataFrame:
    """``(advertisersid, uid, similarity)`` for every user of ``profiles`` (uid, tag, weight)
    who has not clicked the advertiser's ads.

    The clickers' profiles, each scaled to length 1, add up to the audience's; ``similarity``
    is the cosine with it, 0 for users who share no tag.  The default advertiser is the one
    with the most ``clickers`` (advertisersid, uid), of several the smallest.  Without
    clickers there are no rows."""
    if advertisersid is None:
        most = clickers.groupBy("advertisersid").count().orderBy(F.desc("count"), "advertisersid").first()
        advertisersid = most["advertisersid"] if most else 0
    own = materialize(clickers.where(F.col("advertisersid") == advertisersid).select("uid").distinct())
    profiles = materialize(profiles)
    known = profiles.join(bounded_broadcast(own), "uid")
    length = known.groupBy("uid").agg(F.sqrt(F.sum(F.col("weight").cast("double") ** 2)).alias("length"))
    audience = materialize(known.join(length, "uid").groupBy("tag").agg(F.sum(F.col("weight") / F.col("length")).alias("liking")))
    norm = audience.agg(F.sqrt(F.sum(F.col("liking") ** 2))).first()[0]
    if norm is None:
        return profiles.limit(0).select(F.lit(advertisersid).alias("advertisersid"), "uid", F.lit(0.0).alias("similarity"))
    # Some tags are on nearly every profile; their rows stay where they are.
    users = profiles.groupBy("tag").agg(F.count("tag").alias("n_users"))
    liked = materialize(users.join(audience, "tag", "left").select("tag", "n_users", F.coalesce("liking", F.lit(0.0)).alias("liking")))
    weight = F.col("weight").cast("double")
    scored = join_by_key(profiles, liked, "tag", F.col("n_users") >= HOT_ROWS).groupBy("uid") \
        .agg((F.sum(weight * F.col("liking")) / F.sqrt(F.sum(weight ** 2)) / norm).alias("similarity"))
    return scored.join(bounded_broadcast(own), "uid", "left_anti") \
        .select(F.lit(advertisersid).alias("advertisersid"), "uid", F.least("similarity", F.lit(1.0)).alias("similarity"))


# ---------------------------------------------------------------- entry points

REACH_INPUTS = ["advertisersid", "requestmode", "iseffective"]


def advertiser_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience_overlap(read_table(spark, tables_dir, "ad_log", REACH_INPUTS + ID_COLUMNS))


def reach_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_reach(read_table(spark, tables_dir, "ad_log", [*REACH_INPUTS, "requestdate", "provincename", *ID_COLUMNS]))


def _profiles_and_clickers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    columns = dict.fromkeys(REACH_INPUTS + ID_COLUMNS + TAG_INPUTS)
    ads = read_table(spark, tables_dir, "ad_log", list(columns))
    profiles = user_profiles(ads, load_app_dict(read_table(spark, tables_dir, "app_dict")), read_table(spark, tables_dir, "stop_words"))
    return profiles, materialize(reached_users(ads, CLICK))


def clicker_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience_insights(*_profiles_and_clickers(spark, tables_dir))


def lookalike_users(spark: SparkSession, tables_dir: str, advertisersid: int | None = None) -> DataFrame:
    """Prospects for one advertiser, by default the one whose ads most users clicked."""
    return lookalikes(*_profiles_and_clickers(spark, tables_dir), advertisersid)


# ------------------------------------------------- reference SQL (DuckDB dialect)

_FIRST_ID = "coalesce(" + ", ".join(f"'{prefix}' || nullif({name}, '')" for name, prefix in ID_PREFIXES) + ")"


def _reached_sql(mode: int) -> str:
    return f"""(SELECT DISTINCT advertisersid, {_FIRST_ID} AS uid FROM ad_log
  WHERE requestmode = {mode} AND iseffective = 1 AND advertisersid <> 0 AND {_FIRST_ID} IS NOT NULL)"""


AUDIENCE_OVERLAP_SQL = f"""
WITH r AS {_reached_sql(SHOW)}, n AS (SELECT advertisersid, count(*)::BIGINT AS users FROM r GROUP BY 1),
     c AS (SELECT x.advertisersid AS a, y.advertisersid AS b, count(*)::BIGINT AS common FROM r x JOIN r y ON x.uid = y.uid
           AND x.advertisersid < y.advertisersid GROUP BY 1, 2)
SELECT a AS advertiser_a, b AS advertiser_b, na.users AS users_a, nb.users AS users_b, common AS common_users,
       common / (na.users + nb.users - common) AS jaccard
FROM c JOIN n na ON na.advertisersid = a JOIN n nb ON nb.advertisersid = b"""

CAMPAIGN_REACH_SQL = rf"""
WITH s AS (SELECT advertisersid, coalesce(provincename, '') AS provincename, {_FIRST_ID} AS uid,
  CASE WHEN regexp_full_match(requestdate, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d') AND try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') IS NOT NULL
       THEN requestdate[:10] ELSE '' END AS day
  FROM ad_log WHERE requestmode = 2 AND iseffective = 1 AND advertisersid <> 0)
SELECT advertisersid, day, provincename, count(*)::BIGINT AS shows, count(DISTINCT uid)::BIGINT AS users
FROM s GROUP BY CUBE (advertisersid, day, provincename)"""

AUDIENCE_INSIGHTS_SQL = f"""
WITH p AS ({USER_PROFILES_SQL}), c AS {_reached_sql(CLICK)},
     n AS (SELECT advertisersid, count(*)::BIGINT AS clickers FROM c GROUP BY 1), t AS (SELECT tag, count(*)::BIGINT AS tag_users FROM p GROUP BY 1),
     f AS (SELECT advertisersid, tag, count(*)::BIGINT AS tag_clickers FROM c JOIN p USING (uid) GROUP BY 1, 2)
SELECT advertisersid, tag, clickers, tag_clickers, tag_users,
       (tag_clickers / clickers) / (tag_users / (SELECT count(DISTINCT uid) FROM p)) AS affinity
FROM f JOIN n USING (advertisersid) JOIN t USING (tag)"""

LOOKALIKES_SQL = f"""
WITH p AS ({USER_PROFILES_SQL}), c AS {_reached_sql(CLICK)},
     best AS (SELECT advertisersid FROM c GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
     own AS (SELECT uid FROM c WHERE advertisersid = (FROM best)),
     unit AS (SELECT uid, tag, weight / sqrt(sum(weight * weight) OVER (PARTITION BY uid)) AS w FROM p),
     a AS (SELECT tag, sum(w) AS w FROM unit WHERE uid IN (FROM own) GROUP BY tag)
SELECT (FROM best) AS advertisersid, uid, coalesce(sum(unit.w * a.w), 0) / (SELECT sqrt(sum(w * w)) FROM a) AS similarity
FROM unit LEFT JOIN a USING (tag) WHERE uid NOT IN (FROM own) AND EXISTS (FROM own) GROUP BY uid"""
