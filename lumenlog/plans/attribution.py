"""Attribution of ad clicks to the shows that led to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.functions.ids import ID_COLUMNS, ID_PREFIXES, primary_uid
from lumenlog.functions.parsing import seconds19
from lumenlog.operators.hot_keys import HOT_ROWS, join_by_key
from lumenlog.operators.latest import join_latest
from lumenlog.plans.identity import resolve_identities
from lumenlog.session import materialize
from lumenlog.sources.tables import read_table

SHOW, CLICK = 2, 3


def with_person(rows: DataFrame, people: DataFrame) -> DataFrame:
    """``rows`` with the ``person`` of their ``uid``, NULL where it has none.  A placeholder
    ID on a large part of all rows doesn't bring them together."""
    rows = materialize(rows)
    often = rows.groupBy("uid").agg(F.count("uid").alias("_n")).where(F.col("_n") >= HOT_ROWS)
    known = join_by_key(rows.where("uid IS NOT NULL"), people.join(F.broadcast(often), "uid", "left"), "uid", F.col("_n").isNotNull(), "left")
    return known.drop("_n").unionByName(rows.where("uid IS NULL"), allowMissingColumns=True)


def click_attribution(ads: DataFrame, people: DataFrame) -> DataFrame:
    """One row per effective click: the latest effective show of the same advertiser to the
    same person that is not later than the click, and the seconds in between.

    ``people`` is ``(uid, person)``.  A click stays unmatched (NULLs) if it has no ID, no
    advertiser (0), no valid time, or no such show; of shows at the same time the one with the
    smallest sessionid counts."""
    mode = F.col("requestmode")
    events = ads.where(mode.isin(SHOW, CLICK) & (F.col("iseffective") == 1)).select(
        mode, "sessionid", "advertisersid", F.when(F.col("advertisersid") != 0, F.col("advertisersid")).alias("advertiser"),
        seconds19("requestdate").alias("seconds"), primary_uid().alias("uid"))
    events = materialize(with_person(events, people))
    clicks = events.where(mode == CLICK).select("sessionid", "advertisersid", "advertiser", "seconds", "person")
    shows = events.where(mode == SHOW).select("advertiser", "seconds", "person", "sessionid")
    found = join_latest(clicks, shows, ["person", "advertiser"], "seconds", "sessionid", "show")
    return found.select(F.col("sessionid").alias("click_sessionid"), "person", "advertisersid",
                        F.col("show.sessionid").alias("show_sessionid"), (F.col("seconds") - F.col("show.seconds")).alias("delay_seconds"))


def attributed_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    ads = read_table(spark, tables_dir, "ad_log",
                     ["sessionid", "advertisersid", "requestmode", "iseffective", "requestdate", *ID_COLUMNS])
    return click_attribution(ads, materialize(resolve_identities(ads)))


# ------------------------------------------------- reference SQL (DuckDB dialect)
# Over a table ``people (uid, person)``; the first ID of a row in order of priority names its person.

_FIRST_ID = "coalesce(" + ", ".join(f"'{prefix}' || nullif({name}, '')" for name, prefix in ID_PREFIXES) + ")"
CLICK_ATTRIBUTION_SQL = rf"""
WITH e AS (
  SELECT row_number() OVER () AS n, sessionid, advertisersid, requestmode, p.person,
    CASE WHEN regexp_full_match(requestdate, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d') THEN epoch(try_strptime(requestdate, '%Y-%m-%d %H:%M:%S')) END AS t
  FROM ad_log LEFT JOIN people p ON p.uid = {_FIRST_ID}
  WHERE iseffective = 1 AND requestmode IN (2, 3)
), m AS (
  SELECT c.n, s.sessionid AS show_sessionid, c.t - s.t AS delay,
         row_number() OVER (PARTITION BY c.n ORDER BY s.t DESC, s.sessionid) AS r
  FROM e c JOIN e s ON c.requestmode = 3 AND s.requestmode = 2 AND c.person = s.person
   AND c.advertisersid = s.advertisersid AND c.advertisersid <> 0 AND s.t <= c.t
)
SELECT c.sessionid AS click_sessionid, c.person, c.advertisersid, m.show_sessionid, m.delay::BIGINT AS delay_seconds
FROM e c LEFT JOIN m ON m.n = c.n AND m.r = 1 WHERE c.requestmode = 3"""
