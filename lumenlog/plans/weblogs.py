"""Access-log reports: size statistics, status codes, hot directories and
endpoints.  Each is one pruned pass over the valid lines with a partial
aggregate; the heartbeat endpoint that holds a tenth of all lines costs one
combined row per task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lumenlog.functions.parsing import access_time
from lumenlog.operators.ordering import top_k
from lumenlog.operators.sessions import gap_sessions
from lumenlog.sources.accesslog import ingest_access_log
from lumenlog.sources.tables import read_lines


def content_size_stats(access: DataFrame) -> DataFrame:
    """Smallest, largest and mean (rounded down) response size."""
    return access.agg(F.min("content_size").alias("min_size"),
                      F.max("content_size").alias("max_size"),
                      F.sum("content_size").alias("_sum"), F.count(F.lit(1)).alias("_n")) \
        .select("min_size", "max_size",
                F.when(F.col("_n") > 0, F.expr("_sum div _n")).cast("bigint").alias("avg_size"))


def status_counts(access: DataFrame) -> DataFrame:
    return access.groupBy("response_code").agg(F.count(F.lit(1)).alias("n"))


def hot_directories(access: DataFrame, threshold: int = 1000) -> DataFrame:
    """Endpoint prefixes before the last '/' requested more than ``threshold``
    times; endpoints without '/' and the empty prefix are dropped."""
    d = F.regexp_extract(F.col("endpoint"), r"^(.*)/", 1)
    return (access.select(d.alias("directory")).where(F.col("directory") != "")
            .groupBy("directory").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > threshold))


def endpoint_counts(access: DataFrame) -> DataFrame:
    return access.groupBy("endpoint").agg(F.count(F.lit(1)).alias("n"))


def top_endpoints(access: DataFrame, k: int = 3) -> DataFrame:
    return top_k(endpoint_counts(access), [F.desc("n"), F.asc("endpoint")], k)


def web_sessions(access: DataFrame, pause_minutes: int = 30,
                 report: Observation | str | None = None) -> DataFrame:
    """Visits: one row per visitor (address and user) and run of requests without a pause of
    more than ``pause_minutes``.  Times are instants, whatever their offset; requests without
    a valid time are dropped and, with ``report``, counted as ``invalid_time``."""
    timed = access.select("ip_address", "user_id", access_time("server_time").alias("at"), "content_size", "endpoint")
    if report is not None:
        timed = timed.observe(report, F.count_if(F.col("at").isNull()).alias("invalid_time"))
    visits = gap_sessions(timed, ["ip_address", "user_id"], "at", 60 * pause_minutes, ["content_size"], "endpoint")
    return visits.select("ip_address", "user_id", "started_at", "ended_at", F.col("events").alias("requests"),
                         "content_size", F.col("endpoint").alias("entry_endpoint"))


# ---------------------------------------------------------------- entry points

def access_table(spark: SparkSession, tables_dir: str,
                 report: Observation | str = "access_log_lines") -> DataFrame:
    """The valid access-log lines as a typed table; the dropped lines are
    counted as ``dropped`` under the observation ``report``."""
    return ingest_access_log(read_lines(spark, tables_dir, "access_log"), report=report)


def size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return content_size_stats(access_table(spark, tables_dir))


def statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_counts(access_table(spark, tables_dir))


def directories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_directories(access_table(spark, tables_dir))


def endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_endpoints(access_table(spark, tables_dir))


def visits(spark: SparkSession, tables_dir: str, report: Observation | str = "web_requests") -> DataFrame:
    """Visits of the access log; requests without a valid time are counted as ``invalid_time``
    under the observation ``report``."""
    return web_sessions(access_table(spark, tables_dir), report=report)


# ------------------------------------------------- reference SQL (DuckDB dialect)

_VALID = r"""(SELECT regexp_extract(line, '^(\S+) (\S+) (\S+) \[([\w:/]+\s[+-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)',
    ['ip_address', 'client_id', 'user_id', 'server_time', 'method', 'endpoint', 'protocol', 'rc', 'cs']) AS m
  FROM access_log
  WHERE regexp_matches(line, '^(\S+) (\S+) (\S+) \[([\w:/]+\s[+-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)'))"""

INGEST_ACCESS_LOG_SQL = f"""SELECT m.ip_address, m.client_id, m.user_id, m.server_time, m.method, m.endpoint,
  m.protocol, m.rc::INT AS response_code, m.cs::BIGINT AS content_size FROM {_VALID}"""
CONTENT_SIZE_STATS_SQL = f"""SELECT min(content_size) AS min_size, max(content_size) AS max_size,
  (sum(content_size) // count(*))::BIGINT AS avg_size FROM ({INGEST_ACCESS_LOG_SQL})"""
STATUS_COUNTS_SQL = f"SELECT response_code, count(*)::BIGINT AS n FROM ({INGEST_ACCESS_LOG_SQL}) GROUP BY 1"
HOT_DIRECTORIES_SQL = f"""SELECT directory, count(*)::BIGINT AS n FROM (
  SELECT regexp_extract(endpoint, '^(.*)/', 1) AS directory FROM ({INGEST_ACCESS_LOG_SQL}))
  WHERE directory <> '' GROUP BY 1 HAVING count(*) > 1000"""
TOP_ENDPOINTS_SQL = f"""SELECT endpoint, count(*)::BIGINT AS n FROM ({INGEST_ACCESS_LOG_SQL})
  GROUP BY 1 ORDER BY n DESC, endpoint COLLATE "C" LIMIT 3"""
WEB_SESSIONS_SQL = rf"""
WITH t AS (
  SELECT ip_address, user_id, content_size, endpoint,
    try_strptime(server_time[:20], '%d/%b/%Y:%H:%M:%S') - (server_time[22] || '1')::INT
      * to_minutes(server_time[23:24]::INT * 60 + server_time[25:26]::INT) AS instant
  FROM ({INGEST_ACCESS_LOG_SQL}) WHERE regexp_full_match(server_time, '\d\d/[A-Z][a-z][a-z]/\d{{4}}:\d\d:\d\d:\d\d [+-]\d{{4}}')
), g AS (
  SELECT *, coalesce(instant - lag(instant) OVER v > INTERVAL 30 MINUTE, true)::INT AS new
  FROM t WHERE instant IS NOT NULL WINDOW v AS (PARTITION BY ip_address, user_id ORDER BY instant)
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY ip_address, user_id ORDER BY instant) AS session FROM g
)
SELECT ip_address, user_id, min(instant) AS started_at, max(instant) AS ended_at, count(*)::BIGINT AS requests,
       sum(content_size)::BIGINT AS content_size, arg_min(endpoint, (instant, encode(endpoint))) AS entry_endpoint
FROM s GROUP BY ip_address, user_id, session"""
