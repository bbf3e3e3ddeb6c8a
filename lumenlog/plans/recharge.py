"""Recharge monitoring: per-order measures and their daily, hourly, provincial
and per-minute totals, plus the layouts read by the dashboard.

A base row is one recharge notification (``serviceName`` matched exactly, or
case-blind for the overview and latency reports).  Its time keys are cut from
the request ID (``yyyyMMddHHmm...``), so a late message always lands in the
bucket of its own request, however late it arrives, and an order that ends after
midnight belongs to the day it was requested.  Redelivered copies count each
time.  A success carries its fee and its request-to-notification duration; a
failure carries neither and needs neither field.

Money is kept as an exact DECIMAL through every sum and only turned into a double
(or truncated, for the serving layout) at the end, so totals do not depend on
batch or partition boundaries.  Every aggregate is partial (map-side) first; the
busy province and the hot minute cost one combined row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lumenlog.functions.parsing import decimal_number, millis17
from lumenlog.session import bounded_broadcast, materialize
from lumenlog.sources.recharge import ingest_recharge_json
from lumenlog.sources.tables import read_table

SERVICE = "reChargeNotifyReq"
SUCCESS_CODE = "0000"
MONEY = "decimal(38,6)"

BASE_COLUMNS = ["request_id", "day", "hour", "minute", "province_code",
                "total", "success", "money", "duration_ms"]


def _service_filter(case_blind: bool) -> Column:
    if case_blind:
        return F.lower(F.col("serviceName")) == F.lit(SERVICE.lower())
    return F.col("serviceName") == F.lit(SERVICE)


def recharge_measures(events: DataFrame, case_blind: bool = False,
                      report: Observation | str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Base rows with exact money (``money`` as DECIMAL) from parsed messages, after the
    columns ``keep`` of the message.

    Rows whose needed fields are missing or malformed are dropped; with
    ``report`` their number is recorded as ``malformed``."""
    notes = events.where(_service_filter(case_blind))
    rid = F.col("requestId")
    ok_success = F.coalesce(F.col("bussinessRst") == F.lit(SUCCESS_CODE), F.lit(False))
    start_ms = millis17(F.substring(rid, 1, 17))
    end_ms = millis17(F.col("receiveNotifyTime"))
    fee = decimal_number(F.col("chargefee"), 38, 6)
    shaped = notes.select(
        *(keep or []), rid.alias("request_id"),
        F.substring(rid, 1, 8).alias("day"),
        F.substring(rid, 9, 2).alias("hour"),
        F.substring(rid, 11, 2).alias("minute"),
        F.col("provinceCode").alias("province_code"),
        F.lit(1).cast("bigint").alias("total"),
        F.when(ok_success, 1).otherwise(0).cast("bigint").alias("success"),
        F.when(ok_success, fee).otherwise(F.lit(0).cast(MONEY)).cast(MONEY).alias("money"),
        F.when(ok_success, end_ms - start_ms).otherwise(F.lit(0)).cast("bigint")
        .alias("duration_ms"),
        (F.coalesce(rid.rlike("^[0-9]{12}"), F.lit(False))
         & (~ok_success | (start_ms.isNotNull() & end_ms.isNotNull() & fee.isNotNull())))
        .alias("_valid"),
    )
    if report is not None:
        shaped = shaped.observe(report, F.count_if(~F.col("_valid")).alias("malformed"))
    return shaped.where("_valid").drop("_valid")


def recharge_base(events: DataFrame, case_blind: bool = False,
                  report: Observation | str | None = None) -> DataFrame:
    """Base rows with ``money`` as a double."""
    return recharge_measures(events, case_blind, report) \
        .withColumn("money", F.col("money").cast("double"))


def recharge_rollup(base: DataFrame) -> DataFrame:
    """Base measures summed per (day, hour, minute, province_code), money kept
    exact.  Every report is a further sum of this small table, so one scan and
    one shuffle of the messages serve all of them."""
    return base.groupBy("day", "hour", "minute", "province_code").agg(
        F.sum("total").alias("total"), F.sum("success").alias("success"),
        F.sum("money").alias("money"), F.sum("duration_ms").alias("duration_ms"))


def _money(exact: bool) -> Column:
    """Summed money.  As a double it is the exact sum rounded once, or a sum of doubles where
    absurdly large fees leave the range of the DECIMAL."""
    if exact:
        return F.sum("money").alias("money")
    return F.coalesce(F.try_sum("money").cast("double"), F.sum(F.col("money").cast("double"))).alias("money")


def recharge_daily(base: DataFrame, exact: bool = False) -> DataFrame:
    """Orders, successes, money and summed duration per day; ``exact`` keeps the DECIMAL."""
    return base.groupBy("day").agg(
        F.sum("total").alias("total"), F.sum("success").alias("success"),
        _money(exact), F.sum("duration_ms").alias("duration_ms"))


def recharge_hourly(base: DataFrame) -> DataFrame:
    """Orders and successes per (day, hour)."""
    return base.groupBy("day", "hour").agg(
        F.sum("total").alias("total"), F.sum("success").alias("success"))


def resolve_province(df: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add ``province``: the dictionary name of ``province_code``, else the code
    itself, '' for NULL.  The code dictionary is broadcast after a size check."""
    dim = bounded_broadcast(provinces.select(F.col("code").alias("_code"),
                                             F.col("name").alias("_name")))
    return (df.join(dim, F.col("province_code") == F.col("_code"), "left")
            .withColumn("province", F.coalesce("_name", "province_code", F.lit("")))
            .drop("_code", "_name"))


def recharge_by_province(base: DataFrame, provinces: DataFrame) -> DataFrame:
    """Successes per (day, province); a province with only failures shows 0.
    Summed per code first, so only one row per (day, code) meets the join."""
    per_code = base.groupBy("day", "province_code").agg(F.sum("success").alias("success"))
    return (resolve_province(per_code, provinces)
            .groupBy("day", "province").agg(F.sum("success").alias("success")))


def recharge_per_minute(base: DataFrame, exact: bool = False) -> DataFrame:
    """Successful orders and their exact money per (day, hour, minute)."""
    return base.groupBy("day", "hour", "minute").agg(
        F.sum("success").alias("success"), _money(exact))


def recharge_overview(base: DataFrame) -> DataFrame:
    """Daily orders, successes, money, success rate and mean success duration."""
    daily = recharge_daily(base)
    return daily.select(
        "day", "total", "success", "money",
        F.try_divide(F.col("success").cast("double"), F.col("total")).alias("success_rate"),
        F.when(F.col("success") > 0, F.col("duration_ms") / F.col("success"))
        .alias("avg_duration_ms"))


def recharge_latency(base: DataFrame) -> DataFrame:
    """Per order: request ID, day and milliseconds to notification (0 on
    failure).  Stateless, so it runs unchanged on a stream in append mode."""
    return base.select("request_id", "day", "duration_ms")


def recharge_reconciliation(base: DataFrame) -> DataFrame:
    """Per day: rows, orders, and the successes and money of the deliveries that settle them.

    ``base`` has the base rows with the ``kafka_ts``, ``kafka_partition`` and
    ``kafka_offset`` of their messages.  The latest delivery of a request ID settles it; the
    money of the others is ``repeated_money``, what counting each delivery would add."""
    latest = F.max(F.struct("kafka_ts", "kafka_partition", "kafka_offset", "success", "money"))
    orders = base.groupBy("request_id").agg(
        F.min("day").alias("day"), F.count(F.lit(1)).alias("messages"), F.sum("money").alias("delivered"), latest.alias("settled"))
    return orders.groupBy("day").agg(
        F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("orders"), F.sum("settled.success").alias("success"),
        F.sum("settled.money").cast("double").alias("money"),
        (F.sum("delivered") - F.sum("settled.money")).cast("double").alias("repeated_money"))


def _entries(df: DataFrame, key: Column, pairs: list[tuple[Column, Column]],
             shown: Callable[[Column], Column]) -> DataFrame:
    """One ``(key, field, value)`` row per pair and input row: a single
    projection and explode, so the input is read once for all fields."""
    entries = F.array(*[F.struct(key.alias("key"), field.alias("field"), shown(value))
                        for field, value in pairs])
    return df.select(F.inline(entries))


def recharge_serving_view(daily: DataFrame, hourly: DataFrame, by_province: DataFrame,
                          per_minute: DataFrame) -> DataFrame:
    """Hash entries ``(key, field, value)`` for a key-value store.

    ``A-<day>``: total, success, money, time; ``B-<day>``: total-HH, success-HH;
    ``C-<day>``: one field per province; ``D-<day>``: Num-HHmm, Money-HHmm.
    Money (DECIMAL or double) is truncated toward zero once, here."""
    return _layout(daily, hourly, by_province, per_minute,
                   lambda value: value.cast("bigint").cast("string").alias("value"))


def recharge_totals(daily: DataFrame, hourly: DataFrame, by_province: DataFrame,
                    per_minute: DataFrame) -> DataFrame:
    """``(key, field, total)``: the entries of the serving view with whole sums, as doubles."""
    return _layout(daily, hourly, by_province, per_minute, lambda value: value.cast("double").alias("total"))


def _layout(daily: DataFrame, hourly: DataFrame, by_province: DataFrame, per_minute: DataFrame,
            shown: Callable[[Column], Column]) -> DataFrame:
    a = F.concat(F.lit("A-"), "day")
    b = F.concat(F.lit("B-"), "day")
    c = F.concat(F.lit("C-"), "day")
    d = F.concat(F.lit("D-"), "day")
    hm = F.concat("hour", "minute")
    return (_entries(daily, a, [(F.lit("total"), F.col("total")),
                                (F.lit("success"), F.col("success")),
                                (F.lit("money"), F.col("money")),
                                (F.lit("time"), F.col("duration_ms"))], shown)
            .unionByName(_entries(hourly, b, [
                (F.concat(F.lit("total-"), "hour"), F.col("total")),
                (F.concat(F.lit("success-"), "hour"), F.col("success"))], shown))
            .unionByName(_entries(by_province, c, [(F.col("province"), F.col("success"))], shown))
            .unionByName(_entries(per_minute, d, [
                (F.concat(F.lit("Num-"), hm), F.col("success")),
                (F.concat(F.lit("Money-"), hm), F.col("money"))], shown)))


BANDS = [(0, 0, "0"), (1, 999, "1-999"), (1000, 4999, "1000-4999"), (5000, 9999, "5000-9999")]
TOP_BAND = (10000, "10000+")


def province_map(by_province: DataFrame, day: str) -> DataFrame:
    """One day's successes per province, banded for a map."""
    v = F.col("success")
    band = F.when(v >= TOP_BAND[0], F.lit(TOP_BAND[1]))
    for lo, hi, label in BANDS:
        band = band.when(v.between(lo, hi), F.lit(label))
    return by_province.where(F.col("day") == day).select(
        F.col("province").alias("name"), v.alias("value"), band.alias("band"))


def minute_series(per_minute: DataFrame, day: str, end_minute: str, n: int = 10) -> DataFrame:
    """The ``n`` minutes of ``day`` ending at ``end_minute`` (``HHmm``) with their
    success counts and money, 0 where a minute has no row.  ``n = 1`` is a
    point lookup."""
    spark = per_minute.sparkSession
    end = int(end_minute[:2]) * 60 + int(end_minute[2:])
    grid = spark.range(max(end - n + 1, 0), end + 1).select(
        F.format_string("%02d%02d", (F.col("id") / 60).cast("int"), F.col("id") % 60)
        .alias("minute"))
    day_rows = per_minute.where(F.col("day") == day).select(
        F.concat("hour", "minute").alias("minute"), "success", "money")
    return (grid.join(day_rows, "minute", "left")
            .select("minute", F.coalesce("success", F.lit(0)).cast("bigint").alias("counts"),
                    F.coalesce("money", F.lit(0.0)).cast("double").alias("money")))


# ---------------------------------------------------------------- entry points

def _events(spark: SparkSession, tables_dir: str, report: Observation | str | None = None,
            keep: list[str] | None = None) -> DataFrame:
    msgs = read_table(spark, tables_dir, "recharge_msgs",
                      ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "value"])
    return ingest_recharge_json(msgs, keep=keep, report=report)


def _provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "province_codes", ["code", "name"])


def recharge_events(spark: SparkSession, tables_dir: str,
                    report: Observation | str = "recharge_messages") -> DataFrame:
    """The recharge topic as 21 string columns keyed by partition and offset;
    messages that are not JSON objects are set aside and counted as
    ``not_object`` under the observation ``report``."""
    return _events(spark, tables_dir, report)


def base_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recharge_base(_events(spark, tables_dir, "recharge_messages"), report="recharge_rows").select(*BASE_COLUMNS)


def order_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = recharge_measures(_events(spark, tables_dir))
    return resolve_province(base.select("request_id", "province_code"),
                            _provinces(spark, tables_dir))


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recharge_daily(recharge_measures(_events(spark, tables_dir)))


def hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recharge_hourly(recharge_measures(_events(spark, tables_dir)))


def province_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recharge_by_province(recharge_measures(_events(spark, tables_dir)),
                                _provinces(spark, tables_dir))


def minute_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recharge_per_minute(recharge_measures(_events(spark, tables_dir)))


def overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recharge_overview(recharge_measures(_events(spark, tables_dir, "recharge_messages"), True, "recharge_rows"))


def latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recharge_latency(recharge_measures(_events(spark, tables_dir, "recharge_messages"), True, "recharge_rows"))


def reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    delivery = ["kafka_ts", "kafka_partition", "kafka_offset"]
    return recharge_reconciliation(recharge_measures(_events(spark, tables_dir, keep=delivery), keep=delivery))


def serving_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole dashboard layout from one parse of the topic: the four reports
    are sums of one fine-grained rollup.  The rollup (at most one row per
    minute and province) is checkpointed once, so the messages are parsed once
    rather than once per report."""
    fine = materialize(recharge_rollup(recharge_measures(_events(spark, tables_dir))))
    return recharge_serving_view(recharge_daily(fine, exact=True), recharge_hourly(fine),
                                 recharge_by_province(fine, _provinces(spark, tables_dir)),
                                 recharge_per_minute(fine, exact=True))


def province_map_for_day(spark: SparkSession, tables_dir: str, day: str = "20260303") -> DataFrame:
    return province_map(province_totals(spark, tables_dir), day)


def minute_series_for(spark: SparkSession, tables_dir: str, day: str = "20260303",
                      end_minute: str = "2030", n: int = 10) -> DataFrame:
    return minute_series(minute_totals(spark, tables_dir), day, end_minute, n)


# ------------------------------------------------- reference SQL (DuckDB dialect)

def _base_sql(case_blind: bool, delivery: str = "") -> str:
    svc = "lower(serviceName) = 'rechargenotifyreq'" if case_blind else "serviceName = 'reChargeNotifyReq'"
    fields = ", ".join(f"json_extract_string(value, '$.{f}') AS {f}" for f in
                       ["serviceName", "bussinessRst", "chargefee", "provinceCode",
                        "requestId", "receiveNotifyTime"])
    return rf"""
WITH m AS (
  SELECT kafka_ts, kafka_partition, kafka_offset, {fields} FROM recharge_msgs
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), n AS (
  SELECT *, coalesce(bussinessRst = '0000', false) AS ok,
    CASE WHEN regexp_matches(substr(requestId, 1, 17), '^[0-9]{{17}}$')
         THEN epoch_ms(try_strptime(substr(requestId, 1, 17), '%Y%m%d%H%M%S%g')) END AS s_ms,
    CASE WHEN regexp_matches(receiveNotifyTime, '^[0-9]{{17}}$')
         THEN epoch_ms(try_strptime(receiveNotifyTime, '%Y%m%d%H%M%S%g')) END AS e_ms,
    CASE WHEN regexp_matches(chargefee, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
         THEN chargefee::DECIMAL(38,6) END AS fee
  FROM m WHERE {svc}
)
SELECT requestId AS request_id, substr(requestId, 1, 8) AS day, substr(requestId, 9, 2) AS hour,
       substr(requestId, 11, 2) AS minute, provinceCode AS province_code, 1::BIGINT AS total,
       (CASE WHEN ok THEN 1 ELSE 0 END)::BIGINT AS success,
       CASE WHEN ok THEN fee ELSE 0 END AS money,
       (CASE WHEN ok THEN e_ms - s_ms ELSE 0 END)::BIGINT AS duration_ms{delivery}
FROM n
WHERE coalesce(regexp_matches(requestId, '^[0-9]{{12}}'), false)
  AND (NOT ok OR (s_ms IS NOT NULL AND e_ms IS NOT NULL AND fee IS NOT NULL))"""


RECHARGE_BASE_SQL = f"SELECT * REPLACE (money::DOUBLE AS money) FROM ({_base_sql(False)})"
PROVINCE_SQL = f"""SELECT b.*, coalesce(p.name, b.province_code, '') AS province
  FROM ({_base_sql(False)}) b LEFT JOIN province_codes p ON b.province_code = p.code"""
RESOLVE_PROVINCE_SQL = f"SELECT request_id, province_code, province FROM ({PROVINCE_SQL})"
RECHARGE_DAILY_SQL = f"""SELECT day, count(*)::BIGINT AS total, sum(success)::BIGINT AS success,
  sum(money)::DOUBLE AS money, sum(duration_ms)::BIGINT AS duration_ms FROM ({_base_sql(False)}) GROUP BY day"""
RECHARGE_HOURLY_SQL = f"""SELECT day, hour, count(*)::BIGINT AS total, sum(success)::BIGINT AS success
  FROM ({_base_sql(False)}) GROUP BY day, hour"""
RECHARGE_BY_PROVINCE_SQL = f"""SELECT day, province, sum(success)::BIGINT AS success
  FROM ({PROVINCE_SQL}) GROUP BY day, province"""
RECHARGE_PER_MINUTE_SQL = f"""SELECT day, hour, minute, sum(success)::BIGINT AS success, sum(money)::DOUBLE AS money
  FROM ({_base_sql(False)}) GROUP BY day, hour, minute"""
RECHARGE_OVERVIEW_SQL = f"""SELECT day, count(*)::BIGINT AS total, sum(success)::BIGINT AS success,
  sum(money)::DOUBLE AS money, sum(success)::DOUBLE / count(*) AS success_rate,
  CASE WHEN sum(success) > 0 THEN sum(duration_ms)::DOUBLE / sum(success) END AS avg_duration_ms
  FROM ({_base_sql(True)}) GROUP BY day"""
RECHARGE_LATENCY_SQL = f"SELECT request_id, day, duration_ms FROM ({_base_sql(True)})"
RECHARGE_SERVING_VIEW_SQL = f"""
WITH d AS ({RECHARGE_DAILY_SQL}), h AS ({RECHARGE_HOURLY_SQL}), p AS ({RECHARGE_BY_PROVINCE_SQL}),
     mi AS (SELECT day, hour, minute, sum(success)::BIGINT AS success, trunc(sum(money))::BIGINT AS money
            FROM ({_base_sql(False)}) GROUP BY day, hour, minute),
     dd AS (SELECT day, count(*)::BIGINT AS total, sum(success)::BIGINT AS success,
            trunc(sum(money))::BIGINT AS money, sum(duration_ms)::BIGINT AS duration_ms
            FROM ({_base_sql(False)}) GROUP BY day)
SELECT 'A-' || day AS key, 'total' AS field, total::VARCHAR AS value FROM dd
UNION ALL SELECT 'A-' || day, 'success', success::VARCHAR FROM dd
UNION ALL SELECT 'A-' || day, 'money', money::VARCHAR FROM dd
UNION ALL SELECT 'A-' || day, 'time', duration_ms::VARCHAR FROM dd
UNION ALL SELECT 'B-' || day, 'total-' || hour, total::VARCHAR FROM h
UNION ALL SELECT 'B-' || day, 'success-' || hour, success::VARCHAR FROM h
UNION ALL SELECT 'C-' || day, province, success::VARCHAR FROM p
UNION ALL SELECT 'D-' || day, 'Num-' || hour || minute, success::VARCHAR FROM mi
UNION ALL SELECT 'D-' || day, 'Money-' || hour || minute, money::VARCHAR FROM mi"""
RECHARGE_TOTALS_SQL = f"""
WITH b AS ({PROVINCE_SQL}), s AS (
  SELECT unnest([{{'key': 'A-' || day, 'field': 'total', 'n': total::DECIMAL(38,6)}}, {{'key': 'A-' || day, 'field': 'success', 'n': success}},
    {{'key': 'A-' || day, 'field': 'money', 'n': money}}, {{'key': 'A-' || day, 'field': 'time', 'n': duration_ms}},
    {{'key': 'B-' || day, 'field': 'total-' || hour, 'n': total}}, {{'key': 'B-' || day, 'field': 'success-' || hour, 'n': success}},
    {{'key': 'C-' || day, 'field': province, 'n': success}},
    {{'key': 'D-' || day, 'field': 'Num-' || hour || minute, 'n': success}}, {{'key': 'D-' || day, 'field': 'Money-' || hour || minute, 'n': money}}], recursive := true)
  FROM b)
SELECT key, field, sum(n)::DOUBLE AS total FROM s GROUP BY key, field"""
PROVINCE_MAP_SQL = f"""SELECT province AS name, success AS value,
  CASE WHEN success = 0 THEN '0' WHEN success <= 999 THEN '1-999' WHEN success <= 4999 THEN '1000-4999'
       WHEN success <= 9999 THEN '5000-9999' ELSE '10000+' END AS band
  FROM ({RECHARGE_BY_PROVINCE_SQL}) WHERE day = '20260303'"""
RECHARGE_RECONCILIATION_SQL = f"""
WITH b AS ({_base_sql(False, ", kafka_ts, kafka_partition, kafka_offset")}), s AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1 AS settles FROM b)
SELECT day, count(*)::BIGINT AS messages, count(DISTINCT request_id)::BIGINT AS orders,
       sum(success) FILTER (settles)::BIGINT AS success, sum(money) FILTER (settles)::DOUBLE AS money,
       coalesce(sum(money) FILTER (NOT settles), 0)::DOUBLE AS repeated_money
FROM s GROUP BY day"""
MINUTE_SERIES_SQL = f"""
WITH g AS (SELECT lpad((m // 60)::VARCHAR, 2, '0') || lpad((m % 60)::VARCHAR, 2, '0') AS minute
           FROM range(20 * 60 + 21, 20 * 60 + 31) t(m)),
     pm AS (SELECT hour || minute AS minute, success, money FROM ({RECHARGE_PER_MINUTE_SQL}) WHERE day = '20260303')
SELECT g.minute, coalesce(pm.success, 0)::BIGINT AS counts, coalesce(pm.money, 0)::DOUBLE AS money
FROM g LEFT JOIN pm ON g.minute = pm.minute"""
INGEST_RECHARGE_JSON_SQL = "SELECT kafka_partition, kafka_offset, " + ", ".join(
    f"json_extract_string(value, '$.{f}') AS {f}" for f in
    __import__("lumenlog.sources.recharge", fromlist=["RECHARGE_FIELDS"]).RECHARGE_FIELDS) + \
    " FROM recharge_msgs WHERE json_valid(value) AND json_type(value) = 'OBJECT'"
