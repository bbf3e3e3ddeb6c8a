"""Hours in which a province's recharges fail more often than its own history explains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenlog.functions.chances import chance_of_at_most
from lumenlog.plans.recharge import PROVINCE_SQL, recharge_measures, resolve_province
from lumenlog.session import materialize
from lumenlog.sources.recharge import ingest_recharge_json
from lumenlog.sources.tables import read_table

#: An hour raises an alert if its failures were less likely than this.
ALERT_CHANCE = 0.001


def recharge_alerts(base: DataFrame, provinces: DataFrame, alert_chance: float = ALERT_CHANCE) -> DataFrame:
    """One row per day, hour and province of the base rows.

    ``expected_rate`` is the province's success rate over all earlier hours, moved slightly
    towards a half so that it is never 0 or 1; NULL in its first hour.  ``chance`` is the
    probability of so few successes at that rate.  An hour without history raises no alert."""
    per_code = base.groupBy("day", "hour", "province_code").agg(F.sum("total").alias("total"), F.sum("success").alias("success"))
    hours = materialize(resolve_province(per_code, provinces).groupBy("day", "hour", "province").agg(
        F.sum("total").alias("total"), F.sum("success").alias("success")))
    earlier = Window.partitionBy("province").orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    rate = (F.sum("success").over(earlier) + 1) / (F.sum("total").over(earlier) + 2)
    chance = F.when(F.col("expected_rate").isNotNull(),
                    chance_of_at_most("total", "success", F.coalesce("expected_rate", F.lit(0.5))))
    return hours.withColumn("expected_rate", rate).withColumn("chance", chance).select(
        "day", "hour", "province", "total", "success", "expected_rate", "chance",
        F.coalesce(F.col("chance") < alert_chance, F.lit(False)).alias("alert"))


def hourly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = read_table(spark, tables_dir, "recharge_msgs", ["kafka_partition", "kafka_offset", "value"])
    return recharge_alerts(recharge_measures(ingest_recharge_json(messages)),
                           read_table(spark, tables_dir, "province_codes", ["code", "name"]))


# ------------------------------------------------- reference SQL (DuckDB dialect)

RECHARGE_ALERTS_SQL = f"""
WITH h AS (SELECT day, hour, province, count(*)::BIGINT AS total, sum(success)::BIGINT AS success FROM ({PROVINCE_SQL}) GROUP BY ALL),
     r AS (SELECT *, (sum(success) OVER w + 1) / (sum(total) OVER w + 2) AS p FROM h
           WINDOW w AS (PARTITION BY province ORDER BY day, hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
     c AS (SELECT *, CASE WHEN p IS NOT NULL THEN least(1, list_sum(list_transform(range(0, success + 1), lambda k:
             exp(lgamma(total + 1) - lgamma(k + 1) - CASE WHEN k < total THEN lgamma(total - k + 1) ELSE 0 END
                 + k * ln(p) + (total - k) * ln(1 - p))))) END AS chance FROM r)
SELECT day, hour, province, total, success, p AS expected_rate, chance, coalesce(chance < 0.001, false) AS alert FROM c"""
