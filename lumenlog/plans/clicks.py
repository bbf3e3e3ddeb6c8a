"""Click prediction: how likely each shown ad is to be clicked."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lumenlog.functions.parsing import seconds19
from lumenlog.session import materialize
from lumenlog.sources.tables import read_table

SHOW, CLICK = 2, 3
#: What is known of a request before the ad is shown.
CONTEXT = ["advertisersid", "adcreativeid", "adplatformproviderid", "adspacetype", "client", "devicetype", "ispname",
           "networkmannername", "provincename", "cityname", "appid", "osversion"]


def click_prediction(ads: DataFrame, report: Observation | str | None = None, features: int = 1 << 13) -> DataFrame:
    """``(sessionid, clicked, held_out, probability)`` for every effective show (clicked 0) and
    click (1) of ``ads``.

    A logistic regression over hashed context features learns from all examples but those of
    the latest valid day, which are ``held_out``.  Its intercept is free of the penalty, so
    the predicted chances add up to the clicks it learned from.  If all of these agree, that
    label is the prediction; without any, ``probability`` is NULL.  With ``report``,
    the mean log loss of the held-out day is observed as ``held_out_log_loss``."""
    day = F.when(seconds19("requestdate").isNotNull(), F.substring("requestdate", 1, 10))
    examples = materialize(ads.where(F.col("requestmode").isin(SHOW, CLICK) & (F.col("iseffective") == 1)).select(
        "sessionid", (F.col("requestmode") == CLICK).cast("int").alias("clicked"), day.alias("day"),
        F.substring("requestdate", 12, 2).alias("hour"), *[F.col(c).cast("string").alias(c) for c in CONTEXT]))
    latest = examples.agg(F.max("day")).first()[0]
    examples = examples.withColumn("held_out", F.coalesce(F.col("day") == F.lit(latest), F.lit(False)))
    n, clicks = examples.where("NOT held_out").agg(F.count("clicked"), F.sum("clicked")).first()
    if not n or clicks in (0, n):
        scored = examples.withColumn("probability", F.lit(clicks / n if n else None).cast("double"))
    else:
        columns = ["hour", *CONTEXT]
        hashed = FeatureHasher(inputCols=columns, categoricalCols=columns, outputCol="features", numFeatures=features).transform(examples)
        model = LogisticRegression(labelCol="clicked", regParam=0.01, maxIter=50, tol=1e-7, standardization=False) \
            .fit(hashed.where("NOT held_out").select("features", "clicked"))
        scored = model.transform(hashed) \
            .withColumn("probability", vector_to_array("probability")[1])
    scored = materialize(scored.select("sessionid", "clicked", "held_out", "probability"))
    if report is not None:
        right = F.when(F.col("clicked") == 1, F.col("probability")).otherwise(1 - F.col("probability"))
        scored = scored.observe(report, F.avg(F.when(F.col("held_out"), -F.log(F.greatest(right, F.lit(1e-15))))).alias("held_out_log_loss"))
    return scored


def ad_click_chances(spark: SparkSession, tables_dir: str, report: Observation | str = "click_prediction") -> DataFrame:
    """Click chances of all shown ads; the log loss of the latest day is observed under ``report``."""
    return click_prediction(read_table(spark, tables_dir, "ad_log", ["sessionid", "requestmode", "iseffective", "requestdate", *CONTEXT]), report)
