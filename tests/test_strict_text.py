"""Only whole JSON objects count, times end where they should, and money is cut once."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from lumenlog.plans.geo import reply_labels
from lumenlog.plans.recharge import recharge_daily, recharge_hourly, recharge_per_minute, recharge_serving_view
from lumenlog.sources.recharge import ingest_recharge_json
from lumenlog.streaming.hot_items import search_events


def test_text_after_an_object_is_refused(spark):
    # Made-up messages; the first four are whole objects.
    texts = ['{"orderId":"1"}', ' {"orderId":"2","retMsg":"[a] ]"} \n', '{"orderId":"3","x":[1,{}]}', '{}',
             '{"orderId":"4"}] trailing', '{"orderId":"5"} x', '{"orderId":"6"},{"orderId":"7"}', '{"orderId":"8"},"y"] z', "{'orderId':'9'}",
             '{"orderId":"10"', '[]', '3', '', None]
    seen = Observation("strict")
    rows = spark.createDataFrame([(0, i, t) for i, t in enumerate(texts)], "kafka_partition int, kafka_offset long, value string")
    found = {r["kafka_offset"]: r["orderId"] for r in ingest_recharge_json(rows, report=seen).collect()}
    assert found == {0: "1", 1: "2", 2: "3", 3: None} and seen.get["not_object"] == len(texts) - 4


def test_replies_must_be_json(spark):
    good = '{"status":0,"result":{"business":"a,b","pois":[{"tag":"t"}]}}'
    bodies = [good, f"renderReverse&&renderReverse({good})", good + " x", good + "] x", good.replace('"', "'")]
    rows = spark.createDataFrame([(str(i), "1", 200, b) for i, b in enumerate(bodies)], "lng string, lat string, http_status int, body string")
    assert sorted((r["lng"], r["label"]) for r in reply_labels(rows).collect()) == [("0", "a;b"), ("1", "a;b")]


def test_a_time_may_not_end_in_a_line_break(spark):
    lines = spark.createDataFrame([("a,202603010101",), ("b,202603010101\r",), ("c,202603010101\n",)], "line string")
    assert [r["item"] for r in search_events(lines).collect()] == ["a"]


def test_large_sums_are_cut_not_rounded(spark):
    row = ("20260301", "10", "05", "p", 1, 1, "9007199254740993.9", 0)
    fine = spark.createDataFrame([row], "day string, hour string, minute string, province string, total long, success long, money string, duration_ms long") \
        .withColumn("money", F.col("money").cast("decimal(38,6)"))
    view = recharge_serving_view(recharge_daily(fine, exact=True), recharge_hourly(fine), fine.select("day", "province", "success"),
                                 recharge_per_minute(fine, exact=True))
    assert {r["value"] for r in view.collect() if "oney" in r["field"]} == {"9007199254740993"}
