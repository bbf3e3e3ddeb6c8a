"""The recharge monitor: a restartable stream that keeps the daily, hourly,
per-province and per-minute recharge totals current.

Each micro-batch is parsed once and rolled up to (day, hour, minute, province
code); the rollup is cached and the four result tables (daily, hourly,
province, minute) receive that batch's partial sums under its batch id.  The
four writes are small (at most one row per minute and province the batch
touched) and independent, so they are submitted as concurrent Spark jobs and a
batch costs about one write.  A replayed batch rewrites the same partial sums,
so no total ever doubles; a message days late simply adds to the buckets of its
own request time, so no lateness limit or watermark is needed and the stream
keeps no state at all.  The sums of earlier batches are merged from time to time, and the
dashboard layout is computed from them on read.

Malformed messages are counted through named observations on the stream
(``recharge_messages``: messages / not_object; ``recharge_orders``: malformed),
reported in each batch's progress.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lumenlog.plans.recharge import (MONEY, recharge_by_province, recharge_hourly,
                                     recharge_measures, recharge_rollup, recharge_serving_view,
                                     recharge_totals)
from lumenlog.sources.recharge import ingest_recharge_json
from lumenlog.streaming.totals import MERGE_EVERY, RunningTotals

_S, _L, _M = T.StringType(), T.LongType(), T.DecimalType(38, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# The four result tables: schema and key columns.
TABLES = {
    "daily": (_schema(("day", _S), ("total", _L), ("success", _L), ("money", _M),
                      ("duration_ms", _L)), ["day"]),
    "hourly": (_schema(("day", _S), ("hour", _S), ("total", _L), ("success", _L)),
               ["day", "hour"]),
    "province": (_schema(("day", _S), ("province", _S), ("success", _L)), ["day", "province"]),
    "minute": (_schema(("day", _S), ("hour", _S), ("minute", _S), ("success", _L), ("money", _M)),
               ["day", "hour", "minute"]),
}


def _tables(out: str, merge_every: int = MERGE_EVERY) -> dict[str, RunningTotals]:
    return {name: RunningTotals(f"{out.rstrip('/')}/{name}", schema, keys, summed=True, merge_every=merge_every)
            for name, (schema, keys) in TABLES.items()}


def _exact_daily(fine: DataFrame) -> DataFrame:
    """Daily partial sums with money kept exact (the reports turn it into a
    double only after summing over batches)."""
    return fine.groupBy("day").agg(
        F.sum("total").alias("total"), F.sum("success").alias("success"),
        F.sum("money").cast(MONEY).alias("money"), F.sum("duration_ms").alias("duration_ms"))


def _exact_minutes(fine: DataFrame) -> DataFrame:
    return fine.groupBy("day", "hour", "minute").agg(
        F.sum("success").alias("success"), F.sum("money").cast(MONEY).alias("money"))


def batch_results(fine: DataFrame, provinces: DataFrame) -> dict[str, DataFrame]:
    """One batch's partial sums for each result table, from its rollup."""
    return {"daily": _exact_daily(fine), "hourly": recharge_hourly(fine),
            "province": recharge_by_province(fine, provinces), "minute": _exact_minutes(fine)}


def start_recharge_monitor(messages: DataFrame, provinces: DataFrame, out: str,
                           checkpoint: str, trigger: dict | None = None,
                           parse_partitions: int | None = None,
                           merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Start the monitor over a message stream (see ``read_message_stream``).

    ``parse_partitions`` spreads each batch's raw messages over that many tasks
    before parsing; use it when the source hands over fewer partitions than
    there are cores (a landing folder of single files, a topic with few
    partitions).  A topic with many partitions needs no extra shuffle.

    The shares of ``merge_every`` batches are merged at a time; keep to one number for the
    life of ``out``."""
    if parse_partitions:
        messages = messages.repartition(parse_partitions)
    events = ingest_recharge_json(messages, report="recharge_messages")
    base = recharge_measures(events, report="recharge_orders")
    tables = _tables(out, merge_every)
    tasks = max(1, messages.sparkSession.sparkContext.defaultParallelism // 4)

    def write(batch: DataFrame, batch_id: int) -> None:
        # A batch is small once its parse tasks have summed their rows: a quarter of the cores
        # puts these sums together, not a task per shuffle partition.  Every task reports to the
        # driver in every batch.
        fine = recharge_rollup(batch).coalesce(tasks).persist()
        try:
            fine.count()  # parse the batch once, before the writes share it
            # The rollup is small, so each table's sums are taken in one task
            # over one partition of it: no shuffle per table.
            results = batch_results(fine.coalesce(1), provinces)
            with ThreadPoolExecutor(max_workers=len(results)) as pool:
                jobs = [pool.submit(tables[name].write, df, batch_id, 1)
                        for name, df in results.items()]
                for job in jobs:
                    job.result()
        finally:
            fine.unpersist()

    w = (base.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(**(trigger or {"processingTime": "2 seconds"})))
    return w.start()


def monitor_totals(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The four result tables, each with one row per key."""
    return {name: table.read(spark) for name, table in _tables(out).items()}


def monitor_view(spark: SparkSession, out: str) -> DataFrame:
    """The dashboard layout ``(key, field, value)`` from the monitor's totals."""
    t = monitor_totals(spark, out)
    return recharge_serving_view(t["daily"], t["hourly"], t["province"], t["minute"])


def compact_totals(spark: SparkSession, out: str) -> DataFrame:
    """Merge all that the monitor has stored, then list the stored totals as ``(key, field,
    total)``: the entries of the dashboard layout, with exact sums rather than cut ones.

    Don't call it while the monitor writes to ``out``: both would merge."""
    for table in _tables(out).values():
        table.merge(spark, files=1)
    t = monitor_totals(spark, out)
    return recharge_totals(t["daily"], t["hourly"], t["province"], t["minute"])
