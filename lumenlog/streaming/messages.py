"""Landing a message stream as a table, exactly once per message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lumenlog.streaming.sinks import BatchTable

LANDED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()), T.StructField("value", T.StringType())])


def start_landing(messages: DataFrame, out: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Store every message, malformed ones included, under its batch id; a
    replayed batch rewrites the same rows."""
    table = BatchTable(out, LANDED_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    w = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "2 seconds"})).start()


def landed_messages(spark: SparkSession, out: str) -> DataFrame:
    return BatchTable(out, LANDED_SCHEMA).read_all(spark).drop("batch_id")
