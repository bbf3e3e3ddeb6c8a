"""Hot search items: the most searched items in sliding event-time windows.

Events are ``item,yyyyMMddHHmm`` lines.  Each event falls into every window of
``length`` sliding by ``slide`` that contains it.  Each batch's counts per window and
item are stored replay-safely and added up; the top-k per window is ranked over the
stored totals, since Spark does not rank inside a streaming aggregate.

With no watermark every event counts however late it arrives, and nothing but the
stored totals is kept between batches.  With ``watermark`` events later than the delay
are ignored.  Telling them apart takes a streaming aggregate, which keeps the windows
that are still open and hands on their changed totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lumenlog.operators.ordering import top_k_per_group
from lumenlog.streaming.totals import RunningTotals

WINDOW_COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("item", T.StringType()), T.StructField("n", T.LongType())])


def search_minute(c: Column) -> Column:
    """UTC timestamp of a 12-digit ``yyyyMMddHHmm`` text, else NULL."""
    ts = F.try_make_timestamp(
        F.substring(c, 1, 4).cast("int"), F.substring(c, 5, 2).cast("int"),
        F.substring(c, 7, 2).cast("int"), F.substring(c, 9, 2).cast("int"),
        F.substring(c, 11, 2).cast("int"), F.lit(0).cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(F.coalesce(c.rlike(r"^[0-9]{12}\z"), F.lit(False)), ts)


def search_events(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(item, ts)``: field 0 verbatim and field 1 as a time; lines with an
    empty item or no valid time are dropped, extra fields ignored."""
    parts = F.split(F.col(line_col), ",")
    return (lines.select(F.get(parts, 0).alias("item"),
                         search_minute(F.get(parts, 1)).alias("ts"))
            .where((F.col("item") != "") & F.col("ts").isNotNull()))


def windowed_counts(events: DataFrame, length: str = "60 seconds",
                    slide: str = "20 seconds", watermark: str | None = None) -> DataFrame:
    if watermark:
        events = events.withWatermark("ts", watermark)
    w = F.window("ts", length, slide)
    return (events.groupBy(w.alias("w"), "item").agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "item", "n"))


def _window_counts(out: str, summed: bool = True) -> RunningTotals:
    return RunningTotals(out if summed else f"{out.rstrip('/')}/open_windows", WINDOW_COUNT_SCHEMA,
                         ["window_start", "window_end", "item"], summed)


def start_hot_items(lines: DataFrame, out: str, checkpoint: str, length: str = "60 seconds",
                    slide: str = "20 seconds", watermark: str | None = None,
                    trigger: dict | None = None) -> StreamingQuery:
    events = search_events(lines)
    table = _window_counts(out, summed=not watermark)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(batch if watermark else windowed_counts(batch, length, slide), batch_id)

    w = (windowed_counts(events, length, slide, watermark).writeStream.outputMode("update")
         if watermark else events.writeStream)
    w = w.foreachBatch(write).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def top_items(counts: DataFrame, k: int = 3) -> DataFrame:
    """``(window_end, item, n, rank)``: the top ``k`` items of every window."""
    ranked = top_k_per_group(counts, ["window_end"], [F.desc("n"), F.asc("item")], k)
    return ranked.select("window_end", "item", "n", F.col("rank").cast("int"))


def hot_items(spark: SparkSession, out: str, k: int = 3) -> DataFrame:
    """The current top ``k`` per window from the stored window counts."""
    counts = _window_counts(out).read(spark)  # of a stream without a watermark
    return top_items(counts.unionByName(_window_counts(out, summed=False).read(spark)), k)
