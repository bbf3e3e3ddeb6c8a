"""Sessions: runs of events of one key without a long pause.

Time is cut into spans as long as the pause.  Events of one span always belong together, so
they are first summed per key and span, before any shuffle; only these sums are put in order
to find the pauses.  The busiest key costs one row per span and task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(events: DataFrame, keys: list[str], time: str, pause_seconds: int,
                 sums: list[str] | None = None, first: str | None = None) -> DataFrame:
    """One row per session: the ``keys``, ``started_at``, ``ended_at``, ``events`` (their
    number), the ``sums`` columns added up, and ``first``, that column's value at the
    earliest event (the smallest, if several are as early).

    An event more than ``pause_seconds`` after the key's previous one starts a session.
    ``time`` is a timestamp; events without one are left out.  NULL keys are a key."""
    sums = sums or []
    opening = F.struct(time, first) if first else F.struct(time)
    spans = events.where(F.col(time).isNotNull()) \
        .groupBy(*keys, F.floor(F.unix_micros(time) / (pause_seconds * 1_000_000)).alias("_span")) \
        .agg(F.min(opening).alias("_opening"), F.max(time).alias("ended_at"), F.count(time).alias("events"), *[F.sum(c).alias(c) for c in sums])
    order = Window.partitionBy(*keys).orderBy("_span")
    pause = F.unix_micros(F.col("_opening")[time]) - F.unix_micros(F.lag("ended_at").over(order))
    numbered = spans.withColumn("_new", F.coalesce(pause > pause_seconds * 1_000_000, F.lit(False)).cast("int")) \
        .withColumn("_session", F.sum("_new").over(order))
    sessions = numbered.groupBy(*keys, "_session").agg(
        F.min("_opening").alias("_opening"), F.max("ended_at").alias("ended_at"), F.sum("events").alias("events"), *[F.sum(c).alias(c) for c in sums])
    return sessions.select(*keys, F.col("_opening")[time].alias("started_at"), "ended_at", "events", *sums,
                           *([F.col("_opening")[first].alias(first)] if first else []))
