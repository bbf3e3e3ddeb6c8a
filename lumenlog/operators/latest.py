"""As-of join: for each row the latest row of another table that is not later than it.

A range join would pair every row of a key with every earlier one.  Here both tables are
laid on one time line per key and a running minimum carries the latest row forward.  The
time line is cut into spans, so a key that holds a large part of all rows is worked on by
many tasks; what the spans before have seen last comes from one row per key and span."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumenlog.session import materialize

#: Seconds of one span of the time line.
SPAN_SECONDS = 600


def join_latest(rows: DataFrame, others: DataFrame, keys: list[str], time: str, order: str,
                out: str = "latest", span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """``rows`` with the struct ``out``: the row of ``others`` (its ``time``, ``order`` and
    further columns but the keys) with equal ``keys`` and the greatest ``time`` that is not
    after the row's own, NULL if there is none.  Of several the smallest ``order`` counts.
    ``time`` is in whole seconds.  Rows whose key or time is NULL stay, without a match."""
    usable = F.lit(True)
    for name in [*keys, time]:
        usable = usable & F.col(name).isNotNull()
    # The smallest of these structs is the latest row.
    extra = [c for c in others.columns if c not in {*keys, time, order}]
    found = F.struct((-F.col(time)).alias("_ago"), order, *extra)
    own = F.struct(*rows.columns)
    line = materialize(
        rows.select(own.alias("_row"), usable.alias("_usable"), *keys, time)
        .unionByName(others.where(usable).select(F.lit(True).alias("_usable"), *keys, time, found.alias("_other")), allowMissingColumns=True)
        .withColumn("_span", F.floor(F.col(time) / span_seconds)))
    keyed = line.where("_usable")
    so_far = Window.partitionBy(*keys, "_span").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    near = keyed.withColumn("_near", F.min("_other").over(so_far)).where("_row IS NOT NULL")
    before = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    earlier = keyed.groupBy(*keys, "_span").agg(F.min("_other").alias("_last")) \
        .withColumn("_before", F.min("_last").over(before)).drop("_last")
    best = F.coalesce("_near", "_before")
    match = F.when(best.isNotNull(), F.struct((-best["_ago"]).alias(time), *[best[c].alias(c) for c in [order, *extra]]))
    matched = near.join(earlier, [*keys, "_span"], "left").select("_row.*", match.alias(out))
    return matched.unionByName(line.where("NOT _usable").select("_row.*"), allowMissingColumns=True)
