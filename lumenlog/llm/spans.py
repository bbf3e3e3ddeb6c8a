"""Merging overlapping spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merged_spans(found: DataFrame, *keys: str) -> DataFrame:
    """``(*keys, spans)`` of rows ``(*keys, start, stop)``: spans that overlap or touch
    become one; ``spans`` lists them in order as ``(start, stop)``."""
    before = Window.partitionBy(*keys).orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*keys).orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col("start") > F.max("stop").over(before), F.lit(True))
    return (found.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(so_far))
            .groupBy(*keys, "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
            .groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")))
