"""Explicit 1-based positions in a total order, and top-k per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenlog.session import ensure_checkpoint_dir


def with_positions(df: DataFrame, order: list[Column], pos_col: str = "pos",
                   partitions: int | None = None) -> DataFrame:
    """Add ``pos``: the row's 1-based position under ``order`` (which must be a
    total order, e.g. end with a unique key).

    A global ``row_number()`` window would pull every row into one task.  Here
    the rows are range-partitioned on the order and sorted inside each range;
    a row's place in its range comes from ``monotonically_increasing_id`` (the
    partition index in the upper bits, the row's index in the partition below),
    so no second shuffle is needed.  Each range is then shifted by the sizes of
    the ranges before it (a table with one row per range, broadcast).  The
    numbered rows are checkpointed once, because range bounds come from sampling
    shuffled data and a second evaluation could cut the ranges differently."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pid = F.spark_partition_id()
    local = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
             .withColumn("_range", pid)
             .withColumn("_local", F.monotonically_increasing_id()
                         - F.shiftleft(pid.cast("bigint"), 33) + 1)
             .checkpoint(eager=True))
    sizes = local.groupBy("_range").agg(F.max("_local").alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    return (local.join(F.broadcast(offsets), "_range")
            .withColumn(pos_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_range", "_local", "_offset"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    Spark plans this as a per-group limit before the shuffle
    (``WindowGroupLimit``), so a large group ships at most k rows per task."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` (planned as a take-ordered)."""
    return df.orderBy(*order).limit(k)
