"""Equi-joins of many rows per key to a table with one row per key.

A shuffle join brings all rows of a key to one task, so one frequent key can hold up the job.
Rows with frequent keys stay where they are instead: their part of the table is broadcast.  At
least ``HOT_ROWS`` rows stand behind each such key, so that part stays small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one key from which it counts as frequent.
HOT_ROWS = 10_000


def join_by_key(rows: DataFrame, table: DataFrame, key: str, is_hot: Column, how: str = "inner") -> DataFrame:
    """``rows`` joined to ``table`` on ``key``; ``how`` is inner or left.  ``is_hot`` marks the
    rows of ``table`` whose key is frequent in ``rows`` (such as a count of them of
    ``HOT_ROWS`` or more).  Both are read twice, so they should be stored or cheap."""
    is_hot = F.coalesce(is_hot, F.lit(False))
    hot = table.where(is_hot)
    frequent = rows.join(F.broadcast(hot), key)
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(table.where(~is_hot), key, how)
    return frequent.unionByName(rest)
