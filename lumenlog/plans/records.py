"""Filtered, multi-key ordering of a record table with explicit positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenlog.operators.ordering import with_positions


def rank_records(df: DataFrame, order: list[Column], where: Column | None = None,
                 columns: list[str] | None = None, pos_col: str = "pos") -> DataFrame:
    """Keep rows matching ``where``, project ``columns`` and number the rows
    1..n under ``order`` (which must end in a unique key)."""
    kept = df.where(where) if where is not None else df
    if columns:
        kept = kept.select(*columns)
    return with_positions(kept, order, pos_col)


def students_by_score(students: DataFrame, min_age_exclusive: int = 27) -> DataFrame:
    """Students older than ``min_age_exclusive`` by score descending (NULL last),
    then age ascending, then id."""
    return rank_records(students,
                        [F.desc_nulls_last("fv"), F.asc("age"), F.asc("id")],
                        where=F.col("age") > min_age_exclusive,
                        columns=["id", "name", "fv", "age"])
