"""File sinks: JSON-lines reports, plain text lines, and per-group folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_json_report(df: DataFrame, path: str, files: int = 1) -> None:
    """Replace ``path`` with ``files`` JSON-lines files.

    ``repartition`` (not ``coalesce``) keeps the upstream stage parallel and
    adds one small shuffle into the writers; use it for report-sized outputs."""
    df.repartition(files).write.mode("overwrite").json(path)


def write_text(lines: DataFrame, path: str, line_col: str = "line") -> None:
    """Write one text line per row of ``line_col``, replacing ``path``."""
    lines.select(F.col(line_col).alias("value")).write.mode("overwrite").text(path)


def write_grouped_sorted(df: DataFrame, path: str, group: str,
                         order: list) -> None:
    """One output folder per value of ``group``, its rows sorted under ``order``.

    Rows are range-partitioned on ``(group, *order)`` and sorted within each
    range, so a large group is split over several tasks instead of landing on
    one.  Each task's file name carries its partition index, so a group
    folder's files read in name order give the group's rows in order.  The
    grouping column becomes the folder name, ``group=<value>``."""
    (df.repartitionByRange(F.col(group), *order)
       .sortWithinPartitions(F.col(group), *order)
       .write.mode("overwrite").partitionBy(group).parquet(path))
