"""Ad-log ingest jobs: raw lines to the typed table, stored as Parquet, and the
identified-rows filter the profile jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumenlog.functions.ids import ID_COLUMNS
from lumenlog.session import scratch_path
from lumenlog.sources.adlog import (AD_LOG_FIELDS, ad_log_to_parquet, filter_identified,
                                    ingest_ad_log)
from lumenlog.sources.tables import read_lines, read_table


def typed_ad_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``ad_lines`` raw log as the 85-column typed table."""
    return ingest_ad_log(read_lines(spark, tables_dir, "ad_lines"))


def stored_ad_log(spark: SparkSession, tables_dir: str, dst: str | None = None) -> DataFrame:
    """Ingest ``ad_lines`` into Parquet at ``dst`` (default: a fresh folder
    below the checkpoint root) and return the stored table."""
    return ad_log_to_parquet(spark, read_lines(spark, tables_dir, "ad_lines"),
                             dst or scratch_path(spark, "ad_log"))


def identified_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session id and device IDs of every ad request that has a device ID."""
    return filter_identified(read_table(spark, tables_dir, "ad_log", ["sessionid"] + ID_COLUMNS))


def _sql_field(pos: int, name: str, typ: str) -> str:
    raw = f"f[{pos + 1}]"
    if typ == "int":
        return (f"coalesce(CASE WHEN regexp_matches({raw}, '^[+-]?[0-9]+$') "
                f"THEN TRY_CAST({raw} AS INTEGER) END, 0) AS \"{name}\"")
    if typ == "double":
        v = f"TRY_CAST(trim({raw}) AS DOUBLE)"
        return f"CASE WHEN isfinite({v}) THEN {v} ELSE 0.0 END AS \"{name}\""
    return f"{raw} AS \"{name}\""


# Reference SQL for the ingest: strip trailing commas, split, keep lines with
# enough fields, parse each field by its type.
INGEST_AD_LOG_SQL = (
    "SELECT " + ", ".join(_sql_field(i, n, t) for i, (n, t) in enumerate(AD_LOG_FIELDS))
    + " FROM (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM ad_lines)"
    + f" WHERE len(f) >= {len(AD_LOG_FIELDS)}")

FILTER_IDENTIFIED_SQL = (
    "SELECT sessionid, " + ", ".join(ID_COLUMNS) + " FROM ad_log WHERE "
    + " OR ".join(f"coalesce({c}, '') <> ''" for c in ID_COLUMNS))
