"""Reading the stored tables that the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Scan one Parquet table; selecting ``columns`` here lets the scan prune."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A raw-text table: one ``line`` column."""
    return read_table(spark, tables_dir, name, ["line"])
