"""Web server access logs in Common Log Format."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# ip ident user [time zone] "method endpoint protocol" status size, then anything.
ACCESS_LOG_PATTERN = (r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+-]\d{4})\] '
                      r'"(\S+) (\S+) (\S+)" (\d{3}) (\d+)')

ACCESS_COLUMNS = [("ip_address", "string"), ("client_id", "string"), ("user_id", "string"),
                  ("server_time", "string"), ("method", "string"), ("endpoint", "string"),
                  ("protocol", "string"), ("response_code", "int"), ("content_size", "bigint")]


def ingest_access_log(lines: DataFrame, line_col: str = "line",
                      report: Observation | str | None = None) -> DataFrame:
    """Typed access-log rows from the lines that match; a size of '-' does not
    match.  With ``report`` the dropped lines are counted as ``dropped``."""
    line = F.col(line_col)
    valid = F.coalesce(line.rlike(ACCESS_LOG_PATTERN), F.lit(False))
    src = lines
    if report is not None:
        src = src.observe(report, F.count_if(~valid).alias("dropped"))
    return src.where(valid).select(*[
        F.regexp_extract(line, ACCESS_LOG_PATTERN, i + 1).try_cast(t).alias(name)
        for i, (name, t) in enumerate(ACCESS_COLUMNS)])
