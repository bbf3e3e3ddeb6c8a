"""Recharge (mobile top-up) messages: JSON objects of 21 string fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lumenlog.functions.parsing import json_object

# The 21 fields of a recharge message, named exactly as the JSON keys.
RECHARGE_FIELDS = [
    "bussinessRst", "channelCode", "chargefee", "clientIp", "gateway_id", "interFacRst",
    "logOutTime", "orderId", "payPhoneNo", "phoneno", "provinceCode", "rateoperateid",
    "receiveNotifyTime", "requestId", "retMsg", "serverIp", "serverPort", "serviceName",
    "shouldfee", "srcChannel", "sysId",
]

_CORRUPT = "_corrupt_record"

MESSAGE_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "kafka_ts"]


def parsed_message(value: Column) -> Column:
    """The message as a struct of the 21 fields plus a corrupt-record marker.

    Keys match case-sensitively; a missing key gives NULL; numbers and booleans
    are kept as their JSON text."""
    return json_object(value, ", ".join(f"{f}: string" for f in [*RECHARGE_FIELDS, _CORRUPT]), _CORRUPT)


def is_object(parsed: Column) -> Column:
    """True when the text was a JSON object (not empty, truncated or a scalar)."""
    return parsed.isNotNull() & parsed[_CORRUPT].isNull()


def ingest_recharge_json(msgs: DataFrame, value_col: str = "value",
                         keep: list[str] | None = None,
                         report: Observation | str | None = None) -> DataFrame:
    """One row per message that is a JSON object: the ``keep`` columns of the
    message (partition and offset by default) and the 21 string fields.

    Messages that are not JSON objects are dropped; with ``report`` their number
    is recorded as ``not_object`` (and all messages as ``messages``)."""
    keep = ["kafka_partition", "kafka_offset"] if keep is None else keep
    # The parsed struct comes out of a one-element explode: a filter on a
    # generated column is not pushed below the generator, so the optimizer
    # cannot inline (and so repeat) the JSON parse inside the filter.
    parsed = msgs.select(*keep, F.explode(F.array(parsed_message(F.col(value_col)))).alias("_m"))
    if report is not None:
        parsed = parsed.observe(report, F.count(F.lit(1)).alias("messages"),
                                F.count_if(~is_object(F.col("_m"))).alias("not_object"))
    return parsed.where(is_object(F.col("_m"))).select(
        *keep, *[F.col("_m")[f].alias(f) for f in RECHARGE_FIELDS])
