"""Raw ad-request log lines to the typed ad table.

A raw line holds 85 comma-separated fields with no header and no quoting.  A
line is kept when it has at least 85 fields once trailing empty fields are
dropped (so a line whose last field is empty is rejected, as a split that
discards trailing empties would reject it); fields past the 85th are ignored.
Numbers that do not parse become 0: integers must be whole numbers that fit 32
bits (so ``' 1'``, ``'1.5'`` and overflow give 0), doubles may carry
surrounding spaces and must be finite.

The whole conversion is one narrow projection per line, so it runs as a single
scan-and-write stage with no shuffle, split across as many tasks as the input
has file splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.functions.parsing import double_or_zero, int_or_zero, strip_trailing
from lumenlog.functions.ids import has_any_id

# The 85 fields of a raw line, in line order, with the type each is stored as.
AD_LOG_FIELDS: list[tuple[str, str]] = [
    ("sessionid", "string"), ("advertisersid", "int"), ("adorderid", "int"),
    ("adcreativeid", "int"), ("adplatformproviderid", "int"), ("sdkversion", "string"),
    ("adplatformkey", "string"), ("putinmodeltype", "int"), ("requestmode", "int"),
    ("adprice", "double"), ("adppprice", "double"), ("requestdate", "string"),
    ("ip", "string"), ("appid", "string"), ("appname", "string"), ("uuid", "string"),
    ("device", "string"), ("client", "int"), ("osversion", "string"), ("density", "string"),
    ("pw", "int"), ("ph", "int"), ("long", "string"), ("lat", "string"),
    ("provincename", "string"), ("cityname", "string"), ("ispid", "int"),
    ("ispname", "string"), ("networkmannerid", "int"), ("networkmannername", "string"),
    ("iseffective", "int"), ("isbilling", "int"), ("adspacetype", "int"),
    ("adspacetypename", "string"), ("devicetype", "int"), ("processnode", "int"),
    ("apptype", "int"), ("district", "string"), ("paymode", "int"), ("isbid", "int"),
    ("bidprice", "double"), ("winprice", "double"), ("iswin", "int"), ("cur", "string"),
    ("rate", "double"), ("cnywinprice", "double"), ("imei", "string"), ("mac", "string"),
    ("idfa", "string"), ("openudid", "string"), ("androidid", "string"),
    ("rtbprovince", "string"), ("rtbcity", "string"), ("rtbdistrict", "string"),
    ("rtbstreet", "string"), ("storeurl", "string"), ("realip", "string"),
    ("isqualityapp", "int"), ("bidfloor", "double"), ("aw", "int"), ("ah", "int"),
    ("imeimd5", "string"), ("macmd5", "string"), ("idfamd5", "string"),
    ("openudidmd5", "string"), ("androididmd5", "string"), ("imeisha1", "string"),
    ("macsha1", "string"), ("idfasha1", "string"), ("openudidsha1", "string"),
    ("androididsha1", "string"), ("uuidunknow", "string"), ("userid", "string"),
    ("iptype", "int"), ("initbidprice", "double"), ("adpayment", "double"),
    ("agentrate", "double"), ("lomarkrate", "double"), ("adxrate", "double"),
    ("title", "string"), ("keywords", "string"), ("tagid", "string"),
    ("callbackdate", "string"), ("channelid", "string"), ("mediatype", "int"),
]

AD_LOG_COLUMNS = [name for name, _ in AD_LOG_FIELDS]


def ingest_ad_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed ad rows from raw lines; lines with too few fields are dropped."""
    fields = F.split(strip_trailing(F.col(line_col), ","), ",")
    split = lines.select(fields.alias("_f")).where(F.size("_f") >= len(AD_LOG_FIELDS))
    cols = []
    for pos, (name, typ) in enumerate(AD_LOG_FIELDS):
        raw = F.col("_f")[pos]
        if typ == "int":
            cols.append(int_or_zero(raw).alias(name))
        elif typ == "double":
            cols.append(double_or_zero(raw).alias(name))
        else:
            cols.append(raw.alias(name))
    return split.select(*cols)


def ad_log_to_parquet(spark: SparkSession, lines: DataFrame, dst: str) -> DataFrame:
    """Ingest raw lines and replace the Snappy Parquet table at ``dst``; the ad
    reports then scan that table, pruning to the columns each needs."""
    (ingest_ad_log(lines).write.mode("overwrite")
     .option("compression", "snappy").parquet(dst))
    return spark.read.parquet(dst)


def filter_identified(ads: DataFrame) -> DataFrame:
    """Rows that carry at least one of the 15 device IDs (the rows a user
    profile can be keyed by)."""
    return ads.where(has_any_id())
