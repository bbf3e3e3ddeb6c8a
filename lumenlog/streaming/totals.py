"""Totals of a long-running stream, stored so that they grow with the keys, not the batches.

Each batch stores its share in a folder of its own.  Every ``merge_every`` batches the shares
are merged into the totals so far, one row per key.  Folders are used in turn:

* a merge writes beside the totals it starts from, so a failed merge leaves those in force;
* a batch's folder is used again only after the second merge that follows it.

A reader takes the newest finished totals and the finished shares of later batches.  So it sees
each batch once, also while a merge runs, and may read on until the second merge from then.  A
batch delivered again finds its share stored or merged and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MERGE_EVERY = 20


class RunningTotals:
    """One row of values per key under ``path``, which belongs to one stream checkpoint.

    With ``summed`` a batch writes what it adds to its keys, from a query without a state;
    otherwise it writes the new totals of the keys that it changed, and the latest counts.  ``merge_every`` must stay the same
    for the life of ``path``."""

    def __init__(self, path: str, schema: T.StructType, keys: list[str], summed: bool,
                 merge_every: int = MERGE_EVERY):
        self.path, self.schema, self.keys = path.rstrip("/"), schema, keys
        self.summed, self.merge_every = summed, merge_every

    def write(self, df: DataFrame, batch_id: int, files: int | None = None) -> None:
        """Store a batch's share, in ``files`` files if given, and merge if it is time to."""
        merged, shares = self._finished(df.sparkSession)
        through = merged[0] if merged else -1
        if batch_id > through and batch_id not in dict(shares):
            self._store(df, f"share-{batch_id % (2 * self.merge_every)}", batch_id, files)
        elif not self.summed:
            df.write.format("noop").mode("overwrite").save()  # a stateful query must run all of its batch
        if batch_id - through >= self.merge_every:
            self.merge(df.sparkSession, files)

    def merge(self, spark: SparkSession, files: int | None = None) -> None:
        """Merge all shares stored so far into the totals."""
        merged, shares = self._finished(spark)
        if shares:
            other = "totals-1" if merged and "/part=totals-0/" in merged[1] else "totals-0"
            self._store(self.read(spark), other, max(dict(shares)), files)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current totals.  Right after a merge these are the stored rows as they are."""
        merged, shares = self._finished(spark)
        folders = [folder for _, folder in ([merged] if merged else []) + shares]
        if not folders:
            return spark.createDataFrame([], self.schema)
        names = self.schema.fieldNames()
        stored = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        rows = spark.read.schema(stored).option("basePath", self.path).parquet(*folders)
        if not shares:
            return rows.select(*names)
        values = [name for name in names if name not in self.keys]
        if self.summed:
            sums = [F.sum(v).cast(self.schema[v].dataType).alias(v) for v in values]
            return rows.groupBy(*self.keys).agg(*sums).select(*names)
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
        return latest.select(*self.keys, "latest.*").select(*names)

    def _store(self, df: DataFrame, part: str, batch_id: int, files: int | None) -> None:
        rows = df.select(*self.schema.fieldNames(), F.lit(batch_id).cast("bigint").alias("batch_id"))
        (rows.coalesce(files) if files else rows).write.mode("overwrite").partitionBy("batch_id") \
            .option("partitionOverwriteMode", "static").parquet(f"{self.path}/part={part}")

    def _finished(self, spark: SparkSession) -> tuple[tuple[int, str] | None, list[tuple[int, str]]]:
        """The newest totals and the shares not in them, each as (last batch, folder)."""
        every = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/part=*/*")
        files = every.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found = [status.getPath().toString() for status in files.globStatus(every) or []]
        written = {path.removesuffix("/_SUCCESS") for path in found if path.endswith("/_SUCCESS")}
        stored = [(int(path.rpartition("=")[2]), path) for path in found
                  if path.rpartition("/batch_id=")[0] in written]
        merged = max((s for s in stored if "/part=totals-" in s[1]), default=None)
        return merged, [s for s in stored if "/part=share-" in s[1] and (merged is None or s[0] > merged[0])]
