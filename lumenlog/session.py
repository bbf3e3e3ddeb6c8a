"""Session helpers: building a session, locating shared scratch storage, and
broadcasting a dimension only after its size has been checked."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job in the library is written against.  ANSI mode stays on
# (the Spark 4 default); parsing uses try_* functions so bad input never throws.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints that no plan refers to any more are removed.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (running counts, windows) lives in RocksDB off the JVM
    # heap, and each batch checkpoints only its changes.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "lumenlog",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster leave ``master`` unset so the launcher decides, and size
    ``shuffle_partitions`` to roughly input bytes / 128 MB."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, stage stream input or keep replay-safe results write
    below this folder, which on a cluster must be shared storage reachable by
    every executor.  Only a session that runs in one process gets a private folder
    of its machine if the setting is missing."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        # The context appends a per-application UUID; its parent is the setting.
        return root
    conf_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not conf_root and (sc.master == "local" or sc.master.startswith("local[")):
        # A single-machine session has no shared storage to name; a private
        # folder of this machine serves, as it would for any local job.
        import tempfile
        conf_root = tempfile.mkdtemp(prefix="lumenlog-checkpoints-")
    if not conf_root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running this job")
    sc.setCheckpointDir(conf_root)
    return sc.getCheckpointDir() or conf_root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run."""
    ensure_checkpoint_dir(spark)
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: adopt ``spark.checkpoint.dir``."""
    checkpoint_root(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    For small intermediate results that several branches of a plan read: each
    branch then scans the stored copy instead of recomputing the whole input,
    and a lost executor costs a re-read, not a recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fits_broadcast(dim: DataFrame, max_rows: int = 2_000_000, max_bytes: int = 256 << 20) -> bool:
    """Whether ``dim`` holds at most ``max_rows`` rows and about ``max_bytes``
    bytes of values.

    The bound is proven by one job over at most ``max_rows + 1`` rows that
    counts them and adds up their width (string and binary lengths, 8 bytes
    per other value)."""
    widths = [F.coalesce(F.octet_length(F.col(f.name)).cast("long"), F.lit(0))
              if f.dataType.typeName() in ("string", "binary") else F.lit(8)
              for f in dim.schema.fields]
    width = sum(widths[1:], widths[0]) if widths else F.lit(0)
    n, size = dim.limit(max_rows + 1).select(width.alias("_w")).agg(
        F.count(F.lit(1)), F.coalesce(F.sum("_w"), F.lit(0))).first()
    return n <= max_rows and size <= max_bytes


def bounded_broadcast(dim: DataFrame, max_rows: int = 2_000_000,
                      max_bytes: int = 256 << 20) -> DataFrame:
    """``broadcast(dim)`` if it provably fits.  A larger table is returned
    untouched, so Catalyst plans a shuffle join instead of shipping an unbounded
    table to every executor."""
    return F.broadcast(dim) if fits_broadcast(dim, max_rows, max_bytes) else dim
