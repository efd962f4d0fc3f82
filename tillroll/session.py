"""Session construction and the shared working folder.

Jobs that write intermediate or exported files put them below the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster).  Only when that setting is absent -- a local test session -- does
:func:`shared_dir` create a private folder under the system temp directory.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "tillroll.output.dir"

# State store for streaming state larger than memory (the feed keeps one entry per event id).
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tillroll") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        .getOrCreate()
    )


def _checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    return sc.getConf().get("spark.checkpoint.dir", None)


def shared_dir(spark: SparkSession) -> str:
    """Root folder for files that every executor must see.

    Order of preference: ``tillroll.output.dir``, then ``spark.checkpoint.dir``.
    If neither is set, a fresh folder under the temp directory is created and
    registered as the checkpoint directory (this only happens in local runs).
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    found = _checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a folder that all executors share")
    made = tempfile.mkdtemp(prefix="tillroll-")
    spark.sparkContext.setCheckpointDir(made)
    return made


def lasting_dir(spark: SparkSession, purpose: str, source: str) -> str:
    """Folder for results that outlive a session, one for each ``source``.

    Spark gives every session a checkpoint folder of its own below the one that the
    cluster names, so the named one is used here."""
    named = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{(named or shared_dir(spark)).rstrip('/')}/tillroll/{purpose}/{tag}"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path below :func:`shared_dir` for one job run."""
    base = shared_dir(spark)
    path = f"{base}/tillroll/{purpose}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new shared folder and read back: later steps start from these files."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
