"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that write (snapshots, loaded datasets, stream checkpoints) write under
the folder the cluster names in ``spark.checkpoint.dir``, which must be a
shared file system on a cluster. The folder is read from the session; only a
local-mode session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "matchday",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a SparkSession with the settings the jobs rely on.

    Adaptive query execution re-plans joins from measured sizes (small sides
    become broadcasts) and splits skewed shuffle partitions; ANSI mode stays on,
    so raw text is always parsed with ``try_`` functions. Streaming state
    (de-duplication keys, each player's current club) lives in RocksDB, so it
    may outgrow executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state."
                       "RocksDBStateStoreProvider"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared work folder, setting one only for a local session without it."""
    current = spark.conf.get(CHECKPOINT_CONF, None)
    context = _context(spark)
    if not current and context is not None:
        current = context.getConf().get(CHECKPOINT_CONF, None)
    if not current:
        master = (context.master or "") if context is not None else ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a shared folder for job output")
        current = tempfile.mkdtemp(prefix="matchday-")
        spark.conf.set(CHECKPOINT_CONF, current)
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(current)
    return current.rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext of a classic session; ``None`` where the client has none
    (Spark Connect), in which case the server's own settings apply."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def work_path(spark: SparkSession, *parts: str) -> str:
    """Path under the shared work folder."""
    return "/".join([ensure_checkpoint_dir(spark), "matchday", *parts])


def new_run_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; never reused, never removed."""
    return work_path(spark, job, uuid.uuid4().hex)
