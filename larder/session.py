"""Session helpers: building a session and finding shared folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # RocksDB keeps the state of streams off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

PYTHON_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
PYTHON_BATCH_BYTES = 4 << 20


def build_session(app_name: str = "larder", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume.

    Adaptive execution stays on so that the skewed customer keys of the order
    tables are split at run time; the session time zone is UTC so that
    timestamps without zone are never shifted.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints and lineage cuts go below it. The setting is read from
    the session; jobs refuse to guess a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """The folder below which the jobs store their tables (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def limit_python_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers about 4 MB at a time, unless the session names a limit of its own.

    By default 10,000 rows go at once. With long texts that is tens of megabytes, of which the executor and each of its
    workers hold several copies.
    """
    if spark.conf.get(PYTHON_BATCH, None) is None:
        spark.conf.set(PYTHON_BATCH, PYTHON_BATCH_BYTES)


def new_run_id() -> str:
    """A fresh, sortable-enough identifier for one run's output folders."""
    return uuid.uuid4().hex[:16]
