"""Spark session settings and scratch locations used by the jobs."""

from __future__ import annotations

import contextlib
import functools
import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew
# splitting, and Arrow batches for the Python scorers.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "20000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "sommelier", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the SQL settings the jobs rely on in an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.skewJoin.enabled",
                "spark.sql.execution.arrow.pyspark.enabled"):
        spark.conf.set(key, RECOMMENDED_CONF[key])


# State partitions of a stream for each core.
STATE_PARTITIONS_PER_CORE = 3
# Rows that a stream hands to Python and back at once; one row may hold many packed records or a key's state with its models.
STREAM_BATCH_ROWS = 200
# Bytes that a serving job hands to Python at once; one row may hold a whole model.
BATCH_BYTES = 4 << 20


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Give these settings to what is started meanwhile, and restore the earlier ones."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def small_batches(spark: SparkSession):
    """Start jobs whose Python workers take a few MB at once, however large the models in the rows are."""
    return settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)})


@contextlib.contextmanager
def state_partitions(spark: SparkSession):
    """Start streams with as many state partitions as the cores can use, at most the session's shuffle partitions.

    A stream keeps the number that it starts with. Every batch opens and commits
    the state of each partition, also of those without rows, so a number meant for
    large shuffles makes each small batch slow. Rows go to Python in small batches
    (``STREAM_BATCH_ROWS``, ``BATCH_BYTES``), so that a large key's packed records do not fill its memory.
    """
    partitions = "spark.sql.shuffle.partitions"
    most = STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    with small_batches(spark), settings(spark, {
            partitions: str(min(int(spark.conf.get(partitions)), most)),
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(STREAM_BATCH_ROWS)}):
        yield


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and job tables go below it, so they
    survive the loss of any executor. A single-machine session (``local``
    master) without the setting gets a fresh folder of its own, recorded in
    the session; on a cluster a missing setting is an error, since no
    machine-local folder is shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="sommelier-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return root.rstrip("/")


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers once per Spark context.

    Scorers and stateful functions run in Python workers, which import the
    package; a zip of it is added to the context like ``--py-files`` would.
    """
    sc = spark.sparkContext
    if getattr(sc, "_sommelier_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    scratch = tempfile.mkdtemp(prefix="sommelier-pkg-")
    archive = shutil.make_archive(os.path.join(scratch, "sommelier"), "zip",
                                  os.path.dirname(package_dir), os.path.basename(package_dir))
    sc.addPyFile(archive)
    sc._sommelier_shipped = True


def prepared(job):
    """Decorate a job of (spark, folder): apply the runtime settings and ship the package first."""
    @functools.wraps(job)
    def run(spark: SparkSession, folder: str):
        apply_runtime_conf(spark)
        ship_package(spark)
        return job(spark, folder)
    return run


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
