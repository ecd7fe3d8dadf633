"""Session defaults and the shared work folder of a job run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "spanlens",
                  extra: dict | None = None, driver_memory: str = "16g") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, Arrow, stream state in RocksDB, no UI.

    In local mode the driver JVM runs every task, so its heap is the memory knob. The
    number of shuffle partitions is left to the cluster's settings unless given; a
    local session takes 8.
    """
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Stream state lives on disk next to the executor, with only its changes sent to the checkpoint.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. Only a local-mode session
    without the setting gets a fresh folder of its own, so tests run as is.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="spanlens-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/spanlens-work/{name}-{uuid.uuid4().hex[:12]}"


def _like(spark: SparkSession) -> SparkSession:
    """A new session with the settings of ``spark``."""
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    return own


def compact(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that writes Parquet with Zstandard, unless ``spark`` names a codec.

    It is for tables that repeat a long text in many rows, as one row for each match of an
    article does. Snappy, which Spark takes otherwise, finds few of those repeats.
    """
    codec = "spark.sql.parquet.compression.codec"
    own = _like(spark)
    if codec not in spark.conf.getAll:
        own.conf.set(codec, "zstd")
    return own


def side_by_side(spark: SparkSession, folders: int = 10) -> SparkSession:
    """A session with the settings of ``spark`` whose tasks write up to ``folders`` partition folders at once.

    Otherwise Spark sorts all rows by folder before it writes them, which takes their whole
    size on disk once more. A task that meets more folders sorts the rows it has left.
    """
    own = _like(spark)
    own.conf.set("spark.sql.maxConcurrentOutputFileWriters", folders)
    return own


def spread(table: DataFrame) -> DataFrame:
    """``table`` dealt out to all cores if it comes from fewer files than there are cores.

    A small file is read by one task, which would then do all the row-local work too.
    Large tables have more files and stay as they are.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    return table.repartition(cores) if len(table.inputFiles()) < cores else table
