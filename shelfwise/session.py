"""Session settings and the shared folder jobs write their tables to.

All event times are UTC, so every job pins the session time zone.  Tables and
streaming checkpoints go under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder, so
that a lost executor or a restarted driver finds them again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}

#: A shuffle of raw tables gets a partition for each so many bytes of their files, about a million movement lines.
BYTES_PER_PARTITION = 16 * 1024 * 1024
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(master: str | None = None, app_name: str = "shelfwise",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Interpret and show timestamps in UTC, the zone of every event time."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for their "
            "tables and streaming checkpoints")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared root for one run of one job."""
    return f"{shared_root(spark)}/shelfwise/{label}-{uuid.uuid4().hex[:12]}"


def files_stamp(spark: SparkSession, paths: list[str]) -> tuple:
    """Path, length and time of change of every file under ``paths``; it differs once any has changed."""
    jvm = spark.sparkContext._jvm
    found = []
    for path in map(jvm.org.apache.hadoop.fs.Path, paths):
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files = fs.listFiles(path, True) if fs.exists(path) else None
        while files is not None and files.hasNext():
            file = files.next()
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(found))


def first_partitions(spark: SparkSession) -> int:
    """The number of partitions that shuffles start with."""
    return int(spark.conf.get(FIRST_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions"))


def partition_for_size(spark: SparkSession, size: int) -> None:
    """Let shuffles start with enough partitions for tables of ``size`` bytes.

    With a fixed number, a task's share grows with the tables until it no longer
    fits in memory.  Adaptive execution joins partitions that turn out small, so
    a number set for larger tables stays.
    """
    wanted = -(-size // BYTES_PER_PARTITION)
    if wanted > first_partitions(spark):
        spark.conf.set(FIRST_PARTITIONS, str(wanted))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
