"""Spark session helpers and the shared working folder for jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Folders made for local sessions that were started without spark.checkpoint.dir.
_LOCAL_FOLDERS: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "fundlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings fundlens jobs expect.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; the web UI stays off.  On a cluster leave ``master`` unset so the
    launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder, shared by all executors, where jobs keep checkpoints and tables.

    It is the session's ``spark.checkpoint.dir``.  Only a local session may
    lack one; it then gets a fresh folder of its own.
    """
    context = spark.sparkContext
    configured = context.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    app = context.applicationId
    if app in _LOCAL_FOLDERS:
        return _LOCAL_FOLDERS[app]
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="fundlens-")
    _LOCAL_FOLDERS[app] = folder
    if not context.getCheckpointDir():
        context.setCheckpointDir(os.path.join(folder, "checkpoints"))
    return folder


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder, one per job run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a table to a fresh shared folder and read it back.

    This cuts the lineage, so a lost executor costs no recomputation, and
    Spark plans what follows with the table's true size.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RoundTables:
    """Tables of an iterative job: each round's is written out and the one before it removed."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = fresh_dir(spark, label)
        self._round = 0

    def replace(self, df: DataFrame) -> DataFrame:
        self._round += 1
        path = f"{self._folder}/{self._round}"
        df.write.parquet(path)
        if self._round > 1:
            old = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{self._round - 1}")
            old.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(old, True)
        return self._spark.read.schema(df.schema).parquet(path)
