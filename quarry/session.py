"""Session helpers: building a session for submitted jobs and locating the shared work folder.

Jobs that write tables (clean data, quarantine, pair tables, stream sinks) or cut lineage
with ``checkpoint()`` put their files under the folder named by ``spark.checkpoint.dir``.
On a cluster that setting must point at shared storage (HDFS, object store); this module
only invents a folder when the session runs in local mode and the setting is absent.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings used by the command-line jobs: adaptive execution re-plans joins and
# partition counts at run time, and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "quarry", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with the defaults above; ``master`` is left to spark-submit when None."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, read from ``spark.checkpoint.dir``.

    When it is unset and the session is local, a fresh private folder is created and
    registered; on a cluster an unset value is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder when running on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for tables written by a job, below the configured checkpoint folder.

    Spark adds a folder of its own to that setting in every application; these tables lie beside
    those, so that a later application finds them again.
    """
    setting = "spark.checkpoint.dir"
    base = spark.conf.get(setting, None) or spark.sparkContext.getConf().get(setting, None) or checkpoint_dir(spark)
    return "/".join([base.rstrip("/"), "quarry", *parts])


def output_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The stable folder where ``job`` keeps its result for the input folder ``data_dir``.

    Reruns on the same input overwrite the same folder; another input gets its own.
    """
    return work_dir(spark, job, hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below ``work_dir`` (one per run), for round trips and scratch output."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def path_fingerprint(spark: SparkSession, path: str) -> str:
    """Size and modification time of a file or folder, to tell whether an input changed."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(hadoop_path)
    size = fs.getContentSummary(hadoop_path).getLength()
    return f"{size}-{status.getModificationTime()}"
