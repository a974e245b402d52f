"""Session-level helpers: shared work folders, lasting folders and stored join sides."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no folder configured (tests, a laptop) a fresh temporary folder is
    set as the checkpoint folder; on a cluster the setting is required, because a machine-local
    folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="carepulse-ckpt-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder under the checkpoint root for a job's outputs; a new one per run by default."""
    base = f"{checkpoint_root(spark)}/carepulse/{name}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


def stored_side(df: DataFrame) -> DataFrame:
    """Store a reduced join side (a dimension, a per-file aggregate) and read it back.

    It is computed once however many plans join it, and its size in bytes is then known, so Spark
    broadcasts it below its own threshold and shuffles beyond it.
    """
    path = work_dir(df.sparkSession, "join_sides")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lasting_dir(spark: SparkSession, name: str, data_folder: str) -> str:
    """A folder that later sessions find again, for tables and state built from ``data_folder``.

    It lies beside the sessions' own checkpoint folders; every data folder has its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    digest = hashlib.sha256(data_folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{base.rstrip('/')}/carepulse/{name}/{digest}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame into the shared checkpoint folder and read it back.

    Used between steps of iterative jobs so that plans do not grow with each step and a lost
    executor does not force a recomputation from the raw tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def local_path(uri: str) -> str:
    """A ``file:`` URI as a plain path, for executor code that writes with Python file calls.

    Such code needs a folder mounted at the same path on every executor.
    """
    scheme, colon, rest = uri.partition(":")
    if colon and "/" not in scheme and scheme != "file":
        raise ValueError(f"{uri} is not a mounted folder; name one that every executor mounts at the same path")
    return "/" + rest.lstrip("/") if colon and scheme == "file" else uri


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's file system client."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path names a folder, through the cluster's file system client."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory())
