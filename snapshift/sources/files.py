"""Small file-system queries through Spark's Hadoop layer.

Paths may live on any file system Spark can reach (HDFS, object stores, local
disks in tests).  Nothing here deletes.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """A Spark write to ``path`` finished: its ``_SUCCESS`` marker is there."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def mark_committed(spark: SparkSession, path: str) -> None:
    """Put the marker of a finished write into ``path``, unless it is there."""
    fs, p = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    if not fs.exists(p):
        fs.create(p).close()


def finished_attempt(spark: SparkSession, path: str) -> str | None:
    """Where ``path`` was written to its end: there, or under a later attempt's name (see ``next_attempt``)."""
    attempt, n = path, 1
    while exists(spark, attempt):
        if committed(spark, attempt):
            return attempt
        n += 1
        attempt = f"{path}-{n}"
    return None


def next_attempt(spark: SparkSession, path: str) -> str:
    """``path``, or ``path-2``, ``path-3``, ... if stopped attempts left unfinished folders.

    Nothing that an earlier run wrote is removed or mixed with new files.
    """
    attempt, n = path, 1
    while exists(spark, attempt):
        n += 1
        attempt = f"{path}-{n}"
    return attempt


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def committed_dirs(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Sub-folders of ``path`` whose name starts with ``prefix`` and whose write finished, found in one listing."""
    fs, p = _fs(spark, f"{path.rstrip('/')}/{prefix}*/_SUCCESS")
    return sorted(s.getPath().getParent().getName() for s in fs.globStatus(p) or [])


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Paths of all files below ``path``, relative to it, without hidden ones."""
    fs, p = _fs(spark, path)
    root, found, files = fs.makeQualified(p).toUri().getPath() + "/", [], fs.listFiles(p, True)
    while files.hasNext():
        found.append(files.next().getPath().toUri().getPath().removeprefix(root))
    return sorted(f for f in found if not any(part[:1] in "._" for part in f.split("/")))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, from ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep intermediate tables write below it, so
    that any executor can read them back after another one is lost.  The path
    comes with its file system, so that programs other than Spark open the same
    folder: without one, Spark means the cluster's default file system.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        d = jdir.get() if jdir.isDefined() else None
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return qualified(spark, d.rstrip("/"))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI; Spark reads one without a scheme on its default file system."""
    fs, p = _fs(spark, path)
    return re.sub("^file:/+", "file:///", fs.makeQualified(p).toString())


def reliable_checkpoint(df):
    """``df.checkpoint()`` into the session's shared folder.

    ``checkpoint()`` writes under the context's checkpoint folder; when only
    the ``spark.checkpoint.dir`` setting names it, that folder is used.  The
    job that writes the checkpoint reuses the shuffle output of the job that
    computed the rows, so only their last stage runs twice; caching them
    first measured slower.
    """
    spark = df.sparkSession
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared work folder, unique to this call."""
    return f"{shared_dir(spark)}/snapshift/{name}-{uuid.uuid4().hex[:12]}"


def stored(df, name: str):
    """``df`` written once below the shared work folder and read back, so that its size is known."""
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
