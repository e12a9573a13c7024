"""Path checks through Hadoop's FileSystem API, so they work on any file system the
cluster mounts (HDFS, object stores, local)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True if a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def touch(spark: SparkSession, path: str) -> None:
    """Creates an empty marker file."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, True).close()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder; empty if it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def remove(spark: SparkSession, path: str) -> None:
    """Deletes a folder. Only for one that the caller made itself and needs no more."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)
