"""File-system checks through Hadoop's FileSystem API, so they work on any storage the
cluster can reach (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def is_complete_output(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to `path` finished: the folder holds its `_SUCCESS` marker."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def require_absent(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in `path` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isFile()]


def create_marker(spark: SparkSession, path: str) -> None:
    """An empty file; it appears in one step on any storage."""
    fs, p = _fs_path(spark, path)
    if not fs.createNewFile(p):
        raise FileExistsError(f"marker already exists: {path}")
