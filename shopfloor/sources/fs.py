"""Small file-system helpers over Hadoop's FileSystem, so paths on HDFS or
object stores behave the same as local ones."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def list_names(spark: SparkSession, path: str, dirs: bool | None = None) -> list[str]:
    """Names of the entries of folder ``path`` (only folders, only files, or both)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        if dirs is None or bool(status.isDirectory()) == dirs:
            out.append(status.getPath().getName())
    return sorted(out)
