"""File-system checks on the cluster's shared storage, through Spark's Hadoop configuration."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def rename_path(spark: SparkSession, source: str, target: str) -> bool:
    """Atomically move a finished folder into place (a single rename on HDFS and local disks)."""
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(src, dst))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def content_tag(spark: SparkSession, paths: list[str]) -> str:
    """Short text that changes when a file below one of ``paths`` (files or folders) does: its name, size or time."""
    seen = []
    for path in paths:
        fs, hpath = _fs_and_path(spark, path)
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            file = files.next()
            seen.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(seen)).encode()).hexdigest()[:12]
