"""Small file-system helpers over Hadoop's FileSystem API.

They work on any path Spark can read (local, HDFS, object stores), because
they go through the session's Hadoop configuration rather than Python's
``os`` module.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileInfo:
    path: str
    is_dir: bool
    size: int
    modified: int


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme and authority included)."""
    fs, hpath = _fs(spark, path)
    return str(fs.makeQualified(hpath).toString())


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[FileInfo]:
    """Direct children of a directory; empty when it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [
        FileInfo(str(s.getPath().toString()), bool(s.isDirectory()), int(s.getLen()), int(s.getModificationTime()))
        for s in fs.listStatus(hpath)
    ]


def list_files(spark: SparkSession, path: str) -> list[FileInfo]:
    """Every file under ``path`` (or ``path`` itself when it is a file), sorted by path."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    it = fs.listFiles(hpath, True)
    out = []
    while it.hasNext():
        s = it.next()
        out.append(FileInfo(str(s.getPath().toString()), False, int(s.getLen()), int(s.getModificationTime())))
    return sorted(out, key=lambda f: f.path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in order."""
    fs, hpath = _fs(spark, pattern)
    return sorted(str(s.getPath().toString()) for s in fs.globStatus(hpath) or [])


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file so that readers see all of it or nothing.

    The content goes to a hidden sibling first and is then renamed into place;
    the rename fails when the target already exists, so two writers cannot
    both publish the same name.
    """
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f".pending-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(hpath) or not fs.rename(tmp, hpath):
        fs.delete(tmp, False)
        raise FileExistsError(f"{path} was published by another writer")


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)
