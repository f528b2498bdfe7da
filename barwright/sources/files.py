"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_local_path(spark: SparkSession, path: str) -> str | None:
    """Return ``path`` as an OS path, or None if it is not on the local file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_children(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a directory's entry names, or a file's own name, skipping those hidden from Spark."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            yield name


def tail(spark: SparkSession, path: str, size: int) -> bytes:
    """Read the last ``size`` bytes of a file, or the whole file if it is shorter."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        stream.seek(max(fs.getFileStatus(hadoop_path).getLen() - size, 0))
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def version(spark: SparkSession, path: str) -> str | None:
    """Return a fingerprint that changes when the file is replaced, or None if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"


def touch(spark: SparkSession, path: str, content: str = "") -> None:
    """Create a marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(content.encode()))
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Atomically rename a file or directory to ``target``, overwriting any existing file."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.isDirectory(target_path):
        raise IsADirectoryError(target)
    if fs.getUri().getScheme() == "file":
        # Bypass local checksums: they are sidecar files and cannot move atomically with the data.
        raw_fs = (
            _get_hadoop_class(spark, "FileSystem")
            .getLocal(fs.getConf())
            .getRawFileSystem()
        )
        if not raw_fs.rename(source_path, target_path):
            raise OSError(f"could not rename {source} to {target}")
        return
    rename_enum = _get_hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = _get_hadoop_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    context.rename(source_path, target_path, options)


@contextmanager
def own_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete it if the block succeeds.

    This is the only place where the library deletes anything. The directory is kept on failure.
    """
    path = f"{parent}/{time.time_ns()}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)
