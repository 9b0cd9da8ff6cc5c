"""Helpers for small control files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted, non-hidden entry names, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(path) if fs.exists(path) else []
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, file: str) -> str:
    fs, path = _resolve_hadoop_path(spark, file)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, file: str, text: str) -> None:
    """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
    fs, path = _resolve_hadoop_path(spark, file)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{file.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"another writer created {file} first")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
