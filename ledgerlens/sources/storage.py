"""Partition housekeeping on tables this package wrote."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def drop_partitions_before(spark: SparkSession, table_path: str, column: str, cutoff: dt.date) -> list[str]:
    """Delete the `column=value` partition folders of a table with value < cutoff.

    Only for tables written by the calling job; works on any Hadoop file
    system. Returns the dropped partition values.
    """
    fs, root, jvm = _fs(spark, table_path)
    dropped = []
    if not fs.exists(root):
        return dropped
    prefix = f"{column}="
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(prefix)):
            continue
        value = name[len(prefix):]
        try:
            day = dt.date.fromisoformat(value)
        except ValueError:
            continue
        if day < cutoff:
            fs.delete(status.getPath(), True)
            dropped.append(value)
    return sorted(dropped)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder the calling job created earlier in the same run."""
    fs, hpath, _ = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    fs, folder, _ = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, in one step."""
    fs, marker, _ = _fs(spark, path)
    if not fs.createNewFile(marker):
        raise FileExistsError(path)
