"""Tables that outlive a run: each replacement is a new version, and one small step makes it current.

The folder of a table holds one folder per version and `_versions`, an empty marker file for
each complete one. A marker is created after all rows are written, so a run that stops early leaves
the version before it current, and readers of that one are never disturbed. Old versions stay until
their owner removes them. One job at a time may replace a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlens.sources.storage import create_marker, list_names

_MARKERS = "_versions"


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the current version of the table at `path`; None if it has none."""
    versions = list_names(spark, f"{path}/{_MARKERS}")
    return f"{path}/{max(versions)}" if versions else None


def write_version(df: DataFrame, path: str, by: str | None = None) -> DataFrame:
    """Write `df` as the next version of the table at `path` and make it current; returns it as stored.

    With `by`, rows are stored by that column. `df` may read the version it replaces.
    """
    spark = df.sparkSession
    last = current_version(spark, path)
    number = int(last.rsplit("/", 1)[1].split("-")[0]) + 1 if last else 1
    name = f"{number:012d}-{uuid.uuid4().hex}"
    rows = df.hint("rebalance", by).write.partitionBy(by) if by else df.write
    rows.parquet(f"{path}/{name}")
    create_marker(spark, f"{path}/{_MARKERS}/{name}")
    return spark.read.schema(df.schema).parquet(f"{path}/{name}")


def read_current(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The current version of the table at `path`; None if it has none."""
    version = current_version(spark, path)
    if version is None:
        return None
    return (spark.read.schema(schema) if schema else spark.read).parquet(version)
