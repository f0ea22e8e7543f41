"""Typed scans of the landed tables.

Every table is read with its declared schema, so column types never depend on
what a file happens to contain, and Parquet filter pushdown and column pruning
apply to every scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import normalize_address
from ledgerlens.schemas import TABLES
from ledgerlens.sources.sinks import read_back
from ledgerlens.sources.storage import path_exists


def table_path(base_dir: str, name: str) -> str:
    """Location of table `name` under `base_dir`: a `name.parquet` file or folder."""
    base = base_dir.rstrip("/")
    return f"{base}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one of the landed tables with its declared schema."""
    if name not in TABLES:
        raise KeyError(f"unknown table {name!r}; known: {sorted(TABLES)}")
    schema = TABLES[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(table_path(base_dir, name))
    path = os.path.join(base_dir, name)
    return spark.read.schema(schema).format(fmt).load(path)


def facts_or_raw(spark: SparkSession, fact_path: str | None, raw_swaps: DataFrame) -> DataFrame:
    """Swap facts stored at `fact_path`, or landed raw swaps in fact shape when there are none.

    The fallback renames the raw columns (sender to wallet, token0 to the
    token in) and counts a missing USD value as 0, so analyses can run before
    the first fact build. No staging or deduplication happens on that path.
    """
    landed = raw_swaps.select(
        F.col("tx_hash"),
        F.col("log_index"),
        normalize_address("sender_address").alias("wallet_address"),
        normalize_address("token0_address").alias("token_in_address"),
        normalize_address("token1_address").alias("token_out_address"),
        F.coalesce(F.col("usd_value"), F.lit(0).cast("decimal(28,6)")).alias("amount_usd"),
        F.col("event_timestamp"),
    )
    if fact_path and path_exists(spark, fact_path):
        return read_back(spark, fact_path, landed.schema)
    return landed
