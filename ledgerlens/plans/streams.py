"""Streaming jobs run to completion: start, process everything landed, return the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.context import Inputs
from ledgerlens.plans.ingest import IngestRun
from ledgerlens.schemas import TABLES
from ledgerlens.streaming import hourly, ingest


def stream_hourly_volume(spark: SparkSession, base_dir: str, folder: str | None = None,
                         lateness_seconds: int = 30 * 86400) -> DataFrame:
    """Run the hourly volume stream until caught up and return the rollup it keeps.

    Pass the same `folder` again to resume from its checkpoint.
    """
    inp = Inputs(spark, base_dir)
    folder = folder or inp.run_folder("stream_hourly_volume")
    q = hourly.stream_hourly_volume(spark, base_dir, folder, lateness_seconds)
    q.awaitTermination()
    return hourly.read_rollup(spark, folder)


def stream_hourly_volume_closed(spark: SparkSession, base_dir: str, folder: str | None = None,
                                lateness_seconds: int = 30 * 86400) -> DataFrame:
    """Run the native windowed hourly stream until caught up; return the windows it has closed.

    A window closes once the watermark, the newest event time less the
    lateness, passes its end; later windows stay open in the state store
    and are emitted by later runs as newer events arrive. Pass the same
    `folder` again to resume.
    """
    inp = Inputs(spark, base_dir)
    folder = folder or inp.run_folder("stream_hourly_volume_closed")
    q = hourly.stream_hourly_volume_windowed(spark, base_dir, folder, lateness_seconds)
    q.awaitTermination()
    return hourly.read_windowed_rollup(spark, folder)


def stream_ingest_logs(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Run log ingest as a stream until caught up; return the ingested swaps and transfers."""
    inp = Inputs(spark, base_dir)
    run = IngestRun(inp, folder or inp.run_folder("stream_ingest"))
    q = ingest.stream_ingest_logs(spark, base_dir, run)
    q.awaitTermination()
    return ingested_events(spark, run)


def ingested_events(spark: SparkSession, run: IngestRun) -> DataFrame:
    swaps = spark.read.schema(TABLES["raw_swaps"]).parquet(run.path("raw_swaps")).select(
        "tx_hash", "log_index", F.lit("Swap").alias("event_name"), "block_number",
        F.col("pool_address").alias("contract_address"), "event_timestamp", "usd_value",
    )
    transfers = spark.read.schema(TABLES["raw_transfers"]).parquet(run.path("raw_transfers")).select(
        "tx_hash", "log_index", F.lit("Transfer").alias("event_name"), "block_number",
        F.col("token_address").alias("contract_address"), "event_timestamp", "usd_value",
    )
    return swaps.unionByName(transfers)
