"""Live hourly volume: raw swaps read as a stream keep the hourly rollup current.

Each micro-batch is staged exactly like the batch facts (lowest id per key
within the batch). Keys already stored by earlier batches are dropped, and so
are rows more than `lateness` behind the largest event time of earlier
batches. The new facts are written under (event_date, batch_id), so a
replayed batch rewrites the same partitions. The UTC days the batch touched
are then recomputed from their fact partitions and rewritten in the rollup.

Work per batch is bounded by the lateness window, not by history:
  * the largest earlier event time comes from a marks table holding one row
    per batch;
  * the anti join reads only the fact partitions inside the lateness window
    (a copy of an event carries the event's block time, so any earlier copy
    of a key that is not itself too late lies in that window);
  * the recomputation reads only the fact partitions of the touched days.
Stream progress lives in the checkpoint location and the window state in the
facts table, so a restart resumes where it stopped, and late rows repair the
hours they belong to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import date_bucket
from ledgerlens.operators import rollups, staging, warehouse
from ledgerlens.schemas import USD_SUM
from ledgerlens.sources.sinks import overwrite_partitions
from ledgerlens.sources.storage import path_exists
from ledgerlens.streaming.sources import stream_table


class HourlyVolumeSink:
    """foreachBatch target maintaining facts and the hourly rollup under `folder`."""

    def __init__(self, folder: str, lateness_seconds: int):
        self.facts_path = f"{folder}/fact_swaps"
        self.marks_path = f"{folder}/_marks"
        self.rollup_path = f"{folder}/hourly_volume"
        self.lateness_seconds = lateness_seconds

    def _earlier_mark(self, spark: SparkSession, batch_id: int):
        """Largest event time stored by batches before `batch_id`, or None."""
        if not path_exists(spark, self.marks_path):
            return None
        marks = spark.read.parquet(self.marks_path).filter(F.col("batch_id") < batch_id)
        return marks.agg(F.max("mark")).first()[0]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        facts = warehouse.fact_swaps(staging.stage_swaps(batch), with_event_date=True)
        mark = self._earlier_mark(spark, batch_id)
        if mark is not None:
            limit = mark - dt.timedelta(seconds=self.lateness_seconds)
            facts = facts.filter(F.col("event_timestamp") >= F.lit(limit))
            if path_exists(spark, self.facts_path):
                window = spark.read.parquet(self.facts_path).filter(
                    (F.col("event_date") >= F.lit(limit.date())) & (F.col("batch_id") < batch_id)
                )
                facts = facts.join(window.select("swap_id"), "swap_id", "left_anti")
        facts = facts.withColumn("batch_id", F.lit(batch_id).cast("bigint")).cache()
        try:
            days = [r[0] for r in facts.select("event_date").distinct().collect()]
            if days:
                # Overwriting this batch's (event_date, batch_id) partitions makes a replay idempotent.
                facts.hint("rebalance", "event_date").write.mode("overwrite").option(
                    "partitionOverwriteMode", "dynamic"
                ).partitionBy(
                    "event_date", "batch_id"
                ).parquet(self.facts_path)
            new_mark = facts.agg(F.max("event_timestamp")).first()[0]
        finally:
            facts.unpersist()
        marks = spark.createDataFrame(
            [(batch_id, max([m for m in (mark, new_mark) if m is not None], default=None))],
            "batch_id bigint, mark timestamp",
        )
        marks.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "batch_id"
        ).parquet(self.marks_path)
        if not days:
            return
        touched = spark.read.parquet(self.facts_path).filter(F.col("event_date").isin(days))
        hourly = rollups.hourly_volume(touched).withColumn("part_date", date_bucket("hour_bucket"))
        overwrite_partitions(hourly, self.rollup_path, by="part_date")


def stream_hourly_volume(spark: SparkSession, base_dir: str, folder: str, lateness_seconds: int = 30 * 86400,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         processing_time: str = "15 seconds"):
    """Start the stream; returns the StreamingQuery. With `available_now` it stops
    once everything landed so far is processed."""
    source = stream_table(spark, base_dir, "raw_swaps", max_files_per_trigger)
    writer = source.writeStream.foreachBatch(HourlyVolumeSink(folder, lateness_seconds)).option(
        "checkpointLocation", f"{folder}/_stream_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


ROLLUP_SCHEMA = (
    "hour_bucket timestamp, token_address string, swap_count bigint, volume_usd decimal(38,6), "
    "unique_wallets bigint, avg_size double, max_size decimal(28,6), part_date date"
)


def read_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The rollup the stream keeps under `folder`; empty until a batch has written rows."""
    path = f"{folder}/hourly_volume"
    if not path_exists(spark, path):
        return spark.createDataFrame([], ROLLUP_SCHEMA).select(*rollups.HOURLY_COLUMNS)
    return spark.read.schema(ROLLUP_SCHEMA).parquet(path).select(*rollups.HOURLY_COLUMNS)


# Native windowed variant ----------------------------------------------------------


def windowed_hourly_volume(swaps: DataFrame, lateness_seconds: int = 30 * 86400) -> DataFrame:
    """Hourly volume of a stream of raw swaps as two chained watermarked aggregations.

    The first keeps the lowest-id copy of each (tx_hash, log_index) with
    min_by, grouped with the event time (a copy of an event carries its block
    time), so the choice is the batch staging's whatever the arrival order
    within a micro-batch. The second sums the surviving swaps in one-hour
    tumbling windows, with distinct wallets as the size of a set. Both keep
    their state in the state store until the watermark (largest event time
    minus the lateness) passes, so state is bounded by the lateness window.
    In append mode a window is emitted once closed, exactly once.
    """
    staged = staging.normalize_columns(staging.require_columns(swaps), staging.SWAP_ADDRESSES)
    watermarked = staged.withWatermark("event_timestamp", f"{int(lateness_seconds)} seconds")
    first = watermarked.groupBy("tx_hash", "log_index", "event_timestamp").agg(
        F.min_by(F.struct("sender_address", "token0_address", "usd_value"), "id").alias("_row")
    )
    facts = first.select(
        "event_timestamp",
        F.col("_row.sender_address").alias("wallet_address"),
        F.col("_row.token0_address").alias("token_in_address"),
        F.coalesce(F.col("_row.usd_value"), F.lit(0).cast("decimal(28,6)")).cast("decimal(28,6)").alias("amount_usd"),
    )
    g = facts.groupBy(F.window("event_timestamp", "1 hour").alias("_window"), "token_in_address").agg(
        F.count(F.lit(1)).alias("swap_count"),
        F.sum("amount_usd").cast(USD_SUM).alias("volume_usd"),
        F.size(F.collect_set("wallet_address")).cast("bigint").alias("unique_wallets"),
        F.max("amount_usd").alias("max_size"),
    )
    return g.select(
        F.col("_window.start").alias("hour_bucket"),
        F.col("token_in_address").alias("token_address"),
        "swap_count",
        "volume_usd",
        "unique_wallets",
        (F.col("volume_usd").cast("double") / F.col("swap_count")).alias("avg_size"),
        "max_size",
    )


def stream_hourly_volume_windowed(spark: SparkSession, base_dir: str, folder: str,
                                  lateness_seconds: int = 30 * 86400,
                                  max_files_per_trigger: int | None = None, available_now: bool = True,
                                  processing_time: str = "15 seconds"):
    """Start the native windowed stream into `folder`; returns the StreamingQuery.

    Closed windows are appended to `folder`/hourly_volume; progress and the
    aggregation state live in `folder`/_stream_checkpoint, so a restart
    resumes with its open windows intact. Windows within the lateness of the
    newest event stay open until later events move the watermark past them.
    """
    source = stream_table(spark, base_dir, "raw_swaps", max_files_per_trigger)
    writer = (
        windowed_hourly_volume(source, lateness_seconds)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{folder}/hourly_volume")
        .option("checkpointLocation", f"{folder}/_stream_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_windowed_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The closed windows the native stream has written under `folder`."""
    path = f"{folder}/hourly_volume"
    schema = ROLLUP_SCHEMA.rsplit(", part_date", 1)[0]
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*rollups.HOURLY_COLUMNS)
