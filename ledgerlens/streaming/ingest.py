"""Continuous ingest: chain logs read as a stream are decoded and appended to the raw tables.

Every micro-batch goes through the same decode, price and classify steps as
the batch ingest and is appended idempotently, so a log delivered twice or a
batch replayed after a restart adds nothing. Rejects go to their own table;
checkpoints advance after the raw tables are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.streaming.sources import stream_table


class IngestSink:
    """foreachBatch target writing raw tables under the ingest run's folder."""

    def __init__(self, run):
        self.run = run

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        decoded = self.run.decode(batch)
        self.run.write(decoded)
        seen = decoded.groupBy("contract_address").agg(F.max("block_number").alias("to_block"))
        self.run.advance_checkpoints(seen)


def stream_ingest_logs(spark: SparkSession, base_dir: str, run, max_files_per_trigger: int | None = None,
                       available_now: bool = True, processing_time: str = "15 seconds"):
    """Start the ingest stream into `run` (an IngestRun); returns the StreamingQuery."""
    source = stream_table(spark, base_dir, "chain_logs", max_files_per_trigger)
    writer = source.writeStream.foreachBatch(IngestSink(run)).option(
        "checkpointLocation", run.path("_stream_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
