"""Ingest jobs: logs to raw tables, rejects, checkpointed incremental passes and prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlens.functions import normalize_address
from ledgerlens.operators import ingest, pricing
from ledgerlens.plans.context import Inputs
from ledgerlens.session import checkpoint_dir
from ledgerlens.schemas import TABLES
from ledgerlens.sources.sinks import BLOCKS_PER_BUCKET, BUCKET_COLUMN, append_new_events, replace_snapshot
from ledgerlens.sources.versions import read_current

HEAD_BLOCK = 22_339_200


class IngestRun:
    """One ingest into a folder of raw tables: raw_swaps, raw_transfers, raw_events,
    ingest_rejects and block_checkpoints."""

    def __init__(self, inp: Inputs, folder: str, loaded_at=None, from_start: bool = False):
        self.inp = inp
        self.spark = inp.spark
        self.folder = folder
        self.loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
        self.from_start = from_start

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def decode(self, logs: DataFrame) -> DataFrame:
        routed = ingest.route_logs(logs, self.inp.table("contracts"))
        timed = ingest.attach_block_time(routed, self.inp.table("chain_blocks"))
        checkpoint_dir(self.spark)
        # Three outputs read the decoded logs; checkpointing cuts the lineage
        # to one routing shuffle and keeps it across executor loss.
        return ingest.decode_logs(timed).checkpoint(eager=True)

    def write(self, decoded: DataFrame, kinds=("Swap", "Transfer")) -> dict[str, DataFrame]:
        """Append decoded rows, envelopes and rejects; checkpoints come after them.

        Envelopes are made from the stored rows of the blocks at hand, so a run that
        stopped between two tables is completed when its logs are written again.
        """
        inp = self.inp
        out: dict[str, DataFrame] = {}
        swaps = transfers = None
        if "Swap" in kinds:
            swaps = ingest.swaps_from_logs(decoded, inp.table("pools"), inp.registry, inp.table("price_quotes"))
            out["swaps"] = append_new_events(swaps, self.path("raw_swaps"), loaded_at=self.loaded_at)
        if "Transfer" in kinds:
            transfers = ingest.transfers_from_logs(
                decoded, inp.registry, inp.table("price_quotes"), inp.table("address_labels")
            )
            out["transfers"] = append_new_events(transfers, self.path("raw_transfers"), loaded_at=self.loaded_at)
        low, high = decoded.agg(F.min("block_number"), F.max("block_number")).first()
        blocks = F.lit(False) if low is None else F.col("block_number").between(low, high) & F.col(BUCKET_COLUMN).between(
            low // BLOCKS_PER_BUCKET, high // BLOCKS_PER_BUCKET
        )
        env = ingest.event_envelopes(
            self.stored("raw_swaps").filter(blocks) if swaps is not None else None,
            self.stored("raw_transfers").filter(blocks) if transfers is not None else None,
        )
        out["events"] = append_new_events(env, self.path("raw_events"), loaded_at=self.loaded_at)
        rej = ingest.rejects(decoded.filter(F.col("event_name").isin(*kinds)))
        if swaps is not None:
            rej = rej.unionByName(ingest.unfit_swaps(decoded, swaps))
        out["rejects"] = append_new_events(rej, self.path("ingest_rejects"), loaded_at=self.loaded_at)
        return out

    def stored(self, table: str) -> DataFrame:
        """One of the raw tables of this run's folder."""
        schema = StructType([*TABLES[table].fields, StructField(BUCKET_COLUMN, LongType())])
        return self.spark.read.schema(schema).parquet(self.path(table))

    def checkpoints(self) -> DataFrame:
        """Each contract's last ingested block: as stored by earlier runs on this folder, else as
        landed, or none with `from_start`."""
        stored = read_current(self.spark, self.path("block_checkpoints"))
        if stored is not None:
            return stored.select("contract_address", "last_block")
        landed = self.inp.table("block_checkpoints").filter(F.lit(not self.from_start))
        return landed.groupBy(normalize_address("contract_address").alias("contract_address")).agg(F.max("last_block").alias("last_block"))

    def advance_checkpoints(self, ranges: DataFrame) -> DataFrame:
        """Move each contract's last block up to its range end (even with no logs), never back;
        others keep theirs."""
        new = ranges.select("contract_address", F.col("to_block").alias("_new"))
        merged = self.checkpoints().join(new, "contract_address", "full").select(
            "contract_address",
            F.greatest("_new", "last_block").alias("last_block"),
            F.lit(self.loaded_at).cast("timestamp").alias("updated_at"),
        )
        stored, _ = replace_snapshot(merged, self.path("block_checkpoints"))
        return stored


def _ingest_all(spark: SparkSession, base_dir: str, kinds) -> tuple[IngestRun, dict]:
    inp = Inputs(spark, base_dir)
    run = IngestRun(inp, inp.run_folder("ingest"))
    decoded = run.decode(inp.table("chain_logs"))
    out = run.write(decoded, kinds)
    # Contracts whose kind of log was not ingested keep their checkpoint.
    seen = decoded.filter(F.col("event_name").isin(*kinds)).groupBy("contract_address").agg(F.max("block_number").alias("to_block"))
    run.advance_checkpoints(seen)
    return run, out


def ingest_swap_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode, price and size-label registered pool Swap logs; append them idempotently."""
    _, out = _ingest_all(spark, base_dir, ("Swap",))
    return out["swaps"].select(*ingest.SWAP_COLUMNS)


def ingest_transfer_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode and price registered Transfer logs worth >= 1,000 USD; append them idempotently."""
    _, out = _ingest_all(spark, base_dir, ("Transfer",))
    return out["transfers"].select(*ingest.TRANSFER_COLUMNS)


def ingest_event_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw event envelopes one ingest of all logs appends: one row per kept swap or
    transfer, its decoded fields as a text map (NULL stays NULL)."""
    _, out = _ingest_all(spark, base_dir, ("Swap", "Transfer"))
    return out["events"].select(
        "tx_hash", "log_index", "block_number", "contract_address", "event_name", "event_params",
        "event_timestamp",
    )


def route_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every chain log labelled Swap, Transfer or unrouted, before any decoding."""
    inp = Inputs(spark, base_dir)
    return ingest.label_logs(inp.table("chain_logs"), inp.table("contracts"))


def ingest_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered Swap and Transfer logs that cannot become rows, with the reason."""
    inp = Inputs(spark, base_dir)
    routed = ingest.route_logs(inp.table("chain_logs"), inp.table("contracts"))
    timed = ingest.attach_block_time(routed, inp.table("chain_blocks"))
    return ingest.rejects(ingest.decode_logs(timed))


def _bounds(ranges: DataFrame) -> tuple[int, int] | None:
    """Lowest from_block and highest to_block of a ranges table (one row per contract)."""
    lo, hi = ranges.agg(F.min("from_block"), F.max("to_block")).first()
    return None if lo is None else (lo, hi)


def ingest_since_checkpoint(spark: SparkSession, base_dir: str, head: int = HEAD_BLOCK,
                            lookback: int = 200, chunk: int | None = 9, store: str | None = None) -> DataFrame:
    """One incremental pass: per contract the logs after its checkpoint, up to `chunk` blocks.

    from_block is the checkpoint (exclusive), to_block the inclusive end.
    The raw tables are written first; the advanced checkpoints after them. The next pass on the
    same `store` goes on from there.
    """
    inp = Inputs(spark, base_dir)
    run = IngestRun(inp, store or inp.run_folder("ingest"))
    starts = ingest.checkpoint_starts(inp.table("contracts"), run.checkpoints(), head, lookback)
    checkpoint_dir(spark)
    ranges = ingest.block_ranges(starts, head, chunk).checkpoint(eager=True)
    selected = ingest.logs_in_ranges(inp.table("chain_logs"), ranges, _bounds(ranges))
    counts = (
        selected.select("contract_address", "tx_hash", F.coalesce("log_index", F.lit(0)).alias("li"))
        .distinct()
        .groupBy("contract_address")
        .agg(F.count(F.lit(1)).alias("log_count"))
    )
    run.write(run.decode(selected.drop("contract_address", "from_block", "to_block")))
    run.advance_checkpoints(ranges)
    return ranges.join(counts, "contract_address", "left").select(
        "contract_address", "from_block", "to_block",
        F.coalesce(F.col("log_count"), F.lit(0)).cast("bigint").alias("log_count"),
        F.col("to_block").alias("new_last_block"),
    )


def backfill_to_head(spark: SparkSession, base_dir: str, head: int = HEAD_BLOCK, lookback: int = 200,
                     chunk: int = 9, passes_per_batch: int = 1000, store: str | None = None) -> DataFrame:
    """Advance every contract's checkpoint to `head` in passes of `chunk` blocks.

    Passes are grouped into batches of `passes_per_batch` (each batch one
    Spark job over all contracts); the checkpoint table is written after each
    batch, so a stopped backfill resumes from the last batch when it is called
    again with the same `store`. The rows equal one pass without a chunk limit.
    """
    inp = Inputs(spark, base_dir)
    run = IngestRun(inp, store or inp.run_folder("backfill"))
    starts = ingest.checkpoint_starts(inp.table("contracts"), run.checkpoints(), head, lookback)
    checkpoint_dir(spark)
    starts = starts.checkpoint(eager=True)
    step = chunk * passes_per_batch
    appended = []
    while True:
        last = run.checkpoints().withColumnRenamed("contract_address", "_contract")
        now = starts.join(last, F.col("contract_address") == F.col("_contract"), "left").select(
            "contract_address", F.greatest("start_block", "last_block").alias("start_block")
        )
        ranges = ingest.block_ranges(now, head, step).checkpoint(eager=True)
        if ranges.isEmpty():
            break
        selected = ingest.logs_in_ranges(inp.table("chain_logs"), ranges, _bounds(ranges))
        out = run.write(run.decode(selected.drop("contract_address", "from_block", "to_block")))
        appended.extend(out[k] for k in ("swaps", "transfers") if k in out)
        run.advance_checkpoints(ranges)
    rows = None
    for a in appended:
        part = a.select(
            F.col("pool_address" if "pool_address" in a.columns else "token_address").alias("contract_address"),
            "tx_hash",
            "log_index",
        )
        rows = part if rows is None else rows.unionByName(part)
    passes = F.when(
        F.col("start_block") < F.lit(head),
        F.ceil((F.lit(head) - F.col("start_block")) / F.lit(chunk)),
    ).otherwise(F.lit(0)).cast("bigint")
    result = starts.select(
        "contract_address",
        "start_block",
        F.greatest(F.col("start_block"), F.lit(head)).cast("bigint").alias("final_block"),
        passes.alias("passes"),
    )
    if rows is not None:
        counts = rows.distinct().groupBy("contract_address").agg(F.count(F.lit(1)).alias("rows_ingested"))
        result = result.join(counts, "contract_address", "left")
    else:
        result = result.withColumn("rows_ingested", F.lit(None).cast("bigint"))
    return result.withColumn("rows_ingested", F.coalesce(F.col("rows_ingested"), F.lit(0)).cast("bigint"))


def load_price_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed quotes from raw price payloads, one per registered token and payload."""
    inp = Inputs(spark, base_dir)
    return pricing.parse_price_payloads(inp.table("price_payloads"), inp.registry)


def upsert_latest_prices(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Current price per token: the landed quotes merged into the price table of `store`, if it has one.

    The newest quote of a token wins, in whatever order batches come.
    """
    inp = Inputs(spark, base_dir)
    latest = pricing.upsert_latest_prices(inp.published("token_prices", store), inp.table("price_quotes"))
    stored, _ = replace_snapshot(latest, inp.target("token_prices", store))
    return stored


def price_swaps_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each staged swap priced at its own time from the latest earlier quote of its sold token."""
    inp = Inputs(spark, base_dir)
    return pricing.price_swaps_as_of(inp.staged_swaps, inp.table("price_quotes"))
