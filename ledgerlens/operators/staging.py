"""Staging: null checks, address normalisation and first-landing-wins dedupe."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import normalize_address, ts_lit

EVENT_KEY = ("tx_hash", "log_index")
REQUIRED = ("tx_hash", "log_index", "block_number", "event_timestamp")

SWAP_ADDRESSES = (
    "pool_address",
    "sender_address",
    "recipient_address",
    "token0_address",
    "token1_address",
)
TRANSFER_ADDRESSES = ("token_address", "from_address", "to_address")


def dedupe_events(df: DataFrame, key=EVENT_KEY, order: str = "id") -> DataFrame:
    """Keep the lowest `order` row per key; exact repeats count once.

    The key is compared exactly (a hash in another case is another key).
    Spark plans the rank filter as a partial top-1 before the shuffle and a
    final top-1 after it, so only one row per key and map task is shuffled.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order).asc())
    return df.withColumn("_first", F.row_number().over(w)).filter("_first = 1").drop("_first")


def require_columns(df: DataFrame, columns=REQUIRED) -> DataFrame:
    cond = None
    for c in columns:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.filter(cond)


def normalize_columns(df: DataFrame, columns) -> DataFrame:
    return df.withColumns({c: normalize_address(c) for c in columns})


def stage_swaps(raw_swaps: DataFrame) -> DataFrame:
    """Landed swaps -> one clean row per (tx_hash, log_index).

    Future rows and unpriced rows are kept; the five addresses are trimmed and
    lower-cased.
    """
    return dedupe_events(normalize_columns(require_columns(raw_swaps), SWAP_ADDRESSES))


def stage_transfers(raw_transfers: DataFrame, min_usd: float = 1000) -> DataFrame:
    """Landed transfers -> one clean row per key, worth at least `min_usd`.

    The USD filter runs before the dedupe, so when the first landing of a key
    is below the threshold a later qualifying copy survives. NULL
    `is_exchange` becomes false.
    """
    kept = require_columns(raw_transfers).filter(F.col("usd_value") >= F.lit(min_usd))
    staged = dedupe_events(normalize_columns(kept, TRANSFER_ADDRESSES))
    return staged.withColumn("is_exchange", F.coalesce(F.col("is_exchange"), F.lit(False)))


def stage_events(raw_events: DataFrame, as_of) -> DataFrame:
    """Event envelopes: complete, not in the future, contract lower-cased, deduplicated."""
    kept = require_columns(raw_events).filter(F.col("event_timestamp") <= ts_lit(as_of))
    kept = kept.withColumn("contract_address", F.lower("contract_address"))
    return dedupe_events(kept)
