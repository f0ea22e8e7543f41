"""The star schema: swap and transfer facts, token and wallet dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import date_bucket, event_key, is_blank
from ledgerlens.schemas import USD_SUM

WHALE_USD = 50_000

FACT_SWAP_COLUMNS = [
    "swap_id",
    "block_number",
    "tx_hash",
    "wallet_address",
    "token_in_address",
    "token_out_address",
    "amount_in",
    "amount_out",
    "amount_usd",
    "pool_address",
    "gas_used",
    "gas_price_gwei",
    "event_timestamp",
    "is_whale",
    "anomaly_score",
    "wallet_segment",
]

FACT_TRANSFER_COLUMNS = [
    "transfer_id",
    "block_number",
    "tx_hash",
    "from_address",
    "to_address",
    "token_address",
    "amount",
    "amount_usd",
    "direction",
    "event_timestamp",
]

DIM_WALLET_COLUMNS = [
    "wallet_address",
    "first_seen",
    "last_seen",
    "total_swaps",
    "total_volume_usd",
    "segment",
    "rfm_score",
    "label",
]


def fact_swaps(staged: DataFrame, with_event_date: bool = False) -> DataFrame:
    """Staged swaps -> swap facts.

    "In" is always token0 and amounts keep their sign, which every rollup
    groups by; `swap_direction` gives the traded direction. Unpriced swaps get
    amount_usd 0. Gas and anomaly score are not known at this point (NULL),
    and the segment starts as retail.
    """
    usd = F.coalesce(F.col("usd_value"), F.lit(0).cast("decimal(28,6)")).cast("decimal(28,6)")
    cols = [
        event_key().alias("swap_id"),
        F.col("block_number"),
        F.col("tx_hash"),
        F.col("sender_address").alias("wallet_address"),
        F.col("token0_address").alias("token_in_address"),
        F.col("token1_address").alias("token_out_address"),
        F.col("amount0").alias("amount_in"),
        F.col("amount1").alias("amount_out"),
        usd.alias("amount_usd"),
        F.col("pool_address"),
        F.lit(None).cast("bigint").alias("gas_used"),
        F.lit(None).cast("decimal(28,6)").alias("gas_price_gwei"),
        F.col("event_timestamp"),
        (usd >= F.lit(WHALE_USD)).alias("is_whale"),
        F.lit(None).cast("double").alias("anomaly_score"),
        F.lit("retail").alias("wallet_segment"),
    ]
    if with_event_date:
        cols.append(date_bucket("event_timestamp").alias("event_date"))
    return staged.select(*cols)


def fact_transfers(staged: DataFrame, with_event_date: bool = False) -> DataFrame:
    """Staged transfers -> transfer facts; a NULL direction becomes 'unknown'."""
    cols = [
        event_key().alias("transfer_id"),
        F.col("block_number"),
        F.col("tx_hash"),
        F.col("from_address"),
        F.col("to_address"),
        F.col("token_address"),
        F.col("amount"),
        F.col("usd_value").alias("amount_usd"),
        F.coalesce(F.col("direction"), F.lit("unknown")).alias("direction"),
        F.col("event_timestamp"),
    ]
    if with_event_date:
        cols.append(date_bucket("event_timestamp").alias("event_date"))
    return staged.select(*cols)


def wallet_touches(staged_swaps: DataFrame, staged_transfers: DataFrame) -> DataFrame:
    """(wallet_address, event_timestamp, is_swap, usd) for every wallet role that counts.

    Swap senders, transfer senders and transfer receivers; swap recipients do
    not count. NULL addresses are dropped, '' is kept.
    """
    swaps = staged_swaps.select(
        F.col("sender_address").alias("wallet_address"),
        "event_timestamp",
        F.lit(1).alias("is_swap"),
        F.coalesce(F.col("usd_value"), F.lit(0).cast("decimal(28,6)")).alias("usd"),
    )
    transfers = staged_transfers.select(
        F.explode(F.array("from_address", "to_address")).alias("wallet_address"),
        "event_timestamp",
        F.lit(0).alias("is_swap"),
        F.lit(0).cast("decimal(28,6)").alias("usd"),
    )
    return swaps.unionByName(transfers).filter(F.col("wallet_address").isNotNull())


def wallet_activity(staged_swaps: DataFrame, staged_transfers: DataFrame) -> DataFrame:
    """First and last touch, swap count and swap volume per wallet, in one aggregate.

    Every measure is partially aggregated before the shuffle, so a wallet that
    sends a large share of all swaps costs one row per map task.
    """
    touches = wallet_touches(staged_swaps, staged_transfers)
    return touches.groupBy("wallet_address").agg(
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
        F.sum("is_swap").cast("bigint").alias("total_swaps"),
        F.sum("usd").cast(USD_SUM).alias("total_volume_usd"),
    )


def dim_wallets(activity: DataFrame) -> DataFrame:
    """Wallet dimension: activity plus segment 'retail' and NULL score and label."""
    return activity.select(
        "wallet_address",
        "first_seen",
        "last_seen",
        "total_swaps",
        "total_volume_usd",
        F.lit("retail").alias("segment"),
        F.lit(None).cast("double").alias("rfm_score"),
        F.lit(None).cast("string").alias("label"),
    )


def token_touches(staged_swaps: DataFrame, staged_transfers: DataFrame) -> DataFrame:
    """(token_address, event_timestamp) for both swap legs and every transfer."""
    legs = staged_swaps.select(
        F.explode(F.array("token0_address", "token1_address")).alias("token_address"),
        "event_timestamp",
    )
    moves = staged_transfers.select("token_address", "event_timestamp")
    return legs.unionByName(moves)


def dim_tokens(registry: DataFrame, touches: DataFrame) -> DataFrame:
    """Registry tokens with the first time each appeared; unseen tokens get NULL.

    The touches are first cut to registry tokens by a broadcast semi join, so
    the aggregate has at most one row per registry token before it is joined
    back.
    """
    reg_keys = F.broadcast(registry.select("token_address"))
    seen = (
        touches.join(reg_keys, "token_address", "left_semi")
        .groupBy("token_address")
        .agg(F.min("event_timestamp").alias("first_seen"))
    )
    return registry.join(seen, "token_address", "left").select(
        "token_address", "symbol", "name", "decimals", "coingecko_id", "first_seen"
    )


def discover_tokens(registry: DataFrame, touches: DataFrame) -> DataFrame:
    """dim_tokens plus every unregistered token seen in the facts (blank excluded)."""
    seen = (
        touches.filter(~is_blank("token_address"))
        .groupBy("token_address")
        .agg(F.min("event_timestamp").alias("first_seen"))
    )
    reg = registry.withColumn("is_registered", F.lit(True))
    joined = reg.join(seen, "token_address", "full")
    return joined.select(
        "token_address",
        "symbol",
        "name",
        "decimals",
        "coingecko_id",
        "first_seen",
        F.coalesce(F.col("is_registered"), F.lit(False)).alias("is_registered"),
    )


def swap_direction(staged: DataFrame) -> DataFrame:
    """The traded direction: the positive leg is the token sold.

    amount0 < 0 means token1 was sold (amount1) and token0 bought (-amount0);
    otherwise token0 was sold and token1 bought. Amounts are absolute.
    """
    neg0 = F.col("amount0") < 0
    return staged.select(
        event_key().alias("swap_id"),
        F.when(neg0, F.col("token1_address")).otherwise(F.col("token0_address")).alias("sold_token"),
        F.abs(F.when(neg0, F.col("amount1")).otherwise(F.col("amount0"))).alias("sold_amount"),
        F.when(neg0, F.col("token0_address")).otherwise(F.col("token1_address")).alias("bought_token"),
        F.abs(F.when(neg0, F.col("amount0")).otherwise(F.col("amount1"))).alias("bought_amount"),
    )
