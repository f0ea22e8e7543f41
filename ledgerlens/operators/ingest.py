"""Log ingest: route registered logs, decode Swap and Transfer data, price,
classify, and report the logs that cannot become rows.

All steps are joins against small registries and column expressions over the
log table; nothing runs per row in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import normalize_address, scale_raw_amount, to_usd
from ledgerlens.functions.abi import clean_data, int_word, topic_address, uint_word, word, word_count
from ledgerlens.operators.pricing import latest_prices

SWAP_WORDS = 5
TRANSFER_WORDS = 1
WHALE_USD = 50_000
LARGE_USD = 10_000
MIN_TRANSFER_USD = 1_000

SWAP_COLUMNS = [
    "tx_hash", "log_index", "block_number", "pool_address", "sender_address", "recipient_address",
    "token0_address", "token1_address", "amount0", "amount1", "sqrt_price_x96", "liquidity", "tick",
    "usd_value", "event_timestamp", "size_bucket",
]
TRANSFER_COLUMNS = [
    "tx_hash", "log_index", "block_number", "token_address", "from_address", "to_address",
    "amount_raw", "amount", "usd_value", "direction", "is_exchange", "event_timestamp",
]
REJECT_COLUMNS = ["tx_hash", "log_index", "block_number", "address", "event_name", "reason", "data"]


def normalize_contracts(contracts: DataFrame) -> DataFrame:
    return contracts.select(
        normalize_address("address").alias("contract_address"),
        "event_name",
        F.lower("topic0").alias("topic0"),
    ).dropDuplicates(["contract_address", "topic0"])


def label_logs(logs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every log with its `route`: Swap or Transfer by (address, topic0), else unrouted.

    Repeated logs stay. An emitter registered for both is a Swap.
    """
    known = contracts.filter(F.col("event_name").isin("Swap", "Transfer")).groupBy(
        normalize_address("address").alias("_address"), normalize_address("topic0").alias("_topic")
    ).agg(F.min("event_name").alias("_route"))
    out = logs.withColumns({
        "address": normalize_address("address"), "_first": normalize_address(F.try_element_at("topics", F.lit(1)))
    })
    match = (F.col("address") == F.col("_address")) & (F.col("_first") == F.col("_topic"))
    return out.join(known, match, "left").select(
        "block_number", "tx_hash", "log_index", "address", "topics", "data",
        F.coalesce("_route", F.lit("unrouted")).alias("route"),
    )


def route_logs(logs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Registered logs labelled Swap or Transfer by (address, topic0), with their data read as
    numbers; one row per (tx_hash, log_index), a NULL index read as 0."""
    routed = logs.select(
        "block_number",
        "tx_hash",
        F.coalesce(F.col("log_index"), F.lit(0)).alias("log_index"),
        normalize_address("address").alias("contract_address"),
        F.col("address").alias("raw_address"),
        "topics",
        "data",
        F.lower(F.try_element_at("topics", F.lit(1))).alias("topic0"),
    )
    j = routed.join(normalize_contracts(contracts), ["contract_address", "topic0"], "inner")
    return read_words(j.dropDuplicates(["tx_hash", "log_index"]))


def read_words(routed: DataFrame) -> DataFrame:
    """Add the numbers in the data of Swap and Transfer logs; `_readable` is false for data without enough whole words.

    This stands before the join with the blocks. Spark moves a filter on the outcome down to that
    join, and with it a copy of every expression above the join for each time it is used.
    """
    is_swap = F.col("event_name") == "Swap"
    need = F.when(is_swap, F.lit(SWAP_WORDS)).otherwise(F.lit(TRANSFER_WORDS))
    clean = F.col("_clean")
    words = routed.withColumn("_clean", clean_data("data")).withColumns({
        "_readable": clean.isNotNull() & (word_count(clean) >= need),
        **{f"_w{i}": word(clean, i) for i in range(SWAP_WORDS)},
    })
    swap, transfer = F.col("_readable") & is_swap, F.col("_readable") & ~is_swap
    return words.withColumns({
        "_a0": F.when(swap, int_word("_w0")),
        "_a1": F.when(swap, int_word("_w1")),
        "sqrt_price_x96": F.when(swap, uint_word("_w2")),
        "liquidity": F.when(swap, uint_word("_w3")),
        "tick": F.when(swap, int_word("_w4").try_cast("int")),
        "amount_raw": F.when(transfer, uint_word("_w0")),
    }).drop("_clean", *[f"_w{i}" for i in range(SWAP_WORDS)])


def attach_block_time(logs: DataFrame, blocks: DataFrame) -> DataFrame:
    """event_timestamp from the block's epoch seconds (UTC); NULL when the block is unknown."""
    b = blocks.select("block_number", F.timestamp_seconds("epoch_seconds").alias("event_timestamp"))
    return logs.join(b, "block_number", "left")


def decode_logs(routed: DataFrame) -> DataFrame:
    """Add the addresses in the topics of routed logs and `reason`, which is NULL when the log decodes."""
    is_swap = F.col("event_name") == "Swap"
    out = routed.withColumns({"_t1": topic_address("topics", 1), "_t2": topic_address("topics", 2)})
    overflow = F.when(is_swap, F.col("_a0").isNull() | F.col("_a1").isNull()).otherwise(
        F.col("amount_raw").isNull()
    )
    sign = F.signum("_a0") * F.signum("_a1")
    reason = (
        F.when(F.col("event_timestamp").isNull(), "no_block")
        .when(~F.col("_readable"), "bad_data")
        .when(overflow, "overflow")
        .when(is_swap & (sign != -1), "bad_sign")
    )
    return out.withColumn("reason", reason)


def rejects(decoded: DataFrame) -> DataFrame:
    """Logs that cannot become rows, with the first failing reason and their data as given."""
    return decoded.filter(F.col("reason").isNotNull()).select(
        "tx_hash", "log_index", "block_number", F.col("raw_address").alias("address"),
        "event_name", "reason", "data",
    )


def unfit_swaps(decoded: DataFrame, swaps: DataFrame) -> DataFrame:
    """Decoded swaps with a sender whose amounts are too large for a row, as rejects with their data."""
    fine = decoded.filter((F.col("event_name") == "Swap") & F.col("reason").isNull() & F.col("_t1").isNotNull())
    lost = fine.join(swaps.select("tx_hash", "log_index"), ["tx_hash", "log_index"], "left_anti")
    return rejects(lost.withColumn("reason", F.lit("overflow")))


def size_bucket(usd) -> F.Column:
    return F.when(usd >= WHALE_USD, "whale").when(usd >= LARGE_USD, "large").otherwise("standard")


def swaps_from_logs(decoded: DataFrame, pools: DataFrame, registry: DataFrame, quotes: DataFrame,
                    fill_zero: bool = False) -> DataFrame:
    """Decoded Swap logs -> priced, size-labelled raw swap rows.

    An unpriced sold token leaves usd_value NULL, or 0 with `fill_zero`.
    """
    s = decoded.filter((F.col("event_name") == "Swap") & F.col("reason").isNull() & F.col("_t1").isNotNull())
    p = pools.select(
        normalize_address("pool_address").alias("contract_address"),
        normalize_address("token0_address").alias("token0_address"),
        normalize_address("token1_address").alias("token1_address"),
    )
    s = s.join(p, "contract_address", "left")
    dec = registry.select("token_address", "decimals")
    price = latest_prices(quotes, positive_only=True).select("token_address", "price_usd")
    s = (
        s.join(dec.withColumnRenamed("token_address", "token0_address").withColumnRenamed("decimals", "_d0"),
               "token0_address", "left")
        .join(dec.withColumnRenamed("token_address", "token1_address").withColumnRenamed("decimals", "_d1"),
              "token1_address", "left")
    )
    s = s.withColumns({
        "amount0": scale_raw_amount(F.col("_a0"), F.col("_d0")),
        "amount1": scale_raw_amount(F.col("_a1"), F.col("_d1")),
    }).filter(F.col("amount0").isNotNull() & F.col("amount1").isNotNull())
    sold0 = F.col("amount0") > 0
    s = s.withColumns({
        "_sold_token": F.when(sold0, F.col("token0_address")).otherwise(F.col("token1_address")),
        "_sold_amount": F.when(sold0, F.col("amount0")).otherwise(F.col("amount1")),
    })
    s = s.join(price.withColumnRenamed("token_address", "_sold_token"), "_sold_token", "left")
    usd = to_usd(F.col("_sold_amount"), F.col("price_usd"), fill_zero)
    return s.select(
        "tx_hash", "log_index", "block_number",
        F.col("contract_address").alias("pool_address"),
        F.col("_t1").alias("sender_address"),
        F.coalesce(F.col("_t2"), F.col("_t1")).alias("recipient_address"),
        "token0_address", "token1_address", "amount0", "amount1", "sqrt_price_x96", "liquidity", "tick",
        usd.alias("usd_value"), "event_timestamp", size_bucket(usd).alias("size_bucket"),
    )


def transfers_from_logs(decoded: DataFrame, registry: DataFrame, quotes: DataFrame,
                        labels: DataFrame, min_usd: float = MIN_TRANSFER_USD, fill_zero: bool = False) -> DataFrame:
    """Decoded Transfer logs -> priced raw transfer rows worth at least `min_usd`.

    direction is in/out relative to wallets labelled tracked; is_exchange
    when either party is labelled exchange. With `fill_zero` an unpriced
    transfer is worth 0 (and so falls below `min_usd`) instead of NULL.
    """
    from ledgerlens.operators.transfers import labelled_wallets, tag_direction

    t = decoded.filter((F.col("event_name") == "Transfer") & F.col("reason").isNull())
    dec = registry.select(F.col("token_address").alias("contract_address"), "decimals")
    price = latest_prices(quotes, positive_only=True).select(
        F.col("token_address").alias("contract_address"), "price_usd"
    )
    t = t.join(dec, "contract_address", "left").join(price, "contract_address", "left")
    t = t.select(
        "tx_hash", "log_index", "block_number",
        F.col("contract_address").alias("token_address"),
        F.coalesce(F.col("_t1"), F.lit("")).alias("from_address"),
        F.coalesce(F.col("_t2"), F.lit("")).alias("to_address"),
        "amount_raw",
        scale_raw_amount(F.col("amount_raw"), F.col("decimals")).alias("amount"),
        "price_usd", "event_timestamp",
    )
    t = t.withColumn("usd_value", to_usd(F.col("amount"), F.col("price_usd"), fill_zero)).filter(
        F.col("usd_value") >= F.lit(min_usd)
    )
    t = tag_direction(t, labelled_wallets(labels, "tracked"))
    ex = labelled_wallets(labels, "exchange").select(F.col("wallet_address").alias("_x"))
    t = t.join(ex.withColumn("_fx", F.lit(True)), F.col("from_address") == F.col("_x"), "left").drop("_x")
    t = t.join(ex.withColumn("_tx", F.lit(True)), F.col("to_address") == F.col("_x"), "left").drop("_x")
    t = t.withColumn("is_exchange", F.coalesce(F.col("_fx"), F.lit(False)) | F.coalesce(F.col("_tx"), F.lit(False)))
    return t.select(*TRANSFER_COLUMNS)


def event_envelopes(swaps: DataFrame | None, transfers: DataFrame | None) -> DataFrame:
    """One raw_events row per kept event; event_params holds every decoded field as text."""
    frames = []
    if swaps is not None:
        fields = [c for c in SWAP_COLUMNS if c not in ("tx_hash", "log_index", "block_number", "event_timestamp")]
        frames.append(swaps.select(
            "block_number", "tx_hash", "log_index", F.col("pool_address").alias("contract_address"),
            F.lit("Swap").alias("event_name"),
            F.create_map(*[x for c in fields for x in (F.lit(c), F.col(c).cast("string"))]).alias("event_params"),
            "event_timestamp",
        ))
    if transfers is not None:
        fields = [c for c in TRANSFER_COLUMNS if c not in ("tx_hash", "log_index", "block_number", "event_timestamp")]
        frames.append(transfers.select(
            "block_number", "tx_hash", "log_index", F.col("token_address").alias("contract_address"),
            F.lit("Transfer").alias("event_name"),
            F.create_map(*[x for c in fields for x in (F.lit(c), F.col(c).cast("string"))]).alias("event_params"),
            "event_timestamp",
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def checkpoint_starts(contracts: DataFrame, checkpoints: DataFrame, head: int, lookback: int = 200) -> DataFrame:
    """Per distinct normalised contract: start = its checkpoint, else max(0, head - lookback)."""
    c = contracts.select(normalize_address("address").alias("contract_address")).distinct()
    k = checkpoints.select(
        normalize_address("contract_address").alias("contract_address"), "last_block"
    ).groupBy("contract_address").agg(F.max("last_block").alias("last_block"))
    default = F.greatest(F.lit(0), F.lit(head - lookback)).cast("bigint")
    return c.join(k, "contract_address", "left").select(
        "contract_address", F.coalesce(F.col("last_block"), default).alias("start_block")
    )


def block_ranges(starts: DataFrame, head: int, chunk: int | None = 9) -> DataFrame:
    """Per contract the range (start, min(start + chunk, head)]; none when start >= head."""
    end = F.lit(head) if chunk is None else F.least(F.col("start_block") + F.lit(chunk), F.lit(head))
    return starts.filter(F.col("start_block") < F.lit(head)).select(
        "contract_address",
        F.col("start_block").alias("from_block"),
        end.cast("bigint").alias("to_block"),
    )


def logs_in_ranges(logs: DataFrame, ranges: DataFrame, block_bounds: tuple[int, int] | None = None) -> DataFrame:
    """Logs of each contract with block in its (from_block, to_block] range.

    An equi-join on the contract (one range row per contract) plus a filter.
    `block_bounds` = (lowest from_block, highest to_block) of the ranges:
    given as numbers, the block filter reaches the Parquet scan and row groups
    outside the ranges are skipped; without them the bounds are scalar
    subqueries, which filter the same rows but only after the scan.
    """
    if block_bounds is not None:
        lo, hi = (F.lit(int(b)) for b in block_bounds)
    else:
        lo = ranges.select(F.min("from_block")).scalar()
        hi = ranges.select(F.max("to_block")).scalar()
    cut = logs.filter((F.col("block_number") > lo) & (F.col("block_number") <= hi))
    cut = cut.withColumn("_contract", normalize_address("address"))
    j = cut.join(ranges, cut["_contract"] == ranges["contract_address"], "inner")
    return j.filter(
        (F.col("block_number") > F.col("from_block")) & (F.col("block_number") <= F.col("to_block"))
    ).drop("_contract")
