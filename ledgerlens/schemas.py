"""Declared schemas of the landed tables; nothing is ever inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(38, 18)
RAW_INT = DecimalType(38, 0)
USD = DecimalType(28, 6)
PRICE = DecimalType(28, 12)
USD_SUM = DecimalType(38, 6)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


RAW_SWAPS = _s(
    ("id", LongType()),
    ("block_number", LongType()),
    ("tx_hash", StringType()),
    ("log_index", IntegerType()),
    ("pool_address", StringType()),
    ("sender_address", StringType()),
    ("recipient_address", StringType()),
    ("token0_address", StringType()),
    ("token1_address", StringType()),
    ("amount0", AMOUNT),
    ("amount1", AMOUNT),
    ("sqrt_price_x96", RAW_INT),
    ("liquidity", RAW_INT),
    ("tick", IntegerType()),
    ("usd_value", USD),
    ("event_timestamp", TimestampType()),
    ("size_bucket", StringType()),
    ("created_at", TimestampType()),
)

RAW_TRANSFERS = _s(
    ("id", LongType()),
    ("block_number", LongType()),
    ("tx_hash", StringType()),
    ("log_index", IntegerType()),
    ("token_address", StringType()),
    ("from_address", StringType()),
    ("to_address", StringType()),
    ("amount_raw", RAW_INT),
    ("amount", AMOUNT),
    ("usd_value", USD),
    ("direction", StringType()),
    ("is_exchange", BooleanType()),
    ("event_timestamp", TimestampType()),
    ("created_at", TimestampType()),
)

RAW_EVENTS = _s(
    ("id", LongType()),
    ("block_number", LongType()),
    ("tx_hash", StringType()),
    ("log_index", IntegerType()),
    ("contract_address", StringType()),
    ("event_name", StringType()),
    ("event_params", MapType(StringType(), StringType(), True)),
    ("event_timestamp", TimestampType()),
    ("created_at", TimestampType()),
)

CHAIN_LOGS = _s(
    ("block_number", LongType()),
    ("tx_hash", StringType()),
    ("log_index", IntegerType()),
    ("address", StringType()),
    ("topics", ArrayType(StringType(), True)),
    ("data", StringType()),
)

CHAIN_BLOCKS = _s(("block_number", LongType()), ("epoch_seconds", LongType()))

PRICE_QUOTES = _s(
    ("token_address", StringType()),
    ("coingecko_id", StringType()),
    ("price_usd", PRICE),
    ("fetched_at", TimestampType()),
    ("source", StringType()),
)

PRICE_PAYLOADS = _s(("fetched_at", TimestampType()), ("body", StringType()))

ADDRESS_LABELS = _s(
    ("wallet_address", StringType()), ("label", StringType()), ("note", StringType())
)

KNOWN_TOKENS = _s(
    ("token_address", StringType()),
    ("symbol", StringType()),
    ("name", StringType()),
    ("decimals", IntegerType()),
    ("coingecko_id", StringType()),
)

POOLS = _s(
    ("pool_address", StringType()),
    ("token0_address", StringType()),
    ("token1_address", StringType()),
)

CONTRACTS = _s(("address", StringType()), ("event_name", StringType()), ("topic0", StringType()))

BLOCK_CHECKPOINTS = _s(
    ("id", LongType()),
    ("contract_address", StringType()),
    ("last_block", LongType()),
    ("updated_at", TimestampType()),
)

TABLES = {
    "raw_swaps": RAW_SWAPS,
    "raw_transfers": RAW_TRANSFERS,
    "raw_events": RAW_EVENTS,
    "chain_logs": CHAIN_LOGS,
    "chain_blocks": CHAIN_BLOCKS,
    "price_quotes": PRICE_QUOTES,
    "price_payloads": PRICE_PAYLOADS,
    "address_labels": ADDRESS_LABELS,
    "known_tokens": KNOWN_TOKENS,
    "pools": POOLS,
    "contracts": CONTRACTS,
    "block_checkpoints": BLOCK_CHECKPOINTS,
}
