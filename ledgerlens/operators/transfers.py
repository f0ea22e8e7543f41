"""Transfer labels: size class, tracked-wallet direction, exchange flows, mint and burn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import ZERO_ADDRESS, event_key, normalize_address

WHALE_USD = 50_000


def classify_transfers(staged: DataFrame) -> DataFrame:
    """whale at >= 50,000 USD, else exchange if flagged (NULL is false), else standard."""
    ex = F.coalesce(F.col("is_exchange"), F.lit(False))
    kind = (
        F.when(F.col("usd_value") >= F.lit(WHALE_USD), "whale")
        .when(ex, "exchange")
        .otherwise("standard")
    )
    return staged.select(
        event_key().alias("transfer_id"),
        F.col("usd_value").alias("amount_usd"),
        ex.alias("is_exchange"),
        kind.alias("transfer_type"),
    )


def labelled_wallets(address_labels: DataFrame, label: str) -> DataFrame:
    """Distinct normalised addresses carrying `label`."""
    return (
        address_labels.filter(F.col("label") == F.lit(label))
        .select(normalize_address("wallet_address").alias("wallet_address"))
        .distinct()
    )


def _flag(df: DataFrame, wallets: DataFrame, column: str, flag: str) -> DataFrame:
    """Add boolean `flag`: is `column` (normalised) in `wallets`?"""
    w = wallets.select(F.col("wallet_address").alias("_w"), F.lit(True).alias(flag))
    j = df.join(w, normalize_address(column) == F.col("_w"), "left").drop("_w")
    return j.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def tag_direction(transfers: DataFrame, tracked: DataFrame) -> DataFrame:
    """`direction`: in if only the receiver is tracked, out if only the sender, else NULL.

    The label sets are small registries; the joins are equi-joins that Spark
    broadcasts when their measured size allows.
    """
    t = _flag(_flag(transfers, tracked, "from_address", "_from_t"), tracked, "to_address", "_to_t")
    direction = (
        F.when(F.col("_to_t") & ~F.col("_from_t"), "in")
        .when(F.col("_from_t") & ~F.col("_to_t"), "out")
        .otherwise(F.lit(None).cast("string"))
    )
    return t.withColumn("direction", direction).drop("_from_t", "_to_t")


def tag_exchange(transfers: DataFrame, exchanges: DataFrame) -> DataFrame:
    """from_exchange, to_exchange and exchange_flow (deposit, withdrawal, internal, NULL)."""
    t = _flag(_flag(transfers, exchanges, "from_address", "from_exchange"), exchanges, "to_address", "to_exchange")
    flow = (
        F.when(F.col("from_exchange") & F.col("to_exchange"), "internal")
        .when(F.col("to_exchange"), "deposit")
        .when(F.col("from_exchange"), "withdrawal")
    )
    return t.withColumn("exchange_flow", flow)


def classify_mint_burn(facts: DataFrame) -> DataFrame:
    """mint from the zero address, else burn to it, else transfer."""
    zero = F.lit(ZERO_ADDRESS)
    cls = (
        F.when(normalize_address("from_address") == zero, "mint")
        .when(normalize_address("to_address") == zero, "burn")
        .otherwise("transfer")
    )
    return facts.select("transfer_id", "token_address", "amount_usd", cls.alias("event_class"))
