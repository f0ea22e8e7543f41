"""Star-schema jobs: build and check the facts and dimensions, and the label jobs on them."""

from __future__ import annotations

import datetime as dt
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import as_timestamp, ts_lit
from ledgerlens.operators import quality, staging, transfers, warehouse
from ledgerlens.plans.context import AS_OF, Inputs
from ledgerlens.sources.registry import REGISTRY_COLUMNS
from ledgerlens.sources.sinks import replace_snapshot, write_partitioned
from ledgerlens.sources.storage import drop_partitions_before


class DataQualityError(AssertionError):
    """A data test found violating rows."""


def run_checks(checks: list[DataFrame], path: str, fail: bool = False) -> DataFrame:
    """Run data tests, store their violations beside the table and return them.

    Violations are reported, not fatal, unless `fail` is set: the facts keep
    every cleaned row, and the stored report says which rows break a rule.
    """
    report, _ = replace_snapshot(quality.union_all(checks), path)
    if fail:
        rows = report.limit(5).collect()
        if rows:
            raise DataQualityError(f"data tests failed: {rows}")
    elif not report.limit(1).isEmpty():
        warnings.warn(f"data tests found violations; see {path}", stacklevel=2)
    return report


def store_fact_swaps(inp: Inputs) -> tuple[DataFrame, str]:
    """Write the swap facts partitioned by event date; return (stored table, path)."""
    path = inp.run_folder("fact_swaps")
    stored = write_partitioned(warehouse.fact_swaps(inp.staged_swaps, with_event_date=True), path)
    return stored, path


def _not_null_as_rows(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    nulls = quality.check_not_null(df, columns, table)
    return nulls.select(
        "table_name", F.col("column_name").alias("key_value"), F.col("null_rows").alias("occurrences")
    )


def build_fact_swaps(spark: SparkSession, base_dir: str, check: bool = True,
                     fail_on_violation: bool = False) -> DataFrame:
    """Clean, dedupe and enrich landed swaps into the swap facts, stored by event date.

    With `check`, the stored table is tested for unique non-null swap ids and
    non-null wallet, USD and time; violations are stored in a report beside
    the table (and raise DataQualityError with `fail_on_violation`).
    """
    inp = Inputs(spark, base_dir)
    stored, path = store_fact_swaps(inp)
    facts = stored.select(*warehouse.FACT_SWAP_COLUMNS)
    if check:
        run_checks([
            quality.check_unique(facts, "swap_id", "fact_swaps"),
            _not_null_as_rows(facts, ["swap_id", "wallet_address", "amount_usd", "event_timestamp"], "fact_swaps"),
        ], path + "_checks", fail_on_violation)
    return facts


def build_fact_transfers(spark: SparkSession, base_dir: str, check: bool = True,
                         fail_on_violation: bool = False) -> DataFrame:
    """Clean, filter, dedupe and enrich landed transfers into the transfer facts, stored by
    date, and test unique non-null ids and non-null USD."""
    inp = Inputs(spark, base_dir)
    path = inp.run_folder("fact_transfers")
    stored = write_partitioned(warehouse.fact_transfers(inp.staged_transfers, with_event_date=True), path)
    facts = stored.select(*warehouse.FACT_TRANSFER_COLUMNS)
    if check:
        run_checks([
            quality.check_unique(facts, "transfer_id", "fact_transfers"),
            _not_null_as_rows(facts, ["transfer_id", "amount_usd"], "fact_transfers"),
        ], path + "_checks", fail_on_violation)
    return facts


def build_dim_wallets(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Every wallet seen in swaps or transfers with activity span and swap totals; replaced in full."""
    inp = Inputs(spark, base_dir)
    stored, _ = replace_snapshot(inp.dim_wallets, inp.target("dim_wallets", store))
    return stored


def wallet_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last activity of every wallet, with the number, volume and mean size of its swaps."""
    inp = Inputs(spark, base_dir)
    found = warehouse.wallet_activity(inp.staged_swaps, inp.staged_transfers)
    volume = F.coalesce(F.col("total_volume_usd"), F.lit(0)).cast("decimal(38,6)")
    mean = F.when(F.col("total_swaps") > 0, volume.cast("double") / F.col("total_swaps")).otherwise(F.lit(0.0))
    return found.select(
        "wallet_address", "total_swaps", volume.alias("total_volume"), "first_seen", "last_seen", mean.alias("avg_swap_size")
    )


def build_dim_tokens(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Registry tokens with the first time each was seen; replaced in full."""
    inp = Inputs(spark, base_dir)
    stored, _ = replace_snapshot(inp.dim_tokens, inp.target("dim_tokens", store))
    return stored


def discover_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token dimension plus tokens seen in events but missing from the registry."""
    inp = Inputs(spark, base_dir)
    touches = warehouse.token_touches(inp.staged_swaps, inp.staged_transfers)
    return warehouse.discover_tokens(inp.registry, touches)


def load_token_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """The token registry, typed, with one normalised row per address."""
    return Inputs(spark, base_dir).registry.select(*REGISTRY_COLUMNS)


def stage_events(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Complete, deduplicated event envelopes up to as_of."""
    inp = Inputs(spark, base_dir)
    return staging.stage_events(inp.table("raw_events"), as_of)


def swap_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which token each staged swap sold and bought, with absolute amounts."""
    return warehouse.swap_direction(Inputs(spark, base_dir).staged_swaps)


def classify_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """whale, exchange or standard for every staged transfer."""
    return transfers.classify_transfers(Inputs(spark, base_dir).staged_transfers)


def tag_transfer_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    """in/out relative to the tracked wallets for every staged transfer."""
    inp = Inputs(spark, base_dir)
    tracked = transfers.labelled_wallets(inp.table("address_labels"), "tracked")
    base = warehouse.fact_transfers(inp.staged_transfers).drop("direction")
    return transfers.tag_direction(base, tracked).select("transfer_id", "from_address", "to_address", "direction")


def tag_exchange_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deposits to, withdrawals from and moves between known exchange addresses."""
    inp = Inputs(spark, base_dir)
    exchanges = transfers.labelled_wallets(inp.table("address_labels"), "exchange")
    return transfers.tag_exchange(inp.fact_transfers, exchanges).select(
        "transfer_id", "from_exchange", "to_exchange", "exchange_flow"
    )


def classify_mint_burn(spark: SparkSession, base_dir: str) -> DataFrame:
    """mint, burn or transfer for every transfer fact."""
    return transfers.classify_mint_burn(Inputs(spark, base_dir).fact_transfers)


def apply_retention(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Keep the last `days` of swap facts: whole older event-date partitions are
    dropped from the stored table, and the boundary day is filtered by time."""
    inp = Inputs(spark, base_dir)
    _, path = store_fact_swaps(inp)
    cutoff = as_timestamp(as_of) - dt.timedelta(days=days)
    drop_partitions_before(spark, path, "event_date", cutoff.date())
    kept = spark.read.parquet(path)
    return kept.filter(F.col("event_date") >= F.lit(cutoff.date())).filter(
        F.col("event_timestamp") >= ts_lit(cutoff)
    ).select("swap_id", "event_timestamp", "amount_usd")


# Data tests ----------------------------------------------------------------------


def check_unique_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys repeated in the facts or dimensions."""
    inp = Inputs(spark, base_dir).share_staged()
    return quality.union_all([
        quality.check_unique(inp.fact_swaps, "swap_id", "fact_swaps"),
        quality.check_unique(inp.fact_transfers, "transfer_id", "fact_transfers"),
        quality.check_unique(inp.dim_tokens, "token_address", "dim_tokens"),
        quality.check_unique(inp.dim_wallets, "wallet_address", "dim_wallets"),
    ])


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL counts in the required columns of the facts and dimensions."""
    inp = Inputs(spark, base_dir).share_staged()
    return quality.union_all([
        quality.check_not_null(
            inp.fact_swaps, ["swap_id", "wallet_address", "amount_usd", "event_timestamp"], "fact_swaps"
        ),
        quality.check_not_null(inp.fact_transfers, ["transfer_id", "amount_usd"], "fact_transfers"),
        quality.check_not_null(inp.dim_tokens, ["token_address"], "dim_tokens"),
        quality.check_not_null(inp.dim_wallets, ["wallet_address"], "dim_wallets"),
    ])


def check_accepted_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wallet dimension rows with a segment outside the accepted values."""
    inp = Inputs(spark, base_dir)
    return quality.check_accepted_values(
        inp.dim_wallets, "segment", quality.ACCEPTED_SEGMENTS, "wallet_address"
    )


def check_no_future_swaps(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Swap facts timestamped after as_of."""
    return quality.check_no_future(Inputs(spark, base_dir).fact_swaps, as_of)


def check_non_negative_usd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Swap facts with a negative USD amount."""
    return quality.check_non_negative(Inputs(spark, base_dir).fact_swaps)


def check_wallet_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Swap-fact wallets missing from the wallet dimension."""
    inp = Inputs(spark, base_dir).share_staged()
    return quality.check_relationships(inp.fact_swaps, inp.dim_wallets)


def source_freshness(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """pass / warn / error per raw table from the age of its newest landed row."""
    inp = Inputs(spark, base_dir)
    tables = {n: inp.table(n) for n in ("raw_events", "raw_swaps", "raw_transfers")}
    return quality.source_freshness(tables, as_of)
