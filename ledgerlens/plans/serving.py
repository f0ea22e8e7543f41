"""Serving jobs: pages, searches, headline numbers, chart series and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import rollups, segments, serving
from ledgerlens.plans import analyses
from ledgerlens.plans.context import AS_OF, Inputs
from ledgerlens.sources.sinks import export_csv, replace_snapshot

SWAP_PAGE_COLUMNS = [
    "swap_id", "tx_hash", "wallet_address", "token_in_address", "token_out_address",
    "amount_in", "amount_out", "amount_usd", "event_timestamp", "is_whale", "wallet_segment",
]


def list_swaps(spark: SparkSession, base_dir: str, token=None, wallet=None, limit: int = 100,
               offset: int = 0) -> DataFrame:
    """A page of swap facts, newest first, optionally by token (either leg) and wallet."""
    facts = Inputs(spark, base_dir).fact_swaps
    return serving.list_swaps(facts, token, wallet, limit, offset).select(*SWAP_PAGE_COLUMNS)


def list_swaps_by_size(spark: SparkSession, base_dir: str, min_usd=None, max_usd=None, token=None,
                       wallet=None, limit: int = 100, offset: int = 0) -> DataFrame:
    """A page of swap facts within a USD size range, newest first."""
    facts = Inputs(spark, base_dir).fact_swaps
    page = serving.list_swaps(facts, token, wallet, limit, offset, min_usd=min_usd, max_usd=max_usd)
    return page.select("swap_id", "wallet_address", "token_in_address", "amount_usd", "event_timestamp")


def list_raw_swaps(spark: SparkSession, base_dir: str, token=None, wallet=None, limit: int = 100,
                   offset: int = 0) -> DataFrame:
    """A page of landed swaps as stored, newest first, unpriced rows kept."""
    return serving.list_raw_swaps(Inputs(spark, base_dir).raw_swaps, token, wallet, limit, offset)


def list_raw_volume(spark: SparkSession, base_dir: str, token=None, limit: int = 168) -> DataFrame:
    """Hourly volume computed on the fly from landed swaps, newest first."""
    return serving.list_raw_volume(Inputs(spark, base_dir).raw_swaps, token, limit)


def list_volume(spark: SparkSession, base_dir: str, token=None, limit: int = 168) -> DataFrame:
    """The newest hourly volume rows, optionally for one token."""
    hourly = rollups.hourly_volume(Inputs(spark, base_dir).fact_swaps)
    return serving.list_volume(hourly, token, limit)


def list_token_flows(spark: SparkSession, base_dir: str, token=None, limit: int = 168) -> DataFrame:
    """The newest hourly token flow rows, optionally for one token."""
    flows = analyses.token_flows_frame(Inputs(spark, base_dir))
    return serving.list_token_flows(flows, token, limit)


def list_anomalies(spark: SparkSession, base_dir: str, severity=None, token=None, limit: int = 50,
                   offset: int = 0) -> DataFrame:
    """A page of volume anomalies, newest detection first."""
    found = analyses.volume_anomalies_frame(Inputs(spark, base_dir))
    return serving.list_anomalies(found, severity, token, limit, offset)


def _segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.wallet_segments_frame(Inputs(spark, base_dir))


def list_wallets(spark: SparkSession, base_dir: str, segment=None, limit: int = 100, offset: int = 0) -> DataFrame:
    """A page of segmented wallets by 30-day volume."""
    return serving.list_wallets(_segments(spark, base_dir), segment, limit, offset)


def wallets_by_recency(spark: SparkSession, base_dir: str, segment=None, limit: int = 100,
                       offset: int = 0) -> DataFrame:
    """A page of segmented wallets, most recently active first."""
    return serving.list_wallets(_segments(spark, base_dir), segment, limit, offset, by_recency=True)


def search_wallets(spark: SparkSession, base_dir: str, text: str = "") -> DataFrame:
    """Segmented wallets whose address contains `text`, ignoring case."""
    return serving.search_wallets(_segments(spark, base_dir), text)


def volume_trend(spark: SparkSession, base_dir: str, limit: int = 24) -> DataFrame:
    """Total USD per hour over the newest `limit` hourly rollup rows, oldest first."""
    hourly = rollups.hourly_volume(Inputs(spark, base_dir).fact_swaps)
    return serving.volume_trend(hourly, limit)


def data_freshness(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Latest landed event time and whole seconds since then."""
    return serving.data_freshness(Inputs(spark, base_dir).table("raw_events"), as_of)


def summary_stats(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """All-time volume and swaps, latest day's wallets and the anomaly count."""
    inp = Inputs(spark, base_dir)
    health = analyses.protocol_health_frame(inp)
    found = analyses.volume_anomalies_frame(inp, as_of)
    # Without a day of health the raw swaps give the headline numbers.
    return serving.summary_stats(None if inp.fact_swaps.isEmpty() else health, found, inp.raw_swaps)


def before_after(spark: SparkSession, base_dir: str, event_time="2025-04-01 00:00:00",
                 span_days: float = 7) -> DataFrame:
    """Each token's swap activity in equal spans before and after a protocol event."""
    return rollups.before_after(Inputs(spark, base_dir).fact_swaps, event_time, span_days)


def apply_segments(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Write segments and RFM scores back onto the wallet dimension (rewritten in full)."""
    inp = Inputs(spark, base_dir).share_staged()
    rfm = analyses.wallet_rfm_frame(inp, as_of)
    feats = segments.rfm_features(rfm)
    segs = analyses.wallet_segments_frame(inp, as_of)
    updated = segments.apply_segments(inp.dim_wallets, segs, feats)
    stored, _ = replace_snapshot(updated, inp.run_folder("dim_wallets"))
    inp.release()
    return stored.select("wallet_address", "total_swaps", "segment", "rfm_score")


def export_wallets_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wallet segments as a CSV download, in list order."""
    inp = Inputs(spark, base_dir)
    segs = analyses.wallet_segments_frame(inp)
    order = [F.col("rfm_volume").desc_nulls_last(), F.col("wallet_address").asc()]
    written = export_csv(segs.orderBy(*order), inp.run_folder("export_wallets"), serving.SEGMENT_PAGE_COLUMNS)
    # Files are read back in any order.
    return written.orderBy(*order)


def export_anomalies_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume anomalies as a CSV download."""
    inp = Inputs(spark, base_dir)
    cols = ["hour_bucket", "token_address", "actual_volume", "expected_volume", "z_score", "severity"]
    return export_csv(analyses.volume_anomalies_frame(inp), inp.run_folder("export_anomalies"), cols)


def export_flows_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token flows as a CSV download."""
    inp = Inputs(spark, base_dir)
    cols = ["hour_bucket", "token_address", "inflow_usd", "outflow_usd", "net_flow_usd", "flow_direction"]
    return export_csv(analyses.token_flows_frame(inp), inp.run_folder("export_flows"), cols)
