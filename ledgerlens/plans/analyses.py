"""Analysis jobs: health, flows, anomalies and wallet segments, each published as a snapshot."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import anomalies, flows, health, rollups, segments
from ledgerlens.plans.context import AS_OF, Inputs
from ledgerlens.sources.sinks import replace_snapshot

#: All that the health and anomaly analyses read of the swap facts.
ANALYSED = ("event_timestamp", "wallet_address", "token_in_address", "amount_usd")


# Protocol health -----------------------------------------------------------------


def daily_gini(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily Gini coefficient of per-wallet swap volume."""
    return health.daily_gini(Inputs(spark, base_dir).fact_swaps).drop("gini")


def daily_whale_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each day's volume from swaps of at least 50,000 USD."""
    return health.daily_whale_share(Inputs(spark, base_dir).fact_swaps)


def protocol_health_frame(inp: Inputs, store: str | None = None) -> DataFrame:
    """The health table published in `store`, or a new one if there is none.

    Health reads the facts in several branches (median, Gini, totals), so they are built once.
    """
    published = inp.published("protocol_health", store)
    if published is not None:
        return published
    return health.protocol_health(inp.share_facts(*ANALYSED).fact_swaps).select(*health.HEALTH_COLUMNS)


def protocol_health(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Daily protocol health with its 0-100 score; replaces the health table in full."""
    inp = Inputs(spark, base_dir)
    stored, _ = replace_snapshot(protocol_health_frame(inp), inp.target("protocol_health", store))
    inp.release()
    return stored


def health_trend(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Seven-calendar-day moving averages of the health metrics."""
    return health.health_trend(protocol_health_frame(Inputs(spark, base_dir), store))


def health_alerts(spark: SparkSession, base_dir: str, drop: float = 15, store: str | None = None) -> DataFrame:
    """Days whose health score fell by more than `drop` from the previous day."""
    return health.health_alerts(protocol_health_frame(Inputs(spark, base_dir), store), drop)


def list_protocol_health(spark: SparkSession, base_dir: str, limit: int = 30, store: str | None = None) -> DataFrame:
    """The newest `limit` days of protocol health (1 to 90)."""
    from ledgerlens.operators.serving import check_limit

    check_limit(limit, 90)
    h = protocol_health_frame(Inputs(spark, base_dir), store)
    return h.orderBy(F.col("date_bucket").desc()).limit(limit)


# Token flows ---------------------------------------------------------------------


def token_flows_frame(inp: Inputs, as_of=AS_OF, hours: int = 336) -> DataFrame:
    return flows.token_flows(inp.fact_transfers, as_of, hours)


def token_flows(spark: SparkSession, base_dir: str, as_of=AS_OF, hours: int = 336, store: str | None = None) -> DataFrame:
    """Hourly token in/out/net flow over the look-back; replaces the flow table in full."""
    inp = Inputs(spark, base_dir)
    stored, _ = replace_snapshot(token_flows_frame(inp, as_of, hours), inp.target("token_flows", store))
    return stored


def token_flow_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day (168-hour) moving averages of each token's flows."""
    return flows.token_flow_trend(token_flows_frame(Inputs(spark, base_dir)))


def token_flow_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of hourly net flow for every token pair."""
    return flows.token_flow_correlation(token_flows_frame(Inputs(spark, base_dir)))


def latest_flows_per_token(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Heat-map input: newest `n` flow rows per token among the newest 168 rows."""
    return flows.latest_flows_per_token(token_flows_frame(Inputs(spark, base_dir)), n)


# Volume anomalies ----------------------------------------------------------------


def volume_zscores_frame(inp: Inputs, as_of=AS_OF, hours: int = 336, window: int = 168) -> DataFrame:
    hourly = anomalies.hourly_token_volume(inp.fact_swaps, as_of, hours)
    return anomalies.rolling_zscore(hourly, window)


def volume_zscores(spark: SparkSession, base_dir: str, as_of=AS_OF, hours: int = 336,
                   window: int = 168) -> DataFrame:
    """z-score of each token-hour's volume against its previous `window` hourly rows."""
    return volume_zscores_frame(Inputs(spark, base_dir), as_of, hours, window)


def volume_anomalies_frame(inp: Inputs, as_of=AS_OF) -> DataFrame:
    return anomalies.volume_anomalies(volume_zscores_frame(inp, as_of), as_of).select(
        *anomalies.ANOMALY_COLUMNS
    )


def volume_anomalies(spark: SparkSession, base_dir: str, as_of=AS_OF, store: str | None = None) -> DataFrame:
    """Token-hours with |z| > 1.5 graded by severity; replaces the anomaly table in full."""
    inp = Inputs(spark, base_dir)
    stored, _ = replace_snapshot(volume_anomalies_frame(inp, as_of), inp.target("volume_anomalies", store))
    return stored


def sustained_anomalies(spark: SparkSession, base_dir: str, min_hours: int = 2) -> DataFrame:
    """Runs of consecutive anomalous hours of one token as single events."""
    return anomalies.sustained_anomalies(volume_anomalies_frame(Inputs(spark, base_dir)), min_hours)


def anomalous_swaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Swaps inside flagged token-hours, with the anomaly score filled in."""
    inp = Inputs(spark, base_dir)
    return anomalies.anomalous_swaps(inp.fact_swaps, volume_anomalies_frame(inp))


def volume_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, skewness and excess kurtosis of each token's hourly volume."""
    return anomalies.volume_distribution(rollups.hourly_volume(Inputs(spark, base_dir).fact_swaps))


# Wallet segments -----------------------------------------------------------------


def wallet_rfm_frame(inp: Inputs, as_of=AS_OF, days: int = 30) -> DataFrame:
    return segments.wallet_rfm(inp.raw_swaps, as_of, days)


def wallet_rfm(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Per-wallet recency, frequency and volume over the last `days` of landed swaps."""
    return wallet_rfm_frame(Inputs(spark, base_dir), as_of, days)


def rfm_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardised RFM feature vectors per wallet."""
    return segments.rfm_features(wallet_rfm_frame(Inputs(spark, base_dir)))


def cluster_wallets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four k-means behaviour clusters over the standardised RFM features."""
    return segments.cluster_wallets(segments.rfm_features(wallet_rfm_frame(Inputs(spark, base_dir))))


def whale_wallets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 1% of wallets by 30-day volume plus wallets with a swap of 50,000 USD or more."""
    return segments.whale_wallets(wallet_rfm_frame(Inputs(spark, base_dir)))


def bot_wallets(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Wallets with at least 50 swaps a day and a mean swap under 100 USD."""
    return segments.bot_wallets(wallet_rfm_frame(Inputs(spark, base_dir), as_of), as_of)


def wallet_segments_frame(inp: Inputs, as_of=AS_OF) -> DataFrame:
    # Features, clusters, bot and whale rules all read the RFM table: one row
    # per wallet, written once instead of re-aggregating the raw swaps per branch.
    rfm = inp.written(wallet_rfm_frame(inp, as_of), "wallet_rfm")
    feats = segments.rfm_features(rfm)
    clusters = segments.cluster_wallets(feats)
    return segments.wallet_segments(
        rfm, segments.bot_wallets(rfm, as_of), segments.whale_wallets(rfm), clusters, as_of
    )


def wallet_segments(spark: SparkSession, base_dir: str, as_of=AS_OF, store: str | None = None) -> DataFrame:
    """Segment every active wallet; replaces the wallet segment table in full."""
    inp = Inputs(spark, base_dir)
    stored, _ = replace_snapshot(wallet_segments_frame(inp, as_of), inp.target("wallet_segments", store))
    inp.release()
    return stored


def wallet_cadence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active days and swaps per active day for every wallet."""
    return segments.wallet_cadence(Inputs(spark, base_dir).fact_swaps)


# Scheduled run ---------------------------------------------------------------------

RESULT_VIEWS = ("wallet_segments", "volume_anomalies", "token_flows", "protocol_health")


def run_analyses(spark: SparkSession, base_dir: str, as_of=AS_OF, skip_empty: bool = False,
                 store: str | None = None) -> DataFrame:
    """Rebuild and publish the four analysis snapshots; one failure does not stop the others.

    Each result replaces its table in full (an empty result empties it unless
    `skip_empty`) and is exposed to SQL as a temporary view of its name.
    Returns one row per result: its row count and whether it was published.
    """
    inp = Inputs(spark, base_dir)
    report = publish_analyses(inp, store or inp.run_folder("analyses"), as_of, skip_empty)
    inp.release()
    return spark.createDataFrame(report, "result string, row_count bigint, published boolean")


def publish_analyses(inp: Inputs, folder: str, as_of=AS_OF, skip_empty: bool = False) -> list[tuple[str, int | None, bool]]:
    """Replace each analysis in `folder`; its name, row count (None if it failed) and whether it was published."""
    builders = {
        "wallet_segments": lambda: wallet_segments_frame(inp, as_of),
        "volume_anomalies": lambda: volume_anomalies_frame(inp.share_facts(*ANALYSED), as_of),
        "token_flows": lambda: token_flows_frame(inp, as_of),
        "protocol_health": lambda: protocol_health_frame(inp),
    }
    report = []
    for name in RESULT_VIEWS:
        try:
            stored, published = replace_snapshot(builders[name](), f"{folder}/{name}", skip_empty=skip_empty)
            if published:
                stored.createOrReplaceTempView(name)
            report.append((name, stored.count() if published else 0, published))
        except Exception:  # one analysis failing must not skip the rest
            logging.getLogger(__name__).exception("analysis %s failed", name)
            report.append((name, None, False))
    return report
