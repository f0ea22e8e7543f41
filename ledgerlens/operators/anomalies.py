"""Volume anomalies: rolling z-scores over hourly token volume, and what builds on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import anomaly_key, hour_bucket, is_blank, round_half_up, ts_lit
from ledgerlens.schemas import USD_SUM

SEVERITY_RANK = {"critical": 4, "high": 3, "medium": 2, "low": 1}
ANOMALY_COLUMNS = [
    "anomaly_id",
    "hour_bucket",
    "token_address",
    "actual_volume",
    "expected_volume",
    "z_score",
    "severity",
    "detected_at",
]
FLAT_STD = 1e-9


def hourly_token_volume(facts: DataFrame, as_of, hours: int = 336) -> DataFrame:
    """USD per UTC hour and token_in_address over swaps since as_of - hours; blank tokens dropped."""
    since = ts_lit(as_of) - F.expr(f"INTERVAL {int(hours)} HOURS")
    recent = facts.filter(F.col("event_timestamp") >= since).filter(~is_blank("token_in_address"))
    return recent.groupBy(
        hour_bucket("event_timestamp").alias("hour_bucket"),
        F.col("token_in_address").alias("token_address"),
    ).agg(F.sum("amount_usd").cast(USD_SUM).alias("volume"))


def rolling_zscore(hourly: DataFrame, window: int = 168) -> DataFrame:
    """Score each row against exactly the previous `window` rows of its token.

    Rows, not hours: the series is sparse. Rows with fewer earlier rows are
    not scored. The deviation uses the population standard deviation, with 0
    replaced by 1e-9. The numerator is formed in decimals (window * x - sum)
    so a flat series scores exactly 0 rather than float noise over 1e-9.
    """
    w = Window.partitionBy("token_address").orderBy("hour_bucket").rowsBetween(-window, -1)
    scored = hourly.select(
        "hour_bucket",
        "token_address",
        "volume",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.sum("volume").over(w).alias("_sum"),
        F.stddev_pop(F.col("volume").cast("double")).over(w).alias("_sd"),
    ).filter(F.col("_n") >= window)
    sd = F.when(F.col("_sd") == 0, F.lit(FLAT_STD)).otherwise(F.col("_sd"))
    numer = (F.col("volume") * F.lit(window) - F.col("_sum")).cast("double") / F.lit(float(window))
    return scored.select(
        "hour_bucket",
        "token_address",
        F.col("volume").cast("double").alias("actual_volume"),
        (F.col("_sum").cast("double") / F.lit(float(window))).alias("expected_volume"),
        (numer / sd).alias("z_score"),
    )


def severity(z) -> F.Column:
    a = F.abs(z)
    return (
        F.when(a > 3, "critical")
        .when(a > 2.5, "high")
        .when(a > 2, "medium")
        .when(a > 1.5, "low")
    )


def volume_anomalies(scores: DataFrame, as_of) -> DataFrame:
    """Rows with |z| > 1.5, graded on the unrounded |z|; z kept at 4 places."""
    flagged = scores.filter(F.abs("z_score") > 1.5)
    return flagged.select(
        anomaly_key().alias("anomaly_id"),
        "hour_bucket",
        "token_address",
        "actual_volume",
        "expected_volume",
        round_half_up("z_score", 4).alias("z_score"),
        severity(F.col("z_score")).alias("severity"),
        ts_lit(as_of).alias("detected_at"),
    )


def sustained_anomalies(anomalies: DataFrame, min_hours: int = 2) -> DataFrame:
    """Runs of anomalous hours exactly one hour apart, per token, of at least `min_hours`."""
    hour_no = (F.unix_seconds("hour_bucket") / 3600).cast("bigint")
    w = Window.partitionBy("token_address").orderBy("hour_bucket")
    rank = F.create_map(*[x for k, v in SEVERITY_RANK.items() for x in (F.lit(k), F.lit(v))])
    runs = anomalies.select(
        "token_address",
        "hour_bucket",
        F.abs("z_score").alias("abs_z"),
        rank[F.col("severity")].alias("sev_rank"),
        "severity",
        (hour_no - F.row_number().over(w)).alias("_run"),
    )
    g = runs.groupBy("token_address", "_run").agg(
        F.min("hour_bucket").alias("start_hour"),
        F.max("hour_bucket").alias("end_hour"),
        F.count(F.lit(1)).alias("hours"),
        F.max("abs_z").alias("max_abs_z"),
        F.max_by("severity", "sev_rank").alias("worst_severity"),
    )
    return g.filter(F.col("hours") >= min_hours).drop("_run")


def anomalous_swaps(facts: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Fact swaps inside flagged (hour, token) cells, with the anomaly's score and severity."""
    cells = anomalies.select(
        "hour_bucket", "token_address", F.col("z_score").alias("anomaly_score"), "severity"
    )
    swaps = facts.select(
        "swap_id",
        hour_bucket("event_timestamp").alias("hour_bucket"),
        F.col("token_in_address").alias("token_address"),
        "wallet_address",
        "amount_usd",
    )
    return swaps.join(cells, ["hour_bucket", "token_address"], "inner").select(
        "swap_id", "hour_bucket", "token_address", "wallet_address", "amount_usd", "anomaly_score", "severity"
    )


def volume_distribution(hourly: DataFrame) -> DataFrame:
    """Per token over its hourly volume rows: hours, mean, population skewness and
    excess kurtosis from central moments with divisor n; NULL when m2 is 0."""
    x = hourly.select("token_address", F.col("volume_usd").cast("double").alias("x"))
    mu = x.groupBy(F.col("token_address").alias("_tok")).agg(
        F.avg("x").alias("mu"), F.count(F.lit(1)).alias("hours")
    )
    # Null-safe join: rows without a token form a group of their own.
    d = x.join(mu, F.col("token_address").eqNullSafe(F.col("_tok"))).withColumn(
        "d", F.col("x") - F.col("mu")
    )
    m = d.groupBy("token_address").agg(
        F.first("hours").alias("hours"),
        F.first("mu").alias("mean_volume"),
        F.avg(F.col("d") * F.col("d")).alias("m2"),
        F.avg(F.pow("d", 3)).alias("m3"),
        F.avg(F.pow("d", 4)).alias("m4"),
    )
    return m.select(
        "token_address",
        F.col("hours").cast("bigint").alias("hours"),
        "mean_volume",
        F.when(F.col("m2") == 0, None).otherwise(F.col("m3") / F.pow("m2", 1.5)).alias("skewness"),
        F.when(F.col("m2") == 0, None).otherwise(F.col("m4") / (F.col("m2") * F.col("m2")) - 3).alias(
            "excess_kurtosis"
        ),
    )
