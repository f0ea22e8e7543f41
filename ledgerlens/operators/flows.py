"""Hourly token flows from large transfers, and what is derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import hour_bucket, is_blank, ts_lit
from ledgerlens.schemas import USD_SUM

FLOW_COLUMNS = [
    "hour_bucket",
    "token_address",
    "inflow_usd",
    "outflow_usd",
    "net_flow_usd",
    "unique_senders",
    "unique_receivers",
    "flow_direction",
]
NEUTRAL_BAND = 1000


def token_flows(fact_transfers: DataFrame, as_of, hours: int = 336) -> DataFrame:
    """Per UTC hour and token over transfers since as_of - hours (no upper bound).

    Only a direction equal to 'in' after lower-casing is inflow; everything
    else, NULL and 'unknown' included, is outflow. Net above +1000 is
    accumulation, below -1000 distribution, else neutral.
    """
    since = ts_lit(as_of) - F.expr(f"INTERVAL {int(hours)} HOURS")
    recent = fact_transfers.filter(F.col("event_timestamp") >= since).filter(~is_blank("token_address"))
    is_in = F.lower(F.col("direction")) == F.lit("in")
    zero = F.lit(0).cast("decimal(28,6)")
    g = recent.groupBy(
        hour_bucket("event_timestamp").alias("hour_bucket"), "token_address"
    ).agg(
        F.sum(F.when(is_in, F.col("amount_usd")).otherwise(zero)).cast(USD_SUM).alias("inflow_usd"),
        F.sum(F.when(is_in, zero).otherwise(F.col("amount_usd"))).cast(USD_SUM).alias("outflow_usd"),
        F.count_distinct(F.coalesce(F.col("from_address"), F.lit(""))).alias("unique_senders"),
        F.count_distinct(F.coalesce(F.col("to_address"), F.lit(""))).alias("unique_receivers"),
    )
    net = (F.col("inflow_usd") - F.col("outflow_usd")).cast(USD_SUM)
    return g.withColumn("net_flow_usd", net).withColumn(
        "flow_direction",
        F.when(F.col("net_flow_usd") > NEUTRAL_BAND, "accumulation")
        .when(F.col("net_flow_usd") < -NEUTRAL_BAND, "distribution")
        .otherwise("neutral"),
    ).select(*FLOW_COLUMNS)


def token_flow_trend(flows: DataFrame, hours: int = 168) -> DataFrame:
    """Per token, averages over its rows with hour in [h - (hours-1) h, h].

    The window is per token over hourly rows, so it holds at most the
    look-back's hours for one token.
    """
    w = (
        Window.partitionBy("token_address")
        .orderBy(F.unix_seconds("hour_bucket"))
        .rangeBetween(-(hours - 1) * 3600, 0)
    )
    return flows.select(
        "hour_bucket",
        "token_address",
        F.count(F.lit(1)).over(w).alias("hours_in_window"),
        F.avg(F.col("inflow_usd").cast("double")).over(w).alias("avg_inflow_usd"),
        F.avg(F.col("outflow_usd").cast("double")).over(w).alias("avg_outflow_usd"),
        F.avg(F.col("net_flow_usd").cast("double")).over(w).alias("avg_net_flow_usd"),
    )


def latest_flows_per_token(flows: DataFrame, n: int = 5, newest_rows: int = 168) -> DataFrame:
    """Newest `n` rows per token among the newest `newest_rows` flow rows."""
    newest = flows.orderBy(F.col("hour_bucket").desc(), F.col("token_address").asc()).limit(newest_rows)
    w = Window.partitionBy("token_address").orderBy(F.col("hour_bucket").desc())
    return (
        newest.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= n)
        .select("hour_bucket", "token_address", "net_flow_usd", "flow_direction")
    )


def token_flow_correlation(flows: DataFrame) -> DataFrame:
    """Pearson correlation of hourly net flow for every token pair (token_a < token_b).

    Over the hours both tokens have a row; pairs with fewer than 2 such hours
    are dropped; NULL when either series is constant over them. Tokens meet in
    a join on the hour, and each task reduces its pairs to running moments, so
    the second shuffle carries one row per pair and task. Flows are first centred on each
    token's mean, which changes no correlation, so large ones do not cancel out.
    """
    hours = flows.select("hour_bucket", "token_address", F.col("net_flow_usd").cast("double").alias("flow"))
    means = hours.groupBy("token_address").agg(F.avg("flow").alias("mean"))
    hours = hours.join(means, "token_address").select("hour_bucket", "token_address", (F.col("flow") - F.col("mean")).alias("flow"))
    a = hours.withColumnsRenamed({"token_address": "token_a", "flow": "x"})
    b = hours.withColumnsRenamed({"token_address": "token_b", "flow": "y"})
    spread = F.stddev_pop("x") * F.stddev_pop("y")
    constant = (F.min("x") == F.max("x")) | (F.min("y") == F.max("y"))
    corr = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.try_divide(F.covar_pop("x", "y"), spread)))
    return (
        a.join(b, "hour_bucket")
        .filter("token_a < token_b")
        .groupBy("token_a", "token_b")
        .agg(F.count("*").alias("common_hours"), F.when(~constant, corr).alias("correlation"))
        .filter("common_hours >= 2")
    )
