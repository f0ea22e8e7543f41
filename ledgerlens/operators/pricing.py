"""Prices: payload parsing, latest price per token and as-of pricing at event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import normalize_address, to_usd, whole_seconds_between
from ledgerlens.schemas import PRICE

FRESH_SECONDS = 300
QUOTE_COLUMNS = ["token_address", "coingecko_id", "price_usd", "fetched_at", "source"]


def parse_price_payloads(payloads: DataFrame, registry: DataFrame) -> DataFrame:
    """One quote per registry token found in each payload body.

    A body is a JSON object from price id to an object with a numeric `usd`.
    Unreadable bodies, non-numeric or non-positive prices and unregistered
    ids yield nothing. Prices are rounded half up to 12 places.
    """
    entries = payloads.select(
        "fetched_at", F.explode(F.from_json("body", "map<string,string>")).alias("price_id", "entry")
    )
    ids = registry.filter(F.col("coingecko_id").isNotNull()).select(
        "token_address", F.col("coingecko_id").alias("price_id")
    )
    j = entries.join(ids, "price_id")
    as_double = F.from_json("entry", "struct<usd: double>").usd
    as_decimal = F.from_json("entry", "struct<usd: decimal(38,18)>").usd
    priced = j.select(
        "token_address",
        "fetched_at",
        F.col("price_id").alias("coingecko_id"),
        # A JSON number parses as a double; a quoted number does not.
        F.when(as_double.isNotNull(), as_decimal).alias("_usd"),
    ).filter(F.col("_usd") > 0)
    quotes = priced.select(
        "token_address", "fetched_at", "coingecko_id",
        F.round("_usd", 12).cast(PRICE).alias("price_usd"), F.lit("payload").alias("source"),
    )
    return quotes.groupBy("token_address", "fetched_at").agg(
        F.max_by("coingecko_id", "price_usd").alias("coingecko_id"),
        F.max("price_usd").alias("price_usd"),
        F.first("source").alias("source"),
    ).select("token_address", "fetched_at", "coingecko_id", "price_usd", "source")


def latest_prices(quotes: DataFrame, positive_only: bool = False) -> DataFrame:
    """One row per normalised token: the quote with the latest fetched_at (largest price on ties).

    Quotes without a price are ignored (and non-positive ones with
    `positive_only`). max_by over (time, price) is a mergeable aggregate, so
    the result does not depend on batch order, and it is partially
    aggregated before the shuffle.
    """
    q = quotes.withColumn("token_address", normalize_address("token_address")).filter(
        F.col("price_usd").isNotNull()
    )
    if positive_only:
        q = q.filter(F.col("price_usd") > 0)
    # Full ties (same time and price) are broken by source, then price id, so
    # the pick never depends on the order rows arrive in.
    order = F.struct(
        "fetched_at", "price_usd", F.coalesce(F.col("source"), F.lit("")), F.col("coingecko_id")
    )
    best = q.groupBy("token_address").agg(
        F.max_by(F.struct(*[c for c in QUOTE_COLUMNS if c != "token_address"]), order).alias("q")
    )
    return best.select("token_address", "q.*").select(*QUOTE_COLUMNS)


def upsert_latest_prices(current: DataFrame | None, quotes: DataFrame) -> DataFrame:
    """Merge new quotes into the current price table; the newest quote per token wins."""
    both = quotes.select(*QUOTE_COLUMNS)
    if current is not None:
        both = current.select(*QUOTE_COLUMNS).unionByName(both)
    return latest_prices(both)


def sold_leg(swaps: DataFrame) -> DataFrame:
    """Add sold_token and sold_amount: the positive leg is sold (token1 when amount0 < 0)."""
    neg0 = F.col("amount0") < 0
    return swaps.withColumns({
        "sold_token": F.when(neg0, F.col("token1_address")).otherwise(F.col("token0_address")),
        "sold_amount": F.abs(F.when(neg0, F.col("amount1")).otherwise(F.col("amount0"))),
    })


def price_as_of(events: DataFrame, quotes: DataFrame, token: str, ts: str,
                fresh_seconds: int = FRESH_SECONDS) -> DataFrame:
    """As-of join: attach to each event the latest positive quote of `token` at or before `ts`.

    A quote is valid until the token's next one. These closed intervals are cut
    into UTC hours, and events join them on (token, hour) plus the interval
    condition, so a token with most of the traffic is spread over its hours.
    The last quote of each token has no end and is not cut: it is one row per
    token, joined to the events from its time on, however late they are. No
    window runs over the events, and they are read once. Ties on fetched_at
    take the largest price.
    Adds quote_fetched_at, quote_price, quote_age_seconds and is_fresh.
    """
    history = (
        quotes.select(normalize_address("token_address").alias("_token"), "fetched_at", "price_usd")
        .filter(F.col("price_usd") > 0)
        .groupBy("_token", "fetched_at")
        .agg(F.max("price_usd").alias("price"))
    )
    following = F.lead("fetched_at").over(Window.partitionBy("_token").orderBy("fetched_at"))
    spans = history.select("_token", F.struct("fetched_at", "price").alias("_quote"), following.alias("_until"))
    hours = F.sequence(
        F.date_trunc("hour", "_quote.fetched_at"),
        F.date_trunc("hour", F.col("_until") - F.expr("INTERVAL 1 MICROSECOND")),
        F.expr("INTERVAL 1 HOUR"),
    )
    closed = spans.filter("_until IS NOT NULL").withColumn("_hour", F.explode(hours)).alias("closed")
    last = spans.filter("_until IS NULL").alias("last")
    time = F.col(f"event.{ts}")
    within = (
        (F.col(f"event.{token}") == F.col("closed._token"))
        & (F.date_trunc("hour", time) == F.col("closed._hour"))
        & (F.col("closed._quote.fetched_at") <= time)
        & (time < F.col("closed._until"))
    )
    since = (F.col(f"event.{token}") == F.col("last._token")) & (F.col("last._quote.fetched_at") <= time)
    quote = F.coalesce("last._quote", "closed._quote")
    out = (
        events.alias("event").join(closed, within, "left").join(last, since, "left")
        .select("event.*", quote.fetched_at.alias("quote_fetched_at"), quote.price.alias("quote_price"))
    )
    age = whole_seconds_between(F.col("quote_fetched_at"), F.col(ts))
    return out.withColumns({
        "quote_age_seconds": age,
        "is_fresh": F.when(F.col("quote_fetched_at").isNotNull(), age < F.lit(fresh_seconds)),
    })


def price_swaps_as_of(staged_swaps: DataFrame, quotes: DataFrame) -> DataFrame:
    """Price each staged swap from the latest earlier quote of its sold token."""
    from ledgerlens.functions import event_key

    s = sold_leg(staged_swaps).select(
        event_key().alias("swap_id"), "sold_token", "sold_amount", "event_timestamp"
    )
    priced = price_as_of(s, quotes, "sold_token", "event_timestamp")
    return priced.select(
        "swap_id", "sold_token", "sold_amount", "quote_fetched_at",
        to_usd(F.col("sold_amount"), F.col("quote_price")).alias("usd_as_of"),
        "quote_age_seconds", "is_fresh",
    )
