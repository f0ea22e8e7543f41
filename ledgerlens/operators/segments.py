"""Wallet segmentation: RFM over 30 days, k-means clusters, whale and bot rules."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import fractional_days, is_blank, normalize_address, round_half_up, ts_lit
from ledgerlens.operators.ranking import value_ranks

SEGMENTS = ("whale", "active_trader", "retail", "bot")
FEATURES = ("f_recency", "f_frequency", "f_volume")
STD_EPS = 1e-9


def wallet_rfm(raw_swaps: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per wallet over landed swaps since as_of - days (no staging, repeats count).

    rfm_recency is fractional days from the latest swap to as_of (negative
    for future swaps); frequency counts rows; volume sums USD with NULL as 0.
    """
    since = ts_lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    rows = raw_swaps.filter(F.col("event_timestamp") >= since).select(
        normalize_address("sender_address").alias("wallet_address"),
        "event_timestamp",
        F.coalesce(F.col("usd_value"), F.lit(0).cast("decimal(28,6)")).alias("amount"),
    ).filter(~is_blank("wallet_address"))
    g = rows.groupBy("wallet_address").agg(
        F.max("event_timestamp").alias("_last"),
        F.count(F.lit(1)).alias("rfm_frequency"),
        F.sum("amount").alias("_volume"),
        F.min("event_timestamp").alias("first_swap_at"),
        F.max("amount").alias("_max"),
    )
    return g.select(
        "wallet_address",
        fractional_days(F.col("_last"), ts_lit(as_of)).alias("rfm_recency"),
        "rfm_frequency",
        F.col("_volume").cast("double").alias("rfm_volume"),
        "first_swap_at",
        F.col("_max").cast("double").alias("max_swap_usd"),
    )


def rfm_features(rfm: DataFrame) -> DataFrame:
    """[recency, ln(1+frequency), ln(1+volume)] standardised with the population std + 1e-9.

    A volume of -1 or less has no logarithm: its f_volume is NaN and it is
    left out of the mean and deviation of the other wallets. The statistics
    are one global aggregate, read as scalar subqueries (merged into one).
    """
    raw = rfm.select(
        "wallet_address",
        F.col("rfm_recency").alias("r"),
        F.log1p(F.col("rfm_frequency").cast("double")).alias("f"),
        F.when(F.col("rfm_volume") > -1, F.log1p("rfm_volume")).alias("v"),
    )
    stats = raw.agg(
        *[F.avg(c).alias(f"mu_{c}") for c in "rfv"],
        *[F.stddev_pop(c).alias(f"sd_{c}") for c in "rfv"],
    )

    def z(c):
        mu = stats.select(f"mu_{c}").scalar()
        sd = stats.select(f"sd_{c}").scalar()
        return (F.col(c) - mu) / (sd + F.lit(STD_EPS))

    return raw.select(
        "wallet_address",
        z("r").alias("f_recency"),
        z("f").alias("f_frequency"),
        F.coalesce(z("v"), F.lit(float("nan"))).alias("f_volume"),
    )


def _blocks(points: DataFrame) -> RDD:
    """The feature arrays of many wallets at a time, as matrices with a row for each feature."""

    def packed(batches):
        for batch in batches:
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array([values.tobytes()], pa.binary())], ["block"])

    return points.mapInArrow(packed, "block binary").rdd.map(lambda row: np.frombuffer(row.block).reshape(-1, len(FEATURES)).T)


def _nearest(blocks: RDD, centres: np.ndarray) -> np.ndarray:
    """For each start and centre: number, feature sums and squared distances of the wallets nearest to it.

    `centres` holds the centres of several starts; one pass over the wallets serves them all.
    """
    starts, k, _ = centres.shape

    def sums(x):
        squares = sum((row - centres[:, :, i, None]) ** 2 for i, row in enumerate(x))
        place = (squares.argmin(1) + np.arange(starts)[:, None] * k).ravel()
        weights = (np.ones(place.size), *(np.tile(row, starts) for row in x), squares.min(1).ravel())
        return np.array([np.bincount(place, w, starts * k) for w in weights])

    return blocks.map(sums).reduce(np.add).T.reshape(starts, k, -1)


def _converge(blocks: RDD, centres: np.ndarray, tol: float, max_iter: float = float("inf")) -> tuple[np.ndarray, np.ndarray]:
    """Move the centres of all starts to the mean of their wallets until none moves farther than `tol`.

    Gives the centres and each start's sum of squared distances. A centre without wallets stays where it is.
    """
    centres, cost = centres.copy(), np.zeros(len(centres))
    moving, passes = np.arange(len(centres)), 0
    while len(moving) and passes < max_iter:
        found, old = _nearest(blocks, centres[moving]), centres[moving]
        n, used = found[..., :1], found[..., :1] > 0
        centres[moving] = np.where(used, found[..., 1:-1] / np.maximum(n, 1), old)
        cost[moving] = found[..., -1].sum(1)
        step = np.subtract(centres[moving], old, out=np.zeros_like(old), where=used)
        moving, passes = moving[np.sqrt((step**2).sum(2)).max(1) > tol], passes + 1
    return centres, cost


def cluster_wallets(features: DataFrame, k: int = 4, seed: int = 42, restarts: int = 10,
                    max_iter: int = 100) -> DataFrame:
    """K-means on the three features, best of `restarts` starts by cost.

    Clusters are numbered by descending f_volume of their centre, so id 1 is
    the second-highest volume cluster. Fewer than k wallets give no rows;
    wallets with a NaN feature cannot be placed and get a NULL cluster. MLlib
    chooses the first centres of each start (k-means||). All starts then move
    together, so ten of them read the wallets as often as the slowest one. The
    best goes on until it converges, so each centre is the mean of its wallets
    and each wallet is nearest its own centre.
    """
    spark = features.sparkSession
    # MLlib takes arrays that cannot hold nulls.
    features = features.select("wallet_address", *[F.coalesce(c, F.lit(float("nan"))).alias(c) for c in FEATURES])
    unplaced = F.isnan("f_recency") | F.isnan("f_frequency") | F.isnan("f_volume")
    points = features.filter(~unplaced).select(F.array(*FEATURES).alias("features")).persist()
    blocks = _blocks(points).persist()
    try:
        if points.count() < k:
            return spark.createDataFrame([], "wallet_address string, cluster_id int, centre_distance double")

        def first_centres(i):
            found = KMeans(k=k, seed=seed + i, maxIter=0, initMode="k-means||").fit(points).clusterCenters()
            return np.array([*found, *[[np.inf] * len(FEATURES)] * (k - len(found))])  # fewer distinct wallets than k

        # The starts are independent Spark jobs over the cached features;
        # submitting them from threads lets the scheduler run them side by side.
        with ThreadPoolExecutor(max_workers=min(restarts, 8)) as pool:
            starts = np.array(list(pool.map(first_centres, range(restarts))))
        centres, cost = _converge(blocks, starts, 1e-4, max_iter)
        centres = _converge(blocks, centres[[cost.argmin()]], 1e-10)[0][0]
    finally:
        blocks.unpersist()
        points.unpersist()
    centres = [c for c in centres.tolist() if np.isfinite(c).all()]
    rank = {old: new for new, old in enumerate(sorted(range(len(centres)), key=lambda i: -centres[i][2]))}

    def squares(centre):
        return sum((F.col(c) - F.lit(x)) * (F.col(c) - F.lit(x)) for c, x in zip(FEATURES, centre))

    nearest = F.array_min(F.array(*[
        F.struct(squares(c).alias("d"), F.lit(i).alias("i"), F.lit(rank[i]).alias("id")) for i, c in enumerate(centres)
    ]))
    placed = features.select("wallet_address", F.when(~unplaced, nearest).alias("near"))
    return placed.select(
        "wallet_address", F.col("near.id").alias("cluster_id"), F.sqrt("near.d").alias("centre_distance")
    )


def whale_wallets(rfm: DataFrame, share: float = 0.01, large_swap_usd: float = 50_000) -> DataFrame:
    """Top max(1, floor(n * share)) wallets by volume (ties by address) plus any
    wallet with one swap of at least `large_swap_usd`.

    The k-th largest volume is found from exact distributed ranks, so no
    single task sorts all wallets; only wallets tied at that volume are
    ordered by address.
    """
    ranks = value_ranks(rfm, [], "rfm_volume")
    k = F.greatest(F.lit(1), F.floor(F.col("n") * F.lit(share))).cast("bigint")
    above = F.col("n") - F.col("below") - F.col("cnt")  # wallets with a larger volume
    # Exactly one distinct volume holds the k-th largest wallet: the cut, and
    # how many of the wallets tied at it are taken. Both are scalar subqueries.
    cut = ranks.filter((above < k) & (k <= F.col("n") - F.col("below"))).select(
        F.col("rfm_volume").alias("_cut"), (k - above).alias("_take")
    )
    cut_volume = cut.select("_cut").scalar()
    take = cut.select("_take").scalar()
    tie_rank = F.row_number().over(Window.partitionBy("rfm_volume").orderBy("wallet_address"))
    at_cut = rfm.filter(F.col("rfm_volume") == cut_volume).withColumn("_r", tie_rank).filter(
        F.col("_r") <= take
    ).select("wallet_address")
    top = rfm.filter(F.col("rfm_volume") > cut_volume).select("wallet_address").unionByName(at_cut)
    top = top.withColumn("top_volume", F.lit(True))
    flagged = rfm.join(top, "wallet_address", "left").select(
        "wallet_address",
        F.coalesce(F.col("top_volume"), F.lit(False)).alias("top_volume"),
        (F.col("max_swap_usd") >= F.lit(large_swap_usd)).alias("large_swap"),
        "rfm_volume",
    )
    return flagged.filter(F.col("top_volume") | F.col("large_swap"))


def bot_wallets(rfm: DataFrame, as_of, min_per_day: float = 50, max_avg_usd: float = 100) -> DataFrame:
    """Wallets with >= 50 swaps a day since their first swap and a mean swap under 100 USD."""
    active = F.greatest(F.lit(0.1), fractional_days(F.col("first_swap_at"), ts_lit(as_of)))
    out = rfm.select(
        "wallet_address",
        (F.col("rfm_frequency") / active).alias("swaps_per_day"),
        (F.col("rfm_volume") / F.col("rfm_frequency")).alias("avg_size"),
    )
    return out.filter((F.col("swaps_per_day") >= min_per_day) & (F.col("avg_size") < max_avg_usd))


def wallet_segments(rfm: DataFrame, bots: DataFrame, whales: DataFrame, clusters: DataFrame,
                    as_of, min_wallets: int = 4) -> DataFrame:
    """bot, then whale, then active_trader (cluster 1, or >= 10 swaps and >= 10,000 USD), else retail."""
    b = bots.select("wallet_address", F.lit(True).alias("_bot"))
    w = whales.select("wallet_address", F.lit(True).alias("_whale"))
    c = clusters.select("wallet_address", "cluster_id")
    # Fewer than `min_wallets` wallets give no rows; the count is a one-row aggregate.
    n = rfm.select(F.count(F.lit(1))).scalar()
    counted = rfm.filter(n >= F.lit(min_wallets))
    j = counted.join(b, "wallet_address", "left").join(w, "wallet_address", "left").join(c, "wallet_address", "left")
    seg = (
        F.when(F.col("_bot"), "bot")
        .when(F.col("_whale"), "whale")
        .when(
            (F.col("cluster_id") == 1)
            | ((F.col("rfm_frequency") >= 10) & (F.col("rfm_volume") >= 10_000)),
            "active_trader",
        )
        .otherwise("retail")
    )
    return j.select(
        "wallet_address",
        seg.alias("segment"),
        "cluster_id",
        round_half_up("rfm_recency", 4).alias("rfm_recency"),
        "rfm_frequency",
        round_half_up("rfm_volume", 2).alias("rfm_volume"),
        ts_lit(as_of).alias("computed_at"),
    )


def wallet_cadence(facts: DataFrame) -> DataFrame:
    """Per wallet: swaps, distinct active UTC dates, swaps per active day, first and last swap."""
    g = facts.groupBy("wallet_address").agg(
        F.count(F.lit(1)).alias("total_swaps"),
        F.count_distinct(F.to_date("event_timestamp")).alias("active_days"),
        F.min("event_timestamp").alias("first_swap_at"),
        F.max("event_timestamp").alias("last_swap_at"),
    )
    return g.select(
        "wallet_address",
        "total_swaps",
        "active_days",
        (F.col("total_swaps") / F.col("active_days")).alias("swaps_per_active_day"),
        "first_swap_at",
        "last_swap_at",
    )


def apply_segments(dim_wallets: DataFrame, segments: DataFrame, features: DataFrame) -> DataFrame:
    """Write segment and RFM score back onto the wallet dimension.

    segment is the wallet's segment, 'retail' without one; rfm_score is
    f_frequency + f_volume - f_recency, NULL without features.
    """
    s = segments.select("wallet_address", F.col("segment").alias("_seg"))
    f = features.select(
        "wallet_address",
        (F.col("f_frequency") + F.col("f_volume") - F.col("f_recency")).alias("_score"),
    )
    j = dim_wallets.join(s, "wallet_address", "left").join(f, "wallet_address", "left")
    return j.withColumn("segment", F.coalesce(F.col("_seg"), F.lit("retail"))).withColumn(
        "rfm_score", F.col("_score")
    ).drop("_seg", "_score")
