"""Hand-worked cases at the edges of each rule, on small frames built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import abi
from ledgerlens.operators import (
    anomalies, flows, ingest, pricing, ranking, segments, staging, transfers,
)

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 4, 1, 12, 0, tzinfo=UTC)


def word(n: int) -> str:
    return format(n % (1 << 256), "064x")


def test_decode_words_exact_and_overflow(spark):
    rows = [(word(10**38 - 1),), (word(2**256 - 1),), (word(-(10**38 - 1)),), (word(-(10**38)),), (word(-5),)]
    df = spark.createDataFrame(rows, "w string")
    got = df.select(abi.uint_word("w").alias("u"), abi.int_word("w").alias("i")).collect()
    assert got[0].u == Decimal(10**38 - 1)
    assert got[1].u is None and got[1].i == Decimal(-1)
    assert got[2].i == Decimal(-(10**38 - 1))
    assert got[3].i is None
    assert got[4].i == Decimal(-5) and got[4].u is None


def _swap_log(a0, a1, address="0xpool", block=1):
    data = "0x" + word(a0) + word(a1) + word(2**96) + word(10**18) + word(-200)
    topics = [ingest_topic("Swap"), "0x" + "0" * 24 + "1" * 40, "0x" + "0" * 24 + "2" * 40]
    return (block, "0xtx", 0, address, topics, data)


# Public event signatures and contract addresses used as sample values; the logs,
# amounts and transactions built from them in these tests are made up, and some
# are deliberately malformed (truncated or same-sign data) to exercise rejects.
SWAP_TOPIC = "0xc42079f94a6350d7e6235f29174924f928cc2ac818eb64fed8004e115fbcca67"
TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"


def ingest_topic(kind):
    return SWAP_TOPIC if kind == "Swap" else TRANSFER_TOPIC


LOG_SCHEMA = "block_number long, tx_hash string, log_index int, address string, topics array<string>, data string"
USDC = "0xa0b86991c6218b36c1d19d4a2e9eb0ce3606eb48"
WETH = "0xc02aaa39b223fe8d0a0e5c4f27ead9083c756cc2"
POOL = "0x8ad599c3a0ff1de082011efddc58f1908eb6e6d8"


def _decoded(spark, logs):
    contracts = spark.createDataFrame(
        [(POOL.upper(), "Swap", SWAP_TOPIC), (WETH, "Transfer", TRANSFER_TOPIC)], "address string, event_name string, topic0 string"
    )
    blocks = spark.createDataFrame([(1, int(T0.timestamp()))], "block_number long, epoch_seconds long")
    routed = ingest.route_logs(spark.createDataFrame(logs, LOG_SCHEMA), contracts)
    return ingest.decode_logs(ingest.attach_block_time(routed, blocks))


def _registry(spark):
    return spark.createDataFrame(
        [(USDC, "USDC", "USD Coin", 6, "usd-coin"), (WETH, "WETH", "Wrapped Ether", 18, "weth")],
        "token_address string, symbol string, name string, decimals int, coingecko_id string",
    )


def test_swap_decode_price_and_direction(spark):
    logs = [_swap_log(-3285000000, 10**18, address=" " + POOL.upper())]
    decoded = _decoded(spark, logs)
    pools = spark.createDataFrame([(POOL, USDC, WETH)], "pool_address string, token0_address string, token1_address string")
    quotes = spark.createDataFrame(
        [(WETH, "weth", Decimal("3285"), T0, "x")],
        "token_address string, coingecko_id string, price_usd decimal(28,12), fetched_at timestamp, source string",
    )
    row = ingest.swaps_from_logs(decoded, pools, _registry(spark), quotes).collect()[0]
    assert row.amount0 == Decimal(-3285) and row.amount1 == Decimal(1)
    assert row.usd_value == Decimal("3285.000000")
    assert row.size_bucket == "standard"
    assert row.sender_address == "0x" + "1" * 40 and row.recipient_address == "0x" + "2" * 40
    assert row.tick == -200


@pytest.mark.parametrize("a0,a1", [(1, 2), (-1, -2), (0, 5)])
def test_swaps_without_opposite_signs_are_rejected(spark, a0, a1):
    decoded = _decoded(spark, [_swap_log(a0, a1, address=POOL)])
    assert [r.reason for r in ingest.rejects(decoded).collect()] == ["bad_sign"]


def test_reject_reasons_in_order(spark):
    logs = [
        (2, "0xa", 0, POOL, [SWAP_TOPIC, "0x" + "1" * 64], "0x" + word(1) + word(-1)),  # no block
        (1, "0xb", 0, POOL, [SWAP_TOPIC, "0x" + "1" * 64], "0x1234"),  # truncated data
        (1, "0xc", 0, WETH, [TRANSFER_TOPIC, "0x" + "1" * 64, "0x" + "2" * 64], "0x" + word(2**256 - 1)),
        (1, "0xd", None, WETH, [TRANSFER_TOPIC, "0x" + "1" * 64, "0x" + "2" * 64], "0X" + word(10**38 - 1).upper()),
    ]
    got = {r.tx_hash: r.reason for r in ingest.rejects(_decoded(spark, logs)).collect()}
    assert got == {"0xa": "no_block", "0xb": "bad_data", "0xc": "overflow"}


def test_rejects_of_empty_and_repeated_logs(spark):
    # Made up for the test: logs without data, block or known topic, and one that landed twice.
    topics = [TRANSFER_TOPIC, "0x" + "1" * 64, "0x" + "2" * 64]
    logs = [
        (1, "0xa", 0, WETH, topics, None),
        (1, "0xb", 0, WETH, topics, ""),
        (None, "0xc", 0, WETH, topics, "0x" + word(1)),
        (1, "0xd", 0, WETH, None, None),
        (1, "0xe", 0, None, topics, None),
        *[(1, "0xf", None, POOL, [SWAP_TOPIC], "0x" + word(1) + word(-1))] * 2,
        (1, None, None, POOL, [SWAP_TOPIC], "0x" + word(2**255) + word(-1) * 4),
    ]
    got = sorted((r.tx_hash or "", r.log_index, r.reason) for r in ingest.rejects(_decoded(spark, logs)).collect())
    assert got == [("", 0, "overflow"), ("0xa", 0, "bad_data"), ("0xb", 0, "bad_data"), ("0xc", 0, "no_block"), ("0xf", 0, "bad_data")]


def test_size_buckets(spark):
    df = spark.createDataFrame([(None,), (-1.0,), (9999.99,), (10000.0,), (50000.0,)], "usd double")
    assert [r[0] for r in df.select(ingest.size_bucket(F.col("usd"))).collect()] == [
        "standard", "standard", "standard", "large", "whale"]


def test_transfer_usd_filter_runs_before_dedupe(spark):
    raw = spark.createDataFrame(
        [(1, 5, "0xh", 0, "0xt", "0xa", "0xb", Decimal(500), T0), (2, 5, "0xh", 0, "0xt", "0xa", "0xb", Decimal(2000), T0)],
        "id long, block_number long, tx_hash string, log_index int, token_address string, from_address string, "
        "to_address string, usd_value decimal(28,6), event_timestamp timestamp",
    ).withColumn("is_exchange", F.lit(None).cast("boolean"))
    assert [r.id for r in staging.stage_transfers(raw).collect()] == [2]


def test_price_as_of_freshness(spark):
    ev = spark.createDataFrame(
        [("a", T0), ("b", T0), ("c", T0)], "token string, ts timestamp"
    )
    quotes = spark.createDataFrame(
        [("a", T0 - dt.timedelta(seconds=299), Decimal(1)), ("b", T0 - dt.timedelta(seconds=300), Decimal(2)),
         ("b", T0 + dt.timedelta(seconds=1), Decimal(9))],
        "token_address string, fetched_at timestamp, price_usd decimal(28,12)",
    )
    got = {r.token: (r.quote_price, r.is_fresh) for r in pricing.price_as_of(ev, quotes, "token", "ts").collect()}
    assert got == {"a": (Decimal(1), True), "b": (Decimal(2), False), "c": (None, None)}


def test_tracked_direction(spark):
    tracked = spark.createDataFrame([("0xr",), ("0xs",)], "wallet_address string")
    df = spark.createDataFrame(
        [(1, "0xn", " 0XR"), (2, "0xs", "0xn"), (3, "0xs", "0xr"), (4, "0xn", "0xm")],
        "i int, from_address string, to_address string",
    )
    got = {r.i: r.direction for r in transfers.tag_direction(df, tracked).collect()}
    assert got == {1: "in", 2: "out", 3: None, 4: None}


def test_ranks_leave_out_missing_groups_and_values(spark):
    rows = [("a", 2.0), ("a", 2.0), ("a", 1.0), ("a", None), (None, 5.0), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    found = ranking.value_ranks(df, ["g"], "v", buckets=4).collect()
    assert sorted((r.g, r.v, r.cnt, r.below, r.n) for r in found) == [("a", 1.0, 1, 0, 3), ("a", 2.0, 2, 1, 3)]
    found = ranking.value_ranks(df, [], "v", buckets=4).collect()
    assert sorted((r.v, r.cnt, r.below, r.n) for r in found) == [(1.0, 1, 0, 4), (2.0, 2, 1, 4), (5.0, 1, 3, 4)]
    assert ranking.value_ranks(df.filter("false"), [], "v").collect() == []


def test_exact_median_and_gini(spark):
    df = spark.createDataFrame([("d", Decimal(x)) for x in (1, 2, 3, 10)], "g string, v decimal(28,6)")
    assert ranking.exact_median(df, ["g"], "v").collect()[0].median == 2.5
    cases = {"a": [1, 2, 3, 4], "b": [0, 0, 0, 100], "c": [5], "e": [0, 0]}
    rows = [(g, Decimal(v)) for g, vs in cases.items() for v in vs]
    g = ranking.gini_terms(spark.createDataFrame(rows, "g string, v decimal(28,6)"), ["g"], "v")
    got = {r.g: round(r.gini, 6) for r in g.collect()}
    assert got == {"a": 0.25, "b": 0.75, "c": 0.0, "e": 0.0}


def test_ranks_match_brute_force_with_ties(spark):
    import random

    rnd = random.Random(7)
    vals = [(rnd.choice("xy"), rnd.choice([0, 1, 1, 2, 3, 5, 8, 8, 8]) + rnd.random() * (rnd.random() < 0.3))
            for _ in range(500)]
    df = spark.createDataFrame(vals, "g string, v double")
    got = {(r.g, r.v): (r.cnt, r.below) for r in ranking.value_ranks(df, ["g"], "v", buckets=8).collect()}
    for (g, v), (cnt, below) in got.items():
        same = [x for gg, x in vals if gg == g]
        assert cnt == sum(1 for x in same if x == v)
        assert below == sum(1 for x in same if x < v)


def test_flow_thresholds_and_directions(spark):
    rows = [
        ("0xa", "in", Decimal(1000)), ("0xb", "in", Decimal("1000.01")),
        ("0xc", "out", Decimal(1000)), ("0xd", "x", Decimal("1000.01")),
        ("0xe", "IN", Decimal(5000)), ("0xf", "inflow", Decimal(5000)), ("0xg", "unknown", Decimal(5000)),
        ("0xh", None, Decimal(5000)),
    ]
    df = spark.createDataFrame(rows, "token_address string, direction string, amount_usd decimal(28,6)").select(
        "*", F.lit(T0).alias("event_timestamp"), F.lit("0xs").alias("from_address"), F.lit("0xr").alias("to_address")
    )
    got = {r.token_address: r.flow_direction for r in flows.token_flows(df, T0 + dt.timedelta(hours=1)).collect()}
    assert got == {"0xa": "neutral", "0xb": "accumulation", "0xc": "neutral", "0xd": "distribution",
                   "0xe": "accumulation", "0xf": "distribution", "0xg": "distribution", "0xh": "distribution"}


def _series(spark, values):
    rows = [(T0 + dt.timedelta(hours=i), "0xt", Decimal(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "hour_bucket timestamp, token_address string, volume decimal(38,6)")


@pytest.mark.parametrize("last,severity", [(114, None), (116, "low"), (121, "medium"), (126, "high"),
                                           (131, "critical"), (60, "critical")])
def test_zscore_severity(spark, last, severity):
    base = [90 if i % 2 == 0 else 110 for i in range(168)]
    scored = anomalies.rolling_zscore(_series(spark, base + [last]))
    found = anomalies.volume_anomalies(scored, T0).collect()
    assert [r.severity for r in found] == ([] if severity is None else [severity])


def test_zscore_flat_and_short_series(spark):
    assert anomalies.rolling_zscore(_series(spark, [100] * 168)).count() == 0
    z = anomalies.rolling_zscore(_series(spark, [100] * 168 + [101])).collect()[0].z_score
    assert z == pytest.approx(1e9)


def test_severity_exact_thresholds(spark):
    df = spark.createDataFrame([(1.5,), (2.0,), (2.5,), (3.0,)], "z double")
    assert [r[0] for r in df.select(anomalies.severity(F.col("z"))).collect()] == [None, "low", "medium", "high"]


def _rfm(spark, rows):
    return spark.createDataFrame(
        rows, "wallet_address string, rfm_recency double, rfm_frequency long, rfm_volume double, "
        "first_swap_at timestamp, max_swap_usd double",
    )


def test_whale_top_share(spark):
    for n, expected in ((199, 1), (200, 2)):
        rows = [(f"0x{i:04d}", 1.0, 1, float(i % 50), T0, 10.0) for i in range(n)]
        whales = segments.whale_wallets(_rfm(spark, rows)).collect()
        assert len(whales) == expected
        assert all(w.top_volume and not w.large_swap for w in whales)


def test_bot_rule(spark):
    as_of = T0 + dt.timedelta(hours=1)
    rows = [("0xbot", 0.0, 5, 50.0, T0 + dt.timedelta(minutes=30), 10.0), ("0xslow", 0.0, 4, 40.0, T0, 10.0)]
    bots = segments.bot_wallets(_rfm(spark, rows), as_of).collect()
    assert [b.wallet_address for b in bots] == ["0xbot"] and bots[0].swaps_per_day == 50


def test_kmeans_too_few_wallets(spark):
    feats = spark.createDataFrame([(f"w{i}", float(i), 0.0, 0.0) for i in range(3)],
                                  "wallet_address string, f_recency double, f_frequency double, f_volume double")
    assert segments.cluster_wallets(feats).count() == 0


def test_kmeans_recovers_planted_groups(spark):
    import random

    rnd = random.Random(3)
    centres = [(0, 0, 10), (10, 0, 5), (0, 10, 0), (10, 10, -5)]
    rows = [(f"w{c}_{i}", cx + rnd.gauss(0, 0.3), cy + rnd.gauss(0, 0.3), cz + rnd.gauss(0, 0.3))
            for c, (cx, cy, cz) in enumerate(centres) for i in range(25)]
    feats = spark.createDataFrame(rows, "wallet_address string, f_recency double, f_frequency double, f_volume double")
    got = {r.wallet_address: (r.cluster_id, r.centre_distance) for r in segments.cluster_wallets(feats).collect()}
    for c in range(4):
        ids = {got[f"w{c}_{i}"][0] for i in range(25)}
        assert ids == {c}  # clusters numbered by descending centre volume
    # each centre is the mean of its wallets, and every wallet is nearest its own centre
    pts = {w: (x, y, z) for w, x, y, z in rows}
    means = {}
    for w, (cid, _) in got.items():
        means.setdefault(cid, []).append(pts[w])
    means = {k: [sum(c) / len(v) for c in zip(*v)] for k, v in means.items()}
    for w, (cid, d) in got.items():
        dist = {k: sum((a - b) ** 2 for a, b in zip(pts[w], m)) ** 0.5 for k, m in means.items()}
        assert d == pytest.approx(dist[cid], abs=1e-6)
        assert dist[cid] <= min(dist.values()) + 1e-9


def test_checkpoint_ranges(spark):
    contracts = spark.createDataFrame([("0xa",), ("0xB ",), ("0xc",)], "address string")
    checkpoints = spark.createDataFrame([(" 0XB", 995), ("0xc", 1000)], "contract_address string, last_block long")
    starts = ingest.checkpoint_starts(contracts, checkpoints, head=1000)
    got = {r.contract_address: (r.from_block, r.to_block) for r in ingest.block_ranges(starts, 1000).collect()}
    assert got == {"0xa": (800, 809), "0xb": (995, 1000)}


def test_kmeans_starts_share_their_passes(spark):
    import random

    rnd = random.Random(1)
    feats = spark.createDataFrame([(f"w{i}", rnd.gauss(0, 1), rnd.gauss(0, 1), rnd.gauss(0, 1)) for i in range(3000)],
                                  "wallet_address string, f_recency double, f_frequency double, f_volume double")

    def jobs(restarts):
        tracker = spark.sparkContext.statusTracker()
        before = len(tracker.getJobIdsForGroup(None))
        segments.cluster_wallets(feats, restarts=restarts)
        return len(tracker.getJobIdsForGroup(None)) - before

    # A further start has to find its first centres, but reads the wallets together with the others after that.
    assert jobs(6) - jobs(1) < 5 * 20
