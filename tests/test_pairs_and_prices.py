"""Token correlations and as-of prices against plain Python over small made-up rows."""

import datetime as dt
import random
import statistics
from decimal import Decimal

from ledgerlens.operators import flows, pricing

T0 = dt.datetime(2025, 3, 1)


def test_correlation_of_each_token_pair(spark):
    rng = random.Random(5)
    # "flat" never changes, "rare" shares a single hour with the others, and "huge" is large beside its changes.
    series = {
        "a": {h: rng.uniform(-1e6, 1e6) for h in range(40)},
        "b": {h: rng.uniform(-1, 1) for h in range(20, 60)},
        "flat": {h: 7.25 for h in range(60)},
        "huge": {h: 1e12 + h for h in range(60)},
        "rare": {5: 1.0},
    }
    rows = [(T0 + dt.timedelta(hours=h), token, x) for token, xs in series.items() for h, x in xs.items()]
    out = flows.token_flow_correlation(spark.createDataFrame(rows, "hour_bucket timestamp, token_address string, net_flow_usd double"))
    assert "Python" not in out._jdf.queryExecution().executedPlan().toString()
    got = {(r.token_a, r.token_b): (r.common_hours, r.correlation) for r in out.collect()}
    want = {}
    for a in series:
        for b in series:
            hours = sorted(series[a].keys() & series[b].keys())
            if a < b and len(hours) > 1:
                want[a, b] = len(hours), [series[a][h] for h in hours], [series[b][h] for h in hours]
    assert got.keys() == want.keys()
    for pair, (n, x, y) in want.items():
        assert got[pair][0] == n
        if "flat" in pair:
            assert got[pair][1] is None
        else:
            assert abs(got[pair][1] - statistics.correlation(x, y)) < 1e-9


def test_prices_as_of_each_event(spark):
    rng = random.Random(6)
    quotes = [(rng.choice("ab"), T0 + dt.timedelta(minutes=rng.randrange(600)), Decimal(rng.randrange(5))) for _ in range(60)]
    quotes += [("a", T0 + dt.timedelta(minutes=30), None), (None, T0, Decimal(3))]
    # Events before all quotes, on the hour, without a token, and centuries later.
    events = [(i, rng.choice(["a", "b", "c", None]), T0 + dt.timedelta(minutes=rng.randrange(-60, 700))) for i in range(200)]
    events += [(200, "a", dt.datetime(2600, 1, 1)), (201, "b", T0 + dt.timedelta(hours=5))]
    out = pricing.price_as_of(
        spark.createDataFrame(events, "i int, token string, ts timestamp"),
        spark.createDataFrame(quotes, "token_address string, fetched_at timestamp, price_usd decimal(28,12)"),
        "token", "ts",
    )
    got = {r.i: (r.quote_fetched_at, r.quote_price) for r in out.collect()}
    assert len(got) == len(events) == out.count()
    for i, token, time in events:
        known = [(at, price) for t, at, price in quotes if t is not None and t == token and price and at <= time]
        assert got[i] == (max(known) if known else (None, None))


def test_events_are_read_once(spark, tmp_path):
    path = f"{tmp_path}/events"
    spark.createDataFrame([("a", T0)], "token string, ts timestamp").write.parquet(path)
    quotes = spark.createDataFrame([("a", T0, Decimal(1))], "token_address string, fetched_at timestamp, price_usd decimal(28,12)")
    plan = pricing.price_as_of(spark.read.parquet(path), quotes, "token", "ts")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
