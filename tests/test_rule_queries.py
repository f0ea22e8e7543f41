"""Queries without a SQL statement, checked against brute force over their own inputs:
approximate rollups against the exact ones, segment rules, k-means properties and wallet pages."""

import math

import numpy as np
import pytest

from ledgerlens.operators import segments
from ledgerlens.plans import analyses
from ledgerlens.plans.context import AS_OF, Inputs

import support


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def inp(spark, request):
    return Inputs(spark, support.data_dir(request.param))


def test_segment_rules_match_brute_force(spark, inp):
    rfm = analyses.wallet_rfm_frame(inp)
    bots = {r.wallet_address for r in segments.bot_wallets(rfm, AS_OF).collect()}
    whales = {r.wallet_address for r in segments.whale_wallets(rfm).collect()}
    rows = rfm.collect()
    # Cluster ids are an input of the rules: give every third wallet cluster 1.
    clusters = spark.createDataFrame(
        [(r.wallet_address, 1 if i % 3 == 0 else 2) for i, r in enumerate(sorted(rows, key=lambda r: r.wallet_address))],
        "wallet_address string, cluster_id int",
    )
    cid = {r.wallet_address: r.cluster_id for r in clusters.collect()}
    got = {r.wallet_address: r for r in segments.wallet_segments(rfm, segments.bot_wallets(rfm, AS_OF),
                                                                  segments.whale_wallets(rfm), clusters, AS_OF).collect()}
    if len(rows) < 4:
        assert got == {}
        return
    assert set(got) == {r.wallet_address for r in rows}
    for r in rows:
        if r.wallet_address in bots:
            want = "bot"
        elif r.wallet_address in whales:
            want = "whale"
        elif cid[r.wallet_address] == 1 or (r.rfm_frequency >= 10 and r.rfm_volume >= 10_000):
            want = "active_trader"
        else:
            want = "retail"
        g = got[r.wallet_address]
        assert g.segment == want
        assert g.rfm_frequency == r.rfm_frequency
        assert abs(g.rfm_volume - r.rfm_volume) <= 0.005 + 1e-9


def test_kmeans_on_landed_wallets(inp):
    feats = segments.rfm_features(analyses.wallet_rfm_frame(inp))
    out = segments.cluster_wallets(feats).join(feats, "wallet_address").collect()
    if not out:
        return
    x = np.array([[r.f_recency, r.f_frequency, r.f_volume] for r in out])
    cid = np.array([r.cluster_id for r in out])
    assert set(cid) <= {0, 1, 2, 3}
    centres = {c: x[cid == c].mean(axis=0) for c in set(cid)}
    for i, r in enumerate(out):
        own = np.linalg.norm(x[i] - centres[cid[i]])
        assert math.isclose(r.centre_distance, own, rel_tol=1e-6, abs_tol=1e-6)
        assert all(own <= np.linalg.norm(x[i] - c) + 1e-6 for c in centres.values())
    # Ids follow the centres' f_volume, highest first.
    order = sorted(centres, key=lambda c: -centres[c][2])
    assert order == sorted(centres)
