"""Ingest checked against a plain-Python decoder using exact integers, over the
regular tables and the dirty copy."""

import re
from decimal import ROUND_HALF_UP, Decimal, getcontext

import pandas as pd
import pytest

from ledgerlens.plans import ingest as ingest_jobs

import support

LIMIT = 10**38 - 1
getcontext().prec = 120


def _norm(a):
    return None if a is None else a.strip().lower()


def _signed(w):
    v = int(w, 16)
    return v - (1 << 256) if v >= 1 << 255 else v


def _addr(topics, i):
    if topics is None or len(topics) <= i or topics[i] is None:
        return None
    return "0x" + topics[i][-40:].lower()


def _scale(raw, dec):
    q = Decimal(raw).scaleb(-(18 if dec is None else dec))
    return q if abs(q) < Decimal(10) ** 20 else None


def brute_force(base):
    def read(name):
        return pd.read_parquet(f"{base}/{name}.parquet")

    contracts = {(_norm(r.address), r.topic0.lower()): r.event_name for r in read("contracts").itertuples()}
    blocks = dict(zip(read("chain_blocks").block_number, read("chain_blocks").epoch_seconds))
    pools = {_norm(r.pool_address): (_norm(r.token0_address), _norm(r.token1_address)) for r in read("pools").itertuples()}
    reg = read("known_tokens")
    decimals = {}
    for r in sorted(reg.itertuples(), key=lambda r: (r.symbol, r.name)):
        decimals.setdefault(_norm(r.token_address), None if pd.isna(r.decimals) else int(r.decimals))
    prices = {}
    for r in read("price_quotes").itertuples():
        if r.price_usd is None or pd.isna(r.price_usd) or r.price_usd <= 0:
            continue
        k = (r.fetched_at, r.price_usd)
        t = _norm(r.token_address)
        if t not in prices or k > prices[t]:
            prices[t] = k
    labels = read("address_labels")
    tracked = {_norm(a) for a, l in zip(labels.wallet_address, labels.label) if l == "tracked"}
    exchanges = {_norm(a) for a, l in zip(labels.wallet_address, labels.label) if l == "exchange"}

    def usd(amount, token):
        if amount is None or token not in prices:
            return None
        value = (abs(amount) * prices[token][1]).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
        return value if abs(value) < Decimal(10) ** 22 else None  # the decimal(28,6) column

    seen, swaps, transfers, rejects = set(), {}, {}, {}
    for r in read("chain_logs").itertuples():
        topics = None if r.topics is None else list(r.topics)
        t0 = topics[0].lower() if topics else None
        kind = contracts.get((_norm(r.address), t0))
        li = 0 if pd.isna(r.log_index) else int(r.log_index)
        key = (r.tx_hash, li)
        if kind is None or key in seen:
            continue
        seen.add(key)
        d = None if r.data is None else r.data.lower()
        ok = d is not None and re.fullmatch(r"0x([0-9a-f]{64})+", d) is not None
        words = [d[2 + 64 * i: 66 + 64 * i] for i in range((len(d) - 2) // 64)] if ok else []
        need = 5 if kind == "Swap" else 1
        reason = None
        if r.block_number not in blocks:
            reason = "no_block"
        elif not ok or len(words) < need:
            reason = "bad_data"
        elif kind == "Swap":
            a0, a1 = _signed(words[0]), _signed(words[1])
            if abs(a0) > LIMIT or abs(a1) > LIMIT:
                reason = "overflow"
            elif not ((a0 > 0 > a1) or (a0 < 0 < a1)):
                reason = "bad_sign"
        elif int(words[0], 16) > LIMIT:
            reason = "overflow"
        if reason:
            rejects[key] = reason
            continue
        ts = pd.Timestamp(int(blocks[r.block_number]), unit="s", tz="UTC")
        if kind == "Swap":
            sender = _addr(topics, 1)
            if sender is None:
                continue
            tok0, tok1 = pools.get(_norm(r.address), (None, None))
            am0, am1 = _scale(a0, decimals.get(tok0)), _scale(a1, decimals.get(tok1))
            if am0 is None or am1 is None:
                continue
            sold, amt = (tok0, am0) if am0 > 0 else (tok1, am1)
            swaps[key] = (am0, am1, usd(amt, sold), sender, _addr(topics, 2) or sender, ts)
        else:
            raw = int(words[0], 16)
            amount = _scale(raw, decimals.get(_norm(r.address)))
            value = usd(amount, _norm(r.address))
            if value is None or value < 1000:
                continue
            frm, to = _addr(topics, 1) or "", _addr(topics, 2) or ""
            direction = "in" if (to in tracked and frm not in tracked) else (
                "out" if (frm in tracked and to not in tracked) else None)
            transfers[key] = (amount, value, frm, to, direction, frm in exchanges or to in exchanges, ts)
    return swaps, transfers, rejects


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def expected(request):
    base = support.data_dir(request.param)
    return base, brute_force(base)


def test_swaps(spark, expected):
    base, (swaps, _, _) = expected
    got = {(r.tx_hash, r.log_index): (r.amount0, r.amount1, r.usd_value, r.sender_address, r.recipient_address,
                                      pd.Timestamp(r.event_timestamp).tz_localize("UTC"))
           for r in ingest_jobs.ingest_swap_logs(spark, base).collect()}
    assert got == swaps


def test_transfers(spark, expected):
    base, (_, transfers, _) = expected
    got = {(r.tx_hash, r.log_index): (r.amount, r.usd_value, r.from_address, r.to_address, r.direction,
                                      r.is_exchange, pd.Timestamp(r.event_timestamp).tz_localize("UTC"))
           for r in ingest_jobs.ingest_transfer_logs(spark, base).collect()}
    assert got == transfers


def test_rejects(spark, expected):
    base, (_, _, rejects) = expected
    got = {(r.tx_hash, r.log_index): r.reason for r in ingest_jobs.ingest_rejects(spark, base).collect()}
    assert got == rejects


def test_event_envelopes(spark, expected):
    base, (swaps, transfers, _) = expected
    rows = ingest_jobs.ingest_event_envelopes(spark, base).collect()
    got = {(r.tx_hash, r.log_index): r for r in rows}
    assert len(got) == len(rows)
    assert {k for k, r in got.items() if r.event_name == "Swap"} == set(swaps)
    assert {k for k, r in got.items() if r.event_name == "Transfer"} == set(transfers)
    for k, (_, _, usd, sender, _, _) in swaps.items():
        params = got[k].event_params
        assert params["sender_address"] == sender
        assert (params["usd_value"] is None) == (usd is None)
        if usd is not None:
            assert Decimal(params["usd_value"]) == usd
    for k, (_, usd, frm, to, _, _, _) in transfers.items():
        params = got[k].event_params
        assert (params["from_address"], params["to_address"]) == (frm, to)
        assert Decimal(params["usd_value"]) == usd
