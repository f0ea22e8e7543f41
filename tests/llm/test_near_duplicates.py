"""Near-duplicate groups, against comparing every pair of documents."""

import random

import numpy as np

from ledgerlens.llm import near_duplicates
from ledgerlens.llm.near_duplicates import bands, components, near_duplicate_groups, shared_signatures, signatures


def shingles(text, size=5):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    n = min(size, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()


def brute(documents):
    sets, root = [(d, shingles(t)) for d, t in documents], {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for i, (a, left) in enumerate(sets):
        for b, right in sets[:i]:
            if left and right and 100 * len(left & right) >= 75 * len(left | right):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return sorted((d, len(s), find(d)) for d, s in sets)


def test_against_all_pairs(spark, prose):
    rng, documents = random.Random(3), []
    for base, n in enumerate([5, 6, 8, 12, 30, 31, 60, 61, 130, 250, 500, 1500] * 2):
        text = prose(n, base)
        documents.append(text)
        for changes in (0, 1, 1, n // 40 + 1, n // 35 + 1, n // 30 + 1):
            copy = list(text)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(["new", "other", "third"])
            documents.append(copy[: len(copy) - rng.randrange(1 + n // 10)])
    line = prose(12, 99)
    documents += [line + prose(20, 200 + i) for i in range(40)]
    rng.shuffle(documents)
    rows = [(i, " ".join(x)) for i, x in enumerate(documents)]
    rows += [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "ONE\ttwo"), (905, "one"), (905, "one")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, n int")
    got = near_duplicate_groups(frame).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute(rows)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_signatures_are_shuffled_once(spark):
    rows = [(1, 3, 10), (2, 3, 10), (2, 3, 11), (4, 3, 12), (4, 3, 12), (5, 3, 10)]
    got = shared_signatures(spark.createDataFrame(rows, "node bigint, band int, signature bigint"))
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(map(tuple, got.collect())) == [(1, 3, 10, 1), (2, 3, 10, 1), (5, 3, 10, 1)]


def test_few_near_copies_are_left_to_compare_in_all_pairs(spark, prose, monkeypatch):
    rng, rows, compared = random.Random(8), [], {}
    for i in range(300):
        copy = list(prose(150, 1))
        for at in rng.sample(range(150), rng.choice([1, 2, 3, 4])):
            copy[at] = f"new{rng.randrange(10**6)}"
        rows.append((i, " ".join(copy)))

    def counted(frame, name, write=near_duplicates.stored):
        table = write(frame, name)
        compared[name] = table.count()
        return table

    monkeypatch.setattr(near_duplicates, "stored", counted)
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute(rows)
    assert compared["near_duplicate_rest"] < len(rows) / 3


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 130)}


def test_sets_at_the_threshold_share_a_signature():
    rng = np.random.default_rng(5)
    for common, left, right, times in [(3, 1, 0, 10_000), (6, 1, 1, 5_000), (12, 2, 2, 5_000), (54, 9, 9, 3_000), (438, 73, 73, 1_000), (768, 255, 0, 1_000)]:
        for _ in range(times):
            x = rng.integers(1, 2**64, common + left + right, dtype=np.uint64)
            a, b = np.sort(x[: common + left]), np.sort(np.concatenate([x[:common], x[common + left :]]))
            band = max(set(bands(len(a), 0.75)) & set(bands(len(b), 0.75)))
            assert len(np.intersect1d(signatures(a, band, 0.75), signatures(b, band, 0.75)))
