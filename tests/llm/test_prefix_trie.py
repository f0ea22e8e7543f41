"""The trie of conversation openings against one built in plain Python."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm.prefix_trie import SlotTable, conversation_trie, subtree_sums

TURNS = "conv_id bigint, turn int, role string, text string, conv string"


def by_hand(rows, others=()):
    talks = {c: [] for c in others if c is not None}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(said)) for c, said in talks.items()}
    members = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        childless = [n for n in below if not any(len(m) > len(n) and m[: len(n)] == n for m in members)]
        ends = ",".join(str(c) for c in sorted(convs) if paths[c] == node)
        out.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below), len(childless),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


def test_equals_a_trie_built_in_python(spark):
    # Chat turns made up for this test: few texts, so that many conversations open alike.
    rng = random.Random(3)
    rows = [
        (conv, turn, rng.choice(["user", "assistant", None]), rng.choice(["hi", "é" * 9, "", None]), "x")
        for conv in range(-5, 60) for turn in range(rng.randrange(7))
    ]
    rows += [(7, None, "user", "hi", "x"), (8, 2, "user", "same", "x"), (8, 2, "user", "same", "x"), (None, 1, "user", "lost", "x")]
    others = [(c,) for c in (1, 99, 100, None)]
    got = conversation_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame(others, "conv_id bigint"))
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == by_hand(rows, [c for c, in others])


def test_no_rows_give_no_node(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_every_digest_gets_a_slot_of_its_own():
    digests = np.random.default_rng(1).integers(0, 2**63, (5000, 2), dtype=np.uint64)
    table = SlotTable(digests[:4000])
    assert sorted(table.slots(digests[:4000])) == list(range(4000))
    assert (table.slots(digests[4000:]) == -1).all()


@pytest.mark.parametrize("size", [1, 2, 3, 100])
def test_sums_do_not_depend_on_where_batches_end(size):
    # Two conversations of 4 and 3 turns that share the first two; nodes are numbered.
    paths = [([5, 4, 3, 2, 1], [1, 1, 1, 1, 1]), ([7, 3, 2, 1], [1, 0, 0, 0])]
    rows = [
        (n, 0, nodes[i + 1] if i + 1 < len(nodes) else 0, 0, len(nodes) - 1 - i, own, int(own and i == 0), own * 10)
        for nodes, owned in paths for i, (n, own) in enumerate(zip(nodes, owned))
    ]
    names = ["digest_1", "digest_2", "parent_1", "parent_2", "depth", "owned", "leaf", "saved"]
    batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)
    total = {}
    for part in subtree_sums(batch.slice(i, size) for i in range(0, len(rows), size)):
        for node, _, *values in zip(*(c.to_pylist() for c in part.columns)):
            total[node] = [a + b for a, b in zip(total.get(node, [0, 0, 0]), values)]
    assert total == {1: [1, 2, 60], 2: [1, 2, 50], 3: [2, 2, 40], 4: [1, 1, 20], 5: [0, 1, 10], 7: [0, 1, 10]}
