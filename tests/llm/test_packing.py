"""Packing: pieces reproduce the tokens, and sequences are gapless and few."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.packing import cut_pieces, default_ranks_file, encode, load_encoding, pack, plan


def test_pieces_and_places(spark, prose):
    texts = [(i, " ".join(prose(n, i))) for i, n in enumerate([1, 3, 900, 400, 200, 200, 50, 2500, 40, 30] * 6)]
    texts += [(100, None), (101, ""), (102, " a  b \n\n c's <|endoftext|> 12"), (None, "x"), (3, texts[3][1]), (3, texts[3][1])]
    frame = spark.createDataFrame([(*t, 5) for t in texts], "doc_id bigint, text string, length int")
    rows = pack(cut_pieces(frame, default_ranks_file())).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = []
    for doc, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        low, high, piece = 0, (len(ids) - 1) % 1024 + 1, 0
        while low < len(ids):
            want.append((doc, piece, low, high - low, zlib.crc32(ids[low:high].tobytes())))
            low, high, piece = high, high + 1024, piece + 1
    assert sorted((tuple(r[:5]) for r in rows), key=repr) == sorted(want, key=repr)
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(held) <= sum(r.length for r in rows) / 1024 * 1.1 + 1


def test_plan_places_every_piece_once():
    rng = random.Random(5)
    for trial in range(60):
        capacity = rng.choice([9, 32, 100])
        counts = {x: rng.randint(1, 40) for x in rng.sample(range(1, capacity + 1), rng.randint(1, 9))}
        runs = sorted(plan(counts, capacity), key=lambda r: (r.length, r.rank))
        held = defaultdict(list)
        for i, r in enumerate(runs):
            last = runs[i + 1].rank if i + 1 < len(runs) and runs[i + 1].length == r.length else counts[r.length]
            for k in range(last - r.rank):
                held[r.sequence + k // r.each].append((r.offset + k % r.each * r.length, r.length))
        assert sum(map(len, held.values())) == sum(counts.values())
        for places in held.values():
            assert [a for a, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:i]) for i in range(len(places))]
            assert sum(n for _, n in places) <= capacity


def test_empty_table(spark):
    assert pack(cut_pieces(spark.createDataFrame([], "doc_id bigint, text string"), default_ranks_file())).collect() == []


@pytest.mark.parametrize("text", ["a" + " " * 10_050 + "word", "\n" * 10_001, "x \t" + "\n " * 6000 + "\u00a0<|endoftext|> 'll", " " * 10_000 + "\x1c" + " " * 10_000 + "7"])
def test_long_white_space_has_the_usual_tokens(text):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ranks = default_ranks_file()
    got = encode(load_encoding(ranks), load_encoding(ranks, r"\s+"), text)
    assert got.tolist() == whole.encode(text, add_special_tokens=False).ids


def test_two_million_spaces_are_packed(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 2_000_000 + "b")], "doc_id bigint, text string")
    pieces = cut_pieces(docs, default_ranks_file())
    assert pieces.count() > 1
