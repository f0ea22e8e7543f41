"""Log probabilities of texts: sums over all segmentations, word counts and held-out texts."""

import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.lattice import Lattice, _tree
from ledgerlens.llm.likelihood import score_texts

DOCS = "doc_id bigint, text string, kind string"


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_forward_sums_over_all_segmentations():
    names = [b"a", b"b", b"ab", b"ba", b"aba", "▁".encode(), "▁a".encode(), *(bytes([b]) for b in "▁".encode())]
    weight = np.log(np.arange(1, len(names) + 1) / 60)
    words = [b"abab", b"", b"b", b"aabba"]
    ends = np.cumsum([len(x) for x in words])
    lattice = Lattice(_tree(names, weight), np.frombuffer(b"".join(words), np.uint8), np.append(0, ends[:-1]), ends)
    got = lattice.forward()[lattice.last]
    for word, log in zip(words, got):
        whole, total = "▁".encode() + word, 0.0
        for cuts in itertools.product([0, 1], repeat=len(whole) - 1):
            at = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(whole)]
            parts = [whole[a:b] for a, b in zip(at, at[1:])]
            if all(p in names for p in parts):
                total += math.exp(sum(weight[names.index(p)] for p in parts))
        assert math.isclose(log, math.log(total), rel_tol=1e-9)


def test_counts_and_base_score(spark, model_file):
    rows = [(1, "One two\ntwo", "a"), (2, None, "b"), (2, "", None), (None, "two three", "a"), (5, "TWO new word", "zz")]
    docs = spark.createDataFrame(rows, DOCS)
    got = score_texts(docs, model_file, F.coalesce("doc_id", F.lit(0)) != 5, F.col("kind")).collect()
    c = Counter("one two two two three".split()) + Counter({"</s>": 4})
    total, types = sum(c.values()), len(c)
    want = []
    for doc, text, _ in rows:
        tokens = [*"".join(x.lower() for x in text or "").split(" "), "</s>"] if doc != 1 else ["one", "two", "two", "</s>"]
        tokens = [t for t in tokens if t]
        base = sum(math.log10((c[t] + 0.5) / (total + 0.5 * (types + 1))) for t in tokens)
        want.append((doc or 0, len(tokens), sum(c[t] > 0 for t in tokens), total, round(base, 9)))
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 9)) for r in got) == sorted(want)
    assert all(r.score < 0 for r in got)


def test_probabilities_of_short_texts_do_not_exceed_one(spark, model_file, vocabulary):
    known = vocabulary[:50]
    docs = [(i, " ".join(random.Random(i).choices(known, k=20)), str(i % 2)) for i in range(40)]
    tried = [(100 + i, word, None) for i, word in enumerate(sorted({v.lower() for v in vocabulary}))]
    got = score_texts(spark.createDataFrame(docs + tried, DOCS), model_file, F.col("doc_id") < 100, F.col("kind"))
    end = got.filter("doc_id >= 100").agg(F.sum(F.pow(F.lit(10.0), "score"))).first()[0]
    assert 0.01 < end < 1


def test_held_out_texts_of_a_kind_are_likelier_than_mixed_ones(spark, model_file, vocabulary):
    halves = vocabulary[:200], vocabulary[200:]
    say = lambda words, seed: " ".join(random.Random(seed).choices(words, k=60))
    docs = [(i, say(halves[i % 2], i), str(i % 2)) for i in range(60)]
    docs += [(100 + i, say(halves[i % 2], 500 + i), None) for i in range(20)] + [(200 + i, say(vocabulary, 900 + i), None) for i in range(20)]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(docs, DOCS), model_file, F.col("doc_id") < 100, F.col("kind")).collect()}
    assert all(got[i].score > got[i].base_score for i in range(100, 120))
    assert min(got[i].score for i in range(100, 120)) > max(got[i].score for i in range(200, 220))


def test_nothing_to_learn_from(spark, model_file):
    assert score_texts(spark.createDataFrame([], DOCS), model_file).count() == 0
    got = score_texts(spark.createDataFrame([(1, "the cat", None)], DOCS), model_file, F.lit(False)).first()
    assert (got.n_tokens, got.n_known, got.train_tokens) == (3, 0, 0) and got.score < 0
