"""Toxicity scores on held-out documents."""

import random

from pyspark.sql import functions as F

from ledgerlens.llm.toxicity import score, train


def test_held_out_accuracy(spark, prose):
    rng, rows = random.Random(1), []
    for i in range(600):
        text = prose(rng.randint(5, 80), i)
        toxic = int(rng.random() < 0.3)
        if toxic:  # stand-ins for insults, made up for this test
            text[rng.randrange(len(text))] = rng.choice(["Grobnik", "zlatfool", "MURKHEAD!"])
        rows.append((i, " ".join(text), toxic))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    labels = frame.select("doc_id", "toxic").filter("doc_id % 3 <> 0").union(spark.createDataFrame([(7, None), (None, 1), (9999, 1)], "a bigint, b int"))
    got = {r.doc_id: r for r in score(frame, train(frame, labels)).collect()}
    held_out = [(got[i].predicted, toxic) for i, _, toxic in rows if i % 3 == 0]
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 for r in got.values())


def test_odd_rows(spark):
    frame = spark.createDataFrame([(1, None), (2, ""), (None, "a"), (3, "a b"), (3, "a b")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    got = score(frame.withColumn("score", F.lit(1)), train(frame, none)).collect()
    assert [r.score for r in got] == [0.5] * 5
    assert score(frame.limit(0), train(frame.limit(0), none)).collect() == []
