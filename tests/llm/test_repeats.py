"""Removal of repeated passages, against a brute-force comparison of all windows."""

import hashlib

import pytest

from ledgerlens.llm.repeats import drop_repeated_passages


def brute(documents, window):
    first, split = {}, [(d, (t or "").encode().split()) for d, t in documents]
    for doc, words in split:
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if doc is not None:
                first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if doc is not None and first[tuple(words[i : i + window])] < doc:
                gone |= set(range(i, i + window))
        kept = b" ".join(x for i, x in enumerate(words) if i not in gone)
        out.append((doc, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("window", [50, 7, 8])
def test_against_brute_force(spark, prose, window):
    shared, other = prose(window + 20, 1), prose(window, 2)
    documents = [(i, " ".join(prose(90, 10 + i))) for i in range(8)]
    documents += [
        (20, " ".join(prose(30, 50) + shared + prose(5, 51))),
        (21, "\n".join(shared[3:] + other + shared[: window - 1])),
        (22, "\t".join(other + shared + other)),
        (23, " ".join(shared + shared)),
        (24, " ".join(shared)), (25, " ".join(shared)), (25, " ".join(shared)),
        (26, None), (27, ""), (28, "  \n "), (None, " ".join(shared)), (29, "same " * 200), (30, "same " * 90),
    ]
    frame = spark.createDataFrame([(*d, 0) for d in documents], "doc_id bigint, text string, code int")
    got = drop_repeated_passages(frame, window).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in got), key=repr) == brute(documents, window)


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
