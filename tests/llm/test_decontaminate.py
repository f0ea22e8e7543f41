"""Benchmark passages in documents, against a brute-force search for every window."""

import re

from ledgerlens.llm.decontaminate import benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute(documents, items, window=10):
    out = []
    for doc, text in documents:
        have, hit, found = words(text), set(), set()
        for item, body in items:
            own = words(body)
            size = min(window, len(own))
            for i in range(len(own) - size + 1 if size else 0):
                for j in range(len(have) - size + 1):
                    if have[j : j + size] == own[i : i + size]:
                        hit |= set(range(j, j + size))
                        found.add(str(item))
        out.append((doc, len(have), len(hit), sorted(found)))
    return sorted(out, key=repr)


def result(df):
    return sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in df.collect()), key=repr)


def test_against_brute_force(spark, prose):
    items = [(i, " ".join(prose(n, i))) for i, n in enumerate([25, 12, 10, 10, 3, 1, 0, 30])]
    items += [(3, items[0][1]), (90, None), (None, items[1][1]), (91, "-- !!")]
    documents = [(i, " ".join(prose(60, 100 + i))) for i in range(12)]
    documents[1] = (1, "Intro " + items[0][1].upper().replace(" ", ",\n") + " end")
    documents[2] = (2, items[0][1][: len(items[0][1]) // 2] + " zzz " + items[1][1])
    documents[3] = (3, " ".join([items[2][1]] * 3))
    documents += [(50, None), (51, ""), (52, "...!"), (None, items[1][1]), (3, items[7][1]), (3, items[7][1])]
    frame = spark.createDataFrame([(*d, "x") for d in documents], "doc_id bigint, text string, items string")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    # A null item id is no item name, so its window counts as hit but names nothing.
    want = brute(documents, items)
    got = result(benchmark_hits(frame, bench))
    assert [(a, b, c, [x for x in d if x != "None"]) for a, b, c, d in want] == got


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string")
    bench = spark.createDataFrame([], "item_id bigint, text string")
    assert result(benchmark_hits(documents, bench)) == [(1, 3, 0, [])]
    assert result(benchmark_hits(documents.limit(0), bench)) == []
