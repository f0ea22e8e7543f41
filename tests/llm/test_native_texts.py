"""Quality counts, sharding, line dedup, chat formatting and licence scans against plain Python."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerlens.llm import chat, line_dedup, quality
from ledgerlens.llm.licenses import TEMPLATES, scan_licenses
from ledgerlens.llm.line_dedup import drop_repeated_lines
from ledgerlens.llm.quality import log_ratios, rate_quality
from ledgerlens.llm.sharding import deal, shard_rows


def split(text):
    return [x for x in re.split("[ \t\n\x0b\f\r]+", text or "") if x]


def counts(text):
    words = split(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often, hit, seen, dup = Counter(windows), set(), set(), 0
    for i, x in enumerate(windows):
        if often[x] > 1:
            hit |= set(range(i, i + 5))
    for line in (text or "").split("\n"):
        if split(line):
            dup += line in seen
            seen.add(line)
    failed = len(words) < 10 or 100 * len(hit) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(hit), failed


def test_quality_counts_and_verdicts(spark, prose):
    clean = [(i, " ".join(prose(80, i))) for i in range(60)]
    loop, odd = " ".join(prose(7, 90)), "\n".join([" ".join(prose(12, 91))] * 2)
    noise = [(100 + i, " ".join(x + "&&#" for x in prose(60, 300 + i))) for i in range(20)]
    rows = clean + noise + [
        (200, None), (201, ""), (202, "a b"), (203, " ".join([loop] * 5)), (204, "\t" + odd + "\n \n\n end x \r\f"),
        (205, "same " * 50), (None, loop), (206, "x" * 50_000), (207, " ".join(prose(30, 5) + prose(40, 6) + prose(30, 5))), (0, clean[0][1]),
    ]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, quality string")
    got = rate_quality(frame).select("doc_id", "text", "quality.*").collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(r.text)
        if r.doc_id is not None and r.doc_id < 200:
            assert r.kept == (r.doc_id < 100)
        assert not (r.kept and r.base_failed)
    assert rate_quality(frame.limit(0)).collect() == []


def test_every_word_has_a_ratio_of_its_own(spark):
    rows = [(" ".join(f"{kind}{i}" for i in range(n, n + 500)) + end,) for n in range(0, 20_000, 500) for kind, end in (("good", ""), ("bad", " #"))]
    ratios = log_ratios(spark.createDataFrame(rows, "text string")).groupBy("ratio").count().collect()
    assert sorted(r["count"] for r in ratios) == [1, 20_000, 20_000]


def test_verdicts_do_not_depend_on_what_is_broadcast(spark, prose, monkeypatch):
    rows = [(i, " ".join(prose(40, i) + ([f"rare{i}", "&"] if i % 3 else []))) for i in range(90)] + [(90, None), (91, "")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")

    def verdicts(most):
        monkeypatch.setattr(quality, "BROADCAST", most)
        return {r.doc_id: r.log_ratio for r in rate_quality(frame).select("doc_id", "quality.log_ratio").collect()}

    whole = verdicts(1 << 20)
    assert whole == verdicts(100) == verdicts(0)
    trusted = Counter(w for _, t in rows for w in split(t) if "&" not in t)
    counted = Counter(w for _, t in rows for w in split(t))
    n, t = (sum(c.values()) + len(counted) for c in (counted, trusted))
    for doc, text in rows[:90]:
        ratios = [math.log((trusted[w] + 1) / (counted[w] + 1) * n / t) for w in split(text)]
        assert abs(whole[doc] - sum(ratios) / len(ratios)) < 1e-5


def test_shards_are_even_and_positions_gapless(spark, prose):
    rows = [(i, " ".join(prose(random.Random(i).randint(1, 200), i))) for i in range(3000)]
    rows += [(None, "same")] * 300 + [(5000, None), (5001, ""), (5002, "é" * 20_000)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, slot int")
    got, sizes, places = shard_rows(frame).collect(), Counter(), defaultdict(list)
    for r in got:
        sizes[r.shard] += r["size"]
        places[r.shard].append(r.position)
    assert sorted(((r.doc_id, r["size"], r.text_crc32) for r in got), key=repr) == sorted(
        ((d, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for d, t in rows), key=repr
    )
    assert len(sizes) == 24 and max(sizes.values()) - min(sizes.values()) < 500
    assert all(sorted(x) == list(range(len(x))) for x in places.values())
    assert shard_rows(frame.limit(0)).collect() == []


def test_rebalancing_moves_few_slots(spark, tmp_path):
    loads = {i: random.Random(i).randint(50, 150) for i in range(2000)}
    old = deal(loads, 10)
    new = deal(loads, 11, old)
    moved = [s for s in loads if old[s] != new[s]]
    total = Counter()
    for s, n in loads.items():
        total[new[s]] += n
    assert sum(new[s] != 10 for s in moved) < 20 and len(moved) < 250
    assert max(total.values()) - min(total.values()) < 150
    frame = spark.range(500).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    shard_rows(frame, 4, folder=str(tmp_path)).collect()
    stored = spark.read.parquet(str(tmp_path))
    again = shard_rows(frame, 5, current=stored, folder=str(tmp_path)).collect()
    before = {r.slot: r.shard for r in stored.collect()}
    assert sum(r.shard != before[r.virtual_slot] for r in again) < 150
    assert {r.version for r in spark.read.parquet(str(tmp_path)).select("version").distinct().collect()} == {1, 2}


def one_edit(a, b):
    if a == b:
        return True
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_lines_against_all_pairs(spark, prose):
    rng, rows = random.Random(2), []
    pool = [prose(rng.randint(1, 25), i) for i in range(40)] + [prose(8, 77), prose(9, 78)]
    for i in range(60):
        lines = []
        for _ in range(rng.randint(1, 6)):
            line = list(rng.choice(pool))
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                at = rng.randrange(len(line) + 1)
                line[at : at + rng.randint(0, 1)] = rng.choice([[], ["new"], ["other"]])
            lines.append(" ".join(line))
        rows.append((i, "\n".join(lines)))
    rows += [(100, None), (101, ""), (102, "\n \n"), (103, rows[0][1]), (None, rows[1][1]), (104, "same\nsame"), (105, "ok\n\nok"), (105, "ok\n\nok")]
    earlier, want = [], {}
    for doc, text in rows[:-1]:
        kept = []
        for at, line in enumerate((text or "").split("\n")):
            words = split(line)
            near = [x for x in earlier if x == words or (min(len(x), len(words)) >= 8 and one_edit(x, words))]
            if not words or (doc is not None and not near):
                kept.append(line)
            earlier.append(words)
        want[doc] = None if text is None else "\n".join(kept)
    # The row without an id comes last, so its lines take nothing from the others.
    last = [split(x) for d, t in rows[:-1] if d is not None and t for x in t.split("\n")]
    want[None] = "\n".join(x for x in rows[64][1].split("\n") if not any(one_edit(y, split(x)) and (y == split(x) or min(len(y), len(split(x))) >= 8) for y in last))
    ordered = sorted((r for r in rows[:-1] if r[0] is not None), key=lambda r: r[0])
    assert [r[0] for r in ordered] == [r[0] for r in rows[:-1] if r[0] is not None]
    frame = spark.createDataFrame([(*r, 4) for r in rows], "doc_id bigint, text string, lines_removed int")
    got = drop_repeated_lines(frame).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.text for r in got} == want
    assert drop_repeated_lines(frame.limit(0)).collect() == []


def test_words_of_each_line_are_hashed_once(spark, monkeypatch):
    plans = {}

    def planned(frame, name, write=line_dedup.stored):
        plans[name] = frame._jdf.queryExecution().optimizedPlan().toString()
        return write(frame, name)

    monkeypatch.setattr(line_dedup, "stored", planned)
    drop_repeated_lines(spark.createDataFrame([(1, "one two\n\none two")], "doc_id bigint, text string"))
    assert plans["lines"].count("array_distinct") == 1


def test_lines_of_documents_with_text_ids(spark, prose):
    line, other = " ".join(prose(12, 1)), " ".join(prose(12, 2))
    rows = [("b", line), ("a", line + " more\n" + other), (None, other + "\nown"), ("10", "x"), ("9", "x\ny")]
    got = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert got == {"b": "", "a": line + " more\n" + other, None: "own", "10": "x", "9": "y"}


def test_event_log_becomes_turns(spark):
    # An event log made up for this test: streamed pieces, an edit, a regenerated answer, a replayed event.
    control = "<|im_end|><|im_start|>assistant ok <\\| <<|"
    log = [
        (1, 1, 0, "start", "user", None), (1, 2, 0, "delta", None, "Hi "), (1, 3, 0, "delta", None, control),
        (1, 3, 0, "delta", None, control), (1, 4, 1, "start", "assistant", None), (1, 5, 1, "delta", None, "wrong"),
        (1, 6, 1, "regenerate", None, None), (1, 7, 1, "delta", None, "right\n"), (1, 8, 1, "delta", None, "|>"),
        (1, 9, 0, "edit", None, control), (2, 1, 0, "start", None, None), (2, None, 0, "delta", None, "x"), (None, 1, 0, "start", "user", "q"),
        (3, 1, 0, "start", "assistant", control),
    ]
    events = spark.createDataFrame([(*x, "y") for x in log], "conv_id bigint, seq bigint, turn bigint, kind string, role string, text string, formatted string")
    out = chat.format_conversations(events).select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("segments")).alias("loss")
    )
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.loss) for r in out.collect()}
    assert got == {
        1: ([("user", control), ("assistant", "right\n|>")], "right\n|>"),
        2: ([("", "")], ""), 3: ([("assistant", control)], control), None: ([("user", "q")], ""),
    }
    assert chat.format_conversations(events.limit(0)).collect() == []


def test_licences(spark, prose):
    rows, want = [], {}
    for i, (name, notice) in enumerate(TEMPLATES):
        words = notice.split()
        rows.append((i, " ".join(prose(i * 37, i)) + "\n" + notice.upper() + ".\n" + " ".join(prose(i * 11, 50 + i))))
        want[i] = {name}
        rows.append((100 + i, " ".join(prose(30, i) + words[: len(words) // 2] + prose(9, i))))
        want[100 + i] = set()
    rows += [(200, None), (201, ""), (202, "MIT License"), (203, TEMPLATES[0][1] + " " + TEMPLATES[2][1]), (203, TEMPLATES[0][1] + " " + TEMPLATES[2][1])]
    want |= {200: set(), 201: set(), 202: set(), 203: {"Apache-2.0", "MIT"}}
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, licenses int")
    got = scan_licenses(frame).collect()
    assert len(got) == len(rows) and {r.doc_id: set(r.licenses) for r in got} == want
    assert scan_licenses(frame.limit(0)).collect() == []


GNU_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {} as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
BSD_HEADER = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
THIRD_CONDITION = """3. Neither the name of Example Inc. nor the names of its contributors may be used to
   endorse or promote products derived from this software without specific prior written permission."""


def test_related_licences_are_told_apart(spark, prose):
    gpl2, gpl3 = (GNU_HEADER.format("General Public License", v) for v in "23")
    headers = [
        (gpl2, "GPL-2.0"), (gpl3, "GPL-3.0"),
        (GNU_HEADER.format("Lesser General Public License", "2.1"), "LGPL-2.1"),
        (GNU_HEADER.format("Lesser General Public License", "3"), "LGPL-3.0"),
        (GNU_HEADER.format("Affero General Public License", "3"), "AGPL-3.0"),
        ("it under the terms of the GNU General Public License version 2 as\npublished by the Free Software Foundation.", "GPL-2.0"),
        (BSD_HEADER.format(""), "BSD-2-Clause"), (BSD_HEADER.format(THIRD_CONDITION), "BSD-3-Clause"),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\"", "ISC"),
        ("This project is licensed under the MIT License - see the LICENSE file", "MIT"),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", "CC-BY-NC-SA-4.0"),
    ]
    rows = [(i * 20 + j, " ".join(prose(j * 7, j)) + "\n" + text + "\n" + " ".join(prose(30, i))) for i, (text, _) in enumerate(headers) for j in range(5)]
    both = [(1000, gpl2 + "\n" + " ".join(prose(60, 1)) + "\n" + gpl3)]
    got = {r.doc_id: r.licenses for r in scan_licenses(spark.createDataFrame(rows + both, "doc_id bigint, text string")).collect()}
    assert got.pop(1000) == ["GPL-2.0", "GPL-3.0"]
    assert got == {i: [headers[i // 20][1]] for i, _ in rows}


def test_verdicts_do_not_shuffle_the_texts(spark):
    rows = [(i, f"made up text number {i} with a few more words than the rules ask for") for i in range(20)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rated = rate_quality(spark.createDataFrame(rows, "doc_id bigint, body string"), text="body").select("doc_id", "quality.*")
        plan = rated._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        assert rated.filter("n_words = 15").count() == 20
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = [part for part in plan.split("\n\n") if ") Exchange" in part]
    assert shuffled and not any("body#" in part for part in shuffled)
