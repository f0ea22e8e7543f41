"""Find licence notices in texts.

Texts are cut into overlapping windows about as long as a template. MinHash bands
retrieve the templates a window may hold, and the share of the template's shingles
that the window really holds decides. Templates are few and bounded, so they travel
with the plan, and the scan needs no join and no shuffle.

Notices of related licences share most of their words, so several templates may fit one
place. A template gives way if another one accounts for all the words it was found by,
and for more.

A window that holds a template at the threshold has a Jaccard similarity of 0.23 or
more with it. With BANDS bands of one value each, fewer than one in 200,000 such
windows is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import session
from ledgerlens.llm.expressions import bind, numbers, runs

SHINGLE = 5
BANDS = 48

_GNU = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_GNU_WORDINGS = (
    "{} version {}",
    "{} v{}",
    "{} {}",
    "under the terms of the {} as published by the Free Software Foundation, either version {} of the License",
    "under the terms of the {} as published by the Free Software Foundation, version {} of the License",
)
_GRANTED = ("licensed under", "released under", "distributed under", "available under", "terms of")
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

#: Notices by SPDX identifier, as authors put them into their works. All BSD licences open with
#: the same sentence, so they are told apart by what follows their second condition.
TEMPLATES = (
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    *((name, f"{how} the {name} License") for name in ("MIT", "ISC") for how in _GRANTED),
    ("Apache-2.0", "under the Apache License 2.0"),
    ("Apache-2.0", "under the Apache 2.0 License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED"),
    *((name, wording.format(title, version)) for name, title, version in _GNU for wording in _GNU_WORDINGS),
    ("BSD-2-Clause", "materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY"),
    ("BSD-2-Clause", "under the BSD 2-Clause License"),
    ("BSD-2-Clause", "under the 2-Clause BSD License"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this software"),
    ("BSD-3-Clause", "The name of the author may not be used to endorse or promote products derived from this software"),
    ("BSD-3-Clause", "under the BSD 3-Clause License"),
    ("BSD-3-Clause", "under the 3-Clause BSD License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License v. 2.0"),
    ("BSL-1.0", "under the Boost Software License, Version 1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    *((f"CC-{short}-4.0", f"under CC {short} 4.0") for short, _ in _CREATIVE_COMMONS),
    *((f"CC-{short}-4.0", f"Creative Commons {title} 4.0") for short, title in _CREATIVE_COMMONS),
)


def _shingles(text: Column) -> Column:
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda x: x != "")
    return runs(F.transform(words, lambda x: F.xxhash64(x)), SHINGLE)


def _bands(shingles: Column) -> Column:
    """The smallest hash of the shingles under each of BANDS hash functions, marked with its band."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(BANDS)),
        lambda band: F.xxhash64(band, F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, band)))),
    )


def _templates(spark: SparkSession, templates) -> tuple[Column, list[int], list[int]]:
    """Templates as a constant, the codes of all their shingles, and the window sizes they need."""
    rows = spark.createDataFrame(list(templates), "name string, text string").select("name", _shingles(F.col("text")).alias("s"))
    rows = rows.filter(F.size("s") > 0).select("name", "s", _bands(F.col("s")).alias("bands")).collect()
    constant = F.array(
        *(
            F.struct(F.lit(r.name).alias("name"), numbers(r.s, "bigint").alias("shingles"), numbers(r.bands, "bigint").alias("bands"))
            for r in rows
        )
    )
    return constant, sorted({x for r in rows for x in r.s}), sorted({1 << (len(r.s) - 1).bit_length() for r in rows})


def scan_licenses(documents: DataFrame, templates=TEMPLATES, percent: int = 75, text: str = "text") -> DataFrame:
    """`documents` with `licenses`: the sorted names of the notices each text holds.

    A notice counts if a window holds at least `percent` of its five-word shingles and
    no other notice fits the same words better. Where several fit equally, as when a
    header leaves out the version, all of them are named.
    Case and punctuation do not matter. Null, empty and very short texts hold none.
    Templates of fewer than five words are ignored. Rows are judged one by one. A
    column that is already called `licenses` is replaced.
    """
    spark = session.configure(documents.sparkSession)
    constant, known, sizes = _templates(spark, templates)
    nothing = F.array().cast("array<string>")
    if not known:
        return documents.withColumn("licenses", nothing)
    known_codes = numbers(known, "bigint")

    def windows(shingles: Column) -> Column:
        """Windows of each size that have any shingle of a template."""

        def cut(size: int) -> Column:
            step = max(1, size // 2)
            starts = F.sequence(F.lit(1), F.size(shingles), F.lit(step))
            return F.transform(starts, lambda i: F.slice(shingles, i, size + step))

        return F.filter(F.concat(*map(cut, sizes)), lambda x: F.arrays_overlap(x, known_codes))

    def notices(window: Column) -> Column:
        """The templates that a window holds, each with those of its shingles that are there."""

        def found(bands: Column) -> Column:
            near = F.filter(constant, lambda t: F.arrays_overlap(t.bands, bands))
            held = F.transform(
                near, lambda t: F.struct(t["name"].alias("name"), F.size(t.shingles).alias("n"), F.array_intersect(t.shingles, window).alias("held"))
            )
            return F.filter(held, lambda t: F.size(t.held) * 100 >= t.n * percent)

        return bind(_bands(window), found)

    def best(found: Column) -> Column:
        def beaten(x: Column) -> Column:
            return F.exists(found, lambda y: (F.size(y.held) > F.size(x.held)) & (F.size(F.array_except(x.held, y.held)) == 0))

        return F.transform(F.filter(found, lambda x: ~beaten(x)), lambda x: x["name"])

    licenses = bind(
        _shingles(F.col(text)),
        lambda s: F.when(
            F.arrays_overlap(s, known_codes),
            F.sort_array(F.array_distinct(bind(F.array_distinct(F.flatten(F.transform(windows(s), notices))), best))),
        ).otherwise(nothing),
    )
    return documents.withColumn("licenses", licenses)
