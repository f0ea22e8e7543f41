"""Column expressions over texts that the native text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def spaced_words(text: Column) -> Column:
    """Words of a text, cut at white space; none for an empty or null text."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.filter(F.split(bare, f"[{WHITE_SPACE}]+"), lambda x: x != "")


def numbers(values: Iterable, kind: str) -> Column:
    """A constant array of numbers, built from one literal so that long ones plan fast."""
    listed = ",".join(map(repr, values))
    return F.split(F.lit(listed), ",").cast(f"array<{kind}>") if listed else F.array().cast(f"array<{kind}>")


def runs(codes: Column, size: int) -> Column:
    """A code for each run of `size` neighbouring codes; none if there are fewer."""
    return bind(
        codes,
        lambda c: F.when(F.size(c) < size, F.array().cast("array<bigint>")).otherwise(
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.size(c) - size, F.lit(0))),
                lambda i: F.xxhash64(*(F.get(c, i + k) for k in range(size))),
            )
        ),
    )


def covered(starts: Column, size: int) -> Column:
    """How many places windows of `size` cover, given their sorted starts."""
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")),
        lambda a, s: F.struct(
            (a.n + s + size - F.greatest(a.to, s)).alias("n"), (s + size).alias("to")
        ),
    ).n
