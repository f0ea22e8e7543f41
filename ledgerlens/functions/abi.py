"""Ethereum ABI words as Spark columns.

A word is 64 hex digits, big-endian; signed words are two's complement. Spark
decimals stop at 38 digits and `conv` at 64 bits, so a word is read as two
16-digit halves of its low 128 bits folded into decimal(38,0); anything
outside +-(10^38 - 1) becomes NULL. A negative word is complemented digit by
digit and read as -1 - value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = 64
_HEX_DIGITS = "0123456789abcdef"
_COMPLEMENT = "fedcba9876543210"
_TWO_64 = "CAST('18446744073709551616' AS DECIMAL(20,0))"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def clean_data(data) -> Column:
    """Lower-cased log data, or NULL unless it is 0x followed by whole 64-digit words."""
    d = F.lower(_col(data))
    return F.when(d.rlike("^0x([0-9a-f]{64})+$"), d)


def word_count(clean) -> Column:
    return ((F.length(_col(clean)) - F.lit(2)) / F.lit(WORD)).cast("int")


def word(clean, index: int) -> Column:
    """Word `index` (0-based) of cleaned data; NULL if absent."""
    return F.when(
        word_count(clean) > F.lit(index), F.substring(_col(clean), 3 + WORD * index, WORD)
    )


def _fold_low128(w: Column) -> Column:
    hi = F.conv(F.substring(w, 33, 16), 16, 10).cast("decimal(20,0)")
    lo = F.conv(F.substring(w, 49, 16), 16, 10).cast("decimal(20,0)")
    return F.try_add(F.try_multiply(hi, F.expr(_TWO_64)), lo).try_cast("decimal(38,0)")


def _high_zero(w: Column) -> Column:
    return F.substring(w, 1, 32) == F.lit("0" * 32)


def uint_word(w) -> Column:
    """Unsigned word -> decimal(38,0); NULL if absent or beyond 38 digits."""
    w = _col(w)
    return F.when(_high_zero(w), _fold_low128(w))


def int_word(w) -> Column:
    """Two's-complement word -> decimal(38,0); NULL if absent or beyond +-(10^38 - 1)."""
    w = _col(w)
    negative = F.substring(w, 1, 1) >= F.lit("8")
    comp = F.when(negative, F.translate(w, _HEX_DIGITS, _COMPLEMENT)).otherwise(w)
    mag = F.when(_high_zero(comp), _fold_low128(comp))
    minus_one = F.lit(-1).cast("decimal(1,0)")
    return F.when(negative, F.try_subtract(minus_one, mag).try_cast("decimal(38,0)")).otherwise(mag)


def topic_address(topics, index: int) -> Column:
    """0x plus the last 40 hex digits of topics[index], lower case; NULL if absent."""
    t = F.try_element_at(_col(topics), F.lit(index + 1))
    return F.when(t.isNotNull(), F.concat(F.lit("0x"), F.lower(F.substring(t, -40, 40))))
