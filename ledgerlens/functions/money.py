"""Exact scaling of token amounts and USD arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def scale_raw_amount(raw, decimals, default_decimals: int = 18) -> Column:
    """raw / 10^decimals, exactly, as decimal(38,18).

    Dividing a decimal(38,0) silently keeps only six places, so the scaling is
    written as a decimal literal with an exponent and cast; the cast is exact
    and gives NULL when the result does not fit.
    """
    d = F.coalesce(_col(decimals), F.lit(default_decimals))
    text = F.concat(_col(raw).cast("string"), F.lit("E-"), d.cast("string"))
    return text.try_cast("decimal(38,18)")


def to_usd(amount, price, fill_zero: bool = False) -> Column:
    """|amount| * price rounded half up to 6 places, as decimal(28,6); NULL if either is.

    With `fill_zero`, a missing or zero price gives 0 instead of NULL.
    """
    # decimal(38,18) * decimal(28,12) is carried at scale 6, rounded half up
    # from the exact product; try_multiply gives NULL instead of an overflow error.
    product = F.try_multiply(
        F.abs(_col(amount)).cast("decimal(38,18)"), _col(price).cast("decimal(28,12)")
    )
    usd = F.round(product, 6).try_cast("decimal(28,6)")
    if fill_zero:
        priced = F.nullif(_col(price).cast("decimal(28,12)"), F.lit(0).cast("decimal(28,12)"))
        usd = F.when(priced.isNull(), F.lit(0).cast("decimal(28,6)")).otherwise(F.coalesce(usd, F.lit(0).cast("decimal(28,6)")))
    return usd


def round_half_up(c, places: int) -> Column:
    """Round a double half up on its decimal digits: floor(x * 10^n + 0.5) / 10^n.

    Written out so that the same formula can be stated in SQL elsewhere.
    """
    factor = float(10**places)
    return F.floor(_col(c) * F.lit(factor) + F.lit(0.5)) / F.lit(factor)
