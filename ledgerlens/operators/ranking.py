"""Exact ranks, medians and Gini sums within groups, without a group in one task.

A window over a whole day (to rank its values) puts the day in one task, and
Spark's exact `percentile` merges all of a day's distinct values in one task
too. Both break when one day or token holds a large share of the data.

`value_ranks` instead:
  1. counts each distinct (group, value): a hash aggregate, partial before the shuffle;
  2. cuts each group's distinct values into `buckets` contiguous value ranges
     at approximate quantiles (a bounded sketch per group). These bounds, one
     row for each group, are broadcast, so that no group is gathered in one
     task to meet them: groups are days or the like, never wallets;
  3. ranks values inside each (group, bucket) with a window, so a window
     holds about 1/buckets of a group's distinct values;
  4. adds each bucket's offset, the count of all lower buckets, from a small
     (group, bucket) table.
The counts of step 1 are shuffled once: steps 2 to 4 use the same columns of them.
The result is exact whatever the quality of the quantile bounds: buckets are
contiguous value ranges by construction, and the bounds only balance them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 128


def _with_bucket(df: DataFrame, value: str, bounds: str, n_bounds: int, out: str) -> DataFrame:
    """Add `out`, the number of entries of the sorted array `bounds` below `value`.

    A binary search unrolled into log2(n) projections of `element_at`, one
    step per projection so that each step refers to the previous position
    by name; the expressions stay small and code-generated.
    """
    step = 1
    while step * 2 <= n_bounds:
        step *= 2
    df = df.withColumn(out, F.lit(0))
    while step >= 1:
        cand = F.col(out) + F.lit(step)
        df = df.withColumn(
            out,
            F.when(
                (cand <= F.lit(n_bounds)) & (F.element_at(F.col(bounds), cand) < F.col(value)), cand
            ).otherwise(F.col(out)),
        )
        step //= 2
    return df


def value_ranks(df: DataFrame, keys: list[str], value: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per (keys, distinct value): `cnt` copies and `below`, the count of smaller values.

    Also carries `n`, the group's total count. NULL values are ignored.
    """
    keys = list(keys)
    vals = df.filter(F.col(value).isNotNull())
    counted = vals.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cnt"))
    counted = counted.withColumn("_v", F.col(value).cast("double"))

    n_bounds = max(buckets - 1, 1)
    probs = [i / buckets for i in range(1, buckets)] or [0.5]
    accuracy = max(10_000, buckets * 50)
    stats = [F.percentile_approx("_v", probs, accuracy).alias("_bounds"), F.sum("cnt").alias("n")]
    if keys:
        with_b = counted.join(F.broadcast(counted.groupBy(*keys).agg(*stats)), keys, "inner")
    else:
        bounds = counted.agg(*stats)
        with_b = counted.withColumns({c: bounds.select(c).scalar() for c in bounds.columns})
    with_b = _with_bucket(with_b, "_v", "_bounds", n_bounds, "_bucket").drop("_bounds")

    # `n` belongs to the group, so it goes along as one of its keys.
    group = [*keys, "n"]
    # Rank inside each bucket; ordering by the exact value keeps ties together.
    w_in = (
        Window.partitionBy(*group, "_bucket")
        .orderBy(F.col(value).asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = with_b.withColumn("_below_in", F.coalesce(F.sum("cnt").over(w_in), F.lit(0)))

    per_bucket = with_b.groupBy(*group, "_bucket").agg(F.sum("cnt").alias("_bucket_cnt"))
    w_b = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *group, "_bucket", F.coalesce(F.sum("_bucket_cnt").over(w_b), F.lit(0)).alias("_offset")
    )
    out = local.join(offsets, [*group, "_bucket"], "inner")
    return out.select(
        *keys,
        value,
        F.col("cnt").cast("bigint").alias("cnt"),
        (F.col("_offset") + F.col("_below_in")).cast("bigint").alias("below"),
        F.col("n").cast("bigint").alias("n"),
    )


def exact_median(df: DataFrame, keys: list[str], value: str, out: str = "median",
                 buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Linearly interpolated median per group, as a double: the mean of the two
    middle values for an even count, each repeated value counted every time."""
    ranks = value_ranks(df, keys, value, buckets)
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.ceil((F.col("n") + 1) / 2)
    v = F.col(value).cast("double")
    hit_lo = (F.col("below") < lo) & (lo <= F.col("below") + F.col("cnt"))
    hit_hi = (F.col("below") < hi) & (hi <= F.col("below") + F.col("cnt"))
    picked = ranks.filter(hit_lo | hit_hi).select(
        *keys, F.when(hit_lo, v).alias("_lo"), F.when(hit_hi, v).alias("_hi")
    )
    grouped = picked.groupBy(*keys) if keys else picked.groupBy()
    return grouped.agg(((F.max("_lo") + F.max("_hi")) / F.lit(2.0)).alias(out))


def gini_terms(df: DataFrame, keys: list[str], value: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per group: n, total and the Gini coefficient of `value` (ascending ranks).

    gini = sum_i (2i - n - 1) v_i / (n * sum v), i = 1..n over the sorted values;
    0 when the total is 0. A distinct value with c copies and L smaller values
    holds ranks L+1..L+c, so its share of sum_i i*v_i is v*(c*L + c(c+1)/2);
    the order among equal values does not matter.
    """
    ranks = value_ranks(df, keys, value, buckets)
    v = F.col(value).cast("double")
    c = F.col("cnt").cast("double")
    rank_sum = v * (c * F.col("below").cast("double") + c * (c + 1) / 2)
    grouped = ranks.groupBy(*keys) if keys else ranks.groupBy()
    agg = grouped.agg(
        F.first("n").alias("n"),
        F.sum(F.col(value) * F.col("cnt")).alias("total"),
        F.sum(rank_sum).alias("_rank_sum"),
    )
    n = F.col("n").cast("double")
    total = F.col("total").cast("double")
    gini = F.when(
        F.col("total") == 0, F.lit(0.0)
    ).otherwise((F.lit(2.0) * F.col("_rank_sum") - (n + 1) * total) / (n * total))
    return agg.select(*keys, "n", "total", gini.alias("gini"))
