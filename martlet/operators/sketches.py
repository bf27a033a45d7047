"""Approximate counts and ranks from mergeable sketches.

Both sketches here aggregate partially on every task and merge small states, so
a hot key costs no more than any other and nothing is sorted in one place.

- Distinct counts use Spark's DataSketches HyperLogLog (``hll_sketch_agg``). It
  keeps an exact list of hash coupons while a group is small, so small counts
  come out exact, and switches to 2^14 registers (about 0.8% relative standard
  error, so a 5% error is six standard deviations) once a group grows. Spark's
  older ``approx_count_distinct`` has no such sparse mode: one register
  collision among eight values already costs 12%.
- Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary) at
  accuracy 10,000, a rank error of about 0.0001 of the rows. Every quantile it
  returns is a value present in the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the register count of the distinct-count sketch.
DISTINCT_LG_K = 14
QUANTILE_ACCURACY = 10_000
# Cut points of the approximate percent rank: K + 1 quantiles at 0, 1/K, ..., 1.
RANK_CUTS = 1_000


def approx_distinct(column: str, lg_k: int = DISTINCT_LG_K) -> Column:
    """Estimated number of distinct non-NULL values; 0 exactly when there are none."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))


def approx_quantiles(df: DataFrame, value: str, probabilities: Sequence[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per probability p with an approximate p-quantile of ``value``."""
    ps = [float(p) for p in probabilities]
    quantiles = df.agg(F.percentile_approx(value, ps, accuracy).alias("_q"))
    return (quantiles
            .select(F.posexplode("_q").alias("_i", value))
            .select(F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("_i") + 1).alias("p"),
                    value))


def with_approx_percent_rank(df: DataFrame, value: str, out: str,
                             cuts: int = RANK_CUTS,
                             accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimate ``percent_rank() OVER (ORDER BY value)`` from a quantile summary.

    With q_i the approximate i/K quantile (i = 0..K), the estimate for v is
    #{i : q_i < v} / K, times n / (n - 1) for n rows. It depends on v alone (equal values, equal estimates),
    never decreases as v grows, lies in [0, 1], and is within 1/K plus the
    summary's rank error of the exact percent rank.

    One aggregation pass builds the summary; its K + 1 cut values reach the
    driver (bounded by K) and are applied to every row by a binary search
    (``Bucketizer``) inside the JVM.
    """
    probabilities = [i / cuts for i in range(cuts + 1)]
    row = df.agg(F.percentile_approx(F.col(value).cast("double"), probabilities, accuracy)
                 .alias("_q"), F.count(value).alias("_n")).collect()[0]
    quantiles = row["_q"] or []
    if not quantiles:
        return df.withColumn(out, F.lit(None).cast("double"))
    # A percent rank divides by the other rows, so the last of few rows still gets 1.
    scale = row["_n"] / (row["_n"] - 1) / cuts if row["_n"] > 1 else 0.0
    distinct = sorted(set(quantiles))
    # below[j] = number of cut indices i with q_i < distinct[j].
    below, seen = [], 0
    for v in distinct:
        below.append(seen)
        seen += quantiles.count(v)
    splits = [float("-inf")] + distinct + [float("inf")]
    as_double = "_v_double"
    bucketed = Bucketizer(splits=splits, inputCol=as_double, outputCol="_bucket",
                          handleInvalid="keep").transform(
        df.withColumn(as_double, F.col(value).cast("double")))
    # bucket b means distinct[b-1] <= v < distinct[b]; cuts strictly below v are
    # below[b-1] when v equals distinct[b-1], else all cuts up to distinct[b-1].
    below_arr = F.array(*[F.lit(x) for x in below + [seen]])
    dist_arr = F.array(*[F.lit(x) for x in distinct])
    b = F.col("_bucket").cast("int")
    at_cut = (b > 0) & (F.element_at(dist_arr, F.greatest(b, F.lit(1))) == F.col(as_double))
    strictly_below = F.when(b == 0, F.lit(0)).when(
        at_cut, F.element_at(below_arr, b)).otherwise(F.element_at(below_arr, b + 1))
    return (bucketed
            .withColumn(out, F.when(F.col(value).isNull(), F.lit(None).cast("double"))
                        .otherwise(F.least(strictly_below.cast("double") * scale, F.lit(1.0))))
            .drop(as_double, "_bucket"))
