"""Exact and approximate quantiles that scale past one task's memory.

Exact quantiles with linear interpolation need the values at given ranks of
the sorted column. A global sort window or Spark's ``percentile`` aggregate
would gather every distinct value in one task. Instead:

1. count rows per distinct value (a partially aggregated group-by);
2. cut the distinct values into ranges of about 200,000 values at
   approximate quantile edges, and count rows per range (one small row per
   range reaches the driver); small inputs form a single range;
3. find the range holding each wanted rank, and sort only those ranges,
   each in its own task, with a running sum of the counts.

Only a handful of values and the per-range counts ever leave the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from decimal import Decimal

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _rank_positions(n: int, probs) -> list[tuple[int, int, float]]:
    out = []
    for p in probs:
        pos = p * (n - 1)
        lo = math.floor(pos)
        hi = min(lo + 1, n - 1) if pos > lo else lo
        out.append((lo, hi, pos - lo))
    return out


def exact_quantiles(df: DataFrame, column: str, probs=(0.25, 0.75), values_per_range: int = 200_000) -> list:
    """Exact p-quantiles of the non-null values of ``column``.

    With the n values sorted and numbered 0 to n-1, the p-quantile is the
    value at position p*(n-1), interpolated linearly between neighbours.
    Returns floats, or None for each p when there are no values.
    """
    total, values = values_at_ranks(
        df, column, lambda n: {r for lo, hi, _ in _rank_positions(n, probs) for r in (lo, hi)}, values_per_range)
    if not total:
        return [None for _ in probs]
    out = []
    for lo, hi, frac in _rank_positions(total, probs):
        a, b = values[lo], values[hi]
        if isinstance(a, Decimal):
            q = a + (b - a) * Decimal(repr(frac))
            out.append(float(q))
        else:
            out.append(float(a) + (float(b) - float(a)) * frac)
    return out


def values_at_ranks(df: DataFrame, column: str, ranks: Callable[[int], Iterable[int]],
                    values_per_range: int = 200_000) -> tuple[int, dict]:
    """The number n of non-null values of ``column``, and the values at ``ranks(n)``, numbered from 0 in sorted order.

    The distinct values are cut into about distinct/``values_per_range``
    ranges, so no task ever sorts more than about ``values_per_range``
    distinct values, however large the input.
    """
    values = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    sizes = counts.agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("distinct")).first()
    total, distinct = sizes["total"], sizes["distinct"]
    if not total:
        return 0, {}
    ranges = max(1, math.ceil(distinct / values_per_range))
    if ranges == 1:
        bucketed = counts.withColumn("_b", F.lit(0.0))
        per_bucket = [(0, int(total))]
    else:
        edges_row = counts.agg(F.percentile_approx(
            F.col("v").cast("double"), [i / ranges for i in range(1, ranges)],
            max(10000, 10 * ranges)).alias("edges")).first()
        edges = sorted({e for e in (edges_row["edges"] or []) if e is not None and math.isfinite(e)})
        splits = [-math.inf] + edges + [math.inf]
        bucketed = Bucketizer(splits=splits, inputCol="_vd", outputCol="_b").transform(
            counts.withColumn("_vd", F.col("v").cast("double")))
        per_bucket = sorted((int(r["_b"]), int(r["n"])) for r in
                            bucketed.groupBy("_b").agg(F.sum("n").alias("n")).collect())

    wanted = sorted(set(ranks(total)))
    starts, acc = {}, 0
    for b, n in per_bucket:
        starts[b] = (acc, acc + n)
        acc += n
    locate = {}
    for r in wanted:
        for b, (s, e) in starts.items():
            if s <= r < e:
                locate[r] = (b, r - s)
                break
    need = sorted({b for b, _ in locate.values()})
    w = Window.partitionBy("_b").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = (bucketed.where(F.col("_b").isin([float(b) for b in need]))
              .withColumn("_upto", F.sum("n").over(w))
              .withColumn("_from", F.col("_upto") - F.col("n")))
    picks = []
    for r, (b, local) in locate.items():
        picks.append((F.col("_b") == float(b)) & (F.col("_from") <= local) & (F.col("_upto") > local))
    cond = picks[0]
    for c in picks[1:]:
        cond = cond | c
    found = [(int(x["_b"]), int(x["_from"]), int(x["_upto"]), x["v"])
             for x in ranged.where(cond).select("_b", "_from", "_upto", "v").collect()]

    def value_at(rank):
        b, local = locate[rank]
        for fb, lo, hi, v in found:
            if fb == b and lo <= local < hi:
                return v
        raise RuntimeError(f"rank {rank} not resolved")

    return total, {rank: value_at(rank) for rank in wanted}


def approx_quantiles(df: DataFrame, column: str, probs=(0.25, 0.75), accuracy: int = 10000) -> list:
    """Approximate quantiles (Greenwald-Khanna sketch, rank error about n/accuracy)."""
    row = df.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(F.col(column).cast("double"), list(probs), accuracy).alias("q")).first()
    q = row["q"]
    return [None for _ in probs] if q is None else [float(x) for x in q]
