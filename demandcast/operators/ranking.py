"""Exact top-k and exact median that never funnel a whole table into one task.

Both find a value threshold with ``percentile_approx`` (a mergeable sketch,
aggregated partially on every task), check it exactly with counts, and only
then move the bounded slice of rows near the threshold to one place.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sketch accuracy floor; the relative rank error of percentile_approx is 1/accuracy.
MIN_ACCURACY = 10_000
MAX_ACCURACY = 10_000_000


def _accuracy(n: int, slice_rows: int) -> int:
    """Accuracy so that the sketch's rank error is a tenth of ``slice_rows``."""
    wanted = int(10 * n / max(slice_rows, 1)) + 1
    return max(MIN_ACCURACY, min(MAX_ACCURACY, wanted))


def top_k(df: DataFrame, value: str, tie_keys: Sequence[str], k: int, rank_col: str = "rank",
          materialize: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The ``k`` rows with the largest ``value``, ties broken by ``tie_keys`` ascending.

    Adds ``rank_col`` = 1, 2, 3 ... in that order.  When the input holds more
    than ``k`` rows, a threshold t with at least ``k`` rows at or above it is
    found first (exactly verified by a count), so the final ordered take only
    sees rows >= t, about 1.25 k of them, instead of k rows from every task.
    The result is exact: every row of the true top-k has value >= t.
    ``materialize`` (for example a checkpoint) is applied to the input before
    the threshold search, which reads it several times.
    """
    order: list[Column] = [F.col(value).desc()] + [F.col(c).asc() for c in tie_keys]
    n = df.count()
    if n > k and materialize is not None:
        df = materialize(df)
    candidates = df
    if n > k:
        share = min(1.0, 1.25 * k / n)
        while share < 1.0:
            accuracy = _accuracy(n, int(share * n) - k + 1)
            threshold = df.agg(F.percentile_approx(value, 1.0 - share, accuracy)).first()[0]
            if threshold is None:
                break
            if df.where(F.col(value) >= F.lit(threshold)).count() >= k:
                candidates = df.where(F.col(value) >= F.lit(threshold))
                break
            share = min(1.0, share * 2)
    top = candidates.orderBy(*order).limit(k)
    # At most k rows remain, already in one partition after the ordered take.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def exact_median(df: DataFrame, value: str, slice_target: int = 100_000) -> float | None:
    """Exact median of the non-null ``value`` (mean of the two middle values when even).

    A sketch brackets the middle ranks; counts verify the bracket; only the
    distinct values inside it (bounded by the sketch error) reach the driver.
    """
    values = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("v"))
    n = values.count()
    if n == 0:
        return None
    lo_rank, hi_rank = (n + 1) // 2, n // 2 + 1
    accuracy = _accuracy(n, slice_target)
    margin = min(0.5, 2.0 / accuracy + 0.0)
    lo, hi = values.agg(
        F.percentile_approx("v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy)
    ).first()[0]
    stats = values.agg(
        F.sum(F.when(F.col("v") < F.lit(lo), 1).otherwise(0)).alias("below"),
        F.sum(F.when((F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi)), 1).otherwise(0)).alias("inside"),
    ).first()
    below, inside = int(stats["below"] or 0), int(stats["inside"] or 0)
    if below >= lo_rank or below + inside < hi_rank:
        # The sketch missed (possible only with extreme ties); fall back to the full range.
        window = values
        below = 0
    else:
        window = values.where((F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi)))
    counts = window.groupBy("v").count().orderBy("v").collect()
    wanted = {lo_rank - below, hi_rank - below}
    found: dict[int, float] = {}
    seen = 0
    for row in counts:
        first, seen = seen + 1, seen + row["count"]
        for r in wanted:
            if first <= r <= seen:
                found[r] = row["v"]
        if len(found) == len(wanted):
            break
    return (found[lo_rank - below] + found[hi_rank - below]) / 2.0


def grouped_median(df: DataFrame, group: str, value: str, accuracy: int = MIN_ACCURACY) -> DataFrame:
    """Exact median of ``value`` per ``group`` and the group's ``n`` rows, for few groups of any size.

    A sketch brackets each group's middle ranks.  Rows below the bracket are
    only counted, so the ordered step sees the distinct values within it.
    """
    margin = 2.0 / accuracy
    brackets = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy).alias("bracket")
    )
    rows = df.select(group, value).join(F.broadcast(brackets), group)
    # All smaller values count as one entry in front of the bracket.
    entry = F.when(F.col(value) >= F.col("bracket")[0], F.col(value))
    counts = rows.where(F.col(value) <= F.col("bracket")[1]).groupBy(group, "n", entry.alias("entry")).count()
    so_far = F.sum("count").over(Window.partitionBy(group).orderBy(F.col("entry").asc_nulls_first()))
    ranked = counts.withColumn("last", so_far).withColumn("first", F.col("last") - F.col("count") + 1)
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1

    def at(rank: Column) -> Column:
        return F.max(F.when(rank.between(F.col("first"), F.col("last")), F.col("entry")))

    return ranked.groupBy(group, "n").agg(((at(low) + at(high)) / 2).alias("median"))
