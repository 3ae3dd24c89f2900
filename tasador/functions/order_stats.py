"""Exact order statistics and quantiles without a global sort or an unbounded buffer.

Spark's ``percentile`` is exact but merges every distinct value of a group in a
single task, and a window without a partition key sorts everything in one task.
Here the k-th smallest value is found by bracketing: an approximate quantile
sketch (bounded memory) proposes a narrow value range around the wanted rank,
one distributed count checks that the rank falls inside it and how many values
lie below, and only the distinct values inside the bracket are gathered, with
their counts. If those are more than ``gather_limit``, the bracket is cut in
two at a value that occurs, so the search ends however heavily values tie.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasador.session import land, scratch_path

SKETCH_ACCURACY = 10_000
GATHER_LIMIT = 100_000


def order_statistics(
    df: DataFrame,
    col: str,
    ranks: list[int],
    count: int | None = None,
    accuracy: int = SKETCH_ACCURACY,
    gather_limit: int = GATHER_LIMIT,
) -> list:
    """Values at the given 0-based ranks of ``col`` sorted ascending, nulls left out.

    Ties count once per row, as in a sort. Works for any orderable numeric column.
    """
    values = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    n = count if count is not None else values.count()
    for r in ranks:
        if not 0 <= r < n:
            raise ValueError(f"rank {r} outside 0..{n - 1}")
    wanted = sorted(set(ranks))
    if not wanted:
        return []
    if n <= gather_limit:
        ordered = values.agg(F.sort_array(F.collect_list("v"))).first()[0]
        return [ordered[r] for r in ranks]
    result = {}
    for r, (lo, hi, below) in zip(wanted, _bracket(values, wanted, n, accuracy)):
        result[r] = _pick(values.where(F.col("v").between(F.lit(lo), F.lit(hi))), r - below, gather_limit)
    return [result[r] for r in ranks]


def _bracket(values: DataFrame, ranks: list[int], n: int, accuracy: int) -> list[tuple[object, object, int]]:
    """For each rank a value range that holds it and the number of values below that range."""
    # Sketch rank error is at most n / accuracy; widen by twice that on each side.
    margin = 2 * math.ceil(n / accuracy) + 1
    probes = [p for r in ranks for p in (max(0.0, (r - margin) / n), min(1.0, (r + margin + 1) / n))]
    bounds = values.agg(F.percentile_approx("v", probes, accuracy).alias("b"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    ranges = list(zip(bounds["b"][::2], bounds["b"][1::2]))
    counts = values.agg(*[c for i, (lo, hi) in enumerate(ranges) for c in (
        F.count_if(F.col("v") < F.lit(lo)).alias(f"below{i}"), F.count_if(F.col("v") <= F.lit(hi)).alias(f"upto{i}"))]).first()
    return [
        (*ranges[i], counts[f"below{i}"]) if counts[f"below{i}"] <= r < counts[f"upto{i}"]
        else (bounds["lo"], bounds["hi"], 0)  # the sketch missed: search the whole range
        for i, r in enumerate(ranks)
    ]


def _pick(values: DataFrame, rank: int, limit: int) -> object:
    """The value at a rank, from counts per distinct value, so ties cost nothing.

    While there are more than ``limit`` distinct values, the range is cut at one
    that occurs and is not the largest. Both sides lose a value, so this ends.
    """
    while True:
        tally = values.groupBy("v").agg(F.count("*").alias("c"))
        found = tally.limit(limit + 1).collect()
        if len(found) <= limit:
            for value, count in sorted(tuple(r) for r in found):
                if rank < count:
                    return value
                rank -= count
        middle, highest = tally.agg(F.percentile_approx("v", 0.5), F.max("v")).first()
        if middle == highest:
            middle = values.where(F.col("v") < F.lit(highest)).agg(F.max("v")).first()[0]
        low = values.where(F.col("v") <= F.lit(middle))
        count = low.count()
        values, rank = (low, rank) if rank < count else (values.where(F.col("v") > F.lit(middle)), rank - count)


def interpolated_quantiles(df: DataFrame, col: str, qs: list[float], count: int | None = None) -> list[float | None]:
    """Linearly interpolated quantiles: q sits at position q × (n − 1) of the sorted values.

    Returns None for every q when the column has no values.
    """
    values = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    n = count if count is not None else values.count()
    if n == 0:
        return [None for _ in qs]
    positions = [q * (n - 1) for q in qs]
    ranks = sorted({r for p in positions for r in (math.floor(p), min(math.floor(p) + 1, n - 1))})
    stats = dict(zip(ranks, order_statistics(values, "v", ranks, count=n)))
    result = []
    for p in positions:
        lo_rank = math.floor(p)
        lo, hi = stats[lo_rank], stats[min(lo_rank + 1, n - 1)]
        frac = p - lo_rank
        result.append(float(lo) if frac == 0 or lo == hi else float(lo) + (float(hi) - float(lo)) * frac)
    return result


def rank_cuts(df: DataFrame, key: str, tiebreak: str, ranks: list[int], count: int | None = None) -> list[tuple]:
    """Cut points for exact ranks in the order (key, tiebreak), with ``tiebreak`` unique.

    For each 0-based rank r returns (k, t) such that a row's rank is at most r
    exactly when key < k, or key == k and tiebreak <= t. Ties of ``key`` are
    resolved by a second, tiny order statistic over the rows sharing k.
    """
    n = count if count is not None else df.count()
    keys = order_statistics(df, key, ranks, count=n)
    cuts = []
    for r, k in zip(ranks, keys):
        below = df.where(F.col(key) < F.lit(k)).count()
        (t,) = order_statistics(df.where(F.col(key) == F.lit(k)), tiebreak, [r - below])
        cuts.append((k, t))
    return cuts


def bucket_by_cuts(key: str, tiebreak: str, cuts: list[tuple]):
    """1-based bucket number of a row given ascending rank cuts from ``rank_cuts``."""
    expr = F.lit(len(cuts) + 1)
    for i in range(len(cuts), 0, -1):
        k, t = cuts[i - 1]
        at_or_below = (F.col(key) < F.lit(k)) | ((F.col(key) == F.lit(k)) & (F.col(tiebreak) <= F.lit(t)))
        expr = F.when(at_or_below, F.lit(i)).otherwise(expr)
    return expr


def fold_sizes(n: int, folds: int) -> list[int]:
    """Sizes of contiguous folds: the first n mod folds folds hold one row more."""
    return [n // folds + (1 if f < n % folds else 0) for f in range(folds)]


def fold_cut_ranks(n: int, folds: int) -> list[int]:
    """0-based rank of the last row of every fold but the last."""
    sizes = fold_sizes(n, folds)
    ends, total = [], 0
    for s in sizes[:-1]:
        total += s
        ends.append(total - 1)
    return [e for e in ends if e >= 0]


def grouped_median(df: DataFrame, keys: list[str], col: str, out: str = "median",
                   accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Exact median of ``col`` per group (mean of the two middle values), nulls left out.

    Spark's exact ``percentile`` merges every value of a group in one task, so a
    group holding a large share of the rows would exhaust that task. Here each
    group gets a bounded sketch bracket around its middle ranks, rows inside a
    bracket are reduced to (group, value, count) pairs with partial
    aggregation, and the middle values are read off cumulative counts. A task
    never holds more than the distinct values inside one bracket.
    """
    values = df.select(*keys, F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    margin = 3.0 / accuracy
    brackets = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_b"),
    ).select(*keys, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    # One row per group, stored so that its size is known when Spark chooses the join.
    brackets = land(brackets, scratch_path(df.sparkSession, "median_ranges"))
    tagged = values.join(brackets, keys)
    below = tagged.groupBy(*keys).agg(F.count_if(F.col("_v") < F.col("_lo")).alias("_below"))
    inside = (
        tagged.where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
        .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    )
    info = brackets.join(below, keys, "left").select(
        *keys, "_n", F.coalesce("_below", F.lit(0)).alias("_below"),
        # 0-based ranks of the two middle values.
        F.floor((F.col("_n") - 1) / 2).alias("_r1"), F.ceil((F.col("_n") - 1) / 2).alias("_r2"),
    )
    order = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.join(info, keys).withColumn("_cum", F.sum("_c").over(order) + F.col("_below"))
    # A value covers ranks [_cum - _c, _cum - 1].
    def covers(r: str):
        return (F.col("_cum") - F.col("_c") <= F.col(r)) & (F.col(r) <= F.col("_cum") - 1)

    picked = ranked.groupBy(*keys).agg(
        F.max(F.when(covers("_r1"), F.col("_v"))).alias("_m1"),
        F.max(F.when(covers("_r2"), F.col("_v"))).alias("_m2"),
    )
    result = land(info.join(picked, keys, "left").select(
        *keys, F.when(F.col("_m1") == F.col("_m2"), F.col("_m1"))
        .otherwise(F.col("_m1") + (F.col("_m2") - F.col("_m1")) * F.lit(0.5)).alias(out),
        (F.col("_m1").isNull() | F.col("_m2").isNull()).alias("_missed"),
    ), scratch_path(df.sparkSession, "medians"))
    if not result.where("_missed").isEmpty():
        # The sketch guarantee failed for some group: fall back to the exact merge.
        return values.groupBy(*keys).agg(F.median("_v").alias(out))
    return result.drop("_missed")
