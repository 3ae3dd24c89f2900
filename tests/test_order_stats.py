import numpy as np
import pytest

from tasador.functions.order_stats import (
    fold_sizes, interpolated_quantiles, order_statistics, rank_cuts,
)


def test_order_statistics_match_sort_with_forced_bracketing(spark):
    rng = np.random.default_rng(7)
    values = [float(v) for v in rng.integers(0, 500, size=3000)]  # many ties
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id BIGINT, v DOUBLE").repartition(5)
    ranks = [0, 1, 17, 1499, 1500, 2998, 2999]
    got = order_statistics(df, "v", ranks, accuracy=50, gather_limit=100)
    ordered = sorted(values)
    assert got == [ordered[r] for r in ranks]


def test_interpolated_quantiles_small_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "v DOUBLE")
    p1, med, p99 = interpolated_quantiles(df, "v", [0.01, 0.5, 0.99])
    assert p1 == pytest.approx(1.03)
    assert med == pytest.approx(3.0)
    assert p99 == pytest.approx(9.82)


def test_interpolated_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    values = rng.lognormal(size=2000)
    df = spark.createDataFrame([(float(v),) for v in values], "v DOUBLE")
    got = interpolated_quantiles(df, "v", [0.01, 0.5, 0.99])
    assert got == pytest.approx(list(np.quantile(values, [0.01, 0.5, 0.99])), rel=1e-12)


def test_rank_cuts_with_tied_keys(spark):
    rows = [(i, i % 3) for i in range(30)]  # keys tie heavily; ids break ties
    df = spark.createDataFrame(rows, "id BIGINT, k BIGINT")
    cuts = rank_cuts(df, "k", "id", [4, 14])
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    assert cuts[0] == (ordered[4][1], ordered[4][0])
    assert cuts[1] == (ordered[14][1], ordered[14][0])


def test_fold_sizes_follow_contiguous_rule():
    assert fold_sizes(12, 5) == [3, 3, 2, 2, 2]
    assert sum(fold_sizes(1151, 5)) == 1151


def test_grouped_median_matches_pandas_with_hot_key_and_ties(spark):
    from tasador.functions.order_stats import grouped_median

    rng = np.random.default_rng(11)
    rows = []
    for i in range(6000):
        key = "hot" if i % 3 else f"k{i % 7}"
        value = float(rng.integers(0, 40)) if key == "hot" else float(rng.normal())
        rows.append((key, value if i % 50 else None))
    rows.append(("single", 5.0))
    df = spark.createDataFrame(rows, "key STRING, v DOUBLE").repartition(6)
    got = grouped_median(df, ["key"], "v", accuracy=200).toPandas().set_index("key")["median"]
    import pandas as pd

    expected = pd.DataFrame(rows, columns=["key", "v"]).groupby("key").v.median()
    assert set(got.index) == set(expected.index)
    for k in expected.index:
        assert got[k] == pytest.approx(expected[k], abs=1e-12)


@pytest.mark.parametrize("kind", ["DOUBLE", "BIGINT"])
def test_heavy_ties_end_and_need_no_room(spark, kind):
    values = [1] * 10 + [2] * 1000 + list(range(3, 600))
    df = spark.createDataFrame([(float(v) if kind == "DOUBLE" else v,) for v in values], f"v {kind}")
    ranks = [0, 9, 10, 12, 1009, 1010, 1606]
    assert order_statistics(df, "v", ranks, accuracy=5, gather_limit=100) == [sorted(values)[r] for r in ranks]
    tied = df.where("v <= 2")
    assert order_statistics(tied, "v", [12], gather_limit=100) == [2]
