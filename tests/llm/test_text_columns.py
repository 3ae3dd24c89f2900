import itertools
import operator
import random

from pyspark.sql import functions as F

from tasador.llm.text_columns import running, starts_from_lengths


def test_running_values_of_short_and_long_arrays(spark):
    random.seed(1)
    arrays = [[random.randrange(9) for _ in range(n)] for n in (0, 1, 511, 512, 513, 1024, 5000)]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)], "i int, a array<long>")
    for got in df.select("i", starts_from_lengths(F.col("a")).alias("sums"), running(F.col("a"), F.greatest).alias("highest")).collect():
        assert got["sums"] == list(itertools.accumulate(arrays[got["i"]], operator.add, initial=0))
        assert got["highest"] == list(itertools.accumulate(arrays[got["i"]], max, initial=0))


def test_a_million_lengths(spark):
    sums = spark.range(1).select(starts_from_lengths(F.sequence(F.lit(1).cast("long"), F.lit(1_000_000).cast("long"))).alias("s"))
    assert sums.select(F.element_at("s", -1), F.size("s")).first() == (500_000_500_000, 1_000_001)
