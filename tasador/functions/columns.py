"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; Spark would otherwise order NaN above every number."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def nans_to_nulls(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in every floating column (or the given ones)."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    targets = [c for c in (columns if columns is not None else floating) if c in floating]
    if not targets:
        return df
    return df.withColumns({c: nan_to_null(F.col(c)) for c in targets})


def is_true(c: Column) -> Column:
    """A predicate where NULL (a comparison with a missing value) counts as false."""
    return F.coalesce(c, F.lit(False))


def pct(part: Column, whole: Column, digits: int | None = None) -> Column:
    """100 × part / whole as a double, null when whole is 0, rounded half to even."""
    value = F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
    return F.bround(value, digits) if digits is not None else value


def listing_text(title: str = "title", description: str = "description") -> Column:
    """Title and description joined by one space; a missing part counts as empty."""
    return F.concat(F.coalesce(F.col(title), F.lit("")), F.lit(" "), F.coalesce(F.col(description), F.lit("")))


def in_range(c: Column, bounds: tuple[float, float]) -> Column:
    """Inclusive range test that is false (not null) for a missing value."""
    return is_true(c.between(F.lit(bounds[0]), F.lit(bounds[1])))


def seeded_key(seed: int, *cols: str) -> Column:
    """A 64-bit pseudo-random key per row, fixed by the seed and the row's key columns.

    It does not depend on partitioning or row order, so ranking by it gives
    reproducible samples, splits and folds on any cluster layout.
    """
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
