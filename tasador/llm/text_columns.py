"""Column expressions over texts that several operators share."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Blank, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = r"[ \t-\r]+"


def words(text: Column) -> Column:
    """The words of a text, which are its runs of characters other than ``BLANKS``; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


#: Long arrays are run through in blocks, since appending to an array copies it.
BLOCK = 512


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """0, then the non-negative values merged up to each one; ``merge`` is associative and 0 changes nothing in it."""
    zero = F.array(F.lit(0).cast("long"))
    along = lambda some: F.aggregate(some, zero, lambda out, n: F.array_append(out, merge(F.element_at(out, -1), n)))
    starts = F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int"))
    inside = F.transform(starts, lambda i: along(F.slice(values, i * BLOCK + 1, BLOCK)))

    def joined(blocks: Column) -> Column:
        before = along(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return F.concat(zero, F.flatten(F.zip_with(blocks, F.slice(before, 1, F.size(blocks)), lambda block, so_far: F.transform(
            F.slice(block, 2, BLOCK), lambda n: merge(so_far, n)))))

    return bound(inside, joined)


def starts_from_lengths(lengths: Column) -> Column:
    """For each length the sum of those before it, then the sum of all."""
    return bound(lengths, lambda some: running(some, operator.add))


def computed_once(column: Column) -> Column:
    """The same values, but later conditions on them stay above their computation.

    Spark moves a condition below the projections that lead to its columns and
    writes their expressions out in full, again for each reference. With
    several steps that build on each other, that grows exponentially. It does
    not happen to expressions that depend on the row's place.
    """
    return F.when(F.monotonically_increasing_id() >= 0, column)
