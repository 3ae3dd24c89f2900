"""The current listing table, updated in place of being merged anew.

The table is split into parts by a hash of the listing id. An epoch of
delivered records rewrites only the parts that hold its ids, under its own
number; a part's current version is that of its latest epoch. A replayed epoch
starts from the versions before it, so it writes the same again. Versions that
later epochs replaced stay, so their readers are not disturbed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.operators.state import as_states, delivered_versions, export_versions, latest_states

#: The epoch of the exported listings, before all deliveries.
EXPORT = -1


class ListingState:
    """A table of listing states at ``path`` in ``parts`` parts; called with records and their epoch, it takes them in."""

    def __init__(self, path: str, parts: int):
        self.path, self.parts = path.rstrip("/"), parts

    def _part(self) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(self.parts)).cast("int").alias("part")

    def _write(self, states: DataFrame, epoch: int) -> None:
        placed = states.select("*", self._part()).repartition("part")
        placed.write.mode("overwrite").partitionBy("part").parquet(f"{self.path}/epoch={epoch}")

    def start(self, listings: DataFrame) -> None:
        """Write the states of the exported listings."""
        self._write(latest_states(as_states(export_versions(listings))), EXPORT)

    def current_parts(self, spark: SparkSession, before: int | None = None) -> dict[int, int]:
        """The latest epoch of each part, of those ``before`` an epoch if given."""
        found: dict[int, int] = {}
        for file in spark.read.parquet(self.path).inputFiles():
            epoch, part = map(int, re.search(r"/epoch=(-?\d+)/part=(\d+)/", file).groups())
            if before is None or epoch < before:
                found[part] = max(epoch, found.get(part, epoch))
        return found

    def read(self, spark: SparkSession, parts: dict[int, int]) -> DataFrame:
        """The states in the given versions of parts."""
        paths = [f"{self.path}/epoch={epoch}/part={part}" for part, epoch in sorted(parts.items())]
        return spark.read.parquet(*paths)

    def current(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, self.current_parts(spark))

    def __call__(self, records: DataFrame, epoch: int) -> None:
        spark = records.sparkSession
        new = as_states(delivered_versions(records))
        touched = {r["part"] for r in new.select(self._part()).distinct().collect()}
        if touched:
            known = {part: e for part, e in self.current_parts(spark, before=epoch).items() if part in touched}
            self._write(latest_states(self.read(spark, known).unionByName(new) if known else new), epoch)
