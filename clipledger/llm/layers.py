"""Immutable keyed tables that apply upserts and deletes by writing only a delta layer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.plans.scratch import materialize_with_count

# Compaction threshold: a layer is merged into the previous one when that is at most this many times as large.
SIZE_RATIO = 4


@dataclass(frozen=True)
class LayeredTable:
    """An LSM-style table with one row per key, where newer materialized layers override older ones.

    Layer sizes shrink by a factor of ``SIZE_RATIO``, which keeps the number of layers small
    and write amplification logarithmic.
    """

    keys: Sequence[str]
    layers: Sequence[
        tuple[DataFrame, int]
    ]  # (rows with the ``_is_gone`` tombstone flag, row count)

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], row_count: int) -> LayeredTable:
        """Create a single-layer table from a materialized DataFrame."""
        return cls(keys, [(df.withColumn("_is_gone", F.lit(False)), row_count)])

    @property
    def rows(self) -> DataFrame:
        """The current rows, merged across layers and excluding tombstones."""
        return (
            reduce(self._overlaid, (layer for layer, _ in self.layers))
            .where("NOT _is_gone")
            .drop("_is_gone")
        )

    def covered_by(
        self, delta: DataFrame, row_count: int, is_gone: Column | None = None
    ) -> LayeredTable:
        """Return a new table with the materialized ``delta`` upserted. Rows matching ``is_gone`` delete their keys."""
        flagged = delta.withColumn(
            "_is_gone", F.lit(False) if is_gone is None else is_gone
        )
        older = [layer for layer in self.layers if layer[1]]
        top = (flagged.select(self.layers[0][0].columns), row_count)
        while older and older[-1][1] <= SIZE_RATIO * top[1]:
            merged = self._overlaid(older.pop()[0], top[0])
            top = materialize_with_count(
                merged if older else merged.where("NOT _is_gone")
            )
        return replace(self, layers=[*older, top])

    def _overlaid(self, base: DataFrame, delta: DataFrame) -> DataFrame:
        return delta.unionByName(
            base.join(delta.select(*self.keys), list(self.keys), "left_anti")
        )
