"""A keyed Parquet table whose upsert cost scales with the number of changed rows, not the table size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clipledger.filesystem import Location
from clipledger.functions.values import total
from clipledger.plans.buckets import read_buckets, write_buckets
from clipledger.plans.joins import spread_join
from clipledger.plans.scratch import materialize
from clipledger.plans.top import first_per_group


class KeyedTable:
    """A merge-on-read table with one row per key: the first by ``precedence``, with ties going to the latest write.

    Each epoch writes only its changed rows, as ``<epoch>.changes``. Every ``merge_every`` epochs these are
    compacted into one ``<epoch>.merged``. Merged parts are compacted in turn with the same fan-in, so write
    amplification is logarithmic. An ``<epoch>.whole`` is a full snapshot that supersedes all earlier parts.
    Large parts are hash-bucketed by ``found_by`` (default: the keys), so a lookup reads only the relevant buckets.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        keys: Sequence[str],
        precedence: Sequence[Column | str] = (),
        found_by: Sequence[str] = (),
        merge_every: int = 8,
    ):
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self.precedence = precedence
        self.found_by = list(found_by or keys)
        self.merge_every = merge_every

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was before an epoch and semi-joined to ``matching`` on ``found_by``."""
        return self._read_parts(self._parts(0, before), matching)

    def upsert(self, df: DataFrame, epoch: int, anew: bool = False) -> None:
        """Upsert one epoch's rows, which must be unique by key. Replaying an epoch after a restart is idempotent.

        If ``anew`` is set, atomically overwrite the whole table instead.
        """
        if not self._write_once(df, epoch, "whole" if anew else "changes"):
            # Force evaluation: stateful operators only update their state when their output is computed.
            df.write.format("noop").mode("append").save()
        if (span := self._merged_span(epoch)) > 1:
            parts = self._parts(epoch + 1 - span, epoch + 1)
            self._write_once(
                self._read_parts(parts),
                epoch,
                "whole" if parts[-1].name.endswith(".whole") else "merged",
            )

    def add(self, deltas: DataFrame, epoch: int, anew: bool = False) -> None:
        """Sum ``deltas`` by key and add them to the non-key columns. If ``anew`` is set, discard existing totals."""
        sum_exprs = [
            total(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        deltas = deltas.groupBy(*self.keys).agg(*sum_exprs)
        previous_totals = self.read(before=0 if anew else epoch, matching=deltas)
        self.upsert(
            previous_totals.unionByName(deltas).groupBy(*self.keys).agg(*sum_exprs),
            epoch,
            anew,
        )

    def next_epoch(self) -> int:
        """Return the epoch after the last one written. Intended for idempotent upserts."""
        return max(
            (int(name.partition(".")[0]) + 1 for name in self.folder.names()), default=0
        )

    def _merged_span(self, epoch: int) -> int:
        span = 1
        while (epoch + 1) % (span * self.merge_every) == 0:
            span *= self.merge_every
        return span

    def _parts(self, start: int, before: int | None) -> list[Location]:
        """Return the minimal set of parts covering the epoch range ``[start, before)``."""
        parts = []
        for name in reversed(self.folder.names()):
            epoch = int(name.partition(".")[0])
            if start <= epoch and (before is None or epoch < before):
                parts.append(self.folder / name)
                spans = {
                    "changes": 1,
                    "merged": self._merged_span(epoch),
                    "whole": epoch + 1,
                }
                before = epoch + 1 - spans[name.partition(".")[2]]
        return parts

    def _read_parts(
        self, parts: Sequence[Location], matching: DataFrame | None = None
    ) -> DataFrame:
        stored_schema = StructType([*self.schema, StructField("_epoch", LongType())])
        # Materialize the keys so their size is known and a small set can filter the table without a shuffle.
        lookup_keys = (
            materialize(matching.select(*self.found_by))
            if parts and matching is not None
            else None
        )
        df = read_buckets(self.folder.spark, parts, stored_schema, lookup_keys)
        if lookup_keys is not None:
            df = spread_join(df, lookup_keys, self.found_by, "left_semi")
        if len(parts) > 1:
            df = first_per_group(df, self.keys, [*self.precedence, F.desc("_epoch")])
        return df.select(*self.schema.names)

    def _write_once(self, df: DataFrame, epoch: int, part_type: str) -> bool:
        part = self.folder / f"{epoch:012d}.{part_type}"
        if part.exists():
            return False
        write_buckets(
            df.select(*self.schema.names, F.lit(epoch).cast("long").alias("_epoch")),
            self.found_by,
            part,
        )
        return True
