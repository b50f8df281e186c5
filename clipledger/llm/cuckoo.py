"""A scalable cuckoo filter, stored as a table of small shards (Fan et al., "Cuckoo Filter", 2014).

A key's hash determines a shard, a 15-bit tag and two buckets, one of which holds the tag. The filter has
no false negatives and a false positive rate of about 1 in 6,000. Unlike a Bloom filter it supports
deletion, but only of keys that were inserted; the caller's exact key table guarantees that.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clipledger.llm.layers import LayeredTable
from clipledger.plans.constants import empty_table
from clipledger.plans.scratch import materialize_with_metric

BUCKETS, SLOTS_PER_BUCKET = 1024, 4
SHARD_SLOTS = BUCKETS * SLOTS_PER_BUCKET
NUM_TAGS = 2**15 - 1

# The load factor of a new filter, and the load factor above which it is rebuilt.
START_LOAD, MAX_LOAD = 0.6, 0.85
MAX_EVICTION_ROUNDS = 500

# Filters with up to this many shards (32 MB) are broadcast to avoid shuffling the probe rows.
MAX_BROADCAST_SHARDS = 4096

_SHARD_SCHEMA = "shard long, slots array<smallint>"


def alternate_bucket(bucket, tag):
    """Return a tag's alternate bucket, for columns or arrays. Applying it twice returns the original bucket."""
    return (2 * (tag * 40503 % 509) + 1 + BUCKETS - bucket) % BUCKETS


def _replace_slots(
    slots: np.ndarray,
    buckets: np.ndarray,
    tags: np.ndarray,
    old: np.ndarray,
    new: np.ndarray,
) -> np.ndarray:
    """Replace ``old`` with ``new`` in one slot of each entry's two buckets. Return a mask of unmatched entries."""
    pending = np.ones(len(tags), dtype=bool)
    for bucket in (buckets, alternate_bucket(buckets, tags)):
        for slot in range(SLOTS_PER_BUCKET):
            candidates = np.flatnonzero(pending & (slots[bucket, slot] == old))
            selected = candidates[np.unique(bucket[candidates], return_index=True)[1]]
            slots[bucket[selected], slot] = new[selected]
            pending[selected] = False
    return pending


def delete_tags(slots: np.ndarray, buckets: np.ndarray, tags: np.ndarray) -> None:
    """Delete one copy of each entry from a shard."""
    _replace_slots(slots, buckets, tags, tags, np.zeros_like(tags))


def insert_tags(slots: np.ndarray, buckets: np.ndarray, tags: np.ndarray) -> bool:
    """Insert entries, evicting others to their alternate bucket as needed. Return False if the shard is too full."""
    rng = np.random.default_rng(0)
    for _ in range(MAX_EVICTION_ROUNDS):
        pending = _replace_slots(slots, buckets, tags, np.zeros_like(tags), tags)
        if not pending.any():
            return True
        buckets, tags = buckets[pending], tags[pending]
        selected = np.unique(buckets, return_index=True)[1]
        victim_slots = buckets[selected], rng.integers(
            SLOTS_PER_BUCKET, size=len(selected)
        )
        tags[selected], slots[victim_slots] = slots[victim_slots], tags[selected]
        buckets[selected] = alternate_bucket(buckets[selected], tags[selected])
    return False


def _apply_shard_changes(
    key: tuple[pa.Scalar, ...], changes: pa.Table, stored: pa.Table
) -> pa.Table:
    slots = (
        stored["slots"][0].values.to_numpy().copy()
        if len(stored)
        else np.zeros(SHARD_SLOTS, np.int16)
    )
    by_bucket = slots.reshape(BUCKETS, SLOTS_PER_BUCKET)
    # Sort for determinism: a retried task must produce the same shard regardless of input row order.
    changes = changes.sort_by([("_bucket", "ascending"), ("_tag", "ascending")])
    buckets, tags, added = (
        changes[name].to_numpy() for name in ("_bucket", "_tag", "added")
    )
    delete_tags(by_bucket, buckets[~added], tags[~added])
    all_inserted = insert_tags(by_bucket, buckets[added], tags[added])
    return pa.table(
        {"shard": [key[0].as_py()], "slots": [slots], "overflows": [not all_inserted]}
    )


@dataclass(frozen=True)
class CuckooFilter:
    """An immutable filter over the values of a ``key`` column. ``shards`` has one row per shard in use."""

    shards: LayeredTable
    shard_count: int

    @classmethod
    def build(cls, keys: DataFrame, key_count: int) -> CuckooFilter:
        """Build a filter from ``key_count`` distinct keys, with spare capacity for inserts."""
        empty_shards = LayeredTable.of(
            empty_table(keys.sparkSession, StructType.fromDDL(_SHARD_SCHEMA)),
            ["shard"],
            0,
        )
        shard_count = max(1, ceil(key_count / (START_LOAD * SHARD_SLOTS)))
        while not (
            result := cls(empty_shards, shard_count)._apply(
                keys.select("key", F.lit(True).alias("added"))
            )
        ):
            shard_count *= 2
        return result

    def change(
        self, changes: DataFrame, keys: DataFrame, key_count: int
    ) -> CuckooFilter:
        """Insert the keys in ``changes`` flagged ``added`` and delete the rest. Only affected shards are rewritten.

        ``keys`` is the exact key set after the changes. It is read only if the filter must be rebuilt to grow.
        """
        has_capacity = key_count <= MAX_LOAD * SHARD_SLOTS * self.shard_count
        return (has_capacity and self._apply(changes)) or CuckooFilter.build(
            keys, key_count
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter. This is a plain join, so Spark can split skewed keys."""
        shards = self.shards.rows.toDF("_stored_shard", "_slots")
        if self.shard_count <= MAX_BROADCAST_SHARDS:
            shards = F.broadcast(shards)
        bucket, tag = F.col("_bucket"), F.col("_tag")
        candidates = [
            F.get("_slots", (bucket_index * SLOTS_PER_BUCKET + slot).cast("int"))
            for bucket_index in (bucket, alternate_bucket(bucket, tag))
            for slot in range(SLOTS_PER_BUCKET)
        ]
        join_condition = (F.col("_shard") == F.col("_stored_shard")) & tag.isin(
            candidates
        )
        return (
            df.withColumns(self._address())
            .join(shards, join_condition, "left_semi")
            .select(*df.columns)
        )

    def as_table(self) -> DataFrame:
        """Serialize the whole filter to a DataFrame for storage."""
        return self.shards.rows.withColumn(
            "shard_count", F.lit(self.shard_count).cast("long")
        )

    @classmethod
    def from_table(cls, stored: DataFrame) -> CuckooFilter:
        """Restore a filter from the output of ``as_table``."""
        row_count, shard_count = stored.agg(F.count("*"), F.max("shard_count")).first()
        return cls(
            LayeredTable.of(stored.drop("shard_count"), ["shard"], row_count),
            shard_count or 1,
        )

    def _address(self) -> dict[str, Column]:
        key_hash = F.xxhash64("key")
        return {
            "_shard": F.shiftrightunsigned(key_hash, 25) % self.shard_count,
            "_bucket": F.shiftrightunsigned(key_hash, 15) % BUCKETS,
            "_tag": F.greatest(key_hash.bitwiseAND(NUM_TAGS), F.lit(1)),
        }

    def _apply(self, changes: DataFrame) -> CuckooFilter | None:
        entries = changes.withColumns(self._address()).select(
            "_shard", "_bucket", "_tag", "added"
        )
        affected = self.shards.rows.join(
            changes.select(self._address()["_shard"].alias("shard")),
            "shard",
            "left_semi",
        )
        by_shard = entries.groupBy("_shard").cogroup(affected.groupBy("shard"))
        shards, (written_count, has_overflow) = materialize_with_metric(
            by_shard.applyInArrow(
                _apply_shard_changes, f"{_SHARD_SCHEMA}, overflows boolean"
            ),
            F.struct(F.count("*"), F.bool_or("overflows")),
        )
        return (
            None
            if has_overflow
            else CuckooFilter(
                self.shards.covered_by(shards, written_count), self.shard_count
            )
        )
