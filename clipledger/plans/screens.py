"""Semi and anti joins that avoid a full shuffle of a wide table, regardless of the number of keys."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.plans.joins import spread_join
from clipledger.plans.scratch import materialize, materialize_with_count

# Maximum number of keys to broadcast directly. Larger key sets use a Bloom filter.
MAX_BROADCAST_KEYS = 500_000

# Maximum size of the broadcast Bloom filter, in 64-bit words. The false positive rate grows with the key count.
SCREEN_WORDS = 2**20

_BIT_SHIFTS = (40, 46, 52, 58)


def split_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into definite non-matches and candidate matches using a Bloom filter of ``keys_df``.

    The ``key`` column must have the same type in both inputs. Candidates may include false positives, but
    rows with the same key always land in the same output. Null is treated as a regular key value.
    """
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("long")
    word_index = F.pmod(key_hash, F.lit(SCREEN_WORDS))
    bit_positions = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_SHIFTS
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (F.call_function("shiftleft", one, i) for i in bit_positions),
    )
    bloom_df = F.broadcast(
        materialize(
            keys_df.groupBy(word_index.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            )
        )
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(bloom_df, might_contain, "left_anti"), rows.join(
        bloom_df, might_contain, "left_semi"
    )


def bloom_semi_join(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` has a match in ``keys_df``. Few, if any, unmatched rows are shuffled."""
    keys_df, key_count = materialize_with_count(keys_df.select(key))
    if key_count <= MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(keys_df), key, "left_semi")
    _, candidates_df = split_by_keys(rows, keys_df, key)
    return spread_join(candidates_df, keys_df, key, "left_semi")


def bloom_anti_join(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` has no match in ``keys_df``. Few, if any, of these rows are shuffled."""
    keys_df, key_count = materialize_with_count(keys_df.select(key))
    if key_count <= MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(keys_df), key, "left_anti")
    unmatched_df, candidates_df = split_by_keys(rows, keys_df, key)
    return spread_join(candidates_df, keys_df, key, "left_anti").unionByName(
        unmatched_df
    )
