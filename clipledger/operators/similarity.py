"""Jaccard set similarity join that avoids comparing every pair of sets with a common item.

Candidate pairs are generated in one of two ways. Prefix filtering is exact and sorts each set's items by
ascending frequency: two similar sets must share an item early enough that the remaining items can reach
the required overlap (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). It
works well when items stay rare as the data grows. Otherwise, MinHash LSH banding pairs sets only if they
match on several hashes at once, at the cost of a few false negatives. False positives are pruned by
comparing small bitmaps (Sandes et al., "Bitmap Filter", 2020), and the remaining candidates are verified
exactly. Sets are kept as one row per item throughout, so they can be of any size.
"""

from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.functions.values import bit_mask
from clipledger.plans.joins import many_to_many_join, spread_join, salted_join
from clipledger.plans.ordered import group_size, row_number, with_window_measures
from clipledger.plans.scratch import materialize

# Keeps floating-point error in the filters from discarding a pair that lies exactly on the threshold.
_TOLERANCE = 1e-9

# 512 bits are enough to distinguish unrelated sets of up to a few hundred items each.
BITMAP_WORDS = 8

# Two sets collide in a band with probability similarity ** HASHES_PER_BAND.
# Each aggregated row holds BANDS_PER_ROW bands.
HASHES_PER_BAND, BANDS_PER_ROW = 5, 8


def find_similar_sets(
    members: DataFrame, min_jaccard: float, min_size: int = 1, recall: float = 1
) -> DataFrame:
    """Find all pairs of sets with a Jaccard similarity of at least ``min_jaccard``, which must be positive.

    ``members`` has ``set_id`` and ``item`` and may contain duplicates. The result has ``set_a`` < ``set_b``,
    ``size_a``, ``size_b``, ``shared`` and ``jaccard``. If ``recall`` is below 1, a pair at the threshold is
    found with that probability, more similar pairs with higher probability, and identical sets always.
    """
    members = materialize(members.select("set_id", "item").distinct())
    sets = materialize(_group_identical_sets(members, min_size))
    representatives = sets.where(F.col("set_id") == F.col("kind.model"))
    group_items = spread_join(members, representatives, "set_id").select("kind", "item")
    if recall < 1 and min_jaccard < 1:
        items = materialize(group_items)
        raw_candidates = band_meetings(
            items,
            representatives,
            ceil(log(1 - recall) / log(1 - min_jaccard**HASHES_PER_BAND)),
        )
    else:
        items = materialize(_rank_shared_items(group_items))
        raw_candidates = _generate_prefix_candidates(
            items, representatives, min_jaccard
        )

    # Verify each candidate pair by looking up the smaller set's items in the larger set.
    candidates = materialize(_prune_candidates(raw_candidates, min_jaccard))
    probes = many_to_many_join(
        items.select(F.col("kind").alias("small"), "item"), candidates, "small"
    )
    overlaps = (
        spread_join(
            probes,
            items.select(F.col("kind").alias("large"), "item"),
            ["large", "item"],
        )
        .groupBy("small", "large")
        .agg(F.count("*").alias("shared"))
    )
    identical_pairs = representatives.where(F.col("kind.copies") > 1).select(
        F.col("kind").alias("small"),
        F.col("kind").alias("large"),
        F.col("kind.size").alias("shared"),
    )
    jaccard = F.col("shared") / (
        F.col("small.size") + F.col("large.size") - F.col("shared")
    )
    similar_pairs = (
        overlaps.unionByName(identical_pairs)
        .withColumn("jaccard", jaccard)
        .where(F.col("jaccard") >= min_jaccard)
    )
    return _expand_to_set_pairs(materialize(similar_pairs), sets)


def _group_identical_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Group identical sets, returning each ``set_id`` with its ``bitmap`` and group key ``kind``.

    ``kind`` holds the set ``size``, a representative set id (``model``) and the number of ``copies``.
    Sets are treated as identical if their size and 128-bit digest match. Each item flips one bit of the
    bitmap, so the Hamming distance between two bitmaps is a lower bound on the number of differing items.
    """
    digest = [
        F.bit_xor(F.xxhash64(F.lit(seed), "item")).alias(f"digest_{seed}")
        for seed in range(2)
    ]
    word_masks = [
        F.when(F.shiftright("bit", 6) == word, bit_mask("bit")).otherwise(0)
        for word in range(BITMAP_WORDS)
    ]
    sets = (
        members.withColumn("bit", F.pmod(F.xxhash64("item"), F.lit(64 * BITMAP_WORDS)))
        .groupBy("set_id")
        .agg(
            F.count("*").alias("size"),
            *digest,
            F.array(*map(F.bit_xor, word_masks)).alias("bitmap"),
        )
        .where(F.col("size") >= min_size)
    )
    fingerprint_columns = ["size", "digest_0", "digest_1"]
    groups = sets.groupBy(*fingerprint_columns).agg(
        F.struct(
            "size", F.min("set_id").alias("model"), F.count("*").alias("copies")
        ).alias("kind")
    )
    return spread_join(sets, groups, fingerprint_columns).select(
        "set_id", "kind", "bitmap"
    )


def _rank_shared_items(group_items: DataFrame) -> DataFrame:
    """Rank the items that occur in more than one set group by ascending frequency.

    ``left`` is the suffix length: the number of items remaining in the set, including the current one.
    """
    frequencies = (
        group_items.groupBy("item")
        .agg(F.count("*").alias("frequency"))
        .where(F.col("frequency") > 1)
    )
    ranked = with_window_measures(
        spread_join(group_items, frequencies, "item"),
        ["kind"],
        ["frequency", "item"],
        rank=row_number(),
        n=group_size(),
    )
    return ranked.select(
        "kind", "item", "frequency", (F.col("n") - F.col("rank") + 1).alias("left")
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, min_jaccard: float
) -> Column:
    return overlap * (1 + min_jaccard + _TOLERANCE) >= min_jaccard * total_size


def _generate_prefix_candidates(
    items: DataFrame, models: DataFrame, min_jaccard: float
) -> DataFrame:
    """Return pairs of set groups (``small``, ``large``) that pass the prefix filter, with their bitmaps."""

    def select_prefix(side: str, other_size: Column) -> DataFrame:
        prefix_items = items.where(
            _meets_jaccard_threshold(
                F.col("left"), F.col("kind.size") + other_size, min_jaccard
            )
        )
        side_columns = [
            F.col(name).alias(f"{side}_{name}") for name in ("left", "bitmap")
        ]
        return spread_join(prefix_items, models, "kind").select(
            "item", "frequency", F.col("kind").alias(side), *side_columns
        )

    # Size each side's prefix for the smallest set it could match, which requires the least overlap.
    size = F.col("kind.size")
    total_size = F.col("small.size") + F.col("large.size")
    candidates = salted_join(
        select_prefix("small", size),
        select_prefix("large", size * min_jaccard),
        "item",
        "frequency",
    )
    return candidates.where(
        _meets_jaccard_threshold(
            F.least("small_left", "large_left"), total_size, min_jaccard
        )
    )


def band_meetings(items: DataFrame, models: DataFrame, bands: int) -> DataFrame:
    """Return pairs of set groups (``small``, ``large``) with their bitmaps, one row per MinHash band collision."""
    row_numbers = F.explode(F.sequence(F.lit(1), F.lit(ceil(bands / BANDS_PER_ROW))))
    seeded = items.withColumn("row_no", row_numbers).withColumn(
        "seed", F.xxhash64("item", "row_no")
    )
    band_hashes = [
        F.xxhash64(
            *[
                F.min(F.xxhash64("seed", F.lit(band_start + offset)))
                for offset in range(HASHES_PER_BAND)
            ]
        )
        for band_start in range(0, BANDS_PER_ROW * HASHES_PER_BAND, HASHES_PER_BAND)
    ]
    signatures = seeded.groupBy("kind", "row_no").agg(
        F.array(*band_hashes).alias("bands")
    )
    bucket_entries = materialize(
        signatures.select("kind", F.explode("bands").alias("band"))
    )
    bucket_sizes = (
        bucket_entries.groupBy("band")
        .agg(F.count("*").alias("kinds"))
        .where(F.col("kinds") > 1)
    )
    collisions = materialize(
        spread_join(spread_join(bucket_entries, bucket_sizes, "band"), models, "kind")
    )
    small, large = (
        collisions.select(
            "band",
            "kinds",
            F.col("kind").alias(side),
            F.col("bitmap").alias(f"{side}_bitmap"),
        )
        for side in ("small", "large")
    )
    return salted_join(small, large, "band", "kinds")


def _prune_candidates(candidates: DataFrame, min_jaccard: float) -> DataFrame:
    """Return the distinct candidate pairs that pass the size and bitmap filters."""
    total_size = F.col("small.size") + F.col("large.size")
    hamming_distance = sum(
        F.bit_count(F.col("small_bitmap")[word].bitwiseXOR(F.col("large_bitmap")[word]))
        for word in range(BITMAP_WORDS)
    )
    can_match = _meets_jaccard_threshold(
        F.least("small.size", (total_size - hamming_distance) / 2),
        total_size,
        min_jaccard,
    )
    return (
        candidates.where(can_match & (F.col("small") < F.col("large")))
        .select("small", "large")
        .distinct()
    )


def _expand_to_set_pairs(group_pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand each pair of set groups into the pairs of their member sets."""

    def alias_sets(side: str) -> DataFrame:
        return sets.select(
            F.col("kind").alias(side),
            F.struct("set_id", "kind.size").alias(f"{side}_set"),
        )

    small_expanded = many_to_many_join(alias_sets("small"), group_pairs, "small")
    left, right = (
        df.withColumn("copies", F.col("large.copies"))
        for df in (small_expanded, alias_sets("large"))
    )
    first = F.least("small_set", "large_set")
    second = F.greatest("small_set", "large_set")
    return (
        salted_join(left, right, "large", "copies")
        .where(
            (F.col("small") != F.col("large"))
            | (F.col("small_set") < F.col("large_set"))
        )
        .select(
            first["set_id"].alias("set_a"),
            second["set_id"].alias("set_b"),
            first["size"].alias("size_a"),
            second["size"].alias("size_b"),
            "shared",
            "jaccard",
        )
    )
