"""Allocate a limited request quota to the listings that add the most new videos (greedy maximum coverage)."""

from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from clipledger.functions.values import bit_mask
from clipledger.operators.ingest import new_video_ids
from clipledger.operators.listings import (
    LISTING_KEY,
    parse_listing_pages,
    explode_page_entries,
)
from clipledger.plans.constants import constant_table
from clipledger.plans.scratch import materialize
from clipledger.schemas import table_schema

# Number of candidate listings compared per pass. Tracking their overlaps takes at most 2**16 counters.
CONTENDERS = 16

SELECTED_SOURCES_SCHEMA = table_schema(
    pick_no=IntegerType(),
    endpoint=StringType(),
    request_key=StringType(),
    added_videos=LongType(),
    covered_videos=LongType(),
)


class _SourceCandidate(NamedTuple):
    """A listing and its marginal gain: the number of videos it would add."""

    endpoint: str
    request_key: str
    gain: int

    @property
    def precedence(self) -> tuple[int, str, str]:
        return -self.gain, self.endpoint, self.request_key


def select_best_sources(
    responses: DataFrame, videos: DataFrame, max_sources: int = 20
) -> DataFrame:
    """Greedily select the listings that add the most videos not covered by the catalog or earlier selections.

    The result matches the standard greedy algorithm, but each pass over the data can select several listings.
    """
    listing_videos = explode_page_entries(parse_listing_pages(responses)).select(
        *LISTING_KEY, "video_id"
    )
    uncovered = new_video_ids(listing_videos, videos).distinct()
    selected: list[_SourceCandidate] = []
    while len(selected) < max_sources:
        uncovered = materialize(uncovered)
        next_sources = _select_next_sources(uncovered)
        if not next_sources:
            break
        selected += next_sources[: max_sources - len(selected)]
        uncovered = new_video_ids(
            uncovered, uncovered.where(_listing_bitmask(next_sources).isNotNull())
        )

    cumulative_gains = accumulate(source.gain for source in selected)
    rows = [
        (rank, *source, coverage)
        for rank, (source, coverage) in enumerate(
            zip(selected, cumulative_gains), start=1
        )
    ]
    return constant_table(responses.sparkSession, rows, SELECTED_SOURCES_SCHEMA)


def _listing_bitmask(candidates: list[_SourceCandidate]) -> Column:
    """Return a distinct single-bit mask for each candidate listing's rows, and null for all other rows."""
    listing_keys = F.lit(
        [f"{candidate.endpoint}/{candidate.request_key}" for candidate in candidates]
    )
    index = F.array_position(listing_keys, F.concat_ws("/", *LISTING_KEY)) - 1
    return bit_mask(F.nullif(index, F.lit(-1)))


def _select_next_sources(uncovered: DataFrame) -> list[_SourceCandidate]:
    """Return the next greedy selections that the top candidates alone determine (at least one, if any remain).

    Spark counts the videos in each combination of top candidates, which is enough to recompute their gains
    after each selection. Gains never increase, so the best top candidate is safe to select as long as it
    outranks the initial gain of the best listing outside that group.
    """
    ranking = (
        uncovered.groupBy(*LISTING_KEY).count().orderBy(F.desc("count"), *LISTING_KEY)
    )
    candidates = [_SourceCandidate(*row) for row in ranking.take(CONTENDERS + 1)]
    top_candidates = candidates[:CONTENDERS]
    other_candidates = candidates[CONTENDERS:]
    if not top_candidates:
        return []
    counts_by_mask = dict(
        uncovered.select("video_id", _listing_bitmask(top_candidates).alias("bit"))
        .dropna()
        .groupBy("video_id")
        .agg(F.bit_or("bit").alias("bits"))
        .groupBy("bits")
        .count()
        .collect()
    )

    selected = []
    while counts_by_mask:
        candidates_by_bit = {
            1
            << index: candidate._replace(
                gain=sum(n for mask, n in counts_by_mask.items() if mask >> index & 1)
            )
            for index, candidate in enumerate(top_candidates)
        }
        bit, best = min(
            candidates_by_bit.items(), key=lambda entry: entry[1].precedence
        )
        if any(other.precedence < best.precedence for other in other_candidates):
            break
        selected.append(best)
        counts_by_mask = {
            mask: n for mask, n in counts_by_mask.items() if not mask & bit
        }
    return selected
