"""Group near-duplicate documents with SimHash (Charikar, 2002).

Texts are split on ASCII whitespace, with A-Z lowercased. Shingles are space-joined word n-grams; a text
with fewer than n words yields one shingle. A fingerprint bit is set if it is set in more than half of
the shingles' XXH64 hashes, so a tie gives 0 and a text without words has fingerprint 0.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.llm.anchors import build_fingerprint_edges
from clipledger.llm.batches import Columns, as_bytes, map_chunks
from clipledger.llm.documents import select_keyed_rows, select_texts
from clipledger.operators.graphs import connected_components
from clipledger.plans.joins import spread_join
from clipledger.plans.scratch import materialize, materialize_with_count
from clipledger.plans.top import first_per_group

SHINGLE_WORDS, MAX_DISTANCE, HASH_SEED = 4, 4, 42


def _shingles(text: bytes, size: int) -> Iterator[bytes]:
    words = text.lower().split()
    return map(
        b" ".join, zip(*[words[start:] for start in range(min(size, len(words)))])
    )


def simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return the SimHash fingerprints of non-null texts as signed 64-bit integers."""
    hashes = [
        np.fromiter(
            map(
                xxhash.xxh64_intdigest,
                _shingles(text, shingle_words),
                repeat(HASH_SEED),
            ),
            "<u8",
        )
        for text in as_bytes(texts)
    ]
    shingle_counts = np.array([len(text_hashes) for text_hashes in hashes])
    # Deriving bit counts from a per-text histogram of each hash byte is faster than counting bit by bit.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bin_offsets = np.repeat(256 * np.arange(len(shingle_counts)), shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(shingle_counts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1)
        .view("<i8")
        .ravel()
    )


def simhash_documents(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each row."""

    def compute_fingerprints(chunk: pa.RecordBatch) -> Columns:
        return {
            "doc_id": chunk["doc_id"],
            "fingerprint": simhashes(chunk["text"], shingle_words),
        }

    return map_chunks(
        select_texts(documents), compute_fingerprints, "doc_id long, fingerprint long"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Every pair of fingerprints within Hamming distance ``max_distance`` is connected. Fingerprints are
    deduplicated before the search. Null and empty texts all have fingerprint 0 and are matched like
    any other text. Duplicate input rows are preserved in the result.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 7:
        raise ValueError(
            "shingles need at least one word, and the distance must be from 0 to 7 bits"
        )
    hashed = materialize(simhash_documents(documents, shingle_words))
    distinct, count = materialize_with_count(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        build_fingerprint_edges(distinct, count, max_distance)
    ).toDF("fingerprint", "component")
    members = materialize(components.join(distinct, "fingerprint"))
    min_doc_ids = members.groupBy("component").agg(F.min("first_id").alias("linked_id"))
    component_ids = spread_join(members, min_doc_ids, "component").select(
        "fingerprint", "linked_id"
    )
    groups = distinct.join(component_ids, "fingerprint", "left").select(
        "fingerprint", F.coalesce("linked_id", "first_id").alias("component_id")
    )
    return spread_join(hashed, groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the document with the smallest id in each group, unchanged. If several rows share that id, keep one."""
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    canonical_ids = materialize(
        groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    )
    canonical_rows = select_keyed_rows(documents).join(
        canonical_ids, "doc_id", "left_semi"
    )
    return first_per_group(canonical_rows, ["doc_id"], ["version"]).select("document.*")
