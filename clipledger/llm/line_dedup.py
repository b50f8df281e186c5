"""Cross-document line deduplication, backed by an index that supports incremental inserts and deletes.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. A key that meets the minimum
length and occurs in two or more documents is owned by the smallest ``doc_id``, and matching lines are
dropped from all other documents. The index keeps an exact reference count per key and never stores
edited text, so deleting a document transfers ownership of its lines to the next smallest ``doc_id``.
An update scans the index tables but writes only the affected counts and filter shards.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.llm.batches import Columns, as_bytes, map_chunks, positions_in_runs
from clipledger.llm.cuckoo import CuckooFilter
from clipledger.llm.documents import DOCUMENT_KEY, select_keyed_rows, select_keyed_texts
from clipledger.llm.layers import LayeredTable
from clipledger.llm.saving import load_tables, save_tables
from clipledger.plans.joins import spread_join
from clipledger.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

MIN_KEY_LENGTH = 10

_LINE_DOC_KEY = ["key", "doc_id"]


def line_keys(documents: DataFrame, min_length: int) -> DataFrame:
    """Return ``doc_id``, ``version``, 0-based ``line_no`` and 128-bit hash ``key`` for lines meeting ``min_length``."""

    def hash_lines(chunk: pa.RecordBatch) -> Columns:
        lines = pc.split_pattern(pc.ascii_lower(chunk["text"]), "\n")
        keys = pc.ascii_trim_whitespace(lines.flatten())
        eligible_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        row_idx = pc.list_parent_indices(lines).take(eligible_idx)
        return {
            "doc_id": chunk["doc_id"].take(row_idx),
            "version": chunk["version"].take(row_idx),
            "line_no": positions_in_runs(pc.list_value_length(lines).to_numpy())[
                eligible_idx
            ],
            "key": [
                blake2b(key, digest_size=16).digest()
                for key in as_bytes(keys.take(eligible_idx))
            ],
        }

    return map_chunks(
        select_keyed_texts(documents),
        hash_lines,
        "doc_id long, version long, line_no int, key binary",
    )


def _count_references(postings: DataFrame) -> DataFrame:
    return postings.groupBy("key").agg(
        F.count("*").alias("references"), F.min("doc_id").alias("owner")
    )


@dataclass(frozen=True)
class LineIndex:
    """An inverted index from line keys to documents. Updates return a new index and leave this one usable.

    Two cuckoo filters prefilter lookups in the exact tables: ``seen`` skips lines that are new to the index,
    and ``shared`` skips lines that occur in only one document. Matches are verified against the tables,
    so false positives cost time but never drop a line. The exact reference counts determine when a key
    is added to or removed from a filter, which makes filter deletions safe.
    """

    holder_layers: LayeredTable
    count_layers: LayeredTable
    key_count: int
    shared_count: int
    shared: CuckooFilter
    min_length: int
    maintained_seen: CuckooFilter | None = None

    @property
    def holders(self) -> DataFrame:
        """The postings: distinct pairs of ``key`` and ``doc_id``."""
        return self.holder_layers.rows

    @property
    def counts(self) -> DataFrame:
        """Each ``key`` with its document count as ``references`` and its smallest ``doc_id`` as ``owner``."""
        return self.count_layers.rows

    @cached_property
    def seen(self) -> CuckooFilter:
        """The cuckoo filter of all keys, built lazily because only inserts query it."""
        return self.maintained_seen or CuckooFilter.build(self.counts, self.key_count)

    @classmethod
    def build(cls, documents: DataFrame, min_length: int = MIN_KEY_LENGTH) -> LineIndex:
        """Index keys of at least ``min_length`` code points. Rows that share a ``doc_id`` count as one document."""
        postings, row_count = materialize_with_count(
            line_keys(documents, min_length).select(*_LINE_DOC_KEY).distinct()
        )
        metrics = F.struct(F.count("*"), F.count_if(F.col("references") >= 2))
        counts, (key_count, shared_count) = materialize_with_metric(
            _count_references(postings), metrics
        )
        shared = CuckooFilter.build(
            counts.where(F.col("references") >= 2), shared_count
        )
        tables = LayeredTable.of(postings, _LINE_DOC_KEY, row_count), LayeredTable.of(
            counts, ["key"], key_count
        )
        return cls(*tables, key_count, shared_count, shared, min_length)

    def insert(self, documents: DataFrame) -> LineIndex:
        """Add documents without rereading previously indexed text. Inserts are idempotent."""
        incoming = materialize(
            line_keys(documents, self.min_length).select(*_LINE_DOC_KEY).distinct()
        )
        candidates = materialize(self.seen.matching(incoming))
        existing = self.holders.join(candidates, _LINE_DOC_KEY, "left_semi")
        added, row_count = materialize_with_count(
            incoming.join(existing, _LINE_DOC_KEY, "left_anti")
        )
        old_counts = self.counts.join(
            candidates.select("key").distinct(), "key", "left_semi"
        )
        changes = _count_references(added).join(
            old_counts.toDF("key", "before", "earlier_owner"), "key", "left"
        )
        updates = {
            "references": F.col("references") + F.col("before"),
            "owner": F.least("owner", "earlier_owner"),
        }
        postings = self.holder_layers.covered_by(added, row_count)
        return self._changed(
            postings, changes.fillna(0, "before").withColumns(updates), self.seen
        )

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Remove documents by ``doc_id``, as if they had never been indexed. Unknown IDs are ignored."""
        doc_ids = materialize(doc_ids.select("doc_id").distinct())
        removed, row_count = materialize_with_count(
            self.holders.join(doc_ids, "doc_id", "left_semi")
        )
        decrements = materialize(removed.groupBy("key").agg(F.count("*").alias("lost")))
        postings = self.holder_layers.covered_by(
            removed, row_count, is_gone=F.lit(True)
        )
        remaining = _count_references(
            spread_join(postings.rows, decrements, "key", "left_semi")
        )
        changes = decrements.join(remaining, "key", "left").fillna(0, "references")
        old_refs = F.col("references") + F.col("lost")
        return self._changed(
            postings, changes.withColumn("before", old_refs), self.maintained_seen
        )

    def _changed(
        self, postings: LayeredTable, changes: DataFrame, seen: CuckooFilter | None
    ) -> LineIndex:
        """Return a new index with each key's count in ``changes`` updated from ``before`` to ``references``."""
        old_refs = F.col("before")
        new_refs = F.col("references")
        deltas = [
            F.count_if(new_refs >= min_refs) - F.count_if(old_refs >= min_refs)
            for min_refs in (1, 2)
        ]
        changes, (row_count, key_delta, shared_delta) = materialize_with_metric(
            changes.select("key", "references", "owner", "before"),
            F.struct(F.count("*"), *deltas),
        )
        counts = self.count_layers.covered_by(changes, row_count, is_gone=new_refs == 0)
        key_count = self.key_count + key_delta
        shared_count = self.shared_count + shared_delta

        def update_filter(
            old_filter: CuckooFilter, min_refs: int, num_keys: int
        ) -> CuckooFilter:
            is_member = new_refs >= min_refs
            changed_keys = changes.where((old_refs >= min_refs) != is_member).select(
                "key", is_member.alias("added")
            )
            return old_filter.change(
                changed_keys, counts.rows.where(is_member), num_keys
            )

        seen = seen and update_filter(seen, 1, key_count)
        shared = update_filter(self.shared, 2, shared_count)
        return LineIndex(
            postings, counts, key_count, shared_count, shared, self.min_length, seen
        )

    def edit(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_lines``, ``n_dropped``, ``kept_text`` and the original ``document`` per indexed row.

        A null or empty text counts as one empty line. A key's owner keeps all its occurrences, and a text with every
        line dropped becomes empty. Duplicate rows are edited identically and are not deduplicated against each other.
        """
        candidates = self.shared.matching(line_keys(documents, self.min_length))
        owners = self.counts.where(F.col("references") >= 2).select("key", "owner")
        duplicates = spread_join(candidates, owners, "key").where(
            F.col("doc_id") != F.col("owner")
        )
        dropped = duplicates.groupBy(*DOCUMENT_KEY).agg(
            F.collect_set("line_no").alias("dropped")
        )

        text = F.coalesce(F.col("document.text").cast("string"), F.lit(""))
        kept_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
        )
        deduped_text = F.array_join(
            F.transform(kept_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
        )
        return (
            select_keyed_rows(documents)
            .join(materialize(dropped), DOCUMENT_KEY, "left")
            .withColumn("lines", F.split(text, "\n"))
            .select(
                "doc_id",
                F.size("lines").cast("long").alias("n_lines"),
                F.coalesce(F.array_size("dropped"), F.lit(0))
                .cast("long")
                .alias("n_dropped"),
                F.when(F.col("dropped").isNull(), text)
                .otherwise(deduped_text)
                .alias("kept_text"),
                "document",
            )
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Drop duplicate lines from indexed documents and update ``n_chars``. Rows with none dropped are unchanged."""
        edited = F.col("document").withField("text", F.col("kept_text"))
        if "n_chars" in documents.columns:
            edited = edited.withField("n_chars", F.length("kept_text"))
        row = F.when(F.col("n_dropped") > 0, edited).otherwise(F.col("document"))
        return self.edit(documents).select(row.alias("document")).select("document.*")

    def save(self, path: str) -> None:
        """Write the index atomically to a new directory."""
        filters = {"seen": self.seen.as_table(), "shared": self.shared.as_table()}
        settings = {
            "key_count": self.key_count,
            "shared_count": self.shared_count,
            "min_length": self.min_length,
        }
        save_tables(path, settings, holders=self.holders, counts=self.counts, **filters)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load a saved index."""
        settings, (postings, counts, *filters) = load_tables(
            spark, path, "holders", "counts", "seen", "shared"
        )
        seen, shared = map(CuckooFilter.from_table, filters)
        count_layers = LayeredTable.of(counts, ["key"], settings["key_count"])
        posting_layers = LayeredTable.of(postings, _LINE_DOC_KEY, postings.count())
        return cls(
            posting_layers,
            count_layers,
            shared=shared,
            maintained_seen=seen,
            **settings,
        )
