"""Token alignment between two tokenizers, for distillation across models with different vocabularies.

Tokenizers A and B encode the same bytes. An A token and a B token that end at the same byte offset
form a *link*. The tokens since the previous link form a *group* that decodes identically on both sides.

Tasks run entirely in Arrow: they flatten the token lists, compute end offsets as per-text cumulative
token lengths, and find links with a hash join on (text, end offset). Only the partial link counts are
shuffled. One token of a link is always a suffix of the other, so the number of distinct pairs is bounded
by roughly the vocabularies' size in bytes, and the counts are small enough to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from clipledger.llm.batches import (
    Columns,
    as_lists,
    list_sizes,
    map_chunks,
    chunk_slices,
)
from clipledger.llm.documents import select_texts
from clipledger.llm.tokenizing import ByteTokenizer, JointEncoder

# Optional columns that ``align_tokens`` can return in addition to the counts.
OUTPUTS = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "a_cuts": "array<int>",  # end offset of each group in the text's A tokens
    "b_cuts": "array<int>",
    "ends": "array<int>",  # end offset of each group in bytes, including the leading space
    "links": "array<long>",  # last A and B ids of each group, bit-packed into one long (an int if they fit)
    "groups": "string",  # all groups serialized, e.g. ``a1,a2|b1;a3|b2,b3``
}

# The separator after a serialized id: within a side, between sides, or between groups.
_SEPARATORS = ",|;"

LINK_CHUNK_BYTES = 2**21

# Tokens per join, chosen so that the hash table fits in the CPU cache.
JOINED_TOKENS = 2**15


def _token_end_offsets(
    ids: pa.ListArray, token_lengths: pa.Array, side: str
) -> pa.Table:
    """Return each token's text ``row``, ``end`` byte offset in that text, and flat index (in column ``side``)."""
    rows = pc.list_parent_indices(ids).cast(pa.int32())
    cumulative_bytes = pc.cumulative_sum_checked(
        token_lengths.take(pc.list_flatten(ids))
    )
    row_starts = pa.concat_arrays(
        [pa.array([0], cumulative_bytes.type), cumulative_bytes]
    ).take(ids.offsets)
    ends = pc.subtract(cumulative_bytes, row_starts.take(rows))
    return pa.table(
        {"row": rows, "end": ends, side: np.arange(len(rows), dtype=np.int32)}
    )


@dataclass(frozen=True)
class _Groups:
    """Token ids of a batch of texts, and their links in text order: ``row``, ``end``, token indices ``a``, ``b``."""

    ids: dict[str, pa.ListArray]
    links: dict[str, np.ndarray]
    counts: np.ndarray  # number of links per text

    @classmethod
    def of(
        cls, ids: dict[str, pa.ListArray], token_lengths: dict[str, pa.Array]
    ) -> "_Groups":
        ends = {
            side: _token_end_offsets(ids[side], token_lengths[side], side)
            for side in "ab"
        }
        parts = []
        offsets = {side: ids[side].offsets.to_numpy() for side in "ab"}
        for chunk in chunk_slices(list_sizes(ids["a"]), JOINED_TOKENS):
            a_ends, b_ends = (
                ends[side][offsets[side][chunk.start] : offsets[side][chunk.stop]]
                for side in "ab"
            )
            parts.append(
                a_ends.join(
                    b_ends, ["row", "end"], join_type="inner", use_threads=False
                )
            )
        joined = pa.concat_tables(parts)
        order = np.argsort(joined["a"].to_numpy(), kind="stable")
        links = {name: joined[name].to_numpy()[order] for name in joined.column_names}
        return cls(ids, links, np.bincount(links["row"], minlength=len(ids["a"])))

    def cuts(self, side: str) -> pa.ListArray:
        return as_lists(
            self.links[side] + 1 - self.ids[side].offsets.to_numpy()[self.links["row"]],
            self.counts,
        )

    def pairs(self, dtype: np.dtype) -> pa.ListArray:
        a, b = (
            self.ids[side].values.to_numpy()[self.links[side]].astype(dtype)
            for side in "ab"
        )
        return as_lists(a << 4 * dtype.itemsize | b, self.counts)

    def written(self, id_strings: pa.Array) -> pa.Array:
        """Serialize the groups, A side then B. ``id_strings`` holds every id suffixed with each of ``_SEPARATORS``."""
        run_lengths = np.column_stack(
            [np.diff(self.links[side], prepend=-1) for side in "ab"]
        )
        is_a = np.repeat(np.tile([True, False], len(run_lengths)), run_lengths.ravel())
        merged = np.empty(len(is_a), np.int32)
        for side, mask, terminator in (("a", is_a, "|"), ("b", ~is_a, ";")):
            string_indices = self.ids[side].values.to_numpy() * len(_SEPARATORS)
            string_indices[self.links[side]] += _SEPARATORS.index(terminator)
            merged[mask] = string_indices
        tokens = as_lists(
            id_strings.take(merged),
            list_sizes(self.ids["a"]) + list_sizes(self.ids["b"]),
        )
        return pc.ascii_rtrim(pc.binary_join(tokens, ""), ";")


def align_tokens(
    documents: DataFrame,
    a: ByteTokenizer,
    b: ByteTokenizer,
    outputs: Sequence[str] = tuple(OUTPUTS),
    by_word: bool = False,
) -> DataFrame:
    """Align each row and return ``doc_id``, token counts ``n_a`` and ``n_b``, ``n_groups`` and the chosen ``OUTPUTS``.

    Each text is encoded with a leading space and without special tokens; see ``JointEncoder`` for
    ``by_word``. A text that is null, empty, or does not round-trip byte for byte through both tokenizers
    has no tokens: its counts are 0 and its lists and ``groups`` are empty. Rows are not deduplicated.
    """
    encoder = JointEncoder([a, b], by_word)
    token_lengths = {
        "a": pc.binary_length(a.spellings),
        "b": pc.binary_length(b.spellings),
    }
    vocab_size = max(map(len, token_lengths.values()))
    id_strings = pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(vocab_size)
            for separator in _SEPARATORS
        ]
    )
    types, link_dtype = (
        (OUTPUTS | {"links": "array<int>"}, np.int32)
        if vocab_size <= 2**16
        else (OUTPUTS, np.int64)
    )

    def align_chunk(chunk: pa.RecordBatch) -> Columns:
        ids = dict(zip("ab", encoder.encode(chunk["text"])))
        groups = _Groups.of(ids, token_lengths)
        builders = {
            "a_ids": lambda: ids["a"],
            "b_ids": lambda: ids["b"],
            "a_cuts": lambda: groups.cuts("a"),
            "b_cuts": lambda: groups.cuts("b"),
            "ends": lambda: as_lists(groups.links["end"], groups.counts),
            "links": lambda: groups.pairs(np.dtype(link_dtype)),
            "groups": lambda: groups.written(id_strings),
        }
        counts = {
            "n_a": list_sizes(ids["a"]),
            "n_b": list_sizes(ids["b"]),
            "n_groups": groups.counts,
        }
        return {
            "doc_id": chunk["doc_id"],
            **counts,
            **{name: builders[name]() for name in outputs},
        }

    columns = [
        "doc_id long, n_a long, n_b long, n_groups long",
        *(f"{name} {types[name]}" for name in outputs),
    ]
    return map_chunks(select_texts(documents), align_chunk, ", ".join(columns))


def _id_bits(aligned: DataFrame) -> int:
    """Return the bit width of each token id in a packed link."""
    return 16 if aligned.schema["links"].dataType.elementType == IntegerType() else 32


def count_links(aligned: DataFrame) -> DataFrame:
    """Aggregate ``links`` into one row per (``a_id``, ``b_id``) pair, with its ``count`` and an ``is_best`` flag.

    ``is_best`` marks each B id's most frequent pairs, including ties. These pairs map one vocabulary to the other.
    """

    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        links = pa.table({"link": pc.list_flatten(chunk["links"])})
        partial = links.group_by("link", use_threads=False).aggregate(
            [([], "count_all")]
        )
        return {name: partial[name].combine_chunks() for name in partial.column_names}

    partial = map_chunks(
        aligned.select("links"),
        count_chunk,
        "link long, count_all long",
        "links",
        LINK_CHUNK_BYTES,
    )
    bits = _id_bits(aligned)
    id_cols = {"a_id": F.shiftright("link", bits), "b_id": F.col("link")}
    grouped = partial.groupBy(
        *[
            col.bitwiseAND(2**bits - 1).cast("int").alias(name)
            for name, col in id_cols.items()
        ]
    )
    is_best = F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    return grouped.agg(F.sum("count_all").alias("count")).withColumn("is_best", is_best)


def add_link_support(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace ``links`` with per-row support metrics: ``n_links``, ``n_best`` (best pairs) and ``count_sum``.

    ``counts`` is the output of ``count_links`` for this or another corpus. Pairs missing from it count as 0.
    """
    link_type = aligned.schema["links"].dataType.elementType
    link = F.shiftleft(F.col("a_id").cast(link_type), _id_bits(aligned)) + F.col("b_id")
    pairs, *metrics = (
        counts.select(link, F.col("is_best").cast("long"), "count").toArrow().columns
    )
    # Append a zero to each metric so that unknown pairs (index -1) resolve to 0.
    padded = {
        name: np.append(metric.to_numpy(), 0)
        for name, metric in zip(("n_best", "count_sum"), metrics)
    }
    broadcast_lookup = aligned.sparkSession.sparkContext.broadcast(
        (pairs.combine_chunks(), padded)
    )
    passthrough_schema = aligned.drop("links", "n_links", *padded).schema

    def compute_support(chunk: pa.RecordBatch) -> Columns:
        (known_pairs, pair_metrics), sizes = broadcast_lookup.value, list_sizes(
            chunk["links"]
        )
        indices = (
            pc.index_in(pc.list_flatten(chunk["links"]), known_pairs)
            .fill_null(-1)
            .to_numpy()
        )
        offsets = np.append(0, np.cumsum(sizes))
        sums = {
            name: np.diff(np.append(0, metric[indices].cumsum())[offsets])
            for name, metric in pair_metrics.items()
        }
        return {
            **{name: chunk[name] for name in passthrough_schema.names},
            "n_links": sizes,
            **sums,
        }

    schema = StructType(
        [
            *passthrough_schema,
            *StructType.fromDDL("n_links long, n_best long, count_sum long"),
        ]
    )
    return map_chunks(aligned, compute_support, schema, "links", LINK_CHUNK_BYTES)
