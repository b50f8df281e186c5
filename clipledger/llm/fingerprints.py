"""Incremental document fingerprints, computed as sums of paragraph hashes (after Bellare and Micciancio, 1997).

A paragraph is a non-empty line. SHAKE-128 hashes it to a vector of 160 lanes, and a fingerprint
is the lane-wise sum of these vectors modulo a power of two. Fingerprints therefore ignore paragraph
order, count duplicates, and support inserting or deleting a paragraph without reading the others.

The 32 identity lanes are uniform modulo 2^32 and determine equality. The 128 tally lanes are +1 or -1 modulo
2^16, so inner products of their sums estimate those of the paragraph count vectors, giving a similarity score.
"""

from collections.abc import Sequence
from hashlib import shake_128

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructType

from clipledger.llm.batches import Columns, as_bytes, map_chunks
from clipledger.llm.documents import drop_null_ids

IDENTITY_LANES, TALLY_LANES = 32, 128
FINGERPRINT_DTYPE = np.dtype(
    [("identity", "<u4", IDENTITY_LANES), ("tally", "<i2", TALLY_LANES)]
)
PARAGRAPH_BATCH_SIZE = 4096

_DIGEST_DTYPE = np.dtype(
    [("identity", "<u4", IDENTITY_LANES), ("signs", "u1", TALLY_LANES // 8)]
)


def _compute_fingerprints(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    is_paragraph = pc.not_equal(lines.flatten(), "")
    paragraphs = lines.flatten().filter(is_paragraph)
    row_indices = pc.list_parent_indices(lines).filter(is_paragraph).to_numpy()
    fingerprints = np.zeros(len(texts), FINGERPRINT_DTYPE)
    for start in range(0, len(paragraphs), PARAGRAPH_BATCH_SIZE):
        batch_slice = slice(start, start + PARAGRAPH_BATCH_SIZE)
        digest_bytes = b"".join(
            shake_128(paragraph).digest(_DIGEST_DTYPE.itemsize)
            for paragraph in as_bytes(paragraphs[batch_slice])
        )
        digests = np.frombuffer(digest_bytes, _DIGEST_DTYPE)
        signs = np.unpackbits(digests["signs"], axis=1).astype(np.int16) * 2 - 1
        rows, offsets = np.unique(row_indices[batch_slice], return_index=True)
        fingerprints["identity"][rows] += np.add.reduceat(
            digests["identity"], offsets, dtype=np.uint32
        )
        fingerprints["tally"][rows] += np.add.reduceat(signs, offsets, dtype=np.int16)
    return fingerprints


def _estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate the Tanimoto coefficient of the paragraph counts (Jaccard similarity if no paragraph repeats)."""
    a = left["tally"].astype(float)
    b = right["tally"].astype(float)
    intersection = (a * b).sum(axis=1)
    union = (a * a).sum(axis=1) + (b * b).sum(axis=1) - intersection
    return np.where(
        left == right, 1.0, np.clip(intersection / np.maximum(union, 1), 0, 1)
    )


def _to_binary_array(fingerprints: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(FINGERPRINT_DTYPE.itemsize),
        len(fingerprints),
        [None, pa.py_buffer(fingerprints.tobytes())],
    )


def _quoted_column(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def _string_or_empty(name: str) -> Column:
    return F.coalesce(_quoted_column(name).cast("string"), F.lit("")).alias(name)


def fingerprint_documents(
    documents: DataFrame, compare: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, the ``keep`` columns and the binary ``fingerprint`` of ``text`` per row, without a shuffle.

    Each text column ``name`` in ``compare`` adds ``<name>_fingerprint`` and ``near_<name>``, its similarity
    to ``text``: 1 for equal fingerprints, otherwise the fraction of shared paragraphs, accurate to
    about 0.1. Null, empty and newline-only texts have an all-zero fingerprint.
    An output column replaces a ``keep`` column of the same name.
    """
    result_schema = StructType().add("fingerprint", BinaryType())
    for name in compare:
        result_schema.add(f"{name}_fingerprint", BinaryType()).add(
            f"near_{name}", DoubleType()
        )
    passthrough = F.struct(
        *[
            _quoted_column(name)
            for name in dict.fromkeys(["doc_id", *keep])
            if name not in result_schema.names
        ]
    )
    compare_columns = [
        _string_or_empty(name).alias(f"text_{i}") for i, name in enumerate(compare)
    ]
    input_df = drop_null_ids(documents).select(
        passthrough.alias("kept"), _string_or_empty("text"), *compare_columns
    )

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        fingerprints = _compute_fingerprints(batch["text"])
        columns = {"kept": batch["kept"], "fingerprint": _to_binary_array(fingerprints)}
        for i, name in enumerate(compare):
            other = _compute_fingerprints(batch[f"text_{i}"])
            columns |= {
                f"{name}_fingerprint": _to_binary_array(other),
                f"near_{name}": _estimate_similarity(fingerprints, other),
            }
        return columns

    result_df = map_chunks(
        input_df,
        fingerprint_batch,
        StructType([input_df.schema["kept"], *result_schema]),
    )
    return result_df.select("kept.*", *map(_quoted_column, result_schema.names))


def update_fingerprints(edits: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint`` with ``inserted`` lines added and ``deleted`` lines subtracted.

    The result equals the fingerprint of the edited text, without having to read that text. A null fingerprint
    is treated as that of the empty text, and null edits are treated as empty.
    """
    stored_fingerprint = F.coalesce(
        "fingerprint", F.lit(bytes(FINGERPRINT_DTYPE.itemsize))
    ).alias("fingerprint")
    input_df = drop_null_ids(edits).select(
        "doc_id",
        stored_fingerprint,
        _string_or_empty("inserted"),
        _string_or_empty("deleted"),
    )

    def apply_edits(batch: pa.RecordBatch) -> Columns:
        fingerprints = np.frombuffer(
            bytearray().join(as_bytes(batch["fingerprint"])), FINGERPRINT_DTYPE
        )
        inserted = _compute_fingerprints(batch["inserted"])
        deleted = _compute_fingerprints(batch["deleted"])
        for field in FINGERPRINT_DTYPE.names:
            fingerprints[field] += inserted[field] - deleted[field]
        return {
            "doc_id": batch["doc_id"],
            "fingerprint": _to_binary_array(fingerprints),
        }

    return map_chunks(
        input_df, apply_edits, "doc_id long, fingerprint binary", sized_by="inserted"
    )
