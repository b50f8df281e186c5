"""Test additive fingerprints: order independence, incremental updates and similarity estimation."""

from hashlib import shake_128

import pytest
from pyspark.sql import functions as F

from clipledger.llm.fingerprints import fingerprint_documents, update_fingerprints
from tests.comparing import collect_dicts, collect_sorted_tuples, values
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    drop_null_ids,
    make_edge_case_documents,
)


def reference_fingerprint(text: str | None) -> bytes:
    checksum_lanes, simhash_lanes = [0] * 32, [0] * 128
    for paragraph in filter(None, (text or "").split("\n")):
        digest = shake_128(paragraph.encode()).digest(144)
        checksum_lanes = [
            lane + int.from_bytes(digest[4 * n : 4 * n + 4], "little")
            for n, lane in enumerate(checksum_lanes)
        ]
        simhash_lanes = [
            lane + 2 * int(bit) - 1
            for lane, bit in zip(simhash_lanes, f"{int.from_bytes(digest[128:]):0128b}")
        ]
    lanes = [(lane, 4) for lane in checksum_lanes] + [
        (lane, 2) for lane in simhash_lanes
    ]
    return b"".join((lane % 256**size).to_bytes(size, "little") for lane, size in lanes)


def test_fingerprints_match_reference_on_edge_cases(spark):
    rows = [*make_edge_case_documents(), make_document(50, "a\nb\n" * 2100)]
    expected = sorted(
        (row["doc_id"], reference_fingerprint(row["text"]))
        for row in drop_null_ids(rows)
    )
    assert (
        collect_sorted_tuples(
            fingerprint_documents(make_documents_df(spark, rows, clashing=True))
        )
        == expected
    )
    assert (
        collect_sorted_tuples(fingerprint_documents(make_documents_df(spark, []))) == []
    )


def test_fingerprint_ignores_order_and_blank_lines_but_not_duplicates(spark):
    texts = [
        "a\nb\nc",
        "c\n\na\nb\n",
        "a\nb\nc\nc",
        "a\nb\nC",
        "a\nb\nc" + "\nd" * 2**16,
    ]
    fingerprints = dict(
        collect_sorted_tuples(
            fingerprint_documents(
                make_documents_df(
                    spark, [make_document(n, text) for n, text in enumerate(texts)]
                )
            )
        )
    )
    assert [fingerprints[n] == fingerprints[0] for n in range(5)] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_incremental_update_matches_recomputed_fingerprint(spark):
    fingerprint_a = reference_fingerprint("a")
    edits = spark.createDataFrame(
        [
            (1, reference_fingerprint("a\nb\nb"), "c\nd", "b\na"),
            (2, None, "a", None),
            (3, fingerprint_a, None, "a"),
        ],
        "doc_id long, fingerprint binary, inserted string, deleted string",
    )
    assert collect_sorted_tuples(update_fingerprints(edits)) == [
        (1, reference_fingerprint("d\nb\nc")),
        (2, fingerprint_a),
        (3, bytes(384)),
    ]


@pytest.mark.parametrize("size", [12, 3000])
def test_similarity_approximates_paragraph_jaccard_index(spark, size):
    def make_text(start: int) -> str:
        return "\n".join(f"paragraph {n}" for n in range(start, start + size))

    shifts = [0, size // 6, size // 2, size]
    versions = make_documents_df(
        spark, [make_document(shift, make_text(shift)) for shift in shifts]
    ).withColumn("old", F.lit(make_text(0)))
    for row in collect_dicts(
        fingerprint_documents(versions, compare=["old"], keep=["lang"])
    ):
        assert row["near_old"] == pytest.approx(
            (size - row["doc_id"]) / (size + row["doc_id"]), abs=0.15
        )
        assert (
            (row["near_old"] == 1)
            == (row["fingerprint"] == row["old_fingerprint"])
            == (row["doc_id"] == 0)
        )


def test_output_columns_override_passthrough_columns_with_same_name(spark):
    versions = make_documents_df(
        spark, [make_document(1, None)], clashing=True
    ).withColumns({"old": F.lit("a"), "near_old": F.lit("x")})
    passthrough_columns = [
        "fingerprint",
        "near_old",
        "doc_id",
        "text",
        "with.dot",
        "with.dot",
    ]
    expected_passthrough = {"doc_id": 1, "text": None, "with.dot": "extra"}
    expected_outputs = {
        "fingerprint": reference_fingerprint(None),
        "old_fingerprint": reference_fingerprint("a"),
        "near_old": 0.0,
    }
    assert collect_dicts(
        fingerprint_documents(versions, compare=["old"], keep=passthrough_columns)
    ) == [expected_passthrough | expected_outputs]


def test_empty_text_is_similar_only_to_empty_text(spark):
    versions = make_documents_df(
        spark, [make_document(1, None), make_document(2, "words")]
    ).withColumn("old", F.lit(""))
    assert values(fingerprint_documents(versions, compare=["old"]), "near_old") == [
        0.0,
        1.0,
    ]
