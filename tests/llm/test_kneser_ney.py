"""Test that the Kneser-Ney model is stored compactly and its results are independent of shard and pass counts."""

import math
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from clipledger.filesystem import TempDirectory
from clipledger.llm import gram_weights, grams, kneser_ney
from clipledger.llm.kneser_ney import KneserNeyModel
from clipledger.llm.parcels import pack_blocks, unpack
from clipledger.plans.scratch import scratch_path, scratch_scope
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import make_document, make_documents_df, generate_text
from tests.llm.test_quality import ReferenceKneserNey


def test_fit_bounds_peak_disk_usage_per_ngram(spark, monkeypatch):
    documents = make_documents_df(
        spark,
        [make_document(n, generate_text(n, 500, vocabulary=3000)) for n in range(400)],
    )
    original_discard = TempDirectory.discard
    disk_usage = []
    with scratch_scope(spark):
        scratch_dir = Path(urlparse(scratch_path(spark)).path).parent

        def measure_and_discard(temp_dir: TempDirectory) -> None:
            disk_usage.append(
                sum(file.stat().st_size for file in scratch_dir.rglob("*.parquet"))
            )
            original_discard(temp_dir)

        monkeypatch.setattr(TempDirectory, "discard", measure_and_discard)
        model = KneserNeyModel.fit(documents)
    assert 0 < max(disk_usage) / model.gram_count < 24


@pytest.mark.parametrize("order", [3, 4])
def test_scores_match_reference_with_multiple_shards_and_passes(
    spark, monkeypatch, order
):
    monkeypatch.setattr(grams, "SHARD_GRAMS", 100)
    monkeypatch.setattr(kneser_ney, "FREQUENT_GRAMS", 700)
    train_rows = [
        make_document(n, f"{generate_text(n % 90, 20)} of the {generate_text(-n, 5)}")
        for n in range(120)
    ]
    assert len(grams.Sharding.of(make_documents_df(spark, train_rows)).common) > 3
    reference = ReferenceKneserNey([row["text"] for row in train_rows], order)

    def score_text(text: str) -> float:
        return math.fsum(
            math.log10(reference.probability(ngram)) for ngram in reference.grams(text)
        )

    rows = train_rows + [make_document(n, generate_text(n)) for n in range(120, 150)]
    expected = [
        (
            row["doc_id"],
            len(reference.grams(row["text"])),
            pytest.approx(score_text(row["text"])),
        )
        for row in rows
    ]
    rows += [make_document(150, "of the"), make_document(150, "the of the unseen")]
    expected.append(
        (
            150,
            4,
            pytest.approx((score_text("of the") + score_text("the of the unseen")) / 2),
        )
    )
    scores = KneserNeyModel.fit(make_documents_df(spark, train_rows), order).score(
        make_documents_df(spark, rows)
    )
    assert (
        collect_sorted_tuples(scores, "doc_id", "n_tokens", "log10_probability")
        == expected
    )


def _reference_scores(
    train_rows: list[dict], rows: list[dict], order: int
) -> list[tuple]:
    reference = ReferenceKneserNey([row["text"] for row in train_rows], order)
    log_probs = {
        row["doc_id"]: np.log10(
            [*map(reference.probability, reference.grams(row["text"]))]
        )
        for row in rows
    }
    return [
        (doc_id, len(log_probs[doc_id]), pytest.approx(math.fsum(log_probs[doc_id])))
        for doc_id in sorted(log_probs)
    ]


def test_scoring_emits_one_row_per_document_per_pass_regardless_of_shard_count(
    spark, monkeypatch
):
    rows = [make_document(n, generate_text(n, 200, vocabulary=3000)) for n in range(40)]
    model = KneserNeyModel.fit(make_documents_df(spark, rows))
    dataframe_cls = type(model.parcels)
    observations = []
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_and_count(df, *args):
        mapped_df = original_map_in_arrow(df, *args)
        if "doc_id" not in mapped_df.columns:
            return mapped_df
        observations.append(Observation())
        return mapped_df.observe(observations[-1], F.count("*").alias("rows"))

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_and_count)
    monkeypatch.setattr(grams, "SHARD_GRAMS", 100)
    monkeypatch.setattr(kneser_ney, "FREQUENT_GRAMS", 0)
    scores = model.score(make_documents_df(spark, rows))
    assert collect_sorted_tuples(
        scores, "doc_id", "n_tokens", "log10_probability"
    ) == _reference_scores(rows, rows, 3)
    assert [observation.get["rows"] for observation in observations] == [
        len(rows)
    ] * kneser_ney.SCORING_PASSES


def test_scores_are_complete_for_extreme_ids_when_task_buffer_overflows(
    spark, monkeypatch
):
    monkeypatch.setattr(gram_weights, "HELD_SUMS", 3)
    monkeypatch.setattr(kneser_ney, "FREQUENT_GRAMS", 50)
    ids = [2**63 - 1, -(2**63), 2**53 + 1, 2**53, *range(20, -20, -1)]
    rows = [make_document(doc_id, generate_text(n)) for n, doc_id in enumerate(ids)]
    scores = KneserNeyModel.fit(make_documents_df(spark, rows[::2])).score(
        make_documents_df(spark, rows + rows[:5])
    )
    assert collect_sorted_tuples(
        scores, "doc_id", "n_tokens", "log10_probability"
    ) == _reference_scores(rows[::2], rows, 3)


@pytest.mark.parametrize("order", [3, 4])
def test_singleton_ngrams_are_stored_once(spark, order):
    train_rows = [make_document(0, " ".join(f"word{n}" for n in range(50)))]
    model = KneserNeyModel.fit(make_documents_df(spark, train_rows), order)
    # Only unigrams get a second row, for their use as contexts.
    assert model.weights.count() == model.gram_count + 50
    rows = [
        *train_rows,
        make_document(1, "word0 word1 word2 word7 word8 other word48 word49"),
        make_document(2, "other"),
    ]
    scores = model.score(make_documents_df(spark, rows))
    assert collect_sorted_tuples(
        scores, "doc_id", "n_tokens", "log10_probability"
    ) == _reference_scores(train_rows, rows, order)


@pytest.mark.parametrize("by_byte", [True, False])
@pytest.mark.parametrize("size", [0, 1, 2000])
def test_block_round_trip_is_lossless_and_preserves_order_within_shards(size, by_byte):
    rng = np.random.default_rng(0)
    shards = rng.integers(300, size=size)
    keys = rng.integers(-(2**63), 2**63, size)
    weights = rng.normal(size=size)
    blocks = pa.table(pack_blocks(shards, keys, weights, by_byte=by_byte)).sort_by(
        "shard"
    )
    actual_keys, actual_weights = unpack(blocks.to_pylist(), 2, by_byte)
    order = np.argsort(shards, kind="stable")
    assert blocks["shard"].to_pylist() == sorted(set(shards))
    assert (actual_keys.tolist(), actual_weights.view(float).tolist()) == (
        keys[order].tolist(),
        weights[order].tolist(),
    )
