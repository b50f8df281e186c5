"""Tests that saved indexes and models return the same results after their scratch tables are deleted."""

import numpy as np
import pytest

from clipledger.llm.kneser_ney import KneserNeyModel
from clipledger.llm.neighbours import OneBitIndex
from clipledger.llm.saving import load_tables, save_tables
from clipledger.plans.scratch import scratch_scope
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import make_document, make_documents_df, generate_text


@pytest.mark.parametrize("size", [0, 60])
def test_reloaded_vector_index_returns_same_neighbours(spark, tmp_path, size):
    points = np.random.default_rng(0).normal(size=(size, 5)).tolist()
    vectors_df = spark.createDataFrame(
        list(enumerate(points)), "vec_id long, embedding array<double>"
    )
    with scratch_scope(spark):
        index = OneBitIndex.build(vectors_df)
        index.save(str(tmp_path / "index"))
        expected = collect_sorted_tuples(index.search(vectors_df))
    assert len(expected) == 10 * size
    assert (
        collect_sorted_tuples(
            OneBitIndex.load(spark, str(tmp_path / "index")).search(vectors_df)
        )
        == expected
    )


def test_reloaded_language_model_returns_same_perplexities(spark, tmp_path):
    documents = make_documents_df(
        spark, [make_document(n, generate_text(n)) for n in range(12)]
    )
    with scratch_scope(spark):
        model = KneserNeyModel.fit(documents.where("doc_id < 8"), order=2)
        model.save(str(tmp_path / "model"))
        expected = collect_sorted_tuples(model.score(documents))
    assert (
        collect_sorted_tuples(
            KneserNeyModel.load(spark, str(tmp_path / "model")).score(documents)
        )
        == expected
    )


def test_save_does_not_overwrite_existing_directory(spark, tmp_path):
    path = str(tmp_path / "saved [1]")
    save_tables(path, {"version": 1}, numbers=spark.range(1))
    with pytest.raises(FileExistsError):
        save_tables(path, {"version": 2}, numbers=spark.range(2))
    settings, (numbers,) = load_tables(spark, path, "numbers")
    assert (settings, collect_sorted_tuples(numbers)) == ({"version": 1}, [(0,)])
