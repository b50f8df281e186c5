"""Tests that the pipeline removes exactly the defects injected into a clean corpus. The toxic text is synthetic."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

import corpus_pipeline
from clipledger.plans.scratch import materialize, scratch_path, scratch_scope
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    make_document,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)

PASSAGE = generate_text("passage", vocabulary=10**5)


@pytest.fixture
def stage_results(monkeypatch) -> dict[str, list[dict]]:
    """Capture each stage's output rows during the next pipeline run, keyed by stage name."""
    results = {}

    def wrap_stage(name, stage):
        def run(spark, docs, data_dir):
            result = materialize(stage(spark, docs, data_dir))
            assert name == "packing" or result.dtypes == docs.dtypes
            results[name] = collect_dicts(result)
            return result

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return results


@pytest.mark.filterwarnings("ignore::clipledger.llm.mixing.MissedTargets")
def test_each_stage_processes_previous_stage_output(spark, tmp_path, stage_results):
    clean = {n: generate_text(n, 120, vocabulary=10**4) for n in range(100, 300)}
    toxic = {n: f"{generate_text(n)} You idiot, stupid scum." for n in range(300, 330)}
    with_shared_passage = {
        n: f"{generate_text(n, vocabulary=10**5)}\n{PASSAGE}" for n in range(330, 334)
    }
    duplicates = {400: clean[100], 401: clean[101].replace(" ", "  ")}
    rows = [
        make_document(n, text, source=f"s{n % 3}")
        for n, text in (clean | toxic | with_shared_passage | duplicates).items()
    ]
    data_dir = write_corpus(
        tmp_path,
        rows + make_edge_case_documents(),
        [{"doc_id": 300, "toxic": 1}],
        clashing=True,
    )
    pieces = collect_dicts(corpus_pipeline.run(spark, data_dir))

    def get_test_texts(stage: str) -> dict[int, str]:
        return {
            row["doc_id"]: row["text"]
            for row in stage_results[stage]
            if 100 <= row["doc_id"] < 500
        }

    trimmed = {
        n: text.removesuffix(f"\n{PASSAGE}") if n > 330 else text
        for n, text in with_shared_passage.items()
    }
    assert get_test_texts("toxicity") == clean | with_shared_passage | duplicates
    assert get_test_texts("line_dedup") == clean | trimmed | duplicates | {400: ""}
    assert get_test_texts("simhash_near_dedup") == clean | trimmed
    assert (
        0 < len(get_test_texts("mixing"))
        and get_test_texts("mixing").items()
        < get_test_texts("simhash_near_dedup").items()
    )

    token_counts = Counter()
    for piece in pieces:
        token_counts[piece["doc_id"]] += len(piece["ids"]) // 4
    assert token_counts == {piece["doc_id"]: piece["doc_tokens"] for piece in pieces}
    assert sorted(token_counts) == sorted(
        row["doc_id"] for row in stage_results["mixing"]
    )


def test_extended_stages_remove_near_duplicates_and_low_quality_documents(
    spark, tmp_path
):
    texts = {n: generate_text(n, 120) for n in range(100, 160)} | {
        1: "\n".join(generate_text(("line", n), 12) for n in range(400))
    }
    near_duplicate = {
        2: texts[1].replace(generate_text(("line", 7), 12), generate_text("edited", 12))
    }
    low_quality = {
        n: " ".join(f"{n * k * 7919:x}" for k in range(1, 80)) for n in range(200, 220)
    }
    labels = [
        {"doc_id": n, "quality": int(n in texts), "toxic": 0}
        for n in [*texts, *range(200, 215)]
    ]
    data_dir = write_corpus(
        tmp_path,
        [make_document(*row) for row in (texts | near_duplicate | low_quality).items()],
        labels,
    )
    cleaned_df = corpus_pipeline.run(
        spark, data_dir, stages=corpus_pipeline.EXTENDED_STAGES[:-2]
    )
    assert dict(collect_sorted_tuples(cleaned_df, "doc_id", "text")) == texts


def test_all_stages_handle_empty_corpus(spark, tmp_path, stage_results):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()
    assert list(stage_results.values()) == [[]] * 5


class _StubStages:
    """Stub stages that append their name to each text. The stage named by ``broken`` fails at write time."""

    def __init__(self, monkeypatch):
        self.started, self.broken = [], None
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [(name, self._appending(name)) for name in "abc"]
        )

    def _appending(self, name):
        def stage(spark, docs, data_dir):
            self.started.append(name)
            suffix = F.raise_error("stopped") if name == self.broken else F.lit(name)
            return materialize(docs).withColumn("text", F.concat("text", suffix))

        return stage


def test_failed_run_resumes_from_checkpoint_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    stages = _StubStages(monkeypatch)
    work_dir = str(tmp_path / "work [1]")
    data_dir = write_corpus(tmp_path, [make_document(1, "-")], [])
    stages.broken = "b"
    with pytest.raises(SparkRuntimeException, match="stopped"):
        corpus_pipeline.run(spark, data_dir, work_dir)
    stages.broken = None
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, data_dir, work_dir), "text"
    ) == [("-abc",)]
    assert stages.started == ["a", "b", "b", "c"]

    write_corpus(tmp_path, [make_document(1, "new-")], [])
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, data_dir, work_dir), "text"
    ) == [("new-abc",)]


def test_checkpoint_directory_retains_only_final_output(spark, tmp_path, monkeypatch):
    _StubStages(monkeypatch)
    with scratch_scope(spark):
        corpus_pipeline.run(spark, write_corpus(tmp_path, [make_document(1, "-")], []))
        assert {
            file.parent.name
            for file in Path(scratch_path(spark)).parent.rglob("*.parquet")
        } == {"c"}
