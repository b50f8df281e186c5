"""Build packed training sequences from raw documents: ``python corpus_pipeline.py DATA_FOLDER OUTPUT``.

Each stage consumes the full output of the previous one. All stages preserve the document schema except
the last, which returns document chunks with token IDs and sequence positions. Edge cases are handled as
documented in ``clipledger.llm`` and each stage's operator: rows without a ``doc_id`` are dropped, null text
is treated as empty, and empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.filesystem import Location, TempDirectory, draft_of, glob_escaped
from clipledger.llm import packing, recipe, simhash
from clipledger.llm.line_dedup import LineIndex
from clipledger.plans.scratch import freeing_shuffles, scratch_folder, scratch_scope
from clipledger.session import build_session

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept, and rows are not deduplicated."""
    return recipe.train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is too high for their language. Duplicate rows are kept or dropped together."""
    predictions = recipe.predict_quality(docs, recipe.read(spark, sf_dir, "labels"))
    return docs.join(
        predictions.where("keep").select("doc_id"), "doc_id", "left_semi"
    ).to(docs.schema)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each shared line only in its first document. All rows are retained, including duplicate or emptied ones."""
    return LineIndex.build(docs).deduplicate(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the lowest ID. Null and empty texts share a cluster."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the default mixture of sources, languages and learned topics.

    Null is treated as a separate source or language. Duplicate rows are kept or dropped together.
    """
    selected_ids = recipe.sample_mixture(docs).where("selected").select("doc_id")
    return docs.join(selected_ids, "doc_id", "left_semi").to(docs.schema)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token IDs and sequence position. Duplicates are packed separately."""
    return packing.pack_pieces(recipe.build_token_pieces(docs), recipe.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]

# Adds quality filtering and detects near-duplicates before line dedup, while they still share lines with the original.
# In the default order, line dedup reduces a near-duplicate to its edited lines, which survive as a short document.
EXTENDED_STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("quality", drop_junk),
    ("line_dedup", drop_shared_lines),
    ("mixing", mix_sources),
    ("packing", pack),
]


def _get_input_version(spark: SparkSession, sf_dir: str) -> str:
    """Return a fingerprint that changes when a documents or labels file is added, removed or rewritten."""
    metadata_cols = [
        f"_metadata.file_{name}" for name in ("path", "size", "modification_time")
    ]
    documents, labels = (
        recipe.read(spark, sf_dir, name).select(*metadata_cols)
        for name in ("documents", "labels")
    )
    file_hashes = (
        documents.union(labels).select(F.xxhash64("*").alias("file")).distinct()
    )
    return file_hashes.agg(
        F.format_string("input_%016x", F.coalesce(F.bit_xor("file"), F.lit(0)))
    ).first()[0]


def run(
    spark: SparkSession,
    sf_dir: str,
    work_dir: str | None = None,
    stages: Sequence[Stage] = (),
) -> DataFrame:
    """Run ``stages`` (default: ``STAGES``) on the documents in ``sf_dir``, checkpointing each output as Parquet.

    Outputs are written to the shared checkpoint directory and deleted once consumed. If ``work_dir`` is set,
    they are retained there instead, and a rerun on unchanged input resumes after the last completed stage.
    """
    stages = stages or STAGES
    pipeline_key = "-".join(name for name, _ in stages)
    persistent_dir = (
        Location(spark, work_dir) / _get_input_version(spark, sf_dir) / pipeline_key
        if work_dir
        else None
    )
    docs = recipe.read(spark, sf_dir, "documents")
    output_dir = None
    for name, stage in stages:
        previous_dir = output_dir
        output_dir = persistent_dir or scratch_folder(spark)
        output_path = output_dir / name
        if not output_path.exists():
            with scratch_scope(spark), freeing_shuffles(spark), draft_of(
                output_path
            ) as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(str(staging_dir))
                staging_dir.move_to(output_path)
        docs = spark.read.parquet(glob_escaped(output_path))
        if isinstance(previous_dir, TempDirectory):
            previous_dir.discard()
    return docs


def main() -> None:
    """Run the pipeline and write its padded sequences as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    parser.add_argument(
        "--work-dir",
        help="a shared folder that keeps the stages' results, so a stopped run can go on",
    )
    parser.add_argument(
        "--thorough",
        action="store_true",
        help="also drop junk, and near copies before shared lines",
    )
    args = parser.parse_args()
    chunks = run(
        build_session(),
        args.data_dir,
        args.work_dir,
        EXTENDED_STAGES if args.thorough else (),
    )
    packing.assemble_sequences(chunks, recipe.SEQUENCE_TOKENS).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
