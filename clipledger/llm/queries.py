"""Queries that run each corpus operator on a data directory with default settings, as ``query(spark, data_dir)``.

Large outputs, such as edited texts and token ids, are returned as checksums.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.llm import (
    alignment,
    exact_search,
    lm_scoring,
    packing,
    recipe,
    sharding,
    simhash,
)
from clipledger.llm.collocations import mine_collocations
from clipledger.llm.documents import held_out, text, deterministic_uniform
from clipledger.llm.lattice import Vocabulary
from clipledger.llm.line_dedup import LineIndex
from clipledger.llm.neighbours import OneBitIndex
from clipledger.llm.recipe import read
from clipledger.llm.tokenizing import ByteLevelTokenizer, SentencePieceTokenizer
from clipledger.plans.scratch import materialize


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return total and dropped line counts and a digest of each result."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = LineIndex.build(documents).edit(documents)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def line_index_takedown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the documents in two batches, delete one in ten, and return the remaining deduplicated texts.

    Lines owned by a deleted document are reassigned to the next document containing them, matching a full rebuild.
    """
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    in_first_batch = deterministic_uniform("arrival", 0, "doc_id") < 0.8
    is_deleted = held_out(10)
    index = LineIndex.build(documents.where(in_first_batch)).insert(
        documents.where(~in_first_batch)
    )
    return (
        index.delete(documents.where(is_deleted))
        .edit(documents.where(~is_deleted))
        .drop("document")
    )


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the subword model and under a word unigram model."""
    is_held_out = held_out(recipe.LANGUAGE_MODEL_FOLDS)
    vocabulary = Vocabulary.load(recipe.tokenizer_file(recipe.SCORING_VOCABULARY))
    scores = lm_scoring.score_documents(
        read(spark, data_dir, "documents"), vocabulary, ~is_held_out
    )
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it is classified as toxic."""
    scores = recipe.train_toxicity_model(spark, data_dir).score(
        read(spark, data_dir, "documents")
    )
    return scores.select(
        "doc_id",
        held_out(recipe.CLASSIFIER_FOLDS).alias("held_out"),
        "score",
        "predicted",
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum and position among 16 source-stratified shards of equal row count."""
    digests = read(spark, data_dir, "documents").select(
        "doc_id",
        F.col("source").cast("string"),
        (F.octet_length(text()).cast("long") + 1).alias("size"),
        F.crc32(text()).alias("text_crc32"),
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded = sharding.assign_shards(digests, recipe.SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100, excluding self-matches."""
    vectors = read(spark, data_dir, "embeddings")
    return OneBitIndex.build(vectors).search(
        vectors.where(F.col("vec_id") % 100 == 0), count=10
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's perplexity with a model of documents labelled good, and apply per-language thresholds."""
    predictions = recipe.predict_quality(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )
    return predictions.withColumn("held_out", held_out(recipe.CLASSIFIER_FOLDS))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's token id checksum and its position in a 4,096-token sequence."""
    pieces = recipe.build_token_pieces(read(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.drop("ids"), recipe.SEQUENCE_TOKENS)


def calibrated_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source, language, topic, token count, calibrated probability and selection flag."""
    return recipe.sample_mixture(read(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token counts under two tokenizers, alignment group digest and link support."""
    byte_level_path, sentencepiece_path = map(
        recipe.tokenizer_file, recipe.ALIGNED_TOKENIZERS
    )
    tokenizers = ByteLevelTokenizer(byte_level_path), SentencePieceTokenizer(
        sentencepiece_path
    )
    aligned = alignment.align_tokens(
        read(spark, data_dir, "documents"),
        *tokenizers,
        ["links", "groups"],
        by_word=True
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = materialize(aligned.withColumn("groups_sha256", digest).drop("groups"))
    with_support = alignment.add_link_support(aligned, alignment.count_links(aligned))
    return with_support.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 strongest collocations of two to five words for each language."""
    return mine_collocations(read(spark, data_dir, "documents"))


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other quantized embeddings by inner product for each one whose id is divisible by 50."""
    vectors = exact_search.quantize_vectors(
        read(spark, data_dir, "embeddings"), recipe.EMBEDDING_SCALE
    )
    return exact_search.top_inner_products(
        vectors, vectors.where(F.col("vec_id") % 50 == 0), count=5
    )
