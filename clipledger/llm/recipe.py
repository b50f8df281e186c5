"""Default corpus preparation settings, shared by the queries and the pipeline.

A data directory contains ``documents``, ``labels`` (``doc_id``, ``quality``, ``toxic``) and ``embeddings``
(``vec_id``, ``embedding``) as ``<name>.parquet``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.llm import mixing, packing, quality
from clipledger.llm.documents import held_out, text
from clipledger.llm.topics import learn_topics
from clipledger.llm.toxicity import ToxicityModel
from clipledger.plans.scratch import materialize
from clipledger.sources.dataset import table_path

# One in N documents is held out when training the classifiers and the language model, respectively.
CLASSIFIER_FOLDS, LANGUAGE_MODEL_FOLDS = 3, 5

SHARDS = 16
SEQUENCE_TOKENS, END_ID = 4096, 2
PACKING_TOKENIZER = "word_bpe_49k.json"
SCORING_VOCABULARY = "piece_bpe_32k.model"
ALIGNED_TOKENIZERS = "byte_bpe_50k.json", "piece_bpe_32k.model"

# Quantization scale for exact search: steps per unit of each embedding component.
EMBEDDING_SCALE = 256

# Fraction of all tokens to sample into the mixture.
MIXTURE_SHARE = 0.6

# Target marginals. The temperatures flatten the source distribution the most, then language, then topic.
MIXTURE_MARGINS = {
    "source": mixing.Margin("source", temperature=2.0),
    "lang": mixing.Margin("lang", temperature=1.25),
    "topic": mixing.Margin("topic", temperature=1.05),
}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the documents and labels in ``data_dir``, excluding the held-out set."""
    train_documents = read(spark, data_dir, "documents").where(
        ~held_out(CLASSIFIER_FOLDS)
    )
    return ToxicityModel.fit(train_documents, read(spark, data_dir, "labels"))


def predict_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each document's perplexity and ``keep`` flag, training on the labels that are not held out."""
    train_labels = labels.where(~held_out(CLASSIFIER_FOLDS))
    scores = quality.cross_fit_perplexities(
        documents, train_labels.where(F.col("quality") == 1)
    )
    return quality.apply_thresholds(documents, scores, labels=train_labels)


def sample_mixture(documents: DataFrame) -> DataFrame:
    """Return each row's strata, word count (``n_tokens``), calibrated ``probability`` and ``selected`` flag.

    Topics are learned from the texts unless the documents already have a ``topic`` column.
    """
    if "topic" in documents.columns:
        topics = materialize(
            documents.select(
                "doc_id", *MIXTURE_MARGINS, mixing.word_count(text()).alias("n_words")
            )
        )
    else:
        topics = learn_topics(documents, keep=["source", "lang"])
    strata_columns = [F.col(name).cast("string") for name in MIXTURE_MARGINS]
    metadata = topics.select(
        "doc_id", *strata_columns, F.col("n_words").alias("n_tokens")
    )
    return mixing.calibrate(metadata, MIXTURE_MARGINS, "n_tokens", MIXTURE_SHARE).draw(
        metadata
    )


def build_token_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit in a sequence, each with its ``ids`` and checksum ``ids_crc32``."""
    path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_and_split(
        documents, path, END_ID, SEQUENCE_TOKENS, by_word=True
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )
