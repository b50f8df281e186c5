"""Shared column expressions, document keys and deterministic sampling helpers for the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite key of the id and a hash of the text. Identifies a row even when several texts share an id.
DOCUMENT_KEY = ["doc_id", "version"]


def text() -> Column:
    """Return the ``text`` column as a string, with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def drop_null_ids(documents: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return documents.where(F.col("doc_id").isNotNull())


def _key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text()).alias("version"),
    ]


def select_keyed_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``DOCUMENT_KEY``, a non-null ``text`` and any extra columns."""
    return drop_null_ids(documents).select(
        *_key_columns(), text().alias("text"), *extra_columns
    )


def select_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the same columns as ``select_keyed_texts``, without ``version``."""
    return select_keyed_texts(documents, *extra_columns).drop("version")


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and the full row, nested in a ``document`` struct to avoid column name collisions."""
    return drop_null_ids(documents).select(
        *_key_columns(), F.struct("*").alias("document")
    )


def deterministic_uniform(salt: str, seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on the arguments, so it is stable across task retries."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{salt} {seed}"), *columns), 11
    ) / float(2**53)


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold (one of ``num_folds``), which must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == 1


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
