"""Train/test splitting and text tokenization for videos."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Hold out one in five labelled videos, so each model's output can be evaluated on unseen data.
HOLDOUT_FOLDS = 5


def assign_split(is_labelled: Column) -> Column:
    """Assign each video to the train, test or unlabelled split. All three splits receive predictions."""
    labelled_split = F.when(F.col("row_seq") % HOLDOUT_FOLDS == 0, TEST).otherwise(
        TRAIN
    )
    return F.when(is_labelled, labelled_split).otherwise(UNLABELLED).alias("role")


def is_train() -> Column:
    """Return whether a row belongs to the training split, based on its ``role``."""
    return F.col("role") == TRAIN


def video_words() -> Column:
    """Tokenize the full title and description into distinct lowercase words in any script, excluding URLs."""
    text = F.lower(F.concat_ws(" ", "title", "description"))
    return F.array_distinct(
        F.array_remove(F.split(text, r"https?://\S+|[^\p{L}\p{M}]+"), "")
    )
