"""Machine learning queries. Each result includes holdout rows for model evaluation."""

from pyspark.sql import DataFrame, SparkSession

from clipledger.learning import classify, recommend, segments, themes, uploads, views
from clipledger.sources.dataset import read_table, read_tables


def predict_audio_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each video's audio language from its text, to break down the hours with an unknown language."""
    return classify.predict_audio_language(read_table(spark, data_dir, "videos"))


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each video's category from its text and topics."""
    return classify.predict_category(
        *read_tables(spark, data_dir, "videos", "categories")
    )


def suggest_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's three most likely topics, one per row, as a fallback when the API provides none."""
    return classify.suggest_topics(read_table(spark, data_dir, "videos"))


def predict_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's actual and predicted views, both on a log scale."""
    return views.predict_views(read_table(spark, data_dir, "videos"))


def forecast_channel_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each channel's uploads for the catalog's last 90 days from earlier data, alongside the actuals."""
    return uploads.forecast_channel_uploads(read_table(spark, data_dir, "videos"))


def cluster_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each channel to one of eight clusters based on its category distribution."""
    return segments.cluster_channels(
        *read_tables(spark, data_dir, "videos", "categories")
    )


def recommend_playlist_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten video recommendations per playlist, alongside one playlist video held out from training."""
    return recommend.recommend_playlist_videos(
        *read_tables(spark, data_dir, "responses", "videos")
    )


def discover_title_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract themes from titles and descriptions, each with its keywords, videos, hours and views."""
    return themes.discover_themes(read_table(spark, data_dir, "videos"))
