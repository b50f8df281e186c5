"""Forecast uploads per channel, so the request quota can be spent on channels likely to have new videos."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY
from clipledger.functions.values import or_default
from clipledger.operators.channels import filter_with_channel_id
from clipledger.operators.dedup import unique_videos
from clipledger.plans.scratch import materialize, materialize_with_metric

# An upload's weight in a channel's upload rate decays to 1/e over this many forecast periods.
DECAY_PERIODS = 2.0

# Channels below this many uploads per period are treated as equally dormant.
DORMANT_UPLOAD_RATE = 1 / 128


def _upload_rate(age: Column) -> Column:
    """Aggregate upload ages (in periods) into an exponentially weighted rate, ignoring negative (future) ages."""
    observed_age = F.when(age >= 0, age)
    observed_periods = F.greatest(F.max(observed_age), F.lit(1))
    exposure = DECAY_PERIODS * (1 - F.exp(-observed_periods / DECAY_PERIODS))
    return F.sum(F.exp(-observed_age / DECAY_PERIODS)) / exposure


def _upload_rate_bucket(rate_col: str) -> Column:
    """Bucket upload rates by powers of two."""
    return F.floor(F.log2(F.greatest(rate_col, F.lit(DORMANT_UPLOAD_RATE)))).alias(
        "band"
    )


def forecast_channel_uploads(videos: DataFrame, period_days: int = 90) -> DataFrame:
    """Forecast each channel's uploads in the catalog's last period from earlier data, alongside the actual count.

    The forecast is the channel's recent upload rate times a correction factor. The factor is fitted on the
    preceding period as the median ratio of actual uploads to upload rate among channels with a similar rate.
    """
    uploads, latest_micros = materialize_with_metric(
        filter_with_channel_id(unique_videos(videos))
        .select("channel_id", F.unix_micros("published_at").alias("time"))
        .dropna(),
        or_default(F.max("time"), 0),
    )
    period_micros = period_days * SECONDS_PER_DAY * MICROS_PER_SECOND
    age = (latest_micros - period_micros - F.col("time")) / period_micros
    channels = materialize(
        uploads.groupBy("channel_id")
        .agg(
            F.count_if(age >= 0).alias("past_uploads"),
            F.count_if(age < 0).alias("actual_uploads"),
            _upload_rate(age).alias("pace"),
            _upload_rate(age - 1).alias("earlier_pace"),
            F.count_if((age >= 0) & (age < 1)).alias("earlier_outcome"),
        )
        .where(F.col("past_uploads") > 0)
    )
    outcome_ratio = F.col("earlier_outcome") / F.greatest(
        "earlier_pace", F.lit(DORMANT_UPLOAD_RATE)
    )
    corrections = (
        channels.dropna(subset="earlier_pace")
        .groupBy(_upload_rate_bucket("earlier_pace"))
        .agg(F.percentile_approx(outcome_ratio, 0.5).alias("correction"))
    )
    predicted = F.col("pace") * or_default("correction", 1)
    # Safe to broadcast: buckets are powers of two, so there are fewer than a hundred at any scale.
    bucketed = channels.select("*", _upload_rate_bucket("pace")).join(
        F.broadcast(corrections), "band", "left"
    )
    return bucketed.select(
        "channel_id",
        "past_uploads",
        "actual_uploads",
        predicted.alias("predicted_uploads"),
    )
