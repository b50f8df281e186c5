"""Spark session setup for the CLI.

The library works in any session, and results do not depend on the session time zone. It temporarily overrides two
settings: shuffle files are cleaned up eagerly while writing an intermediate table, and micro-batch files are listed
without launching a Spark job while a stream runs.
"""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on skewed keys rely on adaptive query execution (AQE) to split their partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join over a sort-merge join when every partition on one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Streams accept arbitrarily late data, so their state must not be limited by the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterative jobs and streams reuse more generated classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # A single session needs no artifact isolation, and the disabled UI needs no detailed query plans.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. ``spark-submit`` and ``overrides`` take precedence."""
    overrides = dict(overrides or {})
    # The spark-submit configuration is only readable after the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(list(overrides.items())))
    submit_conf = SparkConf()
    defaults = {
        key: value for key, value in SETTINGS.items() if not submit_conf.contains(key)
    }
    return (
        SparkSession.builder.appName("clipledger")
        .config(map=defaults | overrides)
        .getOrCreate()
    )
