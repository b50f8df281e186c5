"""Save and load indexes and models as directories of Parquet tables, for reuse across Spark applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.filesystem import Location, draft_of, glob_escaped


def save_tables(
    path: str, settings: dict[str, int | float], **tables: DataFrame
) -> None:
    """Atomically write the tables and a single-row settings table to a new directory."""
    spark = next(iter(tables.values())).sparkSession
    settings_df = spark.range(1, numPartitions=1).select(
        *[F.lit(value).alias(name) for name, value in settings.items()]
    )
    target = Location(spark, path)
    with draft_of(target) as staging_dir:
        for name, table in {**tables, "settings": settings_df}.items():
            table.write.parquet(f"{staging_dir}/{name}")
        staging_dir.move_to(target)


def load_tables(
    spark: SparkSession, path: str, *names: str
) -> tuple[dict[str, int | float], list[DataFrame]]:
    """Load the settings and the named tables written by ``save_tables``."""
    settings_df, *tables = (
        spark.read.parquet(f"{glob_escaped(path)}/{name}")
        for name in ("settings", *names)
    )
    return settings_df.first().asDict(), tables
