"""Read the project's six tables, stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from clipledger import schemas

TABLES = {
    "source_urls": schemas.SOURCE_URLS,
    "responses": schemas.RESPONSES,
    "videos": schemas.VIDEOS,
    "catalog_files": schemas.CATALOG_FILES,
    "channels": schemas.CHANNELS,
    "categories": schemas.CATEGORIES,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in the data folder. It may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
