"""Access to warehouse tables stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse import folders
from spokehouse.schemas import TABLES
from spokehouse.sources.catalog import register_external_table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(_table_path(data_dir, name))


def register_table(spark: SparkSession, data_dir: str, name: str, database: str) -> str:
    """Register a dataset as an external table and return its qualified name."""
    table = f"{database}.{name}"
    register_external_table(
        spark,
        table,
        folders.require_path(spark, _table_path(data_dir, name)),
        TABLES[name],
    )
    return table


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
