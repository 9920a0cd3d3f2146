"""Read and write directories of JSON Lines files (one document per line)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokehouse.functions.objects import JSON_OPTIONS


def write_documents(documents: DataFrame, path: str) -> None:
    """Write each row as a JSON object to a new directory, omitting null fields."""
    documents.write.options(**JSON_OPTIONS).json(path)


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON documents with an explicit schema, failing the job on any malformed record."""
    return spark.read.schema(schema).options(**JSON_OPTIONS, mode="FAILFAST").json(path)
