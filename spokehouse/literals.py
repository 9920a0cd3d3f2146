"""Create small DataFrames from values on the driver."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Embed a few rows in the query plan. Unlike ``createDataFrame``, starts no Python workers."""
    row_type = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    values = array(*(struct(*map(lit, row)) for row in rows)).cast(ArrayType(row_type))
    return spark.sql("SELECT 1").select(inline(values)).limit(len(rows))
