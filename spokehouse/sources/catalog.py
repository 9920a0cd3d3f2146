"""Helpers for Parquet tables and views in the Spark catalog. Names may be qualified or not."""

import json
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from spokehouse import folders
from spokehouse.functions.columns import exactly, quote_identifier, quote_string_literal
from spokehouse.functions.conversions import cast_for_storage


def create_database(spark: SparkSession, name: str) -> None:
    """Create a database if it does not exist."""
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": name})


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: str | None = None,
) -> None:
    """Register a Parquet directory as an external table, unless it is already registered.

    Raises ``ValueError`` if the name points to another location, since readers would get the wrong
    data.
    """
    location = folders.qualify_path(spark, path)
    if not spark.catalog.tableExists(name):
        partition_clause = (
            f"PARTITIONED BY ({quote_identifier(partition_by)})" if partition_by else ""
        )
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {partition_clause} "
            f"LOCATION {quote_string_literal(location)}"
        )
        return
    if describe_table(spark, name).get("location") != location:
        raise ValueError(f"{name} exists, but is not stored in {path}")


def describe_table(spark: SparkSession, name: str) -> dict:
    """Return a table's catalog metadata."""
    (metadata_json,) = spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()
    return json.loads(metadata_json)


def get_parquet_location(spark: SparkSession, name: str) -> str:
    """Return the location of a Parquet table, which must be unpartitioned and unbucketed."""
    metadata = describe_table(spark, name)
    if metadata.get("provider") != "parquet" or metadata.keys() & {
        "partition_columns",
        "num_buckets",
    }:
        raise ValueError(
            f"{name} is not a Parquet table without partitions and buckets"
        )
    return metadata["location"]


def create_table(spark: SparkSession, name: str, schema: StructType) -> None:
    """Create an empty table, replacing any table of that name."""
    drop_table(spark, name)
    spark.catalog.createTable(name, source="parquet", schema=schema)


def create_table_like(name: str, template_df: DataFrame) -> None:
    """Create an empty table with the schema of ``template_df``, replacing any existing table."""
    create_table(template_df.sparkSession, name, template_df.schema)


def create_table_as(name: str, df: DataFrame) -> DataFrame:
    """Create or replace a table from ``df`` and return the saved table."""
    df.write.format("parquet").mode("overwrite").saveAsTable(name)
    return df.sparkSession.table(name)


def insert_into(name: str, df: DataFrame, columns: Sequence[str] | None = None) -> None:
    """Append ``df`` to a table, matching columns by position and casting to the target types.

    If ``columns`` is given, insert into those columns and set the rest to null.
    """
    schema = df.sparkSession.table(name).schema
    insert_schema = (
        StructType([schema[column] for column in columns]) if columns else schema
    )
    select_exprs = (
        (
            exactly(field.name)
            if field.name in insert_schema.names
            else lit(None).cast(field.dataType)
        )
        for field in schema
    )
    conform_to_schema(df, insert_schema).select(*select_exprs).write.insertInto(name)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast the columns of ``df`` by position to match ``schema``."""
    if len(df.columns) != len(schema):
        raise ValueError(f"Expected {len(schema)} columns, but got {len(df.columns)}")
    select_exprs = (
        cast_for_storage(exactly(target.name), source.dataType, target.dataType).alias(
            target.name
        )
        for source, target in zip(df.schema, schema)
    )
    return df.toDF(*schema.names).select(*select_exprs)


def truncate_table(spark: SparkSession, name: str) -> None:
    """Delete all rows from a table, preserving its schema."""
    spark.sql("TRUNCATE TABLE IDENTIFIER(:name)", {"name": name})


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})


def set_property(spark: SparkSession, name: str, key: str, value: str) -> None:
    """Set a table property.

    The value is hex-encoded because Spark redacts properties containing words like 'secret'.
    """
    hex_value = value.encode().hex()
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ({quote_string_literal(key)} = '{hex_value}')"
    )


def get_property(spark: SparkSession, name: str, key: str) -> str:
    """Return a value written by ``set_property``, or an empty string if unset."""
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    return bytes.fromhex(properties.get(key, "")).decode()


def set_database_property(
    spark: SparkSession, database: str, key: str, value: str
) -> None:
    """Set a database property, hex-encoded as in ``set_property``."""
    hex_value = value.encode().hex()
    spark.sql(
        f"ALTER DATABASE {database} SET DBPROPERTIES ({quote_string_literal(key)} = '{hex_value}')"
    )


def get_database_property(spark: SparkSession, database: str, key: str) -> str:
    """Return a value written by ``set_database_property``, or an empty string if unset."""
    properties_text = dict(
        spark.sql(f"DESCRIBE DATABASE EXTENDED {database}").collect()
    )["Properties"]
    match = re.search(rf"\({re.escape(key)},([0-9a-f]*)\)", properties_text)
    return bytes.fromhex(match[1]).decode() if match else ""


def create_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace a view. The query is re-evaluated on every read."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)


def preview(spark: SparkSession, name: str, num_rows: int = 100) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows from a table or view."""
    return spark.table(name).limit(num_rows)
