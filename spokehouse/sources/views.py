"""Reports published as views, so they always reflect the current source table."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators.summaries import build_monthly_summary_query
from spokehouse.sources.catalog import create_view


def publish_monthly_summary(
    spark: SparkSession, trips_table: str, view_name: str
) -> DataFrame:
    """Create or replace the monthly summary view over a trips table and return it."""
    return create_view(spark, view_name, build_monthly_summary_query(trips_table))
