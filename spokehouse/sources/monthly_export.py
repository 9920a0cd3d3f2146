"""Export a table as Parquet partitioned by month, and refresh it incrementally."""

from pyspark.sql import DataFrame

from spokehouse.functions.times import month_key
from spokehouse.operators.months import MONTH_KEY, Months


def export_by_month(df: DataFrame, path: str, timestamp_col: str = "starttime") -> None:
    """Overwrite the month partitions present in ``df``, leaving other partitions unchanged.

    Rows with a null timestamp share one partition.
    """
    # Rebalance so that a small month gets one file and a large month is split across tasks.
    rebalanced_df = df.withColumn(MONTH_KEY, month_key(timestamp_col)).hint(
        "rebalance", MONTH_KEY
    )
    writer = rebalanced_df.write.partitionBy(MONTH_KEY).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(path)


def refresh_export(
    source_df: DataFrame, new_df: DataFrame, path: str, timestamp_col: str = "starttime"
) -> Months:
    """Rewrite the months affected by ``new_df`` from ``source_df``, which must include its rows.

    The refresh never reads the existing export, so it is idempotent and safe to retry after a
    failure. Returns the months that were rewritten.
    """
    affected_months = Months.of(new_df, timestamp_col)
    export_by_month(
        source_df.filter(affected_months.contain(timestamp_col)), path, timestamp_col
    )
    return affected_months
