"""Helpers for building small inputs and comparing results."""

from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokehouse.schemas import TABLES

parse_timestamp = datetime.fromisoformat


def create_arrow_table(schema: StructType, rows: Iterable[tuple | dict]) -> pa.Table:
    """Create an Arrow table from tuples or dicts, filling omitted columns with nulls."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame; ``schema`` is either a known table name or a DDL string."""
    spark_schema = TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(spark_schema, rows), spark_schema)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[tuple | dict]]) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(TABLES[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return rows as a multiset for order-independent comparison; nested values become tuples."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def column(df: DataFrame, expression) -> list:
    """Collect the values of a column expression in row order."""
    return [value for (value,) in df.select(expression).collect()]


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, tables: Collection[str] = TABLES
) -> None:
    """Assert that column names and rows match DuckDB's result for ``sql`` on the same tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in tables:
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        expected = connection.sql(sql)
        assert result_df.columns == list(expected.columns)
        assert to_multiset(result_df) == to_multiset(expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text; after an action on ``df``, this is the final AQE plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )
