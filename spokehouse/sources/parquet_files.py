"""Exchange data with external systems as Parquet files with uppercase field names."""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import quote

import pyarrow.fs
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_list, lit, udf
from pyspark.sql.types import StructType

from spokehouse import folders
from spokehouse.folders import FileInfo
from spokehouse.functions.columns import exactly
from spokehouse.literals import create_literal_df
from spokehouse.session import create_child_session
from spokehouse.sources import catalog
from spokehouse.sources.batch_table import BatchTable
from spokehouse.sources.file_lists import FileBatchAssigner, create_files_df

_log = logging.getLogger(__name__)

# Files may have field names that differ only in case, which Spark otherwise treats as one column.
_CASE_SENSITIVE = {"spark.sql.caseSensitive": "true"}


def export_parquet(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with ``df``, uppercasing column names. Return the exported row count."""
    export_df = df.toDF(*(name.upper() for name in df.columns))
    export_df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(export_df.schema).parquet(path).count()


def load_into_table(
    spark: SparkSession,
    table: str,
    path: str,
    overrides: Mapping[str, Column] | None = None,
) -> dict[str, list[str]]:
    """Incrementally load new Parquet files under ``path`` into a table, allowing mixed schemas.

    Each column comes from ``overrides`` if present, otherwise from the field that exactly matches
    its uppercase name, or is null if there is no match. Values are cast to the column's type, and
    other fields are not read. Logs and returns the fields with conflicting types in the new files.

    The table must be unpartitioned. Load history is stored in the table's directory, so truncating
    the table resets it. New rows are staged and then moved into place, so an interrupted load is
    safe to retry.
    """
    schema = spark.table(table).schema
    location = catalog.get_parquet_location(spark, table)
    session = create_child_session(spark, _CASE_SENSITIVE)
    staging_table, loaded_dfs = (
        BatchTable(session, f"{location}/_loads/rows", schema),
        [],
    )
    assigner = FileBatchAssigner(session, f"{location}/_loads/files")
    for batch_id, files in assigner.deal(
        folders.list_files_recursive(spark, folders.require_path(spark, path))
    ):
        source_dfs = _read_by_schema(session, files)
        aligned_dfs = (
            _align_to_table_schema(df, schema, overrides or {}) for df in source_dfs
        )
        staging_table.write(reduce(DataFrame.union, aligned_dfs), batch_id)
        for part_file in folders.list_files_recursive(
            spark, staging_table.folder(batch_id)
        ):
            folders.move(spark, part_file.path, f"{location}/{part_file.name}")
        spark.catalog.refreshTable(table)
        loaded_dfs += source_dfs
    conflicts = {
        name: types
        for name, types in _collect_field_types(loaded_dfs).items()
        if len(types) > 1
    }
    for name, types in conflicts.items():
        _log.warning("The files in %s store %s as %s", path, name, " and ".join(types))
    return conflicts


def infer_schema(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per column found in the Parquet files under ``path``. Only footers are read.

    If a column's type differs between files, ``type`` lists all of them, e.g. ``bigint | string``.
    """
    files = folders.list_files_recursive(spark, folders.require_path(spark, path))
    source_dfs = (
        _read_by_schema(create_child_session(spark, _CASE_SENSITIVE), files)
        if files
        else []
    )
    column_info = [
        (name, " | ".join(types), True, position)
        for position, (name, types) in enumerate(
            _collect_field_types(source_dfs).items()
        )
    ]
    return create_literal_df(
        spark,
        column_info,
        "column_name string, type string, nullable boolean, position int",
    )


def _read_by_schema(spark: SparkSession, files: Sequence[FileInfo]) -> list[DataFrame]:
    """Read files into one DataFrame if their schemas can be merged, otherwise one per schema."""

    def read_paths(paths: Sequence[str], merge_schema: bool) -> DataFrame:
        return spark.read.parquet(
            *map(folders.without_wildcards, paths), mergeSchema=merge_schema
        )

    try:
        return [read_paths([file.path for file in files], merge_schema=True)]
    except Py4JJavaError as exc:
        if "CANNOT_MERGE" not in str(exc):
            raise
    schema_signature = udf(_read_schema_signature, "string", useArrow=True)("path")
    groups_df = (
        create_files_df(spark, files)
        .groupBy(schema_signature)
        .agg(collect_list("path"))
    )
    return [
        read_paths(paths, merge_schema=False)
        for _, paths in sorted(groups_df.collect())
    ]


def _read_schema_signature(path: str) -> str:
    fs, fs_path = pyarrow.fs.FileSystem.from_uri(quote(path, safe=":/@"))
    schema = pq.read_schema(fs_path, filesystem=fs)
    return str([(field.name, field.type) for field in schema])


def _collect_field_types(dfs: Sequence[DataFrame]) -> dict[str, list[str]]:
    """Map each field to its distinct types, following the column order of the widest schema."""
    types_by_field = defaultdict(set)
    for source_df in sorted(dfs, key=lambda df: -len(df.columns)):
        for name, data_type in source_df.dtypes:
            types_by_field[name].add(data_type)
    return {name: sorted(types) for name, types in types_by_field.items()}


def _align_to_table_schema(
    df: DataFrame, schema: StructType, overrides: Mapping[str, Column]
) -> DataFrame:
    def get_column_or_null(name: str) -> Column:
        return exactly(name) if name in df.columns else lit(None)

    select_exprs = (
        overrides.get(name, get_column_or_null(name.upper())) for name in schema.names
    )
    return catalog.conform_to_schema(df.select(*select_exprs), schema)
