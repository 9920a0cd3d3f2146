"""Shared helpers for text operators: Arrow UDFs, row keys and output columns."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64, zeroifnull
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from spokehouse.functions.columns import exactly

# Approximate bytes of text that a task processes at once, sized to keep its arrays in CPU cache.
CHUNK_BYTES = 1 << 19

ROW_KEY = ["key_id", "key_text"]


def text_bytes(text_column: str) -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(exactly(text_column).cast("string"), lit("")).cast("binary")


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return slices of whole texts, each covering at most ``chunk_bytes`` bytes plus one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def make_text_udf(
    batch_fn: Callable[..., Mapping[str, Sequence]], schema_ddl: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct matching ``schema_ddl`` for each text.

    The UDF's first argument is a ``text_bytes`` column. ``batch_fn`` is called once per chunk with
    a list for each argument, and returns a mapping from field name to values.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def apply(*columns: pa.Array) -> pa.Array:
        results = []
        for chunk_slice in iter_chunk_slices(columns[0]):
            values = batch_fn(*(column[chunk_slice].to_pylist() for column in columns))
            arrays = [
                pa.array(values[field.name], field.type) for field in arrow_fields
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return pa.concat_arrays(results)

    return arrow_udf(apply, schema)


def flat_map_texts(
    df: DataFrame,
    key_columns: Sequence[str],
    input_columns: Sequence[str],
    batch_fn: Callable[..., tuple[np.ndarray, Mapping[str, Sequence]]],
    schema_ddl: str,
) -> DataFrame:
    """Map each text to zero or more rows of ``key_columns`` plus the fields in ``schema_ddl``.

    ``batch_fn`` is called on ``input_columns`` as in ``make_text_udf``. It returns a pair: the
    index within the chunk of each output row's source text, and the field values.
    """
    added_schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(added_schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch[input_columns[0]]):
                chunk = batch[chunk_slice]
                text_indices, values = batch_fn(
                    *(chunk[name].to_pylist() for name in input_columns)
                )
                output = chunk.select(key_columns).take(text_indices)
                for field in arrow_fields:
                    output = output.append_column(
                        field, pa.array(values[field.name], field.type)
                    )
                yield output

    schema = StructType([*df.select(*key_columns).schema, *added_schema])
    return df.select(*key_columns, *input_columns).mapInArrow(apply, schema)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    n_rows, n_columns = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_columns, matrix.ravel()
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    temp_column = unique_column_name(df, "_fields")
    packed = df.withColumn(temp_column, struct)
    fields = packed.schema[temp_column].dataType.names
    return packed.withColumns(
        {field: col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select the ``ROW_KEY`` and ``text`` of every row.

    Rows with the same key have the same text, even if ids are null or duplicated. Duplicate texts
    with different ids have different keys, so a large group of them does not cause partition skew.
    """
    key_exprs = _row_key(id_column, text_column)
    return docs.select(*key_exprs, text_bytes(text_column)).toDF(*ROW_KEY, "text")


def join_by_row_key(
    docs: DataFrame, results: DataFrame, name: str, id_column: str, text_column: str
) -> DataFrame:
    """Left join ``results`` on ``ROW_KEY`` as the struct column ``name``, null if unmatched."""
    join_keys = [unique_column_name(docs, column) for column in ROW_KEY]
    keyed_docs = docs.withColumns(
        dict(zip(join_keys, _row_key(id_column, text_column)))
    )
    packed_results = results.select(*ROW_KEY, F.struct("*")).toDF(*join_keys, name)
    return keyed_docs.join(packed_results, join_keys, "left").drop(*join_keys)


def _row_key(id_column: str, text_column: str) -> tuple[Column, Column]:
    return zeroifnull(exactly(id_column).cast("long")), xxhash64(
        text_bytes(text_column)
    )
