"""Convert file lists to DataFrames, read the files, and batch them for exactly-once processing.

As in Spark's built-in file sources, file paths pass through the driver, but file contents never do.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, replace, split_part, unhex, url_decode, when

from spokehouse import folders
from spokehouse.folders import FileInfo
from spokehouse.schemas import NUMBER, TEXT, columns
from spokehouse.sources.batch_table import BatchTable

FILE_PATH = "_file_path"

_FILE_LIST_SCHEMA = columns(path=TEXT, size=NUMBER, modified=NUMBER)
_NO_BATCH_ID = -1


def create_files_df(spark: SparkSession, files: Sequence[FileInfo]) -> DataFrame:
    """Create a DataFrame with the ``path``, ``size`` and ``modified`` time of each file."""
    row_type = pa.struct(
        {"path": pa.string(), "size": pa.int64(), "modified": pa.int64()}
    )
    return spark.createDataFrame(pa.Table.from_struct_array(pa.array(files, row_type)))


def source_file_path() -> Column:
    """Return each row's source file path, normalized to match the paths in a file listing."""
    url = col("_metadata.file_path")
    decoded = url_decode(replace(url, lit("+"), lit("%2B")))
    return replace(
        when(url.contains("%"), decoded).otherwise(url), lit(":///"), lit(":/")
    )


def read_files(
    spark: SparkSession,
    reader_factory: Callable[[], DataFrameReader],
    files: Sequence[FileInfo],
) -> DataFrame:
    """Read exactly the given files, adding ``FILE_PATH`` and Spark's ``_metadata`` column.

    Spark skips hidden files such as ``_late.csv`` even when they are requested explicitly. These
    are read in place through a Hadoop ViewFS mount table that gives them non-hidden aliases.
    """
    visible_paths = [
        folders.without_wildcards(f.path)
        for f in files
        if not folders.is_hidden(f.name)
    ]
    dfs = [
        reader_factory()
        .load(visible_paths)
        .select("*", "_metadata", source_file_path().alias(FILE_PATH))
    ]
    if hidden_files := [file for file in files if folders.is_hidden(file.name)]:
        mount_table = f"files-{uuid.uuid4().hex}"
        # Each alias hex-encodes the real path and keeps the extension for compression detection.
        aliases = {
            f"/{file.path.encode().hex()}/file{_get_extension(file)}": file
            for file in hidden_files
        }
        mounts = {
            f"fs.viewfs.mounttable.{mount_table}.link.{alias}": _get_uri(spark, file)
            for alias, file in aliases.items()
        }
        reader = (
            reader_factory()
            .options(**mounts)
            .option("fs.viewfs.impl.disable.cache", True)
        )
        original_path = unhex(
            split_part("_metadata.file_path", lit("/"), lit(-2))
        ).cast(TEXT)
        mounted_df = reader.load(
            [f"viewfs://{mount_table}{alias}" for alias in aliases]
        )
        dfs.append(mounted_df.select("*", "_metadata", original_path))
    return reduce(DataFrame.union, dfs)


class FileBatchAssigner:
    """Assigns each file, identified by its path, to exactly one numbered batch.

    A batch's file list is persisted before processing, so after a failure the same files are
    replayed with the same batch ID. Combined with an idempotent sink such as ``BatchTable``, this
    gives exactly-once processing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._dealt = BatchTable(spark, path, _FILE_LIST_SCHEMA)

    def start_after(self, files: Sequence[FileInfo]) -> None:
        """Exclude the given files from all batches. Only the first call has any effect."""
        self._dealt.write(self._table(files), _NO_BATCH_ID)

    def next_batch_id(self) -> int:
        """Return the ID of the next new batch."""
        return self._dealt.next_batch_id()

    def pending(self, available_files: Sequence[FileInfo]) -> list[FileInfo]:
        """Return the files that are not part of any completed batch."""
        completed_ids = self._dealt.batches(before=self._unfinished())
        if not completed_ids:
            return list(available_files)
        pending_df = create_files_df(self._spark, available_files).join(
            self._dealt.scan(completed_ids), "path", "anti"
        )
        return sorted(FileInfo(*row) for row in pending_df.collect())

    def deal(
        self,
        available_files: Sequence[FileInfo],
        max_bytes: int | None = None,
        group_key: Callable = str,
    ) -> Iterator[tuple[int, list[FileInfo]]]:
        """Yield any incomplete batch, then new batches of pending files.

        Advancing the iterator marks the previous batch complete. A batch ends once it reaches
        ``max_bytes``, but consecutive paths with the same ``group_key`` are never split.
        """
        if (batch_id := self._unfinished()) is not None:
            yield batch_id, sorted(
                FileInfo(*row) for row in self._dealt.latest().collect()
            )
            folders.create(self._spark, self._marker(batch_id))
        for files in _batches(self.pending(available_files), max_bytes, group_key):
            batch_id = self.next_batch_id()
            self._dealt.write(self._table(files), batch_id)
            yield batch_id, files
            folders.create(self._spark, self._marker(batch_id))

    def _unfinished(self) -> int | None:
        last_id = self.next_batch_id() - 1
        is_complete = last_id == _NO_BATCH_ID or folders.exists(
            self._spark, self._marker(last_id)
        )
        return None if is_complete else last_id

    def _marker(self, batch_id: int) -> str:
        return f"{self._dealt.folder(batch_id)}/_finished"

    def _table(self, files: Sequence[FileInfo]) -> DataFrame:
        return create_files_df(self._spark, files).coalesce(1)


def _batches(
    files: list[FileInfo], max_bytes: int | None, group_key: Callable
) -> Iterator[list[FileInfo]]:
    batch, batch_bytes = [], 0
    for file in files:
        if (
            max_bytes
            and batch_bytes >= max_bytes
            and group_key(file.path) != group_key(batch[-1].path)
        ):
            yield batch
            batch, batch_bytes = [], 0
        batch.append(file)
        batch_bytes += file.size
    if batch:
        yield batch


def _get_extension(file: FileInfo) -> str:
    suffix = file.name.rpartition(".")[2]
    return f".{suffix}" if suffix.isascii() and suffix.isalnum() else ""


def _get_uri(spark: SparkSession, file: FileInfo) -> str:
    return folders.get_fs_and_path(spark, file.path)[1].toUri().toString()
