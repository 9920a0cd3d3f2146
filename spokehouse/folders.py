"""Directory operations for any Hadoop-compatible file system."""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

_STATUS = re.compile(
    r"\{path=(.*?); isDirectory=(?:true|false; length=(\d+);.*?); modification_time=(-?\d+)",
    re.DOTALL,
)


class FileInfo(NamedTuple):
    """A file's qualified path, size in bytes, and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or directory with this name."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def without_wildcards(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_files_recursive(
    spark: SparkSession, path: str, skip: Callable[[str], bool] = is_hidden
) -> list[FileInfo]:
    """List files recursively, including empty ones, ignoring entries whose name matches ``skip``.

    JVM calls are batched per directory level rather than made per entry.
    """
    fs, root = get_fs_and_path(spark, path)
    files, pending_paths = [], [root.toString()]
    while pending_paths:
        jvm_paths = _get_jvm_class(spark, "commons.lang3.StringUtils").split(
            "\0".join(pending_paths), "\0"
        )
        statuses = fs.listStatus(
            _get_jvm_class(spark, "hadoop.util.StringUtils").stringToPath(jvm_paths)
        )
        entries = _STATUS.findall(
            _get_jvm_class(spark, "commons.lang3.ArrayUtils").toString(statuses)
        )
        if len(entries) != len(statuses):
            raise OSError(f"Cannot read the listing of {path}")
        included = [entry for entry in entries if not skip(entry[0].rpartition("/")[2])]
        files += [
            FileInfo(entry, int(size), int(modified))
            for entry, size, modified in included
            if size
        ]
        pending_paths = [entry for entry, size, _ in included if not size]
    return sorted(files)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return the qualified path. Raise if it is missing, so a typo is not read as empty input."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    return qualify_path(spark, path)


def create(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, source_path = get_fs_and_path(spark, source)
    _, target_path = get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}")


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """Return the integer values of the ``column=N`` partition directories in ascending order."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all names at once; one JVM call per entry is slow for large directories.
    paths = _get_jvm_class(spark, "hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = _get_jvm_class(spark, "commons.lang3.ArrayUtils").toString(paths)
    return sorted(map(int, re.findall(rf"/{re.escape(column)}=(-?\d+)[,}}]", listing)))


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _get_jvm_class(spark, "hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_jvm_class(spark: SparkSession, apache_class: str):
    return getattr(spark._jvm, f"org.apache.{apache_class}")
