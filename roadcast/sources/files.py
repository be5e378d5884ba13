"""File system operations that PySpark does not expose, for any Hadoop-compatible storage."""

import secrets
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_FILE_COUNT_THRESHOLD = 16


def configure_isolated_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure `writer` to append under a random application attempt ID.

    Hadoop commits all task output that it finds under the attempt ID. With the default of 0, that
    would include output left by a killed job, and a rerun would duplicate those rows.
    """
    attempt_id = secrets.randbits(31)
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a regular file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the input size of `df` in bytes. Directories with many input files count in full."""
    files_by_dir = defaultdict(list)
    for path in map(unquote, df.inputFiles()):
        files_by_dir[path.rpartition("/")[0]].append(path)
    path_groups = (
        paths if len(paths) < _FILE_COUNT_THRESHOLD else [parent]
        for parent, paths in files_by_dir.items()
    )
    return sum(size(df.sparkSession, path) for paths in path_groups for path in paths)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"{path} cannot be used as a folder")


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new hidden staging directory under `parent`, and delete it recursively on exit."""
    staging_dir = f"{parent}/_draft-{secrets.token_hex(16)}"
    make_folder(spark, staging_dir)
    try:
        yield staging_dir
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, staging_dir)
        fs.delete(hadoop_path, True)


def make_file_mover(spark: SparkSession, directory: str) -> Callable[[str, str], None]:
    """Return a function that renames a glob's single match, on the file system of `directory`."""
    fs, _ = _get_filesystem_and_path(spark, directory)
    path_cls = _path_class(spark)

    def move(pattern: str, target: str) -> None:
        if not fs.rename(
            fs.globStatus(path_cls(pattern))[0].getPath(), path_cls(target)
        ):
            raise OSError(f"{pattern} could not be moved to {target}")

    return move


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` fully qualified with the scheme and working directory that Spark would use."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_names_descending(
    spark: SparkSession, directory: str, pattern: str = "*"
) -> Iterator[str]:
    """List matching names in `directory` in descending order; empty if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{directory}/{pattern}")
    statuses = fs.globStatus(hadoop_path)
    return (
        statuses[index].getPath().getName() for index in reversed(range(len(statuses)))
    )


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = _path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _path_class(spark: SparkSession) -> Callable:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")
