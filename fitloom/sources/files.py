"""File operations that the DataFrame API does not provide, for any Hadoop-compatible file system."""

import re
from contextlib import closing, suppress
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match a glob `pattern`."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    statuses = fs.globStatus(hadoop_path) or []
    return sorted(statuses[i].getPath().toString() for i in range(len(statuses)))


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the size of a file in bytes, given its URI from `DataFrame.inputFiles`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories if the file does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file. Return an empty string if it is missing or unreadable, e.g. during an overwrite."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        with suppress(Py4JJavaError), closing(fs.open(hadoop_path)) as stream:
            return stream.readAllBytes().decode(errors="replace")
    return ""


def remove_at_exit(spark: SparkSession, scratch_folder: str) -> None:
    """Mark a scratch directory created by this run for deletion when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_folder)
    fs.deleteOnExit(hadoop_path)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
