"""File system operations missing from the DataFrame API, for any scheme the cluster supports."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace


class FileEntry(NamedTuple):
    """File or directory metadata, with `uri` in the form that Spark's readers report."""

    uri: str
    modified_millis: int
    bytes: int

    @classmethod
    def of(cls, status) -> FileEntry:
        """Create an entry from a Hadoop `FileStatus`."""
        uri = re.sub(r"^(\w+):///", r"\1:/", status.getPath().toUri().toString())
        return cls(uri, status.getModificationTime(), status.getLen())


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob characters so that readers match the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def reader_paths(uris: Iterable[str]) -> list[str]:
    """Convert URIs to decoded, glob-escaped paths for Spark's readers."""
    return [literal(unquote(uri)) for uri in uris]


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names directly inside a directory, or an empty list if it is missing."""
    file_system, hadoop_path = get_filesystem_and_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def count_matching(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories matching a glob pattern."""
    file_system, hadoop_path = get_filesystem_and_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or ())


def matching(spark: SparkSession, pattern: str) -> Iterator[FileEntry]:
    """Yield the files and directories matching a glob pattern. Intended for small result sets."""
    file_system, hadoop_path = get_filesystem_and_path(spark, pattern)
    for status in file_system.globStatus(hadoop_path) or ():
        yield FileEntry.of(status)


def listed_uris(scan: DataFrame) -> DataFrame:
    """Return the `uri` of each input file of a scan, including files that produce no rows."""
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    uris = jvm.scala.Predef.genericWrapArray(scan._jdf.inputFiles()).toList()
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    uri = regexp_replace("value", r"^(\w+):///", "$1:/")
    return DataFrame(uri_dataset.toDF(), spark).select(uri.alias("uri"))


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = get_filesystem_and_path(spark, directory)
    file_system.mkdirs(hadoop_path)


def make_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file if the path does not exist."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    file_system.createNewFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file or of all files under a directory, or 0 if the path is missing."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return 0
    return file_system.getContentSummary(hadoop_path).getLength()
