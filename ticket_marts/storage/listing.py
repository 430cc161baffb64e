"""File listing utilities that scale linearly with the number of files."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from ticket_marts.storage import files

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_TASKS_PER_CORE = 2
_PATHS_PER_CALL = 1000


def read_with_bounded_listing(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Run a batch or streaming `read` with file listing capped at a few tasks per core.

    By default, Spark starts one listing task per file passed to a reader or micro-batch. The cap is
    a session config, so `read` receives a cloned session to leave the caller's session unchanged.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    max_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    cloned_session.conf.set(
        LISTING_TASKS_SETTING,
        min(max_tasks, int(spark.conf.get(LISTING_TASKS_SETTING))),
    )
    view_name = f"files_{uuid.uuid4().hex}"
    read(cloned_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def list_hidden_entries(spark: SparkSession, folder: str) -> Iterator[files.FileEntry]:
    """Recursively yield the files and directories whose names start with `_` or `.`.

    Spark's readers ignore these entries. Hidden directories are not traversed. All other
    directories are listed once each, in parallel batches.
    """
    pending_paths = [files.qualify_path(spark, folder)]
    with ThreadPoolExecutor() as pool:
        while pending_paths:
            offsets = range(0, len(pending_paths), _PATHS_PER_CALL)
            batches, pending_paths = [
                pending_paths[i : i + _PATHS_PER_CALL] for i in offsets
            ], []
            for hidden_entries, visible_paths in pool.map(
                partial(_look_into, spark), batches
            ):
                yield from hidden_entries
                pending_paths += visible_paths


def _look_into(
    spark: SparkSession, paths: list[str]
) -> tuple[list[files.FileEntry], list[str]]:
    """List the direct children of `paths`, split into hidden entries and visible paths.

    A Py4J call costs more than a local listing, so paths are passed as one delimited string.
    """
    jvm, (file_system, _) = spark._jvm, files.get_filesystem_and_path(spark, paths[0])
    hadoop = jvm.org.apache.hadoop
    string_utils = jvm.org.apache.commons.lang3.StringUtils
    hadoop_paths = hadoop.util.StringUtils.stringToPath(
        string_utils.split("\0".join(paths), "\0")
    )
    try:
        statuses = file_system.listStatus(hadoop_paths)
    except Py4JJavaError:
        # Retry without any paths that were deleted after they were discovered.
        existing_paths = [path for path in paths if files.exists(spark, path)]
        if existing_paths == paths:
            raise
        return _look_into(spark, existing_paths) if existing_paths else ([], [])
    listed_paths = jvm.scala.Predef.genericWrapArray(
        hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    # Listing a file returns the file itself, so skip the input paths.
    hidden_entries = []
    visible_paths = []
    excluded_paths = {"", *paths}
    for i, path in enumerate(listed_paths.mkString("\0").split("\0")):
        if path in excluded_paths:
            continue
        if path.rpartition("/")[2].startswith(("_", ".")):
            hidden_entries.append(files.FileEntry.of(statuses[i]))
        else:
            visible_paths.append(path)
    return hidden_entries, visible_paths
