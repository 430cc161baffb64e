"""Append to a directory without committing leftover files from an interrupted write."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, DataFrameWriter


def isolated_append_writer(df: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer with its own staging directory.

    By default, every job stages its files in `_temporary/0` and commits everything it finds there,
    including the output of a failed job's completed tasks, which would create duplicate rows.
    """
    attempt_id = 1 + secrets.randbits(30)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )
