"""Small commit markers for replay-safe steps.

A marker is a one-line text dataset written under a new, unique folder
``<prefix>-<random>``; it is never overwritten. A step is done when some
complete marker with its prefix exists (an interrupted marker write leaves a
folder without a data file, which reads as no marker). The line records what
the step produced, such as the folder of a staged copy.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def read_marker(spark: SparkSession, prefix: str) -> str | None:
    """The value of the first complete marker with ``prefix``, if any."""
    try:
        rows = spark.read.text(f"{prefix}-*").orderBy("value").limit(1).collect()
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return None
        raise
    return rows[0]["value"] if rows else None


def write_marker(spark: SparkSession, prefix: str, value: str) -> None:
    """Record ``value`` under a new marker folder with ``prefix``."""
    spark.createDataFrame([(value,)], "value string").coalesce(1).write.text(f"{prefix}-{uuid.uuid4().hex}")


def unique_folder(prefix: str) -> str:
    """A new folder name under ``prefix`` for one attempt's output."""
    return f"{prefix}-{uuid.uuid4().hex}"
