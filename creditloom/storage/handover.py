"""Publish output to a fixed path for consumers that are not version-aware."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from creditloom.storage import files

_PUBLISHED_MARKER = "_PUBLISHED"


@contextmanager
def publish(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging folder that replaces ``path`` if the block succeeds.

    ``path`` never contains a partial write or files from two writes, but it is briefly absent between
    the two moves. Replaced folders are archived in the sibling folder ``_NAME.history``. Raises
    ``FileExistsError`` if ``path`` contains anything other than previously published output.
    """
    path = files.qualify_path(spark, path)
    if not files.exists(spark, f"{path}/{_PUBLISHED_MARKER}") and files.child_names(
        spark, path
    ):
        raise FileExistsError(f"{path} holds files that no job has published")
    parent, _, name = path.rpartition("/")
    prefix = f"{parent}/_{name}.history/{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    yield f"{prefix}-new"
    files.create_marker(spark, f"{prefix}-new/{_PUBLISHED_MARKER}")
    if files.exists(spark, path):
        files.move(spark, path, f"{prefix}-replaced")
    files.move(spark, f"{prefix}-new", path)
