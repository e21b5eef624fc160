"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any location that Spark can read.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def literal(location: str) -> str:
    """Escape glob metacharacters in `location` so that it matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is an existing folder."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isDirectory()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(path)
    )
    # Join the paths in the JVM, since one Py4J call per entry takes seconds on a large folder.
    joined = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        paths
    ).mkString("\0")
    return sorted(
        location.rpartition("/")[2] for location in joined.split("\0") if location
    )


def total_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Move a file or folder to `new_location`, which must not already exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    new_path = spark._jvm.org.apache.hadoop.fs.Path(new_location)
    if file_system.exists(new_path):
        raise FileExistsError(new_location)
    file_system.mkdirs(new_path.getParent())
    if not file_system.rename(path, new_path):
        raise OSError(f"Could not rename {location} to {new_location}.")


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path in `parent` that readers ignore, and delete it on exit."""
    location = f"{parent}/_staging-{uuid.uuid4().hex}"
    try:
        yield location
    finally:
        file_system, path = _get_filesystem_and_path(spark, location)
        file_system.delete(path, True)


def make_temporary_folder(spark: SparkSession, location: str) -> Callable[[], None]:
    """Create a folder that is deleted on application exit; return a callback to delete it early."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if file_system.exists(path):
        raise FileExistsError(location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)

    def cleanup() -> None:
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)

    return cleanup
