"""Hadoop file system helpers for listing directories and publishing them atomically."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid three Py4J calls per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def size_in_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a new file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read the contents of a file written by ``write_text_file``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def create_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted on application exit."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory to write to, and rename it to ``path`` on success.

    ``path`` must not exist and is created only if the whole block succeeds. On failure the staging
    directory is deleted; a killed process leaves it behind, but readers ignore it.
    """
    fs, target = _get_filesystem_and_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(f"{path} already exists")
    parent = fs.makeQualified(target).getParent().toString()
    staging_path = f"{parent}/.draft-{target.getName()}-{uuid.uuid4().hex}"
    _, staging = _get_filesystem_and_path(spark, staging_path)
    try:
        yield staging_path
        # Check again: renaming onto an existing directory would nest the staging directory in it.
        if fs.exists(target):
            raise FileExistsError(f"{path} was created by another writer")
        if not fs.rename(staging, target):
            raise OSError(f"could not rename {staging_path} to {path}")
    except Exception:
        fs.delete(staging, True)
        raise
