"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import shutil
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyarrow import ArrowException
from pyarrow.fs import FileSystem, FileType
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

COPY_BUFFER_BYTES = 1 << 20


def folder_name(name: str) -> str:
    """Validate that a caller-supplied name, such as a run id, is a single non-hidden directory name."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._=-]*", name):
        raise ValueError(
            f"{name!r} must start with a letter or digit and hold only those and . _ = -"
        )
    return name


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def validate_filesystem(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` after checking that the session can access its file system. The path need not exist."""
    try:
        exists(spark, folder)
    except (Py4JJavaError, PySparkException) as error:
        raise ValueError(f"the session cannot reach {folder}") from error
    return folder


def is_small_file(spark: SparkSession, path: str, max_bytes: int) -> bool:
    """Check whether a path is a single file of at most ``max_bytes``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.isFile() and status.getLen() <= max_bytes


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, validate_filesystem(spark, folder))
    fs.mkdirs(hadoop_path)


def _list_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    fs, hadoop_path = get_fs_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (status.getPath().getName() for status in statuses)
    return (name for name in names if not name.startswith(("_", ".")))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    return sorted(_list_visible_names(spark, folder))


def has_content(spark: SparkSession, folder: str) -> bool:
    """Check whether a directory exists and contains any non-hidden entries."""
    return any(_list_visible_names(spark, folder))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, creating the target's parent directory if needed. The target must not already exist."""
    fs, target_path = get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, folder: str, name: str, text: str = "") -> None:
    """Create a small UTF-8 file atomically, so readers never see a partial write."""
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, f"{folder}/{name}")


def reserve_output_folder(spark: SparkSession, root: str, name: str) -> str:
    """Reserve and return ``<root>/<name>`` as an output directory that reruns may overwrite.

    An ownership marker is created before any data is written. A non-empty directory without a marker
    was not written by this library and is rejected, so a mistyped output path cannot cause data loss.
    """
    folder = f"{root}/{folder_name(name)}"
    marker_dir = f"{root}/_claimed"
    if not exists(spark, f"{marker_dir}/{name}"):
        if has_content(spark, folder):
            raise FileExistsError(
                f"{folder} holds files that this library did not write"
            )
        create_text(spark, marker_dir, name)
    return folder


def resolve_pyarrow_uri(spark: SparkSession, folder: str) -> str:
    """Resolve an existing directory to a URI that tasks can open with ``pyarrow.fs``.

    Mount tables such as ``viewfs`` are resolved. ``pyarrow.fs`` supports fewer storage backends than Spark and
    does not share the session's credentials, so this fails fast if it cannot access the directory.
    """
    fs, hadoop_path = get_fs_and_path(spark, folder)
    uri = re.sub(r"\As3a:", "s3:", fs.resolvePath(hadoop_path).toUri().toASCIIString())
    try:
        arrow_fs, path = FileSystem.from_uri(uri)
        if arrow_fs.get_file_info(path).type != FileType.Directory:
            raise FileNotFoundError(uri)
    except (ArrowException, OSError) as error:
        raise ValueError(
            f"tasks cannot open {folder}; use a shared mount, HDFS, S3, GCS or Azure"
        ) from error
    return uri


def concatenate_files(
    spark: SparkSession, part_uris: Sequence[str], folder_uri: str, name: str
) -> None:
    """Concatenate files in order into a single file, overwriting it if it exists.

    A single executor task streams the parts through a small buffer. It writes to a hidden temporary file
    and then renames it, so Spark can safely retry the task if the executor is lost.
    """

    def copy_parts(batches: Iterator) -> Iterator:
        fs, path = FileSystem.from_uri(folder_uri)
        temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, compression=None) as output:
            for part_fs, part_path in map(FileSystem.from_uri, part_uris):
                with part_fs.open_input_stream(part_path, compression=None) as stream:
                    shutil.copyfileobj(stream, output, COPY_BUFFER_BYTES)
        fs.move(temp_path, f"{path}/{name}")
        return batches

    spark.range(1, numPartitions=1).mapInArrow(copy_parts, "id long").collect()
