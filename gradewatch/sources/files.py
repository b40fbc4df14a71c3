"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import re
import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, str(path))
    return fs.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob characters in a path, since Spark reads every path as a glob pattern."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", str(path))


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{literal(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the fully qualified paths of non-hidden files at or under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    paths = []
    for status in fs.listStatus(hadoop_path):
        child = status.getPath()
        if not child.getName().startswith(("_", ".")):
            paths += (
                [child.toString()]
                if status.isFile()
                else list_data_files(spark, child.toString())
            )
    return sorted(paths)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file. Fail if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fail if it already exists."""
    write_bytes(spark, path, text.encode())


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex[:8]}.draft"
    write_text(spark, temp_path, text)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"another writer has made {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()
