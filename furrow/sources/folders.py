"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def create(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted when the application exits. Raise if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename ``path`` to ``new_path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"Cannot rename {path} to {new_path}.")


def count_matching(spark: SparkSession, pattern: str) -> int:
    """Count the files and folders that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything but Spark output, since an overwrite would delete it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        spark_output_count = count_matching(
            spark, f"{path}/{{part-*,_*,.spark-*,[^_.]*=*}}"
        )
        if fs.isFile(hadoop_path) or spark_output_count < count_matching(
            spark, f"{path}/*"
        ):
            raise FileExistsError(
                f"{path} is not an earlier output and will not be replaced."
            )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so it resolves the same in any application."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. Raise if it already exists."""
    if exists(spark, path):
        raise FileExistsError(path)
    temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
