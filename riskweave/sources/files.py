"""File listing and small text file I/O for any Hadoop-compatible file system."""

import re

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted basenames of the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()
    )


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List each data file's ``path`` with a ``version`` that changes when the file is rewritten."""
    version_expr = (
        "concat_ws(' ', path, length, unix_micros(modificationTime)) AS version"
    )
    return spark.read.format("binaryFile").load(path).selectExpr("path", version_expr)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically, so readers never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another job has already written {path}.")
