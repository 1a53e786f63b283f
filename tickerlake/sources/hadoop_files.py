"""Listing, renaming and small files on whatever storage Spark uses."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and ``path`` as it wants it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    fs, hadoop_path = filesystem(spark, path)
    return fs.exists(hadoop_path)


def rename_over(spark: SparkSession, source, target: str) -> None:
    """Move a file in one step that replaces an earlier one at ``target``."""
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(target)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration())
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context.rename(source, target, options)


def read_text(spark: SparkSession, path: str) -> str:
    """The whole of a small UTF-8 file."""
    fs, file = filesystem(spark, path)
    stream = fs.open(file)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Put a small UTF-8 file in place in one step; an existing file is an error."""
    fs, file = filesystem(spark, path)
    staged = spark._jvm.org.apache.hadoop.fs.Path(file.getParent(), f"_{uuid.uuid4().hex}")
    stream = fs.create(staged)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    if fs.exists(file) or not fs.rename(staged, file):
        fs.delete(staged, False)
        raise FileExistsError(path)
