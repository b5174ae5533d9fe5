"""Small files and folder listings on any file system that Spark can reach."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple:
    """The file system of a path, and the path as an object of Hadoop's."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def full_path(spark: SparkSession, path: str) -> str:
    """The path with its scheme, so that ``/data`` and ``file:/data/`` are one."""
    files, place = locate(spark, path)
    return files.makeQualified(place).toString()


def exists(spark: SparkSession, path: str) -> bool:
    files, place = locate(spark, path)
    return files.exists(place)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """The names in a folder, sorted; none if it doesn't exist."""
    files, place = locate(spark, folder)
    return sorted(entry.getPath().getName() for entry in files.listStatus(place)) if files.exists(place) else []


def files_below(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, bytes, modification time) of every file at or below a path."""
    files, place = locate(spark, path)
    found, entries = [], files.listFiles(place, True)
    while entries.hasNext():
        entry = entries.next()
        found.append((entry.getPath().toString(), entry.getLen(), entry.getModificationTime()))
    return sorted(found)


def read_text(spark: SparkSession, path: str) -> str:
    files, place = locate(spark, path)
    stream = files.open(place)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with all of its text at once; False, and no change, if there is one already."""
    files, place = locate(spark, path)
    draft = place.suffix(f".{uuid.uuid4().hex}.draft")
    stream = files.create(draft, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    fs = spark._jvm.org.apache.hadoop.fs
    context = fs.FileContext.getFileContext(files.makeQualified(place).toUri(), spark._jsc.hadoopConfiguration())
    try:
        context.rename(files.makeQualified(draft), files.makeQualified(place), spark.sparkContext._gateway.new_array(fs.Options.Rename, 0))
    except Py4JJavaError as exc:
        files.delete(draft, False)
        if "FileAlreadyExistsException" in exc.java_exception.getClass().getName():
            return False
        raise
    return True
