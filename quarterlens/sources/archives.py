"""Quarterly ZIP archives of tab-separated release tables.

An archive such as ``2023q1.zip`` holds ``sub.txt``, ``num.txt``, ``tag.txt``
and ``pre.txt``; other members are skipped. A compressed member can't be split, so
each is one task's work: it is decompressed and cut into blocks of whole lines.
A block with its header line is a release text file like any other (see
``release_text``), which Spark splits into rows and fields.

Each archive also has a status row. One that is no ZIP file, or has a damaged
member, is ``corrupt`` and contributes no rows.
"""

from __future__ import annotations

import io
import os
import re
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterlens.rules.contracts import PARTITION_COLUMN, TABLES

Q = PARTITION_COLUMN

BLOCK_BYTES = 1 << 20

# Damaged or cut archives, damaged members, encrypted members and unknown compression; a file too short for an archive.
UNREADABLE = (
    zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, OSError, EOFError, RuntimeError, NotImplementedError, pa.ArrowInvalid
)
QUARTER_IN_NAME = r"(?i)([0-9]{4}q[0-9])\.zip$"


def line_blocks(stream: io.BufferedIOBase, size: int = BLOCK_BYTES) -> Iterator[str]:
    """A headed text as texts of about ``size`` bytes of whole lines, each with the header line."""
    header = stream.readline().rstrip(b"\r\n") + b"\n"
    yield header.decode("utf-8", errors="replace")
    while lines := stream.readlines(size):
        yield (header + b"".join(lines)).decode("utf-8", errors="replace")


def table_of(member: str) -> str | None:
    """The release table that an archive's member holds, if any."""
    table = os.path.splitext(os.path.basename(member))[0].lower()
    return table if table in TABLES else None


def unpack(source: io.BufferedIOBase, only: str | None = None) -> Iterator[dict]:
    """The blocks of an archive's tables, or of the member ``only``, then their status."""
    members, error = 0, None
    try:
        with zipfile.ZipFile(source) as archive:
            for name in archive.namelist() if only is None else [only]:
                if table := table_of(name):
                    members += 1
                    with archive.open(name) as stream:
                        for number, block in enumerate(line_blocks(stream)):
                            yield {"table_name": table, "block": number, "content": block}
    except UNREADABLE as exc:
        error = f"{type(exc).__name__}: {exc}"
    yield {"status": "corrupt" if error else "ok", "members": members, "error": error}


def open_file(path: str) -> pa.NativeFile:
    """A file that a task can seek in: on a disk that all executors share, HDFS or an object store."""
    scheme, _, rest = path.partition(":")
    if scheme == "file" or not rest:
        return pafs.LocalFileSystem().open_input_file(re.sub("^/+", "/", rest or path))
    files, place = pafs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
    return files.open_input_file(place)


def archives_in_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The ZIP files of a folder, unopened: ``archive_id`` (the path) and ``file_name``."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.[zZ][iI][pP]").load(folder)
    return found.select(F.col("path").alias("archive_id"), F.element_at(F.split("path", "/"), -1).alias("file_name"))


def archive_members(archives: DataFrame) -> DataFrame:
    """A row per release table in each archive file, numbered from 0, so that each can be a task of its own.

    Only the archives' directories are read. An archive without such tables, or
    without a readable directory, has one row whose ``member`` is null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, path in enumerate(batch.column("archive_id").to_pylist()):
                try:
                    with open_file(path) as source, zipfile.ZipFile(source) as archive:
                        names = [name for name in archive.namelist() if table_of(name)]
                except UNREADABLE:
                    names = []
                names = names or [None]
                yield pa.RecordBatch.from_pydict(
                    {c: batch.column(c).take(pa.array([i] * len(names))) for c in batch.schema.names}
                    | {"member": pa.array(names, pa.string())}
                )

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in archives.schema)
    found = archives.repartition(archives.sparkSession.sparkContext.defaultParallelism)
    listed = found.mapInArrow(run, f"{fields}, member string")
    # The list has a few names per release quarter, so one task can number them.
    return listed.withColumn("task", F.row_number().over(Window.orderBy("archive_id", "member")) - 1)


def extract_archives(archives: DataFrame, staging_dir: str, quarter: str | None = None) -> None:
    """Decompress every archive, or one quarter's, into a staging table.

    ``archives`` has ``archive_id`` and ``file_name``. If it has the archives'
    bytes too (``content``), each archive is one task. Otherwise ``archive_id``
    is the path of a file of any size: each table in it is one task, which reads
    its own part of the file and holds one block at a time.

    ``staging_dir`` must not exist yet. The table is partitioned by kind
    (``file`` or ``status``), so that statuses are read without the texts.
    """
    stored = "content" in archives.columns
    in_name = F.lower(F.nullif(F.regexp_extract("file_name", QUARTER_IN_NAME, 1), F.lit("")))
    named = archives.select("archive_id", "file_name", in_name.alias(Q), *["content"] * stored)
    if quarter is not None:
        named = named.where(F.col(Q) == quarter.strip().lower())
    id_type = named.schema["archive_id"].dataType.simpleString()
    fields = {"table_name": pa.string(), "block": pa.int64(), "content": pa.string(), "status": pa.string(), "members": pa.int64(), "error": pa.string()}

    def found_in(row: dict) -> Iterator[dict]:
        if stored:
            yield from unpack(io.BytesIO(row["content"] or b""))
            return
        try:
            with open_file(row["archive_id"]) as source:
                yield from unpack(source, row["member"])
        except OSError as exc:  # the file has gone or can't be opened
            yield {"status": "corrupt", "members": 0, "error": f"{type(exc).__name__}: {exc}"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                own = {c: batch.column(c).slice(i, 1) for c in ("archive_id", "file_name", Q)}
                for found in found_in({c: batch.column(c)[i].as_py() for c in batch.schema.names}):
                    kind = "status" if "status" in found else "file"
                    values = {c: pa.array([found.get(c)], t) for c, t in fields.items()}
                    yield pa.RecordBatch.from_pydict({"kind": pa.array([kind]), **own, **values})

    schema = (
        f"kind string, archive_id {id_type}, file_name string, {Q} string, "
        "table_name string, block bigint, content string, status string, members bigint, error string"
    )
    if stored:
        spread = named.repartition(max(1, archives.count()), "archive_id")
    else:
        members = archive_members(named).persist()  # opened once, for their number and for the tasks
        spread = members.repartitionById(max(1, members.count()), F.col("task").cast("int"))
    spread.mapInArrow(run, schema).write.mode("errorifexists").partitionBy("kind").parquet(staging_dir)
    if not stored:
        members.unpersist()


def archive_status(spark: SparkSession, staging_dir: str) -> DataFrame:
    """One row per archive: its quarter, status (ok or corrupt), tables read and the first error."""
    staged = spark.read.parquet(staging_dir).where("kind = 'status'")
    return staged.groupBy("archive_id", "file_name", Q).agg(
        F.min("status").alias("status"), F.sum("members").alias("members"), F.min("error").alias("error")
    )


def archive_files(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The tables of all intact archives as release text files, cut into blocks that are numbered within a table."""
    intact = archive_status(spark, staging_dir).where("status = 'ok'").select("archive_id")
    files = spark.read.parquet(staging_dir).where("kind = 'file'").join(intact, "archive_id", "left_semi")
    return files.select("archive_id", Q, "table_name", "block", "content")
