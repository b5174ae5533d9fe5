"""Jobs over releases that land as text, in files (``release_files``) or ZIP archives (``release_archives``)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.operators import consolidate as K
from quarterlens.operators.clean import clean_table
from quarterlens.plans.store import Store, store_of
from quarterlens.rules.contracts import PARTITION_COLUMN, TABLES
from quarterlens.sources import archives, release_text
from quarterlens.sources.tables import ReleaseTables, read_extra, table_paths

Q = PARTITION_COLUMN


def clean_text_tables(store: Store, name: str, files: DataFrame, carry: tuple[str, ...] = ()) -> dict[str, dict]:
    """Clean the tables in text files and write them by release quarter; the change to commit, by table."""
    rows = {t: clean_table(release_text.table_rows(files, t, carry), t, passthrough=carry) for t in TABLES}
    return {table: store.write(f"{name}/{table}", df, partition_by=[Q]) for table, df in rows.items()}


def release_file_status(spark: SparkSession, folder: str) -> DataFrame:
    """Which landed text files are accepted, and which columns the others lack."""
    return release_text.file_status(read_extra(spark, folder, "release_files"))


def panel_from_text_releases(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI panel of the filings in ``release_files``.

    Stores the clean tables by release quarter, the rejected files with the
    columns that they lack, and the panel.
    """
    files = read_extra(spark, folder, "release_files")
    store = store_of(spark, folder)
    clean = clean_text_tables(store, "text_releases", files)
    rejected = store.write("text_releases/rejected_files", release_text.file_status(files).where("not accepted"))
    t = ReleaseTables(*[store.open(clean[table]) for table in ("sub", "num", "tag", "pre")])
    panel = store.write("text_releases/panel", K.consolidate(t.filings, t.facts, t.presentation, t.taxonomy))
    store.commit(*clean.values(), rejected, panel)
    return store.open(panel).select(*K.PANEL_COLUMNS)


def read_quarter_archives(spark: SparkSession, folder: str, quarter: str | None = None) -> DataFrame:
    """Load every archive, or one quarter's, into clean tables and report on each.

    The archives are the rows of ``release_archives`` or, without that table, the
    folder's ZIP files.

    Returns a row per archive and table with the table's rows; a corrupt archive
    has one row, with the error.
    """
    store = store_of(spark, folder)
    staging = f"{store.root}/{store.new_folder('archives/staging')}"
    landed = bool(table_paths(spark, folder, "release_archives"))
    found = read_extra(spark, folder, "release_archives") if landed else archives.archives_in_folder(spark, folder)
    archives.extract_archives(found, staging, quarter)
    changes = clean_text_tables(store, "archives", archives.archive_files(spark, staging), carry=("archive_id",))
    store.commit(*changes.values())
    clean = {table: store.open(change) for table, change in changes.items()}
    counts = [
        rows.groupBy("archive_id").agg(F.count("*").alias("rows")).withColumn("table_name", F.lit(table))
        for table, rows in clean.items()
    ]
    status = archives.archive_status(spark, staging)
    return status.join(reduce(DataFrame.unionByName, counts), "archive_id", "left").select(
        "archive_id", "file_name", Q, "status", "table_name", "rows", "members", "error"
    )
