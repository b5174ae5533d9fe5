"""When each filing became usable, followed as release text files land.

Files of filings, facts and statement lines arrive in any order, some of them
twice. A filing is usable once its master row and all its facts and lines have
arrived. Each batch of the stream stores which rows it brought and when, as a
part named by the batch's number; a batch that Spark repeats after a stop
replaces its own part. The arrival times follow from all parts together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.functions.columns import strip_text
from quarterlens.plans.store import Store, store_of
from quarterlens.rules.contracts import PARTITION_COLUMN
from quarterlens.sources.release_text import file_status, table_rows

Q = PARTITION_COLUMN
FILES = "file_id bigint, source_quarter string, table_name string, landed_at timestamp, content string"

# The columns that tell a filing's rows apart; rows of filings are all one.
SAME = {
    "sub": [],
    "num": ["financial_tag", "taxonomy_version", "report_date", "quarters", "unit", "segment", "co_registrant"],
    "pre": ["report_number", "line_number"],
}


def arrived_rows(files: DataFrame) -> DataFrame:
    """The different rows of accepted files with their first arrival, told apart by a digest of their columns."""
    frames = []
    for table, columns in SAME.items():
        rows = table_rows(files, table, carry=("landed_at",))
        values = [F.coalesce(F.concat(F.lit("="), strip_text(c)), F.lit("")) for c in columns]
        frames.append(rows.select(
            Q, strip_text("filing_id").alias("filing_id"), F.lit(table).alias("table_name"),
            F.unhex(F.sha2(F.to_json(F.array(*values).cast("array<string>")), 256)).alias("row_key"), "landed_at",
        ))
    rows = reduce(DataFrame.union, frames).where("filing_id is not null")
    return rows.groupBy(Q, "filing_id", "table_name", "row_key").agg(F.min("landed_at").alias("landed_at"))


def filing_arrivals(rows: DataFrame) -> DataFrame:
    """Per filing, when its last master row, fact and line arrived, and when all had; from rows that may repeat."""
    first = rows.groupBy(Q, "filing_id", "table_name", "row_key").agg(F.min("landed_at").alias("at"))
    of = lambda table, value: F.when(F.col("table_name") == table, value)
    times = ["filing_at", "facts_at", "lines_at"]
    complete = reduce(lambda a, b: a & b, [F.col(t).isNotNull() for t in times])
    return first.groupBy(Q, "filing_id").agg(
        *[F.max(of(table, F.col("at"))).alias(t) for table, t in zip(SAME, times, strict=True)],
        F.count(of("num", F.lit(1))).alias("facts"),
        F.count(of("pre", F.lit(1))).alias("lines"),
    ).select(Q, "filing_id", *times, F.when(complete, F.greatest(*times)).alias("ready_at"), "facts", "lines")


def follow_arrivals(spark: SparkSession, landing: str, store: Store, files_per_batch: int = 64) -> DataFrame:
    """Process what has landed since the last call; returns the arrivals of all filings so far.

    ``landing`` holds Parquet files with a row per text file. Rejected files are
    set aside with their missing columns (``rejected_files``).
    """

    def keep(files: DataFrame, batch: int) -> None:
        rejected = file_status(files).where("not accepted").withColumn("batch", F.lit(batch))
        store.commit(
            store.write_parts("arrived_rows", arrived_rows(files).withColumn("batch", F.lit(batch)), "batch", [batch]),
            store.write_parts("rejected_files", rejected, "batch", [batch]),
        )

    files = spark.readStream.schema(FILES).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    stream = files.writeStream.foreachBatch(keep).option("checkpointLocation", f"{store.root}/checkpoint")
    stream.trigger(availableNow=True).start().awaitTermination()
    rows = store.read("arrived_rows")
    return filing_arrivals(arrived_rows(spark.createDataFrame([], FILES)) if rows is None else rows)


def stream_filing_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """When each filing in the ``release_files`` tables became usable; later calls go on where the last one stopped."""
    store = Store(spark, f"{store_of(spark, folder).root}/filing_arrivals")
    return follow_arrivals(spark, f"{folder}/release_files*.parquet", store)
