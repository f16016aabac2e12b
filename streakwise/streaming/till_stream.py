"""Till files ingested continuously as they land in a folder.

The file source lists the landing folder on every trigger and records each
file it takes in its checkpoint, so every file is taken exactly once across
stops and restarts, and files that land while the job is down are taken on
restart.  Each file is read whole, so its header travels with its lines and
parsing needs no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streakwise.sources import till


def _session_for_many_files(spark: SparkSession) -> SparkSession:
    """A session that looks new files up itself, or else in few tasks.

    Otherwise Spark starts tasks for every batch, whose reports to the driver are larger
    than what they found.  The stream's source asks its session for the settings at each
    start and batch, so it has one of its own.
    """
    session = till.session_for_many_files(spark)
    tasks = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(tasks))
    return session


def till_file_stream(
    spark: SparkSession, landing: str, glob: str = "*.psv", max_files: int | None = None
) -> DataFrame:
    """A streaming lines frame (with headers) over till files landing under ``landing``."""
    reader = (
        _session_for_many_files(spark).readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = reader.load(landing).select(F.col("_metadata.file_path").alias("_path"), "value")
    return till.lines_of_files(files, till.root_prefix(landing))


def ingest_till_files(
    spark: SparkSession,
    landing: str,
    raw_path: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse every new till file into the raw sales table at ``raw_path`` (Parquet).

    The Parquet file sink commits each micro-batch in its own log, so with
    the source's record of taken files the table gets every file's rows
    exactly once.  ``available_now`` takes what has landed and stops;
    otherwise the query keeps running.
    """
    rows = till.parse_till_lines(till_file_stream(spark, landing, max_files=max_files))
    writer = (
        rows.writeStream.format("parquet")
        .option("path", raw_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _write_batch_folder(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def quarantine_till_files(
    spark: SparkSession,
    landing: str,
    raw_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Split landing till files into clean raw rows and quarantined lines with reasons.

    Each micro-batch writes both tables into a folder named by its batch id,
    replacing that folder, so a batch replayed after a restart rewrites its
    own output instead of adding to it.
    """

    def route(batch: DataFrame, batch_id: int) -> None:
        checked = till.check_lines(batch).persist()
        try:
            _write_batch_folder(till.passing_rows(checked), raw_path, batch_id)
            _write_batch_folder(till.quarantine(checked), quarantine_path, batch_id)
        finally:
            checked.unpersist()

    lines = till_file_stream(spark, landing, max_files=max_files)
    writer = lines.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_batch_table(spark: SparkSession, path: str) -> DataFrame:
    """A table written one folder per micro-batch, without the batch column."""
    return spark.read.parquet(path).drop("batch_id")
