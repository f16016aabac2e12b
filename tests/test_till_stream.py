"""Till files in very many folders: how they are looked up, as a stream and at once."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from streakwise.session import fresh_folder
from streakwise.sources.till import read_till_files
from streakwise.streaming.till_stream import till_file_stream

TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def test_new_files_are_looked_up_in_few_tasks(spark):
    folder = fresh_folder(spark, "few-tasks")
    spark.range(1).selectExpr("'custId|transactionDate|productSold|unitsSold' AS line").write.text(folder)
    before = spark.conf.get(TASKS)
    stream = till_file_stream(spark, folder, glob="*.txt").sparkSession.conf
    assert int(stream.get(TASKS)) == spark.sparkContext.defaultParallelism
    assert stream.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")
    assert spark.conf.get(TASKS) == before


def _stores(spark, count):
    """A folder with one till file in each of ``count`` subfolders."""
    folder = fresh_folder(spark, "stores")
    lines = spark.range(count).select(F.lit("custId|unitsSold").alias("line"), F.col("id").alias("store"))
    lines.repartition(1).write.partitionBy("store").text(folder)
    return folder


def _jobs_of(spark, make):
    """What ``make`` returns, and the jobs that it ran."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "looks files up")
    try:
        return make(), list(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_a_stream_finds_many_folders_without_a_job(spark):
    folder = _stores(spark, 40)
    assert _jobs_of(spark, lambda: till_file_stream(spark, folder, glob="*.txt"))[1] == []


def test_many_files_are_found_without_a_job_and_read_in_few_tasks(spark):
    folder = _stores(spark, 400)
    lines, jobs = _jobs_of(spark, lambda: read_till_files(spark, folder, glob="*.txt"))
    assert jobs == []
    assert lines.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    lines.createOrReplaceTempView("lines_of_many_files")  # the frame belongs to the caller's session
    assert spark.sql("SELECT count(DISTINCT file_name) FROM lines_of_many_files").first()[0] == 400
    spark.catalog.dropTempView("lines_of_many_files")


def test_a_given_way_of_listing_folders_stays(spark):
    name = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    folder = _stores(spark, 4)
    spark.conf.set(name, "3")
    try:
        assert till_file_stream(spark, folder, glob="*.txt").sparkSession.conf.get(name) == "3"
    finally:
        spark.conf.unset(name)
