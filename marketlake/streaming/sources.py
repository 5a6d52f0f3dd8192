"""Streaming sources: landed minute-bar files and dumps of the bar topic.

Files are read with the table's declared schema, never inferred.  The file
source records which files each micro-batch took in the query's checkpoint,
so a restarted query resumes exactly after the last committed batch.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlake.schemas import BAR_MESSAGES, MINUTE_POLLS
from marketlake.sources import files


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet file stream over a folder, or over one file given by its path.

    A single file is read through its folder with a glob filter on its name,
    since the file source watches folders.
    """
    reader = spark.readStream.schema(schema)
    if files.is_file(spark, path):
        reader = reader.option("pathGlobFilter", posixpath.basename(path))
        path = posixpath.dirname(path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_bar_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed polled minute bars as a stream, in file (arrival) order."""
    return read_file_stream(spark, path, MINUTE_POLLS, max_files_per_trigger)


def read_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A dump of the bar topic (partition, offset, broker time, key, value) as a stream."""
    return read_file_stream(spark, path, BAR_MESSAGES, max_files_per_trigger)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The bar topic itself, from the earliest offset, in the dump's column layout.

    Needs the Spark Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.selectExpr(
        "CAST(partition AS INT) AS topic_partition",
        "offset AS msg_offset",
        "timestamp AS broker_ts",
        "CAST(key AS STRING) AS key",
        "CAST(value AS STRING) AS value",
    )
