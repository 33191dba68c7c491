"""Load staged TSV files into the staging table as they land, each file exactly once.

A file-source stream remembers, in its checkpoint, every file path it has consumed, so
a stop and restart resumes without loading a file twice; the Parquet sink's commit log
makes the appended rows exactly-once. ``trigger(availableNow=True)`` drains whatever has
landed and stops, which suits a scheduled run. A file rewritten under a path already
consumed is not loaded again.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventhouse import schemas
from eventhouse.sinks.tsv import LINE_OPTIONS, tsv_fields


def staged_file_stream(spark: SparkSession, landing: str, archive_dir: str | None = None,
                       max_files_per_trigger: int | None = None):
    """Rows of landed staging files: 28 strings plus ``batch_date`` from the file name's date."""
    reader = spark.readStream.options(**LINE_OPTIONS)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    day = F.regexp_extract(F.col("_metadata.file_name"), r"^([0-9]{8})", 1)
    return reader.text(landing).select(*tsv_fields(schemas.STAGING_SCHEMA),
                                       F.to_date(day, "yyyyMMdd").alias(schemas.BATCH_DATE))


def ingest_staged_files(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        archive_dir: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Append every not-yet-loaded file under ``landing`` to the staging table, then stop."""
    rows = staged_file_stream(spark, landing, archive_dir, max_files_per_trigger)
    query = (rows.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint)
             .partitionBy(schemas.BATCH_DATE)
             .trigger(availableNow=True)
             .start(table))
    query.awaitTermination()
