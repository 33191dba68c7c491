"""Raw export and mention files: headerless TSV read by position with declared schemas.

Fields beyond the schema are ignored, and missing or empty fields read as null. Nothing
is inferred, so codes keep their leading zeros and names their trailing spaces. Each row
gets ``source_file``, the name of the file it came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventhouse import schemas

RAW_OPTIONS = {"sep": "\t", "header": "false", "mode": "PERMISSIVE"}


def _scan(spark: SparkSession, path, schema) -> DataFrame:
    rows = spark.read.schema(schema).options(**RAW_OPTIONS).csv(path)
    return rows.withColumn(schemas.SOURCE_FILE, F.col("_metadata.file_name"))


def scan_events_tsv(spark: SparkSession, path) -> DataFrame:
    """Event export files as 34 nullable strings plus ``source_file``."""
    return _scan(spark, path, schemas.EVENT_SCHEMA)


def scan_mentions_tsv(spark: SparkSession, path) -> DataFrame:
    """Mention files as 6 nullable strings plus ``source_file``."""
    return _scan(spark, path, schemas.MENTION_SCHEMA)
