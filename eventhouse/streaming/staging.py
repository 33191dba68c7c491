"""Staging built continuously from export and mention files as they arrive, in any order.

One stream reads both folders. The rows of each micro-batch are stored by day; then its events meet all mentions
stored for their day, and its mentions the events that were stored before, in one join. So each pair is found once, in the
micro-batch that brings its second half. The stream itself keeps no state, however late a file comes. All
writes replace partitions that carry the micro-batch's number, so a batch repeated after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventhouse import schemas
from eventhouse.operators import cleansing, joins
from eventhouse.plans.staging import dealt_by_day
from eventhouse.sources import raw

RAW_EXPORT_SCHEMA = schemas.strings(schemas.EVENT_FIELDS + [schemas.SOURCE_FILE])
RAW_MENTION_SCHEMA = schemas.strings(schemas.MENTION_FIELDS + [schemas.SOURCE_FILE])

ARRIVAL = "arrival"   # number of the micro-batch that brought a row
MENTION_COLUMNS = ["globaleventid", "newsource", "evntname"]
EVENT_COLUMNS = ["globaleventid", *(c for c in schemas.CARRIED_FIELDS if c not in MENTION_COLUMNS)]


def raw_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def arriving_rows(exports: DataFrame, mentions: DataFrame) -> DataFrame:
    """Cleaned events and readable mentions as one stream: the day, and either ``event`` or ``mention``."""
    events = cleansing.clean_events(raw.readable_exports(exports)).select(
        F.lit("event").alias("kind"), schemas.BATCH_DATE, F.struct(*EVENT_COLUMNS).alias("event"))
    named = raw.readable_mentions(mentions).select(
        F.lit("mention").alias("kind"), schemas.BATCH_DATE, F.struct(*MENTION_COLUMNS).alias("mention"))
    return events.unionByName(named, allowMissingColumns=True)


def _replace_arrival(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Write rows that lie by day already; arriving files do, as each is of one time."""
    (rows.withColumn(ARRIVAL, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(schemas.BATCH_DATE, ARRIVAL).parquet(folder))


def completed_pairs(events: DataFrame, mentions: DataFrame, batch_id: int) -> DataFrame:
    """Same-day pairs of stored rows whose second half came with this micro-batch, in one join."""
    pairs = joins.join_event_mentions(events.withColumnRenamed(ARRIVAL, "_event_arrival"), mentions)
    return pairs.where(F.greatest("_event_arrival", ARRIVAL) == batch_id)


def stage_arrivals(lookups: dict, table: str, store: str):
    """Stores a micro-batch and appends the staging rows that it completes."""
    columns = {"event": EVENT_COLUMNS, "mention": MENTION_COLUMNS}

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, stored = batch.sparkSession, {}
        for kind, names in columns.items():
            folder = f"{store}/{kind}s"
            _replace_arrival(batch.where(F.col("kind") == kind).select(schemas.BATCH_DATE, f"{kind}.*"), folder, batch_id)
            schema = T.StructType([*schemas.strings(names), T.StructField(schemas.BATCH_DATE, T.DateType()),
                                   T.StructField(ARRIVAL, T.LongType())])
            stored[kind] = spark.read.schema(schema).parquet(folder)
        here = F.col(ARRIVAL) == batch_id
        touched = [r[0] for r in stored["event"].where(here).select(schemas.BATCH_DATE).union(
            stored["mention"].where(here).select(schemas.BATCH_DATE)).distinct().collect()]  # a row for each day
        events, mentions = (stored[k].where(F.col(schemas.BATCH_DATE).isin(touched)) for k in ("event", "mention"))
        filled = cleansing.fill_unknown(cleansing.carried_rows(completed_pairs(events, mentions, batch_id)))
        _replace_arrival(joins.enrich_with_lookups(dealt_by_day(filled), lookups), table, batch_id)

    return write


def run_staging_stream(spark: SparkSession, exports_dir: str, mentions_dir: str, lookups: dict, table: str, store: str,
                       checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Process every landed file not yet consumed, append staging rows to ``table``, then stop.

    ``store`` is the folder for the arrived rows. ``table`` is partitioned by day and arrival.
    """
    rows = arriving_rows(raw_stream(spark, exports_dir, RAW_EXPORT_SCHEMA, max_files_per_trigger),
                         raw_stream(spark, mentions_dir, RAW_MENTION_SCHEMA, max_files_per_trigger))
    query = (rows.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(stage_arrivals(lookups, table, store)).trigger(availableNow=True).start())
    query.awaitTermination()
