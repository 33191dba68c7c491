"""Running reports kept up to date while files stream in.

The stability report keeps its few sums in the stream's checkpoint (Spark's state store), and each
micro-batch writes the groups it changed to a folder of its own; the current report is, per group, the
row of the latest batch that changed it. The outlet report stores the rows that arrived by day and
counts touched days anew. Either way a stop and restart continues from the last committed batch, and
a batch replayed after a failure overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventhouse import schemas
from eventhouse.functions.scalars import lower_host, rounded_mean, tenths
from eventhouse.sources import raw
from eventhouse.streaming.staging import RAW_MENTION_SCHEMA, raw_stream

EPOCH = "batch_id"


def _write_epoch(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/{EPOCH}={batch_id}")
    return write


def run_update_stream(rows: DataFrame, folder: str, checkpoint: str) -> None:
    """Run a streaming aggregation in update mode until the landed input is drained."""
    query = (rows.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_write_epoch(folder))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def latest_per_group(spark: SparkSession, folder: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Each group's row from the latest batch that updated it."""
    full = T.StructType(list(schema.fields) + [T.StructField(EPOCH, T.LongType())])
    rows = spark.read.schema(full).parquet(folder)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("_v"))
    return latest.select(*keys, *(F.col(f"_v.{v}").alias(v) for v in values))


# ---- mention counts per outlet ----------------------------------------------------------

OUTLET_SCHEMA = T.StructType([T.StructField(schemas.BATCH_DATE, T.DateType()),
                              T.StructField("outlet", T.StringType()),
                              T.StructField("mention_rows", T.LongType()),
                              T.StructField("articles", T.LongType())])

ARTICLE_SCHEMA = T.StructType([T.StructField("outlet", T.StringType()),
                               T.StructField("evntname", T.StringType()),
                               T.StructField("n", T.LongType()),
                               T.StructField(schemas.BATCH_DATE, T.DateType()),
                               T.StructField(EPOCH, T.LongType())])


def outlet_rows(mentions: DataFrame) -> DataFrame:
    """Readable mention rows as (batch date, lower-case outlet, article)."""
    return raw.readable_mentions(mentions).select(
        schemas.BATCH_DATE, lower_host("newsource").alias("outlet"), "evntname")


def _replace_partitions(rows: DataFrame, folder: str, keys: list[str]) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(folder)


def recount_touched_days(folder: str):
    """Stores a micro-batch's rows per article, then counts anew the days that it touched.

    Both writes replace their own partitions, so a replayed micro-batch changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        day = schemas.BATCH_DATE
        rows = batch.groupBy(day, "outlet", "evntname").agg(F.count(F.lit(1)).alias("n"))
        _replace_partitions(rows.withColumn(EPOCH, F.lit(batch_id)), f"{folder}/articles", [day, EPOCH])
        stored = batch.sparkSession.read.schema(ARTICLE_SCHEMA).parquet(f"{folder}/articles")
        touched = [r[0] for r in stored.where(F.col(EPOCH) == batch_id).select(day).distinct().collect()]
        articles = (stored.where(F.col(day).isin(touched))
                    .groupBy(day, "outlet", "evntname").agg(F.sum("n").alias("n")))
        counts = articles.groupBy(day, "outlet").agg(F.sum("n").alias("mention_rows"),
                                                     F.count("evntname").alias("articles"))
        _replace_partitions(counts, f"{folder}/counts", [day])
    return write


def run_mention_counts_by_source(spark: SparkSession, mentions_dir: str, folder: str, checkpoint: str,
                                 max_files_per_trigger: int | None = None) -> None:
    """Count rows and distinct articles per outlet and day for every landed file not yet consumed.

    The stream itself keeps no state: what arrived lies in a table by day, so late rows always count.
    """
    query = (outlet_rows(raw_stream(spark, mentions_dir, RAW_MENTION_SCHEMA, max_files_per_trigger))
             .writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(recount_touched_days(folder))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def mention_counts_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """The current report: mention rows and distinct non-null articles per day and outlet."""
    return spark.read.schema(OUTLET_SCHEMA).parquet(f"{folder}/counts").select(*OUTLET_SCHEMA.names)


# ---- monthly continent stability ----------------------------------------------------------

STABILITY_STATE_SCHEMA = T.StructType([T.StructField("calendaryear", T.IntegerType()),
                                       T.StructField("calendarmonth", T.IntegerType()),
                                       T.StructField("continent", T.StringType()),
                                       T.StructField("tenths", T.LongType()),
                                       T.StructField("event_count", T.LongType())])


def run_stability_by_continent(spark: SparkSession, fact_dir: str, location: DataFrame, calendar: DataFrame,
                               folder: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Keep summed scores and row counts per month and continent as fact files land.

    A later batch's rows dated into an earlier month update that month's group.
    """
    fact_schema = T.StructType(list(schemas.FACT_SCHEMA.fields) + [T.StructField(schemas.BATCH_DATE, T.DateType())])
    reader = spark.readStream.schema(fact_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    fact = reader.parquet(fact_dir)
    loc = location.select("evntloc_key", "continent")
    cal = calendar.select(F.col("datekey").alias("date_key"), "calendaryear", "calendarmonth")
    sums = (fact.join(loc, ["evntloc_key"]).join(cal, ["date_key"])
            .groupBy("calendaryear", "calendarmonth", "continent")
            .agg(F.sum(tenths("goldstein_scale")).alias("tenths"), F.count(F.lit(1)).alias("event_count")))
    run_update_stream(sums, folder, checkpoint)


def stability_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """The current monthly report: rounded mean score and fact rows per month and continent."""
    keys = ["calendaryear", "calendarmonth", "continent"]
    state = latest_per_group(spark, folder, keys, STABILITY_STATE_SCHEMA)
    return state.select(*keys, rounded_mean("tenths", "event_count").alias("avg_goldstein"),
                        F.col("event_count").cast("long"))
