"""Diagnostics of a load: where rows are kept and lost, repeated rows and unmatched codes.

All of them aggregate before they join: mention rows are first counted per
(event, batch date), so a heavily covered event becomes one row per day before any
shuffle join, and pair counts are sums of products of per-key counts instead of
materialised pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventhouse import model, schemas
from eventhouse.functions.scalars import lower_host
from eventhouse.plans.staging import RawInputs, clean_event_rows, filled_rows
from eventhouse.sources import raw
from eventhouse.sources.files import days

KEY = ["globaleventid", schemas.BATCH_DATE]


def _per_day(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(schemas.BATCH_DATE).agg(F.count(F.lit(1)).alias(name))


def _date_spine(spark: SparkSession, start, end) -> DataFrame:
    first = days(start, end)
    n = len(first)
    if n == 0:
        return spark.createDataFrame([], f"{schemas.BATCH_DATE} date")
    return spark.range(0, n, 1, 1).select(
        F.date_add(F.lit(first[0].isoformat()).cast("date"), F.col("id").cast("int")).alias(schemas.BATCH_DATE))


def joined_pair_counts(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per batch date, the number of same-day (event row, mention row) pairs, without forming them."""
    e = events.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_e"))
    m = mentions.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_m"))
    return e.join(m, KEY).groupBy(schemas.BATCH_DATE).agg(F.sum(F.col("_e") * F.col("_m")).alias("joined_rows"))


def load_reconciliation(inputs: RawInputs, staging: DataFrame, fact: DataFrame, start, end) -> DataFrame:
    """Rows kept and lost at each stage, one row per batch date of ``[start, end)``.

    A stage with no rows on a day shows 0.
    """
    spark = inputs.exports.sparkSession
    exports = raw.readable_exports(inputs.exports, start, end)
    mentions = raw.readable_mentions(inputs.mentions, start, end).select(*KEY)
    kept = clean_event_rows(inputs, start, end).select(*KEY)
    in_range = (F.col(schemas.BATCH_DATE) >= F.lit(str(start)).cast("date")) & \
               (F.col(schemas.BATCH_DATE) < F.lit(str(end)).cast("date"))
    parts = [
        _per_day(exports, "export_rows"),
        _per_day(kept, "kept_events"),
        _per_day(mentions, "mention_rows"),
        joined_pair_counts(kept, mentions),
        _per_day(staging.where(in_range), "staging_rows"),
        _per_day(fact.where(in_range), "fact_rows"),
    ]
    out = _date_spine(spark, start, end)
    for p in parts:
        out = out.join(F.broadcast(p), [schemas.BATCH_DATE], "left")
    cols = ["export_rows", "kept_events", "mention_rows", "joined_rows", "staging_rows", "fact_rows"]
    return out.select(schemas.BATCH_DATE, *(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols))


def unmatched_mentions(inputs: RawInputs) -> DataFrame:
    """Per mention batch date: all mention rows, those matched by a same-day export row,
    those whose event was exported on an earlier day only, and the rest."""
    exports = raw.readable_exports(inputs.exports).select(*KEY)
    mentions = raw.readable_mentions(inputs.mentions).select(*KEY)
    per_key = mentions.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"))
    same_day = exports.distinct().withColumn("_same", F.lit(True))
    first_export = exports.groupBy("globaleventid").agg(F.min(schemas.BATCH_DATE).alias("_first"))
    flagged = (per_key.join(same_day, KEY, "left").join(first_export, ["globaleventid"], "left")
               .select(schemas.BATCH_DATE, "_n",
                       F.coalesce(F.col("_same"), F.lit(False)).alias("_matched"),
                       (F.col("_first") < F.col(schemas.BATCH_DATE)).alias("_earlier")))
    agg = flagged.groupBy(schemas.BATCH_DATE).agg(
        F.sum("_n").alias("mention_rows"),
        F.sum(F.when(F.col("_matched"), F.col("_n")).otherwise(0)).alias("matched_rows"),
        F.sum(F.when(~F.col("_matched") & F.coalesce(F.col("_earlier"), F.lit(False)), F.col("_n"))
              .otherwise(0)).alias("earlier_rows"))
    return agg.select(
        schemas.BATCH_DATE, *(F.col(c).cast("long").alias(c) for c in ["mention_rows", "matched_rows", "earlier_rows"]),
        (F.col("mention_rows") - F.col("matched_rows") - F.col("earlier_rows")).cast("long").alias("other_rows"))


def duplicate_mention_rows(inputs: RawInputs) -> DataFrame:
    """Per batch date: mention rows, distinct rows over all seven columns, and the repeats."""
    mentions = raw.readable_mentions(inputs.mentions)
    cols = [*schemas.MENTION_FIELDS, schemas.SOURCE_FILE]
    # Grouping treats null as equal to null, which is what "exact repeat" means here.
    per_row = mentions.groupBy(schemas.BATCH_DATE, *cols).agg(F.count(F.lit(1)).alias("_n"))
    agg = per_row.groupBy(schemas.BATCH_DATE).agg(F.sum("_n").alias("mention_rows"),
                                                  F.count(F.lit(1)).alias("distinct_rows"))
    return agg.select(schemas.BATCH_DATE, F.col("mention_rows").cast("long"),
                      F.col("distinct_rows").cast("long"),
                      (F.col("mention_rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"))


LOOKUP_NAMES = {"event_class": "event", "actor_class": "actor", "location": "location", "category": "religion"}


def unmatched_code_report(inputs: RawInputs, start=None, end=None) -> DataFrame:
    """Codes the lookup joins silently drop, with the number of filled rows carrying each.

    The filled rows are counted per code combination, then per single code, before one anti-join
    with the codes of all four lookups.
    """
    codes = [d.code for d in model.LOOKUP_ORDER]
    combos = filled_rows(inputs, start, end).groupBy(*codes).agg(F.count(F.lit(1)).alias("_n"))
    single = F.array(*[F.struct(F.lit(LOOKUP_NAMES[d.role]).alias("lookup"), F.col(d.code).alias("code"))
                       for d in model.LOOKUP_ORDER])
    used = combos.select("_n", F.inline(single)).groupBy("lookup", "code").agg(F.sum("_n").cast("long").alias("rows"))
    known = reduce(DataFrame.unionByName, [
        inputs.lookups[d.role].select(F.lit(LOOKUP_NAMES[d.role]).alias("lookup"), F.col(d.code).alias("code"))
        for d in model.LOOKUP_ORDER])
    return used.join(known, ["lookup", "code"], "left_anti")


def dimension_attribute_drift(staged_location: DataFrame, location_dim: DataFrame) -> DataFrame:
    """Staged location members whose code exists in the dimension with other attributes."""
    dim = location_dim.select("cntrycd", "evntloc_key", F.col("continent").alias("dim_continent"),
                              F.col("region").alias("dim_region"), F.col("cntry").alias("dim_cntry"))
    staged = staged_location.select("cntrycd", F.col("continent").alias("staged_continent"),
                                    F.col("region").alias("staged_region"), F.col("cntry").alias("staged_cntry"))
    differs = (~F.col("dim_continent").eqNullSafe(F.col("staged_continent"))
               | ~F.col("dim_region").eqNullSafe(F.col("staged_region"))
               | ~F.col("dim_cntry").eqNullSafe(F.col("staged_cntry")))
    return (staged.join(dim, ["cntrycd"]).where(differs)
            .select("cntrycd", F.col("evntloc_key").cast("long"), "dim_continent", "dim_region", "dim_cntry",
                    "staged_continent", "staged_region", "staged_cntry"))


def approx_distinct_sources_by_country(staging: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per country code: exact staging rows and an estimate of distinct outlets (lower case).

    HyperLogLog++ with a relative standard deviation of ``rsd``; its sketches merge across
    tasks, so no group is ever gathered in one place. The default keeps the 5% bound at
    five standard deviations.
    """
    return staging.groupBy("cntrycd").agg(
        F.count(F.lit(1)).cast("long").alias("staging_rows"),
        F.approx_count_distinct(lower_host("newsource"), rsd).cast("double").alias("approx_outlets"))
