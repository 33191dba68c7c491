"""The typed staging fact and the calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventhouse import schemas
from eventhouse.functions import scalars as X


def typed_fact_projection(staging: DataFrame, strict: bool = True) -> DataFrame:
    """One typed row per staging row, with ``evnt_cnt = 1``; repeats kept.

    Strict casts fail the job on text that does not parse (such as ``UNKWN`` in a number
    or date field); ``strict=False`` turns such values into null instead.
    ``num_mentions`` repeats on every mention row of an event and is never a mention count.
    """
    return staging.select(
        X.cast_integer("globaleventid", strict).alias("globaleventid"),
        X.cast_compact_date("day", strict).alias("event_date"),
        "actcd", "evntcd", "cntrycd", "relcd", "evntname", "actorname",
        X.cast_decimal("goldsteinscale", strict).alias("goldstein_scale"),
        X.cast_integer("nummentions", strict).alias("num_mentions"),
        F.lit(1).cast("int").alias("evnt_cnt"),
        schemas.BATCH_DATE,
    )


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def generate_calendar(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; no rows if ``end < start``.

    Set-based: a range of day offsets turned into dates, so any span is one small job.
    ``lastdayinmonth`` is kept as an always-null column of the calendar table.
    """
    first, last = _as_date(start), _as_date(end)
    days = max((last - first).days + 1, 0)
    d = F.date_add(F.lit(first.isoformat()).cast("date"), F.col("id").cast("int"))
    return (spark.range(0, days, 1, numPartitions=max(1, min(8, days // 4096 + 1)))
            .select(d.alias("date"))
            .select(
                X.date_key("date").alias("datekey"),
                "date",
                X.day_name("date").alias("dayofweekname"),
                X.day_of_week("date").alias("dayofweek"),
                F.dayofmonth("date").alias("dayofmonth"),
                F.dayofyear("date").alias("dayofyear"),
                X.iso_week("date").alias("calendarweek"),
                X.month_name("date").alias("calendarmonthname"),
                F.month("date").alias("calendarmonth"),
                F.year("date").alias("calendaryear"),
                F.lit(None).cast("string").alias("lastdayinmonth"),
            ))
