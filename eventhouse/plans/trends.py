"""Reports on places and outlets over time: totals at every level, rolling means, place history, bursts and reach.

As in :mod:`eventhouse.plans.reports`, averages are exact means rounded once, and every fact row counts.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventhouse import schemas
from eventhouse.functions.scalars import cast_decimal, lower_host, rounded_mean, tenths
from eventhouse.model import LOCATION
from eventhouse.plans.warehouse import Warehouse
from eventhouse.sources import raw
from eventhouse.sources.files import days

BURST_GAP = dt.timedelta(hours=6)
#: 2 to this power registers in a day's sketch of an outlet: a standard error of 0.8%.
SKETCH_SIZE = 14
FIRST_DAY = dt.date(1000, 1, 1)


def placed_rows(fact: DataFrame, location: DataFrame, calendar: DataFrame) -> DataFrame:
    """The fact with its event date and location attributes."""
    return (fact.join(calendar.select(F.col("datekey").alias("date_key"), "date"), ["date_key"])
            .join(location.select(LOCATION.key, "continent", "region", "cntrycd"), [LOCATION.key]))


def event_counts_by_level(fact: DataFrame, location: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows and distinct events per day, month and year for countries, regions, continents and the world.

    Mentions of an event are added up first, so that the twelve levels repeat events, not mentions.
    """
    periods, places = ["day", "month", "year"], ["continent", "region", "cntrycd"]
    event = placed_rows(fact, location, calendar).groupBy("date", *places, "globaleventid").agg(F.sum("evnt_cnt").alias("n"))
    rows = event.select(F.col("date").alias("day"), F.trunc("date", "month").alias("month"),
                        F.trunc("date", "year").alias("year"), *places, "globaleventid", "n")
    levels = [[period, *places[:depth]] for period, depth in product(periods, range(4))]
    counts = rows.groupingSets(levels, *periods, *places).agg(
        F.sum("n").alias("event_count"), F.countDistinct("globaleventid").alias("events"),
        *(F.grouping(c).alias(f"_{c}") for c in [*periods, *places]))

    def level(names, labels):
        chosen = [F.when(F.col(f"_{name}") == 0, label) for name, label in zip(names, labels, strict=True)]
        return F.coalesce(*chosen, F.lit("world"))

    return counts.select(
        level(periods, periods).alias("period_level"), F.coalesce(*periods).alias("period_start"),
        level(places[::-1], ["country", "region", "continent"]).alias("place_level"), *places, "event_count", "events")


def rolling_stability(fact: DataFrame, location: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each country's mean score over the last 7 and 28 days, for every date from its first event to its last.

    The frames work on sums per day, so a country never brings more rows to a task than it has days.
    """
    daily = placed_rows(fact, location, calendar).groupBy("cntrycd", "date").agg(
        F.sum(tenths("goldstein_scale")).alias("t"), F.count(F.lit(1)).alias("n"))
    span = daily.groupBy("cntrycd").agg(F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date"))
    every = span.alias("s").join(daily.alias("d"), F.col("s.cntrycd").eqNullSafe(F.col("d.cntrycd"))
                                 & (F.col("s.date") == F.col("d.date")), "left")
    by_day = Window.partitionBy("cntrycd").orderBy(F.unix_date("date"))
    columns = []
    for length in (7, 28):
        frame = by_day.rangeBetween(1 - length, 0)
        rows = F.coalesce(F.sum("n").over(frame), F.lit(0))
        columns += [rounded_mean(F.sum("t").over(frame), rows).alias(f"avg_{length}d"), rows.alias(f"rows_{length}d")]
    return every.select("s.cntrycd", "s.date", "t", "n").select("cntrycd", "date", *columns)


# ---- where places belonged at the time -----------------------------------------------------

def record_locations(wh: Warehouse, delivery: DataFrame, valid_from: dt.date) -> None:
    """Note the attributes that countries have from a day on; without any record, the dimension's held before.

    Versions are only ever added, and only where something changed, so that no earlier period changes and a repeated
    delivery adds nothing. Deliveries come in order of their dates. Keys and facts stay as they are.
    """
    if not wh.seeded("location_versions"):
        wh.replace("location_versions", wh.read("location_dim").withColumn("valid_from", F.lit(FIRST_DAY)))
    versions = wh.read("location_versions")
    latest = versions.groupBy(LOCATION.key).agg(F.max_by(F.struct(*LOCATION.fields), "valid_from").alias("v"))
    latest = latest.select(LOCATION.key, "v.*")
    changed = latest.select(LOCATION.key, LOCATION.code).join(delivery.select(*LOCATION.fields), [LOCATION.code])
    changed = changed.select(*LOCATION.columns).exceptAll(latest)
    wh.append("location_versions", changed.withColumn("valid_from", F.lit(valid_from)))


def location_history(wh: Warehouse) -> DataFrame:
    """Each location member's attributes with the first and the last day on which they held; the latest have no last."""
    later = F.lead("valid_from").over(Window.partitionBy(LOCATION.key).orderBy("valid_from"))
    return wh.read("location_versions").withColumn("valid_to", F.date_sub(later, 1))


def stability_by_place_at_the_time(fact: DataFrame, history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly mean score and rows per region, each event under the region that its country had on its date."""
    dated = fact.join(calendar.select(F.col("datekey").alias("date_key"), "date", "calendaryear", "calendarmonth"), ["date_key"])
    held = dated.join(history.select(LOCATION.key, "continent", "region", "valid_from", "valid_to"), [LOCATION.key])
    held = held.where((F.col("date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("date") <= F.col("valid_to"))))
    keys = ["calendaryear", "calendarmonth", "continent", "region"]
    sums = held.groupBy(*keys).agg(F.sum(tenths("goldstein_scale")).alias("t"), F.count(F.lit(1)).alias("event_count"))
    return sums.select(*keys, rounded_mean("t", "event_count").alias("avg_goldstein"), "event_count")


# ---- outlets ----------------------------------------------------------------------------------

def coverage_bursts(mentions: DataFrame, gap: dt.timedelta = BURST_GAP) -> DataFrame:
    """Runs of an event's mentions in which none comes more than ``gap`` after the one before.

    A mention's time is its file's. Rows are added up per file and outlet first, so even the busiest event has no more
    times to put in order than there are files.
    """
    time = F.try_to_timestamp(F.substring(schemas.SOURCE_FILE, 1, 14), F.lit("yyyyMMddHHmmss"))
    rows = (raw.readable_mentions(mentions).select("globaleventid", time.alias("time"), lower_host("newsource").alias("outlet"))
            .where("time is not null").groupBy("globaleventid", "time", "outlet").agg(F.count(F.lit(1)).alias("n")))
    in_order = Window.partitionBy("globaleventid").orderBy("time")
    times = rows.select("globaleventid", "time").distinct().withColumn("before", F.lag("time").over(in_order))
    starts = F.when(F.col("before").isNull() | (F.col("time") > F.col("before") + F.lit(gap)), F.col("time"))
    times = times.select("globaleventid", "time", F.last(starts, ignorenulls=True).over(in_order).alias("burst_start"))
    return (rows.join(times, ["globaleventid", "time"]).groupBy("globaleventid", "burst_start")
            .agg(F.max("time").alias("burst_end"), F.sum("n").alias("mention_rows"), F.countDistinct("outlet").alias("outlets")))


def summarise_outlet_days(wh: Warehouse, mentions: DataFrame, batch_dates: list) -> None:
    """Store, for each of some batch dates, every outlet's mentions and a sketch of the events it covered."""
    rows = raw.readable_mentions(mentions, min(batch_dates), max(batch_dates) + dt.timedelta(days=1))
    outlets = rows.where(F.col(schemas.BATCH_DATE).isin(batch_dates)).groupBy(
        schemas.BATCH_DATE, lower_host("newsource").alias("outlet")).agg(
        F.count(F.lit(1)).alias("mention_rows"), F.hll_sketch_agg("globaleventid", SKETCH_SIZE).alias("events"))
    wh.replace_dates("outlet_days", outlets, batch_dates)


def outlet_reach_by_period(wh: Warehouse, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Mentions and about how many distinct events each outlet had in periods (both ends included) that may overlap."""
    of_days = [(day, start, end) for start, end in periods for day in days(start, end + dt.timedelta(days=1))]
    wanted = wh.spark.createDataFrame(of_days, f"{schemas.BATCH_DATE} date, period_start date, period_end date")
    return (wh.read_dates("outlet_days", {day for day, _, _ in of_days}).join(wanted, [schemas.BATCH_DATE])
            .groupBy("period_start", "period_end", "outlet")
            .agg(F.sum("mention_rows").alias("mention_rows"),
                 F.hll_sketch_estimate(F.hll_union_agg("events")).cast("double").alias("approx_events")))


def coverage_by_outlet_origin(staging: DataFrame, outlets: DataFrame) -> DataFrame:
    """Each country's coverage by the country and the language of the outlets, ``UNKWN`` where they aren't known."""
    listed = outlets.select(F.col("outlet"), "outlet_cntrycd", "outlet_lang")
    rows = staging.withColumn("outlet", lower_host("newsource")).join(listed, ["outlet"], "left").fillna(
        "UNKWN", ["outlet_cntrycd", "outlet_lang"])
    keys = ["cntrycd", "outlet_cntrycd", "outlet_lang"]
    sums = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("mention_rows"), F.countDistinct("globaleventid").alias("events"),
                                   F.sum(tenths(cast_decimal("goldsteinscale"))).alias("t"))
    return sums.select(*keys, "mention_rows", "events", rounded_mean("t", "mention_rows").alias("avg_goldstein"))


def relations_between_countries(exports: DataFrame, countries: DataFrame) -> DataFrame:
    """How one country's actors behave towards another's, per month; repeated and re-exported events count once."""
    known = countries.select(F.col("cntrycd").alias("code")).distinct()
    pairs = (raw.readable_exports(exports)
             .select("month", F.col("cntrycd").alias("actor_cntrycd"), F.col("actor2countrycode").alias("target_cntrycd"),
                     "globaleventid", tenths(cast_decimal("goldsteinscale")).alias("t"))
             .where("actor_cntrycd != target_cntrycd").distinct())
    for side in ("actor_cntrycd", "target_cntrycd"):
        pairs = pairs.join(known.withColumnRenamed("code", side), [side], "left_semi")
    keys = ["month", "actor_cntrycd", "target_cntrycd"]
    sums = pairs.groupBy(*keys).agg(F.countDistinct("globaleventid").alias("events"), F.sum("t").alias("t"),
                                    F.count(F.lit(1)).alias("n"))
    return sums.select(*keys, "events", rounded_mean("t", "n").alias("avg_goldstein"))
