"""Joins of the warehouse: events to mentions, rows to lookups and dimensions, fact to star.

All are plain equi-joins. Lookups, dimensions and the calendar are small files, which Spark broadcasts
by their known sizes; should one outgrow the broadcast threshold, its join becomes a shuffle join. Mentions
of one heavily covered event can hold a large share of all rows; adaptive execution splits such partitions
of the event-mention join over many tasks (see :mod:`eventhouse.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventhouse import model, schemas


def join_event_mentions(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Pair each event row with the same batch date's mention rows of the same event.

    Both inputs carry ``batch_date``; a mention filed on another day than its event's
    export never matches. Repeated rows on either side multiply. ``mentions`` keeps
    whichever columns the caller selected.
    """
    return mentions.join(events, ["globaleventid", schemas.BATCH_DATE])


def enrich_with_lookups(rows: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Inner joins with the four lookups on their codes, in event, actor, location, category order.

    Codes match by exact string equality; a code without a lookup row drops the row and a
    code with several lookup rows yields one row per lookup row. Returns the 28 staging
    columns in order plus ``batch_date``.
    """
    out = rows
    for dim in model.LOOKUP_ORDER:
        lookup = lookups[dim.role].select(*dim.fields)
        out = out.join(lookup, [dim.code])
    return out.select(*schemas.STAGING_FIELDS, schemas.BATCH_DATE)


def resolve_surrogate_keys(staged_fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Swap the staged fact's four natural codes for the dimensions' surrogate keys.

    One output row per fact row per matching member of each dimension.
    """
    out = staged_fact
    for dim in model.FACT_KEY_ORDER:
        members = dims[dim.role].select(dim.code, F.col(dim.key).cast("long"))
        out = out.join(members, [dim.code])
    return out.select(
        "globaleventid", "event_date", *(d.key for d in model.FACT_KEY_ORDER),
        "evntname", "actorname", "goldstein_scale", "num_mentions", "evnt_cnt",
        schemas.BATCH_DATE)


def resolve_date_key(keyed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Give rows the calendar's ``datekey`` and drop rows dated outside the calendar."""
    days = calendar.select(F.col("date").alias("event_date"), F.col("datekey").alias("date_key"))
    return keyed.join(days, ["event_date"]).select(*schemas.FACT_FIELDS, schemas.BATCH_DATE)


def star_join(fact: DataFrame, location: DataFrame, event_class: DataFrame,
              calendar: DataFrame) -> DataFrame:
    """The fact joined to its location, event class and calendar dimensions on surrogate keys."""
    loc = location.select("evntloc_key", "cntrycd", "continent", "region", "cntry")
    cls = event_class.select("evntcls_key", "envtclsdesc", "evnttypdesc")
    cal = calendar.select(F.col("datekey").alias("date_key"), "date", "calendaryear", "calendarmonth")
    return (fact.join(loc, ["evntloc_key"])
                .join(cls, ["evntcls_key"])
                .join(cal, ["date_key"]))


def star_rows(fact: DataFrame, location: DataFrame, event_class: DataFrame,
              calendar: DataFrame) -> DataFrame:
    """The reporting columns of :func:`star_join`, one row per fact row."""
    return star_join(fact, location, event_class, calendar).select(
        "globaleventid", "date", "calendaryear", "calendarmonth", "continent", "region",
        "cntry", "envtclsdesc", "evnttypdesc", "goldstein_scale", "evnt_cnt")
