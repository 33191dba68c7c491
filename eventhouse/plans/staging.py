"""Staging: raw export and mention rows of some batch dates turned into enriched staging rows.

One plan covers any number of days: rows carry their file's batch date, and events meet
only mentions of the same batch date, so a backfill equals the daily job run once per day.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventhouse import schemas
from eventhouse.operators import cleansing, joins
from eventhouse.sources import raw
from eventhouse.sources.files import MissingDayError, days, list_files, named_days
from eventhouse.sources.lookups import scan_lookups
from eventhouse.sources.tsv import scan_events_tsv, scan_mentions_tsv


@dataclass
class RawInputs:
    """The inputs of a load: raw rows (with ``source_file``), the four lookups, seed dimensions."""

    exports: DataFrame
    mentions: DataFrame
    lookups: dict
    seed_dimensions: dict = field(default_factory=dict)
    folders: tuple = ()   # of the export and mention files, when the rows come from files

    @classmethod
    def from_tables(cls, tables: raw.RawTables) -> "RawInputs":
        return cls(tables.exports, tables.mentions, tables.lookups(),
                   {"location": tables.location_dim})


    @classmethod
    def from_files(cls, spark: SparkSession, exports_dir: str, mentions_dir: str, lookups_dir: str,
                   seed_dimensions: dict | None = None) -> "RawInputs":
        """Tab-separated export and mention files, and the four lookups as JSON lines."""
        return cls(scan_events_tsv(spark, exports_dir), scan_mentions_tsv(spark, mentions_dir),
                   scan_lookups(spark, lookups_dir), seed_dimensions or {}, (exports_dir, mentions_dir))


def clean_event_rows(inputs: RawInputs, start=None, end=None) -> DataFrame:
    """Readable export rows of ``[start, end)`` after the actor fallbacks and country filter."""
    return cleansing.clean_events(raw.readable_exports(inputs.exports, start, end))


def mention_rows(inputs: RawInputs, start=None, end=None) -> DataFrame:
    """Readable mention rows of ``[start, end)``: event id, batch date, outlet and article."""
    return raw.readable_mentions(inputs.mentions, start, end).select(
        "globaleventid", schemas.BATCH_DATE, "newsource", "evntname")


def filled_rows(inputs: RawInputs, start=None, end=None) -> DataFrame:
    """Same-day event and mention pairs, carried fields filled with ``UNKWN``."""
    events = clean_event_rows(inputs, start, end)
    pairs = joins.join_event_mentions(events, mention_rows(inputs, start, end))
    return cleansing.fill_unknown(cleansing.carried_rows(pairs))


def staging_rows(inputs: RawInputs, start=None, end=None) -> DataFrame:
    """The 28 staging columns plus ``batch_date`` for every batch date in ``[start, end)``."""
    return joins.enrich_with_lookups(filled_rows(inputs, start, end), inputs.lookups)


def staging_rows_by_day(inputs: RawInputs, start=None, end=None) -> DataFrame:
    """:func:`staging_rows`, dealt out by day for a table partitioned by it.

    The rows move before they get the lookups' columns, which are more than half of their bytes.
    """
    return joins.enrich_with_lookups(dealt_by_day(filled_rows(inputs, start, end)), inputs.lookups)


def dealt_by_day(rows: DataFrame) -> DataFrame:
    """Each day's rows together in a few tasks of about the same size.

    They are not sorted: a task has few days, and can write the files of all of them side by side.
    """
    return rows.hint("rebalance", schemas.BATCH_DATE)


def late_staging_rows(inputs: RawInputs, start, end, exported_since=None) -> DataFrame:
    """Staging rows of mentions of ``[start, end)`` whose event was exported on earlier days only.

    They pair with the event's rows of the latest such day and count for the day of the mention. Exports count
    from ``exported_since`` on, or else from ``start``.
    """
    event, day = "globaleventid", schemas.BATCH_DATE
    since = exported_since or start
    exported = raw.readable_exports(inputs.exports, since, end).select(event, day).distinct()
    mentions = mention_rows(inputs, start, end)
    unmatched = mentions.select(event, day).distinct().join(exported, [event, day], "left_anti")
    latest = (unmatched.withColumnRenamed(day, "_mentioned").join(exported, [event])
              .where(F.col(day) < F.col("_mentioned")).groupBy(event, "_mentioned").agg(F.max(day).alias(day)))
    events = (clean_event_rows(inputs, since, end).join(latest, [event, day])
              .drop(day).withColumnRenamed("_mentioned", day))
    pairs = joins.join_event_mentions(events, mentions)
    return joins.enrich_with_lookups(dealt_by_day(cleansing.fill_unknown(cleansing.carried_rows(pairs))), inputs.lookups)


def present_days(inputs: RawInputs, start, end) -> tuple[set, set]:
    """Batch dates of ``[start, end)`` that have readable export files and mention files.

    Raw files are listed by name. Of tables only the file-name column is read; the distinct is a partial
    aggregate, so the shuffle carries at most one row per day and task.
    """
    if inputs.folders:
        spark = inputs.exports.sparkSession
        return tuple(named_days(list_files(spark, folder), suffix)
                     for folder, suffix in zip(inputs.folders, (raw.EXPORT_SUFFIX, raw.MENTION_SUFFIX)))
    ex = raw.readable_exports(inputs.exports.select(schemas.SOURCE_FILE), start, end)
    me = raw.readable_mentions(inputs.mentions.select(schemas.SOURCE_FILE), start, end)
    both = (ex.select(F.lit("e").alias("kind"), schemas.BATCH_DATE)
            .unionByName(me.select(F.lit("m").alias("kind"), schemas.BATCH_DATE))
            .distinct().collect())
    return ({r[1] for r in both if r[0] == "e"}, {r[1] for r in both if r[0] == "m"})


def check_days(inputs: RawInputs, start, end, skip_missing: bool = False) -> list:
    """The days of ``[start, end)`` to load; a day lacking export or mention files fails
    the run unless ``skip_missing`` is set."""
    exports, mentions = present_days(inputs, start, end)
    wanted = days(start, end)
    missing = [d for d in wanted if d not in exports or d not in mentions]
    if missing and not skip_missing:
        raise MissingDayError("no export or mention file for: " + ", ".join(d.isoformat() for d in missing))
    return [d for d in wanted if d not in missing]
