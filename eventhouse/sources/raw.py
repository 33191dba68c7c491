"""Raw export and mention rows, and the batch date each row's file carries.

A raw row is readable only when its file is named ``yyyyMMdd`` + six digits + exactly
``.export.csv`` (or ``.mentions.csv``); the match is case-sensitive, so ``.export.CSV``
files are never read. The batch date is the date in the file name's first 8 characters.
The same rules apply whether the rows come from files (:mod:`eventhouse.sources.tsv`) or
from a table that keeps the file name in ``source_file``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventhouse import schemas

EXPORT_SUFFIX = ".export.csv"
MENTION_SUFFIX = ".mentions.csv"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the input tables stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def file_name_pattern(suffix: str) -> str:
    return "^[0-9]{14}" + suffix.replace(".", "\\.") + "$"


def batch_date_of(file_name: Column) -> Column:
    """The date in a readable file's name, its first 8 digits; null when it is no calendar date.

    The cast takes a fraction of the time of parsing by a pattern, which counts as every raw row needs it.
    """
    parts = [F.substring(file_name, start, length) for start, length in ((1, 4), (5, 2), (7, 2))]
    return F.concat_ws("-", *parts).try_cast("date")


def _compact(d) -> str:
    return (d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))).strftime("%Y%m%d")


def readable(rows: DataFrame, suffix: str, start=None, end=None) -> DataFrame:
    """Rows of readable files, with ``batch_date``; optionally only batch dates in ``[start, end)``.

    The date range is stated as a range on the file name itself, which sorts like its date. The Parquet
    reader can push that down and use it to skip row groups before any row is decoded.
    """
    name = F.col(schemas.SOURCE_FILE)
    out = rows.where(name.rlike(file_name_pattern(suffix)))
    if start is not None:
        out = out.where(name >= F.lit(_compact(start)))
    if end is not None:
        out = out.where(name < F.lit(_compact(end)))
    out = out.withColumn(schemas.BATCH_DATE, batch_date_of(name))
    return out.where(F.col(schemas.BATCH_DATE).isNotNull())


def readable_exports(exports: DataFrame, start=None, end=None) -> DataFrame:
    return readable(exports, EXPORT_SUFFIX, start, end)


def readable_mentions(mentions: DataFrame, start=None, end=None) -> DataFrame:
    return readable(mentions, MENTION_SUFFIX, start, end)


class RawTables:
    """The input tables of one warehouse, read lazily from a folder of Parquet files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def exports(self) -> DataFrame:
        return self.table("event_exports")

    @property
    def mentions(self) -> DataFrame:
        return self.table("event_mentions")

    @property
    def event_codes(self) -> DataFrame:
        return self.table("event_codes").select(*schemas.EVENT_CLASS_FIELDS)

    @property
    def actor_codes(self) -> DataFrame:
        return self.table("actor_codes").select(*schemas.ACTOR_CLASS_FIELDS)

    @property
    def country_codes(self) -> DataFrame:
        return self.table("country_codes").select(*schemas.LOCATION_FIELDS)

    @property
    def religion_codes(self) -> DataFrame:
        return self.table("religion_codes").select(*schemas.CATEGORY_FIELDS)

    @property
    def location_dim(self) -> DataFrame:
        return self.table("location_dim").select(
            F.col("evntloc_key").cast("long"), *schemas.LOCATION_FIELDS)

    def lookups(self) -> dict[str, DataFrame]:
        """The four code lookups keyed by dimension role."""
        return {
            "event_class": self.event_codes,
            "actor_class": self.actor_codes,
            "location": self.country_codes,
            "category": self.religion_codes,
        }
