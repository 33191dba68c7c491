"""Row-level cleaning of raw event and mention rows before they meet the lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventhouse import schemas
from eventhouse.functions.scalars import month_substring

UNKNOWN = "UNKWN"

# Actor 1's field and the actor 2 field that stands in for it when it is null.
ACTOR_FALLBACKS = {
    "cntrycd": "actor2countrycode",
    "actorname": "actor2name",
    "actcd": "actor2type1code",
    "relcd": "actor2religion1code",
}


def coalesce_actor_fields(events: DataFrame) -> DataFrame:
    """Fill actor 1's country, name, type and religion from actor 2 where actor 1's is null.

    The four fallbacks are independent, so one row may mix both actors' values. Only null
    triggers a fallback; values are copied as they are.
    """
    return events.withColumns({a: F.coalesce(F.col(a), F.col(b)) for a, b in ACTOR_FALLBACKS.items()})


def drop_null_country(events: DataFrame) -> DataFrame:
    """Keep events that have a country after the fallback (empty or unknown codes stay)."""
    return events.where(F.col("cntrycd").isNotNull())


def clean_events(exports: DataFrame) -> DataFrame:
    """Fallbacks, the country filter and the two-digit month, as the staging job applies them."""
    out = drop_null_country(coalesce_actor_fields(exports))
    return out.withColumn("month", month_substring("month"))


def fill_unknown(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace null with ``UNKWN`` in the carried fields; empty strings stay as they are."""
    cols = columns or schemas.CARRIED_FIELDS
    return rows.withColumns({c: F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in cols})


def carried_rows(joined: DataFrame) -> DataFrame:
    """The 13 carried event and mention fields plus ``batch_date`` of joined rows."""
    return joined.select(*schemas.CARRIED_FIELDS, schemas.BATCH_DATE)


def rename_columns(df: DataFrame, old: list[str], new: list[str]) -> DataFrame:
    """Rename ``old[i]`` to ``new[i]`` pairwise, stopping at the shorter list."""
    return df.withColumnsRenamed(dict(zip(old, new)))
