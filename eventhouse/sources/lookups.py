"""The four code lookups as JSON-lines files, read by field name with declared schemas.

A field missing from an object reads as null and a malformed line as an all-null row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventhouse import model, schemas

# File name of each lookup inside a lookup folder.
LOOKUP_FILES = {
    "event_class": "events.json",
    "actor_class": "actorclass.json",
    "location": "eventloc.json",
    "category": "eventcat.json",
}


def scan_lookup_json(spark: SparkSession, path: str, schema) -> DataFrame:
    """One lookup file, one row per line, columns by name in schema order."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def scan_lookups(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All four lookups from a folder, keyed by dimension role."""
    out = {}
    for role, name in LOOKUP_FILES.items():
        dim = model.DIMENSIONS[role]
        out[role] = scan_lookup_json(spark, f"{folder.rstrip('/')}/{name}", schemas.strings(list(dim.fields)))
    return out
