"""Insert-only dimension maintenance with stable integer surrogate keys.

A dimension only ever gains members: staged members whose natural code it lacks are added
with keys after the current maximum; members already present are never changed, even
when staging now spells their attributes differently.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventhouse.model import Dimension

# Up to so many new members are numbered by one ordered window, more of them by a distributed sort.
WINDOW_MAX_ROWS = 200_000

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def distinct_dimension_members(staging: DataFrame, dim: Dimension) -> DataFrame:
    """The distinct combinations of a dimension's lookup columns present in staging.

    Distinctness is over all columns, so two variants of one code are both members.
    """
    return staging.select(*dim.fields).distinct()


def anti_join_new_members(staged: DataFrame, existing: DataFrame, dim: Dimension) -> DataFrame:
    """Staged members whose code the dimension does not hold (on the code alone).

    A null code never matches, so it is always new; two variants of a new code both are.
    """
    return staged.join(existing.select(dim.code), [dim.code], "left_anti")


def max_key(existing: DataFrame, key: str) -> int:
    """The dimension's largest surrogate key, or -1 when it is empty."""
    value = existing.agg(F.max(key)).first()[0]
    return -1 if value is None else int(value)


def dense_keys(rows: DataFrame, order: list[str], first_key: int, key: str) -> DataFrame:
    """Number rows ``first_key, first_key + 1, ...`` in ``order`` (ascending byte order).

    Works at any size: a global sort spreads rows over range partitions, each row gets
    its position inside its partition, and a small per-partition count table turns
    positions into global offsets. The sorted rows are checkpointed first, so both passes
    see the same partitioning. Keys therefore depend only on the values, never on how
    the input happened to be partitioned.
    """
    ordered = rows.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    tagged = ordered.select(
        "*",
        F.shiftright("_id", _POSITION_BITS).alias("_part"),
        (F.col("_id") - F.shiftleft(F.shiftright("_id", _POSITION_BITS), _POSITION_BITS)).alias("_pos"),
    )
    # One row per non-empty partition: bounded by the partition count, so it is broadcast.
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
         ).alias("_offset"))
    offsets = offsets.select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), ["_part"])
            .withColumn(key, (F.lit(first_key) + F.col("_offset") + F.col("_pos")).cast("long"))
            .drop("_id", "_part", "_pos", "_offset"))


def number_rows_from(rows: DataFrame, n_rows: int, order: list[str], first: int, key: str,
                     window_max_rows: int = WINDOW_MAX_ROWS) -> DataFrame:
    """``rows``, which are ``n_rows``, with keys from ``first`` on in ``order``.

    Code lists are numbered by one ordered window; more than ``window_max_rows`` rows by :func:`dense_keys`,
    which gives the same keys.
    """
    if n_rows > window_max_rows:
        return dense_keys(rows, order, first, key)
    position = F.row_number().over(Window.orderBy(*(F.col(c).asc() for c in order)))
    return rows.withColumn(key, (F.lit(first) - 1 + position).cast("long"))


def number_rows(rows: DataFrame, order: list[str], existing: DataFrame, key: str,
                window_max_rows: int = WINDOW_MAX_ROWS) -> DataFrame:
    """``rows`` with keys in ``order`` that continue after the largest one of ``existing``."""
    counted = rows.limit(window_max_rows + 1).count()
    return number_rows_from(rows, counted, order, max_key(existing, key) + 1, key, window_max_rows)


@dataclass(frozen=True)
class Growth:
    """A dimension's members and those to add: how many, how many lack a code, and the largest key so far."""

    members: int
    new: int
    nulls: int
    max_key: int


def measure_growth(pairs: dict[str, tuple[DataFrame, DataFrame]], dims: dict[str, Dimension]) -> dict[str, Growth]:
    """The growth of several dimensions, given as (existing, new members) by role, counted in one job."""
    parts = []
    for role, (existing, new) in pairs.items():
        dim = dims[role]
        parts += [existing.select(F.lit(role).alias("role"), F.lit(0).alias("new"), F.col(dim.key).alias("key"),
                                  F.col(dim.code).isNull().alias("bare")),
                  new.select(F.lit(role), F.lit(1), F.lit(None).cast("long"), F.col(dim.code).isNull())]
    rows = reduce(DataFrame.unionAll, parts).groupBy("role").agg(
        F.count_if(F.col("new") == 0).alias("members"), F.sum("new").alias("new"),
        F.count_if("bare").alias("nulls"), F.coalesce(F.max("key"), F.lit(-1)).alias("max_key")).collect()
    found = {r.role: Growth(r.members, r.new, r.nulls, r.max_key) for r in rows}
    return {role: found.get(role, Growth(0, 0, 0, -1)) for role in pairs}


def assign_surrogate_keys(new_members: DataFrame, existing: DataFrame, dim: Dimension,
                          window_max_rows: int = WINDOW_MAX_ROWS) -> DataFrame:
    """Give new members keys ``m + 1, m + 2, ...`` ordered by code then attributes.

    ``m`` is the dimension's largest key, or -1 for an empty dimension so keys start at 0.
    New members are distinct rows, so the order is total and the keys are deterministic.
    Returns the dimension's columns: key first, then the lookup columns.
    """
    members = new_members.select(*dim.fields)
    return number_rows(members, dim.order, existing, dim.key, window_max_rows).select(*dim.columns)


def insert_new_members(staged: DataFrame, existing: DataFrame, dim: Dimension) -> tuple[DataFrame, DataFrame]:
    """The insert-only load of one dimension.

    Returns ``(added, dimension)``: the keyed new members, and the whole dimension after
    the load (existing rows unchanged, plus the added ones).
    """
    added = assign_surrogate_keys(anti_join_new_members(staged, existing, dim), existing, dim)
    current = existing.select(F.col(dim.key).cast("long"), *dim.fields)
    return added, current.unionByName(added)
