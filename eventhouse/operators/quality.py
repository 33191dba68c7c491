"""Data-quality checks that gate each load.

Every check is computed as one aggregate per table (row count and null counts together),
gathered into a small report DataFrame. Gates run all checks first, then fail once,
naming every failed check. A load that writes a table counts its rows while writing, so its gates
read nothing again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class DataQualityError(RuntimeError):
    """A gate found failed checks; the message names them all."""


@dataclass(frozen=True)
class TableCheck:
    role: str            # name of the table in reports
    table: DataFrame
    key_columns: tuple   # columns that must hold no null


def _table_profile(check: TableCheck) -> DataFrame:
    """One row per key column (or one row with no column): role, column, nulls, rows."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(check.key_columns)]
    stats = check.table.agg(*aggs)
    if not check.key_columns:
        return stats.select(F.lit(check.role).alias("table_role"), F.lit(None).cast("string").alias("column_name"),
                            F.lit(0).cast("long").alias("null_count"), F.col("_rows").alias("row_count"))
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_count"))
        for i, c in enumerate(check.key_columns)])
    return (stats.select(F.col("_rows").alias("row_count"), F.inline(entries))
            .select(F.lit(check.role).alias("table_role"), "column_name", "null_count", "row_count"))


def table_profiles(checks: list[TableCheck]) -> DataFrame:
    """Row and null counts of all tables in one job: a union of one aggregate per table."""
    return reduce(DataFrame.unionByName, [_table_profile(c) for c in checks])


def null_key_report(checks: list[TableCheck]) -> DataFrame:
    """``table_role, column_name, null_count, passed`` for every key column."""
    profiles = table_profiles([c for c in checks if c.key_columns])
    return profiles.select("table_role", "column_name", "null_count",
                           (F.col("null_count") == 0).alias("passed"))


def non_empty_report(checks: list[TableCheck]) -> DataFrame:
    """``table_role, row_count, passed`` for every table."""
    rows = table_profiles([TableCheck(c.role, c.table, ()) for c in checks])
    return rows.select("table_role", "row_count", (F.col("row_count") > 0).alias("passed"))


@dataclass(frozen=True)
class TableProfile:
    """What the gates judge a table by: its rows, and the nulls in each of its key columns."""

    role: str
    rows: int
    nulls: dict


def require_good(profiles: list[TableProfile]) -> None:
    """Stop the load if a key column holds nulls, naming all of them, or else at the first empty table."""
    nulls = [f"{p.role}.{column} ({n} null)" for p in profiles for column, n in p.nulls.items() if n]
    if nulls:
        raise DataQualityError(f"null keys: {', '.join(nulls)}")
    for p in profiles:
        if not p.rows:
            raise DataQualityError(f"empty table: {p.role}")


def profiles_of(checks: list[TableCheck]) -> list[TableProfile]:
    """Counts of tables as they are stored, in one job."""
    found = {c.role: TableProfile(c.role, 0, {}) for c in checks}
    for r in table_profiles(checks).collect():
        nulls = found[r["table_role"]].nulls
        if r["column_name"] is not None:
            nulls[r["column_name"]] = r["null_count"]
        found[r["table_role"]] = TableProfile(r["table_role"], r["row_count"], nulls)
    return list(found.values())


def gate(checks: list[TableCheck]) -> None:
    """:func:`require_good` for stored tables."""
    require_good(profiles_of(checks))


class CountedWrite:
    """Counts rows and null keys of a table while a job writes it.

    Spark may count a row twice when it repeats a lost task. That never turns zero into more, or more into zero,
    which is all that the gates ask.
    """

    def __init__(self, role: str, rows: DataFrame, key_columns: tuple):
        self.role, self.key_columns, self._counts = role, key_columns, Observation()
        self.rows = rows.observe(self._counts, F.count(F.lit(1)).alias("rows"),
                                 *(F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in key_columns))

    def profile(self, stored: DataFrame) -> TableProfile:
        """The counts, once :attr:`rows` has been written.

        Spark leaves the counting step out where it finds early that there are no rows; then ``stored`` is counted.
        """
        try:
            counts = self._counts.get
        except Py4JJavaError:
            return profiles_of([TableCheck(self.role, stored, self.key_columns)])[0]
        return TableProfile(self.role, counts["rows"], {c: counts[f"null_{c}"] for c in self.key_columns})


@dataclass(frozen=True)
class ValueCheck:
    name: str
    query: DataFrame     # its first column of its first row is the observed value
    expected: int


def sql_check(spark: SparkSession, name: str, sql: str, expected: int) -> ValueCheck:
    """A check stated as SQL text over named tables."""
    return ValueCheck(name, spark.sql(sql), expected)


def value_report(checks: list[ValueCheck]) -> DataFrame:
    """``check_name, observed, expected, passed`` for scalar checks, computed in one job."""
    parts = []
    for c in checks:
        first_col = c.query.columns[0]
        observed = c.query.select(F.col(first_col).cast("long").alias("observed")).limit(1)
        # A query that returns no row has no observed value, which fails the check.
        row = (observed.groupBy().agg(F.first("observed").alias("observed"))
               .select(F.lit(c.name).alias("check_name"), "observed",
                       F.lit(c.expected).cast("long").alias("expected")))
        parts.append(row)
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.coalesce(F.col("observed") == F.col("expected"), F.lit(False)))


def enforce(report: DataFrame, name_column: str) -> DataFrame:
    """Fail once, naming all failed checks of a collected report; return it when all passed."""
    rows = report.collect()
    failed = [r[name_column] for r in rows if not r["passed"]]
    if failed:
        raise DataQualityError("failed checks: " + ", ".join(str(f) for f in failed))
    return report
