"""Whole-table loads: replace, append by column name, bulk-append TSV, partitioned Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventhouse.sinks.tsv import read_tsv


def table_replace(df: DataFrame, name: str, folder: str) -> None:
    """Empty the table called ``name`` and refill it with ``df``'s rows, which may come from the table itself.

    The rows are written to the new ``folder`` first. Then the name moves there, so that a stop at any moment leaves
    the old table or the new one, whole. The old files stay where they are, for readers that still use them.
    """
    df.write.parquet(folder)
    df.sparkSession.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")


def table_append(spark: SparkSession, df: DataFrame, path: str, columns: list[str]) -> None:
    """Insert ``df``'s ``columns`` into the same-named columns of the table at ``path``.

    Columns of the table that are not named are written as null.
    """
    target = spark.read.parquet(path).schema
    named = set(columns)
    row = [F.col(f.name).cast(f.dataType) if f.name in named else F.lit(None).cast(f.dataType).alias(f.name)
           for f in target.fields]
    df.select(*row).write.mode("append").parquet(path)


def bulk_load_tsv(spark: SparkSession, folder: str, table_path: str, schema: T.StructType) -> None:
    """Append every TSV file under ``folder`` to the table, field ``i`` into column ``i``.

    The read is fail-fast, and the append is a single write job whose files are committed
    only when every task succeeded, so a line that does not fit fails the whole load and
    leaves the table as it was.
    """
    rows = read_tsv(spark, folder, schema, fail_fast=True, recursive=True)
    rows.write.mode("append").parquet(table_path)


def write_partitioned_parquet(df: DataFrame, path: str, columns: list[str],
                              compression: str = "zstd") -> None:
    """Replace the folder with compressed Parquet, one directory per value of ``columns``.

    Every task writes the rows that it holds, one file per value, so no row moves. This suits columns with few
    values, such as months; rows of many values should come dealt out by them.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("compression", compression).partitionBy(*columns).parquet(path))


def read_partitioned_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned folder with a declared schema, so partition values keep their text
    (``'01'`` stays a string, not the number 1)."""
    return spark.read.schema(schema).parquet(path)
