"""Removes passages of three or more lines that an earlier document, or the same one, already has.

Every three consecutive lines form a window. Windows are matched over the whole corpus by hash, the
first occurrence stays, and every line that a later occurrence covers goes. Everything runs as
DataFrame expressions.

Defined results: earlier means a smaller doc_id (null first), then a smaller hash of the text, then an
earlier line. Windows without any word never count. Rows with equal doc_id and text are one document
and get the same result. A null text stays null; texts of fewer than three lines stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventhouse.llm.common import table, written

WINDOW = 3


def _windows(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, line, and two hashes (96 bits in all) of each window that has a word."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.split("text", "\n", -1).alias("lines"))
    long = lines.where(F.size("lines") >= WINDOW)
    window = lambda i: [F.get("lines", i + j) for j in range(WINDOW)]
    hashed = F.transform(F.sequence(F.lit(0), F.size("lines") - WINDOW), lambda i: F.struct(
        i.alias("line"), F.xxhash64(*window(i)).alias("h1"), F.hash(*window(i)).alias("h2"),
        F.concat(*window(i)).rlike(r"[^\x20\x09-\x0D]").alias("full")))
    return long.select("doc_id", "text_key", F.inline(hashed)).where("full").drop("full")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, text_key and removed: the line numbers that later occurrences of windows cover."""
    windows = written(_windows(docs).distinct(), "line-windows")
    place = F.struct("doc_id", "text_key", "line")
    first = (windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("h1", "h2", "first"))
    later = windows.join(first, ["h1", "h2"]).where(~place.eqNullSafe(F.col("first")))
    covered = F.flatten(F.transform(F.collect_list("line"), lambda i: F.sequence(i, i + WINDOW - 1)))
    return later.groupBy("doc_id", "text_key").agg(F.array_distinct(covered).alias("removed"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` as struct ``row`` beside its shortened text, n_lines and n_removed."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    found = repeated_lines(docs)
    joined = rows.join(found, F.col("row.doc_id").eqNullSafe(found["doc_id"])
                       & (F.xxhash64("row.text") == found["text_key"]), "left")
    lines = F.split("row.text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("removed"))
    return (joined.withColumn("lines", F.when(F.col("removed").isNotNull(), lines))
            .select("row", F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
                        F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")).alias("text"),
                    F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed")))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, its texts without the repeated lines."""
    changed = remove_repeated_lines(docs)
    return changed.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus without repeated passages of lines: doc_id, n_lines, n_removed and the text that is left."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("row.doc_id", "n_lines", "n_removed", "text")
