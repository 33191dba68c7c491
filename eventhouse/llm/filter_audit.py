"""Shows how text filters interact: what each removes in every possible order, and its fair share of all removals.

A document fails some set of the filters. The filters already applied form a state, and applying one more is an edge
to the next state; 5 filters have 32 states and 80 edges, but 120 orders. Counting the orders that reach a state and
those that leave it gives each edge its weight, so every filter's share over all orders (its Shapley value) is a
weighted sum over edges. The steps of one order are read from the same edges. Only the number of documents of each
failed set is needed, so the corpus is aggregated before anything is shuffled.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventhouse.llm.common import table, written

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SIGNS = "[#$%&*|]"

#: Shared by all counts of documents.
COUNTS = ("n", "good", "toxic")


def path_counts(n_filters: int) -> tuple[list[int], list[int]]:
    """For every set of applied filters: orders that lead to it, and orders in which the rest can follow."""
    full = (1 << n_filters) - 1
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for state in range(full + 1):
        for i in range(n_filters):
            if not state >> i & 1:
                reaching[state | 1 << i] += reaching[state]
    for state in reversed(range(full)):
        leaving[state] = sum(leaving[state | 1 << i] for i in range(n_filters) if not state >> i & 1)
    return reaching, leaving


def lattice_edges(spark: SparkSession, n_filters: int) -> DataFrame:
    """For each failed set and edge: whether its documents are kept, removed or found removed, and the edge's weight."""
    reaching, leaving = path_counts(n_filters)
    rows = []
    for state in range(1 << n_filters):
        for i in range(n_filters):
            if not state >> i & 1:
                after = state | 1 << i
                for failed in range(1 << n_filters):
                    here = bool(failed >> i & 1)
                    rows.append((failed, state, i, reaching[state] * leaving[after], not failed & after,
                                 here and not failed & state, here and bool(failed & state), failed == 1 << i))
    return spark.createDataFrame(
        rows, "failed int, state int, filter int, orders long, kept boolean, removed boolean, redundant boolean, alone boolean")


def order_steps(spark: SparkSession, names: str) -> DataFrame:
    """The edge that each step of every order takes."""
    rows = []
    for order in permutations(range(len(names))):
        state = 0
        for step, i in enumerate(order, 1):
            rows.append(("".join(names[j] for j in order), step, state, i))
            state |= 1 << i
    return spark.createDataFrame(rows, "filter_order string, step int, state int, filter int")


def interactions(failures: DataFrame, names: str) -> DataFrame:
    """What each filter does at each step of every order, for each ``part``.

    ``failures`` has part, failed (bit i: fails the i-th of ``names``) and the counts n, good and toxic; rows of
    the same part and failed set add up. Every filter has a name of one letter, and there should be few: n filters
    have n! orders. No rows give no parts.
    """
    spark = failures.sparkSession

    def total(count: str, flag: str) -> Column:
        return F.sum(F.when(F.col(flag), F.col(count)).otherwise(0))

    sets = failures.groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in COUNTS))
    edges = written(sets.join(lattice_edges(spark, len(names)), "failed").groupBy("part", "state", "filter", "orders").agg(
        total("n", "kept").alias("kept"), total("n", "removed").alias("removed"),
        total("n", "redundant").alias("redundant"), total("n", "alone").alias("unique_fails"),
        total("good", "removed").alias("good_lost"), total("toxic", "removed").alias("toxic_lost")), "filter-edges")
    shares = edges.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    return (edges.join(order_steps(spark, names), ["state", "filter"]).join(shares, ["part", "filter"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                    "toxic_lost", "shapley"))


def text_failures() -> list[Column]:
    """Too short, too repetitive, too many capitals, and signs of markup, judged on column ``text``."""
    words = F.array_remove(F.split("text", r"[ \t-\r]+"), "")
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    return [F.size(words) < MIN_WORDS,
            100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
            100 * capitals > MAX_CAPITALS_PERCENT * F.length("text"),
            F.col("text").rlike(SIGNS)]


def document_failures(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """How many documents of each part fail each set of the four text filters and of being a copy, as bit 4.

    A copy has the text of a document with a smaller doc_id anywhere in the table. Every document first counts as a
    copy; then the first one of each text is moved, so copies are never gathered, however many there are.

    Defined results: a null text is empty and a null part is the empty string; a null doc_id comes before all
    others; of repeated rows, all but one are copies; documents without a label are neither good nor toxic, and
    repeated labels count if any of them says so; other columns are ignored.
    """
    judged = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                         F.coalesce("text", F.lit("")).alias("text"))
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures())]
    judged = judged.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), sum(bits).alias("failed"))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    rows = written(judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "judged-documents")
    copy = F.col("failed").bitwiseOR(16).alias("failed")
    every = rows.groupBy("part", copy).agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "failed", "good", "toxic")).alias("first"))
    firsts = first.select("first.*").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    moved = firsts.select("part", copy, *((-F.col(c)).alias(c) for c in COUNTS))
    return every.unionByName(written(firsts.unionByName(moved), "first-documents"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All orders of the filters length (A), repetition (B), capitals (C), signs (D) and copies (E), by language."""
    failures = document_failures(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return interactions(failures, "ABCDE")
