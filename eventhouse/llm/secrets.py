"""Secrets in texts, told apart from copied examples by who owns them.

Patterns find candidates; the hash of each candidate's value is counted over the whole corpus by
distinct repositories and owners. A value that many owners have is an example that people copy. A
value that one owner has looks live. Everything runs as DataFrame expressions.

Positions are code points, ends exclusive. Defined results: a null or empty text has no spans;
repeated rows each get their own, equal row; a null owner counts as one owner of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventhouse.llm.common import table, written


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    value_group: int = 0
    min_value: int = 1


#: In the order in which spans with the same start are listed. Access keys and hexadecimal runs state
#: their least length in the pattern: a shorter run holds no longer match, so none is missed.
BASE_KINDS = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", r"AKIA[A-Z0-9]{16,}"),
    Kind("hex", r"[0-9a-f]{24,}"),
)
#: Free-standing strings of letters and digits; only ownership tells whether they are secrets.
TOKEN_KIND = Kind("token", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])"
                           r"[A-Za-z0-9+/_=-]{20,}")
KINDS = (*BASE_KINDS, TOKEN_KIND)

#: A value that at least so many owners have is a copied example.
EXAMPLE_OWNERS = 3


def _matches(order: int, kind: Kind, text: Column, found: Column, values: Column) -> Column:
    """For each match, the length of the text since the one before it, and its own: their running sum places it."""
    gaps = F.slice(F.split(text, kind.pattern, -1), 1, F.size(found))
    matches = F.arrays_zip(gaps.alias("gap"), found.alias("found"), values.alias("value"))
    return F.when(F.size(found) > 0, F.transform(matches, lambda m, nth: F.struct(
        F.lit(order).alias("kind"), nth.alias("nth"), F.length(m["gap"]).alias("gap"), F.length(m["found"]).alias("length"),
        F.xxhash64(m["value"]).alias("value"), (F.length(m["value"]) >= kind.min_value).alias("valid"))
    )).otherwise(F.array())


def candidates(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """Per row: doc_id, repository, owner and the matches of all kinds, also those with too short a value."""
    rows = docs.select(docs["doc_id"], docs[repository].cast("string").alias("repository"),
                       docs[owner].cast("string").alias("owner"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    for i, kind in enumerate(KINDS):
        rows = rows.withColumn(f"found{i}", F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0)))
        rows = rows.withColumn(f"values{i}", F.when(F.size(f"found{i}") > 0, F.regexp_extract_all(
            "text", F.lit(kind.pattern), F.lit(kind.value_group))) if kind.value_group else F.col(f"found{i}"))
    matches = [_matches(i, k, F.col("text"), F.col(f"found{i}"), F.col(f"values{i}")) for i, k in enumerate(KINDS)]
    return rows.select("doc_id", "repository", "owner", F.concat(*matches).alias("matches"))


def ownership(found: DataFrame) -> DataFrame:
    """value, repositories and owners: how many of each have a candidate value.

    Repeats within a repository, and then repositories of one owner, are folded before values meet,
    so a value that a third of the corpus has costs no more than its owners.
    """
    each = found.select("repository", "owner", F.explode("matches.value").alias("value")).distinct()
    by_owner = each.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    return by_owner.groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))


def placed(matches: DataFrame) -> DataFrame:
    """The valid matches with start, end, and whether a base span covers some of the same text.

    All steps need the matches of a row together, so they are shuffled once. Each step is one pass in
    order, so a text with very many matches takes time in proportion to them.
    """
    of_kind = Window.partitionBy("row", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.col("length")).over(of_kind)
    spans = (matches.repartition("row").withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))
             .where("valid"))
    is_base = F.col("kind") < len(BASE_KINDS)
    so_far = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, 0)
    from_here = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, 0)
    reached = F.max(F.when(is_base, F.col("end"))).over(so_far)
    following = F.min(F.when(is_base, F.col("start"))).over(from_here)
    covered = F.coalesce(reached > F.col("start"), F.lit(False)) | F.coalesce(following < F.col("end"), F.lit(False))
    return spans.withColumn("covered", covered)


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def _count(values: Column, value: int) -> Column:
    return F.size(F.filter(values, lambda v: v == value)).cast("long")


def scan(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """One row per document with its counts, base spans and all spans.

    Added to the base spans are free-standing tokens outside them that fewer than EXAMPLE_OWNERS owners
    have. n_owned and n_examples count the listed spans whose value has one owner, or that many.
    repositories has, for each listed span, how many repositories have its value: many under one owner
    hint at a placeholder, but the span stays listed, as a live credential can be copied too.
    """
    token = len(BASE_KINDS)
    numbered = candidates(docs, repository, owner).withColumn("row", F.monotonically_increasing_id())
    found = written(numbered, "secret-candidates")  # fixes the row numbers
    spans = placed(found.select("row", F.inline("matches")).join(ownership(found), "value"))
    listed = spans.where((F.col("kind") < token) | ((F.col("owners") < EXAMPLE_OWNERS) & ~F.col("covered")))
    of_row = listed.groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct("start", "kind", "end", "owners", "repositories"))).alias("listed"))
    rows = found.select("row", "doc_id").join(of_row, "row", "left").withColumn("listed", F.coalesce("listed", F.array()))
    base = F.filter("listed", lambda s: s["kind"] < token)
    of_kind = [_count(F.col("listed.kind"), i).alias(f"n_{k.name}") for i, k in enumerate(BASE_KINDS)]
    return rows.select(
        "doc_id", *of_kind, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("listed")).alias("spans"),
        F.array_join(F.col("listed.repositories").cast("array<string>"), ",").alias("repositories"),
        _count(F.col("listed.owners"), 1).alias("n_owned"),
        F.size(F.filter("listed", lambda s: s["owners"] >= EXAMPLE_OWNERS)).cast("long").alias("n_examples"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials to remove from each document; its source is the owner."""
    return scan(table(spark, tables_dir, "documents"))
