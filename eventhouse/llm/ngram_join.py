"""Joins documents whose sets of word shingles overlap, by Jaccard similarity, and groups them.

1. Texts with equal shingle sets form one class, so exact copies cost one comparison in all.
2. A class can only have a partner if enough of its shingles occur elsewhere. The smallest shingle hashes
   of each set show this for most classes, and only the rest are looked at in full.
3. Shingles get one global order, from common to rare. Two similar sets share one of their rarest
   shingles; classes that do are candidates.
4. Candidates of one class are stored in a prefix tree, common shingles first. One walk compares the
   class with all of them: the overlap of a shared path is counted once, and a subtree is left when
   even its remaining shingles could not reach the similarity.

Near copies share most shingles with each other. So a class is first compared with the leader it shares
most rare shingles with, and what is linked by then needs no comparison. All candidates between classes
that are still apart are compared after that, so no link between groups is lost.

Shingles and sets are known by 64-bit hashes. Defined results: a text without words has an empty set and
is alone; rows with equal texts belong together also when their doc_id is equal or null; a group's id is
its smallest doc_id; other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventhouse.llm import text as X
from eventhouse.llm.common import map_batches, table, written
from eventhouse.llm.components import connected_components

SHINGLE_WORDS = 5
MIN_PERCENT = 80
#: Rounds in which each open class is compared with one leader, before all open candidates are.
LEADER_ROUNDS = 2
#: Shingles of candidates that one prefix tree holds at most, give or take one set.
TREE_SHINGLES = 1 << 20


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, part in X.text_slices(texts):
        w = X.words_of(part, lower=True)
        windows = X.window_hashes(w.hashes, SHINGLE_WORDS)
        for i in range(len(part)):
            first, last = w.first[i], w.first[i + 1]
            if last - first >= SHINGLE_WORDS:
                yield np.unique(windows[first : last - SHINGLE_WORDS + 1])
            else:
                yield X.window_hashes(w.hashes[first:last], last - first) if last > first else windows[:0]


def _set_id(tokens: np.ndarray) -> np.uint64:
    return X.mix(X.mix(tokens).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(tokens)))[0]


#: In a set of n shingles: how many a similar set must have too; how many of the smallest hashes are looked
#: up elsewhere; and how many of those a similar set must have among its own.
_LEAST = f"(({MIN_PERCENT} * n + 99) div 100)"
_SAMPLE = f"(n - {_LEAST} + 1 + n div 8)"
_SAMPLE_SHARED = f"(1 + {_LEAST} div 8)"


def _sample_size(n: int) -> int:
    """_SAMPLE for a number."""
    return n - (MIN_PERCENT * n + 99) // 100 + 1 + n // 8


def _memberships(docs: DataFrame) -> DataFrame:
    """doc_id, set_id and n (set size) of every row."""
    def work(batch):
        sets = [(_set_id(s), len(s)) for s in shingle_sets(batch.column(1))]
        ids = np.array([i for i, _ in sets], dtype=np.uint64).view(np.int64)
        yield [batch.column(0), ids, np.array([n for _, n in sets], dtype=np.int64)]

    return map_batches(docs, "doc_id long, set_id long, n long", work)


def _ends(tokens: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The rows that hold the smallest or largest id of their token, in their order."""
    order = np.lexsort((ids, tokens))
    change = np.concatenate(([True], np.diff(tokens[order]) != 0, [True]))
    return np.sort(order[change[:-1] | change[1:]])


def _samples(docs: DataFrame) -> DataFrame:
    """token and set_id for each of the smallest hashes of each set.

    A token that many sets of a batch have comes with two of them, which shows as well that it is shared.
    """
    def work(batch):
        for at in range(0, len(batch), 500):
            sets = list(shingle_sets(batch.column(1).slice(at, 500)))
            parts = [s[: _sample_size(len(s))] for s in sets if len(s)]
            if parts:
                ids = np.repeat(np.array([_set_id(s) for s in sets if len(s)]), [len(p) for p in parts]).view(np.int64)
                tokens = np.concatenate(parts).view(np.int64)
                kept = _ends(tokens, ids)
                yield [tokens[kept], ids[kept]]

    return map_batches(docs, "token long, set_id long", work)


def _full_sets(docs: DataFrame) -> DataFrame:
    """set_id, n and token, a row for each shingle."""
    def work(batch):
        for at in range(0, len(batch), 100):
            sets = list(shingle_sets(batch.column(1).slice(at, 100)))
            sizes = [len(s) for s in sets]
            if sum(sizes):
                ids = np.array([_set_id(s) for s in sets])
                yield [np.repeat(ids, sizes).view(np.int64), np.repeat(sizes, sizes), np.concatenate(sets).view(np.int64)]

    return map_batches(docs, "set_id long, n long, token long", work)


def ordered_sets(docs: DataFrame, members: DataFrame) -> DataFrame:
    """set_id, n and the shared tokens, common ones first, of the classes that can have a partner."""
    # Most tokens occur once, so they are dealt out as they are: grouping them first would only spill.
    alone = (_samples(docs).repartition("token").groupBy("token").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other"))
             .where("set_id = other").groupBy("set_id").agg(F.count("*").alias("alone")))
    classes = members.where("n > 0").groupBy("set_id", "n").agg(F.min("doc_id").alias("doc_id"))
    # Written, so that Spark knows its size and need not shuffle the texts while it is small.
    open_classes = written(classes.join(alone, "set_id", "left")
                           .where(f"{_SAMPLE} - coalesce(alone, 0) >= {_SAMPLE_SHARED}").select("doc_id").distinct(),
                           "open-classes")
    # A repeated row only raises its shingles' counts, and with them their place in the order.
    texts = docs.join(open_classes, docs["doc_id"].eqNullSafe(open_classes["doc_id"]), "left_semi")
    tokens = written(_full_sets(texts), "shingles")
    shared = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    return written(tokens.join(shared, "token").groupBy("set_id", "n").agg(
        F.reverse(F.sort_array(F.collect_set(F.struct("df", "token")))).alias("ordered"))
        .select("set_id", "n", F.col("ordered.token").alias("tokens")).where(f"size(tokens) >= {_LEAST}"), "ordered-sets")


def similar(a: int, b: int, overlap: int) -> bool:
    return 100 * overlap >= MIN_PERCENT * (a + b - overlap)


def walk_tree(tokens: np.ndarray, n: int, others: list[tuple[np.ndarray, int, int]]) -> list[int]:
    """Ids of the ``others`` (ordered tokens, set size, id) that are similar to a set of size ``n``.

    The sorted token lists are a path-compressed prefix tree: a range of them is a subtree, and what its
    first and last list have in common is the path to its next branch.
    """
    own = np.sort(tokens)
    others = sorted(others, key=lambda o: o[0].tolist())
    # The overlap a candidate needs is smallest for the smallest set.
    needed = [-(-MIN_PERCENT * (n + size) // (100 + MIN_PERCENT)) for _, size, _ in others]
    found = []
    todo = [(0, len(others), 0, 0)]
    while todo:
        low, high, depth, overlap = todo.pop()
        rest = max(len(o[0]) for o in others[low:high]) - depth
        if overlap + min(rest, len(own) - overlap) < min(needed[low:high]):
            continue
        first, last = others[low][0], others[high - 1][0]
        length = min(len(first), len(last))
        apart = np.flatnonzero(first[depth:length] != last[depth:length])
        branch = depth + int(apart[0]) if len(apart) else length
        path = first[depth:branch]
        at = np.minimum(np.searchsorted(own, path), len(own) - 1)
        overlap += int(np.count_nonzero(own[at] == path))
        while low < high and len(others[low][0]) == branch:  # a list that ends here sorts before its extensions
            if similar(n, others[low][1], overlap):
                found.append(others[low][2])
            low += 1
        while low < high:
            token, to = others[low][0][branch], low + 1
            while to < high and others[to][0][branch] == token:
                to += 1
            todo.append((low, to, branch, overlap))
            low = to
    return found


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar. Each a is compared with prefix trees of its b's.

    The candidates of one a are spread over as many groups as their shingles fill trees.
    """
    sized = pairs.join(sets, pairs["b"] == sets["set_id"]).select("a", "b", "n", "tokens")
    trees = written(pairs.join(sets.select("set_id", F.size("tokens").alias("size")), F.col("b") == F.col("set_id"))
                    .groupBy("a").agg(F.expr(f"cast(sum(size) div {TREE_SHINGLES} + 1 as int)").alias("trees")), "trees")
    others = sized.join(trees, "a").select("a", F.expr("pmod(hash(b), trees)").alias("tree"), "b", "n", "tokens")
    owners = (trees.join(sets, trees["a"] == sets["set_id"])
              .select("a", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("tree"),
                      F.lit(None).cast("long").alias("b"), "n", "tokens"))
    grouped = owners.union(others).repartition("a", "tree").sortWithinPartitions("a", "tree", F.col("b").asc_nulls_first())

    def compare(batches):
        owner, waiting, held = None, [], 0

        def links():
            nonlocal held
            found = walk_tree(owner[1], owner[2], waiting) if waiting else []
            waiting.clear()
            held = 0
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([owner[0]] * len(found), pa.int64()),
                                                  pa.array(found, pa.int64())], ["a", "b"])

        for batch in batches:
            a, b, n = (batch.column(i).to_pylist() for i in (0, 2, 3))
            lists = batch.column(4)
            offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            for i in range(len(a)):
                tokens = values[offsets[i] : offsets[i + 1]].copy()
                if b[i] is None:
                    yield from links()
                    owner = (a[i], tokens, n[i])
                else:
                    waiting.append((tokens, n[i], b[i]))
                    held += len(tokens)
                    if held > TREE_SHINGLES:
                        yield from links()
        if owner:
            yield from links()

    return grouped.mapInArrow(compare, "a long, b long")


def _open_buckets(buckets: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Rows of rare shingles that join different groups still, with their group as ``label``."""
    rows = buckets.withColumn("label", F.col("set_id")) if labels is None else buckets.join(
        labels, buckets["set_id"] == labels["node"], "left").select(
        *buckets.columns, F.coalesce("component", "set_id").alias("label"))
    leaders = (rows.groupBy("token").agg(F.min(F.struct("own_share", "set_id", "label", "n", "most")).alias("leader"),
                                         F.min("label").alias("first"), F.max("label").alias("last"))
               .where("first != last").select("token", "leader"))
    return rows.join(leaders, "token")


def _with_leaders(rows: DataFrame) -> DataFrame:
    """For each class, the leader it shares most rare shingles with."""
    met = (rows.where("label != leader.label and leader.n <= most and n <= leader.most")
           .groupBy(F.col("set_id").alias("b"), F.col("leader.set_id").alias("a")).agg(F.count("*").alias("shared")))
    return met.groupBy("b").agg(F.max(F.struct("shared", "a")).alias("best")).select("best.a", "b")


def _all_candidates(rows: DataFrame) -> DataFrame:
    """All pairs of different groups whose sizes and shared shingles allow a link.

    The smaller class of a pair must allow a partner of its own size or more. The larger one is entered
    under each size it allows, in bands of two percent, so edited copies don't meet each other in vain.
    """
    band = lambda size: F.floor(F.log(size) * 50)
    columns = ("set_id", "n", "most", "label")
    named = lambda s: [F.col(c).alias(f"{c}_{s}") for c in columns]
    small = rows.where("most >= n").select("token", band(F.col("n")).alias("band"), *named("a"))
    large = rows.where(f"most >= {_LEAST}").select("token", F.explode(F.sequence(
        band(F.expr(_LEAST)), band(F.least("n", "most")))).alias("band"), *named("b"))
    fits = "label_a != label_b and n_a <= n_b and n_b <= most_a and n_a <= most_b"
    return small.join(large, ["token", "band"]).where(fits).select(
        F.least("set_id_a", "set_id_b").alias("a"), F.greatest("set_id_a", "set_id_b").alias("b")).distinct()


def set_components(sets: DataFrame) -> DataFrame:
    """node and component of the classes that similarity links to others."""
    # A class whose rarest shingles are its own has fewer left to look partners up by.
    rare = f"(n - {_LEAST} + 1 - (n - size(tokens)))"
    # An original has no shingles of its own, while each of its edited copies has; so it leads.
    own_share = ((F.col("n") - F.size("tokens")) / F.col("n")).alias("own_share")
    begin = f"cast(size(tokens) - {rare} as int)"
    looked_up = sets.select("set_id", "n", own_share, F.expr(begin).alias("begin"), F.posexplode(F.expr(
        f"slice(tokens, {begin} + 1, cast({rare} as int))")).alias("place", "token"))
    # Where a token is the rarest that two sets share, only it and more common ones can overlap. That bounds
    # the size of a partner.
    most = F.expr(f"(100 + {MIN_PERCENT}) * (begin + place + 1) div {MIN_PERCENT} - n").alias("most")
    buckets = written(looked_up.select("set_id", "n", "own_share", most, "token"), "rare-shingles")
    links = sets.select(F.col("set_id").alias("a"), F.col("set_id").alias("b")).limit(0)
    labels = None
    for attempt in range(LEADER_ROUNDS + 1):
        rows = _open_buckets(buckets, labels)
        pairs = written(_with_leaders(rows) if attempt < LEADER_ROUNDS else _all_candidates(rows), "candidates")
        links = links.union(written(linked(pairs, sets), "links"))
        labels = connected_components(links)
    return labels


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id of its group) of every row."""
    docs = docs.select("doc_id", "text")
    members = written(_memberships(docs), "shingle-classes")
    groups = set_components(ordered_sets(docs, members))
    classes = (members.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
               .join(groups, F.col("set_id") == F.col("node"), "left")
               .select("set_id", "least", F.coalesce("component", "set_id").alias("component")))
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(least, "component").select("set_id", "component_id")
    return members.join(named, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with the smallest doc_id of each group of similar documents; rows without an id stay."""
    copies = similar_documents(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def documents_by_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents across the whole corpus."""
    return similar_documents(table(spark, tables_dir, "documents"))
