"""Quality rules: simple text rules, and an isolation forest over their statistics.

The forest cuts the space of rule statistics at random. A document that few cuts separate from the
good documents is anomalous. How short a path is too short is set on labelled rows that pass the base
rules, so that the forest loses at most a chosen share of the good documents it decides on.

Defined results: a null or empty text has no words and fails the base rules; repeated rows each get
their own, equal row; without labelled good rows only the base rules decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventhouse.llm import text as X
from eventhouse.llm.common import map_batches, table, with_text_columns, written

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")
STATISTICS_DDL = ", ".join(f"{c} long" for c in STATISTICS)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

TREES, SAMPLE, DEPTH = 100, 256, 8
#: Share of the labelled good documents passing the base rules that the calibrated threshold may reject.
MAX_GOOD_LOSS = 0.002
#: Path lengths are compared in steps of this size when the threshold is set.
PATH_STEP = 0.02


def _marks(characters: str) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(characters.encode())] = True
    return out


_SYMBOLS = _marks("#*$%&|<>")
_CAPITALS = _marks("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_MARKS = _marks("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[bounds])


def _own_keys(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal hashes of one text."""
    return X.mix(hashes + X.mix(owner.astype(np.uint64) + np.uint64(1)))


def _statistics(texts: pa.Array) -> list[np.ndarray]:
    w = X.words_of(texts)
    n = len(texts)
    owner = np.repeat(np.arange(n), np.diff(w.first))
    inside = np.zeros(len(w.data) + 1, dtype=np.int8)
    inside[w.starts] += 1
    inside[w.ends] -= 1
    # Two words of neighbouring texts can touch; then their marks cancel out, as they should.
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    points = inside & ((w.data & 0xC0) != 0x80)

    # Lines with a word, and how many of them equal an earlier one of the same text.
    breaks = np.flatnonzero(w.data == ord("\n"))
    line_starts = np.unique(np.concatenate((w.text_bytes[:-1], breaks + 1)))
    line_starts = line_starts[line_starts < len(w.data)]
    line_ends = np.append(line_starts[1:], len(w.data))
    line_ends = line_ends - (w.data[line_ends - 1] == ord("\n")) if len(line_ends) else line_ends
    full = np.searchsorted(w.starts, line_starts) < np.searchsorted(w.starts, line_ends)
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_owner = np.searchsorted(w.text_bytes, line_starts, "right") - 1
    lines = np.bincount(line_owner, minlength=n)
    keys = _own_keys(X.span_hashes(w.data, line_starts, line_ends), line_owner)
    distinct = np.bincount(line_owner[np.unique(keys, return_index=True)[1]], minlength=n)

    # Words in windows that the same text has twice or more.
    repeats = np.zeros(n, dtype=np.int64)
    windows = X.window_hashes(w.hashes, REPEAT_WINDOW)
    whole = np.flatnonzero(owner[: len(windows)] == owner[REPEAT_WINDOW - 1 :][: len(windows)])
    if len(whole):
        keys = _own_keys(windows[whole], owner[whole])
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        repeated = whole[counts[inverse] > 1]
        repeats = np.bincount(owner[X.covered(repeated, REPEAT_WINDOW, len(w.hashes))], minlength=n)
    return [np.diff(w.first), _per_text(points, w.text_bytes), _per_text(_SYMBOLS[w.data], w.text_bytes),
            lines - distinct, repeats, lines, _per_text(_CAPITALS[w.data], w.text_bytes),
            _per_text(_MARKS[w.data], w.text_bytes)]


def rule_statistics(texts: pa.Array) -> list[np.ndarray]:
    """The columns STATISTICS of whole texts."""
    parts = [_statistics(part) for _, part in X.text_slices(texts)]
    return [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * len(STATISTICS)


def features(statistics: list[np.ndarray]) -> np.ndarray:
    """Ratios that don't depend on a text's length, one row per text."""
    words, chars, symbols, dup_lines, repeats, lines, capitals, marks = (np.asarray(s, float) for s in statistics)
    per_word, per_char = np.maximum(words, 1), np.maximum(chars, 1)
    return np.column_stack([chars / per_word, symbols / per_word, dup_lines / np.maximum(lines, 1),
                            repeats / per_word, capitals / per_char, marks / per_char])


def _expected_path(n: int) -> float:
    """Mean path length of an unsuccessful search in a random binary tree of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


@dataclass
class Forest:
    """Trees in heap order: node k has children 2k + 1 and 2k + 2; a feature of -1 marks a leaf."""

    feature: np.ndarray
    cut: np.ndarray
    path: np.ndarray
    shortest: float = 0.0

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, cut, path in zip(self.feature, self.cut, self.path, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(DEPTH):
                f = feature[node]
                node = np.where(f < 0, node, 2 * node + 1 + (rows[every, f] >= cut[node]))
            total += path[node]
        return total / len(self.feature)


def grow_forest(rows: np.ndarray, lowest: np.ndarray, highest: np.ndarray, seed: int = 7) -> Forest:
    """Random trees over samples of ``rows``; cuts fall anywhere in a node's cell, also beyond its rows.

    The first cell spans ``lowest`` to ``highest``, so that rows unlike the sample soon reach an empty cell.
    """
    rng = np.random.default_rng(seed)
    size = 2 ** (DEPTH + 1) - 1
    feature, cut, path = np.full((TREES, size), -1), np.zeros((TREES, size)), np.zeros((TREES, size))
    for t in range(TREES):
        sample = rows[rng.permutation(len(rows))[:SAMPLE]]
        todo = [(0, 0, sample, lowest, highest)]
        while todo:
            node, depth, own, low, high = todo.pop()
            path[t, node] = depth + _expected_path(len(own))
            wide = np.flatnonzero(high > low)
            if depth == DEPTH or len(own) == 0 or not len(wide):
                continue
            f = rng.choice(wide)
            at = rng.uniform(low[f], high[f])
            feature[t, node], cut[t, node] = f, at
            left_high, right_low = high.copy(), low.copy()
            left_high[f] = right_low[f] = at
            right = own[:, f] >= at
            todo += [(2 * node + 1, depth + 1, own[~right], low, left_high),
                     (2 * node + 2, depth + 1, own[right], right_low, high)]
    return Forest(feature, cut, path)


def fit(statistics: DataFrame, labels: DataFrame, max_good_loss: float = MAX_GOOD_LOSS) -> Forest | None:
    """A forest grown on labelled good documents, with the threshold set on labelled ones that pass the base rules.

    ``statistics`` has doc_id and STATISTICS, ``labels`` doc_id and quality (1 is good). The trees see
    at most TREES * SAMPLE good rows, picked by a hash of the id; the threshold uses every labelled row that
    passes the base rules, as the others are rejected whatever their path.
    """
    good = labels.where("doc_id is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    rows = statistics.join(good.where("good is not null"), "doc_id")
    # A limit on the hash first, so that the tasks send the driver little more than the sample.
    share = min(1.0, 1.2 * TREES * SAMPLE / max(1, rows.where("good").count()))
    low = F.xxhash64("doc_id") <= min(2**63 - 1, int(share * 2**64) - 2**63)
    picked = (rows.where("good").where(low).orderBy(F.xxhash64("doc_id"), *STATISTICS).limit(TREES * SAMPLE)
              .select(*STATISTICS).toPandas())
    if picked.empty:
        return None
    own = features([picked[c].to_numpy() for c in STATISTICS])
    forest = grow_forest(own, np.zeros(own.shape[1]), np.maximum(own.max(axis=0) * 1.5, 1.0))
    steps = {(r.good, r.step): r.n for r in
             with_paths(rows.where(~base_failed()), forest).groupBy("row.good", F.floor(F.col("path") / PATH_STEP).alias("step"))
             .agg(F.count("*").alias("n")).collect()}  # one row per step of the path length
    allowed = max_good_loss * sum(n for (is_good, _), n in steps.items() if is_good)
    forest.shortest = 0.0
    lost = 0
    for step in sorted({s for _, s in steps}):
        lost += steps.get((True, step), 0)
        if lost > allowed:
            break
        forest.shortest = (step + 1) * PATH_STEP
    return forest


def with_paths(rows: DataFrame, forest: Forest) -> DataFrame:
    """Each row as struct ``row`` beside its mean path length."""
    from pyspark.sql import types as T

    packed = rows.select(F.struct("*").alias("row"), *STATISTICS)
    ddl = T.StructType([packed.schema["row"], T.StructField("path", T.DoubleType())])

    def run(batches):
        for b in batches:
            found = features([b.column(i + 1).to_numpy(zero_copy_only=False) for i in range(len(STATISTICS))])
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(forest.path_lengths(found))], ["row", "path"])

    return packed.mapInArrow(run, ddl)


def base_failed():
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def document_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id and STATISTICS of every whole text."""
    docs = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    return map_batches(docs, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {STATISTICS_DDL}",
                       lambda batch: [[batch.column(0), *rule_statistics(batch.column(1))]])


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rule statistics of every document with base_failed, path (mean path length) and kept."""
    statistics = written(document_statistics(docs), "rule-statistics")
    forest = fit(statistics, labels)
    if forest is None:
        judged = statistics.withColumn("path", F.lit(None).cast("double"))
    else:
        judged = with_paths(statistics, forest).select("row.*", "path")
    long_enough = F.coalesce(F.col("path") >= (forest.shortest if forest else 0.0), F.lit(True))
    return judged.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & long_enough)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns."""
    forest = fit(written(document_statistics(docs), "rule-statistics"), labels)

    def kept(texts: pa.Array) -> list:
        found = rule_statistics(texts)
        words, repeats = found[0], found[4]
        good = (words >= MIN_WORDS) & (100 * repeats <= MAX_REPEAT_PERCENT * words)
        return [pa.array(good & (forest.path_lengths(features(found)) >= forest.shortest) if forest else good)]

    return with_text_columns(docs, "text", "kept boolean", kept).where("kept").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are fit for training, and the rule statistics behind each verdict."""
    judged = judge(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "path")
