"""Finds documents that contain benchmark passages, also reworded ones.

Benchmark passages become TF-IDF vectors over their own vocabulary, weighted by how rare each term is in
the whole corpus. Randomised singular value decompositions, one task for each block of passages, give
latent spaces. Every stretch of every document is projected into them, and stretches whose cosine with a
passage is high become candidates. Short passages have spaces of their own for each length, with stretches of
that length at every word, so that neighbouring words can't hide an exact copy. A candidate counts when most of the passage's words appear in order,
or when fewer do but its last words, the answer, are there. Exact copies are also looked up by their rarest run of
words, so that a passage is found however many documents have it.

A block never has more passages than its space has dimensions, so projecting loses no passage. The corpus
is read once for term counts and once for each PASS_BLOCKS blocks.

Defined results: null and empty texts contain nothing; passages of fewer than MIN_WORDS words are not
looked for; repeated rows each get their own, equal result; other columns are ignored or kept as they are.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventhouse.llm import text as X
from eventhouse.llm.common import map_batches, table, with_text_columns

#: Longer benchmark items are looked for in parts of this many words.
PASSAGE_WORDS = 64
MIN_WORDS = 5
BLOCK_PASSAGES = 256
PASS_BLOCKS = 16

STRETCH_WORDS, STRETCH_STEP = 48, 16
#: Passages of fewer words are compared with stretches of just their length.
LONG_WORDS = 15
MIN_COSINE = 0.6
#: Terms below this weight, which over a third of all documents have, don't count, unless a passage has hardly others:
#: then it's looked for with this weight for each of them.
MIN_WEIGHT = 1.0
LEAST_RARE_SHARE = 0.25
#: Share of a passage's words, in order, that proves it; and the least share if the answer is there too.
SURE_SHARE, LEAST_SHARE = 0.75, 0.6
ANSWER_WORDS = 5


@dataclass
class Passage:
    item_id: int
    words: np.ndarray


@dataclass
class Space:
    """The latent space of one block: sorted terms, their weights and vectors, and the passages' vectors.

    Texts are compared with it in stretches of ``width`` words, one every ``step`` words.
    A stretch that comes close to any passage has at least the mass ``least_rare`` (a sum of squared
    weights) in terms of weight ``rare`` or more.
    """

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    passages: list[Passage]
    latent: np.ndarray
    rare: float
    least_rare: float
    width: int
    step: int


class ExactPassages:
    """Finds copies of passages, each by the run of MIN_WORDS words that it shares with the fewest others."""

    def __init__(self, passages: list[Passage]):
        runs = [X.window_hashes(p.words, MIN_WORDS) for p in passages]
        distinct, counts = np.unique(np.concatenate(runs), return_counts=True)
        places = [int(counts[np.searchsorted(distinct, own)].argmin()) for own in runs]
        anchors = np.array([own[at] for own, at in zip(runs, places, strict=True)])
        order = np.argsort(anchors, kind="stable")
        self.anchors = anchors[order]
        self.passages = [(passages[i], places[i]) for i in order.tolist()]

    def find(self, words: X.Words):
        """(text, passage, first word) of every copy."""
        runs = X.window_hashes(words.hashes, MIN_WORDS)
        low = np.searchsorted(self.anchors, runs)
        for at in np.flatnonzero(self.anchors[np.minimum(low, len(self.anchors) - 1)] == runs).tolist():
            text = int(np.searchsorted(words.first, at, "right")) - 1
            for i in range(int(low[at]), int(np.searchsorted(self.anchors, runs[at], "right"))):
                passage, place = self.passages[i]
                start, end = at - place, at - place + len(passage.words)
                if (words.first[text] <= start and end <= words.first[text + 1]
                        and np.array_equal(words.hashes[start:end], passage.words)):
                    yield text, passage, start


@dataclass
class Search:
    """What a pass over the corpus looks for."""

    spaces: list[Space]
    exact: ExactPassages


def _stretch_size(passage: Passage) -> tuple[int, int]:
    """Width and step of the stretches that a passage is compared with."""
    n = len(passage.words)
    return (n, 1) if n < LONG_WORDS else (STRETCH_WORDS, STRETCH_STEP)


def _passages(texts: pa.Array, ids: list) -> list[Passage]:
    found = []
    for at, part in X.text_slices(texts):
        words = X.words_of(part, lower=True)
        for i in range(len(part)):
            own = words.hashes[words.of(i)]
            parts = np.array_split(own, max(1, math.ceil(len(own) / PASSAGE_WORDS)))
            found += [Passage(ids[at + i], p) for p in parts if len(p) >= MIN_WORDS]
    return found


def _decompose(passages: list[Passage], idf: dict[int, float], seed: int = 3) -> Space:
    """Randomised SVD of the passages' TF-IDF rows: sketch the range, then decompose the small matrix."""
    terms = np.unique(np.concatenate([p.words for p in passages]))
    weights = np.array([idf[t] for t in terms.tolist()])
    rows = np.zeros((len(passages), len(terms)))
    for i, p in enumerate(passages):
        np.add.at(rows[i], np.searchsorted(terms, p.words), 1)
    rows *= weights
    rank = min(len(passages), len(terms))
    sketch = rows @ np.random.default_rng(seed).standard_normal((len(terms), rank))
    basis = np.linalg.qr(rows @ (rows.T @ sketch))[0]
    directions = np.linalg.svd(basis.T @ rows, full_matrices=False)[2].T
    latent = rows @ directions
    latent /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
    squares = (rows > 0) * weights**2
    squares = squares[squares.any(axis=1)]
    # Even with all common terms of a passage, a stretch needs some of its rare ones. The higher the border
    # between them, the fewer stretches qualify, as long as every passage still needs rare terms.
    for rare in np.linspace(weights.max(), 0, 50):
        needed = MIN_COSINE**2 * squares.sum(axis=1) - squares[:, weights < rare].sum(axis=1)
        if needed.min(initial=np.inf) > 0:
            break
    return Space(terms, weights.astype(np.float32), (directions * weights[:, None]).astype(np.float32), passages,
                 latent.astype(np.float32), float(rare), float(needed.min(initial=np.inf)), *_stretch_size(passages[0]))


def term_frequencies(docs: DataFrame, terms: np.ndarray) -> dict[int, int]:
    """In how many rows of the whole corpus each of the sorted ``terms`` occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)  # the vocabulary of PASS_BLOCKS blocks at most

    def count(batches):
        terms = shared.value
        total = np.zeros(len(terms), dtype=np.int64)
        for batch in batches:
            for _, part in X.text_slices(batch.column(0)):
                words = X.words_of(part, lower=True)
                place = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
                hit = np.flatnonzero(terms[place] == words.hashes)
                owner = np.searchsorted(words.first, hit, "right") - 1
                total += np.bincount(np.unique(owner * len(terms) + place[hit]) % len(terms), minlength=len(terms))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    counted = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = dict(zip(terms.tolist(), [0] * len(terms), strict=True))
    found.update((int(terms[r.term]), r.n) for r in counted.collect())
    return found


def latent_spaces(docs: DataFrame, benchmark: DataFrame):
    """Yields searches, for PASS_BLOCKS blocks of items at a time, that cover the whole benchmark."""
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    parts = F.ceil(F.size(F.split("text", r"\s+")) / F.lit(PASSAGE_WORDS))
    n_blocks = math.ceil(2 * (items.agg(F.sum(parts)).first()[0] or 0) / BLOCK_PASSAGES)
    blocked = items.withColumn("block", F.expr(f"pmod(xxhash64(item_id, text), {max(1, n_blocks)})"))
    n_docs = docs.count()
    for first in range(0, n_blocks, PASS_BLOCKS):
        own = blocked.where(F.col("block").between(first, first + PASS_BLOCKS - 1)).toArrow()
        passages = _passages(own.column("text"), own.column("item_id").to_pylist())
        if not passages:
            continue
        terms = np.unique(np.concatenate([p.words for p in passages]))
        idf = {t: math.log((1 + n_docs) / (1 + n)) for t, n in term_frequencies(docs, terms).items()}
        rare = {t: weight if weight >= MIN_WEIGHT else 0.0 for t, weight in idf.items()}
        raised = {t: max(weight, MIN_WEIGHT) for t, weight in idf.items()}
        sizes: dict[tuple, list[Passage]] = {}
        for p in passages:
            spread = sum(rare[t] > 0 for t in p.words.tolist()) < LEAST_RARE_SHARE * len(p.words)
            sizes.setdefault((spread, *_stretch_size(p)), []).append(p)
        groups = [(own[i : i + BLOCK_PASSAGES], raised if spread else rare) for (spread, *_), own in sizes.items()
                  for i in range(0, len(own), BLOCK_PASSAGES)]
        tasks = docs.sparkSession.createDataFrame(
            [(pickle.dumps((g, {t: weights[t] for p in g for t in p.words.tolist()})),) for g, weights in groups], "work binary")

        def decompose(frames):
            for frame in frames:
                yield pd.DataFrame({"space": [pickle.dumps(_decompose(*pickle.loads(w))) for w in frame["work"]]})

        spaces = tasks.repartition(len(groups)).mapInPandas(decompose, "space binary").collect()
        yield Search([pickle.loads(r.space) for r in spaces], ExactPassages(passages))


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, all of ``a`` at once in the bits of a number."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    state = full
    for word in b:
        if word in places:
            match = state & places[word]
            state = (state + match | state - match) & full
    return len(a) - state.bit_count()


def _verdict(passage: np.ndarray, region: np.ndarray) -> float:
    """The share of the passage's words in order, or 0 if they don't prove it."""
    own, near = passage.tolist(), region.tolist()
    share = common_subsequence(own, near) / len(own)
    if share >= SURE_SHARE:
        return share
    answer = own[-ANSWER_WORDS:]
    return share if share >= LEAST_SHARE and common_subsequence(answer, near) == len(answer) else 0.0


def _stretches(first: np.ndarray, width: int, every: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and end of overlapping stretches that cover all words of each text."""
    sizes = np.diff(first)
    counts = np.where(sizes < MIN_WORDS, 0, 1 + np.maximum(0, -(-(sizes - width) // every)))
    owner = np.repeat(np.arange(len(sizes)), counts)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = first[owner] + every * step
    return owner, starts, np.minimum(starts + width, first[owner + 1])


def _candidates(space: Space, words: X.Words):
    """(text, start, end, passage, cosine) of stretches that are close to a passage in the latent space."""
    place = np.minimum(np.searchsorted(space.terms, words.hashes), len(space.terms) - 1)
    known = np.flatnonzero((space.terms[place] == words.hashes) & (space.weights[place] > 0))
    terms = place[known]
    owner, starts, ends = _stretches(words.first, space.width, space.step)
    low, high = np.searchsorted(known, starts), np.searchsorted(known, ends)
    mass = np.concatenate(([0.0], np.cumsum(space.weights[terms] ** 2, dtype=np.float64)))
    mass = mass[high] - mass[low]
    rare = np.where(space.weights[terms] >= space.rare, space.weights[terms] ** 2, 0)
    rare = np.concatenate(([0.0], np.cumsum(rare, dtype=np.float64)))
    heavy = np.flatnonzero((rare[high] - rare[low] >= 0.999 * space.least_rare) & (high > low))
    for i in range(0, len(heavy), 250):  # bounds the working arrays
        k = heavy[i : i + 250]
        counts = high[k] - low[k]
        begins = np.cumsum(counts) - counts
        own = np.repeat(low[k] - begins, counts) + np.arange(counts.sum())
        sums = np.add.reduceat(space.vectors[terms[own]], begins, axis=0)
        cosines = sums @ space.latent.T / np.sqrt(mass[k])[:, None]
        for row, passage in zip(*np.nonzero(cosines >= MIN_COSINE), strict=True):
            yield int(owner[k[row]]), int(starts[k[row]]), int(ends[k[row]]), passage, float(cosines[row, passage])


def _find_in_texts(search: Search, texts: pa.Array):
    """For each text, its items with: share of words in order, cosine, and the first word of the stretch."""
    for _, part in X.text_slices(texts):
        words = X.words_of(part, lower=True)
        found: list[dict] = [{} for _ in range(len(part))]
        for text, passage, start in search.exact.find(words):
            best = (1.0, 1.0, int(start - words.first[text]))
            found[text][passage.item_id] = max(found[text].get(passage.item_id, best), best)
        for space in search.spaces:
            for text, start, end, i, cosine in _candidates(space, words):
                passage, first, last = space.passages[i], words.first[text], words.first[text + 1]
                reach = len(passage.words)
                share = _verdict(passage.words, words.hashes[max(first, start - reach) : min(last, end + reach)])
                if share:
                    best = (share, cosine, int(start - first))
                    found[text][passage.item_id] = max(found[text].get(passage.item_id, best), best)
        yield from found


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, share (of the passage's words in order), cosine and start (a word's place)."""
    found = None
    for search in latent_spaces(docs, benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(search)  # PASS_BLOCKS blocks of passages

        def work(batch, shared=shared):
            rows = [(i, item, *best) for i, found in enumerate(_find_in_texts(shared.value, batch.column(1)))
                    for item, best in found.items()]
            if rows:
                at, items, share, cosine, start = zip(*rows, strict=True)
                yield [batch.column(0).take(pa.array(at)), items, share, cosine, start]

        part = map_batches(docs.select("doc_id", "text"),
                           "doc_id long, item_id long, share double, cosine double, start long", work)
        found = part if found is None else found.union(part).groupBy("doc_id", "item_id").agg(
            F.max("share").alias("share"), F.max("cosine").alias("cosine"), F.min("start").alias("start"))
    return found if found is not None else docs.sparkSession.createDataFrame(
        [], "doc_id long, item_id long, share double, cosine double, start long")


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark passage, with all their columns."""
    kept = docs
    for search in latent_spaces(docs, benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(search)
        kept = with_text_columns(kept, "text", "clean boolean", lambda texts, shared=shared: [
            pa.array([not found for found in _find_in_texts(shared.value, texts)], pa.bool_())]
        ).where("clean").select("row.*")
    return kept


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents give away which benchmark items."""
    return find_benchmark_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
