"""Removes passages of WINDOW words or more that already stand earlier in the corpus.

1. Each window of words is known by its minimizer, the smallest hash among the short word groups in it.
   Equal windows have equal minimizers, so only stretches around repeated minimizers can repeat.
2. These stretches are dealt out by minimizer, equal ones once. Each task builds FM-indexes over its
   share and streams the stretches through them to find, for every window, its earliest occurrence.
3. Every document loses the words that later occurrences cover.

Windows are judged on the input, not on what is left. Defined results: earlier means a smaller doc_id
(null first), then a smaller hash of the row, then an earlier start; rows with equal doc_id and text are
one document and get the same result; a null text has no words; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventhouse.llm import text as X
from eventhouse.llm.common import map_batches, table, written, written_to
from eventhouse.llm.fm_index import WindowIndex
from eventhouse.session import new_folder
from eventhouse.sources.files import remove_folder

WINDOW = 20
GROUP_WORDS = 5
#: Words of an index; a task builds as many indexes as its share needs.
INDEX_WORDS = 400_000

#: Windows that can share one minimizer occurrence.
_SPAN = WINDOW - GROUP_WORDS + 1


def minimizers(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same minimizer: its hash, the first window, and how many windows."""
    groups = X.window_hashes(hashes, GROUP_WORDS)
    if len(groups) < _SPAN:
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none, none
    place = np.argmin(np.lib.stride_tricks.sliding_window_view(groups, _SPAN), axis=1) + np.arange(len(groups) - _SPAN + 1)
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    return groups[place[first]], first, np.diff(np.append(first, len(place)))


def _texts(batch: pa.RecordBatch, column: int):
    """(row, words, word hashes' slice) of each text of a batch."""
    for at, part in X.text_slices(batch.column(column)):
        words = X.words_of(part)
        for i in range(len(part)):
            yield at + i, words, words.of(i)


def _minimizer_rows(docs: DataFrame) -> DataFrame:
    """key and minimizer, a row for each run."""
    def work(batch):
        keys = batch.column(0).to_numpy()
        found = [(row, minimizers(words.hashes[own])[0]) for row, words, own in _texts(batch, 1)]
        yield [np.repeat(keys[[r for r, _ in found]], [len(m) for _, m in found]),
               np.concatenate([m for _, m in found]).view(np.int64)]

    return map_batches(docs.select("key", "text"), "key long, minimizer long", work)


def _segments(docs: DataFrame) -> DataFrame:
    """The stretch of text around each repeated minimizer; ``docs`` has them as array ``repeated``."""
    def work(batch):
        keys, ids = batch.column(0), batch.column(1)
        repeated = batch.column(3)
        rows, runs, starts, counts, texts = [], [], [], [], []
        for row, words, own in _texts(batch, 2):
            run, first, n = minimizers(words.hashes[own])
            hit = np.isin(run, np.asarray(repeated[row].values).view(np.uint64))
            begins, ends = words.starts[own], words.ends[own]
            for m, f, c in zip(run[hit].view(np.int64).tolist(), first[hit].tolist(), n[hit].tolist(), strict=True):
                rows.append(row)
                runs.append(m)
                starts.append(f)
                counts.append(c)
                texts.append(b" ".join(words.data[begins[f] : ends[f + c + WINDOW - 2]].tobytes().split()))
        at = pa.array(rows, pa.int64())
        yield [keys.take(at), ids.take(at), pa.array(runs, pa.int64()), pa.array(starts, pa.int64()),
               pa.array(counts, pa.int32()), pa.array(texts, pa.binary())]

    return map_batches(docs.select("key", "doc_id", "text", "repeated"),
                       "key long, doc_id long, minimizer long, start long, windows int, words binary", work)


def _found_elsewhere(segments: list[tuple]) -> list[int]:
    """For (doc_id, key, start, words): a bit for each window that another place has earlier."""
    words = X.words_of(pa.array([s[3] for s in segments], pa.large_binary()).view(pa.large_string()))
    numbers = np.unique(words.hashes, return_inverse=True)[1] + 1
    lengths = np.diff(words.first)
    index = WindowIndex(numbers, lengths, WINDOW)
    documents = {d: i for i, d in enumerate(sorted({s[:2] for s in segments}))}
    base = np.array([(documents[s[:2]] << 32) + s[2] for s in segments], dtype=np.int64)
    offset = np.concatenate([np.arange(n + 1) for n in lengths])
    order = np.repeat(base, lengths + 1) + offset
    at, least = index.earliest(order)
    late = at[least != order[at]]
    masks = np.zeros(len(segments), dtype=np.int64)
    np.bitwise_or.at(masks, np.repeat(np.arange(len(segments)), lengths + 1)[late], 1 << offset[late])
    return masks.tolist()


def _search(distinct: DataFrame) -> DataFrame:
    """segment, first and elsewhere (a bit for each window) for all distinct segments, index by index."""
    shares = distinct.repartition("minimizer").sortWithinPartitions("minimizer")

    def search(batches):
        ids, places, segments, held, last = [], [], [], 0, None

        def results():
            masks = _found_elsewhere(segments)
            doc_id, key, start = (pa.array(c, pa.int64()) for c in zip(*places, strict=True))
            first = pa.StructArray.from_arrays([doc_id, key, start], ["doc_id", "key", "start"])
            out = pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), first, pa.array(masks, pa.int32())],
                                             ["segment", "first", "elsewhere"])
            ids.clear()
            places.clear()
            segments.clear()
            return out

        for batch in batches:
            for minimizer, segment, doc_id, key, start, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held > INDEX_WORDS and minimizer != last:  # equal windows stay in one index
                    yield results()
                    held = 0
                segments.append((-(1 << 63) if doc_id is None else doc_id, key, start, words))
                ids.append(segment)
                places.append((doc_id, key, start))
                held += words.count(b" ") + 1
                last = minimizer
        if segments:
            yield results()

    return shares.select("minimizer", "segment", "first.doc_id", "first.key", "first.start", "words").mapInArrow(
        search, "segment long, first struct<doc_id: long, key: long, start: long>, elsewhere int")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """key, and as ``repeats`` the runs of windows (start, bits) that stand earlier elsewhere.

    ``docs`` has key, doc_id and text.
    """
    rows = _minimizer_rows(docs)
    shared = rows.groupBy("minimizer").agg(F.count("*").alias("n")).where("n > 1").select("minimizer")
    repeated = written(rows.join(shared, "minimizer").groupBy("key").agg(F.collect_set("minimizer").alias("repeated")),
                       "repeated-minimizers")
    segments = _segments(docs.join(repeated, "key")).withColumn("segment", F.xxhash64("minimizer", "words"))
    place = F.struct("doc_id", "key", "start")
    folder = new_folder(docs.sparkSession, "segments")
    distinct = written_to(folder, segments.groupBy("minimizer", "segment").agg(
        F.min(place).alias("first"), F.first("words").alias("words")))
    searched = written(_search(distinct), "window-matches")
    remove_folder(docs.sparkSession, folder)  # as large as the corpus, and not needed any more
    # The first occurrence of a stretch loses what other stretches have earlier; its copies lose everything.
    bits = F.when(place.eqNullSafe(F.col("first")), F.col("elsewhere")).otherwise(F.expr("shiftleft(1, windows) - 1"))
    return (segments.drop("words").join(searched, "segment").select("key", "start", bits.alias("bits")).where("bits != 0")
            .distinct().groupBy("key").agg(F.collect_list(F.struct("start", "bits")).alias("repeats")))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text (the words that stay, joined by spaces) of every row."""
    docs = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")

    def work(batch):
        repeats = batch.column(2)
        kept, counts, removed = [], [], []
        for at, part in X.text_slices(batch.column(1)):
            for i, text in enumerate(part.cast(pa.large_binary()).to_pylist(), at):
                words = text.split()
                counts.append(len(words))
                if repeats[i].is_valid:
                    starts = [r["start"] + b for r in repeats[i].as_py() for b in range(_SPAN) if r["bits"] >> b & 1]
                    gone = X.covered(np.array(starts), WINDOW, len(words))
                    words = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
        yield [batch.column(0), pa.array(counts), pa.array(removed), pa.array(kept, pa.string())]

    joined = docs.join(repeated_windows(docs), "key", "left").select("doc_id", "text", "repeats")
    return map_batches(joined, "doc_id long, n_words long, n_removed long, kept_text string", work)


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages, and a digest of the words that stay."""
    kept = remove_repeated_passages(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
