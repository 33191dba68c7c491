"""Packs tokenized documents into as few training sequences of a fixed length as possible.

1. Every document is encoded once, ended by an end-of-text id and, if longer than a sequence, cut into pieces of
   a whole sequence each; only its first piece may be shorter. Pieces are numbered per task and length.
2. A plan made from the number of pieces of each length (:mod:`eventhouse.llm.packing_plan`) says how many
   sequences have which layout.
3. The n-th piece of a length takes the n-th place that the plan has for that length. The plan is no larger than
   the sequences' length allows, so it's broadcast; pieces of a hot length are placed wherever they lie.

Defined results: a null or empty text is a document of the end-of-text id alone; repeated rows are packed once
each; other columns are ignored; no documents give no sequences.
"""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventhouse.llm.byte_tokens import ByteLevelTokenizer
from eventhouse.llm.common import built_once, table, written
from eventhouse.llm.packing_plan import Layout, packing_plan
from eventhouse.llm.text import text_slices

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0


def piece_bounds(tokens: int, capacity: int) -> list[int]:
    """Where the pieces of a document begin, and its end; all but the first are ``capacity`` long."""
    return [0, *range((tokens - 1) % capacity + 1, tokens + 1, capacity)]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """A row for each piece: doc_id, piece, start, length, ids, their CRC-32, task, and nth of its length in the task."""
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))  # one vocabulary
    docs = docs.select("doc_id", "text")
    end = np.array([end_id], dtype="<u4")

    def cut(batches):
        tokenizer = built_once(ByteLevelTokenizer, shared.value)
        task, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                ids, rows = [], []
                for i, text in enumerate(texts.to_pylist(), at):
                    own = np.concatenate((tokenizer.encode(text).astype("<u4"), end))
                    ids.append(own)
                    bounds = piece_bounds(len(own), capacity)
                    for piece, (start, stop) in enumerate(zip(bounds, bounds[1:])):
                        length = stop - start
                        rows.append((i, piece, start, length, zlib.crc32(own[start:stop]), seen[length]))
                        seen[length] += 1
                i, piece, start, length, crc, nth = zip(*rows, strict=True)
                ends = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(i)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.ListArray.from_arrays(ends, np.concatenate(ids).view("<i4")),
                     pa.array(crc, pa.int64()), pa.array([task] * len(rows), pa.int32()), pa.array(nth, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids", "ids_crc32", "task", "nth"])

    return docs.mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, "
                                "length long, ids array<int>, ids_crc32 long, task int, nth long")


class Places:
    """The places for pieces of each length, in order: by length and number, the sequence and the offset in it."""

    def __init__(self, plan: list[Layout], capacity: int):
        taken = np.zeros(capacity + 1, dtype=np.int64)
        rows, sequence = [], 0
        for layout in plan:
            offset = 0
            for length, count in zip(layout.lengths, layout.counts, strict=True):
                rows.append((length, taken[length], sequence, layout.copies, offset))
                taken[length] += layout.copies * count
                offset += length * count
            sequence += layout.copies
        self.rows = np.array(rows, dtype=np.int64).reshape(-1, 5)
        self.rows = self.rows[np.lexsort((self.rows[:, 1], self.rows[:, 0]))]
        self.keys = self._key(self.rows[:, 0], self.rows[:, 1])

    @staticmethod
    def _key(length: np.ndarray, nth: np.ndarray) -> np.ndarray:
        return length.astype(np.int64) << 44 | nth

    def find(self, length: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the ``nth`` piece of each ``length``, counted from 0."""
        _, first, sequence, copies, offset = self.rows[np.searchsorted(self.keys, self._key(length, nth), "right") - 1].T
        return sequence + (nth - first) % copies, offset + (nth - first) // copies * length


def packed_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS,
                  end_id: int = END_ID) -> DataFrame:
    """doc_id, piece, start, length, ids, ids_crc32, and the piece's place: sequence_id and offset."""
    pieces = written(token_pieces(docs, tokenizer_file, capacity, end_id), "token-pieces")
    per_task = written(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "piece-lengths")
    demand = np.zeros(capacity + 1, dtype=np.int64)
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # a row for each length
        demand[row.length] = row.n
    shared = docs.sparkSession.sparkContext.broadcast(Places(packing_plan(demand, capacity), capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        sequence, offset = shared.value.find(length.to_numpy(), nth.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (pieces.join(before, ["task", "length"]).withColumn("place", place("length", F.col("nth") + F.col("before")))
            .select("doc_id", "piece", "start", "length", "ids", "ids_crc32", "place.sequence_id", "place.offset"))


def training_sequences(packed: DataFrame) -> DataFrame:
    """sequence_id and ids: the sequences themselves, each put together from its pieces in order."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(pieces, lambda p: p["ids"])).alias("ids"))


def documents_packed(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = packed_pieces(table(spark, tables_dir, "documents"), os.path.join(folder, TOKENIZER_FILE))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
