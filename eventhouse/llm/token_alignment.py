"""Aligns two tokenizers on a corpus: which tokens of one stand for which tokens of the other, and how often.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the two are linked, and the
tokens up to there form a group. Of two linked tokens one is the end of the other, so all pairs that can ever be
linked follow from the vocabularies alone (fewer than their bytes together). A minimal perfect hash
numbers them, each task counts links in one dense vector, and the counts of all tasks are summed by pair. A second
pass aligns the documents again and looks up how common their links are in the whole corpus.

Defined results: a null or empty text has no tokens, and neither has one that a tokenizer doesn't give back byte
for byte; repeated rows each get their own, equal row; other columns are ignored.
"""

from __future__ import annotations

import os
from collections import defaultdict
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventhouse.llm.byte_tokens import ByteLevelTokenizer
from eventhouse.llm.common import built_once, map_batches, table, written
from eventhouse.llm.pair_index import KeyIndex
from eventhouse.llm.text import text_slices

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"
#: Tokens aligned at once, which bounds the working arrays; a longer document is worked on alone.
SLICE_TOKENS = 1 << 17


def piece_bytes(processor: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece of a sentencepiece model stands for."""
    return [bytes([int(piece[3:-1], 16)]) if processor.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(processor.id_to_piece, range(processor.get_piece_size())))]


class TokenizerPair:
    """Encodes texts both ways, with a space before them, as the second tokenizer adds by itself."""

    def __init__(self, files: tuple[str, bytes]):
        self.a = ByteLevelTokenizer(files[0])
        self.b = sentencepiece.SentencePieceProcessor(model_proto=files[1])
        self.a_tokens, self.b_tokens = self.a.tokens, piece_bytes(self.b)

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        none = np.zeros(0, dtype=np.int32)
        a_ids, b_ids = [], []
        for text, b in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1), strict=True):
            a = self.a.encode(" " + text, special_tokens=False).astype(np.int32) if text else none
            whole = (" " + text).encode() if text else b""
            same = all(b"".join(map(tokens.__getitem__, ids)) == whole
                       for tokens, ids in ((self.a_tokens, a.tolist()), (self.b_tokens, b)))
            a_ids.append(a if same else none)
            b_ids.append(np.array(b, dtype=np.int32) if same else none)
        return a_ids, b_ids


def linkable_pairs(a_tokens: list[bytes], b_tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens of which one is the end of the other."""
    pairs = set()
    for left, right, swapped in ((a_tokens, b_tokens, False), (b_tokens, a_tokens, True)):
        ids = defaultdict(list)
        for i, token in enumerate(right):
            if token:
                ids[token].append(i)
        for i, token in enumerate(left):
            for start in range(len(token)):
                pairs.update((j, i) if swapped else (i, j) for j in ids.get(token[start:], ()))
    a, b = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 2).T
    return a, b


def _digits(n: int) -> np.ndarray:
    """The decimal digits of the numbers below ``n``, with zero bytes after them and a free last column."""
    text = np.array([str(i).encode() for i in range(n)], dtype=f"S{len(str(n)) + 1}")
    return text.view(np.uint8).reshape(n, -1)


@dataclass
class Vocabularies:
    """What aligning needs of the two vocabularies: token sizes, the index of linkable pairs, and counts of links."""

    a_sizes: np.ndarray
    b_sizes: np.ndarray
    pairs: KeyIndex
    digits: np.ndarray
    counts: np.ndarray | None = None
    best: np.ndarray | None = None

    @classmethod
    def of(cls, pair: TokenizerPair) -> Vocabularies:
        a, b = linkable_pairs(pair.a_tokens, pair.b_tokens)
        return cls(*(np.array([len(t) for t in tokens]) for tokens in (pair.a_tokens, pair.b_tokens)),
                   KeyIndex(a * len(pair.b_tokens) + b), _digits(max(len(pair.a_tokens), len(pair.b_tokens))))

    def tokens_of_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod(self.pairs.keys.astype(np.int64), len(self.b_sizes))

    def with_counts(self, counts: np.ndarray) -> Vocabularies:
        _, b = self.tokens_of_pairs()
        highest = np.zeros(len(self.b_sizes), dtype=np.int64)
        np.maximum.at(highest, b, counts)
        return replace(self, counts=counts, best=counts == highest[b])


@dataclass
class Aligned:
    """Several documents' tokens, and the places of those that are linked, in order."""

    a: np.ndarray
    b: np.ndarray
    a_first: np.ndarray
    b_first: np.ndarray
    a_linked: np.ndarray
    b_linked: np.ndarray
    pairs: np.ndarray


def _aligned(batch: pa.RecordBatch, vocabularies: Vocabularies):
    """(first row, documents) for slices of a batch with columns a and b."""
    lists = [batch.column(batch.schema.get_field_index(name)) for name in ("a", "b")]
    offsets = [column.offsets.to_numpy() for column in lists]
    values = [column.values.to_numpy() for column in lists]
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(offsets[0], offsets[0][at] + SLICE_TOKENS, "right")) - 1)
        (a, a_first), (b, b_first) = ((v[o[at] : o[to]], o[at : to + 1] - o[at]) for v, o in zip(values, offsets))
        a_ends, b_ends = np.cumsum(vocabularies.a_sizes[a]), np.cumsum(vocabularies.b_sizes[b])
        edge = np.zeros((2, (a_ends[-1] if len(a) else 0) + 1), dtype=bool)
        edge[0, a_ends] = edge[1, b_ends] = True
        a_linked, b_linked = np.flatnonzero(edge[1, a_ends]), np.flatnonzero(edge[0, b_ends])
        codes = a[a_linked].astype(np.int64) * len(vocabularies.b_sizes) + b[b_linked]
        yield at, Aligned(a, b, a_first, b_first, a_linked, b_linked, vocabularies.pairs.find(codes))
        at = to


def _group_texts(docs: Aligned, digits: np.ndarray) -> pa.Array:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``."""
    a_group = np.searchsorted(docs.a_linked, np.arange(len(docs.a)))
    b_group = np.searchsorted(docs.b_linked, np.arange(len(docs.b)))
    a_before = np.concatenate(([0], docs.a_linked + 1))
    b_before = np.concatenate(([0], docs.b_linked + 1))
    out = np.empty((len(docs.a) + len(docs.b), digits.shape[1]), dtype=np.uint8)
    a_place = np.arange(len(docs.a)) + b_before[a_group]
    b_place = np.arange(len(docs.b)) + a_before[b_group + 1]
    for ids, place, linked, sign in ((docs.a, a_place, docs.a_linked, "|"), (docs.b, b_place, docs.b_linked, ";")):
        out[place] = digits[ids]
        out[place, -1] = ord(",")
        out[place[linked], -1] = ord(sign)
    first = docs.a_first + docs.b_first
    out[first[1:][np.diff(first) > 0] - 1, -1] = 0
    used = out != 0
    ends = np.concatenate(([0], np.cumsum(used.sum(axis=1))))[first].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(ends), pa.py_buffer(out[used]))


def _per_document(first: np.ndarray, places: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values``, which belong to sorted token ``places``, for each document."""
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[np.searchsorted(places, first)]
    return np.diff(sums)


def encoded_both_ways(docs: DataFrame, files: tuple[str, bytes]) -> DataFrame:
    """doc_id and the token ids a and b of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(files)  # two vocabularies

    def work(batch):
        pair = built_once(TokenizerPair, shared.value)
        for at, texts in text_slices(batch.column(1)):
            columns = []
            for ids in pair.encode(texts.to_pylist()):
                ends = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(ends, np.concatenate(ids)))
            yield [batch.column(0).slice(at, len(texts)), *columns]

    return map_batches(docs.select("doc_id", "text"),
                       f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, a array<int>, b array<int>", work)


def count_links(tokens: DataFrame, vocabularies: Vocabularies) -> np.ndarray:
    """How many links of the corpus join each linkable pair.

    Each task counts in a dense vector, and the pairs that it has seen are then summed. What reaches the driver has
    at most one row a linkable pair.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(vocabularies)
    n = len(vocabularies.pairs.keys)

    def count(batches):
        total = np.zeros(n, dtype=np.int64)
        for batch in batches:
            for _, docs in _aligned(batch, shared.value):
                total += np.bincount(docs.pairs, minlength=n)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "links"])

    sums = (tokens.select("a", "b").mapInArrow(count, "pair long, links long")
            .groupBy("pair").agg(F.sum("links").alias("links")).toArrow())
    counts = np.zeros(n, dtype=np.int64)
    counts[sums["pair"].to_numpy()] = sums["links"].to_numpy()
    return counts


def _counted(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> tuple[DataFrame, Vocabularies]:
    files = (Path(byte_tokenizer).read_text("utf-8"), Path(piece_tokenizer).read_bytes())
    vocabularies = Vocabularies.of(TokenizerPair(files))
    tokens = written(encoded_both_ways(docs, files), "aligned-tokens")
    return tokens, vocabularies.with_counts(count_links(tokens, vocabularies))


def align_documents(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups (``a1,a2|b1;a3|b2,b3``) of every document.

    ``n_best`` counts links that no other token of the first tokenizer has more often with the same token of the
    second; ``count_sum`` adds up how often the corpus has each of the document's links.
    """
    tokens, vocabularies = _counted(docs, byte_tokenizer, piece_tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast(vocabularies)

    def work(batch):
        own = shared.value
        for at, docs in _aligned(batch, own):
            links = _per_document(docs.a_first, docs.a_linked, np.ones(len(docs.a_linked)))
            yield [batch.column(0).slice(at, len(links)), np.diff(docs.a_first), np.diff(docs.b_first), links, links,
                   _per_document(docs.a_first, docs.a_linked, own.best[docs.pairs]),
                   _per_document(docs.a_first, docs.a_linked, own.counts[docs.pairs]), _group_texts(docs, own.digits)]

    return map_batches(tokens, f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, "
                               "n_groups long, n_links long, n_best long, count_sum long, groups string", work)


def token_translations(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """a, b, links and best: how often each pair of tokens is linked, for moving embeddings between vocabularies."""
    _, vocabularies = _counted(docs, byte_tokenizer, piece_tokenizer)
    a, b = vocabularies.tokens_of_pairs()
    some = vocabularies.counts > 0
    return docs.sparkSession.createDataFrame(pa.table({
        "a": a[some], "b": b[some], "links": vocabularies.counts[some], "best": vocabularies.best[some]}))


def documents_aligned(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How well two tokenizers' tokens match in each document, with a digest of the groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_documents(table(spark, tables_dir, "documents"), os.path.join(folder, BYTE_TOKENIZER_FILE),
                              os.path.join(folder, PIECE_TOKENIZER_FILE))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
