"""Byte-level BPE through a sentencepiece model that is written straight from the rank file.

Every token of the vocabulary becomes a piece whose characters stand for its bytes, scored by
its negative rank, with identity normalisation. Merging the best-scored pair first is then the
same as merging the lowest rank first. Texts are cut by the split pattern, and each distinct
pre-token of a batch is encoded once; decoding looks the ids up in the inverse table.

Defined results: a null or empty text has no tokens and decodes to no bytes; repeated rows each
get their own, equal row; other columns of the input are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from eventhouse.llm.common import built_once, map_batches, table
from eventhouse.llm.text import text_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Bytes are written as the characters from here on, none of which is white space or a control.
BYTE_BASE = 0x100
#: Encoded pre-tokens kept per process; beyond so many, all but the vocabulary's own are dropped.
CACHE_SIZE = 100_000

_NORMAL, _UNKNOWN = 1, 2
_BPE = 2


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (``base64 rank`` a line) in rank order."""
    ranks = dict(line.split() for line in Path(path).read_bytes().splitlines() if line)
    tokens = sorted((int(rank), base64.b64decode(token)) for token, rank in ranks.items())
    if [r for r, _ in tokens] != list(range(len(tokens))):
        raise ValueError(f"the ranks of {path} are not 0 to {len(tokens) - 1}")
    return [t for _, t in tokens]


def to_characters(token: bytes) -> str:
    return "".join(chr(BYTE_BASE + b) for b in token)


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: integers as varints, floats as 32 bits, bytes with their length."""
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def model_bytes(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the tokens' ranks.

    An unknown piece follows the vocabulary, because the format requires one.
    """
    pieces = [_field(1, to_characters(t).encode()) + _field(2, float(-rank)) + _field(3, _NORMAL)
              for rank, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, _UNKNOWN))
    trainer = (_field(3, _BPE) + _field(4, len(pieces)) + _field(40, len(tokens))
               + b"".join(_field(n, (1 << 64) - 1) for n in (41, 42, 43)))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class Codec:
    """Encodes and decodes with one vocabulary; ids travel as little-endian 32-bit integers."""

    def __init__(self, vocabulary: tuple[list[bytes], str]):
        tokens, pattern = vocabulary
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(tokens))
        self.tokens = np.array(tokens, dtype=object)
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        for rank, token in enumerate(tokens):  # a pre-token that is a token is never merged from parts
            try:
                self.known[token.decode()] = struct.pack("<I", rank)
            except UnicodeDecodeError:
                pass
        self.cache = dict(self.known)

    def encode(self, texts: list[str]) -> list[bytes]:
        parts = [self.split(t) for t in texts]
        new = list(set().union(*parts).difference(self.cache))
        if len(self.cache) + len(new) > CACHE_SIZE + len(self.known):
            self.cache = dict(self.known)
            new = list(set().union(*parts).difference(self.cache))
        ids = self.processor.encode([to_characters(p.encode()) for p in new], num_threads=1) if new else []
        self.cache.update((p, np.asarray(i, dtype="<u4").tobytes()) for p, i in zip(new, ids, strict=True))
        return [b"".join(map(self.cache.__getitem__, p)) for p in parts]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(self.tokens[np.frombuffer(ids, dtype="<u4")].tolist())


def encode_documents(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text",
                     pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Columns doc_id, ids (array<int>) and decoded (binary), the round trip of every whole text."""
    return _per_text(docs, rank_file, id_column, text_column, pattern, "ids array<int>, decoded binary",
                     lambda ids, decoded: (np.frombuffer(ids, "<i4"), decoded))


def digest_documents(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text",
                     pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Columns doc_id, n_tokens, and the SHA-256 of the ids and of the bytes they decode to."""
    def digests(ids, decoded):
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()

    return _per_text(docs, rank_file, id_column, text_column, pattern,
                     "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _per_text(docs, rank_file, id_column, text_column, pattern, columns, result):
    shared = docs.sparkSession.sparkContext.broadcast((read_ranks(rank_file), pattern))  # as large as the vocabulary
    docs = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))

    def work(batch: pa.RecordBatch):
        own = built_once(Codec, shared.value)
        for at, texts in text_slices(batch.column(1)):
            rows = [result(ids, own.decode(ids)) for ids in own.encode(texts.to_pylist())]
            yield [batch.column(0).slice(at, len(texts)), *zip(*rows, strict=True)]

    return map_batches(docs, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {columns}", work)


def documents_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids and their decoded text for all documents, as digests that other tokenizers can be held against."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return digest_documents(table(spark, tables_dir, "documents"), os.path.join(folder, RANK_FILE))
