"""Unigram token counts without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece that ends at each character, and a
dynamic program carries only the best score and its number of pieces. Ties go to the piece that
starts first, as in the Viterbi search of unigram tokenizers, and characters that no piece covers
cost the lowest score less a fixed penalty and count as their bytes.

Words are split at white space and begin with a word mark, so each word is scored alone and equal
words are scored once per process. Defined results: a null or empty text has no words and no tokens;
repeated rows each get their own, equal row; other columns of the input are ignored.
"""

from __future__ import annotations

import math
import os

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from eventhouse.llm.common import built_once, map_batches, table
from eventhouse.llm.text import text_slices

WORD_MARK = "▁"
PIECE_FILE = "piece_bpe_32k.model"
#: How far an unknown character's score lies below the lowest score of the vocabulary.
UNKNOWN_PENALTY = 10.0
#: Counts of distinct words kept per process.
CACHE_SIZE = 1_000_000


def ranked_pieces(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece file with unigram scores.

    The file lists pieces from the most to the least frequent, so a piece's log-probability follows
    Zipf's law of its place. Bytes, controls and pieces with a word mark inside are left out.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    pieces = [p for p in pieces if WORD_MARK not in p[1:]]
    total = math.log(sum(1 / (k + 1) for k in range(len(pieces))))
    return [(p, -math.log(k + 1) - total) for k, p in enumerate(pieces)]


class Counter:
    """Counts the pieces of the best segmentation of words."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.cache: dict[bytes, int] = {}

    def word(self, word: str) -> int:
        text = WORD_MARK + word
        n = len(text)
        ending: list[list] = [[] for _ in range(n)]
        for end, match in self.automaton.iter(text):
            ending[end].append(match)  # longest first
        score, count = [0.0] * (n + 1), [0] * (n + 1)
        for end in range(n):
            best, pieces, single = -math.inf, 0, False
            for length, own in ending[end]:
                start = end + 1 - length
                single |= length == 1
                if own + score[start] > best:
                    best, pieces = own + score[start], count[start] + 1
            if not single and self.unknown + score[end] > best:
                best, pieces = self.unknown + score[end], count[end] + len(text[end].encode())
            score[end + 1], count[end + 1] = best, pieces
        return count[n]

    def text(self, text: bytes) -> tuple[int, int]:
        """Words and tokens of a UTF-8 text."""
        words = text.split()
        new = set(words).difference(self.cache)
        if len(self.cache) + len(new) > CACHE_SIZE:
            self.cache.clear()
            new = set(words)
        for word in new:
            self.cache[word] = self.word(word.decode())
        return len(words), sum(map(self.cache.__getitem__, words))


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Columns doc_id, n_words and n_tokens of every whole text, for a unigram vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)  # as large as the vocabulary
    docs = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))

    def work(batch: pa.RecordBatch):
        counter = built_once(Counter, shared.value)
        for at, texts in text_slices(batch.column(1)):
            counts = [counter.text(t) for t in texts.cast(pa.large_binary()).to_pylist()]
            yield [batch.column(0).slice(at, len(texts)), *zip(*counts, strict=True)]

    return map_batches(docs, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_tokens long",
                       work)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many unigram tokens each document takes, for budgeting a training mix."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(table(spark, tables_dir, "documents"), ranked_pieces(os.path.join(folder, PIECE_FILE)))
