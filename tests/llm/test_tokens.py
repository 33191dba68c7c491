import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from eventhouse.llm import byte_bpe, token_counts

# Made up for the test: odd spacing, contractions, several scripts, emoji, controls, long runs.
TEXTS = ["", " ", "It's  a test.\n\n  We'll see 12345 items!!", "añadió œuvre Größe привет 世界 🙂🙂", "\x00\x1f\x85\xa0 x",
         "aaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 30, "<unk> <|endoftext|> ▁▁", "tab\tand\r\nlines\n", "word " * 3000]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def random_texts(n=300):
    rng = random.Random(5)
    letters = "aeinorst  \n'é漢0., "
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(n)]


def test_byte_bpe_equals_tiktoken(spark, folder):
    path = os.path.join(folder, byte_bpe.RANK_FILE)
    tokens = byte_bpe.read_ranks(path)
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                            mergeable_ranks={t: r for r, t in enumerate(tokens)})
    texts = [None, *TEXTS, *random_texts(), TEXTS[2]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in byte_bpe.digest_documents(docs, path).collect()}
    whole = {r.doc_id: r for r in byte_bpe.encode_documents(docs, path).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = own.encode_ordinary(text or "")
        assert whole[i].ids == ids and bytes(whole[i].decoded) == (text or "").encode()
        assert tuple(got[i])[1:] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                                     hashlib.sha256((text or "").encode()).hexdigest())


def test_byte_bpe_on_no_rows_and_clashing_columns(spark, folder):
    path = os.path.join(folder, byte_bpe.RANK_FILE)
    docs = spark.createDataFrame([(1, "a b", 7, "x")], "doc_id long, text string, n_tokens int, ids_sha256 string")
    assert byte_bpe.digest_documents(docs, path).first().n_tokens == 2
    assert byte_bpe.digest_documents(docs.where("false"), path).count() == 0


def test_counts_equal_a_unigram_tokenizer(spark, folder):
    pieces = token_counts.ranked_pieces(os.path.join(folder, token_counts.PIECE_FILE))
    # Equal scores force the tie rule to decide.
    for vocabulary in (pieces, [(p, -1.0 - len(p) % 2) for p, _ in pieces]):
        every_byte = [(f"<0x{b:02X}>", -1000.0) for b in range(256)]
        lowest = min(s for _, s in vocabulary)
        reference = Tokenizer(models.Unigram([("<unk>", lowest), *vocabulary, *((b, lowest) for b, _ in every_byte)],
                                             unk_id=0, byte_fallback=True))
        reference.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(r"[\x20\x09-\x0D]+"), "removed"),
            pre_tokenizers.Metaspace(token_counts.WORD_MARK, prepend_scheme="always", split=False)])
        texts = [None, *(t for t in TEXTS if "▁" not in t and "<" not in t), *random_texts(), "naïve 漢字 🙂🙂x"]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, vocabulary).collect()}
        assert got == {i: len(reference.encode(t or "").ids) for i, t in enumerate(texts)}


def test_counts_on_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, n_tokens string")
    assert token_counts.count_tokens(docs, [("a", -1.0)]).count() == 0
