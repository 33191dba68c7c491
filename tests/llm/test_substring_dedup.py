import random
import re

import numpy as np
import pytest

from eventhouse.llm import substring_dedup
from eventhouse.llm.fm_index import WindowIndex


def plain_removal(rows, size=20):
    first, out = {}, {}
    for doc_id, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if first.setdefault(window, (doc_id, i)) != (doc_id, i):
                gone.update(range(i, i + size))
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.mark.parametrize("index_words", [400_000, 50])
def test_removal_equals_checking_every_window(spark, monkeypatch, index_words):
    monkeypatch.setattr(substring_dedup, "INDEX_WORDS", index_words)
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.randrange(1, 5)))
    passages = [[word() for _ in range(rng.randrange(15, 60))] for _ in range(8)]
    texts = [None, "", "a " * 19, "a " * 20, "a " * 21, "a b " * 300, "x\n" * 45]
    for _ in range(80):
        words = []
        for _ in range(rng.randrange(5)):
            words += [word() for _ in range(rng.randrange(25))] + rng.choice(passages)[rng.randrange(4) :]
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    texts += texts[20:30]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_words int")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text)
           for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert got == plain_removal(rows)


def test_odd_rows(spark):
    text = " ".join(map(str, range(25)))
    rows = [(7, text), (7, text), (None, text), (8, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in substring_dedup.remove_repeated_passages(docs).collect())
    assert got == [(0, 0), (7, 25), (7, 25), (8, 0)]
    assert substring_dedup.remove_repeated_passages(docs.where("false")).count() == 0


def test_index_finds_every_window():
    rng = np.random.default_rng(3)
    for size in (2, 3, 5, 20):
        lengths = rng.integers(size, size + 9, 30)
        words = rng.integers(1, 3, lengths.sum())
        index = WindowIndex(words, lengths, size)
        at, row = index.matches()
        assert len(at) == (lengths - size + 1).sum()
        for a, r in zip(at, row, strict=True):
            found = index.positions[r]
            assert (index.text[found : found + size] == index.text[a : a + size]).all()
            if r:
                before = index.positions[r - 1]
                assert tuple(index.text[before : before + size]) < tuple(index.text[a : a + size])
