import random
import re

import numpy as np
import pytest

from eventhouse.llm import ngram_join
from eventhouse.llm.components import connected_components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def plain_groups(rows):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return {(d, len(s), least[find(i)]) for i, ((d, _), s) in enumerate(zip(rows, sets, strict=True))}


def corpus(seed):
    """Chains of edits of a few texts, passages that many texts share, short and odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randrange(1, 7)))
    passage = [word() for _ in range(30)]
    texts = [None, "", " \n", "one", "ONE", "one two", "a b c d", "É b c d e", "é b c d e", "a b c d e f", "x " * 500]
    for _ in range(12):
        text = [word() for _ in range(rng.choice([6, 12, 40, 120]))]
        for _ in range(rng.randrange(1, 12)):
            text = list(text)
            for _ in range(rng.randrange(3)):
                text[rng.randrange(len(text))] = word()
            texts.append(" ".join(text + passage * rng.randrange(2)))
            if rng.random() < 0.2:
                texts.append(texts[-1].upper())
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("seed", "rounds", "tree"), [(1, 2, 1 << 20), (2, 0, 200), (3, 1, 50)])
def test_groups_equal_all_pairs(spark, monkeypatch, seed, rounds, tree):
    monkeypatch.setattr(ngram_join, "LEADER_ROUNDS", rounds)
    monkeypatch.setattr(ngram_join, "TREE_SHINGLES", tree)
    rows = corpus(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    got = {tuple(r) for r in ngram_join.similar_documents(docs).collect()}
    assert got == plain_groups(rows)


def test_one_document_of_each_group_stays(spark):
    text = "one two three four five six seven"
    rows = [(5, text, 1), (3, text, 2), (3, text, 3), (None, text, 4), (9, "other", 5), (10, None, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    kept = ngram_join.one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.n for r in kept.collect()) == [2, 3, 4, 5, 6]
    assert ngram_join.one_of_each_group(docs.where("false")).count() == 0


def test_tree_walk_equals_comparing_each():
    rng = random.Random(8)
    for _ in range(50):
        own = rng.sample(range(30), rng.randrange(1, 30))
        others = [sorted(rng.sample(range(30), rng.randrange(1, 30)), reverse=True) for _ in range(20)]
        found = ngram_join.walk_tree(np.array(own), len(own), [(np.array(o), len(o), i) for i, o in enumerate(others)])
        assert sorted(found) == [i for i, o in enumerate(others)
                                 if 100 * len(set(o) & set(own)) >= 80 * len(set(o) | set(own))]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90)], "a long, b long")
    got = {(r.node, r.component) for r in connected_components(links).collect()}
    assert got == {(i, 0) for i in range(1, 41)} | {(100, 90)}
