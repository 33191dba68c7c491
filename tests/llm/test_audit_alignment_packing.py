"""Filter interactions, tokenizer alignment and packing, each held against a plain version on small corpora."""

import math
import os
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from eventhouse.llm import filter_audit, packing, packing_plan, token_alignment
from eventhouse.llm.byte_tokens import ByteLevelTokenizer, byte_characters
from eventhouse.llm.pair_index import KeyIndex

LONG = " ".join(f"word{i} of a long text" for i in range(400))
# Made-up texts: short, repetitive, shouting, with signs, copied, empty, missing, in several scripts.
TEXTS = [LONG, LONG, "a a a a a a", "SHOUT", "price: $5 | #1", "", None, "", "naïve café — 東京 ½ ▁", "x <|endoftext|> <s> y",
         " two  spaces\n\tand tabs ", LONG + " more", "a\x00b", "SHOUT"]


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, ["en", "de", None][i % 3], "clash", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, failed string, length string").repartition(3)


def failed_filters(texts):
    seen, found = set(), []
    for text in (t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": text in seen}
        seen.add(text)
        found.append({name for name, fails in tests.items() if fails})
    return found


def test_filter_interactions_match_applying_every_order(spark, docs):
    labels = spark.createDataFrame([(0, 1, 0), (3, 1, 1), (6, 0, 1), (6, 0, None), (9, None, 1), (999, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    good, toxic = {0, 1}, {1, 2, 3}
    failed = failed_filters(TEXTS)
    expected = set()
    for part in ("en", "de", ""):
        members = [i for i in range(len(TEXTS)) if ["en", "de", ""][i % 3] == part]
        rows, share = [], Counter()
        for order in permutations("ABCDE"):
            alive = members
            for step, name in enumerate(order, 1):
                gone = [i for i in alive if name in failed[i]]
                alive = [i for i in alive if name not in failed[i]]
                share[name] += len(gone)
                rows.append((name, part, "".join(order), step, len(alive), len(gone),
                             sum(name in failed[i] for i in members) - len(gone),
                             sum(failed[i] == {name} for i in members), len(good & set(gone)), len(toxic & set(gone))))
        expected |= {(*row[1:], share[row[0]]) for row in rows}
    found = filter_audit.interactions(filter_audit.document_failures(docs, labels), "ABCDE").collect()
    assert len(found) == 3 * 600 and {tuple(r) for r in found} == expected
    nothing = filter_audit.document_failures(docs.limit(0), labels.limit(0))
    assert filter_audit.interactions(nothing, "ABCDE").count() == 0


def test_weights_of_edges_count_all_orders():
    reaching, leaving = filter_audit.path_counts(5)
    assert reaching[-1] == leaving[0] == math.factorial(5)
    assert all(reaching[s] * leaving[s] == math.factorial(s.bit_count()) ** 2 * math.comb(5, s.bit_count()) *
               math.factorial(5 - s.bit_count()) // math.comb(5, s.bit_count()) // math.factorial(s.bit_count())
               for s in range(32))


def test_byte_level_ids_equal_the_tokenizer_librarys(tokenizers):
    path = os.path.join(tokenizers, packing.TOKENIZER_FILE)
    own, other = ByteLevelTokenizer(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    texts = [t for t in TEXTS if t] + ["\n" * 1_000_000 + "a", " " * 300_000, "ab" * 50_000, "<|endoftext|><|endoftext|> a"]
    for special in (True, False):
        other.encode_special_tokens = not special
        for text in texts:
            assert own.encode(text, special).tolist() == other.encode(text, add_special_tokens=False).ids


def plain_alignment(texts, folder):
    a_model = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_TOKENIZER_FILE))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_TOKENIZER_FILE))
    byte_of, b_tokens = byte_characters(), token_alignment.piece_bytes(b_model)
    documents, counts = [], Counter()
    for text in texts:
        whole = f" {text}".encode() if text else b""
        sides = []
        if text:
            a = [(i, bytes(byte_of[c] for c in a_model.id_to_token(i)))
                 for i in a_model.encode(" " + text, add_special_tokens=False).ids]
            sides = [a, [(i, b_tokens[i]) for i in b_model.encode(text)]]
        if not sides or any(b"".join(t for _, t in side) != whole for side in sides):
            documents.append(None)
            continue
        ends = [dict(zip(np.cumsum([len(t) for _, t in side]).tolist(), [i for i, _ in side])) for side in sides]
        shared = sorted(ends[0].keys() & ends[1].keys())
        links = [(ends[0][e], ends[1][e]) for e in shared]
        groups = ";".join("|".join(",".join(str(i) for e, i in side.items() if low < e <= high) for side in ends)
                          for low, high in zip([0, *shared], shared))
        counts.update(links)
        documents.append((len(sides[0]), len(sides[1]), links, groups))
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(0,) * 6 + ("",) if d is None else
            (d[0], d[1], len(d[2]), len(d[2]), sum(counts[x] == highest[x[1]] for x in d[2]),
             sum(counts[x] for x in d[2]), d[3]) for d in documents], counts


def test_alignment_equals_a_plain_one(spark, docs, tokenizers, monkeypatch):
    monkeypatch.setattr(token_alignment, "SLICE_TOKENS", 50)
    files = [os.path.join(tokenizers, f) for f in (token_alignment.BYTE_TOKENIZER_FILE, token_alignment.PIECE_TOKENIZER_FILE)]
    expected, counts = plain_alignment(TEXTS, tokenizers)
    found = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_documents(docs, *files).collect()}
    assert found == {i * 3: row for i, row in enumerate(expected)}
    assert found[3 * 8] == (0,) * 6 + ("",)  # its literal U+2581 comes back as a space
    pairs = token_alignment.token_translations(docs, *files).collect()
    assert {(r.a, r.b): r.links for r in pairs} == counts
    assert token_alignment.align_documents(docs.limit(0), *files).count() == 0


def test_links_are_counted_by_one_python_process_a_task(docs, tokenizers, monkeypatch):
    """Going through an RDD would add a second one beside it, which an executor's memory has to hold as well."""
    def refuse(_):
        raise AssertionError("links are counted through an RDD")

    monkeypatch.setattr(type(docs), "rdd", property(refuse))
    files = [os.path.join(tokenizers, f) for f in (token_alignment.BYTE_TOKENIZER_FILE, token_alignment.PIECE_TOKENIZER_FILE)]
    _, counts = plain_alignment(TEXTS, tokenizers)
    _, vocabularies = token_alignment._counted(docs, *files)
    assert vocabularies.counts.sum() == sum(counts.values())


def test_key_index_is_minimal_and_refuses_unknown_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**62, 5000))
    index = KeyIndex(keys)
    assert sorted(index.find(keys).tolist()) == list(range(len(keys)))
    with pytest.raises(KeyError):
        index.find(np.array([2**62 + 1]))


def check_packed(rows, texts, capacity, folder):
    tokenizer = Tokenizer.from_file(os.path.join(folder, packing.TOKENIZER_FILE))
    expected = {}
    for doc_id, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        start = piece = 0
        while start < len(ids):
            length = (len(ids) - 1) % capacity + 1 if start == 0 else capacity
            expected[doc_id, piece] = (start, length, zlib.crc32(ids[start : start + length]), ids[start : start + length].tolist())
            start, piece = start + length, piece + 1
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32, r.ids) for r in rows} == expected
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(pieces)]).tolist()]
        assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= capacity
    return sequences


def test_packed_pieces_fill_sequences_without_gaps(spark, docs, tokenizers):
    path = os.path.join(tokenizers, packing.TOKENIZER_FILE)
    packed = packing.packed_pieces(docs, path, capacity=64)
    rows = packed.collect()
    sequences = check_packed(rows, [(i * 3, t) for i, t in enumerate(TEXTS)], 64, tokenizers)
    assert len(sequences) == math.ceil(sum(r.length for r in rows) / 64)
    whole = {r.sequence_id: len(r.ids) for r in packing.training_sequences(packed).collect()}
    assert whole == {s: sum(n for _, n in pieces) for s, pieces in sequences.items()}
    assert packing.packed_pieces(docs.limit(0), path).count() == 0


def fewest_bins(sizes, capacity, free=()):
    """By trying every place for each size."""
    if not sizes:
        return len(free)
    first, rest = sizes[0], sizes[1:]
    options = {f for f in free if f >= first}
    best = fewest_bins(rest, capacity, (*free, capacity - first))
    for f in options:
        others = list(free)
        others.remove(f)
        best = min(best, fewest_bins(rest, capacity, (*others, f - first)))
    return best


def test_plans_are_complete_and_near_the_fewest_sequences():
    random = np.random.default_rng(5)
    for _ in range(20):
        sizes = random.integers(1, 20, 7).tolist()
        plan = packing_plan.packing_plan(np.bincount(sizes, minlength=21), 20)
        placed = Counter()
        for layout in plan:
            assert sum(n * k for n, k in zip(layout.lengths, layout.counts)) <= 20
            placed.update({n: k * layout.copies for n, k in zip(layout.lengths, layout.counts)})
        assert placed == Counter(sizes)
        assert sum(layout.copies for layout in plan) <= fewest_bins(sorted(sizes, reverse=True), 20) + 1
    demand = np.zeros(2049, dtype=np.int64)
    demand[1:2049] = random.integers(0, 1000, 2048)
    used = sum(layout.copies for layout in packing_plan.packing_plan(demand, 2048))
    assert used <= 1.01 * (demand * np.arange(2049)).sum() / 2048  # no plan can be below the sum of all sizes
