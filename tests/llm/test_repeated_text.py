import hashlib

import numpy as np
import pytest

from velovault.llm.repeated_text import suffix_ranks, without_repeats


def brute(rows, length):
    """id -> (bytes, removed, spans, kept), by looking at every string of every text."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - length + 1):
            own = data[p : p + length]
            if own in seen:
                gone[p : p + length] = True
            seen.add(own)
        spans = int((np.diff(np.concatenate([[0], gone]).astype(int)) == 1).sum())
        out[i] = (len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def found(spark, rows, length=100):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return {r.id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(df, length=length).collect()}


def test_odd_texts_and_copies(spark, words):
    plain, other = " ".join(words(1, 200)), " ".join(words(2, 200))
    rows = [
        (5, plain),
        (3, other[:300] + plain[200:400] + other[300:]),
        (9, plain),
        (10, None),
        (11, ""),
        (12, "é" * 400),
        (13, "ab" * 3000),
        (14, plain[:99]),
        (15, plain[:100]),
        (16, other[50:250] + other[51:251]),
        (17, "ab" * 60 + plain[300:700] + "ab" * 60),
    ]
    assert found(spark, rows) == brute(rows, 100)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_patched_texts(spark, words, seed):
    random = np.random.default_rng(seed)
    stock = [" ".join(words(seed * 10 + i, 120)) for i in range(6)]
    rows = []
    for i in range(80):
        parts = []
        for _ in range(random.integers(1, 7)):
            text = stock[random.integers(len(stock))]
            a, b = sorted(random.integers(0, len(text), 2))
            parts.append(text[a:b])
        rows.append((int(i * 7 % 80), "".join(parts)))
    assert found(spark, rows, 40) == brute(rows, 40)


def test_common_triggers_are_split(spark, words, monkeypatch):
    passage = " ".join(words(4, 40))
    rows = [(i, " ".join(words(100 + i, 30)) + passage + " ".join(words(200 + i, 30))) for i in range(40)]
    expected = brute(rows, 100)
    monkeypatch.setattr("velovault.llm.repeated_text.GROUP", 3)
    assert found(spark, rows) == expected


def test_empty_repeated_and_clashing(spark, words):
    text = " ".join(words(3, 100))
    assert found(spark, []) == {}
    twice = spark.createDataFrame([(1, text, 7), (1, text, 8), (None, text, 9)], "doc_id long, text string, kept int")
    rows = without_repeats(twice, other_columns=True).collect()
    assert sorted((r.n_removed, r.row.kept) for r in rows) == [(0, 7), (0, 8), (0, 9)]


def test_different_texts_under_one_id(spark, words):
    text = " ".join(words(3, 200))
    rows = spark.createDataFrame([(1, text + text), (1, "short"), (2, text[:300])], "doc_id long, text string")
    got = {(r.n_bytes, r.n_removed) for r in without_repeats(rows).collect()}
    assert got == {(2 * len(text), len(text)), (5, 0), (300, 300)}


def test_suffix_ranks_follow_the_strings():
    data = np.random.default_rng(0).integers(0, 2, 3000).astype(np.uint8)
    ranks = suffix_ranks(data, 40)
    strings = [data[i : i + 40].tobytes() for i in range(len(data) - 39)]
    order = {s: None for s in sorted(strings)}
    places = {s: i for i, s in enumerate(order)}
    dense = np.unique(ranks[: len(strings)], return_inverse=True)[1]
    assert dense.tolist() == [places[s] for s in strings]


def test_digest_of_a_worked_example(spark):
    text = "x" * 10 + "0123456789" * 10
    got = found(spark, [(1, text), (2, "yy" + "0123456789" * 10 + "zz")])
    assert got[2] == (104, 100, 1, b"yyzz") and hashlib.sha256(got[1][3]).digest() == hashlib.sha256(text.encode()).digest()
