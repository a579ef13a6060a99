"""Phrase mining against plain counting of all phrases."""

import re
from collections import Counter

import numpy as np
import pytest

from velovault.llm import phrases


def counted(rows, longest, least, top):
    """What ``collocations`` returns, from counts of every phrase."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for m in range(1, longest + 1):
                f.update((lang, tuple(words[i : i + m])) for i in range(len(words) - m + 1))
    frequent = {k: a for k, a in f.items() if len(k[1]) > 1 and a >= least}
    inner = {
        (lang, p[i : i + m])
        for (lang, p), a in frequent.items()
        for m in range(2, len(p))
        for i in range(len(p) - m + 1)
        if a >= f[lang, p[i : i + m]]
    }
    found = []
    for (lang, p), a in frequent.items():
        if (lang, p) not in inner:
            cuts = [(1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.append((lang, -score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]], n[lang]))
    out, rank = [], Counter()
    for lang, score, a, p, left, right, total in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], p.decode(), -a, left, right, total, -score))
    return out


@pytest.fixture(scope="module")
def texts():
    """Rows of few words in random order, made up for the tests, with repeated passages and odd rows."""
    random = np.random.default_rng(3)
    words = ["A", "b", "B", "the", "The", "é", "É", " x", "漢字", "x\x00y", "n't", "-", "z" * 50]
    rows = []
    for i in range(400):
        own = [words[j] for j in (random.zipf(1.5, random.integers(0, 60)) - 1) % len(words)]
        text = "".join(w + random.choice([" ", "  ", "\t", ". ", ",", "\n", " ", " "]) for w in own)
        rows.append((random.choice(["en", "de", ""]), text))
    rows = [(str(lang), text) for lang, text in rows]
    rows += [(None, "one two three four five six seven")] * 30 + [("und", "one two three")] * 5
    rows += [("en", None), ("en", ""), (None, None), ("fr", "..."), ("long", "to be or not to be " * 20_000)]
    return rows


@pytest.mark.parametrize("budget", [1 << 20, 50])
def test_phrases_equal_plain_counts(spark, texts, budget):
    docs = spark.createDataFrame([(t, lang, 1, 2) for lang, t in texts], "text string, lang string, f int, phrase int").repartition(7)
    got = phrases.collocations(docs, longest=5, least=20, top=40, budget=budget)
    assert sorted(map(tuple, got.collect())) == sorted(counted(texts, 5, 20, 40))


def test_no_words_give_no_rows(spark):
    docs = spark.createDataFrame([("", "en"), (None, None)], "text string, lang string")
    assert phrases.collocations(docs).count() == 0
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_words_that_share_a_key_are_noticed(spark):
    rows = [(1, 60, "en", "a"), (1, 60, "de", "a"), (2, 70, "en", "b"), (2, 50, "en", "b"), (3, 9, "en", "c"), (4, 7, "en", None)]
    found = phrases._by_key(spark.createDataFrame(rows, "key long, f long, lang string, word string"), least=100)
    assert {(r.key, r.f, r.mixed) for r in found.collect()} == {(1, 120, True), (2, 120, False), (4, 7, False)}
