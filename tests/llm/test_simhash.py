import itertools

import numpy as np
import xxhash

from velovault.llm import simhash
from velovault.llm.components import components


def test_fingerprint_bit_by_bit():
    text = "The Cat\tsat on  the mat and THE dog"
    words = [w for w in text.lower().replace("\t", " ").split(" ") if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode(), 4) == expected
    assert simhash.fingerprint(b" \t", 4) == 0 and simhash.fingerprint(b"One two", 4) == xxhash.xxh64_intdigest(b"one two", 42)


def test_masks_miss_no_pair_of_bits_within_the_radius():
    masks = simhash.covering_masks(4)
    assert len(masks) == 31
    random = np.random.default_rng(0)
    for bits in itertools.chain(itertools.combinations(range(12), 4), (random.choice(64, 4, False) for _ in range(5000))):
        changed = sum(1 << int(b) for b in bits)
        assert any(m & changed == 0 for m in masks)


def groups(prints, radius):
    """Smallest id reachable, by comparing all pairs."""
    near = {i: {j for j, b in prints.items() if (a ^ b).bit_count() <= radius} for i, a in prints.items()}
    out = {}
    for i in sorted(prints):
        todo = [] if i in out else [i]
        while todo:
            at = todo.pop()
            if at not in out:
                out[at] = i
                todo += near[at]
    return out


def test_links_connect_chains_and_large_buckets(spark, monkeypatch):
    random = np.random.default_rng(1)
    prints, at = {}, 0
    for i in range(400):  # chains that drift away from where they began
        at = int(random.integers(0, 2**63)) if i % 50 == 0 else at ^ sum(1 << int(b) for b in random.choice(63, 3, False))
        prints[i * 7 % 400] = at
    df = spark.createDataFrame(list(prints.items()), "id long, bits long")
    for block in (20_000, 5):
        monkeypatch.setattr(simhash, "BLOCK", block)
        got = {r.node: r.component for r in components(simhash.near_links(df, 4)).collect()}
        assert {i: got.get(i, i) for i in prints} == groups(prints, 4)


def test_odd_rows(spark, words):
    text = " ".join(words(1, 300))
    rows = [(4, text, "a"), (2, text + " end", "b"), (2, text + " end", "b"), (9, None, "c"), (8, "", "d"), (None, text, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    got = sorted((r.id or 0, r.component) for r in simhash.near_duplicates(docs).collect())
    assert got == [(0, 2), (2, 2), (2, 2), (4, 2), (8, 8), (9, 8)]
    assert sorted(r.component for r in simhash.one_of_each_group(docs).collect()) == ["b", "b", "d", "e"]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
