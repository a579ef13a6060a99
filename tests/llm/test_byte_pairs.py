"""Byte-level BPE: the same ids as tiktoken, exact round trips, places of tokens."""

import base64
import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from velovault.llm import byte_pairs
from velovault.llm.token_lengths import SPLIT


@pytest.fixture(scope="module")
def reference():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def made_up_texts(count: int) -> list[str]:
    """Random strings of parts that are hard to split, made up for the tests."""
    parts = ["a", "aa", "the", "in", "-", "--", " ", "  ", "\n", "\t", "é", "ß", "漢字", "　", " ", " ", "\x85"]
    parts += ["🙂", "👩‍🚀", "1", "11", "'s", "'ll", "\x00", "—", "ん", "\r\n", "\x1c", "<|endoftext|>", "ֈ", "er", "ing"]
    random = np.random.default_rng(5)
    out = []
    for _ in range(count):
        own = random.choice(len(parts), random.integers(1, 6))
        out.append("".join(parts[i] for i in random.choice(own, random.integers(0, 40))))
    return out


def test_ids_equal_tiktoken_and_decode_to_the_text(spark, reference):
    texts = [None, "", " ", *made_up_texts(3000), "word " * 100_000, "x" * 20_000]
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], "doc_id long, text string, id string, ids string")
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(docs)).orderBy("id").collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        assert row.ids == reference.encode_ordinary(text or "")
        assert bytes(row.bytes) == (text or "").encode()


def test_starts_name_the_character_of_each_token(spark, reference):
    texts = made_up_texts(300)
    rows = byte_pairs.encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("id").collect()
    for row, text in zip(rows, texts):
        byte, of_byte = 0, [i for i, c in enumerate(text) for _ in c.encode()]
        for token, start in zip(row.ids, row.starts, strict=True):
            assert start == of_byte[byte]
            byte += len(reference.decode_single_token_bytes(token))


def test_parts_of_a_text_decode_to_parts_of_its_characters(spark, reference):
    ids = reference.encode_ordinary("漢")
    assert len(ids) > 1
    encoded = spark.createDataFrame([(1, ids[:1]), (2, ids), (3, None), (4, [])], "id long, ids array<int>")
    rows = byte_pairs.decode_ids(encoded).withColumn("text", byte_pairs.as_text("bytes")).orderBy("id").collect()
    assert bytes(rows[0].bytes) == "漢".encode()[: len(rows[0].bytes)] and "�" in rows[0].text
    assert rows[1].text == "漢" and rows[2].bytes is None and rows[3].text == ""


def test_unknown_ids_fail_and_empty_tables_stay_empty(spark):
    with pytest.raises(Exception, match="no token"):
        byte_pairs.decode_ids(spark.createDataFrame([(1, [10**6])], "id long, ids array<int>")).collect()
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string").where(F.lit(False))
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(docs)).count() == 0
