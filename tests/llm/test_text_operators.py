"""Small made-up texts, licences and chat logs for the operators that read a text or a log alone."""

import math
import os
import re

import numpy as np
from pyspark.sql import functions as F

from velovault.llm import chat, importance, license_rules, mixing, pieces, token_lengths

TEXTS = [(1, "Hello  world,\n\n it's ▁ 漢字 \U0001f600 "), (2, ""), (3, None), (None, "x" * 30_000), (1, "Hello"), (5, " "), (6, "a\u0000b\r\n")]
DOCS = "doc_id long, text string"


def test_pieces_decode_to_the_text(spark):
    back = pieces.decode_texts(pieces.encode_texts(spark.createDataFrame(TEXTS, DOCS))).collect()
    assert sorted(((r.id, r.text) for r in back), key=str) == sorted(TEXTS, key=str)


def test_segmentation_is_the_best_one():
    own = pieces.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    score = {own.data[own.at[i] : own.at[i + 1]].tobytes(): s for i, s in zip(own.ids, own.scores)}
    for word in ("internationalisation", "the", "zqxjk", "straße", "漢字"):
        data = np.frombuffer(word.encode(), np.uint8)
        ids, _ = own.encode(data, np.array([0, len(data)]))
        text, best = b" " + word.encode(), [0.0]
        for j in range(1, len(text) + 1):
            best.append(max(max(best[i] + score.get(text[i:j], -math.inf) for i in range(j)), best[j - 1] + own.spelling))
        got = sum(score.get(own.data[own.at[i] : own.at[i + 1]].tobytes(), own.spelling) for i in ids)
        assert math.isclose(got, best[-1])


def test_totals_for_every_limit(spark):
    lengths = [0, 3, 3, 10, 25]
    counts = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "id long, n_tokens long")
    for r in token_lengths.totals_by_limit(token_lengths.length_histogram(counts)).collect():
        assert r.docs_within == sum(n <= r.n_tokens for n in lengths) and r.docs_longer == 5 - r.docs_within
        assert r.tokens_truncated == sum(min(n, r.n_tokens) for n in lengths)
        assert r.tokens_within == sum(n for n in lengths if n <= r.n_tokens)
    found = {(r.id, r.n_tokens) for r in token_lengths.token_counts(spark.createDataFrame(TEXTS[1:3], DOCS)).collect()}
    assert found == {(2, 0), (3, 0)}


def test_licence_matches(spark):
    rows = [(1, "Released under the terms of the MIT License. See the mit-license!"), (2, None), (3, "SPDX-License-Identifier: Apache-2.0")]
    got = {r.id: r for r in license_rules.scan(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[1].n_words == 12 and got[2].n_words == 0 and not got[2].found
    phrases = [f for f in got[1].found if f.phrase]
    assert [(f.first_word, f.label, f.suppressed) for f in phrases] == [(6, "mit", True), (10, "mit", True)]
    assert [f.label for f in got[3].found if not f.suppressed] == ["apache-2.0"]
    assert len(license_rules.rules()) > 300


def licence_labels(text):
    found = license_rules.detect(re.findall(rb"[a-z0-9]+", text.lower().encode()), license_rules.rules())
    return {f["label"] for f in found if not f["suppressed"]}


def test_every_spelling_of_a_licence_is_found():
    ordered = license_rules.rules()
    for label, name, spdx in license_rules.LICENSES:
        for text in license_rules.spellings(f"{name}|{license_rules.short_name(spdx)}".replace(r"\d", "2")):
            behind = " license" if label in license_rules._PLAIN_NAMES else ""
            found = license_rules.detect(f"licensed under {text}{behind}".encode().split(), ordered)
            assert label in {f["label"] for f in found}, text
    for text, label in [
        ("Licensed under AGPLv3", "agpl-3.0"), ("Licensed under LGPLv3", "lgpl"), ("Zero Clause BSD License", "0bsd"),
        ("Common Development and Distribution License", "cddl-1.0"), ("Common Public Attribution License", "cpal-1.0"),
        ("GNU Library General Public License", "lgpl"), ("without warranties of any kind", "no-warranty"),
        ("licensed under Creative Commons Attribution Non-Commercial", "cc-by-nc-4.0"),
    ]:
        assert licence_labels(text) == {label}, text


def test_licence_texts_and_everyday_words():
    """Openings of licence texts, and made-up sentences that speak of no licence."""
    copying = "obtaining a copy of this software and associated documentation files"
    for text, label in [
        (f"Permission is hereby granted, free of charge, to any person {copying}", "mit"),
        ("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd"),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "isc"),
        ("licensed under the Python license", "psf-2.0"),
    ]:
        assert licence_labels(text) == {label}
    for text in ("covered under fair use", "covered under intel from the agency", "driver license python", "redistribution of forms"):
        assert not licence_labels(text)


def test_short_licence_names():
    for text, label in [
        ("erheat$$$ thonhare.***\nLicensed under CC BY-NC 4.0.", "cc-by-nc-4.0"), ("Licensed under MPL 2.0", "mpl-2.0"),
        ("EPL-2.0 license", "epl-2.0"), ("License: CC BY-SA 4.0", "cc-by-sa-4.0"), ("released under the MPL v1.1", "mpl-1.1"),
        ("available under the EPLv2 license", "epl-2.0"), ("Licensed under GPL-3.0-only", "gpl-3.0"),
        ("SPDX-License-Identifier: GPL-2.0-only", "gpl-2.0"),
    ]:
        assert licence_labels(text) == {label}, text
    assert not licence_labels("Licensed under EPL 2.1") and not licence_labels("CC BY-NC 4.0")


def test_chat_events_fold_and_read_back(spark):
    log = [
        (1, 0, "message", "user", "a: ### b </turn>\n"), (1, 1, "message", "assistant", r"\### assistant: "), (1, 2, "delta", "assistant", "x"),
        (2, 0, "message", "user", "q"), (2, 1, "message", "assistant", "old"), (2, 2, "message", "user", "more"),
        (2, 3, "regenerate", "assistant", "new"), (2, 4, "edit", "user", "Q"), (3, None, None, None, None),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq int, event string, role string, text string")
    out = chat.rendered(chat.rebuilt(events))
    read = out.select("id", chat.read_back(F.col("formatted")).alias("m"), chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("l"))
    assert {r.id: ([tuple(m) for m in r.m], r.l) for r in read.collect()} == {
        1: ([("user", "a: ### b </turn>\n"), ("assistant", r"\### assistant: x")], r"\### assistant: x"),
        2: ([("user", "Q"), ("assistant", "new")], "new"),
        3: ([("", "")], ""),
    }


def folded(events):
    kept = []
    for _, event, role, text in events:
        mine = [i for i, m in enumerate(kept) if m[0] == role]
        if event == "delta" and kept and kept[-1][0] == role:
            kept[-1] = (role, kept[-1][1] + text)
        elif event == "edit" and mine:
            kept[mine[-1]] = (role, text)
        elif event == "regenerate" and mine:
            kept[mine[-1]:] = [(role, text)]
        else:
            kept.append((role, text))
    return kept


def test_random_chat_logs_fold_like_a_loop(spark):
    # Made-up logs: any event can follow any other, and one conversation streams 3000 pieces.
    random = np.random.default_rng(11)
    kinds, roles = ["message", "delta", "delta", "edit", "regenerate"], ["user", "assistant", "tool"]
    logs = {
        c: [(i, kinds[random.integers(3 if c % 3 == 0 else 5)], roles[random.integers(3)], f"<{i}>\n") for i in range(random.integers(1, 30))]
        for c in range(120)
    }
    logs[500] = [(0, "delta", "user", "")] + [(i, "delta", "assistant", "word " * 20) for i in range(1, 3000)]
    rows = [(c, *e) for c, log in logs.items() for e in log]
    events = spark.createDataFrame(rows, "conv_id long, seq int, event string, role string, text string").repartition(5, "text")
    got = {r.id: [tuple(m) for m in r.messages] for r in chat.rebuilt(events).collect()}
    assert got == {c: folded(log) for c, log in logs.items()}
    assert chat.rendered(chat.rebuilt(events.limit(0))).count() == 0


def test_mix_follows_the_weights(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 5000, "big").when(F.col("id") < 5900, "small").alias("source"), F.lit(1).alias("rate")
    )
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), (None, 2.0), ("absent", 0.0)], "source string, weight double")
    out = mixing.mix(docs, weights)
    counts = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    for source, share in (("big", 0.25), ("small", 0.25), (None, 0.5)):
        assert abs(counts[source] - 6000 * share) < 5 * math.sqrt(6000 * share)
    assert out.columns == docs.columns and mixing.mix(docs.limit(0), weights).count() == 0
    table = spark.range(1).select(mixing.cumulated(F.lit(900.0)).alias("p")).first().p
    assert math.isclose(table[-1], 1.0, rel_tol=1e-9) and abs(np.searchsorted(table, 0.5) - 900) <= 1


def test_selection_keeps_held_out_good_texts(spark, words):
    random = np.random.default_rng(3)
    rows = []
    for i in range(600):
        good = i % 4 > 0
        text = words(i, int(random.integers(20, 200)), 300)
        rows.append((i, " ".join(text if good else [w + "%%" for w in text])))
    docs = spark.createDataFrame([*rows, (600, None), (None, "")], DOCS)
    labels = spark.createDataFrame([(i, i % 4 > 0) for i in range(300)], "id long, good boolean")
    kept = {r.doc_id for r in importance.select_documents(docs, labels).select("row.doc_id").collect()}
    assert {None, 600} <= kept
    held_out = range(300, 600)
    assert np.mean([(i in kept) == (i % 4 > 0) for i in held_out]) > 0.97


def test_rare_words_of_labelled_texts_do_not_raise_the_cut(spark):
    random = np.random.default_rng(5)
    rows = []
    for i in range(600):
        text = [f"w{n}" for n in random.integers(0, 3000, 100)]
        rows.append((i, " ".join(text if i % 4 else [w if k % 12 else "%%" for k, w in enumerate(text)])))
    labels = spark.createDataFrame([(i, i % 4 > 0) for i in range(200)], "id long, good boolean")
    kept = {r.doc_id for r in importance.select_documents(spark.createDataFrame(rows, DOCS), labels).select("row.doc_id").collect()}
    assert np.mean([(i in kept) == (i % 4 > 0) for i in range(200, 600)]) > 0.97


def test_noise_of_the_draw_does_not_shrink_with_the_text(spark, words):
    text = " ".join(words(1, 400))
    docs = spark.createDataFrame([(i, text) for i in range(500)], DOCS)
    keys = [r.key for r in importance.select_documents(docs, spark.createDataFrame([], "id long, good boolean")).collect()]
    assert len(keys) == 500 and abs(np.std(keys) - math.pi / math.sqrt(6)) < 0.25


def test_kth_largest(spark):
    values = spark.range(30_000).select((F.rand(1) * 100).alias("value"))
    stored = spark.createDataFrame(values.toPandas())
    ordered = sorted((r.value for r in stored.collect()), reverse=True)
    assert [importance.kth_largest(stored, k) for k in (1, 777, 29_999)] == [ordered[0], ordered[776], ordered[29_998]]
