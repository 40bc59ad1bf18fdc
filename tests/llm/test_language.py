import os

import numpy as np
import pyarrow as pa

from txnrisk.llm.language import SYMBOLS, code_lengths, context_tree, grams, identify_languages, predict, train


def after(context, symbols=range(SYMBOLS)):
    """Each symbol after the two bytes of ``context``."""
    return np.array([(context[0] << 16) | (context[1] << 8) | x for x in symbols], dtype=np.uint64)


def test_code_lengths_are_a_probability_after_every_context():
    rng = np.random.default_rng(1)
    seen = np.unique(rng.integers(SYMBOLS, 1 << 24, 300_000, dtype=np.uint64) & np.uint64(0x1F1FFF))
    tree = context_tree(seen, rng.integers(1, 5, len(seen)), 2)
    p = np.array([np.exp(-code_lengths(tree, after((a, b)))).sum() for a in range(40) for b in range(40)])
    assert (p <= 1 + 1e-9).all() and p.mean() > 0.98
    # by hand: "b" followed "aa" three times and "c" once, so b costs 3 of 4 + 2 and a new symbol escapes with 2 of 6
    tree = context_tree(after((3, 3), (4, 5)), np.array([3, 1]), 2)
    assert np.allclose(np.exp(-code_lengths(tree, np.concatenate([after((3, 3), [4]), after((9, 9), [5])]))), [3 / 6, 1 / 6])


def test_bytes_and_long_contexts_count():
    gram, offsets = grams(pa.array(["aB", None, "é!?xyz"]))
    assert offsets.tolist() == [0, 2, 2, 9]
    padded = [b"    aB", "    é!?xyz".encode()]
    assert gram.tolist() == [int.from_bytes(x[i: i + 5]) for x in padded for i in range(len(x) - 4)]


def test_languages_that_differ_in_long_runs_only(spark):
    # made-up words: both languages have the same pairs and triples of letters
    words = {"x": ["abcabd", "bcabda"], "y": ["abdabc", "bdabca"]}
    rows = [(i, " ".join([words[lang][i % 2]] * (5 + i % 3)), lang) for i in range(200) for lang in "xy"]
    trees = train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "abcabd"), (2, "abdabc")], "doc_id long, text string")
    assert {r.id: r.lang_pred for r in predict(asked, trees).collect()} == {1: "x", 2: "y"}


def test_held_out_accuracy_and_odd_texts(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(-1, None, "en"), (-2, "", None), (-3, "12 !?", "en"), (None, "und the of", None)], docs.schema)
    got = identify_languages(docs.unionByName(odd)).collect()
    lang = {r.doc_id: r.lang for r in docs.collect()}
    held = [r.lang_pred == lang[r.doc_id] for r in got if r.held_out and r.doc_id in lang]
    assert len(held) > 150 and sum(held) / len(held) > 0.98
    assert {r.doc_id: (r.lang_pred, r.score) for r in got if r.doc_id in (-1, -2, -3)} == dict.fromkeys((-1, -2, -3), ("und", 0.0))
    assert all(0 <= r.score <= 1 for r in got) and len(got) == len(lang) + 4
    assert {r.lang_pred for r in identify_languages(odd.where("lang is null")).collect()} == {"und"}
    assert identify_languages(docs.limit(0)).count() == 0
