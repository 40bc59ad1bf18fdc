import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np

from txnrisk.llm import language_model as lm
from txnrisk.llm.language_model import language_model_scores
from txnrisk.llm.ngram_trie import EliasFano, NgramTrie


def test_pointers_and_trie_give_back_what_went_in():
    rng = np.random.default_rng(2)
    for n, top in ((1, 1), (5, 1000), (3000, 50), (4000, 10**7)):
        values = np.sort(rng.integers(0, top, n))
        assert (EliasFano(values)[np.arange(n)] == values).all()
    for n in (0, 1, 5000):
        grams = sorted({tuple(x) for x in rng.integers(0, 40, (n, 3)).tolist()})
        trie = NgramTrie(list(np.array(grams, np.int64).reshape(-1, 3).T))
        wanted = rng.integers(0, 44, (3000, 3))
        for depth, places in enumerate(trie.find(list(wanted.T)), 1):
            prefixes = {x: i for i, x in enumerate(sorted({x[:depth] for x in grams}))}
            assert places.tolist() == [prefixes.get(tuple(x), -1) for x in wanted[:, :depth].tolist()]


def test_scores_equal_those_of_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(lm, "COMMON", 12)
    monkeypatch.setattr(lm, "COMMONEST", 4)
    monkeypatch.setattr(lm, "SHARD_TOKENS", 2000)
    rng = random.Random(4)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(40))) for _ in range(300)] + [None, "", "w1 w1 w1 w1 w1", "w2 " * 400]
    docs = list(enumerate(texts)) + [(7, texts[7])] * 3
    c = Counter()
    words = {i: (t or "").split() + ["</s>"] for i, t in docs}
    for i, _ in docs:
        if i % 3:
            stream = ["</s>", "</s>", *words[i]]
            c.update(n for k in range(2, len(stream)) for n in (stream[k], tuple(stream[k - 1: k + 1]), tuple(stream[k - 2: k + 1])))
            c["texts"] += 1
            c["tokens"] += len(words[i])
    kinds = sum(isinstance(x, str) for x in c) - 2

    def probability(u, v, w):
        share = (c[w] + 0.5) / (c["tokens"] + 0.5 * (kinds + 1))
        context = c["texts"] if v == "</s>" else c[u, v]
        return (c[u, v, w] + lm.PAIRS * (c[v, w] + lm.WORDS * share)) / (context + lm.PAIRS * (c[v] + lm.WORDS))

    every = [x for x in c if isinstance(x, str) and x not in ("texts", "tokens")] + ["unknown"]
    for u, v in (("</s>", "</s>"), ("</s>", "w1"), ("w1", "w2"), ("w1", "unknown")):
        assert abs(sum(probability(u, v, w) for w in every) - 1) < 1e-9
    got = lm.score_documents(spark.createDataFrame(docs, "doc_id long, text string"), lambda i: i % 3 != 0).collect()
    assert sorted(r.id for r in got) == sorted(i for i, _ in docs)
    for r in got:
        stream = ["</s>", "</s>", *words[r.id]]
        want = sum(math.log10(probability(*stream[k - 2: k + 1])) for k in range(2, len(stream)))
        assert abs(r.score - want) <= r.n_tokens / lm.STEPS + 1e-4, (r, want)


def test_base_scores_by_hand_and_better_model_scores(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "\x00 é The\x0bTHE"), (None, "the end"), (-5, "same row twice"), (-5, "same row twice")], docs.schema)
    docs = docs.unionByName(odd)
    rows = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate({c: c + 32 for c in range(65, 91)})) + [None]) for r in docs.collect()]
    held = lambda doc: zlib.crc32(("" if doc is None else str(doc)).encode()) % 5 == 1
    count = Counter(w for doc, words in rows if not held(doc) for w in words)
    total = sum(count.values())
    each = math.log10(total + 0.5 * (len(count) + 1))
    want = sorted((str(doc), held(doc), len(w), sum(count[x] > 0 for x in w), total, round(sum(math.log10(count[x] + 0.5) - each for x in w), 4)) for doc, w in rows)
    got = language_model_scores(docs).collect()
    assert sorted((str(r.doc_id), *r[1:5], round(r.base_score, 4)) for r in got) == want
    assert all(r.score < 0 for r in got)
    better = [r.score > r.base_score for r in got if r.held_out and r.n_tokens > 20]
    assert sum(better) > 0.8 * len(better)
    assert language_model_scores(docs.limit(0)).count() == 0


def test_looking_up_a_few_at_once_gives_the_same(monkeypatch):
    rng = np.random.default_rng(2)
    word, before, earlier = (rng.integers(0, 9, 500).astype(kind) for kind in (np.uint64, np.uint32, np.uint32))
    times = rng.integers(0, 3, 500)
    vocabulary = lm.Vocabulary(np.arange(3, dtype=np.uint64), np.array([60, 50, 40]), 1000, 9)
    table = rng.integers(0, 9, vocabulary.pairs)
    whole = lm.look_up(vocabulary, table, word, before, earlier, times)
    monkeypatch.setattr(lm, "LOOK_UPS", 7)
    assert all((a == b).all() for a, b in zip(whole, lm.look_up(vocabulary, table, word, before, earlier, times), strict=True))
