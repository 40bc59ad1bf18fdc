import hashlib
import os
import random

from txnrisk.llm.fingerprint import edited_fingerprints


def shingle_likeness(a, b):
    def shingles(text):
        w = text.split()
        return {tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def check(spark, docs):
    got = {(r.doc_id, r.edited_sha256): r for r in edited_fingerprints(spark.createDataFrame(docs, "doc_id long, text string, bins int")).collect()}
    order = sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0))
    errors = []
    for i, (doc, text, _) in enumerate(order):
        text, following = text or "", order[(i + 1) % len(order)][1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        r = got[doc, hashlib.sha256(edited.encode()).hexdigest()]
        assert r.n_chars == len(text)
        assert (r.fingerprint == r.edited_fingerprint) >= (edited == text)
        errors += [abs(r.near_edited - shingle_likeness(text, edited)), abs(r.near_next - shingle_likeness(text, following))]
    return errors


def test_likeness_follows_shared_shingles(spark):
    rng = random.Random(8)
    docs, base = [], []
    for i in range(120):
        n = rng.choice([3, 20, 60, 300])
        keep = rng.randrange(0, len(base) + 1)
        base = base[:keep] + [f"w{rng.randrange(10**6)}é" for _ in range(n)]
        docs.append((i * 7 - 50, " ".join(base), 1))
    docs += [(5000, "", 1), (5001, None, 1), (5002, "  ", 1), (None, "one two 👍🏽 three", 1)]
    rng.shuffle(docs)
    errors = check(spark, docs)
    assert max(errors) < 0.25 and sum(errors) / len(errors) < 0.03


def test_one_document_and_none(spark):
    assert check(spark, [(3, "a b c d e f g h", 0)])
    assert edited_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_equal_texts_have_equal_fingerprints(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    by_text = {}
    for r in edited_fingerprints(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        assert by_text.setdefault(r.text, r.fingerprint) == r.fingerprint
