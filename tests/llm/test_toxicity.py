import os
import tracemalloc

import pyarrow as pa

from txnrisk.llm import toxicity as module
from txnrisk.llm.toxicity import drop_toxic, toxicity


def test_held_out_accuracy_and_odd_texts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (None, "a text")], docs.schema)
    got = toxicity(docs.unionByName(odd), labels).collect()
    toxic = {r.doc_id: r.toxic for r in labels.collect()}
    held = [r.predicted == toxic[r.doc_id] for r in got if r.held_out and r.doc_id in toxic]
    assert len(got) == docs.count() + 3 and all(0 <= r.score <= 1 for r in got)
    assert sum(held) / len(held) > 0.85
    assert len({r.score for r in got if r.doc_id in (-1, -2)}) == 1


def test_features_are_the_distinct_runs_of_bytes(monkeypatch):
    monkeypatch.setattr(module, "PIECE", 10)
    texts = ["", None, "abc", "Abcdefgh" * 5, "é" * 9, "abcde"]
    text, slot = module.features(pa.array(texts))
    monkeypatch.setattr(module, "PIECE", 1 << 18)
    whole = [module.features(pa.array([t], pa.string()))[1].tolist() for t in texts]
    assert [slot[text == i].tolist() for i in range(len(texts))] == whole
    grams = lambda b: {b[i: i + n] for n in module.SIZES for i in range(len(b) - n + 1)}
    assert list(map(len, whole)) == [len(grams((t or "").lower().encode())) for t in texts]


def test_text_of_50_megabytes_takes_little_memory():
    text = pa.array(["a harmless sentence " * 2_500_000])
    tracemalloc.start()
    _, slots = module.features(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(slots) == 60 and peak < 100_000_000


def test_long_text_and_odd_labels(spark):
    long = "a harmless sentence " * 100_000
    rows = [(i, t, "x") for i, t in enumerate(["you vile fool", "a kind word"] * 40)] + [(100, long, "x"), (100, long, "x"), (None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = lambda kinds: spark.createDataFrame([(i, kinds(i)) for i in range(80)], "doc_id long, toxic int")
    kept = drop_toxic(docs, docs, labels(lambda i: 1 - i % 2))
    assert sorted(str(r.doc_id) for r in kept.select("doc_id").collect()) == sorted(map(str, [*range(1, 80, 2), 100, 100, None]))
    for one_sided in (lambda i: 0, lambda i: None):
        assert {r.score < 0.01 for r in toxicity(docs.where("doc_id < 80"), labels(one_sided)).collect()} == {True}
    assert toxicity(docs.where("false"), labels(lambda i: 0)).collect() == []
