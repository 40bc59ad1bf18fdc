import os

from corpus_pipeline import STAGES, run


def test_stages_keep_columns_and_only_remove(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    docs = first = spark.read.parquet(f"{root}/documents.parquet")
    counts = [docs.count()]
    for i, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, root).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        assert docs.dtypes == first.dtypes
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.6 * counts[0] and counts[-1] < counts[0]
    assert docs.join(first, "doc_id", "left_anti").isEmpty()
    places = run(spark, root)
    assert places.select("doc_id").distinct().count() == counts[-1]
