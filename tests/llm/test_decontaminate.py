import hashlib
import os
import random
import re

from txnrisk.llm.decontaminate import contamination, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return WORD.findall(lowered)


def by_hand(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i: i + 10]), set()).add(item)
    sizes = {len(x) for x in windows}
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (got := windows.get(tuple(w[i: i + n]))):
                    hit.update(range(i, i + n))
                    found |= got
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        out.append((doc, len(w), len(hit), len(found), digest, bool(hit)))
    return sorted(out, key=str)


def made_up_tables():
    rng = random.Random(5)
    vocabulary = ["ab", "Cd", "ef", "gé", "h1", "zz", "the", "of"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([12, 30, 10, 9, 5, 6, 3, 45, 11])] + [(90, ""), (91, None), (92, "zz")]
    docs = []
    for i in range(60):
        parts = [text(rng.randrange(0, 40))]
        if i % 2:
            w = items[rng.randrange(9)][1].split()
            a = rng.randrange(len(w))
            parts += [", ".join(w[a: a + rng.randrange(4, 20)]).upper(), text(5)]
        docs.append((i, ". ".join(parts)))
    return docs + [(100, None), (101, ""), (102, "!!"), (3, docs[3][1]), (3, "other text"), (None, items[1][1])], items


def test_matches_a_search_for_every_window(spark):
    docs, items = made_up_tables()
    for some in (items, items[:3], [x for x in items if x[0] in (7, 8)]):
        got = contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(some, "item_id long, text string"))
        assert sorted(map(tuple, got.collect()), key=str) == by_hand(docs, some)


def test_matches_on_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs, items = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet")
    want = by_hand([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    got = sorted(map(tuple, contamination(docs, items).collect()), key=str)
    assert got == want and any(r[-1] for r in got)


def test_filter_keeps_clean_rows_and_columns(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, "clean text", 7, "k"), (2, f"so {passage} it", 7, "k"), (2, "clean too", 8, "k"), (None, None, 9, None)],
                                 "doc_id long, text string, id int, text_key string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.id for r in kept.collect()) == [7, 8, 9]
    assert drop_contaminated(docs, items.limit(0)).count() == 4
    assert drop_contaminated(docs.limit(0), items).count() == 0
