import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from txnrisk.llm import near_dedup as nd
from txnrisk.llm.components import connected_components
from txnrisk.llm.text import free_memory


def classes(pairs):
    groups = defaultdict(set)
    for member, group in pairs:
        groups[group].add(member)
    return sorted(map(sorted, groups.values()))


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    random.Random(1).shuffle(links)
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert classes(tuple(r) for r in got.collect()) == [list(range(41)), list(range(100, 130)), [200, 201, 202]]
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def edited(words, rng, share):
    return " ".join(f"x{rng.random()}" if rng.random() < share else w for w in words)


def made_up_documents():
    rng = random.Random(3)
    docs, passage = [], [f"p{i}" for i in range(20)]
    for group in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([30, 120, 400]))]
        docs.append(" ".join(base))
        docs += [edited(base, rng, share) for share in (0.005, 0.01, 0.03, 0.1)]
        docs.append(" ".join(base))
    docs += [" ".join(passage + [f"w{rng.randrange(500)}" for _ in range(60)]) for _ in range(30)]
    return list(enumerate(docs)) + [(500, None), (501, None), (502, ""), (503, "?!"), (504, "one two"), (505, "One, two"), (None, docs[0])]


def test_groups_equal_those_of_all_pairs(spark):
    docs = made_up_documents()
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    rarity = nd._rarity(frame)
    weights = []
    for _, text in docs:
        s, level, _ = nd._weighted(pa.array([text], pa.string()), rarity)
        weights.append(dict(zip(s.tolist(), np.exp((level + nd._LOWEST) / nd.STEPS), strict=True)))
    parent = list(range(len(docs)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(weights):
        for j, b in enumerate(weights[:i]):
            total = sum(max(a.get(k, 0), b.get(k, 0)) for k in a.keys() | b.keys())
            same = docs[i][1] == docs[j][1] or total and sum(min(a[k], b[k]) for k in a.keys() & b.keys()) / total >= nd.SIMILARITY
            if same:
                parent[root(i)] = root(j)
    want = classes((str(docs[i][0]), root(i)) for i in range(len(docs)))
    got = nd.near_duplicate_groups(frame).collect()
    assert classes((str(r.id), bytes(r.group)) for r in got) == want
    sizes = Counter(len(x) for x in want)
    assert sizes[1] > 30 and sum(n for size, n in sizes.items() if size > 1) >= 12


def test_copies_among_many_texts_with_a_shared_passage(spark):
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(3700)]
    own = [[f"w{rng.randrange(10**6)}" for _ in range(60)] for _ in range(400)]
    own += [words[:18] + [f"w{rng.randrange(10**6)}" for _ in range(42)] for words in own[:40]]
    texts = [" ".join(passage + words) for words in own]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shingle, level, owner = nd._weighted(pa.array(texts), nd._rarity(frame))
    names, column = np.unique(shingle, return_inverse=True)
    weights = np.zeros((len(texts), len(names)), dtype=np.float32)
    weights[owner, column] = np.exp((level + nd._LOWEST) / nd.STEPS)
    total = weights.sum(axis=1)
    want = set()
    for i in range(len(texts)):
        both = np.minimum(weights[i], weights[:i]).sum(axis=1)
        want |= {(int(j), i) for j in np.flatnonzero(both >= nd.SIMILARITY * (total[i] + total[:i] - both))}
    assert want == {(i, 400 + i) for i in range(40)}
    got = classes((r.id, bytes(r.group)) for r in nd.near_duplicate_groups(frame).collect())
    assert {tuple(x) for x in got if len(x) > 1} == want


def test_near_copies_of_a_large_group_are_found(spark):
    rng = random.Random(8)
    text = [f"c{i}" for i in range(200)]
    docs = [" ".join(text)] * 500
    for _ in range(200):
        near = list(text)
        for place in rng.sample(range(0, 200, 10), 3):
            near[place] = f"x{rng.random()}"
        docs.append(" ".join(near))
    docs += [" ".join(f"w{rng.randrange(10**5)}" for _ in range(200)) for _ in range(800)]
    got = nd.near_duplicate_groups(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).collect()
    sizes = sorted(map(len, classes((r.id, bytes(r.group)) for r in got)))
    assert sizes[-1] >= 680 and sizes[:800] == [1] * 800


def test_texts_with_little_in_common_rarely_meet():
    rng = np.random.default_rng(4)
    # samples of made-up texts: a tenth of each text's are those of one common text
    samples = rng.integers(0, 256, (20_000, nd.SAMPLES), dtype=np.uint8)
    samples = np.where(rng.random(samples.shape) < 0.1, samples[0], samples)
    _, n = np.unique(nd._buckets(samples), return_counts=True)
    assert n[n > 1].sum() < 0.01 * n.sum()
    near = np.where(rng.random(samples.shape) < nd.SIMILARITY, samples, rng.integers(0, 256, samples.shape, dtype=np.uint8))
    assert (nd._buckets(samples) == nd._buckets(near)).any(axis=1).mean() > 0.999


def test_blocks_give_the_same_pairs(spark):
    rng = random.Random(6)
    base = [f"w{i}" for i in range(80)]
    texts = [(i, edited(base, rng, rng.choice([0, 0.01, 0.03])), i % 3) for i in range(1200)]
    frame = spark.createDataFrame(texts, "number long, text string, family long")
    pairs = spark.createDataFrame([(i, j) for i in range(0, 1200, 7) for j in range(0, i, 31)], "a long, b long")
    rarity = spark.sparkContext.broadcast(nd._rarity(frame))
    want = {tuple(r) for r in nd.similar_pairs(frame, pairs, rarity).collect()}
    assert {tuple(r) for r in nd.similar_in_blocks(frame, pairs, rarity).collect()} == want and 100 < len(want) < pairs.count()


def test_a_family_of_near_copies_is_linked_without_a_row_per_pair(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_BITS", 6)
    rng = random.Random(9)
    bases = [[f"w{rng.randrange(10**4)}" for _ in range(80)] for _ in range(3)]
    texts = [edited(bases[i % 3], rng, rng.choice([0.005, 0.01, 0.02, 0.04])) for i in range(300)]
    frame = spark.createDataFrame([(i, text, i % 7, i) for i, text in enumerate(texts)], "number long, text string, family long, component long")
    rarity = spark.sparkContext.broadcast(nd._rarity(frame))
    weights = nd._Weights(pa.array(texts), rarity.value)
    a, b = np.triu_indices(len(texts), 1)
    similar = nd._similar(weights, weights, a, b)
    pairs = spark.createDataFrame(list(zip(a[similar].tolist(), b[similar].tolist(), strict=True)), "a long, b long")
    links = nd.links_apart(frame, rarity).distinct().collect()
    assert {(min(r), max(r)) for r in links} <= set(zip(a[similar].tolist(), b[similar].tolist(), strict=True))
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in connected_components(pairs).collect()}
    assert len(links) < similar.sum() / 4


def test_workers_keep_little_memory_for_other_operators():
    assert nd._draw_table().nbytes <= 32 << 20
    free_memory()
    assert nd._draw_table.cache_info().currsize == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame(
        [(2, text, "a", 1), (1, text, "b", 2), (1, text, "b", 2), (3, text + " more", "c", 3), (4, "another text", "d", 4),
         (4, "with the same id", "d", 5), (None, None, None, None), (9, None, "e", 6)],
        "doc_id long, text string, key string, id int")
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.id) for r in kept.collect()) == [(1, 2), (4, 4), (4, 5), (9, 6)]
    assert nd.drop_near_duplicates(docs.limit(0)).count() == 0


def test_classes_on_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    got = nd.duplicate_classes(docs).collect()
    assert len(got) == docs.count()
    text = {r.doc_id: r.text for r in docs.collect()}
    by_text = defaultdict(set)
    for r in got:
        by_text[text[r.doc_id]].add(r.class_id)
    assert all(len(x) == 1 for x in by_text.values())
