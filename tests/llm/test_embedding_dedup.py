import numpy as np
import pytest

from txnrisk.llm import cover_tree, embedding_dedup

SCHEMA = "vec_id long, embedding array<float>, links string"


def clouds(rng, centres, each, spread, dims):
    """Points around random directions; both tight groups and loose ones whose members only partly link."""
    c = rng.normal(size=(centres, dims))
    c /= np.linalg.norm(c, axis=1)[:, None]
    x = np.repeat(c, each, axis=0)
    return x + rng.normal(size=x.shape) * spread * rng.choice([0.01, 0.3, 1], size=(len(x), 1)) / np.sqrt(dims)


def brute_force(ids, x, cosine=0.9):
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    close = u @ u.T >= cosine
    place = {}
    for i in np.argsort(ids):
        if i in place:
            continue
        waiting = [i]
        while waiting:
            j = waiting.pop()
            if j not in place:
                place[j] = int(ids[i])
                waiting += np.flatnonzero(close[j]).tolist()
    return {int(ids[i]): (int(close[i].sum()) - 1, place[i], place[i] == ids[i]) for i in range(len(ids))}


@pytest.mark.parametrize("dims, spread", [(3, 0.2), (3, 1), (32, 0.5), (32, 0.05), (64, 100)])
def test_traversal_finds_all_pairs(dims, spread):
    rng = np.random.default_rng(dims)
    x = cover_tree.unit(clouds(rng, 12, 60, spread, dims))
    weights = rng.integers(1, 4, len(x))
    one, two = (cover_tree.build(x[s], np.arange(len(x))[s], weights[s]) for s in (slice(0, 400), slice(400, None)))
    for t in (one, two):
        assert sorted(t.keys) == sorted(range(400) if t is one else range(400, 720))
        inner = np.flatnonzero(t.children > 1)
        for k in inner:
            assert (np.linalg.norm(t.vectors[t.lo[k]: t.hi[k]] - t.vectors[t.centre[k]], axis=1) <= t.radius[k] + 1e-9).all()
    close = x @ x.T >= 0.9
    got = cover_tree.links(one, cover_tree.load(two.dump()), 0.9)
    assert (got.weight[:400] == (close[one.keys][:, two.keys] * two.weights).sum(1)).all()
    assert (got.weight[400:] == (close[two.keys][:, one.keys] * one.weights).sum(1)).all()
    keys = np.concatenate([one.keys, two.keys])
    for i, j in zip(*np.nonzero(close[one.keys][:, two.keys]), strict=True):
        assert got.label[i] == got.label[400 + j]
    assert all(got.label[i] == i for i in np.flatnonzero(got.weight == 0)), keys


@pytest.mark.parametrize("tile", [50, 4096])
def test_rows_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(embedding_dedup, "TILE", tile)
    rng = np.random.default_rng(5)
    x = clouds(rng, 9, 40, 0.5, 16).astype(np.float32)
    x = np.concatenate([x, x[:30], x[:30] * 2, np.repeat(x[40:41], 50, axis=0)])
    ids = rng.permutation(len(x)) * 3
    rows = [(int(i), v.tolist(), "other column") for i, v in zip(ids, x, strict=True)]
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == brute_force(ids, x)


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [None, 1.0], [nan, 1.0], [inf, 1.0], [1.0], [1.0, 1.0, 1.0]]
    rows = [(i, v, None) for i, v in enumerate(odd)] + [(20, [1.0, 0.0], None), (21, [1e-30, 0.0], None), (21, [1.0, 0.1], None), (None, [0.0, -1.0], None)]
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    want = [(i, 0, i, True) for i in range(len(odd))] + [(20, 2, 20, True), (21, 2, 20, False), (21, 2, 20, False), (None, 0, None, True)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    assert embedding_dedup.near_duplicates(spark.createDataFrame(rows[:3], SCHEMA)).count() == 3
