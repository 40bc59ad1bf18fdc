"""Cover trees over unit vectors, and the dual traversal that finds all close pairs of two trees.

A tree's nodes cover ever smaller balls: each level halves the radius, and a node's own
centre is among its children's. Two trees are compared from their roots down. A pair of
nodes too far apart for any link is dropped whole, and one so close that all its points
link is counted whole, so groups of near copies are never expanded into pairs.
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np

#: Below this radius a node's children are its points.
LEAST_RADIUS = 1 / 64
#: Nodes of at most this many points have their points as children.
FEW = 8
#: Distances computed at once.
BLOCK = 1 << 19
#: Child pairs from which one matrix product per node pair is cheaper than gathering rows.
DENSE = 1 << 11
_SLACK = 1e-7


class CoverTree(NamedTuple):
    """Points in tree order, and nodes that each hold the range ``lo:hi`` of them.

    A node's children are ``child:child + children``. A single point is a node of radius
    0 and its own child.
    """

    vectors: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    centre: np.ndarray
    lo: np.ndarray
    hi: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    children: np.ndarray

    def dump(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **self._asdict())
        return out.getvalue()


def load(data: bytes) -> CoverTree:
    arrays = np.load(io.BytesIO(data))
    return CoverTree(**{name: arrays[name] for name in CoverTree._fields})


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, however large or small they are."""
    x = vectors.astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def cover(x: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Centres more than ``radius`` apart that cover ``x``, the first row among them, and each row's nearest one."""
    least = 1 - radius * radius / 2  # inner product at that distance
    found: list[int] = []
    for start in range(0, len(x), 256):
        rows = x[start: start + 256]
        free = np.ones(len(rows), bool)
        for lo in range(0, len(found), 4096):
            free &= (rows @ x[found[lo: lo + 4096]].T < least).all(axis=1)
        among = rows @ rows.T >= least
        for i in np.flatnonzero(free):
            if free[i]:
                found.append(start + int(i))
                free &= ~among[i]
    centres = np.array(found)
    step = max(1, BLOCK // len(centres))
    nearest = np.concatenate([(x[i: i + step] @ x[centres].T).argmax(axis=1) for i in range(0, len(x), step)])
    nearest[centres] = np.arange(len(centres))
    return centres, nearest


def build(vectors: np.ndarray, keys: np.ndarray, weights: np.ndarray) -> CoverTree:
    """The tree of unit ``vectors``, at least one."""
    order = np.arange(len(vectors))
    nodes = [[0, 0, len(vectors), 0.0, 0, 1]]  # centre, lo, hi, radius, first child, number of children
    radii = [1.0]
    at = 0
    while at < len(nodes):
        centre, lo, hi = nodes[at][:3]
        if hi - lo == 1:
            nodes[at][4] = at
            at += 1
            continue
        inside = order[lo:hi]
        inside = np.concatenate([[centre], inside[inside != centre]])
        x, radius = vectors[inside], radii[at]
        cosine = x @ x[0]
        nodes[at][3] = float(np.sqrt(np.maximum(2 - 2 * cosine.min(), 0))) + 1e-12
        centres, nearest = np.zeros(1, np.int64), None
        while radius >= LEAST_RADIUS and len(centres) == 1 and hi - lo > FEW:
            centres, nearest = cover(x, radius)
            radius /= 2
        if len(centres) == 1:
            centres, nearest = np.arange(len(x)), np.arange(len(x))
        sizes = np.bincount(nearest, minlength=len(centres))
        order[lo:hi] = inside[np.argsort(nearest, kind="stable")]
        nodes[at][4:] = len(nodes), len(centres)
        stops = lo + np.cumsum(sizes)
        nodes += [[int(inside[c]), int(stop - n), int(stop), 0.0, 0, 1] for c, n, stop in zip(centres, sizes, stops, strict=True)]
        radii += [radius] * len(centres)
        at += 1
    centre, lo, hi, radius, child, children = (np.array(column) for column in zip(*nodes, strict=True))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return CoverTree(vectors[order], keys[order], weights[order], place[centre], lo, hi, radius, child, children)


def _products(many_a: np.ndarray, many_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For pairs with so many children each: the pair, and which child of either side, of every child pair."""
    total = many_a * many_b
    pair = np.repeat(np.arange(len(total)), total)
    nth = np.arange(len(pair)) - np.repeat(np.cumsum(total) - total, total)
    return pair, nth // many_b[pair], nth % many_b[pair]


def _merge(labels: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Component labels after linking ``u`` with ``v``; a label is the component's smallest member."""
    while True:
        a, b = labels[u], labels[v]
        apart = a != b
        if not apart.any():
            return labels
        u, v, a, b = u[apart], v[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _by_radius(t: CoverTree, node: int) -> list[np.ndarray]:
    """Children of a node: those that are points, then the balls."""
    children = np.arange(t.child[node], t.child[node] + t.children[node])
    point = t.radius[children] == 0
    return [c for c in (children[point], children[~point]) if len(c)]


def _near(a: CoverTree, left: np.ndarray, b: CoverTree, right: np.ndarray, cosine: float, far: float):
    """Blocks of node pairs that may hold links, with their centres' inner products.

    Single precision finds them; the products of what it finds are in double precision.
    """
    x, y = a.vectors[a.centre[left]], b.vectors[b.centre[right]]
    short_x, short_y = x.astype(np.float32), y.astype(np.float32)
    reach = a.radius[left].max() + b.radius[right].max()
    least = np.float32((cosine if reach == 0 else 1 - min(far + reach, 2) ** 2 / 2) - 1e-5)
    step = max(1, BLOCK // len(right))
    for start in range(0, len(left), step):
        part = slice(start, start + step)
        p, q = np.divmod(np.flatnonzero(short_x[part] @ short_y.T >= least), len(right))
        if len(p) > BLOCK // 16:
            dot = (x[part] @ y.T)[p, q]
        else:
            dot = np.einsum("ij,ij->i", x[part][p], y[q])
        yield left[part][p], right[q], dot


class Links(NamedTuple):
    """Of each point of both trees in turn: summed weight of the other tree's linked points, and a component label."""

    weight: np.ndarray
    label: np.ndarray


def links(a: CoverTree, b: CoverTree, cosine: float) -> Links:
    """All pairs of a point of ``a`` and one of ``b`` with at least that cosine."""
    n, far = len(a.keys), np.sqrt(2 - 2 * cosine)
    labels = np.arange(n + len(b.keys))
    gained = [np.zeros(len(t.keys) + 1, np.int64) for t in (a, b)]
    summed = [np.concatenate([[0], np.cumsum(t.weights)]) for t in (a, b)]
    whole = [np.zeros(len(t.lo), bool) for t in (a, b)]

    def judge(i: np.ndarray, j: np.ndarray, dot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Takes note of the node pairs that link whole; returns those still open."""
        nonlocal labels
        reach = a.radius[i] + b.radius[j]
        apart = np.sqrt(np.maximum(2 - 2 * dot, 0))
        linked = np.where(reach == 0, dot >= cosine, apart + reach <= far - _SLACK)
        undecided = (reach > 0) & ~linked & (apart - reach <= far + _SLACK)
        if linked.any():
            x, y = i[linked], j[linked]
            for side, own, other, t, u in ((0, x, y, a, b), (1, y, x, b, a)):
                more = summed[1 - side][u.hi[other]] - summed[1 - side][u.lo[other]]
                np.add.at(gained[side], t.lo[own], more)
                np.subtract.at(gained[side], t.hi[own], more)
                whole[side][own] = True
            labels = _merge(labels, a.lo[x], n + b.lo[y])
        return i[undecided], j[undecided]

    root = np.zeros(1, np.int64)
    waiting = [judge(root, root, np.array([a.vectors[a.centre[0]] @ b.vectors[b.centre[0]]]))]
    while waiting:
        i, j = waiting.pop()
        if not len(i):
            continue
        size = a.children[i] * b.children[j]
        dense = size >= DENSE
        for x, y in zip(i[dense].tolist(), j[dense].tolist(), strict=True):
            for left in _by_radius(a, x):
                for right in _by_radius(b, y):
                    waiting += [judge(*found) for found in _near(a, left, b, right, cosine, far)]
        i, j, size = i[~dense], j[~dense], size[~dense]
        if not len(i):
            continue
        cuts = np.searchsorted(np.cumsum(size), np.arange(0, size.sum(), BLOCK // 16), side="right")
        for lo, hi in zip(cuts, [*cuts[1:], len(i)], strict=True):
            if lo < hi:
                pair, p, q = _products(a.children[i[lo:hi]], b.children[j[lo:hi]])
                x, y = a.child[i[lo:hi]][pair] + p, b.child[j[lo:hi]][pair] + q
                waiting.append(judge(x, y, np.einsum("ij,ij->i", a.vectors[a.centre[x]], b.vectors[b.centre[y]])))

    for side, t, shift in ((0, a, 0), (1, b, n)):  # points of a node that linked whole are connected
        at = np.flatnonzero(whole[side] & (t.hi - t.lo > 1))
        node, nth, _ = _products(t.hi[at] - t.lo[at], np.ones(len(at), np.int64))
        first = t.lo[at][node] + shift
        labels = _merge(labels, first, first + nth)
    return Links(np.concatenate([np.cumsum(g)[:-1] for g in gained]), labels)
