"""Personal data in documents: fixed patterns, and a skip-chain conditional random field for what they miss.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. The field
then labels all tokens with a digit or an ``@`` in the whole document. A token's label
depends on its shape and its neighbours' shapes, on the label of the token before and after (chain
links), and on the labels of the previous and next token with the same characters or
digits, however far away (skip links). Pattern finds are fixed evidence; loopy
message passing carries them along the links. So a phone number that is repeated without
its ``+`` is found too. Tokens that come out as personal data add spans; no pattern find is lost.

The field learns from the pattern finds of at most ``MAX_TRAINING_ROWS`` documents, by
pseudo-likelihood. Null and empty texts have no spans, repeated rows have equal ones. Positions are
code points, ends exclusive. Other columns are ignored.
"""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # the last is: no personal data
MAX_TRAINING_ROWS = 4_000
MAX_TRAINING_TOKENS = 100_000
FEATURE_SLOTS = 1 << 12
PASSES = 8
#: Log odds, before training, that tokens on a skip link have the same label.
SAME_LABEL = 6.0
#: Posterior probability at which a token becomes personal data.
CERTAIN = 0.5

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"\S+")
_DIGIT = re.compile("[0-9]")
_PUNCTUATION = ".,;:!?\"'()[]{}<>|*#$%&"

Span = tuple[int, int, int]  # place in KINDS, start, end


def _luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Finds of the fixed patterns, leftmost first within each kind."""
    spans = []
    end, at = 0, text.find("@")
    behind = 0
    while at >= 0:
        local = text[max(end, behind): at]
        start = at - (len(local) - len(local.rstrip(_LOCAL)))
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            spans.append((0, start, end))
        behind, at = at + 1, text.find("@", max(at + 1, end))
    if _DIGIT.search(text):
        spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x) <= 255 for x in m[0].split("."))]
        for kind, pattern, least, most in ((2, _CARD, 16, 19), (3, _PHONE, 8, 15)):
            for m in pattern.finditer(text):
                digits = "".join(_DIGIT.findall(m[0]))
                if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                    spans.append((kind, *m.span()))
    return spans


class Graph(NamedTuple):
    """Tokens of several texts. ``links`` are pairs of tokens, chain links first (``chain`` of them)."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    label: np.ndarray
    links: np.ndarray
    chain: int


def _shape(token: str) -> str:
    """The token with letters as ``a``, digits as ``9``, runs over three cut short."""
    shape = re.sub(r"[^\W\d_]", "a", re.sub(r"\d", "9", token[:80]))
    return re.sub(r"(.)\1{3,}", lambda m: m[1] * 3 + str(min(len(m[0]), 20)), shape)


def build_graph(texts: list[str], spans: list[list[Span]]) -> Graph:
    rows, features, chain, skip = [], [], [], []
    for i, text in enumerate(texts):
        if "@" not in text and not _DIGIT.search(text):
            continue
        found = sorted((start, end, kind) for kind, start, end in spans[i])
        last: dict[str, int] = {}
        before, previous, place = "", -1, 0
        for m in _TOKEN.finditer(text):
            token = m[0]
            if "@" not in token and not _DIGIT.search(token):
                before, previous = token.lower()[:20], -1
                continue
            core = token.strip(_PUNCTUATION) or token
            start = m.start() + token.find(core)
            end = start + len(core)
            while place < len(found) and found[place][1] <= start:
                place += 1
            label = next((kind for a, b, kind in found[place: place + 4] if a < end and b > start), LABELS - 1)
            node = len(rows)
            rows.append((i, start, end, label))
            shape = _shape(core)
            names = (f"s{shape}", f"n{sum(map(str.isdigit, core))}", f"d{core.count('.')}", f"@{'@' in core}", f"b{before}",
                     f"+{core[0] == '+'}", f"t{_shape(token[-1:])}", "constant")
            features.append([zlib.crc32(x.encode()) % FEATURE_SLOTS for x in names])
            if previous >= 0:
                chain.append((previous, node))
            digits = "".join(_DIGIT.findall(core))
            for key in {core.lower(), digits if len(digits) > 5 else core.lower()}:
                if key in last:
                    skip.append((last[key], node))
                last[key] = node
            before, previous = shape, node
    table = np.array(rows, dtype=np.int64).reshape(-1, 4)
    links = np.array(chain + skip, dtype=np.int64).reshape(-1, 2)
    return Graph(*table[:, :3].T, np.array(features, dtype=np.int64).reshape(-1, 8), table[:, 3], links, len(chain))


class Field(NamedTuple):
    """Weights: features by label, and label by label for chain and skip links."""

    node: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _around(graph: Graph) -> np.ndarray:
    """For each token, how many of its chain and of its skip neighbours have each label."""
    counts = np.zeros((len(graph.label), 2 * LABELS))
    for links, shift in ((graph.links[: graph.chain], 0), (graph.links[graph.chain:], LABELS)):
        for a, b in (links.T, links.T[::-1]):
            np.add.at(counts, (a, graph.label[b] + shift), 1)
    return counts


def fit(features: np.ndarray, around: np.ndarray, label: np.ndarray, rounds: int = 200) -> Field:
    """Maximise the probability of each label given the labels around it."""
    node = np.zeros((FEATURE_SLOTS, LABELS))
    link = np.zeros((2 * LABELS, LABELS))
    node[:, -1] = 0.1  # without evidence: no personal data
    link[LABELS:] = SAME_LABEL * np.eye(LABELS)
    prior = link.copy()
    if len(label):
        want = np.eye(LABELS)[label]
        sums = [np.zeros_like(node), np.zeros_like(link)]
        for _ in range(rounds):
            value = node[features].sum(axis=1) + around @ link
            p = np.exp(value - value.max(axis=1, keepdims=True))
            off = (want - p / p.sum(axis=1, keepdims=True)) / len(label)
            slope = np.zeros_like(node)
            np.add.at(slope, features.ravel(), np.repeat(off, features.shape[1], axis=0))
            both = (around.T @ off).reshape(2, LABELS, LABELS)
            both = (both + both.transpose(0, 2, 1)).reshape(link.shape) / 2  # links have no direction
            for weights, g, total in ((node, slope - 1e-5 * node, sums[0]), (link, both - 1e-2 * (link - prior), sums[1])):
                total += g * g
                weights += 0.3 * g / np.sqrt(total + 1e-12)
    return Field(node, link[:LABELS], link[LABELS:])


def infer(graph: Graph, field: Field) -> np.ndarray:
    """Posterior label probabilities of each token by loopy message passing; pattern finds stay fixed."""
    own = field.node[graph.features].sum(axis=1)
    fixed = graph.label < LABELS - 1
    own[fixed] = np.where(np.eye(LABELS)[graph.label[fixed]] > 0, 0.0, -50.0)
    a, b = np.concatenate([graph.links, graph.links[:, ::-1]]).T
    chain = np.arange(len(graph.links)) < graph.chain
    weight = np.where(np.concatenate([chain, chain])[:, None, None], field.chain, field.skip)
    back = np.roll(np.arange(len(a)), len(graph.links))
    message = np.zeros((len(a), LABELS))
    belief = own
    for _ in range(PASSES if len(a) else 0):
        out = (belief[a] - message[back])[:, :, None] + weight
        top = out.max(axis=1)
        out = top + np.log(np.exp(out - top[:, None]).sum(axis=1))
        message = 0.5 * message + 0.5 * (out - out.max(axis=1, keepdims=True))
        belief = own.copy()
        np.add.at(belief, b, message)
    p = np.exp(belief - belief.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def further_spans(texts: list[str], spans: list[list[Span]], field: Field) -> list[list[Span]]:
    """Spans that the field adds to each text; neighbouring tokens of one kind make one span."""
    graph = build_graph(texts, spans)
    added: list[list[Span]] = [[] for _ in texts]
    if not len(graph.label):
        return added
    p = infer(graph, field)
    best = p.argmax(axis=1)
    fresh = (graph.label == LABELS - 1) & (best < LABELS - 1) & (p.max(axis=1) >= CERTAIN)
    joined = set(map(tuple, graph.links[: graph.chain].tolist()))
    last = -1
    for node in np.flatnonzero(fresh).tolist():
        mine = added[graph.text[node]]
        start, end = int(graph.start[node]), int(graph.end[node])
        if last >= 0 and (last, node) in joined and best[last] == best[node]:
            start = mine.pop()[1]
        mine.append((int(best[node]), start, end))
        last = node
    return added


def train(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> Field:
    """Learn the field from pattern finds in the documents with the smallest hashes that have a digit or an ``@``."""
    rows = docs.select(F.xxhash64(id_col, text_col).alias("hash"), F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9@]"))
    limit = rows.select("hash").orderBy("hash").limit(MAX_TRAINING_ROWS).agg(F.max("hash")).first()[0]
    if limit is None:
        return fit(np.zeros((0, 8), np.int64), np.zeros((0, 2 * LABELS)), np.zeros(0, np.int64))

    def tokens(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            graph = build_graph(texts, [pattern_spans(t) for t in texts])
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(graph.features), pa.list_(pa.int64())), pa.array(list(_around(graph)), pa.list_(pa.float64())), pa.array(graph.label)],
                ["features", "around", "label"])

    table = rows.where(F.col("hash") <= limit).select("text").mapInArrow(
        tokens, "features array<bigint>, around array<double>, label bigint").limit(MAX_TRAINING_TOKENS).toArrow()
    lists = lambda name: table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return fit(lists("features").reshape(-1, 8), lists("around").reshape(-1, 2 * LABELS), table.column("label").to_numpy())


def find_personal_data(docs: DataFrame, field: Field, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` with ``base`` and ``all`` spans of each document (kind, start, end), by kind, then start."""
    shared = docs.sparkSession.sparkContext.broadcast(field)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    ordered = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(spans)]

    def find(batches):
        for batch in batches:
            for lo in range(0, len(batch), 512):
                part = batch.slice(lo, 512)
                texts = [t or "" for t in part.column("text").to_pylist()]
                base = [pattern_spans(t) for t in texts]
                more = further_spans(texts, base, shared.value)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([ordered(x) for x in base], pa.list_(span)),
                     pa.array([ordered(x + y) for x, y in zip(base, more, strict=True)], pa.list_(span))], ["id", "base", "all"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    return rows.mapInArrow(find, f"id {rows.schema['id'].dataType.simpleString()}, base {spans}, all {spans}")


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: pattern finds by kind and their digest, and all spans as text."""
    found = find_personal_data(docs, train(docs))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(F.col("id").alias("doc_id"), *[count(k) for k in KINDS], F.sha2(joined("base"), 256).alias("base_sha256"), joined("all").alias("spans"))
