"""Toxicity of documents by a linear classifier over character n-grams.

The features are the runs of five to seven bytes that occur in a text (A-Z folded to
lower case), hashed into a fixed table. Each is scaled by the naive Bayes log-count
ratio: how much more often it occurs in toxic than in other training texts. A
logistic regression over the scaled features gives the score.

The classifier learns from at most ``max_rows`` labelled documents, those with the
smallest hashes of their ids, so a rerun takes the same ones; labels of documents
outside the training split never reach it. Scoring reads every text whole.

Null and empty texts have no features and get the score of the model's constant;
equal texts have equal scores; with no labels, or labels of one kind only, the score
is the share of toxic labels, or 0. Conflicting labels of a document count as toxic.
Texts of any length are read in pieces.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.text import checkpoint, chunks, flat, fold_ascii, free_memory

SIZES = (5, 6, 7)
SLOTS = 1 << 20
#: Features kept: those whose log-count ratio is this many standard errors from zero, the most certain first.
CERTAIN = 3.0
MAX_FEATURES = 20_000
MAX_TRAINING_ROWS = 20_000
#: Tasks over the training rows, however many partitions the documents have; each returns a table of counts.
TRAINING_TASKS = 16
#: Bytes of text whose n-grams are found at once.
PIECE = 1 << 18
#: Features of training rows that the regression handles at once.
BLOCK = 1 << 20
PENALTY = 1e-3


class Model(NamedTuple):
    slots: np.ndarray
    weights: np.ndarray
    constant: float


def features(column: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, slot) of the distinct n-grams of each text, only those in ``wanted`` if given.

    Works through the bytes in pieces, also within one text, so memory beyond the result stays small.
    """
    data, offsets = flat(column)
    found = [_piece(data, offsets, start, wanted) for start in range(0, len(data), PIECE)]
    keys = _distinct(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return keys // SLOTS, keys % SLOTS


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys.sort()
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def _piece(data: np.ndarray, offsets: np.ndarray, start: int, wanted: np.ndarray | None) -> np.ndarray:
    """Distinct text * SLOTS + slot of the n-grams that begin in the piece at ``start``."""
    folded = fold_ascii(data[start: start + PIECE + max(SIZES) - 1]).astype(np.uint64)
    begins = np.arange(start, min(start + PIECE, len(data)))
    text = np.searchsorted(offsets, begins, side="right") - 1
    room = offsets[text + 1] - begins
    found = []
    code = np.zeros(len(folded), dtype=np.uint64)
    for size in range(1, max(SIZES) + 1):
        n = len(folded) - size + 1
        if n <= 0:
            break
        code = (code[:n] << np.uint64(8)) | folded[size - 1:]
        if size in SIZES:
            n = min(n, len(begins))
            slot = ((code[:n] + np.uint64(size << 56)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)
            fits = room[:n] >= size
            at = np.flatnonzero(fits if wanted is None else fits & wanted[slot])
            found.append(text[at] * SLOTS + slot[at])
    return _distinct(np.concatenate(found)) if found else np.zeros(0, np.int64)


def fit(labelled: DataFrame) -> Model:
    """Train on ``text`` and ``toxic`` (0 or 1) of a bounded number of rows."""
    labelled = checkpoint(labelled.repartition(TRAINING_TASKS))

    def count(batches):
        free_memory()
        total = np.zeros((2, SLOTS), dtype=np.int32)
        rows = np.zeros(2, dtype=np.int64)
        for batch in batches:
            toxic = np.asarray(batch.column("toxic")).astype(np.int64)
            rows += np.bincount(toxic, minlength=2)
            for lo, hi in chunks(batch.column("text")):
                text, slot = features(batch.column("text").slice(lo, hi - lo))
                for kind in (0, 1):
                    total[kind] += np.bincount(slot[toxic[lo:hi][text] == kind], minlength=SLOTS).astype(np.int32)
        for kind in (0, 1):
            yield pa.RecordBatch.from_pydict({"toxic": [kind] * 65, "part": list(range(65)),
                                              "counts": [*np.split(total[kind], 64), rows[kind:kind + 1].astype(np.int32)]},
                                             pa.schema([("toxic", pa.int32()), ("part", pa.int32()), ("counts", pa.list_(pa.int32()))]))

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.asarray(x.values, dtype=np.int64) for x in table.column("counts"))
        return table.select(["toxic", "part"]).slice(0, 1).append_column("counts", pa.array([total], pa.list_(pa.int64())))

    sums = labelled.mapInArrow(count, "toxic int, part int, counts array<int>").groupBy("toxic", "part").applyInArrow(
        add, "toxic int, part int, counts array<bigint>").toArrow().sort_by([("toxic", "ascending"), ("part", "ascending")])
    counts = [np.asarray(x.values) for x in sums.column("counts")]
    rows = np.array([counts[64][0], counts[129][0]] if counts else [0, 0], dtype=float)
    if not rows.all():
        share = rows[1] / max(rows.sum(), 1)
        return Model(np.zeros(0, np.int64), np.zeros(0), float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    other, toxic = np.concatenate(counts[:64]), np.concatenate(counts[65:129])
    ratio = np.log((toxic + 0.5) / (rows[1] + 1)) - np.log((other + 0.5) / (rows[0] + 1))
    certain = np.abs(ratio) / np.sqrt(1 / (toxic + 0.5) + 1 / (other + 0.5))
    order = np.argsort(-certain, kind="stable")[:MAX_FEATURES]
    slots = np.sort(order[certain[order] >= CERTAIN])
    ratio = ratio[slots]
    wanted = np.zeros(SLOTS, dtype=bool)
    wanted[slots] = True
    place = np.zeros(SLOTS, dtype=np.int32)
    place[slots] = np.arange(len(slots))

    def vectors(batches):
        free_memory()
        for batch in batches:
            for lo, hi in chunks(batch.column("text")):
                text, slot = features(batch.column("text").slice(lo, hi - lo), wanted)
                parts = np.split(place[slot], np.searchsorted(text, np.arange(1, hi - lo)))
                yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(lo, hi - lo), pa.array(parts, pa.list_(pa.int32()))],
                                                 ["toxic", "features"])

    table = labelled.mapInArrow(vectors, "toxic int, features array<int>").toArrow().combine_chunks()
    lists = table.column("features").combine_chunks()
    weights, constant = _regress(np.asarray(lists.offsets), np.asarray(lists.values), ratio, np.asarray(table.column("toxic")).astype(float))
    return Model(slots, weights * ratio, constant)


def _regress(first, column, scale, y, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression with a quadratic penalty on sparse rows, by accelerated gradient steps.

    Row ``i`` has the features ``column[first[i]:first[i + 1]]``, each with its ``scale`` as value.
    """
    n, m = len(y), len(scale)
    weights, constant = np.zeros(m), 0.0
    edges = np.unique(np.append(np.searchsorted(first, np.arange(first[0], first[-1], BLOCK)), n))
    blocks = list(zip(np.append(0, edges[:-1]), edges))

    def by_row(weights):
        """Sum of value times weight over the features of each row."""
        out, scaled = np.zeros(n), scale * weights
        for lo, hi in blocks:
            total = np.append(0.0, np.cumsum(scaled[column[first[lo]:first[hi]]]))
            out[lo:hi] = np.diff(total[first[lo:hi + 1] - first[lo]])
        return out

    def by_feature(rows):
        """Sum of value times the row's number over the rows of each feature."""
        out = np.zeros(m)
        for lo, hi in blocks:
            out += np.bincount(column[first[lo]:first[hi]], np.repeat(rows[lo:hi], np.diff(first[lo:hi + 1])), m)
        return scale * out

    # both kinds of rows count alike in total
    share = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    # the largest curvature is at most a quarter of the largest eigenvalue, found by power iteration
    v = np.ones(m) / max(np.sqrt(m), 1)
    top = 1.0
    for _ in range(20):
        v = by_feature(share * by_row(v))
        top = max(float(np.linalg.norm(v)), 1e-12)
        v /= top
    step, step_constant = 1 / (0.5 * top / n + PENALTY), 2.0
    ahead, ahead_constant, t = weights, constant, 1.0
    for _ in range(rounds):
        off = share * (1 / (1 + np.exp(-(by_row(ahead) + ahead_constant))) - y)
        gradient = by_feature(off) / n + PENALTY * ahead
        new, new_constant = ahead - step * gradient, ahead_constant - step_constant * float(off.mean())
        later = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead = new + (t - 1) / later * (new - weights)
        ahead_constant = new_constant + (t - 1) / later * (new_constant - constant)
        weights, constant, t = new, new_constant, later
    return weights, constant


def training_rows(docs: DataFrame, labels: DataFrame, in_training, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``text`` and ``toxic`` of at most ``max_rows`` labelled documents for whose id ``in_training`` holds."""
    chosen = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & in_training(F.col("doc_id"))).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def score(docs: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text_key`` (a hash of the text) and ``score`` (0 to 1) of every document."""
    table = np.zeros(SLOTS, dtype=np.float64)
    table[model.slots] = model.weights
    shared = docs.sparkSession.sparkContext.broadcast((table, model.constant))

    def apply(batches):
        free_memory()
        table, constant = shared.value
        wanted = table != 0
        for batch in batches:
            for lo, hi in chunks(batch.column("text")):
                part = batch.slice(lo, hi - lo)
                text, slot = features(part.column("text"), wanted)
                total = np.bincount(text, table[slot], hi - lo) + constant
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text_key"), pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))],
                    ["id", "text_key", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    return rows.mapInArrow(apply, f"id {rows.schema['id'].dataType.simpleString()}, text_key bigint, score double")


def fold(doc_id, parts: int):
    """Which of ``parts`` folds a document is in, by the CRC of its id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every document, learnt outside the held-out fold of ids."""
    model = fit(training_rows(docs, labels, lambda doc_id: fold(doc_id, 5) != 0))
    return score(docs, model).select(
        F.col("id").alias("doc_id"), (fold(F.col("id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labelled_docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those scored 0.5 or more by a model trained on ``labelled_docs``; all columns kept."""
    scored = score(docs, fit(training_rows(labelled_docs, labels, lambda doc_id: F.lit(True))))
    bad = scored.where("score >= 0.5").select(F.col("id").alias("bad_id"), F.col("text_key").alias("bad_key")).distinct()
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("bad_id")) & (F.xxhash64("row.text") == F.col("bad_key"))
    return rows.join(bad, same, "left_anti").select("row.*")
