"""Language of documents by prediction by partial matching.

Every language has a context tree over the bytes of its texts: how often each byte followed
the four, three, two, one and no bytes before it. The tree predicts a byte from the longest
context that it has seen; an escape, as likely as the context was varied, leads to the next shorter
one, which leaves out the bytes already ruled out. The code length of a text is
the sum of the negative log probabilities, with the counts frozen; the language that
codes a text shortest is its prediction, and the score its posterior probability among all languages.

Trees hold only what occurs, so they grow with the variety of the texts, not with their number. They count all training
texts. A null text, or one without a letter, is ``und`` with score 0, and so is every text
if there is nothing to learn from. Ties go to the first language by name.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.text import chunks, flat
from txnrisk.llm.toxicity import fold

#: Bytes of context.
ORDER = 4
SYMBOLS = 256
UNKNOWN = "und"
#: Distinct runs of bytes that a task collects before it adds them up.
_HELD = 1 << 22


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts with the ``ORDER`` bytes before it as one number; each text starts after spaces."""
    data, offsets = flat(column)
    gram = data.astype(np.uint64)
    starts = offsets[:-1][np.diff(offsets) > 0]
    for back in range(1, ORDER + 1):
        before = np.full(len(data), 32, dtype=np.uint8)
        before[back:] = data[:-back]
        for i in range(back):
            before[np.minimum(starts + i, len(data) - 1)[starts + i < len(data)]] = 32
        gram |= before.astype(np.uint64) << np.uint64(8 * back)
    return gram, offsets


class Level(NamedTuple):
    """What followed the contexts of one length."""

    grams: np.ndarray  # contexts with the byte that followed, ascending
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    shorter: np.ndarray  # how often the bytes that followed a context followed the next shorter one


def _shortened(gram: np.ndarray, order: int) -> np.ndarray:
    return gram & np.uint64((1 << 8 * (order + 1)) - 1)


def _place(among: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(among, wanted), len(among) - 1)
    return np.where(among[at] == wanted, at, -1)


def context_tree(gram: np.ndarray, counts: np.ndarray, order: int = ORDER) -> list[Level]:
    """The levels of a language's tree, the shortest context first, from distinct ``grams`` and how often each occurs."""
    levels: list[Level] = []
    for length in range(order + 1):
        keys, at = np.unique(_shortened(gram, length), return_inverse=True)
        times = np.bincount(at, counts, len(keys))
        contexts, starts = np.unique(keys >> np.uint64(8), return_index=True)
        below = levels[-1].counts[_place(levels[-1].grams, _shortened(keys, length - 1))] if levels else np.zeros(len(keys))
        levels.append(Level(keys, times, contexts, np.add.reduceat(times, starts), np.diff(np.append(starts, len(keys))), np.add.reduceat(below, starts)))
    return levels


def code_lengths(levels: list[Level], gram: np.ndarray) -> np.ndarray:
    """Nats that the last byte of each gram costs after the bytes before it."""
    cost, open_ = np.zeros(len(gram)), np.ones(len(gram), dtype=bool)  # open: not yet coded
    ruled_out, out_kinds = np.zeros(len(gram)), np.zeros(len(gram))
    for order in range(len(levels) - 1, -1, -1):
        level, wanted = levels[order], _shortened(gram, order)
        context, place = _place(level.contexts, wanted >> np.uint64(8)), _place(level.grams, wanted)
        seen = context >= 0
        kinds = np.where(seen, level.kinds[context] - out_kinds, 0)
        all_ = np.where(seen, level.totals[context] - ruled_out, 0) + kinds
        here = open_ & (place >= 0)
        open_ &= ~here
        escapes = open_ & (kinds > 0)
        cost[here] += np.log(all_[here] / level.counts[place[here]])
        cost[escapes] += np.log(all_[escapes] / kinds[escapes])
        ruled_out, out_kinds = np.where(seen, level.shorter[context], 0), np.where(seen, level.kinds[context], 0)
    cost[open_] += np.log(np.maximum(SYMBOLS - out_kinds[open_], 1))
    return cost


def train(texts: DataFrame) -> dict[str, list[Level]]:
    """The context tree of each language from all rows of ``text`` and ``lang``."""

    def added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)

    def count(batches):
        held: dict[str, list] = {}
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), dtype=object)
            for lo, hi in chunks(batch.column("text")):
                gram, offsets = grams(batch.column("text").slice(lo, hi - lo))
                for name in set(names[lo:hi]):
                    own = np.repeat(names[lo:hi] == name, np.diff(offsets))
                    parts = held.setdefault(name, [])
                    parts.append(np.unique(gram[own], return_counts=True))
                    if sum(len(k) for k, _ in parts[1:]) > max(_HELD, len(parts[0][0])):
                        held[name] = [added(parts)]
        for name, parts in held.items():
            keys, times = added(parts)
            for i in range(0, len(keys), 1 << 16):
                part = slice(i, i + (1 << 16))
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(keys[part]), pa.string()), pa.array(keys[part].view(np.int64)), pa.array(times[part])],
                                                 ["lang", "gram", "n"])

    counted = texts.select("text", "lang").mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    trees = {}
    for name in sorted(pc.unique(table.column("lang")).to_pylist()):
        own = table.filter(pc.equal(table.column("lang"), name))
        trees[name] = context_tree(own.column("gram").to_numpy().view(np.uint64), own.column("n").to_numpy())
    return trees


def predict(docs: DataFrame, trees: dict[str, list[Level]], *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``lang_pred`` and ``score`` of every document."""
    languages = list(trees)
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def apply(batches):
        for batch in batches:
            for lo, hi in chunks(batch.column("text")):
                part = batch.slice(lo, hi - lo)
                gram, offsets = grams(part.column("text"))
                has_letter = np.asarray(part.column("has_letter").fill_null(False).to_numpy(zero_copy_only=False), dtype=bool)
                length = np.zeros((len(languages), hi - lo))
                filled = np.flatnonzero(np.diff(offsets) > 0)
                distinct, at = np.unique(gram, return_inverse=True)
                for i, name in enumerate(languages if len(filled) else []):
                    length[i, filled] = np.add.reduceat(code_lengths(shared.value[name], distinct)[at], offsets[filled])
                best = length.argmin(axis=0)
                score = 1 / np.exp(np.clip(length.min(axis=0) - length, -700, 0)).sum(axis=0)
                names = [languages[b] if known else UNKNOWN for b, known in zip(best, has_letter, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names, pa.string()), pa.array(np.where(has_letter, score, 0.0))],
                                                 ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(text_col).rlike(r"\p{L}").alias("has_letter"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    if not languages:
        return rows.select("id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(apply, schema)


def identify_languages(docs: DataFrame) -> DataFrame:
    """Language of every document, learnt outside the held-out fold of ids."""
    known = docs.where((fold(F.col("doc_id"), 4) != 2) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    return predict(docs, train(known)).select(
        F.col("id").alias("doc_id"), (fold(F.col("id"), 4) == 2).alias("held_out"), "lang_pred", "score")
