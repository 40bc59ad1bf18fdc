"""Find benchmark passages in training documents by winnowed fingerprints.

Every benchmark item stands for its windows: runs of ``WINDOW`` consecutive words,
or the whole item if it has fewer. A document word is *hit* if it lies in any
occurrence of a window.

Winnowing keeps, of every six neighbouring 5-word hashes, the smallest (the last of
equals). Two texts that share ten words in a row share all six hashes there, so both
keep the same one. Joining the kept fingerprints therefore meets every shared window,
and comparing the five words on either side extends each meeting to the shared run.
Items shorter than a window are looked up at their own length.

Null and empty texts have no words, no hits and no fingerprints; repeated rows are
each judged alike; items without words never occur. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.text import SHORT_CHUNK_BYTES, Words, checkpoint, chunks, free_memory, grams, word_hashes

#: Words in a window; shared runs at least this long are always found.
WINDOW = 10
#: Words in a fingerprinted run. A run and its margins on both sides cover every window around it.
GRAM = 5
MARGIN = WINDOW - GRAM
#: Slots of the table that tells which fingerprints any benchmark item has. A
#: fuller table lets more documents' fingerprints into the join, which decides.
SLOTS = 1 << 22

_HIT = pa.struct([("gram", pa.int64()), ("at", pa.int32()), ("words", pa.int32()),
                  ("before", pa.list_(pa.int64())), ("after", pa.list_(pa.int64()))])
_HIT_DDL = "struct<gram:bigint,at:int,words:int,before:array<bigint>,after:array<bigint>>"


def winnow(hashes: np.ndarray, at: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Positions in ``hashes`` of the smallest of every ``MARGIN + 1`` neighbours of one text."""
    span = MARGIN + 1
    n = len(hashes) - span + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    best, where = hashes[:n].copy(), np.arange(n)
    for i in range(1, span):
        lower = hashes[i: i + n] <= best
        best[lower] = hashes[i: i + n][lower]
        where[lower] = np.flatnonzero(lower) + i
    owner = np.searchsorted(first, at, side="right")
    return np.unique(where[owner[:n] == owner[span - 1:]])


def _fingerprints(words: Words, short: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, hashes, word positions): winnowed runs, then all runs of the ``short`` lengths."""
    hashes, at = grams(words, GRAM)
    kept = winnow(hashes, at, words.first)
    yield WINDOW, hashes[kept], at[kept]
    for size in short:
        hashes, at = grams(words, size)
        yield size, hashes ^ np.uint64(size), at


def _rows(words: Words, found: list[tuple[int, np.ndarray, np.ndarray]], outside: int) -> list[list[dict]]:
    """Per text, its fingerprints with the words around them; ``outside`` stands where the text ends."""
    rows: list[list[dict]] = [[] for _ in range(len(words.first) - 1)]
    signed = words.hashes.view(np.int64)
    for size, hashes, at in found:
        owners = np.searchsorted(words.first, at, side="right") - 1
        for gram, i, owner in zip(hashes.view(np.int64).tolist(), at.tolist(), owners.tolist(), strict=True):
            lo, hi = int(words.first[owner]), int(words.first[owner + 1])
            before = after = []
            if size == WINDOW:
                before = signed[max(lo, i - MARGIN): i][::-1].tolist()
                after = signed[i + GRAM: min(hi, i + WINDOW)].tolist()
                before += [outside] * (MARGIN - len(before))
                after += [outside] * (MARGIN - len(after))
            rows[owner].append({"gram": gram, "at": i - lo, "words": GRAM if size == WINDOW else size,
                                "before": before, "after": after})
    return rows


def _benchmark_fingerprints(items: DataFrame) -> DataFrame:
    """One row per fingerprint of each item: ``item_id``, then the fields of a hit."""

    def fingerprint(batches):
        free_memory()
        for batch in batches:
            for lo, hi in chunks(batch.column("text"), SHORT_CHUNK_BYTES):
                part = batch.slice(lo, hi - lo)
                words = word_hashes(part.column("text"))
                lengths = np.diff(words.first)
                found = []
                for size, hashes, at in _fingerprints(words, sorted({int(n) for n in lengths if 0 < n < WINDOW})):
                    own = lengths[np.searchsorted(words.first, at, side="right") - 1]
                    keep = own >= WINDOW if size == WINDOW else own == size
                    found.append((size, hashes[keep], at[keep]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("item_id"), pa.array(lengths, pa.int64()), pa.array(_rows(words, found, 1), pa.list_(_HIT))],
                    ["item_id", "n_words", "hits"])

    rows = items.select(F.col("item_id").cast("string"), "text").mapInArrow(
        fingerprint, f"item_id string, n_words bigint, hits array<{_HIT_DDL}>")
    return rows.select("item_id", "n_words", F.explode("hits").alias("hit")).select("item_id", "n_words", "hit.*")


def scan_documents(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Hits of every document: ``id``, ``text_key``, ``n_words``, ``spans`` and ``items``.

    ``spans`` lists the hit word ranges as (start, stop), unordered and overlapping;
    ``items`` the ids of the items that have an occurring window. ``text_key`` is a
    hash of the text, which tells apart documents that share an id.
    """
    known = checkpoint(_benchmark_fingerprints(items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text"))))
    short = sorted(r[0] for r in known.where(F.col("n_words") < WINDOW).select("n_words").distinct().collect())
    present = np.zeros(SLOTS, dtype=bool)
    slots = known.select(F.expr(f"gram & {SLOTS - 1}").cast("int").alias("slot")).distinct()
    present[[r[0] for r in slots.collect()]] = True  # at most SLOTS integers
    table = docs.sparkSession.sparkContext.broadcast(np.packbits(present))

    def scan(batches):
        free_memory()
        present = np.unpackbits(table.value).view(bool)
        for batch in batches:
            for lo, hi in chunks(batch.column("text"), SHORT_CHUNK_BYTES):
                part = batch.slice(lo, hi - lo)
                words = word_hashes(part.column("text"))
                found = []
                for size, hashes, at in _fingerprints(words, short):
                    keep = present[hashes & np.uint64(SLOTS - 1)]
                    found.append((size, hashes[keep], at[keep]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text_key"), pa.array(np.diff(words.first), pa.int64()),
                     pa.array(_rows(words, found, 0), pa.list_(_HIT))],
                    ["id", "text_key", "n_words", "hits"])

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    scanned = checkpoint(rows.mapInArrow(scan, f"id {id_type}, text_key bigint, n_words bigint, hits array<{_HIT_DDL}>"))

    hits = scanned.select("id", "text_key", F.explode("hits").alias("h")).select("id", "text_key", "h.*").distinct()
    met = hits.alias("d").join(known.alias("b"), ["gram", "words"])

    def shared(side: str):
        """How many words next to the fingerprint agree, going outwards."""
        equal = [F.col(f"d.{side}")[i] == F.col(f"b.{side}")[i] for i in range(MARGIN)]
        count = F.when(~equal[0], 0)
        for i in range(1, MARGIN):
            count = count.when(~equal[i], i)
        return count.otherwise(MARGIN)

    runs = met.select("id", "text_key", "item_id", "d.at", "words", (F.col("n_words") < WINDOW).alias("whole"),
                      shared("before").alias("left"), shared("after").alias("right"))
    runs = runs.where(F.col("whole") | (F.col("left") + F.col("right") >= MARGIN)).select(
        "id", "text_key", "item_id",
        F.when(F.col("whole"), F.col("at")).otherwise(F.col("at") - F.col("left")).alias("start"),
        (F.col("at") + F.col("words") + F.when(F.col("whole"), 0).otherwise(F.col("right"))).alias("stop"))
    found = runs.groupBy("id", "text_key").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans"), F.collect_set(F.coalesce("item_id", F.lit(""))).alias("items"))
    left = scanned.select("id", "text_key", "n_words").alias("l")
    return left.join(found.alias("r"), F.col("l.id").eqNullSafe(F.col("r.id")) & (F.col("l.text_key") == F.col("r.text_key")), "left").select(
        "l.id", "l.text_key", "n_words",
        F.coalesce("spans", F.array().cast("array<struct<start:int,stop:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def hit_words(spans) -> F.Column:
    """Number of distinct words in a list of (start, stop) ranges."""
    ordered = F.array_sort(spans)
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n"))

    def add(acc, span):
        fresh = F.greatest(F.lit(0), span["stop"] - F.greatest(acc["end"], span["start"]))
        return F.struct(F.greatest(acc["end"], span["stop"]).alias("end"), (acc["n"] + fresh).alias("n"))

    return F.aggregate(ordered, start, add, lambda acc: acc["n"])


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: its word count, hit words, and the items whose windows occur in it."""
    found = scan_documents(docs, items)
    return found.select(
        F.col("id").alias("doc_id"), "n_words", hit_words(F.col("spans")).alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents in which any benchmark window occurs; all columns kept."""
    bad = scan_documents(docs, items).where(F.size("spans") > 0).select(
        F.col("id").alias("bad_id"), F.col("text_key").alias("bad_key")).distinct()
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("bad_id")) & (F.xxhash64("row.text") == F.col("bad_key"))
    return rows.join(bad, same, "left_anti").select("row.*")
