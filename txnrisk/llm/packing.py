"""Pack tokenised documents into training sequences of a fixed length.

A document is its token ids and an end token. Only documents longer than a sequence
are cut, into full pieces and a rest. Pieces then fill sequences by best fit, longest
first: each goes where the least room is left that still holds it.

Pieces of equal length are interchangeable, and so are sequences with equal room, so a
bulk-synchronous round places all pieces of one length at once. Spark sorts pieces into
lengths and counts them; a round finds the successor of the length among the rooms,
hands out places there by rank, files the sequences under the room they have left, and
goes on to the next room until the length is placed. The rounds see one number per length,
never a piece. Their outcome, ranges of ranks with their places, goes back to
the pieces, which look up their own by their distributed rank. That is exactly sequential best fit.

Null and empty texts are documents of one end token. Every row is packed, repeated
rows too. Other columns are ignored.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.text import checkpoint, keep_for_now

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
#: Pieces of one length that are ranked in one task.
RANKED_TOGETHER = 100_000
#: Token ids kept for words seen before, in each worker process.
KNOWN_WORDS = 1_200_000
_SPLIT_ONLY_HERE = re.compile("[\x1c-\x1f]")


class WordTokenizer:
    """Token ids of texts by a vocabulary that never merges across white space.

    Each distinct word is encoded once and remembered; the ids of a text are those of its words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.encode = Tokenizer.from_file(path).encode_batch_fast
        self.known: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        known, out = self.known, []
        for text in texts:
            if _SPLIT_ONLY_HERE.search(text):  # str.split() also parts words there; the tokenizer doesn't
                out.append(np.array(self.encode([text], add_special_tokens=False)[0].ids, "<u4").tobytes())
                continue
            words = text.split()
            new = list({w for w in words if w not in known})
            if new:
                if len(known) > KNOWN_WORDS:
                    known.clear()
                    new = list(set(words))
                for word, coded in zip(new, self.encode(new, add_special_tokens=False), strict=True):
                    known[word] = np.array(coded.ids, "<u4").tobytes()
            out.append(b"".join([known[w] for w in words]))
        return out


@lru_cache(1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


keep_for_now(_tokenizer.cache_clear)


def pieces(docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise and cut: ``id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and a ``salt`` to spread by."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    end = np.array([END_TOKEN], "<u4").tobytes()
    full = 4 * SEQUENCE_TOKENS

    def cut(batches):
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            for lo in range(0, len(batch), 256):
                part = batch.slice(lo, 256)
                owner, piece, start, length, crc = [], [], [], [], []
                for i, ids in enumerate(tokenizer.ids([t or "" for t in part.column("text").to_pylist()])):
                    ids += end
                    for n, a in enumerate(range(0, len(ids), full)):
                        owner.append(i)
                        piece.append(n)
                        start.append(a // 4)
                        length.append(len(ids[a: a + full]) // 4)
                        crc.append(zlib.crc32(ids[a: a + full]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64())], ["id", "piece", "start", "length", "ids_crc32"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> dict[int, list[tuple[int, int, int, int]]]:
    """Places for ``counts[length]`` pieces of each length: per length, runs in order of rank.

    A run (first rank, first sequence, pieces per sequence, first offset) holds until the next
    one's first rank; its pieces lie one after another in a sequence, then in the next sequence.
    """
    rooms: list[int] = []  # rooms that some sequence has, ascending
    sequences: dict[int, list[tuple[int, int]]] = {}  # by room: (first sequence, how many)
    made = 0
    places: dict[int, list[tuple[int, int, int, int]]] = {}

    def put(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in sequences:
                insort(rooms, room)
                sequences[room] = []
            sequences[room].append((first, many))

    for length in sorted(counts, reverse=True):
        left, rank, runs = counts[length], 0, places.setdefault(length, [])
        while left:
            successor = bisect_left(rooms, length)
            if successor < len(rooms):
                room = rooms[successor]
                first, many = sequences[room].pop()
                if not sequences[room]:
                    del sequences[room], rooms[successor]
            else:
                room, first, many = capacity, made, -(-left // (capacity // length))
                made += many
            each = room // length
            runs.append((rank, first, each, capacity - room))
            full, rest = divmod(min(left, many * each), each)
            put(room - each * length, first, full)
            if rest:
                put(room - rest * length, first + full, 1)
            used = full + (rest > 0)
            put(room, first + used, many - used)
            rank += full * each + rest
            left -= full * each + rest
    return places


def pack(docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``."""
    cut = checkpoint(pieces(docs, tokenizer_path, id_col=id_col, text_col=text_col))
    counts = {r[0]: r[1] for r in cut.groupBy("length").count().collect()}  # at most SEQUENCE_TOKENS rows
    places = cut.sparkSession.sparkContext.broadcast(
        {length: np.array(runs, dtype=np.int64) for length, runs in best_fit(counts).items()})

    # rank pieces of a length: within shares of bounded size, then behind the shares before
    most = max(counts.values(), default=0) // RANKED_TOGETHER + 1
    shares = F.create_map(*[F.lit(x) for n in counts for x in (n, counts[n] // RANKED_TOGETHER + 1)]) if most > 1 else None
    share = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), shares[F.col("length")]) if most > 1 else F.lit(0).cast("bigint")
    cut = cut.withColumn("share", share)
    sizes = cut.groupBy("length", "share").count()
    before = sizes.select("length", "share", (F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count")).alias("before"))
    order = Window.partitionBy("length", "share").orderBy("id", "piece", "ids_crc32")
    ranked = cut.withColumn("rank", F.row_number().over(order).cast("bigint") - 1)
    if most > 1:
        ranked = ranked.join(before, ["length", "share"]).withColumn("rank", F.col("rank") + F.col("before"))

    def place(batches):
        for batch in batches:
            length, rank = np.asarray(batch.column("length")), np.asarray(batch.column("rank"))
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for n in np.unique(length).tolist():
                at = np.flatnonzero(length == n)
                runs = places.value[n]
                first_rank, first, each, start = runs[np.searchsorted(runs[:, 0], rank[at], side="right") - 1].T
                nth = rank[at] - first_rank
                sequence[at], offset[at] = first + nth // each, start + nth % each * n
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "piece", "start", "length", "ids_crc32")),
                                              pa.array(sequence), pa.array(offset)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    id_type = cut.schema["id"].dataType.simpleString()
    return ranked.select("id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        place, f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
