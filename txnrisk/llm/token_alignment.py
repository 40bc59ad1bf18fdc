"""How the tokens of two tokenizers line up in the same texts.

Tokenizer A is a byte-level BPE and reads a space before the text; tokenizer B is a piece
BPE that adds this space itself. Byte offsets where tokens of both end cut the two
sequences into groups, and every A token of a group is linked with every B token of it.

Groups are found by pointer jumping: every token points to the farthest-right token that
overlaps it, and doubling the jumps takes all tokens at once to the last of their group.
Neither tokenizer joins text across a space that follows other text, so each distinct
stretch between such places is aligned once and remembered for a while.

Pairs of ids are counted over the corpus by the documents that hold them linked. Documents
are taken in chunks of bounded size, and a chunk sends each distinct pair once, so that
frequent pairs meet no single task.

A text that is null or empty, or that the tokens of either side don't spell exactly, has no
tokens: its counts are 0 and its digest is ''. Every row gets a result, repeated rows too.
A text of any length works; one without any spaces needs about 200 bytes of memory for each
of its bytes. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.materialize import materialize
from txnrisk.llm.text import chunks, keep_for_now

#: Bytes of text whose pairs are counted together; a longer document is a chunk of its own.
CHUNK_BYTES = 4 << 20
#: Stretches remembered by each worker process, and bytes of text in them.
KNOWN, KNOWN_BYTES = 350_000, 16 << 20
_NEXT_WORD = re.compile(r"(?<=\S)(?= )")
_ODD_SPACES = re.compile(r"\s |^ | $")


def byte_level_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves; the other bytes, in order, are
    written as the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def stretches(text: str) -> list[str]:
    """``text`` in pieces that follow each other with a space between."""
    if not _ODD_SPACES.search(text):
        return text.split(" ")
    parts = [part[1:] for part in _NEXT_WORD.split(" " + text)]
    if len(parts) > 1 and not parts[-1]:  # a tokenizer reads a lone last space as part of what is before
        parts[-2:] = [parts[-2] + " "]
    return parts


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of every A and B token, given where each ends; both sequences end together."""
    n = len(ends_a)
    starts_a, starts_b = (np.concatenate([[0], e[:-1]]) for e in (ends_a, ends_b))
    over_a = np.searchsorted(starts_b, ends_a) - 1  # the last B token that begins before the A token ends
    over_b = np.searchsorted(starts_a, ends_b) - 1
    last = ends_a[over_b] == ends_b
    to = np.concatenate([n + over_a, np.where(last, n + np.arange(len(ends_b)), over_b)])
    while (further := to[to]).tobytes() != to.tobytes():
        to = further
    number = np.cumsum(last) - 1
    return number[to[:n] - n], number[to[n:] - n]


def _outer(group_a: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of an entry of A and one of B in the same group; groups ascend."""
    first = np.searchsorted(group_b, group_a)
    many = np.searchsorted(group_b, group_a, side="right") - first
    a = np.repeat(np.arange(len(group_a)), many)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(many) - many, many) + first[a]


class Known(NamedTuple):
    """What is remembered of each stretch, by its number.

    Its linked pairs are ``pairs[first:first + many]`` (A id * vocabulary size of B + B id), each linked so many
    ``times``; a pair may come up again. A stretch that its tokens don't spell exactly has no tokens.
    """

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    first: np.ndarray
    many: np.ndarray
    pairs: np.ndarray
    times: np.ndarray

    @classmethod
    def nothing(cls) -> Known:
        return cls(*[np.zeros(0, np.int64)] * len(cls._fields))


class Aligner:
    """Aligns texts under two vocabularies, remembering stretches."""

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        a, b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        a.encode_special_tokens = True
        self.encode_a, self.encode_b = a.encode_batch_fast, b.encode
        byte = byte_level_bytes()
        self.bytes_a = [b""] * a.get_vocab_size()
        for token, i in a.get_vocab().items():
            self.bytes_a[i] = bytes(byte.get(c, 0) for c in token)
        self.bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(b.id_to_piece, range(b.get_piece_size())))]
        self.size_b = len(self.bytes_b)
        self.length_a, self.length_b = (np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b))
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.digests: list[str] = []
        self.known = Known.nothing()
        self.known_bytes = 0

    def learn(self, new: list[str]) -> None:
        """Aligns stretches and numbers them."""
        ids_a = [x.ids for x in self.encode_a([" " + s for s in new], add_special_tokens=False)]
        ids_b = self.encode_b(new, num_threads=1)
        bytes_a, bytes_b = self.bytes_a, self.bytes_b
        for k, s in enumerate(new):
            text = b" " + s.encode()
            if not b"".join([bytes_a[i] for i in ids_a[k]]) == text == b"".join([bytes_b[i] for i in ids_b[k]]):
                ids_a[k] = ids_b[k] = []
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(new)) for ids in (ids_a, ids_b))
        a, b = (np.array([i for x in ids for i in x], np.int64) for ids in (ids_a, ids_b))
        group_a, group_b = group_ends(np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b]))

        # what follows a token in its group decides on its separator
        text = [f"{i}{c}" for i, c in zip(a.tolist(), np.where(np.diff(group_a, append=-1) == 0, ",", "|").tolist(), strict=True)]
        text += [f"{i}{c}" for i, c in zip(b.tolist(), np.where(np.diff(group_b, append=-1) == 0, ",", ";").tolist(), strict=True)]
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        text = [text[i] for i in order.tolist()]
        ends = np.cumsum(n_a + n_b)
        self.digests += ["".join(text[lo:hi]) for lo, hi in zip((ends - n_a - n_b).tolist(), ends.tolist(), strict=True)]

        # equal ids of a group are paired once, with their counts multiplied
        (in_a, times_a), (in_b, times_b) = (np.unique(g << 32 | i, return_counts=True) for g, i in ((group_a, a), (group_b, b)))
        i, j = _outer(in_a >> 32, in_b >> 32)
        pairs = (in_a[i] & 0xFFFFFFFF) * self.size_b + (in_b[j] & 0xFFFFFFFF)
        edges = np.concatenate([[0], np.cumsum(np.bincount(np.repeat(np.arange(len(new)), n_b), np.diff(group_b, prepend=-1), minlength=len(new)))]).astype(np.int64)
        first = np.searchsorted(in_a[i] >> 32, edges)
        more = Known(n_a, n_b, np.diff(edges), first[:-1] + len(self.known.pairs), np.diff(first), pairs, times_a[i] * times_b[j])
        self.number |= zip(new, range(len(self.number), len(self.number) + len(new)), strict=True)
        self.known = Known(*map(np.concatenate, zip(self.known, more, strict=True)))

    def align(self, texts: list[str | None]) -> dict[str, list | np.ndarray]:
        """Per text its counts and digest, and the linked pairs: ``pairs`` in order, ``docs`` that hold each, and per
        text, from ``first`` on, ``at`` which pair and how many ``times``."""
        if len(self.number) > KNOWN or self.known_bytes > KNOWN_BYTES:
            self.forget()
        parts = [stretches(t) if t else [] for t in texts]
        every = [s for p in parts for s in p]
        new = [s for s in set(every) if s not in self.number]
        self.known_bytes += sum(map(len, new))
        for lo in range(0, len(new), 20_000):
            self.learn(new[lo: lo + 20_000])
        known = self.known
        used = np.fromiter(map(self.number.__getitem__, every), np.int64, len(every))
        lengths = np.fromiter(map(len, parts), np.int64, len(texts))
        owner = np.repeat(np.arange(len(texts)), lengths)
        spelt = np.bincount(owner, known.n_a[used] == 0, minlength=len(texts)) == 0
        used, owner, lengths = used[spelt[owner]], owner[spelt[owner]], lengths * spelt
        digests, ends = [self.digests[i] for i in used.tolist()], np.cumsum(lengths)
        out: dict[str, list | np.ndarray] = {
            name: np.bincount(owner, n[used], minlength=len(texts)).astype(np.int64)
            for name, n in (("n_a", known.n_a), ("n_b", known.n_b), ("n_groups", known.n_groups))}
        out["groups_sha256"] = [hashlib.sha256("".join(digests[hi - n: hi])[:-1].encode()).hexdigest() if n else ""
                                for hi, n in zip(ends.tolist(), lengths.tolist(), strict=True)]

        seen, often = np.unique(owner << 32 | used, return_counts=True)
        owner, used = seen >> 32, seen & 0xFFFFFFFF
        many = known.many[used]
        at = np.arange(many.sum()) + np.repeat(known.first[used] - (np.cumsum(many) - many), many)
        pairs, local = np.unique(known.pairs[at], return_inverse=True)
        key, which = np.unique(np.repeat(owner, many) << 32 | local, return_inverse=True)
        total = np.bincount(which, known.times[at] * np.repeat(often, many), minlength=len(key)).astype(np.int64)
        at = key & 0xFFFFFFFF
        return out | {"pairs": pairs, "docs": np.bincount(at, minlength=len(pairs)), "at": at, "times": total,
                      "first": np.searchsorted(key >> 32, np.arange(len(texts) + 1))}


@lru_cache(1)
def _aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


keep_for_now(_aligner.cache_clear)


def align(docs: DataFrame, path_a: str, path_b: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum``, ``groups_sha256``.

    ``n_best`` counts the links whose pair is held linked by as many documents as any pair of
    their A id; ``count_sum`` sums these numbers of documents over all links.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    counts = ["n_a", "n_b", "n_groups"]

    def take(batches):
        aligner, made = _aligner(path_a, path_b), TaskContext.get().partitionId() << 32
        for batch in batches:
            for lo, hi in chunks(batch.column("text"), CHUNK_BYTES):
                x = aligner.align(batch.column("text")[lo:hi].to_pylist())
                ids = pa.array([batch.column("id")[lo:hi].to_pylist()], pa.list_(batch.schema.field("id").type))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([made]), ids, *(pa.array([x[c]], pa.list_(pa.int64())) for c in (*counts, "first", "pairs", "docs")),
                     pa.array([x["groups_sha256"]]), pa.array([x["at"].astype("<i4").tobytes()]), pa.array([x["times"].astype("<i4").tobytes()])],
                    ["chunk", "id", *counts, "first", "pairs", "docs", "groups_sha256", "at", "times"])
                made += 1

    longs = ", ".join(f"{c} array<bigint>" for c in (*counts, "first", "pairs", "docs"))
    taken = materialize(rows.mapInArrow(take, f"chunk bigint, id array<{id_type}>, {longs}, groups_sha256 array<string>, at binary, times binary"))
    pairs = taken.select("chunk", F.posexplode(F.arrays_zip("pairs", "docs")).alias("nth", "pair")).select("chunk", "nth", "pair.pairs", "pair.docs")
    counted = pairs.groupBy("pairs").agg(F.sum("docs").alias("count"))
    counted = materialize(counted.withColumn("a", F.expr(f"pairs div {_pieces(path_b)}")))
    best = counted.groupBy("a").agg(F.max("count").alias("most"))
    counted = counted.join(best, "a").select("pairs", "count", (F.col("count") == F.col("most")).alias("best"))
    back = pairs.select("chunk", "nth", "pairs").join(counted, "pairs").select("chunk", "nth", "count", "best")

    def score(chunk: pa.Table, found: pa.Table) -> pa.Table:
        count, best = np.zeros(len(found), np.int64), np.zeros(len(found), np.int64)
        nth = np.asarray(found.column("nth"))
        count[nth], best[nth] = np.asarray(found.column("count")), np.asarray(found.column("best"))
        at, times = (np.frombuffer(chunk.column(c)[0].as_py(), "<i4").astype(np.int64) for c in ("at", "times"))
        first = np.asarray(chunk.column("first").combine_chunks().flatten())
        columns = {"doc_id": chunk.column("id").combine_chunks().flatten()} | {c: chunk.column(c).combine_chunks().flatten() for c in counts}
        for name, worth in (("n_links", times), ("n_best", times * best[at]), ("count_sum", times * count[at])):
            columns[name] = np.diff(np.concatenate([[0], np.cumsum(worth)])[first])
        return pa.table(columns | {"groups_sha256": chunk.column("groups_sha256").combine_chunks().flatten()})

    longs = ", ".join(f"{c} bigint" for c in (*counts, "n_links", "n_best", "count_sum"))
    told = taken.select(F.col("chunk").alias("of"), "id", *counts, "first", "at", "times", "groups_sha256")
    return told.groupBy("of").cogroup(back.groupBy("chunk")).applyInArrow(score, f"doc_id {id_type}, {longs}, groups_sha256 string")


def _pieces(path_b: str) -> int:
    """Size of vocabulary B."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path_b).get_piece_size()
