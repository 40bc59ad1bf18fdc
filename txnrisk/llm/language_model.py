"""Log probability of documents under a trigram model of the corpus itself.

Tokens are runs of non-white-space, A-Z in lower case, and one end per text; ends also stand
before the first word. With c for counts in the training texts and s for a word's own share,

    P(w | u v) = (c(u v w) + PAIRS * (c(v w) + WORDS * s(w))) / (c(u v) + PAIRS * (c(v) + WORDS))

which adds up to one over all words w. Above the line stand counts of n-grams that end in w,
below it counts of n-grams that end in v. So whoever holds all n-grams that end in a word
can add up both for each of its occurrences, and every word of any corpus has its own n-grams.

Texts are read in chunks. Each chunk sends its trigrams to shards by their last word, once per document
they occur in. A shard counts those of the training texts in a trie, looks up all it was sent and
returns sums per document. No shard depends on a frequent word: the counts of the ``COMMON`` most
frequent ones are known everywhere, so their trigrams are dealt by the last two words,
and by all three where both are among the first ``COMMONEST``, whose pairs are counted in a table.

Null and empty texts are a single end. Repeated rows count as often as they occur and score
alike. Without training texts all counts are zero. A very long text is a chunk of its own; its
task needs about 150 bytes of memory per token. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from txnrisk.llm.ngram_trie import STEPS, NgramTrie, quantised
from txnrisk.llm.text import checkpoint, chunks, mix, token_bytes, word_hashes
from txnrisk.llm.toxicity import fold

#: Stands for the end of a text among the word hashes.
END = np.uint64(0)
COMMON, COMMONEST = 4096, 256
#: Weight of the pair's counts against the trigram's, and of a word's own share against the pair's.
PAIRS, WORDS = 0.02, 1000.0
#: Training tokens per shard.
SHARD_TOKENS = 2 << 20
#: Trigrams that a shard looks up at once.
LOOK_UPS = 1 << 18

_PARTS = ("words", "sizes", "before", "earlier", "docs", "times")
_TOTALS = ("docs", "known", "base", "score")


class Vocabulary:
    """The most frequent words with their counts, and totals; all of fixed size."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, tokens: int, kinds: int):
        order = np.argsort(words)
        self.words, self.counts, self.tokens, self.kinds = words[order], counts[order], tokens, kinds
        self.commonest = np.sort(words[:COMMONEST])
        self.short, self.short_rank = np.unique(short(self.commonest), return_index=True)
        self.pairs = COMMONEST**2

    @staticmethod
    def _find(among: np.ndarray, keys: np.ndarray) -> np.ndarray:
        if not len(among):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(among, keys), len(among) - 1)
        return np.where(among[at] == keys, at, -1)

    def common(self, words: np.ndarray) -> np.ndarray:
        """Place among the most frequent words, or -1."""
        return self._find(self.words, words)

    def pair(self, words: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Place in the table of pairs, or -1."""
        a, b = self._find(self.commonest, words), self._find(self.short, before)
        return np.where((a >= 0) & (b >= 0), a * len(self.commonest) + (self.short_rank[b] if len(self.short) else b), -1)

    def share(self, count: np.ndarray) -> np.ndarray:
        return (count + 0.5) / (self.tokens + 0.5 * (self.kinds + 1))


def short(hashes: np.ndarray) -> np.ndarray:
    """Words before the last are told apart by half of their hash, within the n-grams of one last word."""
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every token, the short hashes of the one before and of the one before that, and its text."""
    words = word_hashes(column, token_bytes())
    n = len(words.first) - 1
    sizes = np.diff(words.first)
    stream = np.full(len(words.hashes) + n, END, dtype=np.uint64)
    stream[np.arange(len(words.hashes)) + np.repeat(np.arange(n), sizes)] = words.hashes
    owner = np.repeat(np.arange(n), sizes + 1)
    context = short(stream)
    before, earlier = np.roll(context, 1), np.roll(context, 2)
    firsts = words.first[:-1] + np.arange(n)
    earlier[firsts] = short(END)
    return stream, before, earlier, owner


def _count_words(train: DataFrame) -> DataFrame:
    """``word`` hash and ``n`` over all training texts, ends included."""

    def count(batches):
        for batch in batches:
            for lo, hi in chunks(batch.column("text"), 16 << 20):
                parts = [word_hashes(batch.column("text").slice(lo + a, b - a), token_bytes()).hashes
                         for a, b in chunks(batch.column("text").slice(lo, hi - lo))]
                word, n = np.unique(np.concatenate([*parts, np.full(hi - lo, END)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return train.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def learn_vocabulary(counted: DataFrame) -> Vocabulary:
    tokens, kinds = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counted.orderBy(F.desc("n"), "word").limit(COMMON).toArrow()
    return Vocabulary(top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy(), tokens, kinds)


def _count_pairs(train: DataFrame, vocabulary) -> np.ndarray:
    """How often each pair of two of the commonest words occurs in training."""

    def count(batches):
        pairs = vocabulary.value.pairs
        total = np.zeros(pairs, dtype=np.int64)
        for batch in batches:
            for lo, hi in chunks(batch.column("text")):
                word, before, _, _ = _trigrams(batch.column("text").slice(lo, hi - lo))
                pair = vocabulary.value.pair(word, before)
                total += np.bincount(pair[pair >= 0], minlength=pairs)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["pair", "n"])

    pairs = train.select("text").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(vocabulary.value.pairs, dtype=np.int64)
    table[pairs.column("pair").to_numpy()] = pairs.column("n").to_numpy()
    return table


def _numerator(v: Vocabulary, triple, pair, word) -> np.ndarray:
    return np.log10(triple + PAIRS * (pair + WORDS * v.share(word)))


def _denominator(pair, word) -> np.ndarray:
    return np.log10(pair + PAIRS * (word + WORDS))


def look_up(v: Vocabulary, table: np.ndarray, word, before, earlier, times) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the last words and log10 contributions of trigrams that occur ``times`` times in training.

    A contribution is the word's part above the line less its part below the line for the token that follows.
    """
    seen = np.flatnonzero(times)
    seen = seen[np.lexsort((earlier[seen], before[seen], word[seen]))]
    grams = [x[seen] for x in (word, before, earlier)]
    trie = NgramTrie(grams)
    triples, pairs, words = (np.add.reduceat(times[seen], at) if len(at) else at for at in reversed(trie.starts))

    def everywhere(words, before, count, pair_count):
        """Counts with what is known of frequent words and pairs in place of a shard's own."""
        common, pair = v.common(words), v.pair(words, before)
        known = v.counts[common] if len(v.counts) else count
        return np.where(common >= 0, known, count), np.where(pair >= 0, table[pair], pair_count)

    # smoothed values of all pairs and trigrams of the trie
    at = trie.starts[1]
    word_of_pair = np.searchsorted(trie.starts[0], at, side="right") - 1
    count, pair = everywhere(grams[0][at], grams[1][at], words[word_of_pair], pairs)
    of_pair = quantised(np.stack([_numerator(v, 0, pair, count), _denominator(pair, count)], axis=1))
    of = np.searchsorted(at, trie.starts[2], side="right") - 1
    of_triple = quantised(_numerator(v, triples, pair[of], count[of]))
    trie.starts = grams = at = of = word_of_pair = triples = pairs = None  # only building needs them

    counts, values = np.empty(len(word), dtype=np.int64), np.empty(len(word))
    for start in range(0, len(word), LOOK_UPS):
        part = slice(start, start + LOOK_UPS)
        own, own_before = word[part], before[part]
        found, found_pair, found_triple = trie.find([own, own_before, earlier[part]])
        count, pair = everywhere(own, own_before, np.where(found >= 0, words[found], 0) if len(words) else np.zeros(len(own), np.int64), 0)
        above, below = _numerator(v, 0, pair, count), _denominator(pair, count)
        if len(seen):
            above = np.where(found_pair >= 0, of_pair[found_pair, 0] / STEPS, above)
            below = np.where(found_pair >= 0, of_pair[found_pair, 1] / STEPS, below)
            above = np.where(found_triple >= 0, of_triple[found_triple] / STEPS, above)
        counts[part], values[part] = count, above - np.where(own == END, 0, below)
    return counts, values


def _values(column: pa.ChunkedArray, kind) -> np.ndarray:
    """The numbers in a column of bytes, copied once."""
    parts = []
    for chunk in column.chunks:
        _, offsets, data = chunk.buffers()
        if len(chunk) and data is not None:
            first, last = np.frombuffer(offsets, np.int32)[[chunk.offset, chunk.offset + len(chunk)]]
            parts.append(np.frombuffer(data, np.uint8)[first:last])
    return np.concatenate(parts).view(kind) if parts else np.zeros(0, kind)


def _answer(vocabulary, table, returned: pa.Schema):
    """What one shard returns: for each chunk, sums over its documents. A chunk's own row passes through."""

    def answer(sent: pa.Table) -> pa.Table:
        if sent.column("shard")[0].as_py() < 0:
            return pa.Table.from_pylist(sent.select(["chunk", "ids", "lengths"]).to_pylist(), returned)
        v = vocabulary.value
        joined = lambda name, kind: _values(sent.column(name), kind)
        word = np.repeat(joined("words", np.uint64), joined("sizes", np.int32))
        before, earlier, docs, times = joined("before", np.uint32), joined("earlier", np.uint32), joined("docs", np.uint16), joined("times", np.uint8)
        number = (times >> 1).astype(np.int64)
        count, value = look_up(v, table.value, word, before, earlier, number * (times & 1))
        known, base = number * (count > 0), number * np.log10(count + 0.5)
        value *= number
        out, start = [], 0
        for chunk, size in zip(sent.column("chunk").to_pylist(), (x // docs.itemsize for x in pc.binary_length(sent.column("docs")).to_pylist())):
            part, start = slice(start, start + size), start + size
            doc, place = np.unique(docs[part], return_inverse=True)
            total = lambda x, kind: np.bincount(place, x[part], len(doc)).astype(kind).tobytes()
            out.append({"chunk": chunk, "docs": doc.tobytes(), "known": total(known, np.int32), "base": total(base, np.float64), "score": total(value, np.float32)})
        return pa.Table.from_pylist(out, returned)

    return answer


def _send(vocabulary, shards: int, sent: pa.Schema):
    """Cuts texts into chunks and deals out their trigrams by shard. The chunk's own row, with a negative shard, has its ids and lengths."""

    def send(batches):
        v, chunk = vocabulary.value, TaskContext.get().partitionId() << 32
        for batch in batches:
            for lo, hi in chunks(batch.column("text")):
                part, chunk = batch.slice(lo, hi - lo), chunk + 1
                word, before, earlier, owner = _trigrams(part.column("text"))
                rows = [{"shard": -1 - chunk, "chunk": chunk, "ids": part.column("id").to_pylist(), "lengths": np.bincount(owner, minlength=hi - lo)}]
                pair = mix(word + before)
                triple = mix(pair + earlier)
                route = np.where(v.common(word) < 0, mix(word), np.where(v.pair(word, before) < 0, pair, triple))
                shard = (route >> np.uint64(33)).astype(np.int64) % shards
                context = before.astype(np.uint64) << np.uint64(32) | earlier
                order = np.lexsort((context, word, shard))  # stable, so equal trigrams stay in order of their texts
                shard, word, before, earlier, owner, context = (x[order] for x in (shard, word, before, earlier, owner, context))
                new = np.ones(len(word), dtype=bool)
                new[1:] = (context[1:] != context[:-1]) | (word[1:] != word[:-1]) | (owner[1:] != owner[:-1])
                at = np.flatnonzero(new)
                # a byte has the training flag and up to 127 occurrences; more take several entries
                times = np.diff(np.append(at, len(new)))
                entries = (times + 126) // 127
                at, last = np.repeat(at, entries), np.cumsum(entries) - 1
                left = times - 127 * (entries - 1)
                times = np.full(len(at), 127)
                times[last] = left
                train = part.column("train").to_numpy(zero_copy_only=False).astype(np.int64)
                times = (times * 2 + train[owner[at]]).astype(np.uint8)
                shard, word, before, earlier, docs = shard[at], word[at], before[at], earlier[at], owner[at].astype(np.uint16)
                targets, starts = np.unique(shard, return_index=True)
                for target, i, j in zip(targets.tolist(), starts, np.append(starts[1:], len(shard))):
                    first = np.flatnonzero(np.append(True, word[i + 1: j] != word[i: j - 1]))
                    sizes = np.diff(np.append(first, j - i)).astype(np.int32)
                    parts = (word[i: j][first], sizes, before[i: j], earlier[i: j], docs[i: j], times[i: j])
                    rows.append({"shard": target, "chunk": chunk} | {name: x.tobytes() for name, x in zip(_PARTS, parts)})
                yield pa.RecordBatch.from_pylist(rows, sent)

    return send


def _merge(result: pa.Schema):
    """Adds up what all shards returned for one chunk: one row per document."""

    def merge(table: pa.Table) -> pa.Table:
        own = table.filter(pc.is_valid(table.column("ids")))
        flat = lambda name: own.column(name).combine_chunks().flatten()
        lengths = flat("lengths")
        joined = lambda name, kind: np.frombuffer(b"".join(x for x in table.column(name).to_pylist() if x), kind)
        docs = joined("docs", np.uint16)
        total = lambda name, kind: np.bincount(docs, joined(name, kind), len(lengths))
        return pa.table([flat("ids"), lengths, pa.array(total("known", np.int32).astype(np.int64)),
                         pa.array(total("base", np.float64)), pa.array(total("score", np.float32))], schema=result)

    return merge


def score_documents(docs: DataFrame, in_training, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model learns from the documents for whose id ``in_training`` holds. ``base_score`` is
    the log10 probability under single-token frequencies with half a count added to each.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), in_training(F.col(id_col)).alias("train"), F.col(text_col).alias("text"))
    train = rows.where("train")
    learnt = learn_vocabulary(checkpoint(_count_words(train)))
    vocabulary = spark.sparkContext.broadcast(learnt)
    table = spark.sparkContext.broadcast(_count_pairs(train, vocabulary))
    documents = int(learnt.counts[learnt.words == END].sum())

    ids = ("ids", pa.list_(to_arrow_type(rows.schema["id"].dataType)))
    lengths = ("lengths", pa.list_(pa.int64()))
    sent = pa.schema([("shard", pa.int64()), ("chunk", pa.int64()), *((x, pa.binary()) for x in _PARTS), ids, lengths])
    returned = pa.schema([("chunk", pa.int64()), *((x, pa.binary()) for x in _TOTALS), ids, lengths])
    result = pa.schema([("id", ids[1].value_type), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("total", pa.float64())])
    sums = rows.mapInArrow(_send(vocabulary, learnt.tokens // SHARD_TOKENS + 1, sent), from_arrow_schema(sent)).groupBy("shard").applyInArrow(
        _answer(vocabulary, table, returned), from_arrow_schema(returned)).groupBy("chunk").applyInArrow(_merge(result), from_arrow_schema(result))
    each = float(np.log10(learnt.tokens + 0.5 * (learnt.kinds + 1)))
    start = float(_denominator(documents, documents))
    return sums.select(
        "id", "n_tokens", "n_known", F.lit(learnt.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * each).alias("base_score"), (F.col("total") - start).alias("score"))


def language_model_scores(docs: DataFrame) -> DataFrame:
    """Score of every document, learnt outside the held-out fold of ids."""
    scored = score_documents(docs, lambda doc_id: fold(doc_id, 5) != 1)
    return scored.select(F.col("id").alias("doc_id"), (fold(F.col("id"), 5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
