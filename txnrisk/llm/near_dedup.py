"""Near-duplicate documents by consistent weighted sampling.

A text is the weighted set of its five-word shingles: how often each occurs, times how
rare it is among the documents. Texts are near duplicates if the weighted Jaccard
similarity of their sets (sum of smaller weights over sum of larger ones) is at least
0.8, and a group holds all texts that chains of such pairs connect.

1. Count in how many documents each shingle occurs, in a hashed table of fixed size. A
   large family of copies counts little more than one document in a thousand.
   Rarity stops at one document in a thousand, which is far above what shingles that
   share a slot add up to, however many documents there are.
2. Draw ``SAMPLES`` improved consistent weighted samples of each text. Two texts agree
   in a sample with a probability equal to their similarity. Bands of six samples are
   the buckets in which texts meet; texts that have little in common rarely do, however many there are.
3. In every bucket compare each text with one leader, and connect those that pass. Texts
   are only read for pairs that agree in half of their samples.
   Where a bucket still holds several components, compare all its unconnected texts if
   they are few. In a large bucket compare them with another leader, a few times as long as that
   connects any. So a group of n copies costs a multiple of n comparisons, not n squared.
4. Components that large buckets still hold apart can only be linked by two texts that
   share one of their rarest shingles. Lay those texts in blocks and compare each two blocks in one
   task, which returns a link for every two components that meet. So no row is made per pair of texts.

Texts that are equal are one text throughout; null and empty texts, and texts without
words, are each equal to their like only. Documents without an id form groups as others do.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.components import connected_components
from txnrisk.llm.text import SHORT_CHUNK_BYTES, checkpoint, chunks, free_memory, keep_for_now, mix, shingles, word_hashes

SIMILARITY = 0.8
SAMPLES, BAND_SAMPLES = 64, 6
#: Orders of the samples; each is cut into bands anew. Of pairs at the least similarity, three in ten thousand share no band.
_ORDERS = [np.random.default_rng(turn).permutation(SAMPLES) for turn in range(5)]
#: Slots of the table of document frequencies, and the frequency at which rarity stops.
FREQUENCY_SLOTS = 1 << 20
RAREST = 1e-3
#: Samples by which large families of copies are found before shingles are counted, and the weight of a text outside them.
FAMILY_BANDS, FAMILY_SAMPLES = 6, 3
WHOLE = 1 << 20
#: Weights are rounded to powers of exp(1 / STEPS).
STEPS = 8
_LOWEST = math.floor(STEPS * math.log(math.log(2)))
_LEVELS = STEPS * 16
#: Entries of the table of random draws that a shingle picks from, anew for each sample.
_DRAWS = 1 << 16
#: Samples that must agree before two texts of different components are compared; at
#: similarity 0.8 fewer agree less than once in ten million pairs.
LEAST_AGREEING = SAMPLES // 2
#: Texts in a bucket up to which all its unconnected pairs are compared.
ALL_PAIRS = 8
#: Turns in which large buckets get another leader; all that is still apart is compared after them.
TURNS = 3
_SUMS = 4096
#: Blocks of texts that are compared with each other hold two to this power.
BLOCK_BITS = 9


@lru_cache(1)
def _draw_table() -> np.ndarray:
    """For each weight level and draw, the sampling value ln(a), coded as an ordered 32-bit integer.

    With r, c ~ Gamma(2, 1) and b ~ U(0, 1): t = floor(ln(w) / r + b),
    ln(a) = ln(c) - r (t - b) - r. The shingle with the smallest value is the sample;
    an equal value of the same shingle means an equal t.
    """
    rng = np.random.default_rng(20240229)
    r, c, b = rng.gamma(2, 1, _DRAWS), rng.gamma(2, 1, _DRAWS), rng.random(_DRAWS)
    table = np.empty((_LEVELS, _DRAWS), dtype=np.uint32)
    for level in range(_LEVELS):  # one at a time, which needs little memory
        value = np.log(c) - r * (np.floor((level + _LOWEST) / STEPS / r + b) - b) - r
        table[level] = (np.clip(value, -60, 60) + 60) * (0xFFFFFFFF / 120)
    return table


keep_for_now(_draw_table.cache_clear)


def _weighted(column: pa.Array, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles (48 bits), their weight levels and texts, ordered by text."""
    hashes, owner = shingles(word_hashes(column))
    keys = np.sort((owner.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(new)
    times = np.diff(np.append(at, len(keys)))
    keys = keys[at]
    shingle = keys & np.uint64((1 << 48) - 1)
    log_weight = np.log(times) + rarity[shingle & np.uint64(FREQUENCY_SLOTS - 1)]
    level = np.clip(np.rint(log_weight * STEPS).astype(np.int64) - _LOWEST, 0, _LEVELS - 1)
    return shingle, level, (keys >> np.uint64(48)).astype(np.int64)


def _samples(column: pa.Array, rarity: np.ndarray) -> np.ndarray:
    """``SAMPLES`` samples of every text as 64-bit values; a text without words has zeros."""
    shingle, level, owner = _weighted(column, rarity)
    out = np.zeros((len(column), SAMPLES), dtype=np.uint64)
    if not len(shingle):
        return out
    starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    table, row = _draw_table().ravel(), level * _DRAWS
    mixed = mix(shingle)
    name = mixed & np.uint64(0xFFFFFFFF)
    for k in range(SAMPLES):
        draw = (mixed * np.uint64(2 * (k + 1) * 0x5851F42D4C957F2D + 1 & 0xFFFFFFFFFFFFFFFF)) >> np.uint64(48)
        out[owner[starts], k] = np.minimum.reduceat(table[row + draw.astype(np.int64)].astype(np.uint64) << np.uint64(32) | name, starts)
    return out


def _buckets(samples: np.ndarray) -> np.ndarray:
    """The buckets of texts, from a byte of each of their samples."""
    per_order = SAMPLES // BAND_SAMPLES
    out = np.zeros((len(samples), len(_ORDERS) * per_order), dtype=np.int64)
    for turn, order in enumerate(_ORDERS):
        part = slice(turn * per_order, (turn + 1) * per_order)
        bands = samples[:, order[: per_order * BAND_SAMPLES]].reshape(-1, per_order, BAND_SAMPLES)
        out[:, part] = np.arange(part.start, part.stop)
        for i in range(BAND_SAMPLES):
            out[:, part] = out[:, part] << 8 | bands[:, :, i]
    return out


def _agreeing(x: Column, y: Column) -> Column:
    """In how many samples two texts agree. Each sample is a byte of eight numbers."""
    ones = 0x0F0F0F0F0F0F0F0F

    def differing(i: int) -> Column:
        bits = x[i].bitwiseXOR(y[i])
        either = bits.bitwiseOR(F.shiftrightunsigned(bits, 4)).bitwiseAND(F.lit(ones))
        return F.bit_count((either + F.lit(ones)).bitwiseAND(F.lit(0x1010101010101010)))

    return F.lit(SAMPLES) - sum((differing(i) for i in range(1, SAMPLES // 8)), differing(0))


def _summed(docs: DataFrame, entries) -> tuple[np.ndarray, int]:
    """A table that all texts add to, and the sum of their weights; ``entries`` gives slots, whole amounts and weights of a column of texts."""

    def add_up(batches):
        free_memory()
        total, weight = np.zeros(FREQUENCY_SLOTS, dtype=np.int64), 0
        for batch in batches:
            for lo, hi in chunks(batch.column("text"), SHORT_CHUNK_BYTES):
                slots, amounts, weights = entries(batch.column("text").slice(lo, hi - lo))
                total += np.bincount(slots, amounts, FREQUENCY_SLOTS).astype(np.int64)
                weight += int(weights.sum())
        if weight:
            parts = [total[i: i + _SUMS] for i in range(0, FREQUENCY_SLOTS, _SUMS)] + [np.array([weight])]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.list_(pa.int64()))],
                                             ["part", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.asarray(x.values) for x in table.column("sums"))
        return pa.table({"part": table.column("part")[:1], "sums": pa.array([total], pa.list_(pa.int64()))})

    kind = "part int, sums array<bigint>"
    parts = docs.select("text").mapInArrow(add_up, kind).groupBy("part").applyInArrow(add, kind).toArrow().to_pydict()
    if not parts["part"]:
        return np.zeros(FREQUENCY_SLOTS, dtype=np.int64), 0
    total = np.concatenate([parts["sums"][i] for i in np.argsort(parts["part"])])
    return total[:-1], int(total[-1])


def _distinct_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles (48 bits) and their texts, ordered by text."""
    hashes, owner = shingles(word_hashes(column))
    keys = np.unique((owner.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    return keys & np.uint64((1 << 48) - 1), (keys >> np.uint64(48)).astype(np.int64)


def _meeting_slots(shingle: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with words, and slots for each in which texts that share most of their shingles mostly meet."""
    starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, np.int64)
    mixed, slots = mix(shingle), np.zeros((len(starts), FAMILY_BANDS), dtype=np.uint64)
    for k in range(FAMILY_BANDS * FAMILY_SAMPLES if len(starts) else 0):
        least = np.minimum.reduceat(mixed * np.uint64(2 * (k + 1) * 0x5851F42D4C957F2D + 1 & 0xFFFFFFFFFFFFFFFF), starts)
        slots[:, k // FAMILY_SAMPLES] = mix(slots[:, k // FAMILY_SAMPLES] * np.uint64(31) + least + np.uint64(k))
    return owner[starts], (slots & np.uint64(FREQUENCY_SLOTS - 1)).astype(np.int64)


def _frequencies(docs: DataFrame) -> np.ndarray:
    """In how many documents the shingles of each slot occur."""

    def entries(column):
        shingle, _ = _distinct_shingles(column)
        return (shingle & np.uint64(FREQUENCY_SLOTS - 1)).astype(np.int64), None, np.ones(len(column))

    return _summed(docs, entries)[0]


def _rarity(docs: DataFrame) -> np.ndarray:
    """ln of the inverse document frequency for every slot, over all documents.

    A family of copies that makes up more than ``RAREST`` of all documents counts as that share. Otherwise what its
    members have in common would weigh little, and their edits would part them.
    """

    def meet(column):
        _, slots = _meeting_slots(*_distinct_shingles(column))
        return slots.ravel(), None, np.ones(len(column))

    met, documents = _summed(docs, meet)
    if not documents:
        return np.zeros(FREQUENCY_SLOTS, dtype=np.float32)
    sizes = docs.sparkSession.sparkContext.broadcast(met)  # a table of fixed size

    def entries(column):
        shingle, owner = _distinct_shingles(column)
        texts, slots = _meeting_slots(shingle, owner)
        weight = np.full(len(column), WHOLE)
        weight[texts] = np.clip(WHOLE * RAREST * documents / sizes.value[slots].max(axis=1, initial=1), 1, WHOLE).astype(np.int64)
        return (shingle & np.uint64(FREQUENCY_SLOTS - 1)).astype(np.int64), weight[owner], weight

    total, weight = _summed(docs, entries)
    return np.log(np.log1p(1 / np.maximum(total / weight, RAREST))).astype(np.float32)


def text_key(text: Column) -> Column:
    """128-bit hash of a text; the first byte keeps a missing text apart from any other."""
    return F.unhex(F.md5(F.coalesce(F.concat(F.lit("="), text), F.lit(""))))


def near_duplicate_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text_key`` and ``group`` of every document; equal groups are near duplicates.

    ``text_key`` is a 128-bit hash of the text; ``group`` is any name that the group's texts share.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text"))
    rarity = spark.sparkContext.broadcast(_rarity(rows))  # a table of fixed size

    def sample(batches):
        for batch in batches:
            for lo, hi in chunks(batch.column("text"), SHORT_CHUNK_BYTES):
                part = batch.slice(lo, hi - lo)
                drawn = _samples(part.column("text"), rarity.value)
                empty = pa.array((drawn == 0).all(axis=1))
                short = pa.FixedSizeListArray.from_arrays(mix(drawn).astype(np.uint8).view(np.int64).ravel(), SAMPLES // 8)
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("text_key"), empty, short.cast(pa.list_(pa.int64()))],
                                                 ["id", "text_key", "empty", "samples"])

    def place(batches):
        for batch in batches:
            buckets = _buckets(batch.column("samples").flatten().to_numpy().view(np.uint8).reshape(-1, SAMPLES))
            number = np.repeat(batch.column("number").to_numpy(), buckets.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(buckets.ravel())], ["number", "bucket"])

    id_type = rows.schema["id"].dataType.simpleString()
    drawn = checkpoint(rows.mapInArrow(sample, f"id {id_type}, text_key binary, empty boolean, samples array<bigint>"))
    texts = drawn.where("not empty").groupBy("text_key").agg(F.min("id").alias("id"), F.first("samples").alias("samples"))
    texts = checkpoint(texts.select(F.monotonically_increasing_id().alias("number"), "*"))

    # texts that share a bucket, and the texts themselves
    bucket = Window.partitionBy("bucket")
    member = texts.select("number", "samples").mapInArrow(place, "number bigint, bucket bigint")
    met = checkpoint(member.select("number", "bucket", F.min("number").over(bucket).alias("leader"), F.max("number").over(bucket).alias("last"))
                     .where("leader < last").drop("last"))
    chosen = texts.select("number", "text_key", F.col("id").alias("chosen")).join(met.select("number").distinct(), "number")
    found = checkpoint(rows.join(chosen, "text_key").where(F.col("id").eqNullSafe(F.col("chosen"))).select("number", "text"))
    samples = texts.select("number", "samples")

    def agreeing(pairs: DataFrame) -> DataFrame:
        known = pairs.distinct().join(samples.select(F.col("number").alias("a"), F.col("samples").alias("x")), "a").join(
            samples.select(F.col("number").alias("b"), F.col("samples").alias("y")), "b")
        return known.where(_agreeing(F.col("x"), F.col("y")) >= LEAST_AGREEING).select("a", "b")

    first = met.where("number <> leader").select(F.col("number").alias("a"), F.col("leader").alias("b"))
    groups = connected_components(similar_pairs(found, agreeing(first), rarity))

    def connected(more: DataFrame) -> DataFrame:
        return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    def in_families(members: DataFrame) -> DataFrame:
        family = met.join(members.select("bucket").distinct(), "bucket").groupBy("number").agg(F.min("leader").alias("family"))
        return found.join(family, "number")

    # Buckets in which unconnected texts are left: all pairs of a small one, and in each turn one
    # more leader of a large one, until a turn connects nothing or it's cheaper to compare the rest.
    turn, new = 0, True
    while new:
        turn += 1
        placed = met.join(groups.withColumnRenamed("node", "number"), "number", "left").select(
            "number", "bucket", F.coalesce("component", "number").alias("component"))
        mixed = placed.groupBy("bucket").agg(
            F.count("*").alias("n"), F.min("component").alias("lo"), F.max("component").alias("hi"),
            F.min(F.struct(F.xxhash64("number", F.lit(turn)).alias("order"), "number", "component")).alias("leader")).where("lo <> hi")
        left = checkpoint(placed.join(mixed, "bucket").select("number", "component", "bucket", "n", "leader"))
        if left.isEmpty() or turn > TURNS:
            break
        large = left.where(F.col("n") > ALL_PAIRS)
        led = large.where(F.col("component") != F.col("leader.component")).select(
            F.greatest("number", "leader.number").alias("a"), F.least("number", "leader.number").alias("b"))
        more = similar_in_blocks(in_families(large), agreeing(led), rarity)
        if turn == 1:
            small = left.where((F.col("n") > 2) & (F.col("n") <= ALL_PAIRS))  # two texts have been compared
            more = more.unionByName(similar_pairs(found, agreeing(
                small.alias("l").join(small.alias("r"), "bucket").where("l.component < r.component").select(
                    F.greatest("l.number", "r.number").alias("a"), F.least("l.number", "r.number").alias("b"))), rarity))
        more = checkpoint(more)
        new = not more.isEmpty()
        if new:
            groups = connected(more)

    large = left.where(F.col("n") > ALL_PAIRS)
    if not large.isEmpty():
        groups = connected(links_apart(in_families(large).join(large.select("number", "component").distinct(), "number"), rarity))
    named = texts.select("number", "text_key").join(groups, F.col("number") == F.col("node")).select(
        "text_key", F.unhex(F.lpad(F.hex("component"), 16, "0")).alias("component"))
    return drawn.select("id", "text_key").join(named, "text_key", "left").select(
        "id", "text_key", F.coalesce("component", "text_key").alias("group"))


def _rarest(column: pa.Array, rarity: np.ndarray, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shingles that a text must share one of with any similar text, their texts, and which count for the lighter text.

    In order of frequency, what follows them weighs too little to make two texts similar. Similar texts share at least
    ``SIMILARITY`` of the heavier one's weight, and ``2 * SIMILARITY / (1 + SIMILARITY)`` of the lighter one's.
    """
    shingle, level, owner = _weighted(column, rarity)
    order = np.lexsort((shingle, frequency[shingle & np.uint64(FREQUENCY_SLOTS - 1)], owner))
    shingle, weight, owner = shingle[order], np.exp((level[order] + _LOWEST) / STEPS), owner[order]
    total = np.bincount(owner, weight, len(column))
    before = np.cumsum(weight) - weight
    before -= (np.cumsum(total) - total)[owner]
    share = before / total[owner] - 1e-6  # for rounding
    needed = share <= 1 - SIMILARITY
    return shingle[needed], owner[needed], share[needed] <= 1 - 2 * SIMILARITY / (1 + SIMILARITY)


class _Weights:
    """The weights of some texts' shingles, and their sums."""

    def __init__(self, column: pa.Array, rarity: np.ndarray):
        self.shingle, level, owner = _weighted(column, rarity)
        self.weight = np.exp((level + _LOWEST) / STEPS)
        self.keys = (owner.astype(np.uint64) << np.uint64(48)) | self.shingle
        self.total = np.bincount(owner, self.weight, len(column))
        self.first = np.searchsorted(owner, np.arange(len(column) + 1))


def _similar(one: _Weights, other: _Weights, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether text ``a[i]`` of ``one`` is similar to text ``b[i]`` of ``other``."""
    sizes = np.diff(other.first)[b]
    pair = np.repeat(np.arange(len(b)), sizes)
    at = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + other.first[b][pair]
    wanted = (a[pair].astype(np.uint64) << np.uint64(48)) | other.shingle[at]
    place = np.minimum(np.searchsorted(one.keys, wanted), max(len(one.keys) - 1, 0))
    both = np.flatnonzero(one.keys[place] == wanted) if len(one.keys) else np.zeros(0, np.int64)
    shared = np.bincount(pair[both], np.minimum(one.weight[place[both]], other.weight[at[both]]), len(b))
    return shared >= SIMILARITY * (one.total[a] + other.total[b] - shared)


def _component_links(weights: _Weights, component: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of similar texts that connect all components between which there is such a pair."""
    _, name = np.unique(weights.shingle, return_inverse=True)
    owner = np.repeat(np.arange(len(component)), np.diff(weights.first))
    order = np.argsort(name, kind="stable")
    begin = np.append(0, np.cumsum(np.bincount(name)))
    component, links = component.copy(), [np.zeros((0, 2), np.int64)]
    names, sizes = np.unique(component, return_counts=True)
    for i in np.flatnonzero(component != names[sizes.argmax()]):  # one text of each pair is outside the largest
        own = slice(weights.first[i], weights.first[i + 1])
        low = begin[name[own]]
        times = begin[name[own] + 1] - low
        at = order[np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)]
        shared = np.bincount(owner[at], np.minimum(np.repeat(weights.weight[own], times), weights.weight[at]), len(component))
        similar = (shared >= SIMILARITY * (weights.total[i] + weights.total - shared)) & (component != component[i])
        met, first = np.unique(component[similar], return_index=True)
        if len(met):
            others = np.flatnonzero(similar)[first]
            links.append(np.column_stack([np.full(len(others), i), others]))
            component[np.isin(component, met)] = component[i]
    return tuple(np.concatenate(links).T)


def _laid_in_blocks(texts: DataFrame) -> DataFrame:
    """``texts`` with their ``block``; those of one ``family`` lie together."""
    return checkpoint(texts.repartitionByRange("family", "number").sortWithinPartitions("family", "number").withColumn(
        "block", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)).drop("family"))


def links_apart(texts: DataFrame, rarity) -> DataFrame:
    """Similar pairs ``a``, ``b`` that connect the components of ``texts`` (``number``, ``text``, ``family``, ``component``).

    Two components are connected, directly or through others, if any text of one is similar to any of the other.
    """
    laid = _laid_in_blocks(texts)
    frequency = texts.sparkSession.sparkContext.broadcast(_frequencies(laid))

    def rarest(batches):
        for batch in batches:
            for lo, hi in chunks(batch.column("text"), SHORT_CHUNK_BYTES):
                part = batch.slice(lo, hi - lo)
                shingle, owner, lighter = _rarest(part.column("text"), rarity.value, frequency.value)
                rows = part.select(["number", "component", "block"]).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(shingle.view(np.int64)), pa.array(lighter)],
                                                 ["number", "component", "block", "shingle", "lighter"])

    rare = checkpoint(laid.mapInArrow(rarest, "number bigint, component bigint, block bigint, shingle bigint, lighter boolean"))
    shared = rare.groupBy("shingle").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi"), F.max("lighter").alias("any")).where("lo <> hi and any")
    rare = rare.join(shared.select("shingle"), "shingle").select("shingle", "number", "block")
    # a text goes where its block meets one in which a text has the same shingle
    placed = rare.join(rare.select("shingle", F.col("block").alias("other")).distinct(), "shingle").select(
        F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q"), "number").distinct()

    def compare(table: pa.Table) -> pa.Table:
        number, component = (table.column(x).to_numpy() for x in ("number", "component"))
        a = b = np.zeros(0, np.int64)
        if (component != component[0]).any():
            a, b = _component_links(_Weights(table.column("text").combine_chunks(), rarity.value), component)
        return pa.table({"a": number[a], "b": number[b]})

    return placed.join(laid.select("number", "component", "text"), "number").groupBy("p", "q").applyInArrow(compare, "a bigint, b bigint")


def similar_in_blocks(texts: DataFrame, pairs: DataFrame, rarity) -> DataFrame:
    """As ``similar_pairs``, for texts of which many are in many pairs.

    Texts are laid in blocks by their ``family``. Each two blocks are compared in one go, so a text is sent once per
    block that it has pairs with, not once per pair.
    """
    laid = _laid_in_blocks(texts)
    block = laid.select("number", "block")
    placed = pairs.join(block.select(F.col("number").alias("a"), F.col("block").alias("p")), "a").join(
        block.select(F.col("number").alias("b"), F.col("block").alias("q")), "b").select("p", "q", "a", "b")
    used = placed.select("p", "q", F.col("a").alias("number")).unionByName(placed.select("p", "q", F.col("b").alias("number"))).distinct()
    rows = placed.withColumn("text", F.lit(None).cast("string")).unionByName(
        used.join(laid.select("number", "text"), "number").select("p", "q", F.col("number").alias("a"), F.lit(None).cast("bigint").alias("b"), "text"))

    def compare(table: pa.Table) -> pa.Table:
        is_text = table.column("b").is_null()
        own, asked = table.filter(is_text), table.filter(pc.invert(is_text)).select(["a", "b"]).combine_chunks()
        number, at = np.unique(own.column("a").to_numpy(), return_index=True)
        weights = _Weights(own.column("text").combine_chunks().take(pa.array(at)), rarity.value)
        a, b = (np.searchsorted(number, asked.column(x).to_numpy()) for x in ("a", "b"))
        ends = np.cumsum(np.diff(weights.first)[b])
        cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, 1 << 20)))  # a million shingles at once
        keep = [_similar(weights, weights, x, y) for x, y in zip(np.split(a, cuts), np.split(b, cuts), strict=True)]
        return asked.filter(pa.array(np.concatenate(keep)))

    return rows.groupBy("p", "q").applyInArrow(compare, "a bigint, b bigint")


def similar_pairs(texts: DataFrame, pairs: DataFrame, rarity) -> DataFrame:
    """Those of the text pairs ``a``, ``b`` whose weighted Jaccard similarity reaches ``SIMILARITY``."""

    def similar(x: pa.Array, y: pa.Array) -> np.ndarray:
        one, other = _Weights(x, rarity.value), _Weights(y, rarity.value)
        return _similar(one, other, np.arange(len(x)), np.arange(len(x)))

    def compare(batches):
        for batch in batches:
            for lo, hi in chunks(batch.column("text_a")):
                part = batch.slice(lo, hi - lo)
                for i, j in chunks(part.column("text_b")):
                    some = part.slice(i, j - i)
                    yield some.select(["a", "b"]).filter(pa.array(similar(some.column("text_a"), some.column("text_b"))))

    left = pairs.join(texts.select(F.col("number").alias("a"), F.col("text").alias("text_a")), "a")
    full = left.join(texts.select(F.col("number").alias("b"), F.col("text").alias("text_b")), "b")
    return full.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a bigint, b bigint").distinct()


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per document: its class, named by the smallest ``doc_id`` in it, and the class's size."""
    groups = checkpoint(near_duplicate_groups(docs))
    classes = groups.groupBy("group").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size"))
    return groups.join(classes, "group").select(F.col("id").alias("doc_id"), "class_id", "class_size")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, that of the smallest id; all columns kept.

    Rows that repeat the chosen document's id and text are copies too, and go.
    """
    groups = checkpoint(near_duplicate_groups(docs))
    least = groups.groupBy("group").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "text_key")).alias("kept"))
    kept = least.select("kept.id", "kept.text_key")
    rows = docs.select(F.struct("*").alias("row")).withColumn("key", text_key(F.col("row.text")))
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("text_key"))
    chosen = rows.join(kept, same).select("row", "key")
    repeated = groups.groupBy("id", "text_key").count().where("count > 1")
    again = chosen.join(repeated, same, "left_semi").groupBy("row.doc_id", "key").agg(F.first("row").alias("row")).select("row.*")
    return chosen.join(repeated, same, "left_anti").select("row.*").unionByName(again)
