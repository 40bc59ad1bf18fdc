"""Point-in-time aggregates over a key's history, safe for hot keys.

Every behavioural feature asks the same question: over the events of one key
(a user, a device) that come *before* a given point in a total order, what is
the count, the sum or the latest value? A window partitioned by the key alone
would send all of a key's rows to one task, and a payout hub or a shared
terminal can hold a large share of all rows.

Most keys have a short history, which one sort answers: rows are shuffled by
their key once and each looks back over the rows before it. Only crowded keys
(more than ``CROWDED_KEY_ROWS`` rows) are split into fixed-width time buckets
by ``bucketed_prefix_aggregate``:

1. events and probes are unioned and sorted within ``(key, bucket)``; a
   running aggregate gives each probe the part of the answer that lies in
   its own bucket;
2. a per-``(key, bucket)`` summary (one row per bucket, partial aggregation
   before the shuffle) is scanned in bucket order to give each bucket the
   aggregate of all earlier buckets of its key;
3. the two are joined on ``(key, bucket)`` and combined.

Only counts, sums and maxima are needed, and all three combine this way.
"Latest value" is the maximum of ``struct(order..., payload...)``. The sort
groups are one key's bucket, never a whole key, and the summary of a key is
one row per active bucket, so no single task sees more than one bucket of a
hot key.

``look_back`` answers the questions that every transaction asks about its own
key in one pass over the rows, without separate probe rows in the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.config import CROWDED_KEY_ROWS, HISTORY_BUCKET_US
from txnrisk.functions.materialize import materialize

LONG_MIN = -(2 ** 63)
LONG_MAX = 2 ** 63 - 1


@dataclass(frozen=True)
class Agg:
    """One aggregate: ``kind`` is ``count`` (non-NULL values), ``sum`` or ``max``."""

    name: str
    kind: str
    column: str


def all_present(keys: list[str]) -> Column:
    """True when none of the columns ``keys`` is NULL."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return present


def crowded_keys(rows: DataFrame, keys: list[str], crowded: int = CROWDED_KEY_ROWS) -> DataFrame | None:
    """The keys that more than ``crowded`` of ``rows`` have, ready to be broadcast; None if there are none."""
    sizes = rows.where(all_present(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    found = materialize(sizes.where(F.col("_n") > crowded).select(*keys))
    return None if found.isEmpty() else F.broadcast(found)


def _running(a: Agg, column: Column, over) -> Column:
    """Aggregate ``a`` of ``column`` over a window."""
    return {"count": F.count, "sum": F.sum, "max": F.max}[a.kind](column).over(over)


def prefix_aggregate(
    events: DataFrame,
    probes: DataFrame,
    keys: list[str],
    order: list[str],
    aggs: list[Agg],
    carry: list[str],
    bucket_us: int = HISTORY_BUCKET_US,
    inclusive: bool = False,
    crowded: int = CROWDED_KEY_ROWS,
) -> DataFrame:
    """Aggregate, for every probe, the events of its key that precede it.

    ``events`` has the ``keys``, the ``order`` columns (the first is a long,
    e.g. epoch microseconds, and defines the buckets) and the inputs named in
    ``aggs``. ``probes`` has the ``keys``, the ``order`` columns and the
    ``carry`` columns, which are passed through. An event counts for a probe
    when its key equals the probe's and its order tuple is smaller (or equal,
    with ``inclusive``). Events with a NULL key never count. Keys with more than
    ``crowded`` events and probes are split into buckets.

    Returns one row per probe: ``carry`` plus one column per aggregate. Counts
    are 0 and sums and maxima NULL when nothing precedes the probe.
    """
    u = _timeline(events, probes, keys, order, aggs, carry, bucket_us, inclusive)
    crowd = crowded_keys(events.select(*keys).unionAll(probes.select(*keys)), keys, crowded)
    quiet = u if crowd is None else u.join(crowd, keys, "left_anti")
    # Probes without a key find nothing; their buckets keep them apart. So do those of rows without a time.
    whole = F.when(all_present(keys) & F.col("_o0").isNotNull(), F.lit(0).cast("long")).otherwise(F.col("_b"))
    local = _local(quiet.withColumn("_b", whole), keys, order, aggs, carry)
    out = local.select(*carry, *[F.col(f"_l_{a.name}").alias(a.name) for a in aggs])
    if crowd is None:
        return out
    return out.unionByName(_across_buckets(u.join(crowd, keys, "left_semi"), keys, order, aggs, carry))


def bucketed_prefix_aggregate(events: DataFrame, probes: DataFrame, keys: list[str], order: list[str], aggs: list[Agg],
                              carry: list[str], bucket_us: int = HISTORY_BUCKET_US, inclusive: bool = False) -> DataFrame:
    """``prefix_aggregate`` for keys that are all crowded: every history is split into buckets."""
    return _across_buckets(_timeline(events, probes, keys, order, aggs, carry, bucket_us, inclusive), keys, order, aggs, carry)


def _timeline(events: DataFrame, probes: DataFrame, keys: list[str], order: list[str], aggs: list[Agg],
              carry: list[str], bucket_us: int, inclusive: bool) -> DataFrame:
    """Events and probes as rows of one shape, with their bucket ``_b``."""
    ev_types = dict(events.dtypes)
    pr_types = dict(probes.dtypes)
    okeys = [f"_o{i}" for i in range(len(order))]
    inputs = sorted({a.column for a in aggs})
    ev = events.where(all_present(keys)).select(
        *[F.col(k) for k in keys],
        *[F.col(o).alias(a) for o, a in zip(order, okeys)],
        F.lit(1).alias("_tag"),
        *[F.col(c).alias(f"_v_{c}") for c in inputs],
        *[F.lit(None).cast(pr_types[c]).alias(c) for c in carry],
    )
    probe_tag = 2 if inclusive else 0
    pr = probes.select(
        *[F.col(k) for k in keys],
        *[F.col(o).alias(a) for o, a in zip(order, okeys)],
        F.lit(probe_tag).alias("_tag"),
        *[F.lit(None).cast(ev_types[c]).alias(f"_v_{c}") for c in inputs],
        *[F.col(c) for c in carry],
    )
    bucket = F.expr(f"(_o0 - pmod(_o0, {int(bucket_us)}L)) div {int(bucket_us)}L")
    return ev.unionByName(pr).withColumn("_b", bucket)


def _local(u: DataFrame, keys: list[str], order: list[str], aggs: list[Agg], carry: list[str]) -> DataFrame:
    """For each probe, the aggregates of the earlier events in its own bucket."""
    w_local = (
        Window.partitionBy(*keys, "_b")
        .orderBy(*[f"_o{i}" for i in range(len(order))], "_tag")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return u.select(
        *keys, "_b", "_tag", *carry,
        *[_running(a, F.col(f"_v_{a.column}"), w_local).alias(f"_l_{a.name}") for a in aggs],
    ).where(F.col("_tag") != 1)


def _across_buckets(u: DataFrame, keys: list[str], order: list[str], aggs: list[Agg], carry: list[str]) -> DataFrame:
    """For each probe, the aggregates of the earlier events in its own and all earlier buckets."""
    local = _local(u, keys, order, aggs, carry)

    def bucket_expr(a: Agg) -> Column:
        v = F.col(f"_v_{a.column}")
        if a.kind == "count":
            return F.count(v)
        if a.kind == "sum":
            return F.sum(v)
        return F.max(v)

    per_bucket = u.groupBy(*keys, "_b").agg(
        *[bucket_expr(a).alias(f"_t_{a.name}") for a in aggs]
    )
    w_before = (
        Window.partitionBy(*keys).orderBy("_b")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def before_expr(a: Agg) -> Column:
        t = F.col(f"_t_{a.name}")
        if a.kind == "max":
            return F.max(t).over(w_before)
        return F.sum(t).over(w_before)

    before = per_bucket.select(
        *keys, "_b", *[before_expr(a).alias(f"_p_{a.name}") for a in aggs]
    )
    joined = local.join(before, on=[*keys, "_b"], how="left")

    def combine(a: Agg) -> Column:
        lc, pc = F.col(f"_l_{a.name}"), F.col(f"_p_{a.name}")
        if a.kind == "count":
            return (F.coalesce(lc, F.lit(0)) + F.coalesce(pc, F.lit(0))).cast("long")
        if a.kind == "sum":
            return F.when(lc.isNull() & pc.isNull(), F.lit(None)).otherwise(
                F.coalesce(lc, F.lit(0)) + F.coalesce(pc, F.lit(0))
            )
        return F.greatest(lc, pc)

    return joined.select(*carry, *[combine(a).alias(a.name) for a in aggs])


def look_back(rows: DataFrame, key: str, aggs: list[Agg], old: dict[str, tuple[str, int]], carry: list[str],
              first_uses: dict[str, list[str]] | None = None) -> DataFrame:
    """What the earlier rows of the same ``key`` add up to, for every row that asks, in one sort per key.

    ``rows`` has the ``key``, the order ``o0`` (epoch microseconds) and ``o1``, the flags ``counts`` (later rows
    see it) and ``asks`` (it gets a result), the inputs of ``aggs`` and the ``carry`` columns. ``old`` names
    counts of the non-NULL values of a column that lie at least so many microseconds back. ``first_uses`` names
    flags: true unless an earlier row has the same values in the listed columns, none of them NULL.

    A key's rows meet in one task, so crowded keys are to be left out. So are rows without the key.
    """
    rows = rows.repartition(key)
    order = F.struct(F.col("o0"), F.col("o1"))
    flags = []
    for name, columns in (first_uses or {}).items():
        first = F.min(F.when(F.col("counts"), order)).over(Window.partitionBy(key, *columns))
        rows = rows.withColumn(name, ~all_present(columns) | F.coalesce(first == order, first.isNull()))
        flags.append(name)
    # A row asks before it counts itself, and before any other of the same time and number counts.
    turns = F.when(F.col("asks") & F.col("counts"), F.array(F.lit(0), F.lit(1))).when(F.col("asks"), F.array(F.lit(0))).otherwise(F.array(F.lit(1)))
    turned = rows.select("*", F.col("o0").isNull().alias("_untimed"), F.explode(turns).alias("_tag"))

    def seen(column: str) -> Column:
        return F.when(F.col("_tag") == 1, F.col(column))

    by_key = Window.partitionBy(key, "_untimed")
    before = by_key.orderBy("o0", "o1", "_tag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = turned.select("*", *[_running(a, seen(a.column), before).alias(f"_{a.name}") for a in aggs])
    out = out.select("*", *[
        F.count(seen(column)).over(by_key.orderBy("o0").rangeBetween(Window.unboundedPreceding, -span)).alias(f"_{name}")
        for name, (column, span) in old.items()])
    return out.where(F.col("_tag") == 0).select(
        *carry, *flags, *[F.col(f"_{name}").alias(name) for name in [*[a.name for a in aggs], *old]])
