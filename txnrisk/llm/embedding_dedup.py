"""Near duplicates among embeddings: every pair of vectors with at least a given cosine.

Vectors are dealt into tiles of bounded size, and each tile becomes a cover tree. The top
of the tree, balls around a few vectors that cover a bounded sample, decides which tiles
lie together: tiles of balls too far apart for any link are never compared. All other
pairs of tiles are compared by dual traversal, which is exact. Where vectors have no
neighbourhoods (far apart in all directions) no exact method can skip pairs, and the
work grows with their square.

Equal vectors are compared once and counted as often as they occur. A null or zero vector,
one with null or non-finite components, and one whose number of components isn't the most
common one link with nothing. Every row gets a result, repeated rows and rows without an
id too. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm import cover_tree
from txnrisk.llm.components import connected_components
from txnrisk.llm.text import checkpoint
from txnrisk.llm.vectors import comparable, matrix

LEAST_COSINE = 0.9
#: Vectors in a tile, about.
TILE = 4096
#: Vectors from which the top of the tree is built, and balls in it, at most.
TOP_SAMPLE, TOP_BALLS = 8192, 1024


def _top(distinct: DataFrame) -> np.ndarray:
    """Centres of the balls by which tiles are laid out: the finest level of the sample's cover with few enough."""
    sample = distinct.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(TOP_SAMPLE).toArrow()
    x = cover_tree.unit(matrix(sample.column("vector")))
    best, radius = x[:1], 1.0
    while radius >= cover_tree.LEAST_RADIUS:
        centres, _ = cover_tree.cover(x, radius)
        if len(centres) > TOP_BALLS:
            break
        best, radius = x[centres], radius / 2
    return best


def links(vectors: DataFrame, cosine: float = LEAST_COSINE) -> DataFrame:
    """``node``, ``links``, ``peer`` of the numbered distinct ``vectors`` (``node``, ``vector``, ``copies``).

    ``links`` sum up to the other vectors linked with a node, copies included; ``peer`` is a
    node of the same component. A node has a row for each pair of tiles that links it.
    """
    spark = vectors.sparkSession
    centres = _top(vectors)

    def deal(batches):
        for batch in batches:
            dots = cover_tree.unit(matrix(batch.column("vector"))) @ centres.T
            ball = dots.argmax(axis=1)
            apart = np.sqrt(np.maximum(2 - 2 * dots[np.arange(len(ball)), ball], 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ball, pa.int32()), pa.array(apart)], [*batch.schema.names, "ball", "apart"])

    kind = vectors.schema["vector"].dataType.simpleString()
    dealt = vectors.select("node", "vector", "copies").mapInArrow(deal, f"node bigint, vector {kind}, copies bigint, ball int, apart double")
    balls = dealt.groupBy("ball").agg(F.count("*").alias("n"), F.max("apart").alias("radius")).toPandas()  # at most TOP_BALLS rows
    parts, radius = np.zeros(len(centres), np.int64), np.zeros(len(centres))
    parts[balls["ball"]], radius[balls["ball"]] = -(-balls["n"] // TILE), balls["radius"]

    def plant(key, table):
        x = cover_tree.unit(matrix(table.column("vector")))
        tree = cover_tree.build(x, np.asarray(table.column("node")), np.asarray(table.column("copies")))
        return pa.table({"ball": pa.array([key[0].as_py()], pa.int32()), "part": pa.array([key[1].as_py()], pa.int32()),
                         "tree": pa.array([tree.dump()], pa.binary())})

    part = F.pmod(F.xxhash64("node"), F.lit(parts.tolist())[F.col("ball")]).cast("int")
    trees = checkpoint(dealt.withColumn("part", part).groupBy("ball", "part").applyInArrow(plant, "ball int, part int, tree binary"))

    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    near = apart - radius[:, None] - radius <= np.sqrt(2 - 2 * cosine) + 1e-7
    a, b = np.nonzero(np.triu(near & (parts[:, None] > 0) & (parts > 0)))
    pairs = spark.createDataFrame(pa.table({"a": a.astype(np.int32), "b": b.astype(np.int32), "parts_a": parts[a], "parts_b": parts[b]}))
    pairs = pairs.withColumn("part_a", F.explode(F.sequence(F.lit(0), (F.col("parts_a") - 1).cast("int")))) \
        .withColumn("part_b", F.explode(F.sequence(F.lit(0), (F.col("parts_b") - 1).cast("int")))) \
        .where("a < b or part_a <= part_b").select("a", "b", "part_a", "part_b")
    one = trees.select(F.col("ball").alias("a"), F.col("part").alias("part_a"), F.col("tree").alias("one"))
    other = trees.select(F.col("ball").alias("b"), F.col("part").alias("part_b"), F.col("tree").alias("other"))
    same = (F.col("a") == F.col("b")) & (F.col("part_a") == F.col("part_b"))
    both = pairs.join(one, ["a", "part_a"]).join(other, ["b", "part_b"]).select(same.alias("same"), "one", "other")

    def compare(batches):
        for batch in batches:
            for i in range(len(batch)):
                x, y = (cover_tree.load(batch.column(c)[i].as_py()) for c in ("one", "other"))
                weight, label = cover_tree.links(x, y, cosine)
                keys = np.concatenate([x.keys, y.keys])
                if batch.column("same")[i].as_py():  # both sides hold the same points, each linked with itself
                    weight = np.concatenate([weight[: len(x.keys)] - x.weights, np.zeros(len(y.keys), np.int64)])
                at = np.flatnonzero(weight)
                yield pa.RecordBatch.from_arrays([pa.array(keys[at]), pa.array(weight[at]), pa.array(keys[label[at]])], ["node", "links", "peer"])

    return both.mapInArrow(compare, "node bigint, links bigint, peer bigint")


def near_duplicates(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = LEAST_COSINE) -> DataFrame:
    """Each row's id with ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows with at least that cosine, ``component_id`` is the smallest id
    reachable over such links, and the row that has it is kept.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    directed = comparable(rows.where(F.exists("vector", lambda x: x != 0)))
    distinct = checkpoint(directed.groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                          .withColumn("node", F.monotonically_increasing_id()))
    if distinct.isEmpty():
        found = distinct.select("vector", F.lit(0).cast("bigint").alias("n_links"), F.col("first").alias("component_id"))
    else:
        linked = checkpoint(links(distinct, cosine))
        sums = linked.groupBy("node").agg(F.sum("links").alias("links"))
        places = connected_components(linked.select(F.col("node").alias("a"), F.col("peer").alias("b")))
        places = distinct.select("node", "first").join(places, "node")
        smallest = places.groupBy("component").agg(F.min("first").alias("smallest"))
        placed = places.select("node", "component").join(smallest, "component").select("node", "smallest")
        found = distinct.join(sums, "node", "left").join(placed, "node", "left").select(
            "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("smallest", "first").alias("component_id"))
    out = rows.join(found, "vector", "left")
    component = F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
                      component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
