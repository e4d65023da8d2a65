"""Exact top-k search by inner product with cover trees over queries and data.

Both sides are dealt into groups around a few pivots, and every group gets a cover tree: each node
covers its points with a radius that halves from level to level. The inner product of any query below
one node with any vector below another is at most
``q.x + |x| * r_q + |q| * r_x + r_q * r_x`` of their centres and radii, so a pair of nodes is left out once
this bound is below the worst k-th score that the node's queries have so far. Queries meet the
vectors around their own pivot first, which gives them good k-th scores for all others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmigrate.session import stage_table

#: Vectors chosen by a hash of their id, around which all others are grouped.
PIVOTS = 16
#: Most vectors and queries of one group; larger ones are split.
GROUP = 4096
#: Points of a node that is not divided further.
LEAF = 96
#: A place in a group, in the low bits of a score, ranks ties.
PLACES = 1 << 14
#: Largest square of a quantized vector's length, and so largest score, that is exact.
LARGEST = 2**47
FOUND = "query_id long, vec_id long, score long"


@dataclass
class Node:
    """A ball around ``center`` that holds ``points``; inner nodes have children instead of using them."""

    center: np.ndarray
    radius: float
    points: np.ndarray
    children: list[Node] = field(default_factory=list)

    def __post_init__(self):
        self.norm = float(np.linalg.norm(self.center))


def cover_tree(vectors: np.ndarray, points: np.ndarray, center: int) -> Node:
    """A node whose children's centres lie over half its radius apart and cover its points with that half.

    A node that would fall into many tiny children stays a leaf.
    """
    distances = np.linalg.norm(vectors[points] - vectors[center], axis=1)
    node = Node(vectors[center], float(distances.max()) + 1e-6, points)
    if len(points) <= LEAF or distances.max() == 0:
        return node
    rest, parts, next_center = points, [], center
    while len(rest):
        near = np.linalg.norm(vectors[rest] - vectors[next_center], axis=1) <= distances.max() / 2
        parts.append((rest[near], next_center))
        rest = rest[~near]
        if len(parts) > len(points) / 16:
            return node
        next_center = rest[0] if len(rest) else center
    node.children = [cover_tree(vectors, own, own_center) for own, own_center in parts]
    return node


def search_group(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The up to k best vectors of a group for each query, none scoring below ``least``.

    ``ids`` ascend, so the earlier place wins a tie. Returns query places, vector places and scores.
    """
    best = np.repeat((least * PLACES - 1)[:, None], k, 1)  # scores with places, ascending
    own = np.searchsorted(ids, query_ids)
    own[ids[np.minimum(own, len(ids) - 1)] != query_ids] = -1

    def bound(a: Node, b: Node) -> float:
        return float(a.center @ b.center) + a.norm * b.radius + b.norm * a.radius + a.radius * b.radius

    roots = cover_tree(queries, np.arange(len(queries)), 0), cover_tree(vectors, np.arange(len(vectors)), 0)
    waiting, turn = [(-bound(*roots), 0, *roots)], 1
    while waiting:
        most, _, a, b = heapq.heappop(waiting)
        if -most < best[a.points, 0].min() // PLACES:
            continue
        if a.children or b.children:
            wide = a.children and (not b.children or a.radius > b.radius)
            for pair in ((child, b) for child in a.children) if wide else ((a, child) for child in b.children):
                heapq.heappush(waiting, (-bound(*pair), turn, *pair))
                turn += 1
            continue
        scores = np.rint(queries[a.points] @ vectors[b.points].T).astype(np.int64) * PLACES + (PLACES - 1 - b.points)
        scores[own[a.points][:, None] == b.points] = np.iinfo(np.int64).min
        better = np.flatnonzero(scores.max(1) > best[a.points, 0])
        both = np.concatenate([best[a.points[better]], scores[better]], 1)
        best[a.points[better]] = np.sort(np.partition(both, both.shape[1] - k, 1)[:, -k:], 1)
    query, place = np.nonzero((best >= least[:, None] * PLACES) & (best > np.iinfo(np.int64).min // 2))
    found = best[query, place]
    return query, PLACES - 1 - found % PLACES, found // PLACES


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Quantized vectors of a list column; shorter ones end in zeros."""
    values = column.cast(pa.large_list(pa.float64()))
    flat, sizes = values.flatten().to_numpy(), values.value_lengths().to_numpy()
    if len(sizes) and (sizes == width).all():
        out = flat.reshape(-1, width)
    else:
        out = np.zeros((len(sizes), width))
        out[np.arange(width) < sizes[:, None]] = flat
    return np.floor(64 * out)


def _near_pivot(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column(1), pivots.shape[1])
            distances = np.sqrt(np.maximum(
                (own**2).sum(1)[:, None] - 2 * own @ pivots.T + (pivots**2).sum(1), 0))
            pivot = distances.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([v.tobytes() for v in own.astype(np.int32)], pa.binary()), pa.array(pivot),
                 pa.array(distances[np.arange(len(own)), pivot])], ["vec_id", "vector", "pivot", "distance"])

    return run


def _packed(group: pd.DataFrame) -> pd.DataFrame:
    """One row for a group: its ids in ascending order and its vectors."""
    group = group.sort_values("vec_id")
    least = group["least"].to_numpy(np.int64).tobytes()
    return pd.DataFrame([(group["pivot"].iloc[0], group["vec_id"].to_numpy(np.int64).tobytes(), b"".join(group["vector"]), least)])


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                query_ids, least, ids = (np.frombuffer(x, np.int64) for x in (row[0], row[2], row[3]))
                queries = np.frombuffer(row[1], np.int32).reshape(len(query_ids), -1).astype(float)
                vectors = np.frombuffer(row[4], np.int32).reshape(len(ids), -1).astype(float)
                query, place, score = search_group(queries, query_ids, least, vectors, ids, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[query]), pa.array(ids[place]), pa.array(score)], ["query_id", "vec_id", "score"])

    return run


def _groups(points: DataFrame) -> DataFrame:
    """Points of one pivot in groups of about ``GROUP``, dealt by a hash of the id."""
    sizes = points.groupBy("pivot").agg(F.ceil(F.count("*") / (GROUP * 0.8)).alias("groups"))
    return points.join(F.broadcast(sizes), "pivot") \
        .withColumn("group", F.pmod(F.xxhash64("vec_id"), "groups")) \
        .groupBy("pivot", "group").applyInPandas(_packed, "pivot long, ids binary, vectors binary, least binary")


def _best(found: DataFrame, k: int) -> DataFrame:
    """Each query's k best as an array, highest first; sorted groups are small, k for each group searched."""
    order = F.struct((-F.col("score")).alias("minus"), "vec_id")
    return found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(order)), 1, k).alias("best"))


def top_inner_products(vectors: DataFrame, k: int = 20, every: int = 20) -> DataFrame:
    """The k highest integer inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``. Components x count as floor(64 * x); queries are the ids that
    ``every`` divides. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller
    id; fewer than k rows where there are fewer vectors. Rows with a null id, a null vector, or a null or
    non-finite component take no part. A repeated id counts once, with its smallest vector. Shorter vectors are
    filled with zeros. Other columns are not read. Vectors longer than about 185,000 raise a ``ValueError``, since their
    scores would not be exact.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.select(F.col("vec_id").cast("long"), "embedding").where("vec_id is not null and embedding is not null") \
        .where(finite).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.floor(64 * x.cast("double")).cast("double"), 2.0))
    width, largest = valid.agg(F.max(F.size("embedding")), F.max(square)).first()
    if (largest or 0) > LARGEST:
        raise ValueError(f"scores up to {largest:.3g} are not exact; scale the vectors down")
    width = width or 1
    chosen = valid.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).toArrow()["embedding"].combine_chunks()
    pivots = _matrix(chosen, width) if len(chosen) else np.zeros((1, width))
    points = stage_table(valid.mapInArrow(
        _near_pivot(pivots), "vec_id long, vector binary, pivot long, distance double"), "search_points")

    floor = -LARGEST
    data = stage_table(_groups(points.withColumn("least", F.lit(0))), "search_groups").drop("least")
    queries = points.where(F.col("vec_id") % every == 0)
    home = _groups(queries.withColumn("least", F.lit(floor))).join(data.toDF("pivot", "data_ids", "data"), "pivot") \
        .select("ids", "vectors", "least", "data_ids", "data").mapInArrow(_search(k), FOUND)
    home = stage_table(_best(home, k), "search_home")
    least = F.when(F.size("best") == k, -F.element_at("best", -1)["minus"]).otherwise(floor)
    queries = queries.join(home.select(F.col("query_id").alias("vec_id"), least.alias("least")), "vec_id", "left") \
        .withColumn("least", F.coalesce("least", F.lit(floor)))
    queries = stage_table(queries, "search_queries")

    reach = {r.pivot: r.radius for r in points.groupBy("pivot").agg(F.max("distance").alias("radius")).collect()}
    ask = {r.pivot: r for r in queries.groupBy("pivot").agg(F.max("distance").alias("radius"), F.min("least").alias("least")).collect()}
    norms = np.linalg.norm(pivots, axis=1)
    pairs = [(a, b) for a, q in ask.items() for b, radius in reach.items() if a != b and q.least <= 1e-6 + float(
        pivots[a] @ pivots[b] + norms[a] * radius + norms[b] * q.radius + radius * q.radius)]
    pairs = spark.createDataFrame(pairs, "pivot long, other long")
    away = _groups(queries).join(pairs, "pivot").join(data.toDF("other", "data_ids", "data"), "other") \
        .select("ids", "vectors", "least", "data_ids", "data").mapInArrow(_search(k), FOUND)
    kept = home.select("query_id", F.explode("best").alias("b")).select("query_id", "b.vec_id", (-F.col("b.minus")).alias("score"))
    return _best(away.union(kept), k).select("query_id", F.posexplode("best").alias("place", "b")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "b.vec_id", (-F.col("b.minus")).alias("score"))
