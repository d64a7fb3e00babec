"""Approximate search for the highest inner products over pruned neighbour graphs.

The vectors are dealt into shards. In each, every vector gets a few directed edges to others: a search
for the vector itself proposes neighbours, and pruning drops those that lie nearer to a neighbour kept
already than to the vector, by some margin, so that edges also lead far away. A query walks along the
edges of each shard from the middle of its vectors, always from the best ones found so far, and the
shards' results are merged.

Inner products become distances by one more component that gives all vectors of a shard the same length.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerbooks.llm.scratch import written

#: Vectors of a shard, at most about.
SHARD = 8192
#: Queries that walk through a shard in one task, at most about.
QUERIES = 32_768
#: Edges of a vector.
DEGREE = 32
#: Best vectors that a walk keeps while the graph is built, and while a query is answered.
BUILD_BEAM, SEARCH_BEAM = 64, 128
#: Vectors whose edges a walk follows at a time.
AT_ONCE = 4
#: An edge is dropped if the way over a kept neighbour is this many times shorter.
MARGIN = 1.2
#: Walks made side by side.
BATCH = 512


class Graph(NamedTuple):
    """Different vectors of a shard, the edges between them, where walks start, and the ids of each vector.

    ``owner`` names the vector of each of ``ids``; both are sorted by vector, then id.
    """

    vectors: np.ndarray
    edges: np.ndarray
    start: int
    ids: np.ndarray
    owner: np.ndarray


def walk(points: np.ndarray, edges: np.ndarray, start: int, asked: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The best points found for each asked vector, best first, and all points whose edges were followed; -1 is none."""
    rows, count = np.arange(len(asked)), len(points)
    best = np.full((len(asked), beam), -1, dtype=np.int64)
    product = np.full((len(asked), beam), -np.inf, dtype=np.float32)
    best[:, 0], product[:, 0] = start, asked @ points[start]
    fresh = best >= 0
    seen = np.zeros((len(asked), count + 1), dtype=bool)  # the last column is that of -1
    seen[:, [start, count]] = True
    followed = []
    while len(rows):
        # The first unfollowed points of each beam, as many as are followed at once.
        turn = fresh[rows] & (np.cumsum(fresh[rows], axis=1) <= AT_ONCE)
        going = turn.any(axis=1)
        rows, turn = rows[going], turn[going]
        if not len(rows):
            break
        fresh[rows] &= ~turn
        order = np.argsort(~turn, axis=1, kind="stable")[:, :AT_ONCE]
        chosen = np.where(np.take_along_axis(turn, order, 1), np.take_along_axis(best[rows], order, 1), -1)
        step = np.full((len(asked), AT_ONCE), -1, dtype=np.int64)
        step[rows, : chosen.shape[1]] = chosen
        followed.append(step)
        found = np.where(chosen[:, :, None] >= 0, edges[chosen], -1).reshape(len(rows), -1)
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[seen[rows[:, None], found]] = -1
        seen[rows[:, None], found] = True
        score = np.matmul(points[found], asked[rows][:, :, None])[:, :, 0]
        score[found < 0] = -np.inf
        all_points = np.concatenate([best[rows], found], axis=1)
        all_scores = np.concatenate([product[rows], score], axis=1)
        all_fresh = np.concatenate([fresh[rows], found >= 0], axis=1)
        order = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
        best[rows] = np.take_along_axis(all_points, order, 1)
        product[rows] = np.take_along_axis(all_scores, order, 1)
        fresh[rows] = np.take_along_axis(all_fresh, order, 1)
    return best, np.concatenate(followed, axis=1)


def pruned(points: np.ndarray, own: np.ndarray, proposed: np.ndarray) -> np.ndarray:
    """At most ``DEGREE`` neighbours for each point of ``own``, nearest first, out of its row of ``proposed``."""
    proposed = np.sort(np.where(proposed == own[:, None], -1, proposed), axis=1)
    proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
    square = float(points[0] @ points[0])  # all points have the same length
    away = square - np.matmul(points[proposed], points[own][:, :, None])[:, :, 0]
    away[proposed < 0] = np.inf
    order = np.argsort(away, axis=1)
    proposed, away = np.take_along_axis(proposed, order, 1), np.take_along_axis(away, order, 1)
    held = points[proposed]
    between = (square - np.matmul(held, held.transpose(0, 2, 1))) * MARGIN**2
    left, rows = proposed >= 0, np.arange(len(own))
    kept = np.full((len(own), DEGREE), -1, dtype=np.int64)
    for place in range(DEGREE):
        next_one = left.argmax(axis=1)
        some = left[rows, next_one]
        if not some.any():
            break
        kept[some, place] = proposed[rows, next_one][some]
        left &= (between[rows, next_one] > away) & some[:, None]
        left[rows, next_one] = False
    return kept


def with_edges_back(points: np.ndarray, edges: np.ndarray, changed: np.ndarray) -> None:
    """Let the neighbours of changed points know them too; who has too many edges then is pruned."""
    sources, targets = np.repeat(changed, edges.shape[1]), edges[changed].ravel()
    sources, targets = sources[targets >= 0], targets[targets >= 0]
    near = np.einsum("ij,ij->i", points[sources], points[targets])
    order = np.lexsort((-near, targets))
    sources, targets = sources[order], targets[order]
    told, first, count = np.unique(targets, return_index=True, return_counts=True)
    place = np.arange(len(targets)) - np.repeat(first, count)
    near_enough = place < 2 * DEGREE
    back = np.full((len(told), 2 * DEGREE), -1, dtype=np.int64)
    back[np.repeat(np.arange(len(told)), count)[near_enough], place[near_enough]] = sources[near_enough]
    for part in np.array_split(np.arange(len(told)), -(-len(told) // BATCH) or 1):
        edges[told[part]] = pruned(points, told[part], np.concatenate([edges[told[part]], back[part]], axis=1))


def same_length(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more component, so that all are as long as the longest."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(squares.max(initial=0) - squares)]).astype(np.float32)


def built(ids: np.ndarray, vectors: np.ndarray) -> Graph:
    """Graph over the vectors. Equal ones are one point with several ids; of rows that repeat an id, one counts."""
    order = np.lexsort((*vectors.T[::-1], ids))
    last = np.append(ids[order][1:] != ids[order][:-1], True)[: len(ids)]
    ids, vectors = ids[order][last], vectors[order][last]
    vectors, owner = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((ids, owner))
    ids, owner = ids[order], owner[order]
    points, count = same_length(vectors), len(vectors)
    random = np.random.default_rng(count)
    edges = random.integers(0, count, (count, DEGREE))
    start = int(np.argmax(points @ points.mean(axis=0)))
    for batch in np.array_split(random.permutation(count), -(-count // BATCH)):
        best, followed = walk(points, edges, start, points[batch], BUILD_BEAM)
        edges[batch] = pruned(points, batch, np.concatenate([best, followed, edges[batch]], axis=1))
        with_edges_back(points, edges, batch)
    return Graph(vectors, edges.astype(np.int32), start, ids, owner)


def found_in(graph: Graph, asked_ids: np.ndarray, asked: np.ndarray, k: int) -> pd.DataFrame:
    """For each asked vector, the k best ids that a walk finds, its own left out; ties go to the smaller id."""
    points = same_length(graph.vectors)
    flat = np.column_stack([asked, np.zeros(len(asked))]).astype(np.float32)
    first = np.searchsorted(graph.owner, np.arange(len(points) + 1))
    frames = []
    for part in np.array_split(np.arange(len(asked)), -(-len(asked) // BATCH)):
        best, _ = walk(points, graph.edges, graph.start, flat[part], max(SEARCH_BEAM, 2 * k))
        row, place = np.nonzero(best >= 0)
        point = best[row, place]
        score = np.einsum("ij,ij->i", graph.vectors[point], asked[part][row])
        # Of the ids with the same vector, no more than k others and the query's own can be among the best.
        copies = np.minimum(np.diff(first)[point], k + 1)
        each = np.repeat(np.arange(len(point)), copies)
        at = first[point][each] + np.arange(len(each)) - np.repeat(np.cumsum(copies) - copies, copies)
        rows = pd.DataFrame({"query_id": asked_ids[part][row][each], "vec_id": graph.ids[at], "score": score[each]})
        rows = rows[rows["query_id"] != rows["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        frames.append(rows.groupby("query_id").head(k))
    return pd.concat(frames)


def stacked(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros, and longer ones are cut, as zeros would meet the rest."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector[:width]
    return out


def packed(graph: Graph) -> bytes:
    file = io.BytesIO()
    np.savez(file, **graph._asdict())
    return file.getvalue()


def unpacked(data: bytes) -> Graph:
    arrays = np.load(io.BytesIO(data))
    return Graph(**{name: arrays[name] for name in Graph._fields})


def usable(vector: Column) -> Column:
    """Whether a vector takes part: neither null nor zero, and all components are finite numbers."""
    odd = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vector.isNotNull() & ~odd & F.exists(vector, lambda v: v != 0)


def graph_index(vectors: DataFrame) -> DataFrame:
    """One row per shard of the usable ``vectors`` (``id``, ``vector``): ``shard`` and its ``graph``, written out.

    Shards are dealt by a hash of the id and hold ``SHARD`` vectors, about.
    """
    rows = vectors.where(F.col("id").isNotNull() & usable(F.col("vector")))
    sizes = rows.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    shards, width = -(-sizes.rows // SHARD), sizes.width

    def build(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        graph = built(part["id"].to_numpy(), stacked(part["vector"], width))
        return pd.DataFrame({"shard": [key[0]], "graph": [packed(graph)]})

    shard = F.pmod(F.xxhash64(F.lit("shard"), "id"), F.lit(max(shards, 1))).cast("int")
    return written(rows.groupBy(shard.alias("shard")).applyInPandas(build, "shard int, graph binary"))


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best vectors of the index for each of the ``queries`` (``id``, ``vector``), but for the query's own id.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double precision.
    Ties go to the smaller id; fewer vectors give fewer rows. Queries that aren't usable get none. Both an
    index and queries may be empty.
    """
    asked = queries.where(F.col("id").isNotNull() & usable(F.col("vector"))).select("id", "vector")
    blocks = -(-asked.count() // QUERIES) or 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    every_block = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    shards = index.count()
    every_shard = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))) if shards else asked.withColumn("shard", F.lit(0))

    def answer(graphs: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        if not len(graphs) or not len(part):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
        graph, part = unpacked(graphs["graph"][0]), part.drop_duplicates("id")
        return found_in(graph, part["id"].to_numpy(), stacked(part["vector"], graph.vectors.shape[1]), k)

    found = (
        every_block.groupBy("shard", "block")
        .cogroup(every_shard.groupBy("shard", "block"))
        .applyInPandas(answer, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest found for every twentieth vector of ``embeddings``."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return search(graph_index(vectors), vectors.where(F.col("id") % 20 == 0), 20)
