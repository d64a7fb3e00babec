"""Exact search for the highest inner products between sparse integer vectors.

Term-at-a-time accumulation: each block of vectors is turned into postings (for a term, the rows that
have it and their weights). Every query adds its weight times those of the postings to a dense array
of scores, one term after another. A partial selection keeps the best of the block, and the blocks'
best are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors and queries that one call scores against each other, at most about.
BLOCK = 2048
#: Blocks into which even a small table is cut, so that the work spreads.
LEAST_BLOCKS = 48


def sparse(components: Column) -> Column:
    """Terms (positions) and weights of the components that aren't 0."""
    placed = F.transform(components, lambda x, i: F.struct(i.alias("term"), x.cast("long").alias("weight")))
    return F.filter(placed, lambda x: x["weight"] != 0)


def block_scores(ids: np.ndarray, vectors: list, queries: list) -> np.ndarray:
    """Inner products of each query with all vectors of a block."""
    rows = np.repeat(np.arange(len(vectors)), [len(terms) for terms, _ in vectors])
    terms = np.concatenate([np.zeros(0, np.int64), *(terms for terms, _ in vectors)])
    weights = np.concatenate([np.zeros(0, np.int64), *(weights for _, weights in vectors)])
    order = np.argsort(terms, kind="stable")
    known, first = np.unique(terms[order], return_index=True)
    postings = {
        term: (rows[at], weights[at]) for term, at in zip(known.tolist(), np.split(order, first[1:]), strict=False)
    }
    scores = np.zeros((len(queries), len(ids)), dtype=np.int64)
    for score, (terms, weights) in zip(scores, queries, strict=True):
        for term, weight in zip(terms.tolist(), weights.tolist(), strict=True):
            if term in postings:
                holders, held = postings[term]
                if len(holders) == len(ids):
                    score += weight * held
                else:
                    score[holders] += weight * held
    return scores


def best_of_block(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best vectors of the block for each query, ties to the smaller id, the query's own id left out."""
    vectors = vectors.sort_values("id")
    ids, asked = vectors["id"].to_numpy(), queries["id"].to_numpy()
    if not len(ids) or not len(asked):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
    scores = block_scores(
        ids,
        list(zip(vectors["terms"], vectors["weights"], strict=True)),
        list(zip(queries["terms"], queries["weights"], strict=True)),
    )
    # A score and the place among the sorted ids make one number without ties.
    ranks = scores * len(ids) + np.arange(len(ids))[::-1]
    ranks[asked[:, None] == ids[None, :]] = np.iinfo(np.int64).min
    kept = min(k, len(ids))
    best = np.argpartition(ranks, len(ids) - kept, axis=1)[:, len(ids) - kept :]
    found = pd.DataFrame(
        {
            "query_id": np.repeat(asked, kept),
            "vec_id": ids[best].ravel(),
            "score": np.take_along_axis(scores, best, 1).ravel(),
        }
    )
    return found[found["query_id"] != found["vec_id"]]


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k highest inner products of each query with all vectors but its own.

    ``vectors`` has ``id`` and ``entries``, an array of (term, weight) with whole weights whose products
    fit 53 bits. Queries are the rows for which ``is_query`` holds. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id; fewer than k vectors give fewer rows. Rows with a
    null id or null entries take no part; a vector without entries scores 0. Of rows that repeat an id,
    the greatest takes part. An empty table gives an empty one.
    """
    rows = (
        vectors.where("id is not null and entries is not null")
        .groupBy("id")
        .agg(F.max("entries").alias("entries"))
        .select("id", F.col("entries.term").alias("terms"), F.col("entries.weight").alias("weights"))
    )
    queries = rows.where(is_query)
    sizes = vectors.agg(F.count("*").alias("vectors"), F.count_if(is_query).alias("queries")).first()
    across = max(LEAST_BLOCKS, -(-sizes.vectors // BLOCK))
    down = -(-sizes.queries // BLOCK) or 1
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n)).cast("int")
    spread = rows.withColumn("across", own(across, 1)).withColumn("down", numbers(down))
    asked = queries.withColumn("down", own(down, 2)).withColumn("across", numbers(across))
    best = (
        spread.groupBy("across", "down")
        .cogroup(asked.groupBy("across", "down"))
        .applyInPandas(lambda v, q: best_of_block(v, q, k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest products of every fiftieth vector of ``embeddings`` with all others, in steps of 1/256."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    x = F.col("embedding")
    unusable = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    steps = F.transform(x, lambda v: F.floor(v.cast("double") * 256))
    vectors = table.where(x.isNotNull() & ~unusable).select(F.col("vec_id").alias("id"), sparse(steps).alias("entries"))
    return top_products(vectors, F.col("id") % 50 == 0, 5)
