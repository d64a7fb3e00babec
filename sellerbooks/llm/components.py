"""Connected components of a graph that no machine holds whole."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerbooks.llm.scratch import written


def component_labels(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node of its component, for the nodes of ``edges`` (``a``, ``b``).

    First a node hands all but its smallest neighbour on to that one, which leaves about one edge to a node
    where a group is linked many times over. In every round a node takes the smallest label among its neighbours, and then the label of that
    label, which halves long chains. Each round is written out, so plans stay short.
    """
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    handed = down.join(down.groupBy("a").agg(F.min("b").alias("least")), "a")
    ends = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
    both = handed.select(ends.alias("a"), F.col("least").alias("b")).distinct()
    links = written(both.union(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label"))
    labels = written(labels)
    while True:
        near = (
            links.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("near"))
        )
        closer = labels.join(near, "node").select("node", F.least("label", "near").alias("label"), F.col("label").alias("old"))
        onward = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        step = written(
            closer.join(onward, "label", "left").select("node", F.least("label", "next").alias("label"), "old")
        )
        labels = step.select("node", "label")
        if step.where("label < old").isEmpty():
            return labels


def smallest_linked(one: np.ndarray, other: np.ndarray, size: int) -> np.ndarray:
    """For nodes 0 to size - 1, the smallest node reachable over the pairs (one, other)."""
    labels = np.arange(size)
    while True:
        before = labels.copy()
        least = np.minimum(labels[one], labels[other])
        np.minimum.at(labels, one, least)
        np.minimum.at(labels, other, least)
        labels = labels[labels]
        if (labels == before).all():
            return labels
