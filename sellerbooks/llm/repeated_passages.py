"""Find and remove passages that several documents share, by content-defined chunks.

A gear hash rolls over the last characters of each place; where its leading bits are 0, a chunk ends.
Ends depend on nearby characters alone, so text inserted before a passage shifts its chunks but does
not change them. From every chunk's start, a stretch of at least the shortest passage is compared by
digest. Stretches that follow each other in one and the same other document make a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sellerbooks.llm.characters import Characters, mixed, slices
from sellerbooks.llm.documents import COLUMNS, read_documents

#: A chunk ends at one place in 2 ** END_BITS, but not within ``LEAST_CHUNK`` characters of another such place.
END_BITS = 4
LEAST_CHUNK = 12
#: Characters of the shortest passage. A shared passage loses up to one chunk at either end.
LEAST_PASSAGE = 80


def chunk_ends(characters: Characters) -> np.ndarray:
    """Places after which a chunk ends. The 16-bit gear hash has forgotten all but the last 16 characters.

    Places with fewer characters of their text before them don't count, as the text ahead would decide.
    """
    rolled = (mixed(characters.codes.astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)
    width = 1
    while width < 16:
        rolled[width:] = rolled[width:] + (rolled[:-width] << np.uint16(width))
        width *= 2
    ends = np.flatnonzero(rolled >> np.uint16(16 - END_BITS) == 0) + 1
    text = characters.text_of(ends - 1)
    ends = ends[(text >= 0) & (ends - characters.starts[text] >= 16)]
    return ends[np.diff(ends, prepend=-LEAST_CHUNK) >= LEAST_CHUNK]


def stretches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest and place of ``LEAST_PASSAGE`` characters from every chunk's start, or of the chunk if it is longer.

    The last stretch ends with the text, so together they are the whole text. ``place`` is where the
    document has the same stretch first.
    """
    for frame in slices(frames):
        characters = Characters(frame["text"].tolist())
        ends = chunk_ends(characters)
        text = characters.text_of(ends - 1)
        inside = ends < characters.ends[text]
        starts = np.sort(np.concatenate([characters.starts[characters.ends > characters.starts], ends[inside]]))
        limit = characters.ends[characters.text_of(starts)]
        ends = np.maximum(np.minimum(np.append(starts[1:], len(characters.codes)), limit), starts + LEAST_PASSAGE)
        long = characters.ends - characters.starts >= LEAST_PASSAGE
        last = np.setdiff1d(characters.ends[long] - LEAST_PASSAGE, starts)
        starts, ends = np.append(starts[ends <= limit], last), np.append(ends[ends <= limit], last + LEAST_PASSAGE)
        order = np.argsort(starts)
        starts, ends = starts[order], ends[order]
        text = characters.text_of(starts)
        found = pd.DataFrame(
            {
                "doc_id": frame["doc_id"].to_numpy()[text],
                "start": (starts - characters.starts[text]).astype(np.int32),
                "end": (ends - characters.starts[text]).astype(np.int32),
                "digest": characters.span_hashes(starts, ends).view(np.int64),
            }
        )
        yield found.assign(place=found.groupby([text, "digest"])["start"].transform("min"))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages that occur in several documents: ``doc_id``, ``start``, ``end``, ``first_doc_id``.

    Places are code points of the whole text, the end exclusive. Every document that holds a passage has a
    row for it. ``first_doc_id`` holds it whole, and is the smallest id that has its stretches; those at the
    very start or end of a text are only compared with others that begin alike. Where the first document
    changes, a new passage starts, which may overlap the one before. What only one document repeats is not
    listed. Null and empty texts have no passages, nor have rows with a null id.
    """
    texts = documents.where("text is not null and doc_id is not null").select("doc_id", "text")
    found = texts.mapInPandas(stretches, "doc_id long, start int, end int, digest long, place int")
    shared = (
        found.groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.min_by("place", "doc_id").alias("first_place"),
        )
        .where("first_doc_id < last_doc_id")
        .drop("last_doc_id")
    )
    # Stretches that lie equally far from their places in the first document follow each other there too.
    same = ["doc_id", "first_doc_id", "shift"]
    in_order = Window.partitionBy(*same).orderBy("start", "end")
    runs = F.sum(F.when(F.col("start") > F.col("previous"), 1).otherwise(0)).over(in_order)
    return (
        found.drop("place")
        .join(shared, "digest")
        .withColumn("shift", F.col("start") - F.col("first_place"))
        .withColumn("previous", F.coalesce(F.lag("end").over(in_order), F.lit(-1)))
        .withColumn("run", runs)
        .groupBy(*same, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select("doc_id", "start", "end", "first_doc_id")
    )


@F.pandas_udf(StringType())
def without_spans(texts: pd.Series, cut: pd.Series, held: pd.Series) -> pd.Series:
    """Texts without the characters that lie in a span of ``cut`` and in none of ``held``."""

    def rest(text: str | None, cut: np.ndarray | None, held: np.ndarray | None) -> str | None:
        if text is None or cut is None or not len(cut):
            return text
        stays = np.ones(len(text), dtype=bool)
        for spans, value in ((cut, False), (held, True)):
            for span in spans:
                stays[span["start"] : span["end"]] = value
        edges = np.flatnonzero(np.diff(stays.astype(np.int8), prepend=0, append=0))
        return "".join(text[a:b] for a, b in zip(edges[0::2], edges[1::2], strict=True))

    return pd.Series([rest(*row) for row in zip(texts, cut, held, strict=True)], dtype=object)


def without_repeats(documents: DataFrame) -> DataFrame:
    """All documents, with repeated passages cut from all but the first document that holds them.

    Passages can overlap. What a document is the first to hold stays whole in it, so every passage is
    still found in its first document.
    """
    span, first = F.struct("start", "end"), F.col("doc_id") == F.col("first_doc_id")
    spans = repeated_passages(documents).groupBy("doc_id").agg(
        F.collect_list(F.when(~first, span)).alias("cut"), F.collect_list(F.when(first, span)).alias("held")
    )
    return (
        documents.select(*COLUMNS)
        .join(spans, "doc_id", "left")
        .withColumn("text", without_spans("text", "cut", "held"))
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*COLUMNS)
    )


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that several of ``documents`` share."""
    return repeated_passages(read_documents(spark, folder))
