"""Name the language of a text by its words, and of unknown words by ever shorter parts.

A known word counts with its log frequency in each language. A word that no language knows is
judged by its longest character n-grams that any language knows, spaces around the word included.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerbooks.llm.characters import Characters, character_class, mixed, slices
from sellerbooks.llm.documents import read_documents

#: Documents per language from which the frequencies come; of larger languages, about as many by hash.
DOCUMENTS = 3000
#: Most frequent entries kept per language, for the words and for each length of n-grams.
ENTRIES = 30000
#: Lengths of the n-grams, in the order in which they are tried. 0 stands for whole words.
LENGTHS = (5, 4, 3, 2, 1)
#: Natural log frequency of an entry that a language doesn't have.
UNSEEN = -16.0
UNDETERMINED = "und"

_MULTIPLIERS = np.array([pow(0x9FB21C651E98DF25, i + 1, 1 << 64) for i in range(8)], dtype=np.uint64)


class Frequencies(NamedTuple):
    """Sorted codes and, for each, its log frequency per language."""

    codes: np.ndarray
    logs: np.ndarray

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Row of each code, or -1."""
        if not len(self.codes):
            return np.full(len(codes), -1)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, at, -1)


class Words:
    """The words of several texts; everything but letters separates them."""

    def __init__(self, texts: list[str]):
        self.characters = Characters([text.lower() for text in texts])
        self.starts, self.ends = self.characters.runs(character_class(str.isalpha))
        self.text = self.characters.text_of(self.starts)
        self.hashes = self.characters.span_hashes(self.starts, self.ends)

    def grams(self, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the n-grams of some words, one space before and after each, and their words."""
        codes = np.where(character_class(str.isalpha)[self.characters.codes], self.characters.codes, 32).astype(np.uint64)
        counts = np.maximum(self.ends[words] - self.starts[words] + 3 - length, 0)
        owner = np.repeat(np.arange(len(words)), counts)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + (self.starts[words] - 1)[owner]
        total = np.zeros(len(at), dtype=np.uint64)
        for step in range(length):
            total += codes[at + step] * _MULTIPLIERS[step]
        return mixed(total), owner


def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each word and n-gram occurs per language, in each slice of the input."""
    for frame in slices(frames):
        for language, rows in frame.groupby("lang"):
            words = Words(rows["text"].tolist())
            everything = np.arange(len(words.starts))
            for length in (0, *LENGTHS):
                codes = words.grams(everything, length)[0] if length else words.hashes
                codes, n = np.unique(codes, return_counts=True)
                yield pd.DataFrame({"lang": language, "length": length, "code": codes.view("int64"), "n": n})


class Model(NamedTuple):
    languages: list[str]
    tables: dict[int, Frequencies]


def learn(examples: DataFrame) -> Model:
    """Frequencies per language from the texts of ``examples``, which have ``doc_id``, ``text`` and ``lang``.

    Of a language with more than ``DOCUMENTS`` rows, a fixed share by hash is read. The model's size
    is bounded by ``ENTRIES``.
    """
    examples = examples.where("text is not null and lang is not null")
    sizes = {row.lang: row.n for row in examples.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return Model([], {})
    languages = sorted(sizes)
    share = F.element_at(F.create_map(*[F.lit(x) for name in languages for x in (name, DOCUMENTS / sizes[name])]), F.col("lang"))
    draw = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    sample = examples.where(draw < share).select("lang", "text")
    counts = (
        sample.mapInPandas(counted, "lang string, length int, code long, n long")
        .groupBy("lang", "length", "code")
        .agg(F.sum("n").alias("n"))
    )
    by_count = Window.partitionBy("lang", "length").orderBy(F.desc("n"), "code")
    totals = counts.groupBy("lang", "length").agg(F.sum("n").alias("total"))
    kept = (
        counts.withColumn("place", F.row_number().over(by_count))
        .where(F.col("place") <= ENTRIES)
        .join(totals, ["lang", "length"])
        .select("lang", "length", "code", F.log(F.col("n") / F.col("total")).alias("log"))
        .toPandas()
    )
    tables = {}
    for length, rows in kept.groupby("length"):
        codes, at = np.unique(rows["code"].to_numpy().view("uint64"), return_inverse=True)
        logs = np.full((len(codes), len(languages)), UNSEEN)
        logs[at, np.searchsorted(languages, rows["lang"].to_numpy(dtype=str))] = rows["log"]
        tables[int(length)] = Frequencies(codes, logs)
    return Model(languages, tables)


def word_scores(words: Words, model: Model) -> np.ndarray:
    """Log frequency of every word in every language."""
    scores = np.full((len(words.starts), len(model.languages)), UNSEEN)
    row = model.tables[0].find(words.hashes)
    scores[row >= 0] = model.tables[0].logs[row[row >= 0]]
    _, first, same = np.unique(words.hashes[row < 0], return_index=True, return_inverse=True)
    unknown = np.flatnonzero(row < 0)[first]
    judged, left = np.full((len(unknown), len(model.languages)), UNSEEN), np.arange(len(unknown))
    for length in LENGTHS:
        if not len(left) or length not in model.tables:
            continue
        codes, owner = words.grams(unknown[left], length)
        at = model.tables[length].find(codes)
        logs, owner = model.tables[length].logs[at[at >= 0]], owner[at >= 0]
        known = np.bincount(owner, minlength=len(left))
        for language in range(len(model.languages)):
            sums = np.bincount(owner, weights=logs[:, language], minlength=len(left))
            judged[left[known > 0], language] = sums[known > 0] / known[known > 0]
        left = left[known == 0]
    scores[row < 0] = judged[same]
    return scores


def named(texts: list[str | None], model: Model) -> tuple[list[str], np.ndarray]:
    """Language and score of each text."""
    words = Words([text or "" for text in texts])
    has_words = np.bincount(words.text, minlength=len(texts)) > 0
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    scores = word_scores(words, model)
    sums = np.stack([np.bincount(words.text, weights=column, minlength=len(texts)) for column in scores.T], axis=1)
    chances = np.exp(sums - sums.max(axis=1, keepdims=True))
    best = sums.argmax(axis=1)
    names = [model.languages[b] if known else UNDETERMINED for b, known in zip(best, has_words, strict=True)]
    return names, np.where(has_words, 1 / chances.sum(axis=1), 0.0)


def with_language(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row, by its whole text alone.

    The score is the share of the likeliest language, from 0 to 1. A text that is null or has no
    letter is ``und`` with score 0, as is every text if the model has learned from no row. Repeated
    rows are named each.
    """
    known = documents.sparkSession.sparkContext.broadcast(model)

    def name(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            names, scores = named(frame["text"].tolist(), known.value)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": names, "score": scores})

    return documents.select("doc_id", "text").mapInPandas(name, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether the id's checksum puts the row into the part that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == part


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every one of ``documents``, learned from those that aren't held out."""
    documents = read_documents(spark, folder)
    apart = F.coalesce(held_out(F.col("doc_id"), 4, 2), F.lit(False))
    model = learn(documents.where(~apart))
    return with_language(documents, model).select("doc_id", apart.alias("held_out"), "lang_pred", "score")
