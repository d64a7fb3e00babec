"""Learn to tell toxic texts from confirmed toxic examples and unlabelled text.

Non-negative positive-unlabelled learning: the risk on clean text is that on unlabelled text less
what its toxic share, the class prior, contributes. Where that difference falls below zero, the
classifier has begun to memorise the examples, and the step is taken back.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerbooks.llm.characters import Characters, character_class, slices
from sellerbooks.llm.documents import COLUMNS, read_documents
from sellerbooks.llm.language import held_out

#: Toxic examples and unlabelled texts that the classifier is fitted on, at most about; chosen by hash.
TOXIC_ROWS = 4000
UNLABELLED_ROWS = 12000
#: Standard errors by which a word must be commoner in toxic texts to be a feature; a million words are compared.
LEAST_DIFFERENCE = 5.0
#: Words are told apart by so many bits of their hash.
BITS = 20
#: How strongly weights are held near 0.
DECAY = 1e-7
#: A document with at least this score is toxic.
THRESHOLD = 0.7


def word_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature number of every word of the texts, in lower case, and the number of its text."""
    characters = Characters([text.lower() for text in texts])
    starts, ends = characters.runs(character_class(str.isalnum))
    hashes = characters.span_hashes(starts, ends)
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64), characters.text_of(starts)


def holders(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and unlabelled texts of a task each feature occurs."""
    counts = np.zeros((2, 1 << BITS), dtype=np.int32)
    for frame in slices(frames):
        features, text = word_features(frame["text"].tolist())
        pairs = np.unique(text << BITS | features)
        for side, column in enumerate(("unlabelled", "toxic")):
            members = pairs[frame[column].to_numpy(dtype=bool)[pairs >> BITS]] & ((1 << BITS) - 1)
            counts[side] += np.bincount(members, minlength=1 << BITS).astype(np.int32)
    seen = np.flatnonzero(counts.any(axis=0))
    yield pd.DataFrame({"feature": seen, "unlabelled": counts[0][seen], "toxic": counts[1][seen]})


class Classifier(NamedTuple):
    """Sorted feature numbers, their weights, and the score of a text without any of them, as log odds."""

    features: np.ndarray
    weights: np.ndarray
    base: float

    def present(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Text and place of every kept feature that occurs in it, once each."""
        slots = np.full(1 << BITS, -1, dtype=np.int32)
        slots[self.features] = np.arange(len(self.features))
        features, text = word_features(texts)
        slot = slots[features]
        pairs = np.unique((text * len(self.features) + slot)[slot >= 0])
        return np.divmod(pairs, max(len(self.features), 1))

    def score(self, texts: list[str]) -> np.ndarray:
        text, feature = self.present(texts)
        odds = self.base + np.bincount(text, weights=self.weights[feature], minlength=len(texts))
        return 1 / (1 + np.exp(-odds.clip(-50, 50)))


class Held(NamedTuple):
    """Which features each of ``texts`` texts has, as pairs of text and feature."""

    text: np.ndarray
    feature: np.ndarray
    texts: int

    @classmethod
    def of(cls, lists: pd.Series) -> Held:
        feature = np.concatenate([np.zeros(0, np.int64), *lists]).astype(np.int64)
        return cls(np.repeat(np.arange(len(lists)), lists.str.len().to_numpy(dtype=np.int64)), feature, len(lists))

    def odds(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of each text's features."""
        return np.bincount(self.text, weights=weights[self.feature], minlength=self.texts)

    def slope(self, of_text: np.ndarray, features: int) -> np.ndarray:
        """Slope by each weight, given the slope by each text's log odds."""
        return np.bincount(self.feature, weights=of_text[self.text], minlength=features)


def fit(toxic: Held, unlabelled: Held, features: int, prior: float, steps: int = 600) -> tuple[np.ndarray, float]:
    """Weights and base of a linear classifier under the non-negative estimate of its risk.

    ``prior`` is the toxic share of the unlabelled. The loss is the chance that the classifier gives to the wrong side.
    """
    weights, base = np.zeros(features), 0.0
    mean, spread = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    chance = lambda held: 1 / (1 + np.exp(-(held.odds(weights) + base).clip(-50, 50)))
    for step in range(1, steps + 1):
        on_toxic, on_unlabelled = chance(toxic), chance(unlabelled)
        clean_risk = on_unlabelled.mean() - prior * on_toxic.mean()
        # Slopes of the risk on clean text, by the log odds of each text.
        of_toxic = prior * on_toxic * (1 - on_toxic) / toxic.texts
        of_unlabelled = on_unlabelled * (1 - on_unlabelled) / unlabelled.texts
        if clean_risk >= 0:
            of_toxic, of_unlabelled = -2 * of_toxic, of_unlabelled
        else:
            of_toxic, of_unlabelled = of_toxic, -of_unlabelled
        by_weight = unlabelled.slope(of_unlabelled, features) + toxic.slope(of_toxic, features) + DECAY * weights
        slope = np.append(by_weight, of_unlabelled.sum() + of_toxic.sum())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights, base = weights - move[:-1], base - move[-1]
    return weights, float(base)


def learn(documents: DataFrame, labels: DataFrame) -> Classifier:
    """Fit a classifier on texts whose ``toxic`` label is 1 and on a draw of all texts, labels unseen.

    At most about ``TOXIC_ROWS`` and ``UNLABELLED_ROWS`` texts take part, chosen by a hash of the id. The
    class prior is the toxic share among the labelled rows. Without a toxic example, every text scores 0.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = labels.agg(F.count("*").alias("all"), F.count_if(F.col("toxic") == 1).alias("toxic")).first()
    rows = documents.where("text is not null").count()
    if not known.toxic or not rows:
        return Classifier(np.zeros(0, np.int64), np.zeros(0), -50.0)
    prior = min(max(known.toxic / known.all, 0.001), 0.5)
    draw = lambda seed: F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    confirmed = labels.where((F.col("toxic") == 1) & (draw("toxic") < TOXIC_ROWS / known.toxic))
    sample = (
        documents.select("doc_id", "text")
        .where("text is not null")
        .join(F.broadcast(confirmed), "doc_id", "left")
        .select("text", F.col("toxic").isNotNull().alias("toxic"), (draw("any") < UNLABELLED_ROWS / rows).alias("unlabelled"))
        .where("toxic or unlabelled")
    )
    counts = sample.mapInPandas(holders, "feature long, unlabelled long, toxic long").groupBy("feature")
    counts = counts.agg(F.sum("unlabelled").alias("u"), F.sum("toxic").alias("t"))
    total = sample.groupBy().agg(F.count_if("toxic").alias("t"), F.count_if("unlabelled").alias("u")).first()
    in_toxic, in_rest = F.col("t") / max(total.t, 1), F.col("u") / max(total.u, 1)
    pooled = (F.col("t") + F.col("u") + 1) / (total.t + total.u + 2)
    apart = (in_toxic - in_rest) / F.sqrt(pooled * (1 - pooled) * (1 / max(total.t, 1) + 1 / max(total.u, 1)))
    telling = counts.where(apart >= LEAST_DIFFERENCE).select("feature")
    features = np.sort(np.array([row.feature for row in telling.collect()], dtype=np.int64))
    picker = Classifier(features, np.zeros(len(features)), 0.0)

    def described(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            text, feature = picker.present(frame["text"].tolist())
            held = np.split(feature, np.searchsorted(text, np.arange(1, len(frame))))
            yield frame[["toxic", "unlabelled"]].assign(held=held)

    rows = sample.mapInPandas(described, "toxic boolean, unlabelled boolean, held array<long>").toPandas()
    toxic, unlabelled = (Held.of(rows["held"][rows[side]]) for side in ("toxic", "unlabelled"))
    if not toxic.texts or not unlabelled.texts:
        return Classifier(np.zeros(0, np.int64), np.zeros(0), -50.0)
    return Classifier(features, *fit(toxic, unlabelled, len(features), prior))


def with_toxicity(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """All documents with ``toxicity``, the chance from 0 to 1 that the whole text is toxic.

    Null and empty texts score as texts without any telling feature. Repeated rows are scored each.
    """
    known = documents.sparkSession.sparkContext.broadcast(classifier)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [known.value.score(part["text"].fillna("").tolist()) for part in slices([texts.to_frame("text")])]
        return pd.Series(np.concatenate([np.zeros(0), *parts]))

    return documents.select(*COLUMNS).withColumn("toxicity", score("text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every one of ``documents``, learned from rows of ``labels`` that aren't held out."""
    documents = read_documents(spark, folder)
    apart = F.coalesce(held_out(F.col("doc_id"), 3, 1), F.lit(False))
    classifier = learn(documents.where(~apart), spark.read.parquet(f"{folder}/labels.parquet").where(~apart))
    return with_toxicity(documents, classifier).select(
        "doc_id",
        apart.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
