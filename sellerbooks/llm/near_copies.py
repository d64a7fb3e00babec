"""Join documents whose word n-grams are similar, and group near copies.

A MinHash forest finds the candidates. Each of its trees is a sorted trie of the texts' signatures. Texts
that share the longest prefix are compared first; then the prefix gets shorter, level by level, until a pair
at the least similarity meets in some tree with the target recall. What longer prefixes have connected
is not compared again, which keeps groups of many copies cheap. Texts whose whole signatures agree often
enough are linked to clusters, and inside a cluster the exact similarity of all pairs is computed.

Texts with the same n-grams are one text from the start, known by the digest of these. The trees are cut at
their shortest prefix into nodes, which tasks share out. Large nodes and clusters are cut into blocks that are
compared pair by pair, so that no task holds a whole one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerbooks.llm.characters import Characters, character_class, mixed, powers, slices
from sellerbooks.llm.components import component_labels, smallest_linked
from sellerbooks.llm.documents import COLUMNS, read_documents
from sellerbooks.llm.scratch import written

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
TREES = 16
#: Hashes in a tree's longest prefix.
DEEPEST = 6
#: Signatures agree in at least this share for a pair to be worth an exact comparison.
LIKELY = 0.5
#: Texts of one node, or of one cluster, that a task compares with as many others. Signatures are short.
NODE_BLOCK = 512
CLUSTER_BLOCK = 96

_WORD_BASE = 0x2545F4914F6CDD1D


def shortest_prefix(similarity: float = SIMILARITY, recall: float = RECALL, trees: int = TREES) -> int:
    """Where prefixes need not get shorter: a pair of that similarity meets in some tree with the given chance."""
    depth = DEEPEST
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def word_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``WORDS`` words, in lower case without punctuation, and where each text's begin.

    A shorter text is one run. A text without any word is one run of all its characters.
    """
    characters = Characters([text.lower() for text in texts])
    starts, ends = characters.runs(character_class(str.isalnum))
    text = characters.text_of(starts)
    counts = np.bincount(text, minlength=len(texts))
    room = np.maximum(counts, WORDS)
    begin = np.cumsum(room) - room
    words = np.zeros(room.sum() + WORDS, dtype=np.uint64)
    words[np.arange(len(starts)) + (begin - np.cumsum(counts) + counts)[text]] = characters.span_hashes(starts, ends)
    wordless = np.flatnonzero(counts == 0)
    words[begin[wordless]] = characters.span_hashes(characters.starts[wordless], characters.ends[wordless])
    grams = room - WORDS + 1
    first = np.cumsum(grams) - grams
    at = np.arange(grams.sum()) + np.repeat(begin - first, grams)
    total = np.zeros(len(at), dtype=np.uint64)
    for step, factor in enumerate(powers(_WORD_BASE, WORDS + 1)[1:]):
        total += words[at + step] * factor
    return mixed(total), first


def signatures(frames: Iterator[pd.DataFrame], shortest: int) -> Iterator[pd.DataFrame]:
    """For each text a digest of its set of n-grams, its node in each tree, and its signature.

    A node is a prefix of the ``shortest`` length; its number modulo ``TREES`` is that of its tree. The signature
    has a byte for each hash, those of a tree together.
    """
    factors = mixed(np.arange(1, TREES * DEEPEST + 1, dtype=np.uint64)) | np.uint64(1)
    trees = np.arange(TREES, dtype=np.uint64)
    for frame in slices(frames):
        grams, first = word_grams(frame["text"].tolist())
        text = np.repeat(np.arange(len(frame)), np.diff(np.append(first, len(grams))))
        least = np.stack([np.minimum.reduceat(grams * factor, first) for factor in factors], axis=1)
        nodes = np.zeros((len(frame), TREES), dtype=np.uint64)
        for level in range(shortest):
            nodes = mixed(nodes + least[:, level::DEEPEST]) + trees
        nodes = nodes // np.uint64(TREES) * np.uint64(TREES) + trees
        order = np.lexsort((grams, text))
        grams, text = grams[order], text[order]
        once = np.append(True, (grams[1:] != grams[:-1]) | (text[1:] != text[:-1]))
        digest = np.bincount(text[once], minlength=len(frame)).astype(np.uint64)
        np.add.at(digest, text[once], mixed(grams[once] + np.uint64(1)))
        yield pd.DataFrame(
            {
                "doc_id": frame["doc_id"],
                "row_key": frame["row_key"],
                "digest": mixed(digest).view(np.int64),
                "nodes": list(nodes.view(np.int64)),
                "signature": [row.tobytes() for row in (least >> np.uint64(56)).astype(np.uint8)],
            }
        )


def in_blocks(members: DataFrame, group: str, size: int) -> DataFrame:
    """Members of groups of two or more, dealt out so that every two meet in one (group, ``low``, ``high``).

    A group of more than ``size`` members is cut into blocks by hash, and each pair of blocks is a task's
    work. ``block`` is the member's own.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / size).cast("int")
    own = F.pmod(F.xxhash64(F.lit("block"), "text_id"), F.col("blocks")).cast("int")
    return (
        members.join(sizes, group)
        .withColumn("blocks", blocks)
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("members", "blocks", "other")
    )


def by_group(compare: Callable[[pd.DataFrame], pd.DataFrame], group: str) -> Callable:
    """Apply a comparison to frames that hold whole (group, low, high), many of them at a time."""
    keys = [group, "low", "high"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = None
        for frame in frames:
            frame = frame if left is None else pd.concat([left, frame], ignore_index=True)
            same = (frame[keys] == frame[keys].iloc[-1]).all(axis=1).to_numpy()
            cut = len(frame) - int(same[::-1].argmin() or len(frame))
            left = frame.iloc[cut:]
            if cut:
                yield compare(frame.iloc[:cut].reset_index(drop=True))
        if left is not None:
            yield compare(left.reset_index(drop=True))

    return run


def group_numbers(frame: pd.DataFrame, group: str) -> np.ndarray:
    """Consecutive numbers of the (group, low, high) of sorted rows."""
    keys = frame[[group, "low", "high"]].to_numpy()
    return np.append(0, np.cumsum((keys[1:] != keys[:-1]).any(axis=1)))


def prefixes(number: np.ndarray, node: np.ndarray, signature: np.ndarray, shortest: int) -> tuple[np.ndarray, list]:
    """Order in which the texts of each node form a sorted trie, and numbers of their prefixes from long to short."""
    tree = (node.view(np.uint64) % np.uint64(TREES)).astype(np.int64)
    deeper = signature[np.arange(len(node))[:, None], tree[:, None] * DEEPEST + np.arange(shortest, DEEPEST)]
    keys = np.column_stack([number, deeper])
    order = np.lexsort(keys.T[::-1])
    new = keys[order][1:] != keys[order][:-1]
    return order, [np.append(0, np.cumsum(new[:, :width].any(axis=1))) for width in range(keys.shape[1], 0, -1)]


def connected(levels: list[np.ndarray], signature: np.ndarray, labels: np.ndarray, block: np.ndarray | None) -> np.ndarray:
    """Labels after linking likely pairs under common prefixes, the longest first, with the labels so far.

    Pairs that are connected already are passed over. With ``block``, only pairs of one block count.
    """
    everyone = np.arange(len(labels))
    for prefix in levels:
        for step in range(1, len(prefix)):
            at = np.flatnonzero(prefix[step:] == prefix[:-step])
            if not len(at):
                break
            at = at[labels[at] != labels[at + step]]
            if block is not None:
                at = at[block[at] == block[at + step]]
            at = at[(signature[at] == signature[at + step]).mean(axis=1) >= LIKELY]
            if len(at):
                labels = smallest_linked(np.append(everyone, at), np.append(labels, at + step), len(labels))
    return labels


def likely_links(frame: pd.DataFrame, shortest: int) -> pd.DataFrame:
    """Links that connect the texts of a node which reach each other over similar signatures.

    A pair of blocks adds only what connects texts that their own blocks leave apart.
    """
    signature = np.frombuffer(b"".join(frame["signature"]), dtype=np.uint8).reshape(len(frame), -1)
    order, levels = prefixes(group_numbers(frame, "node"), frame["node"].to_numpy(), signature, shortest)
    frame, signature = frame.iloc[order], signature[order]
    alone = np.arange(len(frame))
    two_blocks = (frame["low"] != frame["high"]).to_numpy()
    # Texts of a pair of blocks have their own block; all others count as apart before the search.
    own = np.where(two_blocks, frame["block"].to_numpy(), -1 - alone)
    apart = connected(levels, signature, alone, own)
    root = connected(levels, signature, apart, None)
    # Trees order their texts differently. Named by its smallest text, a group has the same links in all of them.
    ids = frame["text_id"].to_numpy()
    order = np.lexsort((ids, root))
    hub = np.zeros(len(ids), dtype=np.int64)
    hub[root[order][::-1]] = ids[order][::-1]
    firsts = apart == alone
    joined = np.bincount(root[firsts], minlength=len(ids)) > 1
    new = np.flatnonzero(firsts & joined[root] & (ids != hub[root]))
    return pd.DataFrame({"a": ids[new], "b": hub[root[new]]}).drop_duplicates()


def common_grams(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every two sets."""
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.bincount(column, minlength=len(values)) > 1
    place = np.cumsum(shared) - 1
    row, column = row[shared[column]], place[column[shared[column]]]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(shared.sum()), 4096):
        low, high = np.searchsorted(column, [start, start + 4096])
        held = np.zeros((len(sets), 4096), dtype=np.float32)
        held[row[low:high], column[low:high] - start] = 1
        total += held @ held.T
    return total


def exact_links(frame: pd.DataFrame) -> pd.DataFrame:
    """For each text, how many documents of the other block are similar, and a smaller text it is connected to.

    As with likely links, a pair of blocks names only connections that their own blocks don't have.
    """
    number = group_numbers(frame, "cluster")
    found = []
    for rows in np.split(np.arange(len(frame)), np.flatnonzero(np.diff(number)) + 1):
        part = frame.iloc[rows]
        sizes = part["grams"].str.len().to_numpy()
        common = common_grams(part["grams"].tolist())
        similar = common >= SIMILARITY * (sizes[:, None] + sizes[None, :] - common) - 1e-6
        np.fill_diagonal(similar, False)
        block = part["block"].to_numpy()
        known = np.zeros_like(similar)
        if part["low"].iloc[0] != part["high"].iloc[0]:
            known = similar & (block[:, None] == block[None, :])
        apart = smallest_linked(*np.nonzero(known), len(rows))
        root = smallest_linked(*np.nonzero(similar), len(rows))
        ids, alone = part["text_id"].to_numpy(), np.arange(len(rows))
        links = (similar & ~known) @ part["copies"].to_numpy()
        found.append(pd.DataFrame({"text_id": ids, "links": links, "root": ids[np.where(apart == alone, root, alone)]}))
    return pd.concat(found, ignore_index=True)


def gram_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text's set of n-grams in place of the text."""
    for frame in slices(frames):
        grams, first = word_grams(frame["text"].tolist())
        yield frame.drop(columns="text").assign(grams=[np.unique(g).view(np.int64) for g in np.split(grams, first[1:])])


def near_copies(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` and ``links`` for every document.

    ``links`` counts the other documents that share at least ``SIMILARITY`` of all runs of ``WORDS`` words
    with it; copies count each. A class is what such links connect, named by its smallest id. Texts of
    fewer words are compared whole, and texts without words match if they are equal, as empty ones are.
    A null text or id is linked to nothing. Rows that repeat an id count as documents, each with its own
    text. An empty table gives an empty one.
    """
    shortest = shortest_prefix()
    texts = documents.where("text is not null and doc_id is not null").select(
        "doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key")
    )
    signed = written(
        texts.mapInPandas(
            lambda frames: signatures(frames, shortest),
            "doc_id long, row_key long, digest long, nodes array<long>, signature binary",
        )
    )
    copies = written(
        signed.groupBy(F.col("digest").alias("text_id")).agg(
            F.min("row_key").alias("row_key"), F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    distinct = signed.join(copies.select("text_id", "row_key"), "row_key").dropDuplicates(["text_id"])

    nodes = in_blocks(signed_nodes(distinct), "node", NODE_BLOCK)
    with_signature = nodes.join(distinct.select("text_id", "signature"), "text_id")
    likely = compared(with_signature, "node", lambda frame: likely_links(frame, shortest), "a long, b long")
    clusters = component_labels(likely).select(F.col("node").alias("text_id"), F.col("label").alias("cluster"))

    members = clusters.join(copies, "text_id").select("row_key", "text_id", "cluster", "copies")
    grams = (
        texts.join(members, "row_key")
        .dropDuplicates(["text_id"])
        .select("text_id", "cluster", "copies", "text")
        .mapInPandas(gram_sets, "text_id long, cluster long, copies long, grams array<long>")
    )
    exact = written(
        compared(in_blocks(grams, "cluster", CLUSTER_BLOCK), "cluster", exact_links, "text_id long, links long, root long")
    )
    labels = component_labels(exact.select(F.col("text_id").alias("a"), F.col("root").alias("b"))).select(
        F.col("node").alias("text_id"), "label"
    )
    names = labels.join(copies, "text_id").groupBy("label").agg(F.min("first_id").alias("class_id"))
    links = exact.groupBy("text_id").agg(F.sum("links").alias("links"))
    known = (
        copies.join(links, "text_id", "left")
        .join(labels.join(names, "label"), "text_id", "left")
        .select(
            F.col("text_id").alias("digest"),
            F.coalesce("class_id", "first_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    alone = documents.where("text is null or doc_id is null")
    return (
        signed.select("doc_id", "digest")
        .join(known, "digest")
        .select("doc_id", "class_id", "links")
        .union(alone.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("links")))
    )


def signed_nodes(distinct: DataFrame) -> DataFrame:
    """One row per text and tree with the node in which the text lies."""
    return distinct.select("text_id", F.explode("nodes").alias("node"))


def compared(blocks: DataFrame, group: str, compare: Callable, schema: str) -> DataFrame:
    """Results of a comparison over whole pairs of blocks."""
    keys = [group, "low", "high"]
    return blocks.repartition(*keys).sortWithinPartitions(*keys, "text_id").mapInPandas(by_group(compare, group), schema)


def one_of_each_class(documents: DataFrame) -> DataFrame:
    """The documents that remain when of each class of near copies only the smallest id stays.

    Of rows that repeat an id, all stay or go. Rows with a null id stay.
    """
    found = near_copies(documents)
    dropped = found.where("doc_id <> class_id").select("doc_id").distinct()
    return documents.select(*COLUMNS).join(dropped, "doc_id", "left_anti")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every one of ``documents``."""
    return near_copies(read_documents(spark, folder))
