"""Mix sources to target weights: every source gives exactly its budget of words.

Documents get hash-random keys and are sorted by them inside their source. A distributed running
total of words finds what lies within the source's budget; a budget above the source's size starts
over, so documents repeat in further epochs. The document at the cut gives only the words that
are still missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerbooks.llm.documents import COLUMNS, read_documents
from sellerbooks.llm.running import block_of, block_totals, with_total_before

WORD = r"[^\x20\x09-\x0D]+"
#: How often a document may appear in the mix.
MOST_EPOCHS = 3
#: Sources weigh 1, 2, 3, 1, 2, 3, ... in the order of their names.
WEIGHTS = 3

_GROUP = ["mix_named", "mix_source"]


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Budget of each source, from one row per source with ``mix_size``.

    All budgets together are the corpus' size, shared by weight. A source stops at ``MOST_EPOCHS``
    times its size and the rest goes to the others by weight, until none is above. In the order
    of (limit / weight), the sources at their limit come first, and the level at which the others
    are filled is the largest that any start of the rest would give.
    """
    named = Window.orderBy(F.desc("mix_named"), "mix_source")
    everything = Window.partitionBy(F.lit(0))
    filled = Window.orderBy(F.col("most") / F.col("weight"), "mix_named", "mix_source")
    spent = F.coalesce(F.sum("most").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    still = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("weight", (F.row_number().over(named) - 1) % WEIGHTS + 1)
        .withColumn("most", F.col("mix_size") * MOST_EPOCHS)
        .withColumn("level", (F.sum("mix_size").over(everything) - spent) / still)
        .withColumn("target", F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight")))
        .select(*_GROUP, F.col("mix_size").alias("source_size"), "target")
    )


def mix_shares(documents: DataFrame) -> DataFrame:
    """All documents with ``size``, ``source_size``, ``target`` and ``taken``, all in words.

    ``taken`` is what the mix takes of the document, repeats counted: between 0 and ``MOST_EPOCHS``
    times its size. A source's ``taken`` add up to its target, rounded. The choice depends on the
    rows alone, so reruns agree. A null source is a source of its own, sorted last; a null text has
    no words and is taken 0 times; repeated rows count each. An empty table gives an empty one.
    """
    rows = documents.select(
        *COLUMNS,
        F.xxhash64(F.lit("mix"), "doc_id").alias("mix_key"),
        F.col("source").isNotNull().alias("mix_named"),
        F.coalesce("source", F.lit("")).alias("mix_source"),
        word_count(F.col("text")).alias("mix_size"),
    ).withColumn("block", block_of(F.col("mix_key")))
    targets = source_targets(rows.groupBy(*_GROUP).agg(F.sum("mix_size").alias("mix_size")))
    blocks = block_totals(rows, _GROUP, "mix_size").join(targets, _GROUP)
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("before")
    placed = with_total_before(rows, blocks, _GROUP, "mix_size", ["mix_key", "mix_size"])
    taken = epochs * F.col("mix_size") + F.least(F.greatest(rest, F.lit(0)), F.col("mix_size"))
    return placed.select(
        *COLUMNS,
        F.col("mix_size").alias("size"),
        "source_size",
        "target",
        taken.cast("long").alias("taken"),
    )


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its given word, white space kept."""
    ends = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(ends, F.lit(1), words.cast("int")), "")


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, in the same columns.

    A source's last document holds only the words that complete the budget; ``n_chars`` follows.
    """
    shares = mix_shares(documents)
    whole = F.col("taken") / F.greatest(F.col("size"), F.lit(1))
    copies = F.sequence(F.lit(1), F.ceil(whole).cast("int"))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    text = F.when(left < F.col("size"), first_words(F.col("text"), left)).otherwise(F.col("text"))
    return (
        shares.where("taken > 0")
        .withColumn("copy", F.explode(copies))
        .withColumn("text", text)
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*COLUMNS)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document in ``documents``."""
    return mix_shares(read_documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken")
