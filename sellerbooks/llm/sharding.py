"""Shards along a Hilbert curve, so that readers can skip files by several columns at once.

Language, source and size are cut into a few ranges each; a document's ranges name a cell of a cube.
The Hilbert curve walks through the cube from neighbour to neighbour, so a run of the curve, and
with it a shard, spans few ranges in every dimension, and the files' minimum and maximum values
rule most of them out for a filter on any of the columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerbooks.llm.documents import COLUMNS, read_documents
from sellerbooks.llm.running import block_of, block_totals, with_total_before

#: Each dimension is cut into 2 ** BITS ranges.
BITS = 4


def curve_steps(dimensions: int) -> tuple[list[int], list[int]]:
    """Tables that walk a Hilbert curve: for state and corner, the corner's rank and the next state.

    A state is where the curve enters a cube (``entry``) and along which axis it leaves it. Ranks
    follow the Gray code, turned and mirrored into that state.
    """
    corners = 1 << dimensions
    turn = lambda x, by: (x >> by % dimensions | x << (dimensions - by % dimensions)) & (corners - 1)
    gray = lambda x: x ^ x >> 1
    rank_of = {gray(x): x for x in range(corners)}
    ones = lambda x: (x ^ (x + 1)).bit_length() - 1
    ranks, following = [], []
    for state in range(corners * dimensions):
        entry, axis = divmod(state, dimensions)
        for corner in range(corners):
            rank = rank_of[turn(corner ^ entry, axis + 1)]
            start = gray((rank - 1) // 2 * 2) if rank else 0
            step = 0 if not rank else ones(rank) if rank % 2 else ones(rank - 1)
            ranks.append(rank)
            following.append((entry ^ turn(start, dimensions - (axis + 1) % dimensions)) * dimensions + (axis + step + 1) % dimensions)
    return ranks, following


def curve_index(cells: list[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a cell, given as one number below 2 ** bits per dimension."""
    ranks, following = curve_steps(len(cells))
    corners = 1 << len(cells)
    state, index = F.lit(0), F.lit(0).cast("long")
    for level in reversed(range(bits)):
        corner = F.lit(0)
        for axis, cell in enumerate(cells):
            corner = corner + F.shiftright(cell, level).bitwiseAND(1) * (1 << axis)
        at = state * corners + corner
        index = index * corners + F.get(F.lit(ranks), at)
        state = F.get(F.lit(following), at)
    return index


def range_starts(rows: DataFrame, column: str, bits: int = BITS) -> list:
    """Values at which a new range starts, so that the ranges hold about as many rows each.

    Counts per value come first; only the starts, below 2 ** bits, reach the driver.
    """
    counts = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    ahead = F.sum("n").over(Window.orderBy(column)) - F.col("n")
    share = F.floor(ahead * (1 << bits) / F.sum("n").over(Window.partitionBy(F.lit(0))))
    starts = counts.withColumn("range", share).groupBy("range").agg(F.min(column).alias("start"))
    return sorted(row.start for row in starts.collect())[1:]


def even_starts(rows: DataFrame, number: Column, bits: int = BITS) -> list:
    """As :func:`range_starts`, for numbers of which there may be many different ones."""
    shares = [place / (1 << bits) for place in range(1, 1 << bits)]
    starts = rows.agg(F.percentile_approx(number, shares).alias("starts")).first().starts
    return sorted(set(starts or []))


def range_number(column: Column, starts: list) -> Column:
    """Number of the range that holds the value; null lies in the first."""
    return sum((F.coalesce(column >= F.lit(start), F.lit(False)).cast("int") for start in starts), F.lit(0))


def curve_shards(documents: DataFrame, shards: int) -> DataFrame:
    """All documents with ``size``, ``text_crc32``, ``cell`` (curve position), ``shard`` and ``slot``.

    Shards are runs of the curve with the same number of rows, at most one apart. ``slot`` is the
    row's place in its shard, from 0 without gaps. Inside a cell the order is that of a hash of the
    id. ``size`` is the text's UTF-8 bytes plus 1, and the checksum that of the text as it lies in its
    shard. Null languages, sources and texts (of size 1) lie in the first range of their dimension;
    repeated rows get slots of their own. An empty table gives an empty one.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    sized = documents.select(*COLUMNS).withColumn("size", size)
    cells = [
        range_number(F.col("lang"), range_starts(documents, "lang")),
        range_number(F.col("source"), range_starts(documents, "source")),
        range_number(F.col("size"), even_starts(documents, size)),
    ]
    rows = sized.select(
        "*",
        curve_index(cells).alias("cell"),
        F.xxhash64(F.lit("shard"), "doc_id").alias("shard_key"),
        F.lit(1).cast("long").alias("one"),
    ).withColumn("block", block_of(F.col("shard_key")))
    before = Window.orderBy("cell")
    cells_ahead = (
        rows.groupBy("cell")
        .agg(F.count("*").alias("n"))
        .withColumn("cells_ahead", F.sum("n").over(before) - F.col("n"))
        .withColumn("total", F.sum("n").over(Window.partitionBy(F.lit(0))))
        .drop("n")
    )
    blocks = block_totals(rows, ["cell"], "one").join(cells_ahead, "cell")
    placed = with_total_before(rows, blocks, ["cell"], "one", ["shard_key", "size"])
    rank = F.col("cells_ahead") + F.col("before")
    return (
        placed.withColumn("rank", rank)
        .withColumn("shard", F.expr(f"cast(rank * {shards} div total as int)"))
        .withColumn("slot", F.expr(f"rank - (shard * total + {shards - 1}) div {shards}"))
        .withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
        .select(*COLUMNS, "size", "text_crc32", "cell", "shard", "slot")
    )


def write_shards(placed: DataFrame, path: str) -> None:
    """Write one folder per shard, sorted along the curve so that row groups can be skipped too."""
    (
        placed.repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of ``documents`` whose row counts are at most one apart."""
    return curve_shards(read_documents(spark, folder), 8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
