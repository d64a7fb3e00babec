"""Align the tokens of two tokenizers over the same texts.

Where tokens of both end at the same byte, the text falls into groups of tokens that cover the same bytes.
A part of a text yields a fragment: the tokens up to its first shared end, which may have begun before
the part; whole groups; and the tokens after its last shared end. Putting two neighbouring fragments
together gives a fragment again, in whatever order neighbours meet. So very long texts are cut into
parts that many tasks encode, and a tree of such unions makes them whole.

Tokens that end together are linked. As the bytes of one then end with those of the other, the
vocabularies alone bound how many different pairs there are, however large the corpus.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sellerbooks.llm.byte_tokens import byte_tokenizer
from sellerbooks.llm.characters import slices
from sellerbooks.llm.documents import read_documents
from sellerbooks.llm.scratch import written

#: Longer texts are cut into parts of about this many characters.
PART = 1 << 18
#: Neighbouring fragments that one step puts together.
TOGETHER = 16

#: How the ids of linked tokens are stored: in two bytes where the vocabularies allow it, else in four.
SHORT, LONG = np.dtype("<u2"), np.dtype("<u4")
#: Documents whose links are counted at once.
COUNTED = 500

#: A blank after another kind of character: no token of either tokenizer reaches over that place.
CUT = re.compile(r"(?<=[^\s▁]) (?=.)", re.DOTALL)


class Fragment(NamedTuple):
    """Tokens of a part of a text. Ids are written out in decimal, with ``,`` between them."""

    valid: bool = True  # whether the tokens' bytes are those of the text
    n_a: int = 0
    n_b: int = 0
    ends: int = 0  # places where tokens of both end
    head_a: str = ""
    head_b: str = ""
    closed: str = ""  # groups, as "a1,a2|b1;a3|b2,b3"
    tail_a: str = ""
    tail_b: str = ""
    linked_a: bytes = b""  # the last token of each before every shared end
    linked_b: bytes = b""

    def followed_by(self, other: Fragment) -> Fragment:
        """The fragment of both parts. Without a shared end, all tokens of a part are in its head."""
        joined = lambda separator, *texts: separator.join(text for text in texts if text)
        sums = {
            "valid": self.valid and other.valid,
            "n_a": self.n_a + other.n_a,
            "n_b": self.n_b + other.n_b,
            "ends": self.ends + other.ends,
            "linked_a": self.linked_a + other.linked_a,
            "linked_b": self.linked_b + other.linked_b,
        }
        if not self.ends:
            head = {"head_a": joined(",", self.head_a, other.head_a), "head_b": joined(",", self.head_b, other.head_b)}
            return other._replace(**head, **sums)
        middle_a, middle_b = joined(",", self.tail_a, other.head_a), joined(",", self.tail_b, other.head_b)
        if not other.ends:
            return self._replace(tail_a=middle_a, tail_b=middle_b, **sums)
        closed = joined(";", self.closed, f"{middle_a}|{middle_b}", other.closed)
        return self._replace(closed=closed, tail_a=other.tail_a, tail_b=other.tail_b, **sums)

    def groups(self) -> str:
        """All groups of a whole text, which starts and ends where tokens of both do."""
        return ";".join(text for text in (f"{self.head_a}|{self.head_b}" if self.ends else "", self.closed) if text)


class Side(NamedTuple):
    """What one tokenizer's ids stand for.

    ``written`` holds every id in decimal: first with a comma, then with what follows a group's last one.
    """

    words: list[bytes]
    lengths: np.ndarray
    written: np.ndarray


def side(words: list[bytes], last: str) -> Side:
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    return Side(words, lengths, np.array([f"{id}{end}" for end in (",", last) for id in range(len(words))], dtype=object))


def written_ids(tokens: Side, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each id as text; those at the places ``ends`` end a group."""
    codes = ids.copy()
    codes[ends] += len(tokens.words)
    return tokens.written[codes]


def written_groups(a: Side, ids_a: np.ndarray, ends_a: np.ndarray, b: Side, ids_b: np.ndarray, ends_b: np.ndarray) -> str:
    """The tokens of both sides, group by group; ``ends_a`` and ``ends_b`` are the places of the groups' last ones."""
    sizes_a, sizes_b = np.diff(ends_a, prepend=-1), np.diff(ends_b, prepend=-1)
    text = np.empty(len(ids_a) + len(ids_b), dtype=object)
    text[np.arange(len(ids_a)) + np.repeat(ends_b + 1 - sizes_b, sizes_a)] = written_ids(a, ids_a, ends_a)
    text[np.arange(len(ids_b)) + np.repeat(ends_a + 1, sizes_b)] = written_ids(b, ids_b, ends_b)
    return "".join(text.tolist())[:-1]


class Tokenizers:
    """A byte-level vocabulary (a) and a sentence-piece model (b); both see each text after one blank."""

    def __init__(self, definition: str, model: bytes):
        self.bytewise = byte_tokenizer(definition, False)
        self.pieces = SentencePieceProcessor(model_proto=model)
        known = self.bytewise.bytes_of
        self.a = side([known.get(id, b"") for id in range(max(known) + 1)], "|")
        self.b = side([self.piece_bytes(id) for id in range(self.pieces.get_piece_size())], ";")

    def piece_bytes(self, id: int) -> bytes:
        piece = self.pieces.id_to_piece(id)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(id) else piece.replace("▁", " ").encode()

    def fragment(self, text: str) -> Fragment:
        """Fragment of a text, or of a part of one that was cut at a blank, without that blank."""
        if not text:
            return Fragment()
        ids_a, ids_b = self.bytewise.encode(f" {text}"), self.pieces.encode(text)
        full = f" {text}".encode()
        valid = all(b"".join(map(s.words.__getitem__, ids)) == full for s, ids in ((self.a, ids_a), (self.b, ids_b)))
        return fragment_of(self.a, np.array(ids_a), self.b, np.array(ids_b)) if valid else Fragment(valid=False)


def fragment_of(a: Side, ids_a: np.ndarray, b: Side, ids_b: np.ndarray, begin_a: int = 0, begin_b: int = 0) -> Fragment:
    """Fragment of tokens that begin at the given bytes of a text."""
    ends_a = begin_a + np.cumsum(a.lengths[ids_a])
    ends_b = begin_b + np.cumsum(b.lengths[ids_b])
    _, at_a, at_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
    id_type = SHORT if max(len(a.words), len(b.words)) <= 1 << 16 else LONG
    listed = lambda ids: ",".join(map(str, ids.tolist()))
    common = {"n_a": len(ids_a), "n_b": len(ids_b), "ends": len(at_a)}
    if not len(at_a):
        return Fragment(**common, head_a=listed(ids_a), head_b=listed(ids_b))
    first_a, last_a, first_b, last_b = at_a[0] + 1, at_a[-1] + 1, at_b[0] + 1, at_b[-1] + 1
    closed = written_groups(
        a, ids_a[first_a:last_a], at_a[1:] - first_a, b, ids_b[first_b:last_b], at_b[1:] - first_b
    )
    return Fragment(
        **common, closed=closed,
        head_a=listed(ids_a[:first_a]), head_b=listed(ids_b[:first_b]),
        tail_a=listed(ids_a[last_a:]), tail_b=listed(ids_b[last_b:]),
        linked_a=ids_a[at_a].astype(id_type).tobytes(), linked_b=ids_b[at_b].astype(id_type).tobytes(),
    )


@lru_cache(maxsize=1)
def tokenizers(definition: str, model: bytes) -> Tokenizers:
    return Tokenizers(definition, model)


FRAGMENT = (
    "valid boolean, n_a long, n_b long, ends long, head_a string, head_b string, closed string, "
    "tail_a string, tail_b string, linked_a binary, linked_b binary"
)
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, linked_a binary, linked_b binary"


def parts_of(text: str) -> Iterator[str]:
    """Parts of about ``PART`` characters, each without the blank before it; a stretch without a blank stays whole."""
    start = 0
    while cut := CUT.search(text, start + PART):
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]


def cut_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The parts of every text, with a number for its row and their place in it."""
    numbers = count(TaskContext.get().partitionId() << 40)
    for frame in frames:
        for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
            parts = list(parts_of(text))
            yield pd.DataFrame({"row": next(numbers), "part": range(len(parts)), "doc_id": doc_id, "text": parts})


def finished(fragments: list[Fragment], doc_ids: pd.Series) -> pd.DataFrame:
    """Results of whole texts; those whose tokens don't give the text back have none."""
    whole = [f if f.valid else Fragment() for f in fragments]
    rows = [(f.n_a, f.n_b, f.ends, f.groups(), f.linked_a, f.linked_b) for f in whole]
    columns = ["n_a", "n_b", "n_groups", "groups", "linked_a", "linked_b"]
    return pd.DataFrame(rows, columns=columns).assign(doc_id=doc_ids.to_numpy())[["doc_id", *columns]]


def united(fragments: DataFrame) -> DataFrame:
    """One fragment for each ``row``; every step puts neighbours together, ``TOGETHER`` at a time."""

    def unite(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("part")
        pieces = part[list(Fragment._fields)].itertuples(index=False, name=None)
        whole = reduce(Fragment.followed_by, (Fragment(*piece) for piece in pieces))
        return pd.DataFrame([(key[0], key[1], part["doc_id"].iloc[0], *whole)], columns=part.columns)

    last = fragments.agg(F.max("part")).first()[0] or 0
    while last:
        last //= TOGETHER
        above = F.floor(F.col("part") / TOGETHER).cast("long")
        fragments = fragments.groupBy("row", above.alias("part")).applyInPandas(unite, fragments.schema)
    return fragments


def align(documents: DataFrame, bytes_path: str | None = None, pieces_path: str | None = None) -> DataFrame:
    """Tokens of both tokenizers for each document, in groups that cover the same bytes.

    Returns ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``groups`` (decimal ids, such as
    ``a1,a2|b1;a3|b2,b3``), ``linked_a`` and ``linked_b`` (the ids of the tokens that end each group, as
    little-endian unsigned numbers of 16 bits, or 32 with vocabularies of more than 65,536). Special tokens in a text are plain text. Null and empty
    texts, and texts that a tokenizer doesn't give back byte by byte, have zeros and empty groups.
    Repeated rows are aligned each; an empty table gives an empty one. A text's groups must fit into one
    value of 2 GB, which texts of up to 200 MB do.

    The paths name files on the machine that starts the job; by default ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(bytes_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with open(pieces_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        files = documents.sparkSession.sparkContext.broadcast((definition, file.read()))

    def whole(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            yield finished([tokenizers(*files.value).fragment(text) for text in frame["text"]], frame["doc_id"])

    def fragments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                fragment = tokenizers(*files.value).fragment(row.text)
                yield pd.DataFrame([(row.row, row.part, row.doc_id, *fragment)], columns=["row", "part", "doc_id", *Fragment._fields])

    def finish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield finished([Fragment(*f) for f in frame[list(Fragment._fields)].itertuples(index=False, name=None)], frame["doc_id"])

    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    long = F.length("text") > PART
    parts = written(rows.where(long).mapInPandas(cut_up, "row long, part long, doc_id long, text string"))
    encoded = parts.repartition("row", "part").mapInPandas(fragments, f"row long, part long, doc_id long, {FRAGMENT}")
    return rows.where(~long).mapInPandas(whole, ALIGNED).unionByName(united(encoded).mapInPandas(finish, ALIGNED))


def pair_codes(a: bytes, b: bytes, links: int) -> np.ndarray:
    """One number for each of the linked pairs."""
    id_type = SHORT if len(a) == links * SHORT.itemsize else LONG
    return np.frombuffer(a, id_type).astype(np.int64) << 32 | np.frombuffer(b, id_type)


def forget_tokenizers() -> None:
    """Free the encoders that an earlier step has left in this process."""
    tokenizers.cache_clear()
    byte_tokenizer.cache_clear()


def counted_pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each pair is linked in each part of the input."""
    forget_tokenizers()
    for frame in (all_rows.iloc[at : at + COUNTED] for all_rows in frames for at in range(0, len(all_rows), COUNTED)):
        links = int(frame["n_groups"].sum())
        codes, n = np.unique(pair_codes(b"".join(frame["linked_a"]), b"".join(frame["linked_b"]), links), return_counts=True)
        yield pd.DataFrame({"a": codes >> 32, "b": codes & 0xFFFFFFFF, "n": n})


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Alignments with ``n_links``, ``n_best`` and ``count_sum``, from how often all of ``aligned`` link each pair.

    ``n_best`` counts the links to the token, or one of the tokens, that the b token is linked to most
    often. ``count_sum`` adds up the counts of all links. The counts of the pairs go to all tasks: there
    are at most as many pairs as the vocabularies' entries have bytes. ``aligned`` is read twice.
    """
    pairs = aligned.select("n_groups", "linked_a", "linked_b").mapInPandas(counted_pairs, "a long, b long, n long")
    totals = pairs.groupBy("a", "b").agg(F.sum("n").alias("n"))
    best = F.col("n") == F.max("n").over(Window.partitionBy("b"))
    table = totals.select(F.shiftleft("a", 32).bitwiseOR(F.col("b")).alias("code"), "n", best.alias("best")).toArrow()
    order = np.argsort(table["code"].to_numpy())
    columns = tuple(table[name].to_numpy()[order] for name in ("code", "n", "best"))
    known = aligned.sparkSession.sparkContext.broadcast(columns)

    def look_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget_tokenizers()
        codes, n, best = known.value
        for frame in frames:
            rows = []
            for a, b, links in zip(frame.pop("linked_a"), frame.pop("linked_b"), frame["n_groups"], strict=True):
                at = np.searchsorted(codes, pair_codes(a, b, links))
                rows.append((len(at), int(best[at].sum()), int(n[at].sum())))
            yield pd.concat([frame, pd.DataFrame(rows, columns=["n_links", "n_best", "count_sum"], dtype="int64")], axis=1)

    kept = [f"{field.name} {field.dataType.simpleString()}" for field in aligned.schema if not field.name.startswith("linked_")]
    return aligned.mapInPandas(look_up, ", ".join([*kept, "n_links long, n_best long, count_sum long"]))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of all ``documents``, with a checksum in place of the groups."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    aligned = align(read_documents(spark, folder)).withColumn("groups_sha256", digest).drop("groups")
    return with_link_counts(written(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
