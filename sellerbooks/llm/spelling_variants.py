"""Group rare spellings under the frequent word that is one edit away.

Two words one edit apart share either the first or the last half of their letters. So every word stands
in two lists, one spelled forwards and one backwards, cut into groups of words that begin alike. Each
group is a sorted list, and one scan compares all its words with each other: a row of the edit matrix,
of which only the three cells next to the diagonal can hold 0 or 1, is computed once for all words that
share the letters up to it, and words whose shared letters already differ by more than one edit are
skipped together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerbooks.llm.scratch import written

#: Words have at least this many letters and occurrences.
LETTERS = 7
OCCURRENCES = 2
#: A form occurs at least this many times as often as its variant.
RATIO = 10
#: Groups of more words are cut again by half of the letters that they don't share.
GROUP = 20_000
#: Letters that one scan holds, at most about.
SCANNED = 1 << 22

RUNS = f"[A-Za-z\\u00C0-\\u00FF]{{{LETTERS},}}"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The letters that the words of a group share.
START = "left(spelled, shared)"


def letter_runs(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for each run of at least ``LETTERS`` letters, A to Z in lower case. Null texts have none."""
    runs = F.regexp_extract_all("text", F.lit(RUNS), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def split_by_half(rows: DataFrame) -> DataFrame:
    """Each row twice: for words that agree in the next half of ``spelled``, and for those that agree in the last.

    The second copy spells the letters after the ``shared`` ones backwards, which keeps edit distances.
    """
    backwards = F.expr("concat(left(spelled, shared), reverse(substring(spelled, shared + 1)))")
    ways = F.array(
        F.struct((F.col("way") * 2).alias("way"), F.col("spelled")),
        F.struct((F.col("way") * 2 + 1).alias("way"), backwards.alias("spelled")),
    )
    return rows.select(
        "word", "n", "longest", F.expr("shared + (longest - shared) div 2").cast("int").alias("shared"), F.inline(ways)
    )


def groups(words: DataFrame) -> DataFrame:
    """Words in groups that begin alike, so that each two words one edit apart meet in one group at least.

    ``longest`` is the longer word's length in the pairs that a group is for. Groups stay below ``GROUP``
    words, or are down to words that differ in their last letter alone.
    """
    length = F.length("word")
    rows = split_by_half(
        words.select(
            "word", "n", F.explode(F.array(length, length + 1)).alias("longest"),
            F.lit(0).alias("shared"), F.lit(1).cast("long").alias("way"), F.col("word").alias("spelled"),
        )
    )
    small = None
    while True:
        named = rows.withColumn("start", F.expr(START))
        keys = ["longest", "way", "start"]
        sizes = named.where("longest - shared > 1").groupBy(*keys).agg(F.count("*").alias("size"))
        large = written(sizes.where(F.col("size") > GROUP).drop("size"))
        if large.isEmpty():
            return rows if small is None else small.unionByName(rows)
        kept = named.join(large, keys, "left_anti").select(*rows.columns)
        small = kept if small is None else small.unionByName(kept)
        rows = split_by_half(named.join(large, keys, "left_semi").select(*rows.columns))


def one_edit_pairs(spelled: list[str], first: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asked, found) of row numbers whose words are exactly one edit apart, in both directions.

    The rows are groups of different words, each sorted. ``first`` is true where a group starts, and
    ``shared`` says how many letters the words of the row's group share.
    """
    count, width = len(spelled), max(map(len, spelled)) + 2
    letters = np.array(spelled, dtype=f"U{width}").view(np.uint32).reshape(count, width)
    lengths = np.fromiter(map(len, spelled), dtype=np.int64, count=count)
    common = np.zeros(count, dtype=np.int64)  # letters that a word shares with the one before it
    common[1:] = (letters[1:] != letters[:-1]).argmax(axis=1)
    common[first] = -1
    bounds = np.append(np.flatnonzero(first), count)
    own = np.cumsum(first) - 1
    asked = np.flatnonzero((bounds[1:] - bounds[:-1])[own] > 1)
    waiting = shared[asked]
    low, high = bounds[own[asked]], bounds[own[asked] + 1]
    # Cells left of, on and right of the diagonal, in the row after the letters shared so far.
    cells = np.tile(np.array([1, 0, 1], dtype=np.int8), (len(asked), 1))
    cells[waiting == 0, 0] = 2
    pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    pending = (asked, low, high, cells, waiting)
    state = tuple(x[:0] for x in pending[:4])
    for depth in range(int(waiting.min(initial=0)), width - 1):
        starting = pending[4] == depth
        if starting.any():
            state = tuple(np.concatenate([a, b[starting]]) for a, b in zip(state, pending, strict=False))
            pending = tuple(x[~starting] for x in pending)
        if not len(state[0]):
            if not len(pending[0]):
                break
            continue
        asked, low, high, cells = state
        # The first word of a range may end here: its distance is the cell of the asked word's length.
        ends = lengths[low] == depth
        cell = lengths[asked] - depth + 1
        near = ends & (cell >= 0) & (cell <= 2)
        near[near] = cells[near, cell[near]] == 1
        pairs.append((asked[near], low[near]))
        low = low + ends
        # Cut each range where the next letter changes.
        cuts = np.flatnonzero(common <= depth)
        after = np.searchsorted(cuts, low, side="right")
        parts = np.where(low < high, np.searchsorted(cuts, high, side="left") - after + 1, 0)
        owner = np.repeat(np.arange(len(low)), parts)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        cuts = np.append(cuts, count)
        start = np.where(place == 0, low[owner], cuts[after[owner] + place - 1])
        stop = np.where(place == parts[owner] - 1, high[owner], cuts[after[owner] + place])
        asked, cells = asked[owner], cells[owner]
        letter = letters[start, depth]
        differs = [letter != letters[asked, max(depth + step, 0)] for step in (-1, 0)]
        differs.append(letter != letters[asked, min(depth + 1, width - 1)])
        left = np.minimum(cells[:, 0] + differs[0], cells[:, 1] + 1)
        middle = np.minimum(np.minimum(cells[:, 1] + differs[1], left + 1), cells[:, 2] + 1)
        right = np.minimum(cells[:, 2] + differs[2], middle + 1)
        cells = np.minimum(np.stack([left, middle, right], axis=1), 2).astype(np.int8)
        alive = cells.min(axis=1) <= 1
        state = (asked[alive], start[alive], stop[alive], cells[alive])
    return np.concatenate([a for a, _ in pairs]), np.concatenate([b for _, b in pairs])


def group_starts(frame: pd.DataFrame) -> np.ndarray:
    """Whether each row of the sorted frame starts a new group."""
    starts = np.array([word[:shared] for word, shared in zip(frame["spelled"], frame["shared"], strict=True)], dtype=object)
    first = np.ones(len(frame), dtype=bool)
    if len(frame):
        longest, way = frame["longest"].to_numpy(), frame["way"].to_numpy()
        first[1:] = (longest[1:] != longest[:-1]) | (way[1:] != way[:-1]) | (starts[1:] != starts[:-1])
    return first


def whole_groups(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """The rows again with their group starts, cut between groups, so that about ``SCANNED`` letters come at once."""
    held = None
    for frame in frames:
        held = frame if held is None else pd.concat([held, frame], ignore_index=True)
        first = group_starts(held)
        last = int(np.flatnonzero(first)[-1]) if len(held) else 0
        yield from bounded(held.iloc[:last], first[:last])
        held = held.iloc[last:].reset_index(drop=True)
    if held is not None:
        yield from bounded(held, group_starts(held))


def bounded(frame: pd.DataFrame, first: np.ndarray) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Parts of whole groups. Rows are sorted by length, so the last one of a part is as long as any."""
    longest, begin = frame["longest"].to_numpy(), 0
    bounds = [*np.flatnonzero(first).tolist(), len(frame)]
    for stop, following in zip(bounds[1:], [*bounds[2:], None], strict=False):
        if following is None or (following - begin) * int(longest[following - 1]) > SCANNED:
            yield frame.iloc[begin:stop], first[begin:stop]
            begin = stop


def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words one edit apart among the groups of a task."""
    for frame, first in whole_groups(frames):
        asked, found = one_edit_pairs(frame["spelled"].tolist(), first, frame["shared"].to_numpy(dtype="int64"))
        word, n = frame["word"].to_numpy(), frame["n"].to_numpy()
        yield pd.DataFrame({"word": word[asked], "near": word[found], "near_n": n[found]})


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for each two of the different ``words`` (``word``, ``n``) that are one edit apart."""
    spread = groups(words).repartition("longest", "way", F.expr(START)).sortWithinPartitions("longest", "way", "spelled")
    return spread.mapInPandas(compared, "word string, near string, near_n long").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from each ``word`` ends; each step doubles the way gone."""
    roots = written(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = written(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = step.select("word", "root")
        if step.where("next is not null").isEmpty():
            return roots


def is_word(word: Column, n: Column) -> Column:
    return (F.length(word) >= LETTERS) & (n >= OCCURRENCES)


def spelling_variants(occurrences: DataFrame) -> DataFrame:
    """Each word with the frequent spelling that it is a variant of.

    ``occurrences`` has one row per occurrence of a ``word``. Those of at least ``LETTERS`` letters and
    ``OCCURRENCES`` occurrences come back with ``n`` (occurrences), ``n_near`` (words exactly one edit
    away), ``form`` (the most frequent of these, ties to the first in code-point order, if it occurs
    ``RATIO`` times as often; else null), ``form_n`` and ``root`` (the last word on the way from form to
    form, or the word itself). Null words don't count; an empty table gives an empty one. Words may be
    of any length and hold any letters.
    """
    counted = occurrences.where("word is not null").groupBy("word").agg(F.count("*").alias("n"))
    words = written(counted.where(is_word(F.col("word"), F.col("n"))))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = F.coalesce(-F.col("best.less") >= F.col("n") * RATIO, F.lit(False))
    formed = written(
        words.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.less")).alias("form_n"),
        )
    )
    return formed.join(last_forms(formed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
