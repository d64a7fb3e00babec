"""Fingerprints of texts by winnowing.

Every run of ``GRAM`` characters gets a hash, and of every ``WINDOW`` neighbouring hashes the smallest
is kept, the rightmost of equal ones. Any passage of ``GRAM + WINDOW - 1`` characters that two texts
share therefore leaves at least one common hash, wherever it lies. Short texts have smaller windows: these
keep all that wider ones keep, and more, so that an edited copy of a short text is still like it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from sellerbooks.llm.characters import Characters, slices

GRAM = 16
#: A power of two.
WINDOW = 64
#: A text has at least so many hashes for each one in its window, unless the window is a single hash.
LEAST_WINDOWS = 8
#: Characters winnowed at once; each takes about 200 bytes while it lasts.
SLICE = 1 << 17

FINGERPRINT = StructType().add("hashes", ArrayType(LongType())).add("places", ArrayType(IntegerType()))

#: Hashes have 40 bits, so that one 64-bit number can also hold the place that decides between equal ones.
_PLACE = (1 << 24) - 1


def winnow(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kept hashes of all texts, their places in their text, and the number of the text, in order."""
    characters = Characters(texts)
    lengths = characters.ends - characters.starts
    # A text shorter than a gram is one gram.
    grams = np.where(lengths > 0, np.maximum(lengths - GRAM + 1, 1), 0)
    at = np.arange(len(characters.codes))
    ends = np.minimum(at + GRAM, len(at))
    short = (lengths > 0) & (lengths < GRAM)
    ends[characters.starts[short]] = characters.ends[short]
    hashes = (characters.span_hashes(at, ends) >> np.uint64(24)).astype(np.int64)
    ranked = hashes << 24 | (_PLACE - at & _PLACE)
    # The sign bit would turn the order of large hashes around.
    ranked = ranked.view(np.uint64)
    window = np.exp2(np.floor(np.log2(np.clip(grams // LEAST_WINDOWS, 1, WINDOW)))).astype(np.int64)
    windows = np.where(grams > 0, grams - window + 1, 0)
    text = np.repeat(np.arange(len(texts)), windows)
    first = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows) + characters.starts[text]
    kept = np.zeros(len(text), dtype=np.uint64)
    smallest, width = ranked, 1
    while width <= WINDOW:
        if (window == width).any():
            own = np.repeat(window == width, windows)
            kept[own] = smallest[first[own]]
        smallest = np.minimum(smallest, np.append(smallest[width:], np.full(min(width, len(at)), ~np.uint64(0))))
        width *= 2
    # The place is known by its lowest bits, and lies at or after the window's start.
    place = first + (_PLACE - (kept & np.uint64(_PLACE)).astype(np.int64) - first & _PLACE)
    place, once = np.unique(place, return_index=True)
    return hashes[place], place - characters.starts[text[once]], text[once]


@F.pandas_udf(FINGERPRINT)
def fingerprint(texts: pd.Series) -> pd.DataFrame:
    """Fingerprint of each whole text: kept hashes and their places (code points), in order.

    Equal texts have equal fingerprints. Null and empty texts have an empty one.
    """
    found = []
    for part in slices([texts.to_frame("text")], size=SLICE):
        hashes, places, text = winnow(part["text"].fillna("").tolist())
        cuts = np.searchsorted(text, np.arange(1, len(part)))
        found.append(pd.DataFrame({"hashes": np.split(hashes, cuts), "places": np.split(places.astype(np.int32), cuts)}))
    return pd.concat(found, ignore_index=True) if found else pd.DataFrame({"hashes": [], "places": []})


def likeness(one: Column, other: Column) -> Column:
    """Share of common hashes among all hashes of two fingerprints, 0 to 1; two empty ones are alike."""
    common = F.size(F.array_intersect(one["hashes"], other["hashes"]))
    total = F.size(F.array_union(one["hashes"], other["hashes"]))
    return F.when(total == 0, 1.0).otherwise(common / F.greatest(total, F.lit(1)))


def written_out(found: Column) -> Column:
    """A fingerprint as text: its hashes as hexadecimal numbers."""
    return F.array_join(F.transform(found["hashes"], lambda h: F.lower(F.hex(h))), " ")
