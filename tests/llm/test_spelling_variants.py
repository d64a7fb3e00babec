"""Spelling variants against a comparison of every two words. The words are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from sellerbooks.llm import spelling_variants as variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(counts: Counter) -> set[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: b if b and words[b] >= 10 * words[w] else None for w, b in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


@pytest.fixture(scope="module")
def counts() -> Counter:
    rng = random.Random(11)
    found = Counter()
    for _ in range(60):
        word = "".join(rng.choices("abé", k=rng.randint(7, 12)))
        found[word] += rng.choice([1, 2, 400])
        for _ in range(4):
            at, letter = rng.randrange(len(word)), rng.choice("abéz")
            found[rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])] += rng.choice([1, 3, 30])
    found["short"] += 50
    found["a" * 3000] += 2
    found["a" * 2999] += 30
    found[""] += 3
    return found


@pytest.mark.parametrize("group", [variants.GROUP, 6])
def test_variants_equal_brute_force(spark, counts, monkeypatch, group):
    monkeypatch.setattr(variants, "GROUP", group)
    rows = spark.createDataFrame([(w, w, i) for w, n in counts.items() for i in range(n)] + [(None, None, 0)], "word string, form string, n int")
    found = variants.spelling_variants(rows).collect()
    assert {tuple(r) for r in found} == plain(counts) and len(found) == len({r.word for r in found})
    assert any(r.form and r.root != r.form for r in found)


def test_runs_of_letters(spark):
    rows = [(1, "Élan VITAL-Ausflug, naïveté2Brücken x" + "Z" * 9), (2, None), (3, "")]
    found = variants.letter_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.word for r in found) == sorted(["ausflug", "naïveté", "brücken", "x" + "z" * 9])


def test_no_words(spark):
    assert variants.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
