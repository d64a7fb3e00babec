"""Token alignment against a plain version over whole texts. The texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from tokenizers import Tokenizer

from sellerbooks.llm import alignment
from sellerbooks.llm.byte_tokens import word_bytes


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def both(files) -> alignment.Tokenizers:
    with open(files[0], encoding="utf-8") as definition, open(files[1], "rb") as model:
        return alignment.Tokenizers(definition.read(), model.read())


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(13)
    alphabet = ["the", "Größe", "naïve", "数据", "🙂🙂", "<|endoftext|>", "<s>", "'s", "\n\n", "  ", "\t", "1234567", "...", "x" * 40, "unbelievable"]
    mixed = ["".join(rng.choice(alphabet) + rng.choice(["", " ", " "]) for _ in range(rng.randint(1, 300))) for _ in range(30)]
    return [None, "", " ", "  a", "a ", "a▁b", "same", "same", "zz" * 3000, " " * 2000, "ends in blanks   ", *mixed]


def plain(text: str | None, files: tuple[str, str], both: alignment.Tokenizers) -> tuple[list, list]:
    """Groups as lists of ids, and linked pairs, from the two libraries over the whole text."""
    if not text:
        return [], []
    tokenizer = Tokenizer.from_file(files[0])
    tokenizer.encode_special_tokens = True
    encoded = tokenizer.encode(f" {text}", add_special_tokens=False)
    a = [(id, word_bytes(token)) for id, token in zip(encoded.ids, encoded.tokens, strict=True)]
    b = [(id, both.piece_bytes(id)) for id in both.pieces.encode(text)]
    if not b"".join(w for _, w in a) == b"".join(w for _, w in b) == f" {text}".encode():
        return [], []
    groups, links = [], []
    left_a, left_b, at_a, at_b = [], [], 0, 0
    rest = iter(b)
    for id, word in a:
        left_a.append(id)
        at_a += len(word)
        while at_b < at_a:
            other, piece = next(rest)
            left_b.append(other)
            at_b += len(piece)
        if at_a == at_b:
            groups.append((left_a, left_b))
            links.append((id, left_b[-1]))
            left_a, left_b = [], []
    return groups, links


def written_out(groups: list) -> str:
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


@pytest.mark.parametrize("part", [alignment.PART, 50])
def test_alignment_equals_plain_version(spark, texts, files, both, monkeypatch, part):
    monkeypatch.setattr(alignment, "PART", part)
    monkeypatch.setattr(alignment, "TOGETHER", 3)
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, groups string")
    found = {r.doc_id: r for r in alignment.with_link_counts(alignment.align(rows, *files)).collect()}
    want = [plain(text, files, both) for text in texts]
    counts = Counter(link for _, links in want for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for i, (groups, links) in enumerate(want):
        sums = (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links))
        scores = (sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
        r = found[i]
        assert r.groups == written_out(groups), texts[i][:50]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum) == sums + scores
    assert len(found) == len(texts) and found[5].n_a == 0 < found[9].n_a


def test_fragments_unite_in_any_order(both):
    text = "Unbelievably naïve 数据 tokenizers disagree about 1234567890 things…" * 3
    a, b = (np.array(ids) for ids in (both.bytewise.encode(f" {text}"), both.pieces.encode(text)))
    whole = alignment.fragment_of(both.a, a, both.b, b)
    ends_a, ends_b = np.cumsum(both.a.lengths[a]), np.cumsum(both.b.lengths[b])
    rng = random.Random(1)
    for _ in range(50):
        cuts = [0, *sorted(rng.choices(range(1, ends_a[-1]), k=4)), ends_a[-1]]
        pieces = []
        for low, high in zip(cuts, cuts[1:]):
            mine = [np.flatnonzero((ends > low) & (ends <= high)) for ends in (ends_a, ends_b)]
            begins = [int(ends[at[0] - 1]) if len(at) and at[0] else 0 for ends, at in zip((ends_a, ends_b), mine, strict=True)]
            pieces.append(alignment.fragment_of(both.a, a[mine[0]], both.b, b[mine[1]], *begins))
        left = reduce(alignment.Fragment.followed_by, pieces)
        right = reduce(lambda done, piece: piece.followed_by(done), reversed(pieces))
        assert left == right and left.groups() == whole.groups() and left[:4] == whole[:4]


def test_query_over_a_folder(spark, texts, files, both, tmp_path):
    rows = [(i, t, None, None, 0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.groups_sha256 for r in alignment.aligned_tokens(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        groups = written_out(plain(text, files, both)[0])
        assert found[i] == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")


def test_no_documents(spark, files):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.with_link_counts(alignment.align(nothing, *files)).count() == 0
