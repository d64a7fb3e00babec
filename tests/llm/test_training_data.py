"""Training-data jobs against plain versions, on small rows that include odd ones.

All texts, personal data and toxic phrases here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sellerbooks.llm import (
    components,
    exact_search,
    fingerprints,
    language,
    mixing,
    near_copies,
    packing,
    personal_data,
    repeated_passages,
    sharding,
    toxicity,
)

# Columns of documents, and one whose name the jobs use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def words(rng: random.Random, count: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(7)
    shared = words(rng, 60)
    base = words(rng, 120)
    near = base.split()
    near[60] = "changed"
    plain = [words(rng, rng.randint(5, 80)) for _ in range(40)]
    with_shared = [f"{words(rng, 30)} {shared} {words(rng, 30)}" for _ in range(3)]
    return [None, "", "", "!?", "one two", "one two", base, base, " ".join(near), words(rng, 9000), *with_shared, *plain]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_takes_exactly_the_budget(documents, nothing):
    rows = mixing.mix_shares(documents).collect()
    assert len(rows) == documents.count()
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == round(own[0].target)
        assert own[0].target <= 3 * own[0].source_size == 3 * sum(r.size for r in own)
    mixed = mixing.mixed_documents(documents).select(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert mixed == sum(r.taken for r in rows)
    assert mixing.mix_shares(nothing).count() == 0


def test_curve_visits_neighbours(spark):
    cells = spark.range(512).select(*[F.shiftright("id", 3 * k).bitwiseAND(7).cast("int").alias(f"c{k}") for k in range(3)])
    found = cells.withColumn("at", sharding.curve_index([F.col(c) for c in cells.columns], 3)).orderBy("at").collect()
    assert [r.at for r in found] == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(x[:3], y[:3], strict=True)) == 1 for x, y in zip(found, found[1:]))


def test_shards_are_even_and_gapless(documents, nothing):
    rows = sharding.curve_shards(documents, 8).collect()
    slots = [sorted(r.slot for r in rows if r.shard == shard) for shard in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and sum(map(len, slots)) == documents.count()
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert sharding.curve_shards(nothing, 8).count() == 0


def test_written_shards_let_readers_skip_files(spark, tmp_path):
    rng = random.Random(8)
    rows = [(i, "x" * rng.randrange(1, 5000), f"l{i % 4}", f"s{i % 7}", 0, "") for i in range(2000)]
    placed = sharding.curve_shards(spark.createDataFrame(rows, SCHEMA), 8)
    sharding.write_shards(placed, f"{tmp_path}/shards")
    stored = spark.read.parquet(f"{tmp_path}/shards")
    assert {(r.doc_id, r.text, r.shard, r.slot) for r in stored.collect()} == {(r.doc_id, r.text, r.shard, r.slot) for r in placed.collect()}
    spans = stored.groupBy("shard").agg(F.min("size").alias("low"), F.max("size").alias("high"), F.min("lang").alias("l0"), F.max("lang").alias("l1")).collect()
    holding = lambda size, lang: sum(s.low <= size <= s.high and s.l0 <= lang <= s.l1 for s in spans)
    assert max(holding(size, lang) for size in (100, 2500, 4900) for lang in ("l0", "l3")) <= 4


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (120, 6))
    rows = [(i, [(t, int(w)) for t, w in enumerate(v) if w]) for i, v in enumerate(vectors)] + [(None, []), (200, None)]
    table = spark.createDataFrame(rows, "id long, entries array<struct<term:int, weight:long>>")
    found = exact_search.top_products(table, F.col("id") % 10 == 0, 5).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 120, 10):
        scores = vectors @ vectors[q]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == expected
    assert exact_search.top_products(table.limit(0), F.col("id") % 10 == 0, 5).count() == 0


def grams(text: str) -> frozenset:
    found = re.findall(r"[^\W_]+", text.lower())
    return frozenset(tuple(found[i : i + 5]) for i in range(max(len(found) - 4, 1))) if found else frozenset([text])


def test_many_links_to_a_group_shrink_to_about_one_a_node(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(components, "written", lambda table: tables.append(table.localCheckpoint()) or tables[-1])
    edges = [(node, hub) for node in range(10, 110) for hub in range(5)] + [(201, 200), (202, 201)]
    found = components.component_labels(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.label for r in found} == dict.fromkeys([*range(5), *range(10, 110)], 0) | dict.fromkeys([200, 201, 202], 200)
    assert tables[0].count() == 2 * (104 + 2)


def test_near_copies_equal_brute_force(documents, texts, nothing):
    found = {r.doc_id: r for r in near_copies.near_copies(documents).collect()}
    sets = {i: grams(t) for i, t in enumerate(texts) if t is not None}
    for i in range(len(texts)):
        like = [j for j in sets if i in sets and j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
        assert (found[i].links, found[i].class_id) == (len(like), min([i, *like]))
    assert near_copies.one_of_each_class(documents).count() == len({r.class_id for r in found.values()})
    assert near_copies.near_copies(nothing).count() == 0


def test_large_groups_in_blocks_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "NODE_BLOCK", 4)
    monkeypatch.setattr(near_copies, "CLUSTER_BLOCK", 4)
    base = words(random.Random(1), 200).split()
    rows = [(i, " ".join([*base[: 4 * i], f"edit{i}", *base[4 * i :]]), None, None, 0, "") for i in range(30)]
    found = near_copies.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.class_id, r.links) for r in found} == {(0, 29)}


def test_texts_under_one_id_keep_their_own_classes(spark):
    rng = random.Random(3)
    one, other = words(rng, 60), words(rng, 60)
    rows = [(i, text, None, None, 0, "") for i, text in [(1, one), (5, one), (5, other), (7, other), (7, other), (9, words(rng, 60))]]
    found = near_copies.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 1), (5, 1, 1), (5, 5, 2), (7, 5, 2), (7, 5, 2), (9, 9, 0)]


def test_personal_data_is_found_and_masked(spark):
    text = "é a@b.co, 4111 1111 1111 1111, 4111111111111112, 10.0.0.256, 10.0.0.1, +1 (988) 555-2485, GB82 WEST 1234 5698 7654 32"
    rows = [(1, text, None, None, 0, ""), (2, None, None, None, 0, ""), (3, "", None, None, 0, ""), (4, "1" * 100000, None, None, 0, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.found] for r in personal_data.with_personal_data(table).collect()}
    assert found[1] == [
        ("email", "a@b.co"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (988) 555-2485"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert found[2] == found[3] == found[4] == []
    masked = {r.doc_id: r.text for r in personal_data.masked_documents(table).collect()}
    assert masked[1] == "é <email>, <card>, 4111111111111112, 10.0.0.256, <ip>, <phone>, <iban>" and masked[2] is None


def test_account_numbers_end_where_their_country_says(spark):
    # Published example numbers and an invented key.
    british, german, key = "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "Ab1/" * 90
    texts = {
        f"To {british} Please pay": "To <iban> Please pay",
        f"{british} 100 EUR": "<iban> 100 EUR",
        f"é {british} BIC {german} {british}": "é <iban> BIC <iban> <iban>",
        f"London SE24 {british}, {german}": "London SE24 <iban>, <iban>",
        f"{german}0 GB82 WEST 1234 5698 7654 33": f"{german}0 GB82 WEST 1234 5698 7654 33",
        f"token={key}== end": "token=<secret>== end",
    }
    table = spark.createDataFrame([(i, t, None, None, 0, "") for i, t in enumerate(texts)], SCHEMA)
    masked = {r.doc_id: r.text for r in personal_data.masked_documents(table).collect()}
    assert [masked[i] for i in range(len(texts))] == list(texts.values())


def test_shared_passage_is_found_wherever_it_lies(documents, texts, nothing):
    rows = repeated_passages.repeated_passages(documents).collect()
    assert {r.doc_id for r in rows} == {6, 7, 8, 10, 11, 12}
    kept = {r.doc_id: r.text for r in repeated_passages.without_repeats(documents).collect()}
    assert kept[6] == texts[6] and kept[10] == texts[10] and kept[7] == "" and len(kept[11]) < len(texts[11]) - 150
    assert repeated_passages.repeated_passages(nothing).count() == 0


def test_every_passage_lies_whole_in_its_first_document(spark):
    rng = random.Random(11)
    one, other, third = (words(rng, 60) for _ in range(3))
    copied = f"{one} {other}"
    # The first document shares a few words with the copies, the next two a half each, but none shares all.
    texts = [
        f"{words(rng, 40)} {one[100:140]} {words(rng, 40)}", f"{words(rng, 20)} {one}", f"{other} {words(rng, 20)}",
        copied, copied, f"{third} {third}", f"{words(rng, 9)} {third} {third}", "a" * 1000, "a" * 1000,
    ]
    table = spark.createDataFrame([(i, t, None, None, 0, "") for i, t in enumerate(texts)], SCHEMA)
    rows = repeated_passages.repeated_passages(table).collect()
    kept = {r.doc_id: r.text for r in repeated_passages.without_repeats(table).collect()}
    assert {r.doc_id for r in rows} == {1, 2, 3, 4, 5, 6, 7, 8}
    for r in rows:
        passage = texts[r.doc_id][r.start : r.end]
        assert len(passage) >= repeated_passages.LEAST_PASSAGE
        assert r.first_doc_id <= r.doc_id and passage in texts[r.first_doc_id] and passage in kept[r.first_doc_id]
    assert {r.first_doc_id for r in rows if r.doc_id == 4} == {1, 2, 3}
    assert kept[0] == texts[0] and kept[4] == kept[8] == "" and len(kept[3]) < len(copied) / 2


def test_winnowing_equals_its_definition():
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab é", k=k)) for k in (0, 1, 15, 16, 17, 78, 79, 80, 81, 500, 526, 527, 900)] + ["a" * 300]
    hashes, places, text = fingerprints.winnow(texts)
    for number, value in enumerate(texts):
        runs = [value[i : i + 16] for i in range(max(1, len(value) - 15))] if value else []
        known = {run: fingerprints.winnow([run])[0][0] for run in set(runs)}
        kept = lambda window: {
            min(range(i, i + window), key=lambda j: (known[runs[j]], -j)) for i in range(len(runs) - window + 1) if runs
        }
        window = max(w for w in (1, 2, 4, 8, 16, 32, 64) if w == 1 or 8 * w <= len(runs))
        assert places[text == number].tolist() == sorted(kept(window))
        assert kept(min(64, len(runs))) <= set(places[text == number].tolist())


def test_edited_short_texts_keep_a_common_hash():
    rng = random.Random(4)
    for size in range(24, 200):
        one, other = ("".join(rng.choices("abcdefgh ", k=size)) for _ in range(2))
        hashes, _, text = fingerprints.winnow([one, one[: size - size // 3] + other[: size // 3], other])
        own, edited, unrelated = (set(hashes[text == i].tolist()) for i in range(3))
        assert own & edited and not own & unrelated


def test_packing_is_a_round_trip(documents, texts, nothing):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    special = ["one<|endoftext|>two", " <|endoftext|> \n<|endoftext|><|endoftext", "<|endoftext|>"]
    special += [f"a{blank * 1_000_000}b<|endoftext|>" for blank in " \t\n"]
    rows = [(len(texts) + i, text, None, None, 0, "") for i, text in enumerate(special)]
    texts = [*texts, *special]
    documents = documents.union(documents.sparkSession.createDataFrame(rows, SCHEMA))
    pieces = packing.pack_documents(documents.coalesce(1)).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END]
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert sum(size < packing.SEQUENCE for size in filled.values()) <= 1 and max(filled.values()) <= packing.SEQUENCE
    assert packing.pack_documents(nothing).count() == 0


def test_language_by_words_and_their_parts(spark, nothing):
    rng = random.Random(5)
    rows = [(i, words(rng, 40, "abcde" if i % 2 else "vwxyz"), "aa" if i % 2 else "zz", None, 0, "") for i in range(60)]
    model = language.learn(spark.createDataFrame(rows, SCHEMA))
    odd = [(1, "abcdeabcdeabcde", None, None, 0, ""), (2, "12 !", None, None, 0, ""), (3, None, None, None, 0, ""), (4, "Zyx vwv", None, None, 0, "")]
    found = {r.doc_id: r for r in language.with_language(spark.createDataFrame(odd, SCHEMA), model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["aa", "und", "und", "zz"]
    assert language.with_language(spark.createDataFrame(odd, SCHEMA), language.learn(nothing)).where("lang_pred <> 'und'").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_held_out_toxic_texts_are_told_apart(spark, data_dir, folder):
    labels = spark.read.parquet(f"{data_dir}/{folder}/labels.parquet")
    rows = toxicity.document_toxicity(spark, f"{data_dir}/{folder}").join(labels, "doc_id").where("held_out").toPandas()
    assert (rows[rows.toxic == 0].predicted == 0).mean() > 0.98
    assert (rows[rows.toxic == 1].predicted == 1).mean() > 0.65


def test_no_toxic_example_means_no_toxic_text(spark, documents):
    labels = spark.createDataFrame([(1, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    classifier = toxicity.learn(documents, labels)
    assert toxicity.with_toxicity(documents, classifier).where("toxicity >= 0.5").count() == 0


def test_words_before_and_after_a_number_count(spark):
    """The numbers are made up."""
    texts = ["SSN 123-45-6789", "123-45-6789 (SSN)", "123-45-6789 is my social security number", "part 123-45-6789", "123-45-6789" + " x" * 30 + " ssn"]
    rows = spark.createDataFrame([(i, t, None, None, 0, "") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: [s.kind for s in r.found] for r in personal_data.with_personal_data(rows).collect()}
    assert found == {0: ["ssn"], 1: ["ssn"], 2: ["ssn"], 3: [], 4: []}
