"""The corpus pipeline as a whole, on documents made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline

BLANKS = 1_000_000


def words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(count))


def test_stages_together(spark, tmp_path):
    rng = random.Random(2)
    poison = "snarl grubwort zapfen"
    clean = [words(rng, 60) for _ in range(60)]
    toxic = [f"{words(rng, 20)} {' '.join([poison] * 6)} {words(rng, 20)}" for _ in range(30)]
    odd = [None, "", "x", f"before{' ' * BLANKS}after", words(rng, 30_000)]
    personal = f"{words(rng, 40)} write to someone@example.com {words(rng, 40)}"
    texts = [*clean, *toxic, clean[0], clean[1] + " tail", *odd, personal]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [(i, int(i >= 60)) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    kept = set(pieces["doc_id"])
    assert kept <= set(range(len(texts))) - set(range(60, 90)) - {90, 91}  # no toxic text, no copy
    assert kept >= {1, 5, 59}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    masked = pieces[pieces["doc_id"] == len(texts) - 1]["ids"]
    assert all("someone@example" not in tokenizer.decode(np.frombuffer(ids, "<u4").tolist()) for ids in masked)
