"""All stages from raw documents to token ids, on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from roamscope.llm.byte_bpe import decode_texts
from roamscope.llm.byte_level import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("empty", [False, True])
def test_all_stages(spark, tmp_path, empty):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(40)]
    texts += [texts[0], None, "", "12 34"]
    rows = [] if empty else [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    ids = decode_texts(found, tokenizer_file("byte_bpe_50k.tiktoken")).collect()
    assert bool(ids) != empty
    assert {bytes(r.decoded).decode() for r in ids} <= set(texts[:40])
    assert 40 not in {r.doc_id for r in ids}
    assert all(r.n_tokens == len(np.frombuffer(r.token_ids, "<u4")) for r in found.collect())
