"""Text operators against the tokenizer libraries and brute force, on small
rows made up for the tests."""

from __future__ import annotations

import math
import random
import time
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from roamscope.llm import byte_bpe, languages, near_duplicates, repeated_passages, source_mixing, token_counts, toxicity
from roamscope.llm.byte_level import read_ranks, tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["a", " ", "  ", "\n", "the", "ing", "'s", "'re", "é", "中", "😀", "23", "!!", "<|endoftext|>", "\x1c", "aaaa", " ", "-"]
WORDS = "river stone lamp green seven walk under paper cloud table morning bread silver open garden winter".split()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(400)]
    return [None, "", " ", "x" * 70_000, "ab " * 30_000, *made]


def documents(spark, texts):
    rows = [(i, text, "en", f"s{i % 3}", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score int")


def test_token_counts_equal_the_library(spark, texts):
    library = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    found = {r.doc_id: r for r in token_counts.token_counts(documents(spark, texts), tokenizer_file("byte_bpe_50k.json")).collect()}
    for i, text in enumerate(texts):
        expected = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].n_bytes) == (expected, len((text or "").encode())), text


def test_chunks_compose_to_the_same_count(texts):
    counts = token_counts.PieceCounts(tokenizer_file("byte_bpe_50k.json"), most=500)
    for text in texts[5:]:
        assert len({token_counts.count_text(text, counts, size) for size in (1, 3, 7, 10_000)}) == 1


def test_encoding_equals_the_library_and_decodes_back(spark, texts):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
    for row in byte_bpe.decode_texts(byte_bpe.encode_texts(documents(spark, texts), ranks), ranks).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def shingles(text, size=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_groups(texts):
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return label


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    rng = random.Random(9)
    base = rng.choices([a + b for a in WORDS for b in WORDS], k=120)
    made = [None, "", " \n", "one two", "One TWO", "one two", "É one", "é one"]
    for _ in range(160):
        copy = list(base)
        for _ in range(rng.randint(0, 7)):
            copy[rng.randrange(len(copy))] = rng.choice(WORDS)
        made.append(" ".join(copy))
    made += [" ".join(rng.choices(WORDS, k=60)) for _ in range(40)]
    expected = brute_groups(made)
    for group in (near_duplicates.GROUP_SHINGLES, 6_000):
        monkeypatch.setattr(near_duplicates, "GROUP_SHINGLES", group)
        rows = near_duplicates.near_duplicates(documents(spark, made), words=4).collect()
        assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(expected))
        assert all(r.n_shingles == len(shingles(made[r.doc_id])) for r in rows)
        assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_hashes_that_differ_in_their_lower_half_do_not_agree():
    undo = pow(int(near_duplicates.FACTORS[0, 0]), -1, 1 << 64)
    one, other = (np.array([hashed * undo % (1 << 64)], np.uint64) for hashed in (5 << 32, (5 << 32) + (1 << 20)))
    assert near_duplicates.signature(one)[0] != near_duplicates.signature(other)[0]
    assert len(set(near_duplicates.signature(one).tolist())) == near_duplicates.COORDINATES


def test_no_documents_and_no_ids(spark):
    empty = documents(spark, ["a b c d"]).where("false")
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert repeated_passages.repeated_passages(empty).count() == 0
    assert source_mixing.mixed_sources(empty, source_mixing.tempered_rates(empty, 2, 1)).count() == 0
    nameless = spark.createDataFrame([(None, "a b c d e"), (None, "a b c d e")], "doc_id long, text string")
    assert [(r.component_id, r.kept) for r in near_duplicates.near_duplicates(nameless).collect()] == [(None, True)] * 2


def test_shared_passages_are_found_and_cut_once(spark):
    rng = random.Random(2)
    fresh = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n))
    passage = fresh(60)
    made = [fresh(80) + " " + passage + " " + fresh(30), fresh(200), passage + " " + fresh(90), fresh(12), None, ""]
    docs = documents(spark, made)
    found = repeated_passages.repeated_passages(docs)
    assert {(r.doc_id, r.first_doc_id, r.is_first) for r in found.collect()} == {(0, 0, True), (2, 0, False)}
    left = {r.doc_id: r.text for r in repeated_passages.without_repeats(docs, found).collect()}
    assert [left[i] for i in (0, 1, 3, 4, 5)] == [made[i] for i in (0, 1, 3, 4, 5)]
    assert made[2].endswith(left[2][-500:]) and len(left[2]) < len(made[2]) - 200
    assert set(left[2].split()) <= set(made[2].split())


def test_each_text_is_cut_in_one_python_step(spark, capsys):
    docs = documents(spark, ["one", "two"])
    passages = spark.createDataFrame([(0, 0, 3, False)], "doc_id long, start int, stop int, is_first boolean")
    repeated_passages.without_repeats(docs, passages).explain()
    steps = [line for line in capsys.readouterr().out.splitlines() if "ArrowEvalPython" in line]
    assert len(steps) == 1


def test_clashing_columns_and_repeated_ids(spark):
    passage = " ".join(f"{a}{b}" for a in WORDS for b in "xyz")
    rows = [(1, passage, 1, 2), (2, f"start {passage} end", 3, 4), (2, "short", 5, 6), (3, passage, 7, 8), (None, passage, 9, 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int, left int")
    left = repeated_passages.without_repeats(docs, repeated_passages.repeated_passages(docs))
    assert sorted((r.doc_id or 0, " ".join(r.text.split()), r.spans, r.left) for r in left.collect()) == [
        (0, passage, 9, 10), (1, passage, 1, 2), (2, "short", 5, 6), (2, "start end", 3, 4)
    ]


def brute_passages(texts, size):
    """For each word of each text the first text that shares ``size`` words around it."""
    words = [(t or "").split() for t in texts]
    holders = {}
    for i, own in enumerate(words):
        for at in range(len(own) - size + 1):
            holders.setdefault(tuple(own[at : at + size]), set()).add(i)
    found = {}
    for i, own in enumerate(words):
        for at in range(len(own) - size + 1):
            if len(held_by := holders[tuple(own[at : at + size])]) > 1:
                for word in range(at, at + size):
                    found[i, word] = min(found.get((i, word), i), *held_by)
    return found


@pytest.mark.parametrize("size", [1, 6, 30])
def test_passages_equal_brute_force(spark, size):
    rng = random.Random(size)
    pool = [a + b for a in WORDS for b in WORDS]
    source, made = rng.choices(pool, k=300), [None, ""]
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            at = rng.randrange(250)
            parts += source[at : at + rng.randint(size // 2, 2 * size + 1)] + rng.choices(pool, k=rng.randint(0, 9))
        made.append(" ".join(parts))
    found = {}
    for row in repeated_passages.repeated_passages(documents(spark, made), min_words=size).collect():
        before = len(made[row.doc_id][: row.start].split())
        assert len(made[row.doc_id][row.start : row.stop].split()) == row.n_words
        assert row.is_first == (row.doc_id == row.first_doc_id)
        found |= {(row.doc_id, before + i): row.first_doc_id for i in range(row.n_words)}
    assert found == brute_passages(made, size)


def test_a_quoted_line_does_not_hide_who_has_the_passage_first(spark):
    rng = random.Random(4)
    fresh = lambda n: ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n)]
    made = []
    for _ in range(20):
        passage = fresh(55)
        for part in (passage[15:40], passage, passage):
            made.append(" ".join(fresh(40) + part + fresh(40)))
    found = repeated_passages.repeated_passages(documents(spark, made)).collect()
    expected = {(i + j, i + 1, 55) for i in range(0, 60, 3) for j in (1, 2)}
    assert {(r.doc_id, r.first_doc_id, r.n_words) for r in found} == expected


def test_copies_follow_the_rates(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "'t' AS text", "IF(id % 2 = 0, 'a', NULL) AS source", "1 AS rate")
    rates = spark.createDataFrame([("a", 2.5), (None, 0.5), ("b", 1.0)], "source string, rate double")
    first = source_mixing.mixed_sources(docs, rates)
    assert first.columns == docs.columns
    counts = {r.source: r["count"] for r in first.groupBy("source").count().collect()}
    assert abs(counts["a"] - 7500) < 300 and abs(counts[None] - 1500) < 150
    again = source_mixing.mixed_sources(docs.repartition(7), rates)
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()


def test_poisson_tables_equal_the_distribution(spark):
    rates = [0.01, 0.7, 3.0, 500.0, 40_000.0]
    frame = spark.createDataFrame([(r,) for r in rates], "rate double")
    for rate, (below, sums) in frame.select("rate", source_mixing.cumulative_poisson("rate")).collect():
        chances = [math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in range(below + len(sums))]
        assert np.allclose(sums, np.cumsum(chances)[below:], atol=1e-8)
        assert sum(chances[:below]) < 1e-16 and abs(sums[-1] - 1) < 1e-8
        assert len(sums) < 100 + 30 * math.sqrt(rate)


def test_word_probability_sums_all_segmentations():
    pieces = {"▁": [0.1], "a": [0.2], "b": [0.3], "▁a": [0.05], "ab": [0.02], "▁ab": [0.01]}
    every = 0.1 * 0.2 * 0.3 + 0.05 * 0.3 + 0.1 * 0.02 + 0.01
    assert np.isclose(np.exp(languages.WordScores(pieces, 1).totals([["ab"]])[0][0]), every)


def test_texts_without_letters_have_no_language(spark):
    labelled = documents(spark, ["some words", "more words"])
    models = languages.train_models(labelled, frozenset())
    texts = documents(spark, [None, "", "12 ½ ² Ⅷ _", "½ word"])
    found = texts.select("doc_id", languages.language_of(models, texts["text"])["lang"].alias("lang")).orderBy("doc_id")
    assert [r.lang for r in found.collect()] == ["und", "und", "und", "en"]


def test_every_language_is_learned(spark):
    labelled = spark.range(1200).selectExpr("id AS doc_id", "'word' AS text", "concat('l', id) AS lang")
    assert len(languages.train_models(labelled, frozenset()).languages) == 1200


def test_long_runs_of_letters_are_searched_once():
    started = time.perf_counter()
    assert toxicity.DISGUISED.findall("a" * 1_000_000 + "4") == []
    assert time.perf_counter() - started < 2
    assert toxicity.DISGUISED.findall("an 1d1ot, st_upid or m0r@n") == ["1d1ot", "m0r@n"]


def test_held_out_languages_and_toxicity(spark, small_dir):
    truth = {r.doc_id: r for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang").collect()}
    rows = languages.document_languages(spark, small_dir).where("held_out").collect()
    assert sum(r.lang_pred == truth[r.doc_id].lang for r in rows) >= 0.98 * len(rows)
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{small_dir}/labels.parquet").collect()}
    rows = [r for r in toxicity.document_toxicity(spark, small_dir).collect() if r.held_out and r.doc_id in toxic]
    assert sum(r.predicted == toxic[r.doc_id] for r in rows) >= 0.9 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)
