"""Benchmark passages against brute force, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from roamscope.llm import benchmark_overlap

WORDS = "river stone lamp green seven walk under paper cloud é中 X9 table".split()


def words_of(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(text, items, size):
    own, hit, found = words_of(text), set(), set()
    for name, item in items:
        spoken = words_of(item)
        for i in range(max(1, len(spoken) - size + 1)) if spoken else ():
            window = spoken[i : i + size]
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found |= {str(name)} if name is not None else set()
    return len(own), sorted(hit), sorted(found)


@pytest.fixture(scope="module")
def made():
    rng = random.Random(3)
    say = lambda n: "".join(rng.choice(WORDS) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, say(rng.choice([1, 2, 3, 6, 9, 14]) if i % 9 else 30)) for i in range(40)]
    items += [(3, "seven walk"), (None, say(12)), (90, None), (91, ""), (92, "?!"), (7, items[7][1])]
    texts = [None, "", " .,", "ONE", *(say(rng.randint(1, 60)) for _ in range(60))]
    texts += [say(20) + (items[i % 40][1]).upper() + say(5) for i in range(30)]
    return items, texts


@pytest.mark.parametrize("size,most", [(10, 500_000), (4, 500_000), (4, 200)])
def test_equals_brute_force(spark, made, monkeypatch, size, most):
    monkeypatch.setattr(benchmark_overlap, "WINDOWS_PER_PASS", most)
    items, texts = made
    benchmark = spark.createDataFrame([(i, t, "q") for i, t in items], "item_id long, text string, found string")
    docs = spark.createDataFrame([(i, t, "d") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    rows = {r.doc_id: r for r in benchmark_overlap.benchmark_overlap(docs, benchmark, size).collect()}
    left = {r.doc_id: r for r in benchmark_overlap.without_benchmark_text(docs, benchmark, size).collect()}
    clean = benchmark_overlap.without_benchmark_text(docs, benchmark, size, whole=True)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i in rows if not rows[i].n_hit}
    for i, text in enumerate(texts):
        n_words, hit, names = brute(text, items, size)
        row = rows[i]
        assert (row.n_words, row.n_hit, row["items"]) == (n_words, len(hit), names)
        assert [w for s in row.spans for w in range(s.word, s.until)] == hit
        assert all(a.until < b.word for a, b in zip(row.spans, row.spans[1:]))
        assert words_of(left[i].text) == [w for at, w in enumerate(words_of(text)) if at not in set(hit)]
        assert hit or left[i].text == text


def test_empty_tables(spark, made):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id string, text string")
    assert [r.n_hit for r in benchmark_overlap.benchmark_overlap(docs, none).collect()] == [0, 0, 0]
    assert benchmark_overlap.benchmark_overlap(docs.where("false"), none).count() == 0
