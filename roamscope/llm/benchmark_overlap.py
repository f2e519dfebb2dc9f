"""Benchmark passages in training documents: finding and removing them.

Words are runs of ASCII letters and digits and of characters beyond ASCII, with
A-Z lower-cased.  A benchmark item is known by its windows of ten words in a
row; an item of fewer words is one window.  The windows' hashes go to every
worker as one set.  A document's windows are hashed as the text is read, those
in the set are compared word by word, and every word of a window that truly
occurs is a hit.  Documents never leave the task that reads them.

The set is bounded: benchmarks with more than ``WINDOWS_PER_PASS`` distinct
windows are searched in several passes.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from roamscope.llm.frames import staged, texts_of
from roamscope.llm.hashing import WORD_FACTORS, mixed, span_hashes, word_spans
from roamscope.sources.tables import read_table

WINDOW_WORDS = 10
WINDOWS_PER_PASS = 500_000

BETWEEN_WORDS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
IS_BETWEEN = np.array([i < 0x30 or 0x3A <= i <= 0x60 or 0x7B <= i <= 0x7F for i in range(256)])

# A stretch of words: numbers of the first word and of the one after the last,
# and the bytes from the first to the last.
SPAN = ("word", "until", "start", "stop")
Span = tuple[int, int, int, int]
FOUND = "n_words BIGINT, n_hit BIGINT, spans ARRAY<STRUCT<word: INT, until: INT, start: INT, stop: INT>>, items ARRAY<STRING>"


def item_windows(benchmark: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """Every distinct window of the items' texts: ``window`` (its words,
    joined by a space), ``size`` in words, and the ``items`` that hold it."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    spoken = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"),
        F.regexp_extract_all(lowered, F.lit(f"[^{BETWEEN_WORDS}]+"), F.lit(0)).alias("words"),
    ).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - words + 1, F.lit(1)))
    cut = spoken.select("item_id", "words", F.explode(starts).alias("at")).select(
        "item_id", F.slice("words", F.col("at"), words).alias("words")
    )
    return cut.groupBy(F.array_join("words", " ").alias("window"), F.size("words").alias("size")).agg(
        F.collect_set("item_id").alias("items")
    )


class WindowSet:
    """Windows to look for, by size: a table of hash remainders rules most
    words out, the hashes nearly all others, and the words decide."""

    def __init__(self, windows: list[tuple[str, int, list[str]]]):
        self.items = {window.encode(): tuple(items) for window, _, items in windows}
        of_size = defaultdict(list)
        for window, size, _ in windows:
            of_size[size].append(window.encode())
        self.mask = np.uint64((1 << (16 * len(windows)).bit_length()) - 1)
        self.hashes, self.remainders = {}, {}
        for size, texts in sorted(of_size.items()):
            data = np.frombuffer(b" ".join(texts), np.uint8)
            words = span_hashes(data, *word_spans(data, IS_BETWEEN)).reshape(-1, size)
            self.hashes[size] = np.unique(mixed((words * WORD_FACTORS[:size]).sum(axis=1, dtype=np.uint64)))
            self.remainders[size] = np.zeros(int(self.mask) + 1, bool)
            self.remainders[size][self.hashes[size] & self.mask] = True

    def search(self, text: str) -> tuple[int, list[Span], set[str]]:
        """Number of words, the stretches of hit words, and the items with a
        window here."""
        raw = text.encode().lower()
        data = np.frombuffer(raw, np.uint8)
        starts, ends = word_spans(data, IS_BETWEEN)
        words = span_hashes(data, starts, ends)
        edges = np.zeros(len(words) + 1, np.int64)
        items: set[str] = set()
        total = np.zeros(len(words) + 1, np.uint64)
        for size in range(1, min(len(words), max(self.hashes, default=0)) + 1):
            total = total[: len(words) - size + 1] + words[size - 1 :] * WORD_FACTORS[size - 1]
            if size not in self.hashes:
                continue
            hashed = mixed(total)
            likely = np.flatnonzero(self.remainders[size][hashed & self.mask])
            place = np.searchsorted(self.hashes[size], hashed[likely]).clip(max=len(self.hashes[size]) - 1)
            for at in likely[self.hashes[size][place] == hashed[likely]].tolist():
                spoken = (raw[a:b] for a, b in zip(starts[at : at + size].tolist(), ends[at : at + size].tolist()))
                holders = self.items.get(b" ".join(spoken))
                if holders is not None:
                    edges[at] += 1
                    edges[at + size] -= 1
                    items.update(holders)
        word, until = np.flatnonzero(np.diff(np.cumsum(edges) > 0, prepend=False)).reshape(-1, 2).T
        return len(words), list(zip(word.tolist(), until.tolist(), starts[word].tolist(), ends[until - 1].tolist())), items


def _joined(spans: list[Span]) -> list[Span]:
    """Spans in order, those that overlap or touch made one."""
    joined: list[Span] = []
    for span in sorted(spans):
        if joined and span[0] <= joined[-1][1]:
            last = joined.pop()
            span = (last[0], max(last[1], span[1]), last[2], max(last[3], span[3]))
        joined.append(span)
    return joined


def _searched(windows: list[tuple[str, int, list[str]]], spark: SparkSession, text: Column, before: Column) -> Column:
    """What one pass finds in ``text``, added to what passes ``before`` found."""
    shared = spark.sparkContext.broadcast(WindowSet(windows))
    kind = to_arrow_type(StructType.fromDDL(FOUND))

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows = []
        for text, known in zip(texts_of(texts), earlier.to_pylist()):
            n_words, spans, items = shared.value.search(text)
            if known:
                spans = _joined(spans + [tuple(s.values()) for s in known["spans"]])
                items = items.union(known["items"])
            hit = sum(until - word for word, until, *_ in spans)
            rows.append((n_words, hit, [dict(zip(SPAN, s)) for s in spans], sorted(items)))
        return pa.array([dict(zip(("n_words", "n_hit", "spans", "items"), r)) for r in rows], kind)

    return search(text, before)


def _with_overlap(documents: DataFrame, benchmark: DataFrame, words: int, text_column: str) -> DataFrame:
    """``row``, the whole row of ``documents``, and ``found`` in its text."""
    spark = documents.sparkSession
    windows = staged(item_windows(benchmark, words), "benchmark-windows")
    passes = max(1, math.ceil(windows.count() / WINDOWS_PER_PASS))
    frame = documents.select(F.struct(*(documents[c] for c in documents.columns)).alias("row"), F.lit(None).cast(f"struct<{FOUND}>").alias("found"))
    for number in range(passes):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == number)
        found = _searched([tuple(r) for r in part.toLocalIterator()], spark, F.col("row")[text_column], F.col("found"))
        frame = frame.select("row", found.alias("found"))
        if number + 1 < passes:
            frame = staged(frame, "searched")
    return frame


def benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, words: int = WINDOW_WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """What each document shares with the items of ``benchmark`` (``item_id``,
    ``text``), in windows of ``words`` words (64 at most).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside shared windows),
    ``spans`` (stretches of such words, by word number and byte offset) and ``items`` (ids
    as text, in order), one row for each input row.  Null and empty texts have
    no words.  Items without an id are searched for but not listed; items
    that repeat an id are one.
    """
    found = _with_overlap(documents, benchmark, words, text_column)
    return found.select(F.col("row")[id_column].alias("doc_id"), "found.*")


def without_benchmark_text(
    documents: DataFrame, benchmark: DataFrame, words: int = WINDOW_WORDS, whole: bool = False, text_column: str = "text"
) -> DataFrame:
    """``documents`` without the words they share with ``benchmark``, or with
    ``whole`` without the documents that share any.

    Other columns and texts stay as they are; so do documents of which
    nothing but punctuation is left.
    """
    found = _with_overlap(documents, benchmark, words, text_column)
    if whole:
        return found.where("found.n_hit = 0").select("row.*")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        left = []
        for text, gone in zip(texts.to_pylist(), spans.to_pylist()):
            if gone:
                data, stops = text.encode(), [0, *(s["stop"] for s in gone)]
                starts = [*(s["start"] for s in gone), len(data)]
                text = b"".join(data[a:b] for a, b in zip(stops, starts)).decode()
            left.append(text)
        return pa.array(left, pa.string())

    text = cut(F.col("row")[text_column], F.col("found.spans"))
    return found.select(*((text if c == text_column else F.col("row")[c]).alias(c) for c in documents.columns))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with how much of it stands in benchmark items, and a
    digest of which items those are."""
    found = benchmark_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
