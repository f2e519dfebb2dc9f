"""Passages that repeat across documents, by content-defined blocks.

A passage is a stretch of at least ``min_words`` words that stands in another
document too.  It is found by its windows of just so many words.  Every window
has an anchor, the lowest hash among the few words in a row it holds, so equal
windows have equal anchors wherever they stand.  A text is cut where the anchor
changes, which gives one block for some twelve windows.

A window can only repeat where its anchor does.  If all blocks of an anchor are
equal, so are the documents that hold any of their windows, and the block
stands for them all.  Only where blocks differ, mostly at the ends of passages,
are the windows compared one by one.  Passages are thereby exact to the word.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamscope.llm.frames import MAX_BROADCAST_ROWS, over_batches, sized, staged, texts_of
from roamscope.llm.hashing import IS_SPACE, span_hashes, word_spans
from roamscope.sources.tables import read_table

MIN_WORDS = 30
# Texts cut at a time: each gives dozens of blocks or windows.
BATCH_TEXTS = 250


def lowest_of(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of every ``width`` values in a row."""
    lowest, reach = values, 1
    while 2 * reach <= width:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    # Two overlapping stretches of ``reach`` values span the width.
    return np.minimum(lowest[: len(lowest) - width + reach], lowest[width - reach :])


def blocks(documents: DataFrame, min_words: int) -> DataFrame:
    """``doc_id``, ``anchor``, ``digest`` of the bytes, ``word`` and ``until``
    (numbers of the first word and of the one after the last), ``start`` and
    ``stop`` (bytes), for every block of every text."""
    size = (min_words + 3) // 4

    def cut(batch: pa.RecordBatch) -> list:
        columns: list[list[np.ndarray]] = [[] for _ in range(7)]
        for doc_id, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
            data = np.frombuffer(text.encode(), np.uint8)
            starts, ends = word_spans(data)
            if len(starts) < min_words:
                continue
            anchors = lowest_of(span_hashes(data, starts[: len(starts) - size + 1], ends[size - 1 :]), min_words - size + 1)
            changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            word = np.concatenate(([0], changes))
            until = np.concatenate((changes, [len(anchors)])) + min_words - 1
            start, stop = starts[word], ends[until - 1]
            digests = span_hashes(data, start, stop).view(np.int64)
            row = (np.full(len(word), doc_id), anchors[word].view(np.int64), digests, word, until, start, stop)
            for column, values in zip(columns, row):
                column.append(values)
        return [np.concatenate(c) if c else [] for c in columns]

    schema = "doc_id BIGINT, anchor BIGINT, digest BIGINT, word INT, until INT, start INT, stop INT"
    return over_batches(documents, schema, cut, BATCH_TEXTS)


def windows(documents: DataFrame, min_words: int) -> DataFrame:
    """Every window of ``min_words`` words inside the blocks that ``documents``
    lists in ``blocks``, with the columns of :func:`blocks` but the anchor."""

    def cut(batch: pa.RecordBatch) -> list:
        columns: list[list[np.ndarray]] = [[] for _ in range(6)]
        for doc_id, text, spans in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), batch.column(2).to_pylist()):
            data = np.frombuffer(text.encode(), np.uint8)
            starts, ends = word_spans(data)
            word = np.concatenate([np.arange(s["word"], s["until"] - min_words + 1) for s in spans])
            word = word[word + min_words <= len(starts)]
            start, stop = starts[word], ends[word + min_words - 1]
            digests = span_hashes(data, start, stop).view(np.int64)
            for column, values in zip(columns, (np.full(len(word), doc_id), digests, word, word + min_words, start, stop)):
                column.append(values)
        return [np.concatenate(c) if c else [] for c in columns]

    return over_batches(documents, "doc_id BIGINT, digest BIGINT, word INT, until INT, start INT, stop INT", cut, BATCH_TEXTS)


def holders(spans: DataFrame, key: str, *more: F.Column) -> DataFrame:
    """``first_doc_id`` for each ``key`` that several documents hold."""
    return (
        spans.groupBy(key)
        .agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"), *more)
        .where("first_doc_id < last")
        .drop("last")
    )


def parted(stretches: list[dict]) -> list[tuple[int, int, int, int]]:
    """``start``, ``stop``, number of words and ``first_doc_id`` of the parts of
    one document's stretches.  Where some overlap, the smallest
    ``first_doc_id`` has the words."""
    stretches = sorted(stretches, key=lambda s: s["word"])
    starts = {s["word"]: s["start"] for s in stretches}
    stops = {s["until"]: s["stop"] for s in stretches}
    edges = sorted(starts.keys() | stops.keys())
    parts: list[list[int]] = []
    open_ones: list[tuple[int, int]] = []
    at = 0
    for edge, following in zip(edges, edges[1:]):
        while at < len(stretches) and stretches[at]["word"] == edge:
            heapq.heappush(open_ones, (stretches[at]["first_doc_id"], stretches[at]["until"]))
            at += 1
        while open_ones and open_ones[0][1] <= edge:
            heapq.heappop(open_ones)
        if not open_ones:
            continue
        first = open_ones[0][0]
        if not parts or parts[-1][1] != edge or parts[-1][2] != first:
            parts.append([edge, following, first])
        parts[-1][1] = following
    return [(starts.get(a, stops.get(a)), stops.get(b, starts.get(b)), b - a, first) for a, b, first in parts]


def repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every passage of a document that also stands in another one.

    Returns ``doc_id``, ``start`` and ``stop`` (byte offsets into the UTF-8
    text), ``n_words``, ``first_doc_id`` (smallest id that shares the passage)
    and ``is_first`` (whether this is that document).  Only stretches of at
    least ``min_words`` whole words count, equal to the byte.  One that other
    documents hold in part has a row for each part with a first document of its
    own; such a part can be shorter.  Null and empty texts and rows without an
    id have no passages; a row that repeats another changes nothing.
    """
    texts = documents.select(documents[id_column].cast("bigint").alias("doc_id"), documents[text_column].alias("text"))
    texts = texts.where("doc_id IS NOT NULL")
    cut = staged(blocks(texts, min_words), "blocks")
    anchors = staged(holders(cut, "anchor", (F.min("digest") == F.max("digest")).alias("alike")), "anchors")
    shared = staged(cut.join(sized(anchors), "anchor").drop("anchor", "digest"), "shared")

    unlike = shared.where("NOT alike").groupBy("doc_id").agg(F.collect_set(F.struct("word", "until")).alias("blocks"))
    unlike = staged(unlike, "unlike")
    if unlike.count() <= MAX_BROADCAST_ROWS:
        # The lists of blocks can be too long to broadcast; the ids alone
        # already spare most texts the shuffle.
        texts = texts.join(F.broadcast(unlike.select("doc_id")), "doc_id", "left_semi")
    single = staged(windows(texts.join(unlike, "doc_id").select("doc_id", "text", "blocks"), min_words), "windows")
    # Nearly as many windows repeat as there are, at any size: never broadcast.
    repeated = single.join(staged(holders(single, "digest"), "repeated").hint("merge"), "digest")

    columns = ["doc_id", "word", "until", "start", "stop", "first_doc_id"]
    by_document = Window.partitionBy("doc_id").orderBy("word")
    goes_on = (F.lag("until").over(by_document) >= F.col("word")) & (
        F.lag("first_doc_id").over(by_document) == F.col("first_doc_id")
    )
    stretches = (
        shared.where("alike").select(columns).union(repeated.select(columns))
        .withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
        .withColumn("run", F.sum("begins").over(by_document.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "run", "first_doc_id")
        .agg(F.min("word").alias("word"), F.max("until").alias("until"), F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct(columns[1:])).alias("stretches"))
    )

    def part(batch: pa.RecordBatch) -> list:
        rows = [(i, *p) for i, s in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for p in parted(s)]
        return [[row[i] for row in rows] for i in range(5)]

    schema = "doc_id BIGINT, start INT, stop INT, n_words BIGINT, first_doc_id BIGINT"
    return over_batches(stretches, schema, part).withColumn("is_first", F.col("doc_id") == F.col("first_doc_id"))


def without_repeats(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove every passage but its first occurrence from ``text``.

    Only whole words go.  Documents of nothing but repeated passages are
    dropped; all others stay, with all their columns.  Of rows that share an id
    each loses the words at the places its id is listed with, as far as its text reaches.
    """
    places = F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")
    spans = staged(passages.where("NOT is_first").groupBy("doc_id").agg(places), "spans")

    @F.arrow_udf("string")
    def remove(texts: pa.Array, gone: pa.Array) -> pa.Array:
        cut = pc.and_(texts.is_valid(), gone.is_valid())
        rows = zip(texts.filter(cut), gone.filter(cut))
        left = [removed(t.as_py(), [(s["start"], s["stop"]) for s in g.as_py()]) for t, g in rows]
        return pc.replace_with_mask(texts, cut, pa.array(left, texts.type))

    # Spark may compute a deterministic function again for the filter below,
    # which doubles the work and the worker processes.
    remove = remove.asNondeterministic()

    # The row travels as one column, so its names cannot clash with these.
    whole = documents.select(F.struct(*(documents[c] for c in documents.columns)).alias("row"))
    joined = whole.join(sized(spans), F.col("row.doc_id") == F.col("doc_id"), "left")
    left = joined.select("row", "spans", remove(F.col("row.text"), F.col("spans")).alias("left"))
    return left.where(r"spans IS NULL OR left RLIKE '\\S'").select(
        *((F.col("left") if c == "text" else F.col("row")[c]).alias(c) for c in documents.columns)
    )


def removed(text: str, spans: list[tuple[int, int]]) -> str:
    """A text without the whole words inside byte spans."""
    data = text.encode()
    kept, at = [], 0
    for start, stop in spans:
        start, stop = min(start, len(data)), min(stop, len(data))
        while start and start < stop and not IS_SPACE[data[start - 1]]:
            start += 1
        while start < stop < len(data) and not IS_SPACE[[data[stop - 1], data[stop]]].any():
            stop -= 1
        kept.append(data[at:start])
        at = max(at, stop)
    return b"".join([*kept, data[at:]]).decode()


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents share, each with the document that has it first."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
