"""Near-duplicate documents by an inverted join over MinHash signatures.

Documents with the same set of shingles are one class, found by a digest.
One representative of each class is posted under every coordinate and value
of its signature.  Two sets of similarity 0.8 agree in at least ``agreeing``
of the coordinates, so a document needs posting only under its rarest values:
those that no other document has count against it, and of the others all but
``agreeing - 1``, rarest first (the prefix).  A document with fewer shared
values is skipped.  Very common values are thereby met only by documents that
agree with the crowd almost everywhere.

Documents that lists connect are a family, which holds every candidate pair.
A large family of near copies has too many pairs to emit.  Its sets are
therefore compared by what sets them apart: their differences from the set of
shingles that most of the family share.  These are few, and counting the ones
two documents have in common gives their exact similarity.  Only the links of
a spanning forest leave a task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamscope.llm.frames import over_batches, sized, staged, texts_of
from roamscope.llm.hashing import shingle_set
from roamscope.sources.tables import read_table

COORDINATES = 64
# A similarity of 0.8 gives 51 equal coordinates on average, with a standard
# deviation of 3.2; fewer than 38 have a chance of about one in ten thousand.
AGREEING = 38
FACTORS = np.random.default_rng(64).integers(1, 1 << 63, (COORDINATES, 1), dtype=np.uint64) | np.uint64(1)
BLOCK = 8192
GROUP_SHINGLES = 1 << 22
# Texts whose full sets are made at a time: each takes more than the text.
BATCH_TEXTS = 500


def signature(shingles: np.ndarray) -> np.ndarray:
    """Lowest hash of the set under each coordinate, with the coordinate's
    number in the top six bits.  The other 58 are the hash: with 32, unrelated
    documents among many millions would agree by chance."""
    lowest = np.full(COORDINATES, 0xFFFFFFFFFFFFFFFF, np.uint64)
    for i in range(0, len(shingles), BLOCK):
        lowest = np.minimum(lowest, (shingles[i : i + BLOCK] * FACTORS).min(axis=1))
    return (lowest >> np.uint64(6) | np.arange(COORDINATES, dtype=np.uint64) << np.uint64(58)).view(np.int64)


def sketches(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the set and ``signature``."""

    def sketch(batch: pa.RecordBatch) -> list:
        sizes, digests, signatures = [], [], []
        for text in texts_of(batch.column(1)):
            shingles = shingle_set(text, words)
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            signatures.append(signature(shingles) if len(shingles) else None)
        return [batch.column(0), sizes, digests, signatures]

    return over_batches(documents, "doc_id BIGINT, n_shingles BIGINT, digest BINARY, signature ARRAY<BIGINT>", sketch)


def shingle_sets(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``shingles``, the full set."""

    def sets(batch: pa.RecordBatch) -> list:
        return [batch.column(0), [shingle_set(text, words).view(np.int64) for text in texts_of(batch.column(1))]]

    return over_batches(documents, "doc_id BIGINT, shingles ARRAY<BIGINT>", sets, BATCH_TEXTS)


def prefix_lists(representatives: DataFrame, agreeing: int) -> DataFrame:
    """Postings (``key``, ``doc_id``) under each document's rarest values."""
    postings = representatives.select("doc_id", F.explode("signature").alias("key"))
    common = postings.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    by_document = Window.partitionBy("doc_id")
    return (
        postings.join(common, "key")
        .withColumn("shared", F.count("*").over(by_document))
        .withColumn("place", F.row_number().over(by_document.orderBy("n", "key")))
        .where(F.col("place") <= F.col("shared") - agreeing + 1)
        .select("key", "doc_id")
    )


def exact_links(group: pa.Table, percent: int) -> pa.Table:
    """Links (``a``, ``b``) that join all documents of a group which pairs of
    ``percent`` similarity or more connect: a spanning forest, found by a walk
    that compares each document with all others once."""
    ids = group["doc_id"].to_numpy()
    sets = group["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy()
    count = len(ids)
    owners = np.repeat(np.arange(count), sizes)
    _, shingles, spread = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = 2 * spread > count
    lacks = np.ones((count, int(shared.sum())), bool)
    within = shared[shingles]
    lacks[owners[within], (np.cumsum(shared) - 1)[shingles[within]]] = False
    lacking = lacks.sum(1)
    missing_by, missing = np.nonzero(lacks)
    # Differences: shingles beside the shared ones, then shared ones missing.
    marks = np.concatenate([shingles[~within], len(spread) + missing])
    owners = np.concatenate([owners[~within], missing_by])
    by_mark, by_owner = np.argsort(marks, kind="stable"), np.argsort(owners, kind="stable")
    having = owners[by_mark]
    starts, stops = (np.searchsorted(marks[by_mark], marks[by_owner], side) for side in ("left", "right"))
    first = np.searchsorted(owners[by_owner], np.arange(count + 1))

    unseen, links = np.ones(count, bool), []
    for root in range(count):
        waiting = [root] if unseen[root] else []
        unseen[root] = False
        while waiting:
            at = waiting.pop()
            lists = [having[i:j] for i, j in zip(starts[first[at] : first[at + 1]], stops[first[at] : first[at + 1]])]
            alike = np.bincount(np.concatenate(lists), minlength=count) if lists else 0
            common = lacks.shape[1] - lacking[at] - lacking + alike
            near = np.flatnonzero(unseen & (100 * common >= percent * (sizes[at] + sizes - common)))
            unseen[near] = False
            waiting += near.tolist()
            links += [(ids[at], ids[i]) for i in near]
    return pa.table({name: pa.array([link[i] for link in links], pa.int64()) for i, name in enumerate("ab")})


def family_links(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Exact links within each family (``component_id``).

    A family of more than GROUP_SHINGLES shingles is split into blocks, and
    every two blocks are compared in a task of their own.
    """
    placed = staged(families.join(sets, "doc_id"), "families")
    blocks = placed.groupBy("component_id").agg(
        F.ceil(F.sum(F.size("shingles")) / GROUP_SHINGLES).cast("int").alias("blocks"), F.count("*").alias("members")
    )
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: (i != F.col("block")) | (F.col("blocks") == 1))
    return (
        placed.join(blocks.where("members > 1"), "component_id")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(others))
        # One key for a pair of blocks: a family's pairs spread over many tasks.
        .withColumn("pair", F.struct("component_id", F.least("block", "other"), F.greatest("block", "other")))
        .groupBy("pair")
        .applyInArrow(lambda group: exact_links(group, percent), "a BIGINT, b BIGINT")
    )


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component_id``, the smallest id that links reach.

    Every document takes the smallest label among its neighbours, then that
    label's own label, until nothing changes; chains shorten by half each time.
    """
    links = staged(links.distinct(), "links")
    both = links.select("a", "b").union(links.select("b", "a")).union(links.select("a", "a")).union(links.select("b", "b"))
    edges = staged(both.distinct(), "edges")
    labels = staged(edges.groupBy("a").agg(F.min("b").alias("label")), "labels")
    total = None
    while total != (total := labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]):
        of_b = labels.select(F.col("a").alias("b"), "label")
        near = edges.join(of_b, "b").groupBy("a").agg(F.min("label").alias("near"))
        of_near = labels.select(F.col("a").alias("near"), "label")
        labels = staged(near.join(of_near, "near").select("a", "label"), "labels")
    return labels.select(F.col("a").alias("doc_id"), F.col("label").alias("component_id"))


def near_duplicates(
    documents: DataFrame,
    words: int = 5,
    percent: int = 80,
    agreeing: int = AGREEING,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Groups of documents that links of ``percent`` similarity or more join.

    The similarity is that of the sets of distinct shingles of ``words``
    words, A-Z lower-cased (see :func:`hashing.shingle_set`).

    Returns one row for each input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id of the group, itself included) and ``kept``
    (whether it is that document).  Documents without words are alone in
    their group.  Rows without an id take no part: they have no component and
    are kept.  Other columns are not read.
    """
    texts = documents.select(documents[id_column].cast("bigint").alias("doc_id"), documents[text_column].alias("text"))
    sketched = staged(sketches(texts, words), "sketches")
    classes = staged(
        sketched.where("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")),
        "classes",
    )
    lists = staged(prefix_lists(classes, agreeing), "lists")
    hubs = lists.groupBy("key").agg(F.min("doc_id").alias("b"))
    families = components(lists.join(hubs, "key").select(F.col("doc_id").alias("a"), "b"))
    chosen = texts.join(sized(families.select("doc_id")), "doc_id", "left_semi")
    sets = shingle_sets(chosen, words).dropDuplicates(["doc_id"])
    joined = components(family_links(families, sets, percent))

    of_class = classes.select("digest", F.col("doc_id").alias("first"))
    of_first = joined.select(F.col("doc_id").alias("first"), "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "first", "doc_id"))
    return (
        sketched.drop("signature")
        .join(of_class, "digest", "left")
        .join(of_first, "first", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=4)
