"""Toxicity scores from boosted trees over a few dense features of a text.

The features say how densely a text uses words of a lexicon, how close these
stand to words that address the reader, and how much it shouts, punctuates and
disguises words.  The lexicon is a short public list plus the words and word
stems that the labelled texts themselves mark; stems catch inflected forms and
compounds.  Boosted trees rank the texts; an isotonic
regression on other labelled texts turns their output into probabilities.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamscope.llm.frames import over_batches, staged, texts_of
from roamscope.llm.languages import held_out
from roamscope.sources.tables import read_table

# Common English insults.
INSULTS = frozenset(
    "bastard bitch clown coward creep crap damn disgusting dumb failure fool freak garbage idiot idiotic ignorant imbecile "
    "jerk liar loser lunatic moron moronic nasty pathetic pig rat ridiculous scum scumbag shit shut sick stupid sucker "
    "trash ugly useless vermin vile weirdo worthless".split()
)
# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine tu toi ton ta tes vous votre te ti usted tus".split())
# Characters that stand for letters in disguised words.
DISGUISES = str.maketrans("@4301$5!7", "aaeoissit")
WORD = re.compile(r"[^\W\d_]+")
# It starts where its run does, or long runs would be tried from every letter.
DISGUISED = re.compile(r"(?<![^\W_])[^\W_]*[^\W\d_][@4301$5!7][@4301$5!7\w]*[^\W\d_]")
NEAR = 5
STEM = 4


class Lexicon(NamedTuple):
    """Words, and stems: the first STEM letters of longer words."""

    words: frozenset[str] = INSULTS
    stems: frozenset[str] = frozenset()

    def has(self, word: str) -> bool:
        return word in self.words or word[:STEM] in self.stems


def text_features(text: str, lexicon: Lexicon) -> list[float]:
    """Dense features of one text; all are 0 for an empty one."""
    if not text:
        return [0.0] * 9
    words = WORD.findall(text.lower())
    listed, stems = lexicon
    hits = [i for i, word in enumerate(words) if word in listed or word[:STEM] in stems]
    addressed = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    disguised = [w.translate(DISGUISES) for w in DISGUISED.findall(text.lower())] if any(c in text for c in "@$!013457") else []
    data = np.frombuffer(text.encode(), np.uint8)
    kinds = np.bincount(KIND[data], minlength=4) / len(data)
    count = max(1, len(words))
    return [
        len(hits) / count,
        float(len(hits)),
        float(len({words[i] for i in hits})),
        addressed / max(1, len(hits)),
        sum(map(lexicon.has, disguised)) / count,
        len(disguised) / count,
        *kinds[1:4].tolist(),
    ]


# Kinds of bytes: 1 capital letters, 2 exclamation and question marks, 3 other
# punctuation.
KIND = np.zeros(256, np.uint8)
KIND[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 3
KIND[list(b"!?")] = 2
KIND[ord("A") : ord("Z") + 1] = 1


def featured(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``features`` of every whole text."""

    def compute(batch: pa.RecordBatch) -> list:
        return [batch.column(0), [text_features(text, lexicon) for text in texts_of(batch.column(1))]]

    return over_batches(documents.select("doc_id", "text"), "doc_id BIGINT, features ARRAY<DOUBLE>", compute)


def marked_lexicon(labelled: DataFrame, share: float = 0.04, ratio: float = 8.0) -> Lexicon:
    """The public list with the words and stems that stand in at least
    ``share`` of the toxic texts and ``ratio`` times as often there as in
    others.  There are at most 1 / ``share`` times as many as a text has on average."""
    toxic, clean = labelled.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    words = F.expr(r"array_distinct(regexp_extract_all(lower(text), '\\p{L}+', 0))")
    stems = F.expr(f"array_distinct(transform(filter(words, w -> length(w) > {STEM}), w -> left(w, {STEM}) || '-'))")
    found = (
        labelled.select("toxic", words.alias("words"))
        .select("toxic", F.explode(F.concat("words", stems)).alias("word"))
        .groupBy("word")
        .agg((F.count_if(F.col("toxic") == 1) / toxic).alias("in_toxic"), (F.count_if(F.col("toxic") == 0) / clean).alias("in_clean"))
        .where((F.col("in_toxic") >= max(share, 3 / toxic)) & (F.col("in_toxic") >= ratio * F.col("in_clean")))
    )
    marked = [row.word for row in found.collect()]
    return Lexicon(
        INSULTS.union(w for w in marked if not w.endswith("-")), frozenset(w[:-1] for w in marked if w.endswith("-"))
    )


def toxicity_scores(documents: DataFrame, labelled: DataFrame, most_labelled: int = 12_000) -> DataFrame:
    """Score every text of ``documents`` (``doc_id``, ``text``) from 0 to 1.

    ``labelled`` has ``doc_id``, ``text`` and ``toxic`` (0 or 1); about
    ``most_labelled`` of its rows, picked by a hash of the id, are learned
    from.  Returns ``doc_id`` and ``score``, one row for each input row; a null
    text scores as an empty one.  Without labels of both kinds, all score 0.
    """
    labelled = labelled.where("toxic IN (0, 1) AND doc_id IS NOT NULL")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    chosen = staged(labelled.where(place < most_labelled / max(1, labelled.count())), "labelled")
    if chosen.select("toxic").distinct().count() < 2:
        return documents.select("doc_id", F.lit(0.0).alias("score"))
    lexicon = marked_lexicon(chosen)
    examples = featured(chosen, lexicon).join(chosen.select("doc_id", F.col("toxic").cast("double").alias("label")), "doc_id")
    examples = staged(examples.withColumn("features", array_to_vector("features")), "examples")
    calibrating = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(examples.where(~calibrating))
    raw = vector_to_array(F.col("probability"))[1].alias("raw")
    calibration = IsotonicRegression(featuresCol="raw").fit(trees.transform(examples.where(calibrating)).select("label", raw))
    ranked = trees.transform(featured(documents, lexicon).withColumn("features", array_to_vector("features")))
    scored = calibration.transform(ranked.select("doc_id", raw))
    return scored.select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; 1 is predicted from a score of 0.3 on."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    learned = documents.where(~held_out(F.col("doc_id"))).join(labels, "doc_id")
    return toxicity_scores(documents, learned).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
