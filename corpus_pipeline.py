"""From raw documents to token ids for training, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)``; its result is
written to the cluster's shared folder and read back as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamscope.llm import byte_bpe, languages, near_duplicates, repeated_passages, source_mixing
from roamscope.llm.byte_level import tokenizer_file
from roamscope.llm.frames import sized, staged
from roamscope.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that have no letters, or whose language stays in doubt."""
    learned = docs.where(~languages.held_out(F.col("doc_id"))).select("doc_id", "text", "lang")
    models = languages.train_models(learned, languages.vocabulary(tokenizer_file("piece_bpe_32k.model")))
    if not models.languages:
        return docs.where("false")
    return docs.where(languages.language_of(models, F.col("text"))["score"] >= 0.5)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles)."""
    groups = near_duplicates.near_duplicates(docs, words=5)
    dropped = staged(groups.where("NOT kept").select("doc_id").distinct(), "dropped")
    return docs.join(sized(dropped), "doc_id", "left_anti").select(docs.columns)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document."""
    return repeated_passages.without_repeats(docs, repeated_passages.repeated_passages(docs))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, in random order."""
    return source_mixing.mixed_sources(docs, source_mixing.tempered_rates(docs, temperature=2, epochs=1))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, packed as training shards store them."""
    ids = byte_bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return ids.withColumn("n_tokens", F.expr("octet_length(token_ids) DIV 4"))


STAGES = [
    ("known language", known_language),
    ("one of each group", one_of_each_group),
    ("no repeated passages", no_repeated_passages),
    ("mixed sources", mixed),
    ("encoded", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
