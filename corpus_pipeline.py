"""From raw documents to training tokens.

Each stage takes the documents that the one before it kept and returns those it
keeps; the last one returns their token ids. Stages are written as Parquet in
the session's shared folder and read from there, so a lost executor costs no
finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tubejoin.llm import bpe, jaccard_join, mixing, quality, toxicity
from tubejoin.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are too short or repeat themselves."""
    return quality.good_documents(docs)


def keep_harmless(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic texts, as learned from the labels."""
    return toxicity.harmless_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one text of each group of near duplicates."""
    return jaccard_join.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that sources have their target weights; some come several times, some not at all."""
    return mixing.draw_documents(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts."""
    return bpe.round_trip(docs, bpe.read_definition("byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", keep_harmless),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
