"""Prepares a corpus for training: good texts in known languages, once each, without personal data, packed."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from chainfold.llm import language_network, near_duplicates, packing, preference_ranking, pseudonyms
from chainfold.llm.texts import read_table
from chainfold.llm.vocabularies import tokenizer_file
from chainfold.session import output_path


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality ranking accepts."""
    return preference_ranking.keep_good_texts(docs, read_table(spark, sf_dir, "labels"))


def language(_spark: SparkSession, docs: DataFrame, _sf_dir: str) -> DataFrame:
    """Keep the documents whose language the network can tell."""
    return language_network.keep_known_languages(docs, language_network.learn_languages(docs))


def near_duplicate_groups(_spark: SparkSession, docs: DataFrame, _sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each_group(docs)


def personal_data(spark: SparkSession, docs: DataFrame, _sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return pseudonyms.with_pseudonyms(docs, pseudonyms.session_key(spark))


def sequences(_spark: SparkSession, docs: DataFrame, _sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_texts(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", quality),
    ("language", language),
    ("near_duplicates", near_duplicate_groups),
    ("personal_data", personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored under the output root and read by the next stage."""
    docs, folder = read_table(spark, sf_dir, "documents"), output_path(spark, "corpus", uuid4().hex)
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
