"""A corpus pipeline in stages, each written as a table that the next one reads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventide.llm.byte_pairs import encoded, read_ranks
from eventide.llm.line_quality import cleaned
from eventide.llm.mixing import mixed
from eventide.llm.near_duplicates import near_duplicates
from eventide.llm.personal_data import redacted
from eventide.llm.tables import documents, saved


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep, without the lines that recur across their source."""
    return cleaned(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redacted(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that small languages and sources get more than their share; some appear twice."""
    return mixed(docs, levels=["lang", "source"], weight=lambda path, tokens: tokens ** 0.5).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in place of their texts."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return encoded(docs, ranks)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents and returns what the last one wrote."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
