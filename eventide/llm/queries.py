"""The corpus operators applied to whole tables: functions of a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.alignment import link_counts
from eventide.llm.byte_pairs import decoded, encoded, read_ranks
from eventide.llm.filter_audit import interactions, text_failures
from eventide.llm.line_quality import judged
from eventide.llm.main_text import with_main_text
from eventide.llm.mixing import mixed
from eventide.llm.near_duplicates import near_duplicates
from eventide.llm.personal_data import KINDS, spans_text, with_spans
from eventide.llm.simhash import simhash_groups
from eventide.llm.tables import documents
from eventide.llm.token_shards import shard_documents, write_shards
from eventide.llm.toxicity import fit, scored
from eventide.llm.url_rules import with_verdicts
from eventide.sources.tables import read_table

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
END_OF_TEXT = 2
TOXIC_FROM = 0.7


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page may be used by its URL, and the rule that says so."""
    return with_verdicts(read_table(spark, sf_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's word and line counts, and whether the quality rules keep it."""
    return judged(documents(spark, sf_dir))


def token_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the corpus as searchable shards of token ids, and reads back where each document's ids lie."""
    with open(_tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        return shard_documents(write_shards(documents(spark, sf_dir), file.read(), end_id=END_OF_TEXT))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's personal data: counts and a checksum of the fixed patterns' spans, and all spans."""
    found = with_spans(documents(spark, sf_dir).select("doc_id", "text"))
    counts = [F.size(F.filter("fixed_spans", _is(i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("fixed_spans")), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))


def _is(kind: int):
    return lambda span: span["kind"] == kind


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of texts that share 85 percent of their runs of three words."""
    return near_duplicates(documents(spark, sf_dir), shingle_words=3, percent=85)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Four fifths of the corpus by tokens, drawn so that small domains, languages and sources get more than their share.

    Weights are the square roots of the sizes. Tables and running text are the two domains.
    """
    docs = documents(spark, sf_dir).withColumn("domain", F.when(F.col("text").contains(" | "), "tables").otherwise("prose"))
    return mixed(docs, levels=["domain", "lang", "source"], weight=lambda path, tokens: tokens ** 0.5, share=0.8).select(
        "doc_id", "domain", "lang", "source", "epoch")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's toxicity; a third of the documents, by a checksum of their ids, is never learned from."""
    docs, held_out = documents(spark, sf_dir).select("doc_id", "text"), F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, sf_dir, "labels").where(~held_out).select("doc_id", "toxic")
    return scored(docs, fit(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encodes every document and decodes it again; checksums of the ids and of the decoded text."""
    ranks = read_ranks(_tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    found = decoded(encoded(documents(spark, sf_dir).select("doc_id", "text"), ranks), ranks)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five filters remove in every order, for each language, and how many good and toxic documents go with it."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return interactions(text_failures(documents(spark, sf_dir)).join(labels, "doc_id", "left"), "ABCDE", ["good", "toxic"])


def fingerprint_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SimHash over runs of four words, and its group of fingerprints that differ in four bits at most."""
    return simhash_groups(documents(spark, sf_dir), words=4, most=4)


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the ids of a byte-level and a piece tokenizer align in each document, and how common its links are."""
    with open(_tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as first, open(_tokenizer_file("piece_bpe_32k.model"), "rb") as second:
        return link_counts(documents(spark, sf_dir), first.read(), second.read())
