"""Jobs that apply the corpus operators to whole tables.

Each takes the session and the folder with ``documents.parquet`` and the other
tables. Tokenizer files are looked up in the folder that the environment variable
TOKENIZER_DIR names, unless a folder is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biblio_spark.llm.byte_bpe import round_trip_digests
from biblio_spark.llm.jaccard_join import near_duplicate_components
from biblio_spark.llm.packing import pack_documents
from biblio_spark.llm.quality_rules import judge_quality
from biblio_spark.llm.secret_scan import find_secrets
from biblio_spark.llm.simhash_join import simhash_groups
from biblio_spark.llm.substring_dedup import remove_repeated_passages
from biblio_spark.llm.token_counts import count_section_tokens
from biblio_spark.llm.toxicity import ExampleIndex, score_toxicity, train_index
from biblio_spark.session import checkpoint_root
from biblio_spark.sources.tables import read_table

BPE_RANKS, BPE_TOKENIZER = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table for operators that write intermediate results to the session's checkpoint folder."""
    checkpoint_root(spark)
    return read_table(spark, base_dir, name)


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "documents")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_index(spark: SparkSession, docs: DataFrame, base_dir: str) -> ExampleIndex:
    """Examples from the labelled documents that are not held out."""
    return train_index(docs, read_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id"))))


def substring_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that are left once passages of 50 words of earlier documents are removed."""
    return remove_repeated_passages(documents(spark, base_dir), keep=["doc_id"], return_text=False)


def toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, with the labelled examples behind it."""
    docs = documents(spark, base_dir)
    scored = score_toxicity(docs, toxicity_index(spark, docs, base_dir), keep=["doc_id"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "evidence")


def bpe_round_trip(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of what they decode to."""
    return round_trip_digests(documents(spark, base_dir), tokenizer_file(BPE_RANKS, tokenizers), keep=["doc_id"])


def jaccard_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document: at least 90 % common three-word shingles, chained."""
    found = near_duplicate_components(documents(spark, base_dir), shingle_words=3, percent=90)
    return found.withColumnRenamed("id", "doc_id")


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(documents(spark, base_dir), keep=["doc_id"])


def packing(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return pack_documents(documents(spark, base_dir), tokenizer_file(BPE_TOKENIZER, tokenizers))


def token_counts(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return count_section_tokens(documents(spark, base_dir), tokenizer_file(BPE_TOKENIZER, tokenizers), keep=["doc_id"])


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials found in every document."""
    return find_secrets(documents(spark, base_dir), keep=["doc_id"])


def simhash_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document: SimHash fingerprints at most two bits apart, chained."""
    found = simhash_groups(documents(spark, base_dir))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
