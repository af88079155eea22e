"""Jobs for language detection, identifier clusters and suggested classification codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblio_spark.operators import clusters as K
from biblio_spark.operators import code_suggestions as S
from biblio_spark.operators import langid as G
from biblio_spark.plans import inputs
from biblio_spark.schemas import record_type
from biblio_spark.session import checkpoint_root, work_path
from biblio_spark.sources.articles_store import write_table
from biblio_spark.sources.tables import LINE_KEY


def train_language_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.train_language_profiles(inputs.records(spark, base_dir, record_type("summary", "language")))


def _abstracts_and_profile(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """What detection reads of the records (the beginnings of first abstracts, and declared languages), parsed once, and the profiles learned from it."""
    records, inst = inputs.records(spark, base_dir, record_type("summary", "language")), F.col("instanceOf")
    beginning = F.transform(F.slice(inst["summary"], 1, 1), lambda s: F.struct(F.substring(s["label"], 1, G.TEXT_CHARS).alias("label")))
    needed = F.struct(beginning.alias("summary"), inst["language"].alias("language"))
    abstracts = inputs.stored(spark, records.select(*LINE_KEY, "id", needed.alias("instanceOf")), "abstracts")
    return abstracts, inputs.stored(spark, G.train_language_profiles(abstracts), "profiles")


def detect_abstract_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train profiles on the dump (stored as a table), then detect the language of every usable line."""
    return G.detect_languages(*_abstracts_and_profile(spark, base_dir))


def language_detection_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    records, profile = _abstracts_and_profile(spark, base_dir)
    return G.detection_accuracy(records, G.detect_languages(records, profile))


def language_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose abstract reads as another language than the one they declare."""
    records, profile = _abstracts_and_profile(spark, base_dir)
    return G.language_mismatches(records, G.detect_languages(records, profile))


def identifier_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return K.identifier_clusters(inputs.records(spark, base_dir))


def suggest_classification_codes(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write suggested codes for articles without one (``suggestions``), and how often such suggestions are right (``accuracy``).

    For the second table a fifth of the coded articles is left out of the examples.
    """
    checkpoint_root(spark)
    out = output_dir or work_path(spark, "code-suggestions")
    texts = S.texts_and_codes(inputs.records(spark, base_dir, record_type("hasTitle", "summary", "subject")))
    articles = inputs.stored(spark, S.words_and_codes(texts), "words-and-codes")
    left_out = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    tried = S.suggest_codes(articles.where(~left_out), articles.where(left_out & (F.size("codes") > 0)))
    write_table(S.share_of_right_codes(tried), f"{out}/accuracy")
    write_table(S.suggest_codes(articles, articles.where(F.size("codes") == 0)).drop("codes"), f"{out}/suggestions")
    return spark.read.parquet(f"{out}/suggestions")
