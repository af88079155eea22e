"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near duplicates stays,
passages that earlier documents have are removed, secrets are redacted, and what
is left is packed. Each stage takes (spark, docs, sf_dir) and works on all that
the one before it kept; ``run`` writes every stage's result and reads it again,
so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblio_spark.llm.jaccard_join import near_duplicate_components
from biblio_spark.llm.packing import pack_documents
from biblio_spark.llm.queries import BPE_TOKENIZER, documents, tokenizer_file, toxicity_index
from biblio_spark.llm.row_results import as_small_side
from biblio_spark.llm.secret_scan import redact_secrets
from biblio_spark.llm.substring_dedup import remove_repeated_passages
from biblio_spark.llm.toxicity import score_toxicity
from biblio_spark.session import checkpoint_root, work_path


# Python workers serve all stages and keep the memory of their largest batch, so batches of whole texts are small.
ROWS_IN_BATCH = "1000"


def make_ready(spark: SparkSession) -> None:
    checkpoint_root(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_IN_BATCH)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    make_ready(spark)
    scored = score_toxicity(docs, toxicity_index(spark, docs, sf_dir))
    return scored.where("predicted = 0").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group linked by 80 % common five-word shingles: the one with the smallest doc_id.

    Rows are told apart by a number of their own, so rows without a doc_id and
    rows that share one are compared like all others. A row without a doc_id
    goes only if its group has a row with one, or an earlier row without.
    """
    make_ready(spark)
    path = work_path(spark, "numbered-documents")  # written, so that every later read sees the same numbers
    docs.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicate_components(rows, id_column="row", shingle_words=5, percent=80).withColumnRenamed("id", "row")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    members = groups.join(groups.groupBy("component_id").count().where("count > 1"), "component_id").join(rows.select("row", "doc_id"), "row")
    members = members.select("component_id", order.alias("place")).checkpoint()
    first = members.groupBy("component_id").agg(F.min("place").alias("first"))
    others = members.join(first, "component_id").where("place != first").select("place.row").checkpoint()
    return rows.join(as_small_side(others), "row", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 50 words or more that one with a smaller doc_id has.

    Rows that share a doc_id keep what they have in common, and rows without one stay whole.
    """
    make_ready(spark)
    return _recounted(remove_repeated_passages(docs), docs)


def drop_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a placeholder."""
    make_ready(spark)
    return _recounted(redact_secrets(docs), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences with their token ids."""
    make_ready(spark)
    return pack_documents(docs, tokenizer_file(BPE_TOKENIZER), return_ids=True)


def _recounted(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with n_chars for the new text."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("secret scans", drop_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
