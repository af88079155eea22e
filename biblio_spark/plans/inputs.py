"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblio_spark.operators.languages import language_dimension
from biblio_spark.operators.records import parse_lines, staged_lines, usable_records
from biblio_spark.operators.subjects import subject_list, subjects_table
from biblio_spark.schemas import RECORD_TYPE, record_type
from biblio_spark.session import prepare, work_path
from biblio_spark.sources.articles_store import write_table
from biblio_spark.sources.tables import LINE_KEY, dump_lines, read_table, spread_lines


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return spread_lines(dump_lines(spark, base_dir))


def records(spark: SparkSession, base_dir: str, typed_as: str = RECORD_TYPE) -> DataFrame:
    return usable_records(lines(spark, base_dir), typed_as)


def language_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return language_dimension(read_table(spark, base_dir, "language_items"), read_table(spark, base_dir, "entities"))


def subjects(spark: SparkSession, base_dir: str) -> DataFrame:
    return subjects_table(records(spark, base_dir), language_dim(spark, base_dir))


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result once under the checkpoint root and read it back.

    Later branches of a job then share it instead of re-running the parse,
    and its lineage is cut, so a lost executor does not recompute the dump.
    """
    path = f"{work_path(spark, name)}/{name}"
    write_table(df, path)
    return spark.read.parquet(path)


def stored_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dump parsed once: status of every line, raw value of rejected ones, typed record of usable ones.

    For jobs with several steps that each need a few columns of the records.
    """
    return stored(spark, staged_lines(parse_lines(lines(spark, base_dir))), "parsed-lines")


SUBJECT_ROW_COLUMNS = ["label", "uka_code", "uka_code_level", "uka_label", "uka_scheme", "language_code"]


def subject_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subject rows (key, id, subject_pos and the subject's own fields) without the
    language lookup, for the reports that only need codes and labels."""
    recs = records(spark, base_dir, record_type("subject"))
    rows = recs.select(*LINE_KEY, "id", F.posexplode(subject_list(F.col("instanceOf.subject"))).alias("subject_pos", "s"))
    return rows.select(*LINE_KEY, "id", F.col("subject_pos").cast("bigint"), *[F.col(f"s.{c}").alias(c) for c in SUBJECT_ROW_COLUMNS])


def keyword_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key, subject_pos and label of keyword subjects (no language lookup needed)."""
    rows = subject_rows(spark, base_dir).where(~F.col("uka_scheme") & F.col("label").isNotNull())
    return rows.select(*LINE_KEY, "subject_pos", "label")


def keyword_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct keyword labels with their number of subject rows, stored once."""
    counts = keyword_rows(spark, base_dir).groupBy("label").agg(F.count(F.lit(1)).alias("subjects"))
    return stored(spark, counts, "keyword-labels")
