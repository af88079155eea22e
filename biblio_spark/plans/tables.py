"""Jobs over the dump lines for the record, article, subject and contributor operators.

Each function reads ``dump_lines`` (and the language lookup tables where
languages are resolved) from ``base_dir`` and returns the operator's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblio_spark.operators import articles as A
from biblio_spark.operators import contributors as C
from biblio_spark.operators import records as R
from biblio_spark.operators import subjects as S
from biblio_spark.plans import inputs
from biblio_spark.schemas import MINIMAL_RECORD_TYPE, record_type
from biblio_spark.session import work_path
from biblio_spark.sources.articles_store import write_table
from biblio_spark.sources.tables import LINE_KEY


def parse_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.parse_records(inputs.lines(spark, base_dir))


def quarantine_records(spark: SparkSession, base_dir: str, output_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Status of every line. Lines are parsed once into a ``line_status`` table; the
    rejected lines with their raw value are then written to the ``quarantine`` table."""
    out = output_dir or work_path(spark, "quarantine")
    parsed = R.parse_lines(inputs.lines(spark, base_dir))
    if strict:
        parsed = R.fail_on_reject(parsed)
    status = parsed.select(*LINE_KEY, "status", F.when(F.col("status") != "ok", F.col("value")).alias("value"))
    write_table(status, f"{out}/line_status")
    stored = spark.read.parquet(f"{out}/line_status")
    write_table(stored.where(F.col("status") != "ok"), f"{out}/quarantine")
    return stored.select(*LINE_KEY, "status")


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per archive, member and status, to see which sources deliver broken lines."""
    return R.status_counts(R.parse_lines(inputs.lines(spark, base_dir)))


def line_range(spark: SparkSession, base_dir: str, start: int = 1, stop: int = 1000) -> DataFrame:
    return R.line_range(inputs.lines(spark, base_dir), start, stop)


def count_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.count_lines(inputs.lines(spark, base_dir))


def pivot_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.pivot_identifiers(inputs.records(spark, base_dir))


def extract_abstracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.extract_abstracts(inputs.records(spark, base_dir, record_type("summary")))


def extract_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.extract_titles(inputs.records(spark, base_dir, record_type("hasTitle")))


def extract_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.extract_languages(inputs.records(spark, base_dir, record_type("language")))


def articles_full(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.articles_full(inputs.records(spark, base_dir))


def articles_minimal(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.articles_minimal(inputs.records(spark, base_dir, MINIMAL_RECORD_TYPE))


def article_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.article_counts(inputs.records(spark, base_dir))


def classify_subjects(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.classify_subjects(inputs.records(spark, base_dir))


def subject_code_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.subject_code_levels(inputs.records(spark, base_dir))


def split_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.split_keywords(inputs.records(spark, base_dir))


def subjects_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.subjects(spark, base_dir)


def _subjects(spark: SparkSession, base_dir: str, compat: bool) -> DataFrame:
    """Subject rows for the filters, which need no language lookup."""
    if not compat:
        return inputs.subject_rows(spark, base_dir)
    return S.subjects_table(inputs.records(spark, base_dir), inputs.language_dim(spark, base_dir), compat=True)


_FILTER_COLUMNS = ["archive", "member", "line_no", "subject_pos", "label", "uka_code", "uka_code_level", "language_code"]


def subjects_non_swedish(spark: SparkSession, base_dir: str, compat: bool = False) -> DataFrame:
    return S.subjects_non_swedish(_subjects(spark, base_dir, compat), compat).select(*_FILTER_COLUMNS)


def keywords_non_swedish(spark: SparkSession, base_dir: str, compat: bool = False) -> DataFrame:
    return S.keywords_non_swedish(_subjects(spark, base_dir, compat), compat).select(*_FILTER_COLUMNS)


def coded_non_swedish(spark: SparkSession, base_dir: str, compat: bool = False) -> DataFrame:
    return S.coded_non_swedish(_subjects(spark, base_dir, compat), compat).select(*_FILTER_COLUMNS)


def coded_subjects(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["archive", "member", "line_no", "subject_pos", "uka_code", "uka_code_level", "uka_label", "language_code"]
    return S.coded_subjects(inputs.subject_rows(spark, base_dir)).select(*cols)


def _at_any_level(coded: DataFrame, cols: list[str]) -> DataFrame:
    """The coded subjects of all levels, in one pass."""
    return coded.where(F.col("uka_code_level").isNotNull()).select(F.col("uka_code_level").alias("level"), *cols)


def coded_non_swedish_at_level(
    spark: SparkSession, base_dir: str, level: int | None = None, compat: bool = False
) -> DataFrame:
    cols = ["archive", "member", "line_no", "subject_pos", "uka_code", "language_code"]
    subjects = _subjects(spark, base_dir, compat)
    if level is not None:
        return S.coded_non_swedish_at_level(subjects, level, compat).select("level", *cols)
    return _at_any_level(S.coded_non_swedish(subjects, compat), cols)


def coded_subjects_at_level(spark: SparkSession, base_dir: str, level: int | None = None) -> DataFrame:
    cols = ["archive", "member", "line_no", "subject_pos", "uka_code", "uka_label", "language_code"]
    subjects = inputs.subject_rows(spark, base_dir)
    if level is not None:
        return S.coded_subjects_at_level(subjects, level).select("level", *cols)
    return _at_any_level(S.coded_subjects(subjects), cols)


def extract_contributors(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.extract_contributors(inputs.records(spark, base_dir))


def contributor_full_names(spark: SparkSession, base_dir: str, compat: bool = False) -> DataFrame:
    return C.contributor_full_names(inputs.records(spark, base_dir), compat)


def organisation_agents(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.organisation_agents(inputs.records(spark, base_dir))


def normalise_affiliations(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.normalise_affiliations(inputs.records(spark, base_dir))


def flatten_affiliations(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.flatten_affiliations(inputs.records(spark, base_dir))


def contributors_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.contributors_table(inputs.records(spark, base_dir))


def affiliations_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.affiliations_table(inputs.records(spark, base_dir))


def uka_code_article_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct article ids per three-digit code and label, over non-Swedish coded subjects."""
    level3 = S.coded_non_swedish_at_level(inputs.subject_rows(spark, base_dir), 3)
    return level3.groupBy("uka_code", "uka_label").agg(F.count_distinct("id").alias("articles"))
