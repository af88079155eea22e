"""Report jobs over the dump: profiles, samples, anomalies, display strings and catalogue statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblio_spark.operators import articles as A
from biblio_spark.operators import contributors as C
from biblio_spark.operators import languages as L
from biblio_spark.operators import reports as P
from biblio_spark.operators import subjects as S
from biblio_spark.operators.records import ROOT, parse_lines
from biblio_spark.plans import inputs
from biblio_spark.session import work_path
from biblio_spark.sources.articles_store import write_table
from biblio_spark.sources.tables import LINE_KEY, read_table

SUBJECT_KEY = LINE_KEY + ["subject_pos"]
SAMPLE_COLUMNS = ["archive", "member", "line_no", "subject_pos", "label", "uka_code", "language_code"]


def profile_subjects(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.profile_subjects(inputs.subjects(spark, base_dir))


def sample_subjects(spark: SparkSession, base_dir: str, n: int = 3, seed: int = 42) -> DataFrame:
    return P.sample_rows(inputs.subject_rows(spark, base_dir), SUBJECT_KEY, n, seed).select(*SAMPLE_COLUMNS)


def describe_and_sample_subjects(spark: SparkSession, base_dir: str, sample_path: str | None = None, seed: int = 42) -> DataFrame:
    """Profile of the subjects table; a sample of three subject rows is written beside it."""
    out = work_path(spark, "describe")
    write_table(inputs.subjects(spark, base_dir), f"{out}/subjects")
    subjects = spark.read.parquet(f"{out}/subjects")
    write_table(P.sample_rows(subjects, SUBJECT_KEY, 3, seed), sample_path or f"{out}/sample")
    return P.profile_subjects(subjects)


def audit_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Anomaly counts from one pass over the records (stored, as it is small), then lookups."""
    counts = inputs.stored(spark, P.occurrence_counts(inputs.records(spark, base_dir)), "occurrences")
    ids = L.language_ids(read_table(spark, base_dir, "language_items"))
    return P.audit_anomalies(counts, ids, read_table(spark, base_dir, "entities"))


def display_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    dim = inputs.language_dim(spark, base_dir)
    records = inputs.records(spark, base_dir)
    m = L.dimension_map(dim)
    if m is not None:
        return P.display_labels_in_row(records, m)
    return P.display_labels(S.subjects_table(records, dim), C.affiliations_table(records), dim)


def _digest_input(spark: SparkSession, base_dir: str) -> DataFrame:
    records = inputs.records(spark, base_dir)
    base = A.article_columns(records).select(*LINE_KEY, "id", "url", "doi", "pmid", "scopusid", "titles", "instanceOf")
    return S.with_resolved_subjects(base, inputs.language_dim(spark, base_dir), extra=["url", "doi", "pmid", "scopusid", "titles"])


def article_digests(spark: SparkSession, base_dir: str, full: bool = True) -> DataFrame:
    return P.article_digests(_digest_input(spark, base_dir), full)


def articles_per_language(spark: SparkSession, base_dir: str) -> DataFrame:
    records = inputs.records(spark, base_dir)
    codes = records.select("id", A.languages_expr(F.col("instanceOf.language")).alias("language_codes"))
    return P.articles_per_language(codes, inputs.language_dim(spark, base_dir))


def identifier_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    pivoted = A.pivot_identifiers(inputs.records(spark, base_dir))
    return P.identifier_coverage(inputs.stored(spark, pivoted.drop(*LINE_KEY), "identifiers"))


def duplicate_record_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = parse_lines(inputs.lines(spark, base_dir)).where(F.col("status") == "ok")
    ok = parsed.select(*LINE_KEY, "value", F.try_variant_get("_w", f"{ROOT}['master']['@id']", "string").alias("id"))
    return P.duplicate_record_ids(ok)


def duplicate_dois(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.duplicate_dois(inputs.records(spark, base_dir))


def top_keywords_per_language(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.top_keywords_per_language(inputs.subject_rows(spark, base_dir))


def articles_per_organisation(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.articles_per_organisation(C.affiliations_table(inputs.records(spark, base_dir)))


def articles_per_orcid(spark: SparkSession, base_dir: str) -> DataFrame:
    contributors = C.contributors_table(inputs.records(spark, base_dir)).select("id", "orcid", "full_name")
    return P.articles_per_orcid(inputs.stored(spark, contributors.where("orcid is not null"), "orcids"))


def approx_distinct_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    keywords = P.keyword_rows(inputs.subject_rows(spark, base_dir)).select("language_code", "label", "uka_scheme")
    return P.approx_distinct_keywords(inputs.stored(spark, keywords, "keywords"))


def approx_contributor_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.approx_contributor_quantiles(A.article_counts(inputs.records(spark, base_dir)))


def keyword_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    keywords = P.keyword_rows(inputs.subject_rows(spark, base_dir), True).select("id", "label", "uka_scheme").distinct()
    return P.keyword_cooccurrence(inputs.stored(spark, keywords, "keywords"))


def organisation_collaborations(spark: SparkSession, base_dir: str) -> DataFrame:
    organisations = C.affiliations_table(inputs.records(spark, base_dir)).select("id", "local_identifier").where("local_identifier is not null")
    return P.organisation_collaborations(inputs.stored(spark, organisations.distinct(), "organisations"))


def uka_field_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    records = inputs.records(spark, base_dir)
    entries = records.select("id", F.explode(S.classified_list(F.col("instanceOf.subject"))).alias("s"))
    levels = entries.where("s.uka_scheme").select("id", "s.code_text", "s.uka_code_level")
    return P.uka_field_rollup(levels)


def keyword_label_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.keyword_label_variants(inputs.subject_rows(spark, base_dir))


def shared_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    records = inputs.records(spark, base_dir)
    titles = records.select("id", F.get(A.titles_expr(F.col("instanceOf.hasTitle")), 0).alias("first_title"))
    return P.shared_titles(inputs.stored(spark, titles.where("first_title is not null"), "titles"))
