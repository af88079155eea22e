"""Article-level operators: identifiers, titles, abstracts, languages and counts.

All work stays inside the row with higher-order array functions; nothing is
exploded and regrouped, so these operators never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblio_spark.functions.text import is_blank, last_identifier
from biblio_spark.operators.subjects import subject_list
from biblio_spark.schemas import IDENTIFIER_COLUMNS
from biblio_spark.sources.tables import LINE_KEY

IDENTIFIER_ORDER = [
    "url",
    "doi",
    "pmid",
    "scopusid",
    "isbn",
    "unknown_local_identifier",
    "libris_id",
    "patent_number",
    "isi",
    "hdl",
    "issn",
]
MINIMAL_IDENTIFIERS = ["doi", "isbn", "isi", "issn", "patent_number", "pmid", "scopusid", "url"]
FULL_IDENTIFIERS = MINIMAL_IDENTIFIERS + ["hdl", "libris_id", "unknown_local_identifier"]


def identifier_columns(ids: Column) -> dict[str, Column]:
    """The eleven pivoted identifiers: the last entry of each exact type wins."""
    return {column: last_identifier(ids, type_name) for type_name, column in IDENTIFIER_COLUMNS.items()}


def abstracts_expr(summary: Column) -> Column:
    """summary[].label in order, unlabelled entries skipped; NULL for a missing or empty list."""
    labels = F.filter(F.transform(summary, lambda e: e["label"]), lambda x: x.isNotNull())
    return F.when(F.size(summary) > 0, labels)


def titles_expr(has_title: Column) -> Column:
    """hasTitle[].mainTitle in order, missing and blank titles dropped, kept ones untrimmed."""
    titles = F.transform(has_title, lambda e: e["mainTitle"])
    return F.filter(titles, lambda t: t.isNotNull() & ~is_blank(t))


def languages_expr(language: Column) -> Column:
    """language[].code in order with duplicates; entries without a code skipped."""
    return F.filter(F.transform(language, lambda e: e["code"]), lambda c: c.isNotNull())


def size0(arr: Column) -> Column:
    """Size of a list as BIGINT, 0 for NULL."""
    return F.coalesce(F.size(arr), F.lit(0)).cast("bigint")


def pivot_identifiers(records: DataFrame) -> DataFrame:
    ids = identifier_columns(F.col("identifiedBy"))
    return records.select(*LINE_KEY, "id", *[ids[c].alias(c) for c in IDENTIFIER_ORDER])


def extract_abstracts(records: DataFrame) -> DataFrame:
    a = records.select(*LINE_KEY, abstracts_expr(F.col("instanceOf.summary")).alias("abstracts"))
    return a.select(*LINE_KEY, "abstracts", F.get("abstracts", 0).alias("first_abstract"), size0(F.col("abstracts")).alias("n_abstracts"))


def extract_titles(records: DataFrame) -> DataFrame:
    t = records.select(*LINE_KEY, titles_expr(F.col("instanceOf.hasTitle")).alias("titles"))
    return t.select(*LINE_KEY, "titles", F.get("titles", 0).alias("first_title"), size0(F.col("titles")).alias("n_titles"))


def extract_languages(records: DataFrame) -> DataFrame:
    lang = records.select(*LINE_KEY, languages_expr(F.col("instanceOf.language")).alias("language_codes"))
    return lang.select(*LINE_KEY, "language_codes", size0(F.col("language_codes")).alias("n_language_codes"))


def article_counts(records: DataFrame) -> DataFrame:
    inst = F.col("instanceOf")
    return records.select(
        *LINE_KEY,
        size0(abstracts_expr(inst["summary"])).alias("n_abstracts"),
        size0(inst["contribution"]).alias("n_contributors"),
        size0(languages_expr(inst["language"])).alias("n_language_codes"),
        size0(titles_expr(inst["hasTitle"])).alias("n_titles"),
    )


def article_columns(records: DataFrame) -> DataFrame:
    """Identifiers, lists, first elements and counts of each usable record (no lookups)."""
    inst = F.col("instanceOf")
    ids = identifier_columns(F.col("identifiedBy"))
    base = records.select(
        *LINE_KEY,
        "id",
        *[ids[c].alias(c) for c in FULL_IDENTIFIERS],
        titles_expr(inst["hasTitle"]).alias("titles"),
        abstracts_expr(inst["summary"]).alias("abstracts"),
        languages_expr(inst["language"]).alias("language_codes"),
        "instanceOf",
    )
    return base.select(
        *LINE_KEY,
        "id",
        *FULL_IDENTIFIERS,
        "titles",
        "abstracts",
        "language_codes",
        F.get("titles", 0).alias("first_title"),
        F.get("abstracts", 0).alias("first_abstract"),
        size0(F.col("titles")).alias("n_titles"),
        size0(F.col("abstracts")).alias("n_abstracts"),
        size0(F.col("language_codes")).alias("n_language_codes"),
        size0(F.col("instanceOf.contribution")).alias("n_contributors"),
        "instanceOf",
    )


def articles_full(records: DataFrame) -> DataFrame:
    a = article_columns(records)
    return a.select(
        *[c for c in a.columns if c != "instanceOf"],
        size0(subject_list(F.col("instanceOf.subject"))).alias("n_subjects"),
    )


def articles_minimal(records: DataFrame) -> DataFrame:
    """id, eight identifiers, language codes and their count; nothing else is read."""
    ids = identifier_columns(F.col("identifiedBy"))
    lang = languages_expr(F.col("instanceOf.language"))
    out = records.select(*LINE_KEY, "id", *[ids[c].alias(c) for c in MINIMAL_IDENTIFIERS], lang.alias("language_codes"))
    return out.withColumn("n_language_codes", size0(F.col("language_codes")))
