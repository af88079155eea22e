"""Where records use language codes, and the item each used code resolves to.

Article language entries, subjects (after keyword splitting) and flattened
affiliations all carry codes; they are gathered inside each record and
counted with one partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblio_spark.operators.articles import languages_expr
from biblio_spark.operators.contributors import contributor_list
from biblio_spark.operators.languages import language_ids
from biblio_spark.operators.subjects import subject_list


def language_use_codes(inst: Column) -> Column:
    """Every language code a record uses: article language entries, subjects
    (after keyword splitting) and flattened affiliations (null taken as 'und')."""
    article_codes = F.coalesce(languages_expr(inst["language"]), F.array())
    subject_codes = F.filter(
        F.transform(F.coalesce(subject_list(inst["subject"]), F.array()), lambda s: s["language_code"]),
        lambda c: c.isNotNull(),
    )
    affiliation_codes = F.flatten(
        F.transform(
            F.coalesce(contributor_list(inst["contribution"]), F.array()),
            lambda c: F.transform(c["affiliations"], lambda a: F.coalesce(a["language_code"], F.lit("und"))),
        )
    )
    return F.concat(article_codes, subject_codes, affiliation_codes)


def language_uses(records: DataFrame) -> DataFrame:
    """One row per place a language code is used."""
    return records.select(F.explode(language_use_codes(F.col("instanceOf"))).alias("code"))


def resolve_language_ids(records: DataFrame, language_items: DataFrame) -> DataFrame:
    """One row per code used in the records: its item (smallest rank) and how many places use it."""
    uses = language_uses(records).groupBy("code").agg(F.count(F.lit(1)).alias("uses"))
    return uses.join(language_ids(language_items), "code", "left").select("code", "qid", "uses")
