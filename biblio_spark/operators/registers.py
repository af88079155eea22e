"""Tables built across records: merged articles, persons, and the classification scheme."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblio_spark.functions.text import strip_ws
from biblio_spark.operators.articles import FULL_IDENTIFIERS, abstracts_expr, identifier_columns, languages_expr, titles_expr
from biblio_spark.operators.clusters import link_values
from biblio_spark.operators.components import connected_components
from biblio_spark.operators.contributors import contributor_list, stored_contributor_list
from biblio_spark.operators.subjects import classified_list, subject_list
from biblio_spark.sources.tables import LINE_KEY

LISTS = ["titles", "abstracts", "language_codes"]


# Merged articles ------------------------------------------------------------


def mergeable_articles(records: DataFrame) -> DataFrame:
    """What merging needs of each usable line: its columns, nested lists and the identifiers that link it."""
    ids, inst = identifier_columns(F.col("identifiedBy")), F.col("instanceOf")
    return records.select(
        *LINE_KEY,
        "id",
        *[ids[c].alias(c) for c in FULL_IDENTIFIERS],
        titles_expr(inst["hasTitle"]).alias("titles"),
        abstracts_expr(inst["summary"]).alias("abstracts"),
        languages_expr(inst["language"]).alias("language_codes"),
        link_values(F.col("identifiedBy")).alias("link_values"),
        stored_contributor_list(inst["contribution"]).alias("contributors"),
        subject_list(inst["subject"]).alias("subjects"),
    )


def merge_articles(lines: DataFrame) -> DataFrame:
    """One article for each ``cluster_id``: every column from the first line, by line key, that has a value for it.

    Lists are taken whole from one line, and an empty list counts as no value.
    The values of all columns are picked in one aggregation, so lines of a large
    cluster are reduced before the shuffle.
    """
    place = F.struct(*LINE_KEY)

    def first(name: str, filled: Column) -> Column:
        return F.min_by(name, F.when(filled, place)).alias(name)

    merged = lines.groupBy("cluster_id").agg(
        F.array_sort(F.collect_set("id")).alias("ids"),
        F.count(F.lit(1)).alias("lines"),
        *[first(c, F.col(c).isNotNull()) for c in FULL_IDENTIFIERS],
        *[first(c, F.size(c) > 0) for c in [*LISTS, "contributors", "subjects"]],
    )
    sizes = [F.coalesce(F.size(c), F.lit(0)).cast("bigint").alias(f"n_{c}") for c in ("contributors", "subjects")]
    return merged.select("cluster_id", "ids", "lines", *FULL_IDENTIFIERS, *LISTS, *sizes, "contributors", "subjects")


# Persons --------------------------------------------------------------------


def identified_persons(records: DataFrame) -> DataFrame:
    """Contributor rows of persons with an ORCID or a local identifier, these without surrounding white space.

    A local identifier means something within its source only, so ``local_key``
    holds it together with the member name.
    """
    c = F.col("c")
    rows = records.select(*LINE_KEY, "id", F.explode(contributor_list(F.col("instanceOf.contribution"))).alias("c")).where("c.is_person")
    local = F.nullif(strip_ws(c["local_identifier"]), F.lit(""))
    rows = rows.select(
        F.struct(*LINE_KEY, "c.contributor_pos").alias("first"),
        "id",
        c["full_name"].alias("name"),
        F.nullif(strip_ws(c["orcid"]), F.lit("")).alias("orcid"),
        F.when(local.isNotNull(), F.to_json(F.array("member", local))).alias("local_key"),
    )
    return rows.where("orcid IS NOT NULL OR local_key IS NOT NULL")


def person_register(persons: DataFrame) -> DataFrame:
    """One row for each person behind the rows of ``identified_persons``, which is read several times.

    Rows are one person if they share an ORCID or a local key, directly or
    through others; names play no part. The graph links ORCIDs with local keys,
    so its size follows the identifiers and not the contributions.
    """
    orcid, local = F.concat(F.lit("orcid:"), "orcid"), F.concat(F.lit("local:"), "local_key")
    groups = connected_components(persons.select(orcid, local).distinct())
    keyed = persons.withColumn("node", F.coalesce(orcid, local)).join(groups, "node", "left")
    keyed = keyed.withColumn("person", F.coalesce("component", "node"))
    by_name = keyed.groupBy("person", "name").agg(
        F.count(F.lit(1)).alias("rows"), F.min("first").alias("first"), F.collect_set("orcid").alias("orcids")
    )
    usual = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("rows")).alias("order"), "name")))["name"]
    found = by_name.groupBy("person").agg(
        F.min("first").alias("first"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("orcids")))).alias("orcids"),
        usual.alias("name"),
        F.count("name").alias("name_forms"),
        F.sum("rows").alias("contributions"),
    )
    articles = keyed.groupBy("person").agg(F.count_distinct("id").alias("articles"))
    firsts = [F.col(f"first.{c}").alias(f"first_{c}") for c in [*LINE_KEY, "contributor_pos"]]
    return found.join(articles, "person").select(*firsts, "orcids", "name", "name_forms", "articles", "contributions")


# Classification scheme ------------------------------------------------------


def classification_uses(records: DataFrame) -> DataFrame:
    """Each use of a code at one of the scheme's levels, with the label written beside it."""
    coded = F.filter(classified_list(F.col("instanceOf.subject")), lambda s: s["uka_code_level"].isNotNull())
    rows = records.select(*LINE_KEY, "id", F.explode(coded).alias("s"))
    return rows.select(*LINE_KEY, "id", "s.code_text", "s.uka_code", "s.uka_code_level", F.col("s.uka_label").alias("label"), "s.language_code")


def classification_dimension(uses: DataFrame) -> DataFrame:
    """One row for each written code: parent, the most frequent English and Swedish label (ties to the smallest) and articles."""
    labels = uses.where(F.col("label").isNotNull() & F.col("language_code").isin("eng", "swe")).groupBy("code_text", "language_code", "label").count()

    def usual(language: str) -> Column:
        return F.min(F.when(F.col("language_code") == language, F.struct((-F.col("count")).alias("order"), "label")))["label"].alias(f"label_{language}")

    named = labels.groupBy("code_text").agg(usual("eng"), usual("swe"))
    codes = uses.groupBy("code_text", "uka_code", "uka_code_level").agg(F.count_distinct("id").alias("articles"))
    parent = F.when(F.col("uka_code_level") == 5, F.substring("code_text", 1, 3)).when(F.col("uka_code_level") == 3, F.substring("code_text", 1, 1))
    return codes.join(named, "code_text", "left").select("code_text", "uka_code", "uka_code_level", parent.alias("parent_code"), "label_eng", "label_swe", "articles")


def classification_links(uses: DataFrame) -> DataFrame:
    """Each article line with each of its codes, once and without labels."""
    return uses.select(*LINE_KEY, "code_text").distinct()
