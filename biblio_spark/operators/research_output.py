"""Research output by fractional counting: each merged article is worth one, however many organisations and fields it has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblio_spark.operators.clusters import link_values
from biblio_spark.operators.contributors import agent_affiliation, direct_affiliation
from biblio_spark.operators.subjects import classified_list, subject_list
from biblio_spark.sources.tables import LINE_KEY


def _organisations(contribution: Column) -> Column:
    """Different local identifiers of a contributor's organisation agent and direct affiliations."""
    agent = contribution["agent"]
    own = F.when(agent["@type"] == "Organization", agent_affiliation(agent)["local_identifier"])
    direct = F.transform(F.coalesce(contribution["hasAffiliation"], F.array()), lambda e: direct_affiliation(e)["local_identifier"])
    return F.array_distinct(F.array_compact(F.concat(F.array(own), direct)))


def credited_lines(records: DataFrame) -> DataFrame:
    """What counting needs of each usable line: ``organisations`` of every contributor, and ``fields``, the first digits of its codes."""
    inst = F.col("instanceOf")
    coded = F.filter(classified_list(inst["subject"]), lambda s: s["uka_code_level"].isNotNull())
    return records.select(
        *LINE_KEY,
        "id",
        link_values(F.col("identifiedBy")).alias("link_values"),
        F.transform(inst["contribution"], _organisations).alias("organisations"),
        (F.size(subject_list(inst["subject"])) > 0).alias("has_subjects"),
        F.array_distinct(F.transform(coded, lambda s: F.substring(s["code_text"], 1, 1))).alias("fields"),
    )


def _or_unknown(names: Column) -> Column:
    """The list, or a single null in place of an empty or missing one."""
    return F.when(F.size(names) > 0, names).otherwise(F.array(F.lit(None).cast("string")))


def fractional_output(lines: DataFrame) -> DataFrame:
    """Articles and their parts for each organisation and field, from ``credited_lines`` with a ``cluster_id``.

    Contributors and subjects each come from the article's first line that has
    any. An article's worth is split equally over its contributors, then over
    each one's organisations, then over the fields. Parts without an
    organisation or field go to null, so all output adds up to the number of articles.
    """
    place = F.struct(*LINE_KEY)
    articles = lines.groupBy("cluster_id").agg(
        F.min_by("organisations", F.when(F.size("organisations") > 0, place)).alias("organisations"),
        F.min_by("fields", F.when(F.col("has_subjects"), place)).alias("fields"),
    )
    contributors = F.coalesce("organisations", F.array(F.array().cast("array<string>")))
    shares = articles.select("cluster_id", _or_unknown(F.col("fields")).alias("fields"), F.size(contributors).alias("n"), F.explode(contributors).alias("names"))
    names = _or_unknown(F.col("names"))
    parts = shares.select("cluster_id", "fields", (1 / (F.col("n") * F.size(names))).alias("part"), F.explode(names).alias("organisation"))
    of_article = parts.groupBy("cluster_id", "organisation", "fields").agg(F.sum("part").alias("part"))
    by_field = of_article.select("organisation", (F.col("part") / F.size("fields")).alias("part"), F.explode("fields").alias("field"))
    return by_field.groupBy("organisation", "field").agg(F.count(F.lit(1)).alias("articles"), F.sum("part").alias("output"))
