"""Contributor and affiliation operators.

Each contribution entry is one contributor. A person agent (type exactly
'Person') gives names, ORCID and local id. An organisation agent (type
exactly 'Organization') gives a nameless contributor whose first affiliation
is the agent itself, the only entry marked as linked to the person. Then, for
each direct affiliation in order, its direct children come first and the
affiliation itself after them; grandchildren are not expanded and nothing is
de-duplicated. All of it is computed inside the row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblio_spark.functions.fence import computed_once
from biblio_spark.functions.text import last_identifier, strip_ws
from biblio_spark.sources.tables import LINE_KEY

CONTRIBUTOR_KEY = LINE_KEY + ["contributor_pos"]


def _variant_present(v: Column) -> Column:
    return v.isNotNull() & ~F.is_variant_null(v)


def normalised_affiliation(entry: Column, is_org: Column, nested: Column, linked: bool, n_children: Column) -> Column:
    return F.struct(
        is_org.alias("is_organisation"),
        F.when(is_org, F.nullif(entry["name"], F.lit(""))).alias("name"),
        F.when(is_org, F.coalesce(entry["language"]["code"], F.lit("und"))).alias("language_code"),
        F.when(is_org, last_identifier(entry["identifiedBy"], "Local")).alias("local_identifier"),
        F.when(is_org, last_identifier(entry["identifiedBy"], "URI")).alias("url"),
        nested.alias("has_nested_affiliations"),
        F.lit(linked).alias("linked_to_person"),
        n_children.cast("bigint").alias("n_children"),
    )


def _is_org_stripped(entry: Column) -> Column:
    """Most types need no stripping, so white space is only removed where it can decide."""
    kind, org = entry["@type"], F.lit("Organization")
    return F.coalesce((kind == org) | (kind.contains(org) & (strip_ws(kind) == org)), F.lit(False))


def child_affiliation(entry: Column) -> Column:
    """A second-level entry: its own children are raw, so only their presence is known."""
    return normalised_affiliation(entry, _is_org_stripped(entry), _variant_present(entry["hasAffiliation"]), False, F.lit(0))


def direct_affiliation(entry: Column) -> Column:
    children = entry["hasAffiliation"]
    return normalised_affiliation(
        entry, _is_org_stripped(entry), children.isNotNull(), False, F.coalesce(F.size(children), F.lit(0))
    )


def agent_affiliation(agent: Column) -> Column:
    """An organisation agent as an affiliation linked to the person."""
    return normalised_affiliation(agent, F.lit(True), _variant_present(agent["hasAffiliation"]), True, F.lit(0))


def flattened_affiliations(c: Column, shape: Callable[[Column], Column] = lambda a: a) -> Column:
    """The contributor's affiliations in order, each given its ``shape`` as it is built."""
    agent = c["agent"]
    is_org_agent = F.coalesce(agent["@type"] == F.lit("Organization"), F.lit(False))
    head = F.when(is_org_agent, F.array(shape(agent_affiliation(agent)))).otherwise(F.array())
    body = F.flatten(
        F.transform(
            F.coalesce(c["hasAffiliation"], F.array()),
            lambda e: F.concat(
                F.transform(F.coalesce(e["hasAffiliation"], F.array()), lambda child: shape(child_affiliation(child))),
                F.array(shape(direct_affiliation(e))),
            ),
        )
    )
    return F.concat(head, body)


def full_name(given: Column, family: Column, compat: bool = False) -> Column:
    """Given name, a space, family name; a null part is skipped; NULL when nothing is left.

    With ``compat`` (legacy output) a missing part prints as ``None``.
    """
    if compat:
        return F.concat(F.coalesce(given, F.lit("None")), F.lit(" "), F.coalesce(family, F.lit("None")))
    return F.nullif(F.concat_ws(" ", given, family), F.lit(""))


def contributor_entry(c: Column, i: Column, compat: bool = False, shape: Callable[[Column], Column] = lambda a: a) -> Column:
    agent = c["agent"]
    is_person = F.coalesce(agent["@type"] == F.lit("Person"), F.lit(False))
    is_org_agent = F.coalesce(agent["@type"] == F.lit("Organization"), F.lit(False))
    given = F.when(is_person, agent["givenName"])
    family = F.when(is_person, agent["familyName"])
    affs = flattened_affiliations(c, shape)
    return F.struct(
        i.cast("bigint").alias("contributor_pos"),
        is_person.alias("is_person"),
        given.alias("given_name"),
        family.alias("family_name"),
        full_name(given, family, compat).alias("full_name"),
        F.when(is_person, last_identifier(agent["identifiedBy"], "ORCID")).alias("orcid"),
        F.when(is_person, last_identifier(agent["identifiedBy"], "Local")).alias("local_identifier"),
        is_org_agent.alias("is_organisation_agent"),
        affs.alias("affiliations"),
    )


def contributor_list(contribution: Column, compat: bool = False) -> Column:
    return F.transform(contribution, lambda c, i: contributor_entry(c, i, compat))


def _contributors(records: DataFrame, compat: bool = False) -> DataFrame:
    return records.select(*LINE_KEY, "id", F.explode(contributor_list(F.col("instanceOf.contribution"), compat)).alias("c"))


def extract_contributors(records: DataFrame) -> DataFrame:
    return _contributors(records).select(
        *LINE_KEY,
        "c.contributor_pos",
        "c.is_person",
        "c.given_name",
        "c.family_name",
        "c.orcid",
        "c.local_identifier",
    )


def contributor_full_names(records: DataFrame, compat: bool = False) -> DataFrame:
    return _contributors(records, compat).select(*LINE_KEY, "c.contributor_pos", "c.full_name")


def organisation_agents(records: DataFrame) -> DataFrame:
    rows = _contributors(records).where("c.is_organisation_agent")
    a = F.col("c.affiliations")[0]
    return rows.select(
        *LINE_KEY,
        "c.contributor_pos",
        a["name"].alias("name"),
        a["language_code"].alias("language_code"),
        a["local_identifier"].alias("local_identifier"),
        a["url"].alias("url"),
        a["has_nested_affiliations"].alias("has_nested_affiliations"),
        a["linked_to_person"].alias("linked_to_person"),
    )


def normalise_affiliations(records: DataFrame) -> DataFrame:
    contributors = records.select(*LINE_KEY, F.posexplode(F.col("instanceOf.contribution")).alias("contributor_pos", "c"))
    entries = contributors.select(
        *LINE_KEY,
        F.col("contributor_pos").cast("bigint"),
        F.posexplode(F.col("c.hasAffiliation")).alias("entry_pos", "e"),
    )
    n = entries.select(*LINE_KEY, "contributor_pos", F.col("entry_pos").cast("bigint"), direct_affiliation(F.col("e")).alias("a"))
    return n.select(
        *LINE_KEY,
        "contributor_pos",
        "entry_pos",
        "a.is_organisation",
        "a.name",
        "a.language_code",
        "a.local_identifier",
        "a.url",
        "a.has_nested_affiliations",
        "a.n_children",
    )


def flatten_affiliations(records: DataFrame) -> DataFrame:
    rows = _contributors(records)
    affs = F.col("c.affiliations")
    return rows.select(
        *LINE_KEY,
        "c.contributor_pos",
        F.transform(affs, lambda a: a["name"]).alias("affiliation_names"),
        F.transform(affs, lambda a: a["linked_to_person"]).alias("linked_flags"),
        F.size(affs).cast("bigint").alias("n_affiliations"),
    )


STORED_AFFILIATION = ["name", "language_code", "local_identifier", "url", "has_nested_affiliations", "linked_to_person"]
CONTRIBUTOR_COLUMNS = ["given_name", "family_name", "full_name", "orcid", "local_identifier"]


def _only(names: list[str]) -> Callable[[Column], Column]:
    return lambda entry: F.struct(*[entry[name].alias(name) for name in names])


def stored_contributor_list(contribution: Column, compat: bool = False) -> Column:
    """The nested contributors kept in the stored article table, built in one pass over the list."""
    stored = _only([*CONTRIBUTOR_COLUMNS, "affiliations"])
    return F.transform(contribution, lambda c: stored(contributor_entry(c, F.lit(0), compat, _only(STORED_AFFILIATION))))


def contributors_from_articles(articles: DataFrame) -> DataFrame:
    """Child table rows from an article table holding nested ``contributors``."""
    rows = articles.select(*LINE_KEY, "id", F.posexplode("contributors").alias("contributor_pos", "c"))
    names = F.transform(F.col("c.affiliations"), lambda a: a["name"])
    return rows.select(
        *LINE_KEY,
        F.col("contributor_pos").cast("bigint"),
        "id",
        *[F.col(f"c.{x}").alias(x) for x in CONTRIBUTOR_COLUMNS],
        F.when(F.size(names) > 0, names).alias("affiliation_names"),
    )


def affiliations_from_articles(articles: DataFrame) -> DataFrame:
    rows = articles.select(*LINE_KEY, "id", F.posexplode("contributors").alias("contributor_pos", "c"))
    affs = rows.select(
        *LINE_KEY,
        F.col("contributor_pos").cast("bigint"),
        "id",
        F.posexplode("c.affiliations").alias("affiliation_pos", "a"),
    )
    return affs.select(
        *LINE_KEY,
        "contributor_pos",
        F.col("affiliation_pos").cast("bigint"),
        "id",
        "a.name",
        F.coalesce(F.col("a.language_code"), F.lit("und")).alias("language_code"),
        "a.local_identifier",
        "a.url",
        "a.has_nested_affiliations",
        "a.linked_to_person",
    )


def _with_contributors(records: DataFrame) -> DataFrame:
    # Computed behind a fence so the filter Spark infers from the later explode
    # cannot be pushed below it and rebuild the list.
    return computed_once(records, LINE_KEY + ["id"], contributors=stored_contributor_list(F.col("instanceOf.contribution")))


def contributors_table(records: DataFrame) -> DataFrame:
    return contributors_from_articles(_with_contributors(records))


def affiliations_table(records: DataFrame) -> DataFrame:
    return affiliations_from_articles(_with_contributors(records))
