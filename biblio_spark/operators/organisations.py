"""Register of the organisations behind the affiliations, with their hierarchy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblio_spark.operators.contributors import agent_affiliation, child_affiliation, direct_affiliation


def _entry(affiliation: Column, parent: Column) -> Column:
    own = affiliation["local_identifier"]
    return F.struct(
        own.alias("local_identifier"),
        *[affiliation[c].alias(c) for c in ("name", "language_code", "url")],
        F.nullif(parent, own).alias("parent"),
    )


def _entries(contribution: Column) -> Column:
    """Every affiliation of a contribution: its organisation agent, the direct ones, and their children with them as parent."""
    nobody = F.lit(None).cast("string")

    def with_children(e: Column) -> Column:
        above = direct_affiliation(e)
        children = F.transform(F.coalesce(e["hasAffiliation"], F.array()), lambda c: _entry(child_affiliation(c), above["local_identifier"]))
        return F.concat(children, F.array(_entry(above, nobody)))

    agent = contribution["agent"]
    own = F.when(agent["@type"] == "Organization", F.array(_entry(agent_affiliation(agent), nobody))).otherwise(F.array())
    return F.concat(own, F.flatten(F.transform(F.coalesce(contribution["hasAffiliation"], F.array()), with_children)))


def organisation_entries(records: DataFrame) -> DataFrame:
    """(id, local_identifier, name, language_code, url, parent) of each affiliation that has a local identifier."""
    entries = F.flatten(F.transform("instanceOf.contribution", _entries))
    return records.select("id", F.inline(entries)).where("local_identifier IS NOT NULL")


def _usual_values(entries: DataFrame) -> DataFrame:
    """Names, address and parent that most entries of an organisation have; ties go to the smallest value."""
    language = F.col("language_code")
    values = {
        "name_eng": F.when(language == "eng", F.col("name")),
        "name_swe": F.when(language == "swe", F.col("name")),
        "url": F.col("url"),
        "parent_identifier": F.col("parent"),
    }
    forms = entries.groupBy("local_identifier", "language_code", "name", "url", "parent").agg(F.count(F.lit(1)).alias("entries"))
    votes = forms.select("local_identifier", "entries", F.explode(F.create_map(*[x for c, v in values.items() for x in (F.lit(c), v)])).alias("column", "value"))
    counted = votes.groupBy("local_identifier", "column", "value").agg(F.sum("entries").alias("entries"))
    ranked = F.when(F.col("value").isNotNull(), F.struct((-F.col("entries")).alias("order"), "value"))
    return counted.groupBy("local_identifier").agg(*[F.min(F.when(F.col("column") == c, ranked))["value"].alias(c) for c in values])


def units_above(parents: DataFrame) -> DataFrame:
    """(unit, above): every other unit that can be reached from a unit through its parents.

    Each round doubles the number of steps covered, and stops when nothing new
    is found, so loops end like any other path.
    """
    found = parents.toDF("unit", "above").where("unit <> above").distinct().checkpoint()
    n, before = found.count(), 0
    while n > before:
        further = found.join(found.toDF("above", "top"), "above").where("unit <> top").select("unit", F.col("top").alias("above"))
        found = found.union(further).distinct().checkpoint()
        n, before = found.count(), n
    return found


def organisation_register(entries: DataFrame) -> DataFrame:
    """One row for each local identifier in ``organisation_entries``, which is read several times.

    ``articles_total`` also counts the articles of all units below, each once.
    """
    usual = _usual_values(entries).checkpoint()
    own = entries.select("local_identifier", "id").distinct().checkpoint()
    above = units_above(usual.where("parent_identifier IS NOT NULL").select("local_identifier", "parent_identifier"))
    passed_up = own.join(above.withColumnRenamed("unit", "local_identifier"), "local_identifier").select("above", "id", F.lit(False).alias("own"))
    pairs = own.withColumn("own", F.lit(True)).union(passed_up).groupBy("local_identifier", "id").agg(F.max("own").alias("own"))
    counts = pairs.groupBy("local_identifier").agg(F.count_if("own").alias("articles"), F.count(F.lit(1)).alias("articles_total"))
    return usual.join(counts, "local_identifier").select(*usual.columns, "articles", "articles_total")
