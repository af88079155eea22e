"""Identifier clusters: usable lines linked by a shared record id, DOI, PMID or ISI number.

Lines with one record id always belong together, so the graph has record ids as
nodes. Each identifier value that several ids carry links them all to the
smallest of them; most values occur under one id only and drop out beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblio_spark.functions.text import strip_ws
from biblio_spark.operators.components import connected_components
from biblio_spark.sources.tables import LINE_KEY

LINK_TYPES = {"DOI": True, "PMID": False, "ISI": False}


def link_values(identified_by: Column) -> Column:
    """Distinct DOI, PMID and ISI values of a record, as compared: without surrounding white space, DOIs in lower case."""
    typed = F.filter(F.coalesce(identified_by, F.array()), lambda e: e["@type"].isin(*LINK_TYPES) & e["value"].isNotNull())

    def value(e: Column) -> Column:
        v = strip_ws(e["value"])
        return F.concat(e["@type"], F.lit(":"), F.when(e["@type"] == "DOI", F.lower(v)).otherwise(v))

    return F.array_distinct(F.transform(typed, value))


def cluster_of_ids(lines: DataFrame) -> DataFrame:
    """(id, cluster_id) of the record ids that are linked to others. ``lines`` has id and link_values, and is read twice."""
    values = lines.select("id", F.explode("link_values").alias("value"))
    shared = values.groupBy("value").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    edges = values.join(shared, "value").select("id", "first")
    return connected_components(edges).toDF("id", "cluster_id")


def with_clusters(lines: DataFrame) -> DataFrame:
    """Adds ``cluster_id``, the smallest record id that a line's id is linked to (its own if there is no other)."""
    linked = lines.join(cluster_of_ids(lines), "id", "left")
    return linked.select(*lines.columns, F.coalesce("cluster_id", "id").alias("cluster_id"))


def identifier_clusters(records: DataFrame) -> DataFrame:
    """Cluster of each usable line, with its numbers of lines and of record ids."""
    lines = records.select(*LINE_KEY, "id", link_values(F.col("identifiedBy")).alias("link_values")).checkpoint()
    members = with_clusters(lines)
    sizes = members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_lines"), F.count_distinct("id").alias("cluster_ids"))
    return members.join(sizes, "cluster_id").select(*LINE_KEY, "cluster_id", "cluster_lines", "cluster_ids")
