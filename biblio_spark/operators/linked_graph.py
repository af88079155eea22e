"""Articles as a graph: links to languages, topics, classification codes, persons and organisations, and the nodes they lead to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblio_spark.operators.articles import languages_expr
from biblio_spark.operators.contributors import contributor_list
from biblio_spark.operators.subjects import classified_list, subject_list


def _mention(kind: str, target: Column, label: Column | None = None) -> Column:
    return F.struct(F.lit(kind).alias("property"), target.alias("target"), (F.lit(None) if label is None else label).cast("string").alias("label"))


def article_mentions(records: DataFrame) -> DataFrame:
    """(article, property, target, label): what each article mentions, once, with the names written beside it.

    The target of a language is still its code, and that of a topic its keyword.
    """
    inst = F.col("instanceOf")
    contributors = contributor_list(inst["contribution"])
    keywords = F.filter(subject_list(inst["subject"]), lambda s: ~s["uka_scheme"])
    codes = F.filter(classified_list(inst["subject"]), lambda s: s["uka_code_level"].isNotNull())
    mentions = [
        F.transform(languages_expr(inst["language"]), lambda code: _mention("language", code)),
        F.transform(keywords, lambda s: _mention("topic", s["label"])),
        F.transform(codes, lambda s: _mention("classification", s["code_text"], s["uka_label"])),
        F.transform(contributors, lambda c: _mention("person", c["orcid"], c["full_name"])),
        F.flatten(F.transform(contributors, lambda c: F.transform(c["affiliations"], lambda a: _mention("organisation", a["local_identifier"], a["name"])))),
    ]
    found = F.flatten(F.array_compact(F.array(*mentions)))
    return records.select(F.col("id").alias("article"), F.inline(found)).where("target IS NOT NULL").distinct()


def with_items(mentions: DataFrame, items: DataFrame, entities: DataFrame) -> DataFrame:
    """Mentions with language codes and keywords replaced by their item and its label; those without an item go.

    ``items`` has (property, target, qid), once for each property and target.
    """
    looked_up = F.col("property").isin("language", "topic")
    named = items.join(entities.select("qid", F.col("label").alias("item_label")), "qid", "left")
    resolved = mentions.where(looked_up).join(named, ["property", "target"])
    resolved = resolved.select("article", "property", F.col("qid").alias("target"), F.col("item_label").alias("label"))
    return mentions.where(~looked_up).select(*resolved.columns).union(resolved)


def graph_nodes(mentions: DataFrame) -> DataFrame:
    """Each linked target once, with the label that most articles give it; ties go to the smallest."""
    counts = mentions.groupBy("property", "target", "label").agg(F.count(F.lit(1)).alias("articles"))
    usual = F.min(F.when(F.col("label").isNotNull(), F.struct((-F.col("articles")).alias("order"), "label")))
    return counts.groupBy("property", "target").agg(usual["label"].alias("label"))
