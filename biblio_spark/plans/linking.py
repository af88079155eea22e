"""Language and topic-linking jobs.

Topic linking works on distinct keyword labels: candidates are searched,
the best one is taken, stored reviewer decisions accept or reject it, and
undecided pairs are written to a review queue. Reviewers' answers are then
recorded as new decisions for the next run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblio_spark.operators import language_uses as U
from biblio_spark.operators import languages as L
from biblio_spark.operators import linked_graph as G
from biblio_spark.operators import topics as T
from biblio_spark.operators.subjects import subject_list
from biblio_spark.plans import inputs
from biblio_spark.session import work_path
from biblio_spark.sources.articles_store import write_table
from biblio_spark.sources.tables import read_table


def resolve_language_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.resolve_language_ids(inputs.records(spark, base_dir), read_table(spark, base_dir, "language_items"))


def label_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.label_languages(resolve_language_ids(spark, base_dir), read_table(spark, base_dir, "entities"))


def first_bindings(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.first_bindings(read_table(spark, base_dir, "stored_lookups"))


def build_language_dimension(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Build the code -> item -> label dimension from stored lookups and write it."""
    dim = L.build_language_dimension(read_table(spark, base_dir, "stored_lookups"))
    path = target or f"{work_path(spark, 'languages')}/language_dimension"
    write_table(dim, path)
    return spark.read.parquet(path)


def _labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The different keyword labels, stored: few beside the dump, and read by several joins."""
    return inputs.stored(spark, inputs.keyword_rows(spark, base_dir).select("label").distinct(), "labels")


def stale_lookup_keys(spark: SparkSession, base_dir: str, as_of: str = "2026-07-01", max_age_days: int = 50) -> DataFrame:
    """Needed lookup keys without a fresh stored response. Codes and keyword
    labels come from one pass over the records and are stored (they are few)."""
    recs = inputs.records(spark, base_dir)
    labels = F.transform(
        F.filter(F.coalesce(subject_list(F.col("instanceOf.subject")), F.array()), lambda s: ~s["uka_scheme"] & s["label"].isNotNull()),
        lambda s: F.struct(F.lit("search").alias("kind"), s["label"].alias("key")),
    )
    codes = F.transform(U.language_use_codes(F.col("instanceOf")), lambda c: F.struct(F.lit("language_item").alias("kind"), c.alias("key")))
    keyed = recs.select(F.explode(F.concat(labels, codes)).alias("k")).select("k.kind", "k.key").distinct()
    keys = inputs.stored(spark, keyed, "lookup-keys")
    codes_needed = keys.where(F.col("kind") == "language_item")
    qids = codes_needed.select(F.col("key").alias("code")).join(L.language_ids(read_table(spark, base_dir, "language_items")), "code")
    needed = keys.unionByName(qids.select(F.lit("entity_label").alias("kind"), F.col("qid").alias("key"))).distinct()
    return L.stale_lookup_keys(needed, read_table(spark, base_dir, "stored_lookups"), as_of, max_age_days)


def topic_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.topic_candidates(_labels(spark, base_dir), read_table(spark, base_dir, "entities"))


def best_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.best_topic(_labels(spark, base_dir), read_table(spark, base_dir, "entities"))


def decision_verdicts(spark: SparkSession, base_dir: str, compat: bool = False) -> DataFrame:
    return T.decision_verdicts(read_table(spark, base_dir, "decisions"), compat)


def apply_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.apply_decisions(best_topic(spark, base_dir), decision_verdicts(spark, base_dir))


def review_queue(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Open (label, best candidate) pairs, written as a table for reviewers."""
    counts = inputs.keyword_label_counts(spark, base_dir)
    best = T.best_topic(counts.select("label"), read_table(spark, base_dir, "entities"))
    queue = T.review_queue(best, read_table(spark, base_dir, "decisions"), counts)
    path = target or f"{work_path(spark, 'review')}/review_queue"
    write_table(queue, path)
    return spark.read.parquet(path)


def _link(spark: SparkSession, keywords: DataFrame, best: DataFrame, decisions: DataFrame, counts: DataFrame, out: str) -> DataFrame:
    """Write the best item of each label, the review queue of undecided pairs, and the keyword subjects with accepted items."""
    write_table(best, f"{out}/best_topic")
    best = spark.read.parquet(f"{out}/best_topic")
    write_table(T.review_queue(best, decisions, counts), f"{out}/review_queue")
    applied = T.apply_decisions(best, T.decision_verdicts(decisions)).join(best.select("label", "entity_label", "description"), "label")
    linked = keywords.join(applied, "label", "left")
    linked = linked.select(
        "archive", "member", "line_no", "subject_pos", "label", "best_qid", "entity_label", "description", "matched_wikidata_qid",
        F.coalesce("manually_matched", F.lit(False)).alias("manually_matched"),
    )
    write_table(linked, f"{out}/linked_subjects")
    return spark.read.parquet(f"{out}/linked_subjects")


def link_subject_topics(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Link keyword subjects to their best item when a stored decision accepts it;
    write the review queue and the linked subjects table."""
    keywords = inputs.stored(spark, inputs.keyword_rows(spark, base_dir), "keyword-subjects")
    counts = keywords.groupBy("label").agg(F.count(F.lit(1)).alias("subjects"))
    best = T.best_topic(counts.select("label"), read_table(spark, base_dir, "entities"))
    out = output_dir or work_path(spark, "linking")
    return _link(spark, keywords, best, read_table(spark, base_dir, "decisions"), counts, out).drop("entity_label", "description")


def link_topics_from_searches(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Link keyword subjects to the first hit of their stored search when a stored decision accepts it.

    For dumps whose labels were searched in the knowledge base beforehand.
    Writes the same tables as ``link_subject_topics``.
    """
    keywords = inputs.stored(spark, inputs.keyword_rows(spark, base_dir), "keyword-subjects")
    counts = keywords.groupBy("label").agg(F.count(F.lit(1)).alias("subjects"))
    best = counts.select("label").join(T.first_hits(read_table(spark, base_dir, "stored_lookups")), "label", "left")
    out = output_dir or work_path(spark, "linking")
    return _link(spark, keywords, best, read_table(spark, base_dir, "decisions"), counts, out)


def record_decisions(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Insert reviewers' decisive answers for pairs not yet stored, appending them to the decision store.

    Without ``store`` a new store is seeded with the stored decisions. Running
    again on the updated store inserts nothing.
    """
    answers = read_table(spark, base_dir, "review_answers")
    if store is None:
        store = f"{work_path(spark, 'decisions')}/decisions"
        seed = read_table(spark, base_dir, "decisions").select("label", "qid", "result", "decided_at")
        write_table(seed, store)
    stored = spark.read.parquet(store)
    new = T.record_decisions(stored, answers)
    staged = f"{store}_insert_{uuid.uuid4().hex[:12]}"
    write_table(new, staged)
    inserted = spark.read.parquet(staged)
    write_table(inserted.select("label", "qid", "result", "decided_at"), store, "append")
    return inserted


def search_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.search_hits(read_table(spark, base_dir, "stored_lookups"))


def export_linked_graph(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the articles' links (``links``) and the labelled targets (``nodes``), without the text repeated in every record."""
    out = output_dir or work_path(spark, "linked-graph")
    entities = read_table(spark, base_dir, "entities")
    mentions = inputs.stored(spark, G.article_mentions(inputs.records(spark, base_dir)), "mentions")
    languages = L.language_ids(read_table(spark, base_dir, "language_items")).select(F.lit("language").alias("property"), F.col("code").alias("target"), "qid")
    keywords = mentions.where("property = 'topic'").select(F.col("target").alias("label")).distinct()
    accepted = T.apply_decisions(T.best_topic(keywords, entities), T.decision_verdicts(read_table(spark, base_dir, "decisions"))).where("manually_matched")
    topics = accepted.select(F.lit("topic").alias("property"), F.col("label").alias("target"), F.col("matched_wikidata_qid").alias("qid"))
    resolved = inputs.stored(spark, G.with_items(mentions, languages.union(topics), entities), "resolved-mentions")
    write_table(G.graph_nodes(resolved), f"{out}/nodes")
    write_table(resolved.select("article", "property", "target").distinct(), f"{out}/links")
    return spark.read.parquet(f"{out}/links")
