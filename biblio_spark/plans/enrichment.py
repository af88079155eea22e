"""Extraction with every optional step: languages from stored lookups, detected abstract language, accepted topics.

The dump is parsed once into a stored table of typed records. What the steps learn
from it (trigram profiles, accepted topics) is small and is looked up inside each
article row; only what is too large for that is joined by line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biblio_spark.operators import langid as G
from biblio_spark.operators import topics as T
from biblio_spark.operators.languages import MAX_MAP_ENTRIES
from biblio_spark.operators.records import records_of_staged, rejected_lines
from biblio_spark.operators.subjects import subject_list
from biblio_spark.plans import inputs
from biblio_spark.plans.extraction import ARTICLE_RESULT_COLUMNS, build_articles
from biblio_spark.plans.linking import build_language_dimension
from biblio_spark.session import work_path
from biblio_spark.sources.articles_store import write_table
from biblio_spark.sources.tables import LINE_KEY, read_table

AFTER_LABELS = ARTICLE_RESULT_COLUMNS.index("language_labels") + 1
ENRICHED_COLUMNS = [
    *ARTICLE_RESULT_COLUMNS[:AFTER_LABELS], "detected_abstract_language", "subject_labels", "subject_qids", *ARTICLE_RESULT_COLUMNS[AFTER_LABELS:],
]


@dataclass(frozen=True)
class EnrichOptions:
    """Switches of the optional steps. What a step that is off would add is null, or says that it was not looked up."""

    look_up_languages: bool = True
    detect_language: bool = True
    look_up_topics: bool = True


def not_looked_up(code: Column) -> Column:
    return F.concat(F.lit("code: "), code, F.lit(" has not been looked up"))


def without_languages(articles: DataFrame) -> DataFrame:
    """The articles with every language code marked as not looked up."""
    subject = F.transform("subjects", lambda s: s.withField("language_qid", F.lit(None).cast("string")).withField("language_label", not_looked_up(s["language_code"])))
    return articles.withColumns(
        {
            "language_qids": F.transform("language_codes", lambda c: F.lit(None).cast("string")),
            "language_labels": F.transform("language_codes", not_looked_up),
            "subjects": subject,
        }
    )


def with_topics(articles: DataFrame, keywords: DataFrame, accepted: DataFrame) -> DataFrame:
    """The articles with the accepted item of each keyword in their nested subjects.

    ``keywords`` has the labels of each line, ``accepted`` the item (qid) of each
    label that has one. A few accepted labels are sent to all tasks and looked up
    inside each article; with more, lines with such a label are grouped and joined.
    """

    def matched(subject: Column) -> Column:
        qid = F.try_element_at("_topics", subject["label"])
        return subject.withField("matched_wikidata_qid", qid).withField("manually_matched", qid.isNotNull())

    if accepted.count() <= MAX_MAP_ENTRIES:
        topics = accepted.select(F.map_from_entries(F.collect_list(F.struct("label", "qid")))).scalar()
        return articles.withColumn("_topics", topics).withColumn("subjects", F.transform("subjects", matched)).drop("_topics")
    found = keywords.join(accepted, "label").groupBy(*LINE_KEY).agg(F.map_from_entries(F.collect_set(F.struct("label", "qid"))).alias("_topics"))
    joined = articles.join(found, LINE_KEY, "left")
    return joined.withColumn("subjects", F.when(F.col("_topics").isNull(), F.col("subjects")).otherwise(F.transform("subjects", matched))).drop("_topics")


def extract_enriched_articles(spark: SparkSession, base_dir: str, output_dir: str | None = None, options: EnrichOptions = EnrichOptions()) -> DataFrame:
    """Extract the dump into one article table with all lookups applied.

    Writes ``articles`` (with nested contributors and subjects), ``quarantine``
    and, with topics, ``review_queue`` under ``output_dir``, replacing earlier
    tables. Each usable line gives one row, whichever steps are on.
    """
    out = output_dir or work_path(spark, "enriched")
    parsed = inputs.stored_lines(spark, base_dir)
    write_table(rejected_lines(parsed), f"{out}/quarantine")
    records = records_of_staged(parsed)
    dimension = build_language_dimension(spark, base_dir, f"{out}/language_dimension").withColumnRenamed("label", "item_label")
    first_text = {"first_text": G.summary_text(F.col("instanceOf.summary"))} if options.detect_language else {}
    articles = build_articles(records, dimension if options.look_up_languages else dimension.limit(0), more=first_text)
    if not options.look_up_languages:
        articles = without_languages(articles)
    detected = F.lit(None).cast("string")
    if options.detect_language:
        profile = inputs.stored(spark, G.train_language_profiles(records), "profiles")
        in_rows = G.with_detected_language(articles, F.col("first_text"), profile)
        articles = articles.join(G.detect_languages(records, profile).drop("score"), LINE_KEY, "left") if in_rows is None else in_rows
        detected = F.col("detected_language")
    if options.look_up_topics:
        labels = F.transform(F.filter(subject_list(F.col("instanceOf.subject")), lambda s: ~s["uka_scheme"] & s["label"].isNotNull()), lambda s: s["label"])
        keywords = inputs.stored(spark, records.select(*LINE_KEY, F.explode(labels).alias("label")), "keywords")
        counts = keywords.groupBy("label").agg(F.count(F.lit(1)).alias("subjects"))
        hits = inputs.stored(spark, counts.join(T.first_hits(read_table(spark, base_dir, "stored_lookups")), "label"), "hits")
        decisions = read_table(spark, base_dir, "decisions")
        write_table(T.review_queue(hits.drop("subjects"), decisions, hits), f"{out}/review_queue")
        applied = T.apply_decisions(hits, T.decision_verdicts(decisions)).where("manually_matched")
        articles = with_topics(articles, keywords, applied.select("label", F.col("matched_wikidata_qid").alias("qid")))
    subjects = F.when(F.size("subjects") > 0, F.col("subjects"))
    enriched = articles.select(
        "*", detected.alias("detected_abstract_language"), subjects["label"].alias("subject_labels"), subjects["matched_wikidata_qid"].alias("subject_qids")
    )
    write_table(enriched.select(*ENRICHED_COLUMNS, "contributors", "subjects"), f"{out}/articles")
    return spark.read.parquet(f"{out}/articles").select(*ENRICHED_COLUMNS)
