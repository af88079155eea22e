"""Jobs against the DuckDB statements that state their results from the input tables."""

from __future__ import annotations

import datetime
from collections import Counter

import duckdb
import pytest

from biblio_spark.plans import duckdb_sql as D
from biblio_spark.plans import analysis, extraction, linking, reports, streams, tables
from tests.conftest import rows

TABLES = ["dump_lines", "language_items", "entities", "stored_lookups", "decisions", "review_answers"]

PAIRS = [
    (tables.quarantine_records, D.LINE_STATUS_SQL),
    (tables.quarantine_summary, D.LINE_STATUS_COUNTS_SQL),
    (tables.count_lines, D.LINE_COUNTS_SQL),
    (tables.line_range, D.LINE_RANGE_SQL),
    (tables.pivot_identifiers, D.IDENTIFIER_PIVOT_SQL),
    (tables.article_counts, D.ARTICLE_COUNTS_SQL),
    (tables.subject_code_levels, D.SUBJECT_CODE_LEVELS_SQL),
    (tables.uka_code_article_counts, D.UKA_CODE_ARTICLE_COUNTS_SQL),
    (reports.uka_field_rollup, D.UKA_FIELD_ROLLUP_SQL),
    (reports.duplicate_record_ids, D.DUPLICATE_RECORD_IDS_SQL),
    (reports.identifier_coverage, D.IDENTIFIER_COVERAGE_SQL),
    (linking.decision_verdicts, D.DECISION_VERDICTS_SQL),
    (linking.record_decisions, D.RECORD_DECISIONS_SQL),
    (linking.first_bindings, D.FIRST_BINDINGS_SQL),
    (tables.extract_languages, D.LANGUAGE_LISTS_SQL),
    (tables.extract_abstracts, D.ABSTRACT_LISTS_SQL),
    (tables.extract_titles, D.TITLE_LISTS_SQL),
    (tables.classify_subjects, D.CLASSIFIED_SUBJECTS_SQL),
    (reports.top_keywords_per_language, D.TOP_KEYWORDS_SQL),
    (tables.extract_contributors, D.CONTRIBUTORS_SQL),
    (tables.contributor_full_names, D.FULL_NAMES_SQL),
    (tables.split_keywords, D.SPLIT_KEYWORDS_SQL),
    (tables.subjects_table, D.SUBJECTS_TABLE_SQL),
    (tables.subjects_non_swedish, D.SUBJECTS_NON_SWEDISH_SQL),
    (tables.keywords_non_swedish, D.KEYWORDS_NON_SWEDISH_SQL),
    (tables.coded_non_swedish, D.CODED_NON_SWEDISH_SQL),
    (tables.coded_non_swedish_at_level, D.CODED_NON_SWEDISH_AT_LEVEL_SQL),
    (tables.coded_subjects, D.CODED_SUBJECTS_SQL),
    (tables.coded_subjects_at_level, D.CODED_SUBJECTS_AT_LEVEL_SQL),
    (tables.flatten_affiliations, D.FLATTEN_AFFILIATIONS_SQL),
    (tables.affiliations_table, D.AFFILIATIONS_TABLE_SQL),
    (tables.contributors_table, D.CONTRIBUTORS_TABLE_SQL),
    (tables.organisation_agents, D.ORGANISATION_AGENTS_SQL),
    (tables.normalise_affiliations, D.NORMALISED_AFFILIATIONS_SQL),
    (tables.articles_minimal, D.MINIMAL_ARTICLES_SQL),
    (tables.parse_records, D.PARSE_FACTS_SQL),
    (linking.resolve_language_ids, D.LANGUAGE_IDS_SQL),
    (linking.label_languages, D.LANGUAGE_LABELS_SQL),
    (reports.articles_per_organisation, D.ARTICLES_PER_ORGANISATION_SQL),
    (reports.organisation_collaborations, D.ORGANISATION_PAIRS_SQL),
    (reports.articles_per_orcid, D.ARTICLES_PER_ORCID_SQL),
    (reports.keyword_cooccurrence, D.KEYWORD_PAIRS_SQL),
    (extraction.write_articles, D.STORED_ARTICLES_SQL),
    (extraction.read_articles_job, D.RELOADED_ARTICLES_SQL),
    (extraction.resume_extract_range, D.ARTICLE_CORE_SQL),
    (extraction.union_batches, D.ARTICLE_BATCHES_SQL),
    (tables.articles_full, D.FULL_ARTICLES_SQL),
    (streams.stream_extract_articles, D.ARTICLE_CORE_SQL),
    (streams.stream_count_lines, D.LINE_COUNTS_SQL),
    (streams.stream_review_decisions, D.STREAMED_DECISIONS_SQL),
    (linking.topic_candidates, D.TOPIC_CANDIDATES_SQL),
    (linking.best_topic, D.BEST_TOPIC_SQL),
    (linking.apply_decisions, D.APPLIED_DECISIONS_SQL),
    (linking.review_queue, D.REVIEW_QUEUE_SQL),
    (linking.link_subject_topics, D.LINKED_SUBJECTS_SQL),
    (reports.articles_per_language, D.ARTICLES_PER_LANGUAGE_SQL),
    (reports.duplicate_dois, D.DUPLICATE_DOIS_SQL),
    (reports.keyword_label_variants, D.KEYWORD_VARIANTS_SQL),
    (reports.shared_titles, D.SHARED_TITLES_SQL),
    (linking.stale_lookup_keys, D.STALE_LOOKUP_KEYS_SQL),
    (linking.search_hits, D.SEARCH_HITS_SQL),
    (extraction.extract_articles_flat, D.EXTRACTED_ARTICLES_SQL),
    (extraction.extract_articles_minimal, D.EXTRACTED_MINIMAL_SQL),
    (linking.build_language_dimension, D.LANGUAGE_DIMENSION_SQL),
    (analysis.train_language_profiles, D.LANGUAGE_PROFILES_SQL),
    (analysis.detect_abstract_language, D.DETECTED_LANGUAGES_SQL),
    (analysis.language_detection_accuracy, D.DETECTION_ACCURACY_SQL),
    (analysis.language_mismatches, D.LANGUAGE_MISMATCHES_SQL),
    (extraction.write_child_tables, D.CHILD_TABLE_IDS_SQL),
    (extraction.export_child_tables, D.CHILD_TABLE_ARTICLES_SQL),
    (reports.profile_subjects, D.PROFILE_SUBJECTS_SQL),
    (reports.describe_and_sample_subjects, D.PROFILE_SUBJECTS_SQL),
    (reports.display_labels, D.DISPLAY_LABELS_SQL),
    (reports.audit_anomalies, D.AUDIT_ANOMALIES_SQL),
    (reports.article_digests, D.ARTICLE_DIGESTS_SQL),
    (analysis.identifier_clusters, D.IDENTIFIER_CLUSTERS_SQL),
]


def normal(v):
    if isinstance(v, list):
        return tuple(normal(x) for x in v)
    if isinstance(v, tuple):
        return tuple(normal(x) for x in v)
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def con(request, data_root):
    base = f"{data_root}/{request.param}"
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return base, c


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_sql(spark, con, job, sql):
    base, c = con
    df = job(spark, base)
    expected = [tuple(normal(v) for v in r) for r in c.execute(sql).fetchall()]
    got = [tuple(normal(v) for v in r) for r in rows(df)]
    assert Counter(got) == Counter(expected)
