"""Physical-plan checks: one parse per line, no Python in the row operators,
no shuffle where none is needed, pruned scans, a broadcast profile."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from biblio_spark.operators import records as R
from biblio_spark.operators.contributors import stored_contributor_list
from biblio_spark.plans import analysis, inputs, linking, registers, reports, tables
from biblio_spark.sources.articles_store import ARTICLE_SCHEMA, conform


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def main_plan(df) -> str:
    text = df._jdf.queryExecution().toString()
    physical = text.split("== Physical Plan ==")[-1]
    return physical


def test_one_parse_per_line(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/dump_lines.parquet")
    for df in [R.quarantine_records(lines), tables.pivot_identifiers(spark, sf01), tables.subjects_non_swedish(spark, sf01)]:
        assert main_plan(df).count("parseJson") == 1


def test_quarantine_job_parses_once(spark, sf01):
    stored = tables.quarantine_records(spark, sf01)
    assert main_plan(stored).count("parseJson") == 0


def test_row_operators_do_not_shuffle_or_call_python(spark, sf01):
    for fn in [tables.pivot_identifiers, tables.articles_full, tables.contributors_table, tables.affiliations_table,
               tables.split_keywords, tables.flatten_affiliations]:
        p = main_plan(fn(spark, sf01))
        exchanges = [line for line in p.splitlines() if "Exchange" in line]
        # Only the spread of a small input over all cores may appear, and only above the scan.
        assert all("RoundRobinPartitioning" in e for e in exchanges), fn.__name__
        assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p, fn.__name__


def test_stored_contributors_are_built_once(spark, sf01):
    contributors = stored_contributor_list(F.col("instanceOf.contribution")).alias("contributors")
    p = main_plan(conform(inputs.records(spark, sf01).select(contributors), StructType([ARTICLE_SCHEMA["contributors"]])))
    assert "transform(" in p
    assert "transform(transform(" not in p and "as array<struct<given_name" not in p


def test_scan_reads_only_needed_columns(spark, sf01):
    p = main_plan(tables.count_lines(spark, sf01))
    assert "ReadSchema: struct<archive:string,member:string>" in p or "struct<archive:string,member:string>" in p
    assert "value" not in p.split("ReadSchema")[1].split("\n")[0]


def test_line_range_filter_reaches_the_scan(spark, sf01):
    p = main_plan(tables.line_range(spark, sf01, 2, 4))
    assert "PushedFilters" in p and "line_no" in p.split("PushedFilters")[1].split("\n")[0]


def test_detection_broadcasts_the_profile(spark, sf01):
    df = analysis.detect_abstract_language(spark, sf01)
    df.collect()
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in p


def test_status_filter_does_not_repeat_the_parse(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/dump_lines.parquet")
    df = R.parse_lines(lines).where("status = 'ok'").select("archive", "status")
    assert main_plan(df).count("parseJson") == 1


def test_explode_filters_do_not_rebuild_lists(spark, sf01):
    for fn in [tables.contributors_table, tables.affiliations_table, tables.subjects_table]:
        filters = [line for line in main_plan(fn(spark, sf01)).splitlines() if "Filter" in line]
        assert not any("transform(" in f for f in filters), fn.__name__


@pytest.mark.parametrize("job", [
    tables.coded_non_swedish_at_level, tables.coded_subjects_at_level, linking.best_topic, linking.apply_decisions, linking.stale_lookup_keys,
    linking.link_topics_from_searches, reports.identifier_coverage, reports.articles_per_orcid, reports.approx_distinct_keywords,
    reports.keyword_cooccurrence, reports.organisation_collaborations, reports.shared_titles, analysis.detect_abstract_language,
    analysis.language_detection_accuracy, analysis.language_mismatches, registers.build_classification_dimension,
], ids=lambda job: job.__name__)
def test_jobs_parse_the_dump_once(spark, data_root, monkeypatch, job):
    parses, store = [], inputs.stored

    def stored(session, df, name):
        parses.append(main_plan(df).count("parseJson"))
        return store(session, df, name)

    monkeypatch.setattr(inputs, "stored", stored)
    result = job(spark, f"{data_root}/sf0.001")
    assert sum(parses) + main_plan(result).count("parseJson") == 1


@pytest.mark.parametrize("job", [tables.extract_titles, tables.coded_non_swedish_at_level, reports.sample_subjects], ids=lambda job: job.__name__)
def test_jobs_type_only_the_parts_they_read(spark, data_root, job):
    plan_text = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "StructField(master" in plan_text and "StructField(familyName" not in plan_text


@pytest.mark.parametrize("job", [analysis.language_detection_accuracy, analysis.language_mismatches], ids=lambda job: job.__name__)
def test_language_reports_keep_each_text_in_one_row(spark, data_root, job):
    assert "explode" not in job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().toString()


def test_person_register_types_only_contributions(spark, data_root, monkeypatch):
    plans, store = [], inputs.stored

    def stored(session, df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return store(session, df, name)

    monkeypatch.setattr(inputs, "stored", stored)
    registers.build_person_register(spark, f"{data_root}/sf0.001")
    assert "StructField(familyName" in plans[0] and "StructField(mainTitle" not in plans[0]
