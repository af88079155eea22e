"""Stored tables, child tables, line ranges, batch unions and streams reproduce the batch results."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest

from biblio_spark.plans import extraction, streams, tables
from biblio_spark.session import work_path
from biblio_spark.sources.articles_store import read_checked, write_table
from tests.conftest import rows

COLS = ["archive", "member", "line_no", "id", "doi", "first_title", "n_titles", "n_abstracts", "n_language_codes", "n_contributors"]


def same(a, b):
    assert Counter(a) == Counter(b)


@pytest.fixture(scope="module")
def full(spark, sf01):
    out = work_path(spark, "test-extract")
    extraction.extract_articles(spark, sf01, output_dir=out)
    return out


def test_write_twice_replaces(spark, sf01):
    target = f"{work_path(spark, 'test-write')}/articles"
    first = rows(extraction.write_articles(spark, sf01, target))
    second = rows(extraction.write_articles(spark, sf01, target))
    assert len(first) == len(second) == spark.read.parquet(target).count()


def test_read_rejects_other_schema(spark, sf01):
    path = f"{work_path(spark, 'test-bad')}/t"
    write_table(spark.range(3), path)
    with pytest.raises(ValueError):
        extraction.read_articles(spark, path)


def test_quarantine_written(spark, sf01, full):
    q = spark.read.parquet(f"{full}/quarantine")
    statuses = rows(tables.quarantine_records(spark, sf01))
    bad = [(a, m, n, s) for a, m, n, s in statuses if s != "ok"]
    same(rows(q, ["archive", "member", "line_no", "status"]), bad)
    assert q.where("value is null").count() == 0


def test_strict_mode_fails(spark, sf01):
    with pytest.raises(Exception, match="rejected line"):
        tables.quarantine_records(spark, sf01, strict=True)
    with pytest.raises(Exception, match="rejected line"):
        extraction.extract_articles(spark, sf01, options=extraction.ExtractOptions(strict=True))


def test_child_tables_from_stored_copy(spark, sf01, full):
    paths = extraction.write_child_tables_from(spark, f"{full}/articles", work_path(spark, "test-children"))
    same(rows(spark.read.parquet(paths["subjects"])), rows(tables.subjects_table(spark, sf01)))
    same(rows(spark.read.parquet(paths["contributors"])), rows(tables.contributors_table(spark, sf01)))
    same(rows(spark.read.parquet(paths["affiliations"])), rows(tables.affiliations_table(spark, sf01)))
    counts = {r[0]: r[1:] for r in rows(extraction.export_child_tables(spark, sf01))}
    assert counts["subjects"][0] == spark.read.parquet(paths["subjects"]).count()


def test_resume_ranges_equal_full_run(spark, sf01, full):
    out = work_path(spark, "test-ranges")
    once = rows(extraction.resume_extract_range(spark, sf01, output_dir=out, size=100))
    again = rows(extraction.resume_extract_range(spark, sf01, output_dir=out, size=100))
    expected = rows(read_checked(spark, f"{full}/articles"), COLS)
    same(once, expected)
    same(again, expected)


def test_union_batches_equal_full(spark, sf01):
    got = rows(extraction.union_batches(spark, sf01, size=50))
    same(got, rows(tables.articles_full(spark, sf01), ["archive", "member", "line_no", "id", "doi", "first_title", "n_titles", "n_contributors"]))


def test_stream_extract_equals_batch(spark, sf01, full):
    out = work_path(spark, "test-stream")
    got = rows(streams.stream_extract_articles(spark, sf01, output_dir=out))
    same(got, rows(read_checked(spark, f"{full}/articles"), COLS))
    again = rows(streams.stream_extract_articles(spark, sf01, output_dir=out))
    same(again, got)


def test_stream_counts_and_decisions(spark, sf01):
    same(rows(streams.stream_count_lines(spark, sf01)), rows(tables.count_lines(spark, sf01)))
    from biblio_spark.plans import linking

    verdicts = rows(linking.decision_verdicts(spark, sf01))
    new = rows(linking.record_decisions(spark, sf01), ["label", "qid", "result"])
    same(rows(streams.stream_review_decisions(spark, sf01)), verdicts + new)


def test_record_decisions_idempotent(spark, sf01):
    from biblio_spark.plans import linking

    store = f"{work_path(spark, 'test-decisions')}/decisions"
    write_table(spark.read.parquet(f"{sf01}/decisions.parquet").select("label", "qid", "result", "decided_at"), store)
    first = linking.record_decisions(spark, sf01, store=store).count()
    assert first > 0
    assert linking.record_decisions(spark, sf01, store=store).count() == 0


def test_line_range_bounds(spark, sf01):
    got = tables.line_range(spark, sf01, 2, 4)
    assert got.agg({"line_no": "min"}).first()[0] >= 2
    with pytest.raises(ValueError):
        tables.line_range(spark, sf01, 5, 4)


def test_child_table_counts(spark, sf01):
    got = {r[0]: r[1:] for r in rows(extraction.write_child_tables(spark, sf01))}
    subjects = tables.subjects_table(spark, sf01)
    contributors = tables.contributors_table(spark, sf01)
    affiliations = tables.affiliations_table(spark, sf01)
    for name, df in [("subjects", subjects), ("contributors", contributors), ("affiliations", affiliations)]:
        assert got[name] == (df.count(), df.select("id").distinct().count())


def test_describe_returns_profile(spark, sf01):
    from biblio_spark.plans import reports

    same(rows(reports.describe_and_sample_subjects(spark, sf01)), rows(reports.profile_subjects(spark, sf01)))


def test_compat_extraction_keeps_unparsable_lines_as_empty_rows(spark, sf01):
    statuses = Counter(s for *_, s in rows(tables.quarantine_records(spark, sf01)))
    arts = extraction.extract_articles(spark, sf01, options=extraction.ExtractOptions(compat=True))
    assert arts.count() == statuses["ok"] + statuses["malformed_json"]
    assert arts.where("id is null").count() == statuses["malformed_json"]
    assert rows(tables.subjects_non_swedish(spark, sf01, compat=True)) != []


def test_streams_resume_from_checkpoint(spark, sf01):
    from biblio_spark.plans import linking

    lines = spark.read.parquet(f"{sf01}/dump_lines.parquet")
    answers = spark.read.parquet(f"{sf01}/review_answers.parquet")
    src = work_path(spark, "test-stream-src")
    out = work_path(spark, "test-stream-out")
    # Input arrives in two parts: later lines first, so batches are out of line order.
    lines.where("line_no > 30").write.parquet(f"{src}/dump_lines.parquet")
    answers.where("seq % 2 = 1").write.parquet(f"{src}/review_answers.parquet")
    spark.read.parquet(f"{sf01}/language_items.parquet").write.parquet(f"{src}/language_items.parquet")
    spark.read.parquet(f"{sf01}/entities.parquet").write.parquet(f"{src}/entities.parquet")
    spark.read.parquet(f"{sf01}/decisions.parquet").write.parquet(f"{src}/decisions.parquet")
    first = streams.stream_extract_articles(spark, src, output_dir=f"{out}/extract").count()
    streams.stream_count_lines(spark, src, output_dir=f"{out}/count")
    streams.stream_review_decisions(spark, src, output_dir=f"{out}/decisions")
    lines.where("line_no <= 30").write.mode("append").parquet(f"{src}/dump_lines.parquet")
    answers.where("seq % 2 = 0").write.mode("append").parquet(f"{src}/review_answers.parquet")
    extracted = rows(streams.stream_extract_articles(spark, src, output_dir=f"{out}/extract"))
    counted = rows(streams.stream_count_lines(spark, src, output_dir=f"{out}/count"))
    decided = rows(streams.stream_review_decisions(spark, src, output_dir=f"{out}/decisions"))
    assert 0 < first < len(extracted)
    same(extracted, rows(extraction.extract_articles(spark, sf01), COLS))
    same(counted, rows(tables.count_lines(spark, sf01)))
    expected = rows(linking.decision_verdicts(spark, sf01)) + rows(linking.record_decisions(spark, sf01), ["label", "qid", "result"])
    same(decided, expected)


def test_a_small_batch_of_answers_touches_no_earlier_rows(spark, tmp_path):
    """Made-up answers in two parts; the second changes one pair, by an answer with a smaller seq."""
    from biblio_spark.streaming import jobs

    source, out = str(tmp_path / "answers"), str(tmp_path / "decisions")
    stored = spark.createDataFrame([("a", "Q1", False)], "label string, qid string, result boolean")

    def arrive(*answers):
        spark.createDataFrame([(*a, None, "r") for a in answers], jobs.ANSWERS_SCHEMA).write.mode("append").parquet(source)
        stream = spark.readStream.schema(jobs.ANSWERS_SCHEMA).parquet(source)
        jobs.run_to_end(jobs.decision_stream(stream, stored, out, str(tmp_path / "checkpoint")))
        files = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{out}/batch_id=[0-9]*/*.parquet")}
        return files, sorted(rows(jobs.latest_rows(spark, out, ["label", "qid"])))

    before, first = arrive((5, "b", "Q2", "y"), (6, "c", "Q3", "no"), (7, "a", "Q1", "y"), (8, "d", "Q4", "maybe"))
    assert first == [("a", "Q1", False), ("b", "Q2", True), ("c", "Q3", False)]
    after, second = arrive((2, "b", "Q2", "n"), (9, "c", "Q3", "y"))
    assert second == [("a", "Q1", False), ("b", "Q2", False), ("c", "Q3", False)]
    assert before.items() <= after.items() and len(after) > len(before)


@pytest.mark.parametrize("failing_job", [0, 1, 2])
def test_ranges_resume_after_a_stop_at_any_job(spark, sf01, monkeypatch, failing_job):
    """A stop is made up by letting one write of the commit log fail."""
    out, write, commits = work_path(spark, "test-stop"), extraction.write_table, []

    def stopping(df, path, *args, **kwargs):
        if path.endswith("ranges_done"):
            commits.append(path)
            if len(commits) == failing_job + 1:
                raise RuntimeError("stopped")
        write(df, path, *args, **kwargs)

    monkeypatch.setattr(extraction, "write_table", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        extraction.resume_extract_range(spark, sf01, out, size=20, ranges_per_job=2)
    resumed = rows(extraction.resume_extract_range(spark, sf01, out, size=20, ranges_per_job=3))
    same(resumed, rows(extraction.extract_articles(spark, sf01), COLS))
    done = rows(spark.read.parquet(f"{out}/ranges_done"))
    assert len(done) == len(set(done)) and {start for start, _ in done} == set(range(1, max(stop for _, stop in done), 20))
